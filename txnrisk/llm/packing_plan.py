"""Histogram-based bin packing using linear grouping (Fernandez de la Vega and Lueker, 1981).

The input is the number of chunks of each length. The output is a list of layouts, each with the
number of sequences that use it. Both scale with the capacity rather than the corpus size.
"""

from collections import Counter, deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

N_GROUPS = 256
SMALL_SHARE = 0.2

_PIVOTS_PER_SIZE = 30
_CONVERGENCE_TOLERANCE = 1e-4


class Layout(NamedTuple):
    """A packing pattern: the chunk lengths in a sequence and the number of sequences using it."""

    lengths: tuple[int, ...]
    times: int


def _build_equal_count_groups(
    counts: Mapping[int, int], n_groups: int
) -> dict[int, deque[list[int]]]:
    """Build equal-count groups of ``[length, count]`` runs, keyed by their rounded-up length."""
    group_size = -(-sum(counts.values()) // n_groups)
    groups: dict[int, deque[list[int]]] = {}
    free_slots = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if free_slots == 0:
                group = groups.setdefault(length, deque())
                free_slots = group_size
            n_assigned = min(count, free_slots)
            group.append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem for one sequence and return the count of each size."""
    # ``best[capacity + c]`` is the best value for capacity c; negative c is infeasible (-inf).
    best = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + 1)])
    step = int(sizes.min())
    for start in range(capacity + step, len(best), step):
        indices = np.arange(start, min(start + step, len(best)))
        best[indices] = (best[indices[:, None] - sizes] + values).max(axis=1, initial=0)
    counts, index = np.zeros(len(sizes)), 2 * capacity
    while best[index] > 0:
        best_item = np.argmax(best[index - sizes] + values)
        counts[best_item] += 1
        index -= sizes[best_item]
    return counts


def _generate_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[Layout]:
    """Solve the LP relaxation by column generation and yield layouts with counts rounded down.

    The solution is feasible after every pivot, so stopping early only costs some packing density.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / basis.diagonal())
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _CONVERGENCE_TOLERANCE:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[
            np.argmin(inverse[candidates] @ demands / direction[candidates])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    for counts, n_sequences in zip(basis.astype(int), inverse @ demands):
        yield Layout(
            tuple(np.repeat(sizes, counts).tolist()), max(int(n_sequences + 1e-6), 0)
        )


def _assign_actual_lengths(
    configuration: Layout, groups: Mapping[int, deque[list[int]]]
) -> list[Layout]:
    """Replace a configuration's rounded sizes with actual lengths, consuming ``groups`` in place."""
    layouts = [Layout((), configuration.times)]
    for size in configuration.lengths:
        runs, next_layouts = groups[size], []
        for lengths, n_sequences in layouts:
            while n_sequences and runs:
                n_assigned = min(n_sequences, runs[0][1])
                next_layouts.append(Layout((*lengths, runs[0][0]), n_assigned))
                n_sequences, runs[0][1] = (
                    n_sequences - n_assigned,
                    runs[0][1] - n_assigned,
                )
                if runs[0][1] == 0:
                    runs.popleft()
            if n_sequences:
                next_layouts.append(Layout(lengths, n_sequences))
        layouts = next_layouts
    return [layout for layout in layouts if layout.lengths]


def _pack_best_fit_decreasing(
    initial_layouts: Sequence[Layout], counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Assign each chunk, longest first, to the fullest sequence it fits in, or to a new one."""
    by_free_space: list[list[Layout]] = [[] for _ in range(capacity + 1)]

    def add_layout(lengths: tuple[int, ...], n_sequences: int) -> None:
        if lengths and n_sequences:
            by_free_space[capacity - sum(lengths)].append(Layout(lengths, n_sequences))

    for layout in initial_layouts:
        add_layout(*layout)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            free_space = next(
                (n for n in range(length, capacity) if by_free_space[n]), capacity
            )
            lengths, n_sequences = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else Layout((), count)
            )
            # A sequence remains the best fit for this length until another chunk no longer fits.
            per_sequence = min(free_space // length, count)
            n_used = min(n_sequences, count // per_sequence)
            add_layout(lengths + (length,) * per_sequence, n_used)
            add_layout(lengths, n_sequences - n_used)
            count -= per_sequence * n_used
    return [layout for layouts in by_free_space for layout in layouts]


def plan_layouts(
    counts: Mapping[int, int],
    capacity: int,
    n_groups: int = N_GROUPS,
    small_share: float = SMALL_SHARE,
) -> list[Layout]:
    """Plan layouts that pack exactly ``counts[length]`` chunks of each length into few sequences.

    Lengths above ``small_share * capacity`` are rounded up within ``n_groups`` groups, packed
    optimally using the rounded sizes, then mapped back to their actual lengths. Small chunks, and
    any left over from rounding down the fractional solution, are packed with best-fit decreasing.
    Chunks that fill an entire sequence skip the optimization.
    """
    large_counts = {
        n: count for n, count in counts.items() if small_share * capacity < n < capacity
    }
    remaining_counts = Counter(
        {n: count for n, count in counts.items() if n not in large_counts}
    )
    layouts = []
    if groups := _build_equal_count_groups(large_counts, n_groups):
        demands = np.array(
            [sum(count for _, count in runs) for runs in groups.values()], float
        )
        for configuration in _generate_configurations(
            np.array(list(groups)), demands, capacity
        ):
            layouts += _assign_actual_lengths(configuration, groups)
    for runs in groups.values():
        for length, count in runs:
            remaining_counts[length] += count
    return _pack_best_fit_decreasing(layouts, remaining_counts, capacity)
