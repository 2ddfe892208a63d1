"""Find all pairs of 64-bit fingerprints within a Hamming distance, using vantage-point trees.

Each node splits its *primary* points (flagged by the ``resident`` column) at their median distance
from a vantage point. By the triangle inequality, two fingerprints within ``radius`` of each other
differ by at most ``radius`` in that distance. So only outer primaries near the boundary are copied
to the inner child as *replicas*, and replicas propagate only to children where they could have a
match. Every near pair is found in exactly one leaf.

Spark builds the top of each tree until every node is a shard of bounded size, and tasks build the
rest locally by the same rule. In 64 dimensions replicas multiply at each level, so beyond a few
levels a forest is cheaper than one deep tree; see ``_tree_masks``.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from txnrisk.llm.workers import prepare_workers
from txnrisk.operators.lookup import join_lookup
from txnrisk.session import checkpoint

SHARD_SIZE = 1 << 16

_SHARDS_PER_TREE = 16
_VISITORS_PER_RESIDENT = 4
_LEAF_SIZE = 96
_COMPARISON_BATCH_SIZE = 1024

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def _tree_masks(n_points: int, radius: int, shard_size: int) -> list[int]:
    """Return bit masks such that every near pair is equal under at least one.

    Each masked value is the root of a tree. A near pair matches on at least k of ``radius + k``
    bit blocks. Uses the smallest k that keeps the trees shallow; k = 0 gives one empty mask, and
    so a single tree.
    """
    n_trees = n_points / (_SHARDS_PER_TREE * shard_size)
    n_shared_blocks = next(
        (k for k in range(3) if 2 ** (64 * k // (radius + k)) >= n_trees), 3
    )
    bits = np.int64(1) << np.arange(64)
    blocks = [
        int(block.sum()) for block in np.array_split(bits, radius + n_shared_blocks)
    ]
    return [sum(subset) for subset in itertools.combinations(blocks, n_shared_blocks)]


def _split_oversized_shards(
    points: DataFrame, oversized: DataFrame, radius: int
) -> DataFrame:
    """Replace each oversized shard by its two overlapping children."""
    shard = col("shard")
    is_primary = col("resident")
    boundary = col("boundary")
    distance = bit_count(col("fingerprint").bitwiseXOR(col("vantage")))
    # Keep the vantage point inside and the farthest primary outside, so both children shrink.
    median = least(floor(F.median(distance)), F.max(distance) - 1)
    nodes = (
        join_lookup(
            points.filter(is_primary), oversized.select("shard", "vantage"), ["shard"]
        )
        .groupBy("shard", "vantage")
        .agg(median.alias("boundary"))
    )

    def assign_shard(shard_id: Column, primary_flag: Column) -> Column:
        return struct(shard_id.alias("shard"), primary_flag.alias("resident"))

    inner = assign_shard(xxhash64(shard, lit(0)), is_primary & (distance <= boundary))
    outer = assign_shard(xxhash64(shard, lit(1)), is_primary)
    assignments = array(
        when(boundary.isNull(), assign_shard(shard, is_primary)),
        when(distance <= boundary + radius, inner),
        when(distance > boundary - when(is_primary, 0).otherwise(radius), outer),
    )
    joined_df = join_lookup(points, checkpoint(nodes), ["shard"], "left")
    return joined_df.select("fingerprint", inline(array_compact(assignments)))


def _build_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return ``fingerprint`` and ``resident`` in bounded groups by ``shard`` and ``slice``."""
    fingerprint = col("fingerprint")
    is_primary = col("resident")
    masks = map(lit, _tree_masks(fingerprints.count(), radius, shard_size))
    roots = array(*(xxhash64(mask, fingerprint.bitwiseAND(mask)) for mask in masks))
    points = fingerprints.select(
        fingerprint, explode(roots).alias("shard"), lit(True).alias("resident")
    )
    while True:
        sampling_key = when(is_primary, xxhash64("shard", fingerprint))
        n_slices = ceil(count_if(~is_primary) / (_VISITORS_PER_RESIDENT * shard_size))
        shard_stats = points.groupBy("shard").agg(
            (count_if(is_primary) > shard_size).alias("oversized"),
            n_slices.alias("n_slices"),
            min_by(fingerprint, sampling_key).alias("vantage"),
        )
        large_shards = checkpoint(shard_stats.filter("oversized OR n_slices > 1"))
        if large_shards.filter("oversized").count() == 0:
            break
        points = checkpoint(
            _split_oversized_shards(points, large_shards.filter("oversized"), radius)
        )

    # In a dense cluster nearly every point is replicated, so salt the replicas across slices.
    n_slices = coalesce("n_slices", lit(1))
    slices = when(is_primary, sequence(lit(0), n_slices - 1)).otherwise(
        array(pmod(xxhash64(fingerprint), n_slices))
    )
    joined_df = join_lookup(
        points, large_shards.select("shard", "n_slices"), ["shard"], "left"
    )
    return joined_df.select(
        "shard", explode(slices).alias("slice"), fingerprint, is_primary
    )


def _compare(primaries: np.ndarray, candidates: np.ndarray, radius: int) -> Pairs:
    for start in range(0, len(candidates), _COMPARISON_BATCH_SIZE):
        batch = candidates[start : start + _COMPARISON_BATCH_SIZE]
        matches = np.flatnonzero(np.bitwise_count(primaries[:, None] ^ batch) <= radius)
        if len(matches):
            yield primaries[matches // len(batch)], batch[matches % len(batch)]


def _search_shard(primaries: np.ndarray, replicas: np.ndarray, radius: int) -> Pairs:
    """Yield a shard's near pairs that include a primary point, in bounded batches."""
    rng = np.random.default_rng(0)
    stack = [(np.unique(primaries), replicas)]
    while stack:
        primaries, replicas = stack.pop()
        if len(primaries) <= _LEAF_SIZE:
            yield from _compare(
                primaries, np.concatenate([primaries, replicas]), radius
            )
            continue
        vantage = rng.choice(primaries)
        primary_dist = np.bitwise_count(primaries ^ vantage)
        replica_dist = np.bitwise_count(replicas ^ vantage)
        boundary = min(int(np.median(primary_dist)), int(primary_dist.max()) - 1)
        border_points = primaries[
            (primary_dist > boundary) & (primary_dist <= boundary + radius)
        ]
        inner_replicas = np.concatenate(
            [replicas[replica_dist <= boundary + radius], border_points]
        )
        stack.append((primaries[primary_dist <= boundary], inner_replicas))
        stack.append(
            (
                primaries[primary_dist > boundary],
                replicas[replica_dist > boundary - radius],
            )
        )


def _spanning_forest_edges(points: np.ndarray, pairs: Pairs) -> Pairs:
    """Link each point to the smallest point in its connected component, using union-find."""
    points = np.unique(points.view(np.int64))
    parent = np.arange(len(points))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(grandparents := parent[parent[nodes]], nodes):
            parent[nodes] = grandparents
            nodes = grandparents
        return nodes

    for endpoints in pairs:
        left, right = (
            find_roots(np.searchsorted(points, side.view(np.int64)))
            for side in endpoints
        )
        while (disjoint := left != right).any():
            np.minimum.at(
                parent,
                np.maximum(left, right)[disjoint],
                np.minimum(left, right)[disjoint],
            )
            left = find_roots(left[disjoint])
            right = find_roots(right[disjoint])
    yield points, points[find_roots(np.arange(len(points)))]


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = SHARD_SIZE,
    spanning: bool = False,
) -> DataFrame:
    """Return all fingerprint pairs (``low``, ``high``) that differ in at most ``radius`` bits.

    ``fingerprints`` must have distinct, non-null 64-bit ``fingerprint`` values and is scanned
    several times. A dense cluster has quadratically many pairs; with ``spanning``, each shard
    emits only enough edges to preserve its connected components. No task holds more than
    ``shard_size`` primary points and a few times as many replicas.
    """
    if not 0 <= radius <= 60 or shard_size < 1:
        raise ValueError(
            "the radius must be from 0 to 60, and a shard must hold a fingerprint"
        )
    prepare_workers(fingerprints.sparkSession)

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(list(batches))
        points = shard["fingerprint"].to_numpy().view(np.uint64)
        is_primary = shard["resident"].to_numpy()
        pairs = _search_shard(points[is_primary], points[~is_primary], radius)
        for endpoints in _spanning_forest_edges(points, pairs) if spanning else pairs:
            low, high = np.sort(np.array(endpoints).view(np.int64), axis=0)
            yield pa.record_batch({"low": low[low < high], "high": high[low < high]})

    # Shards are small but CPU-heavy, so set the partition count to prevent AQE coalescing.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        _build_shards(fingerprints, max(radius, 1), shard_size)
        .repartition(n_partitions, "shard", "slice")
        .groupBy("shard", "slice")
        .applyInArrow(search_shard, "low bigint, high bigint")
        .distinct()
    )
