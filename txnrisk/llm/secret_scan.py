"""Credential detection using fixed rules and sliding-window Shannon entropy.

The scan is a single projection of built-in functions, with no Python UDFs, joins or shuffles.
"""

import itertools
import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    expr,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substring,
    transform,
    when,
)

from txnrisk.llm.arrays import bind
from txnrisk.llm.corpus import text_or_empty, with_text
from txnrisk.llm.spans import (
    PLACEHOLDER,
    find_matches,
    redact,
    span,
    drop_contained_spans,
)

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "entropy")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_WINDOWS_PER_SEGMENT = 1024
_MAX_WINDOW_SIZE = 255


class CharacterClass(NamedTuple):
    """A key alphabet with its ``window`` size and entropy threshold in bits per character."""

    alphabet: str
    window: int
    min_entropy: float


# Each threshold is slightly below the typical entropy of a window of random characters.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 20, 3.0),
    CharacterClass(string.ascii_uppercase + string.digits, 20, 3.6),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 24, 4.0),
)

# Known high-entropy false positives. A pattern may match anywhere in a candidate.
ALLOW_LIST = (
    # Words, numbers, and identifiers or paths composed of them.
    r"^(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)?+(?:[_/+-]++(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]*+)*+$",
    r"^(?:[A-Z]{0,5}[a-z]{3,}+[0-9]{0,4}+[_/-]?+|[A-Z][a-z](?=[A-Z][a-z]|$))++$",
    # UUIDs and integrity hashes.
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|changeme|dummy|abcdefgh|12345678",
)


def _alphabet_pattern(alphabet: str) -> str:
    escaped_chars = (
        char if char.isalnum() else f"\\{char}" for char in sorted(set(alphabet))
    )
    return f"[{''.join(escaped_chars)}]"


def _split_segments(candidate: Column, char_class: CharacterClass) -> Column:
    """Split runs of ``char_class`` into short overlapping segments that cover each window once."""
    char_pattern = _alphabet_pattern(char_class.alphabet)
    window = char_class.window
    segment_pattern = f"{char_pattern}{{{window},{window + _WINDOWS_PER_SEGMENT - 1}}}"
    stride_pattern = f"{char_pattern}{{1,{_WINDOWS_PER_SEGMENT}}}"
    return regexp_extract_all(
        candidate, lit(f"(?=({segment_pattern})){stride_pattern}"), 1
    )


def _max_segment_entropy(segment: Column, char_class: CharacterClass) -> Column:
    """Return the maximum entropy over all sliding windows in a segment.

    For character counts c in a window of size n, the entropy is log n - sum(c log c) / n. Each
    step changes only two counts, so the sum is updated incrementally. Counts are stored as the code
    points of a string because, unlike an array, it can be updated without iterating over them all.
    """
    alphabet, window, _ = char_class
    c_log_c = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = expr(
        f"array({', '.join(f'{b - a!r}D' for a, b in itertools.pairwise(c_log_c))})"
    )
    # The window starts before the segment, filled with a padding symbol counted in the last slot.
    padding_slot = lit(len(alphabet) + 1)

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def get_count(state: Column, slot: Column) -> Column:
        return F.ascii(substring(state["counts"], slot, 1))

    def get_min_total(state: Column) -> Column:
        return least(
            state["lowest"], when(get_count(state, padding_slot) == 0, state["total"])
        )

    def slide_window(state: Column, step: Column) -> Column:
        in_slot, out_slot = step[0], step[1]
        old_in_count = get_count(state, in_slot)
        new_out_count = get_count(state, out_slot) - 1
        incremented = overlay(state["counts"], F.char(old_in_count + 1), in_slot, 1)
        counts = overlay(incremented, F.char(new_out_count), out_slot, 1)
        total = state["total"] + (deltas[old_in_count] - deltas[new_out_count])
        return when(in_slot == out_slot, state).otherwise(
            make_state(counts, total, get_min_total(state))
        )

    def build_steps(slots: Column) -> Column:
        return transform(
            slots,
            lambda slot, i: array(slot, coalesce(get(slots, i - window), padding_slot)),
        )

    initial_counts = lit(chr(0) * len(alphabet) + chr(window))
    initial_state = make_state(
        initial_counts, lit(c_log_c[window]), lit(None).cast("double")
    )
    slots = transform(split(segment, ""), lambda char: instr(lit(alphabet), char))
    return (
        math.log2(window)
        - aggregate(
            bind(slots, build_steps), initial_state, slide_window, get_min_total
        )
        / window
    )


def peak_entropy(
    candidate: Column, char_class: CharacterClass, enough: float = math.inf
) -> Column:
    """Return the maximum entropy, in bits per character, of any window entirely in ``char_class``.

    Returns null if there is no such window. Short-circuits with the peak of the first segment to
    reach ``enough``, so an embedded image is scored as quickly as a key.
    """
    if not 0 < char_class.window <= _MAX_WINDOW_SIZE:
        raise ValueError(f"a window has from 1 to {_MAX_WINDOW_SIZE} characters")

    def update_max(acc: Column, segment: Column) -> Column:
        new_max = greatest(acc, _max_segment_entropy(segment, char_class))
        return when(acc >= enough, acc).otherwise(new_max)

    return aggregate(
        _split_segments(candidate, char_class), lit(None).cast("double"), update_max
    )


def _find_base_spans(text: Column) -> Column:
    assignments = F.filter(
        find_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_CHARS,
    )
    return concat(
        transform(assignments, lambda match: span("assign", match)),
        transform(
            find_matches(text, _ACCESS_KEY_PATTERN), lambda match: span("access", match)
        ),
        transform(find_matches(text, _HEX_PATTERN), lambda match: span("hex", match)),
    )


def _find_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def get_entropy_if_high(value: Column, char_class: CharacterClass) -> Column:
        return bind(
            peak_entropy(value, char_class, enough=char_class.min_entropy),
            lambda entropy: when(entropy >= char_class.min_entropy, entropy),
        )

    def score_match(match: Column) -> Column:
        entropies = (
            get_entropy_if_high(match["value"], char_class) for char_class in classes
        )
        return span("entropy", match, coalesce(*entropies))

    char_pattern = _alphabet_pattern(
        "".join(char_class.alphabet for char_class in classes)
    )
    min_window = min(char_class.window for char_class in classes)
    candidates = find_matches(
        text, f"(?<!{char_pattern}){char_pattern}{{{min_window},}}"
    )
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )
    return F.filter(
        transform(candidates, score_match), lambda s: s["score"].isNotNull()
    )


def find_secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in a text as spans sorted by start offset.

    Base spans cover full password, secret, token or key assignments (``assign``), cloud access
    keys (``access``) and long lowercase ``hex`` runs. Any other run of key characters becomes an
    ``entropy`` span, scored by its entropy, if one of its windows reaches the threshold for one of
    the ``classes`` and no ``allow_list`` pattern matches it.
    """
    return drop_contained_spans(
        concat(_find_base_spans(text), _find_entropy_spans(text, classes, allow_list))
    )


def find_secrets(
    docs: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
) -> DataFrame:
    """Add or replace a ``spans`` column with the result of ``find_secret_spans`` on the full text.

    Null or empty text has no spans, and duplicate rows get identical spans. Empty input returns an
    empty result.
    """
    return docs.withColumn(
        "spans", find_secret_spans(text_or_empty(), classes, allow_list)
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    allow_list: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
) -> DataFrame:
    """Redact secrets in ``text``. All rows are preserved, and text without secrets is unchanged."""
    text = text_or_empty()
    return with_text(
        docs, redact(text, find_secret_spans(text, classes, allow_list), placeholder)
    )
