"""Column expressions for finding, combining and redacting text spans.

A span is a struct of ``kind``, ``start``, ``end``, ``base`` and ``score``. Offsets are zero-based
code points, and ``end`` is exclusive. *Base* spans come from fixed rules and are never suppressed.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from txnrisk.llm.arrays import bind, prefix_scan

PLACEHOLDER = "[REDACTED]"
_CONTEXT_CHARS = 32
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of a pattern, which must have no zero-length match.

    Each match has ``start``, ``end`` and ``value``, plus short ``before`` and ``after`` context.
    Offsets are computed from the lengths of the matches and of the gaps between them.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, operator.add),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate_values(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return bind(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_values)


def span(kind: Column | str, match: Column, score: Column | None = None) -> Column:
    """Build a span struct from a match. Omitting ``score`` makes it a base span."""
    return struct(
        lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        lit(score is None).alias("base"),
        lit(score).cast("double").alias("score"),
    )


def _running_max_end(sorted_spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, then the overall maximum."""
    return concat(array(lit(0)), prefix_scan(sorted_spans["end"], greatest))


def drop_contained_spans(spans: Column) -> Column:
    """Sort spans by start offset and drop those contained in another. Base spans are always kept.

    Among spans with identical offsets, base spans take precedence, followed by the highest score.
    """

    def with_sort_key(s: Column) -> Column:
        sort_key = s["start"], -s["end"], ~s["base"], -s["score"]
        return struct(struct(*sort_key).alias("order"), s.alias("span"))

    def drop_contained(sorted_spans: Column) -> Column:
        return bind(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: s["base"] | (s["end"] > max_ends[i])
            ),
        )

    return bind(sort_array(transform(spans, with_sort_key))["span"], drop_contained)


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each group of overlapping spans with a placeholder. Spans must be sorted by start.

    The text is sliced as fixed-width UTF-32 to avoid scanning from the beginning for each offset.
    """

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        byte_slice = substring(utf32, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), byte_slice), "UTF-32")

    def rebuild_text(sorted_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def build_fragment(s: Column, i: Column) -> Column:
            gap = slice_text(utf32, max_ends[i], s["start"])
            return when(s["start"] >= max_ends[i], concat(gap, lit(placeholder)))

        suffix = slice_text(utf32, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, build_fragment), ""), suffix)

    def apply_redactions(sorted_spans: Column) -> Column:
        inputs = struct(
            _running_max_end(sorted_spans).alias("reach"),
            encode(text, "UTF-32").alias("wide"),
        )
        redacted_text = bind(
            inputs,
            lambda bound: rebuild_text(sorted_spans, bound["reach"], bound["wide"]),
        )
        return when(size(sorted_spans) > 0, redacted_text).otherwise(text)

    return bind(spans, apply_redactions)
