"""Deduplicate lines shared by many documents, such as menus, footers and licence notices.

Two Bloom filters find candidate lines that may occur in more than one document. Only candidates
are shuffled, as SHA-256 digests, for an exact count, so the filters affect cost but not results.
"""

import functools
import hashlib

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from txnrisk.llm.arrays import bind
from txnrisk.llm.bloom import BloomFilter, build_duplicate_filter
from txnrisk.llm.corpus import unique_column_name, row_key, text_or_empty, with_text
from txnrisk.llm.workers import make_broadcast_udf
from txnrisk.operators.lookup import broadcast_if_small, join_lookup
from txnrisk.session import checkpoint

MIN_DOCUMENTS = 10
MAX_FILTER_BYTES = 128 << 20


def _normalize_lines(text: str) -> list[bytes]:
    """Split text into stripped, lowercase lines. Uses bytes, so only ASCII is normalized."""
    return [line.strip() for line in text.encode().lower().split(b"\n")]


def _hash_lines(text: str) -> list[int]:
    return [
        xxhash.xxh3_64_intdigest(line) for line in set(_normalize_lines(text)) if line
    ]


def _candidate_digests(twice: BloomFilter, text: str) -> list[tuple[int, bytes]]:
    lines = _normalize_lines(text)
    is_candidate = twice.may_hold(list(map(xxhash.xxh3_64_intdigest, lines)))
    return [
        (line_no, hashlib.sha256(line).digest())
        for line_no, line in enumerate(lines)
        if line and is_candidate[line_no]
    ]


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def find_candidate_lines(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``row``, ``line_no`` and ``digest`` for each line that occurs in multiple rows.

    The result may include Bloom filter false positives.
    """
    n_lines = docs.agg(F.sum(size(_lines()))).first()[0] or 0
    duplicate_filter = build_duplicate_filter(
        docs.select(text_or_empty()), _hash_lines, n_lines, max_filter_bytes
    )
    candidates_udf = make_broadcast_udf(
        docs.sparkSession,
        functools.partial(_candidate_digests, duplicate_filter),
        "array<struct<line_no int, digest binary>>",
    )
    candidates = docs.select(
        row_key().alias("row"), candidates_udf(text_or_empty()).alias("lines")
    )
    return candidates.select("row", inline("lines"))


def _find_lines_to_drop(
    candidates: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the ``line_nos`` to drop for each affected ``row``."""
    position = struct("row", "line_no")
    first_occurrence_agg = [F.min(position).alias("first")] if keep_first else []
    repeated_lines = (
        candidates.groupBy("digest")
        .agg(
            count_distinct(struct("row.doc_id")).alias("n_documents"),
            *first_occurrence_agg
        )
        .filter(col("n_documents") >= min_documents)
    )
    lines_to_drop = join_lookup(candidates, checkpoint(repeated_lines), ["digest"])
    if keep_first:
        lines_to_drop = lines_to_drop.filter(position != col("first"))
    return lines_to_drop.groupBy("row").agg(collect_set("line_no").alias("line_nos"))


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    with_counts: bool = False,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents from ``text``.

    Lines are split on line feeds and compared ignoring ASCII case and surrounding ASCII
    whitespace. Blank lines are always kept. ``keep_first`` also keeps each line's first occurrence
    in the document with the lowest id. ``with_counts`` adds or replaces ``n_lines`` (counted before
    deduplication) and ``n_dropped``.

    Null or empty text counts as one blank line and is unchanged. If all lines are removed, the
    text becomes an empty string. Rows with the same id, including null, count as one document. All
    rows are preserved, and empty input yields empty output. ``max_filter_bytes`` caps the size of
    the broadcast Bloom filter.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least 2 documents")
    candidates = checkpoint(find_candidate_lines(docs, max_filter_bytes))
    key_col = unique_column_name(docs, "row")
    line_nos_col = unique_column_name(docs, "line_nos")
    lines_to_drop = checkpoint(
        _find_lines_to_drop(candidates, min_documents, keep_first)
    ).toDF(key_col, line_nos_col)

    def rebuild_text(lines: Column) -> Column:
        kept_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos_col)
        return array_join(
            transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    joined = docs.join(
        broadcast_if_small(lines_to_drop), row_key() == col(key_col), "left"
    )
    if with_counts:
        n_lines = size(_lines())
        n_dropped = coalesce(array_size(line_nos_col), lit(0))
        joined = joined.withColumns(
            {"n_lines": n_lines.cast("bigint"), "n_dropped": n_dropped.cast("bigint")}
        )
    text = when(col(line_nos_col).isNull(), col("text")).otherwise(
        bind(_lines(), rebuild_text)
    )
    return with_text(joined, text).drop(key_col, line_nos_col)
