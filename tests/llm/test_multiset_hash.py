import hashlib
import struct

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    assert_no_udf_or_shuffle,
    collect_sorted_by_id,
    create_documents_df,
)
from txnrisk.llm.multiset_hash import (
    LANES,
    add,
    fingerprint,
    from_hex,
    cosine_similarity,
    update_fingerprint,
    subtract_fingerprint,
    to_hex,
    with_fingerprints,
)


def of(text):
    return fingerprint(lit(text))


def evaluate(spark, *columns):
    return tuple(
        spark.range(1).select(*(c.alias(str(n)) for n, c in enumerate(columns))).first()
    )


def plain_vector(paragraph):
    digest = hashlib.sha256(paragraph.encode()).digest()
    seeds = (xxhash.xxh64_intdigest(struct.pack("<i", i), 42) for i in range(1, 17))
    return struct.unpack(
        "128b", b"".join(xxhash.xxh64_digest(digest, seed) for seed in seeds)
    )


def test_fingerprint_is_sum_of_paragraph_vectors(spark):
    expected = [
        sum(lane) for lane in zip(*map(plain_vector, ["één", "two", "one", "two"]))
    ]
    assert evaluate(spark, of("één\ntwo\n\none\ntwo\n")) == (expected,)


def test_fingerprint_ignores_order_but_not_content_or_duplicates(spark):
    rows = collect_sorted_by_id(
        with_fingerprints(
            create_documents_df(spark, ["a\nb", "b\na", "a\nb\nb", "a\nB", "ab"])
        )
    )
    assert [row.fingerprint == rows[0].fingerprint for row in rows] == [True, True] + [
        False
    ] * 3


def test_crlf_and_lf_line_endings_are_equivalent(spark):
    crlf, reordered, lf = evaluate(spark, of("a\r\nb"), of("b\r\n\r\na"), of("a\nb"))
    assert crlf == reordered == lf


def test_incremental_update_matches_full_recompute(spark):
    updated = update_fingerprint(of("a\nb\nc\nb"), lit("b\nc"), lit("d"))
    assert evaluate(spark, updated == of("a\nd\nb")) == (True,)


def test_lanes_wrap_on_overflow_and_round_trip_through_hex(spark):
    boundary_values = lit([2**31 - 1, -1])
    ones = lit([1, 1])
    wrapped = add(boundary_values, ones)
    assert evaluate(
        spark, to_hex(wrapped), subtract_fingerprint(from_hex(to_hex(wrapped)), ones)
    ) == (
        "8000000000000000",
        [2**31 - 1, -1],
    )


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    texts = ["\n".join(map(str, range(start, start + 40))) for start in (0, 10, 20, 40)]
    similarity = cosine_similarity(of(texts[0]), fingerprint(col("text")))
    scored_df = create_documents_df(spark, texts).withColumn("near", similarity)
    assert [row.near for row in collect_sorted_by_id(scored_df)] == pytest.approx(
        [1, 0.75, 0.5, 0], abs=0.2
    )
    assert evaluate(
        spark, cosine_similarity(of(""), of("\n")), cosine_similarity(of(""), of("a"))
    ) == (1, 0)


def test_handles_edge_case_rows(awkward):
    hashed_df = with_fingerprints(awkward)
    assert_no_udf_or_shuffle(hashed_df)
    fingerprints = [row.fingerprint for row in collect_sorted_by_id(hashed_df)]
    assert (
        fingerprints[0] == fingerprints[1] == [0] * LANES
        and fingerprints[8] == fingerprints[9] != fingerprints[10]
    )
    assert fingerprints[7] == [20_000 * lane for lane in plain_vector("word other")]
    assert with_fingerprints(awkward.limit(0)).collect() == []
