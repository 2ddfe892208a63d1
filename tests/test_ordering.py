import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.support import (
    INF,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_records,
)
from txnrisk.operators import lookup, ordering


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", [-(2**63), *range(-500, 1500, 2), 2**63 - 1]),
        (
            "double",
            [-INF, -1e300, -5e-324, 0.0, *(1 + n * 1e-12 for n in range(500)), INF],
        ),
        (
            "string",
            ["", " ", '"', "A", "\\", "a", "é", "Ｃ", "🏧", *map(str, range(500))],
        ),
        ("bigint", [7]),
        ("string", []),
    ],
)
def test_row_numbers_follow_key_order_regardless_of_partitioning(spark, kind, values):
    shuffled = random.Random(0).sample(values, len(values))
    df = create_df(spark, [(value,) for value in shuffled], {"key": kind}).repartition(
        5
    )
    actual = {
        row.place: row.key
        for row in ordering.with_row_number(df, "key", "place").collect()
    }
    assert actual == dict(enumerate(sorted(values)))


def test_running_totals_reset_per_group_including_null_group(spark):
    rows = [(group, key, key % 7) for group in ("a", "b", None) for key in range(300)]
    df = create_df(
        spark, rows, {"group": "string", "key": "bigint", "amount": "bigint"}
    )
    totals_df = ordering.running_totals(
        df, "key", {"total": col("amount")}, by=["group"]
    )

    expected = list(itertools.accumulate(key % 7 for key in range(300)))
    assert Counter((row.key, row.total) for row in totals_df.collect()) == {
        pair: 3 for pair in enumerate(expected)
    }


def test_row_numbering_distributes_skewed_group_across_partitions(spark):
    df = spark.range(40_000).withColumn("group", lit("hot"))
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        numbered_df = ordering.with_row_number(df, "id", "place", ["group"])
        partition_counts = (
            numbered_df.groupBy(spark_partition_id())
            .agg(count("place").alias("n"))
            .collect()
        )
    finally:
        spark.conf.unset(coalesce_conf_key)
    assert max(row.n for row in partition_counts) < 40_000 / 3


def test_running_totals_use_requested_partition_count(spark):
    totals_df = ordering.running_totals(
        spark.range(1000), "id", {"n": lit(1)}, partitions=5
    )
    assert totals_df.rdd.getNumPartitions() == 5
    assert sorted(totals_df.collect()) == [(id_, id_ + 1) for id_ in range(1000)]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("fits", [True, False])
def test_lookup_join_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, capsys, how, fits
):
    monkeypatch.setattr(lookup, "HOT_KEYS", 10)
    if not fits:
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 100)
    keys = ["hot"] * 60 + [None] * 40 + ["unknown"] * 40 + [str(n) for n in range(50)]
    codes = {"hot": -1, **{str(n): n for n in range(0, 80, 2)}}

    joined_df = lookup.join_lookup(
        create_df(spark, [(key,) for key in keys], {"key": "string"}),
        create_df(spark, codes.items(), {"key": "string", "code": "bigint"}),
        ["key"],
        how,
    )

    assert ("SortMergeJoin" in get_physical_plan(joined_df, capsys)) != fits
    expected = [
        {"key": k, "code": codes.get(k)} for k in keys if how == "left" or k in codes
    ]
    assert_same_rows(collect_records(joined_df), expected)
