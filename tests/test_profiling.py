import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    create_df,
    collect_records,
    run_sql,
    make_transaction,
    within_rank_error,
)
from txnrisk.operators import encoding, profiling
from txnrisk.operators.distributions import compute_ks_distance, exact_summary
from txnrisk.queries.features import dictionary_size_approx
from txnrisk.queries.profiles import describe_approx
from txnrisk.schema import TRANSACTION_WITH_ID_SCHEMA, RAW_COLUMN_NAMES


def make_sample_distributions(seed):
    rng = random.Random(seed)
    return {
        "heavy tail": [rng.lognormvariate(10, 3) for _ in range(1001)],
        "one cell": [1000 + rng.random() for _ in range(500 + seed)],
        "mostly zero": [
            rng.choice([0.0, 0.0, -0.0, rng.gauss(0, 1)]) for _ in range(402)
        ],
        "negative": [-rng.randint(1, 9) / 2 for _ in range(100)],
        "far apart": [-1e100, -5e-324, 5e-324, 1e100 * seed],
    }


def test_exact_summary_matches_numpy(spark):
    groups = make_sample_distributions(1)
    rows = [
        (name, value) for name, values in groups.items() for value in [None, *values]
    ]
    quantiles = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    summary_df = exact_summary(
        create_df(spark, rows, {"g": "string", "value": "double"}), ["g"], quantiles
    )

    expected = [
        {
            "g": name,
            "n": len(values),
            "mean": float(np.mean(values)),
            "std": float(np.std(values, ddof=1)),
            "min_value": min(values),
            "max_value": max(values),
            **{
                key: float(np.quantile(values, level))
                for key, level in quantiles.items()
            },
        }
        for name, values in groups.items()
    ]
    assert_same_rows(collect_records(summary_df), expected)


def test_ks_distance_matches_brute_force(spark):
    first = make_sample_distributions(1)
    second = make_sample_distributions(2)
    rows = [("one-sided", True, 1.0), ("one-sided", False, None)] + [
        (name, sample is first, value)
        for sample in (first, second)
        for name, values in sample.items()
        for value in values
    ]
    df = create_df(
        spark, rows, {"g": "string", "in_first": "boolean", "value": "double"}
    )
    distances_df = compute_ks_distance(df, ["g"], col("in_first"))

    def compute_brute_force_ks(a, b):
        return max(
            abs(np.mean(np.array(a) <= x) - np.mean(np.array(b) <= x)) for x in a + b
        )

    expected = {
        name: pytest.approx(compute_brute_force_ks(first[name], second[name]))
        for name in first
    }
    assert {row.g: row.distance for row in distances_df.collect()} == {
        **expected,
        "one-sided": None,
    }


def test_describe_interpolates_skips_non_finite_values_and_lists_empty_groups(spark):
    amounts = [1.0, 2.0, 3.0, 10.0, None, NAN, INF]
    rows = [make_transaction(n, amount=amount) for n, amount in enumerate(amounts)]
    df = create_df(
        spark,
        [*rows, make_transaction(9, amount=1.015, isFraud=1)],
        TRANSACTION_WITH_ID_SCHEMA,
    )
    summary_df = profiling.describe_money(df, "isFraud", [0, 1, 2])

    assert sorted(
        summary_df.filter("column_name = 'amount'").drop("column_name").collect()
    ) == [
        (0, 4, 4.0, 4.08, 1.0, 1.75, 2.5, 4.75, 10.0),
        (1, 1, 1.01, None, 1.01, 1.01, 1.01, 1.01, 1.01),
        (2, 0, *[None] * 7),
    ]


@pytest.mark.parametrize("snapshot", ["small_dir", "odd_dir"])
def test_approx_quartiles_are_within_rank_error(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    profile = describe_approx(spark, data_dir).collect()
    assert len(profile) == 5
    for row in profile:
        column = RAW_COLUMN_NAMES.get(row.column_name, row.column_name)
        finite_table = run_sql(
            f"SELECT {column} FROM raw_txns WHERE isfinite({column})", data_dir
        )
        values = finite_table[0].to_pylist()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        assert (row.mean, row.std) == pytest.approx(
            (np.mean(values), np.std(values, ddof=1))
        )
        for quartile, level in profiling.QUARTILES.items():
            assert within_rank_error(row[quartile], values, level, 0.001)


@pytest.mark.parametrize("snapshot", ["small_dir", "odd_dir"])
def test_cardinality_estimates_are_within_tolerance(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    for column, n_values, n_distinct in dictionary_size_approx(
        spark, data_dir
    ).collect():
        exact_counts = run_sql(
            f"SELECT count({column}) n, count(DISTINCT {column}) d FROM raw_txns",
            data_dir,
        )
        assert n_values == exact_counts["n"][0].as_py()
        assert n_distinct == pytest.approx(exact_counts["d"][0].as_py(), rel=0.05)


def test_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    input_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "string(id) AS name", "string(null) AS blank"
    )

    def estimate_cardinalities(df):
        report_df = encoding.estimate_dictionary_sizes(df, ["name", "blank"])
        return {row.column_name: row.n_distinct for row in report_df.collect()}

    baseline = estimate_cardinalities(input_df)
    assert baseline == {"name": pytest.approx(50_000, rel=0.05), "blank": 0}
    assert estimate_cardinalities(input_df.union(input_df).repartition(5)) == baseline
