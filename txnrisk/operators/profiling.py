"""Data profiles for detecting drift between streamed transactions and the training set."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    get,
    percentile_approx,
    stddev_samp,
    try_divide,
)

from txnrisk.functions.numbers import finite_or_null, round_to_cents
from txnrisk.functions.transactions import is_labelled, row_and_fraud_counts
from txnrisk.operators.distributions import compute_ks_distance, exact_summary
from txnrisk.operators.frames import union_with_source, fill_missing_groups
from txnrisk.schema import LABEL, MONEY_COLUMNS, require_columns
from txnrisk.session import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")


def unpivot_money_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per transaction and money column; a non-finite ``value`` becomes null."""
    require_columns(df, MONEY_COLUMNS, "profiling")
    finite_df = df.select(
        *by, *(finite_or_null(col(name)).alias(name) for name in MONEY_COLUMNS)
    )
    return finite_df.unpivot(list(by), list(MONEY_COLUMNS), "column_name", "value")


def describe_money(df: DataFrame, by: str, groups: Sequence) -> DataFrame:
    """Compute exact money column statistics, rounded to cents, for the given values of ``by``."""
    unpivoted_df = unpivot_money_columns(df.filter(col(by).isin(*groups)), [by])
    summary = exact_summary(unpivoted_df, [by, "column_name"], QUARTILES)
    rounded_summary = summary.withColumns(
        {name: round_to_cents(col(name)) for name in STATISTICS}
    )
    return fill_missing_groups(
        rounded_summary, {by: groups, "column_name": MONEY_COLUMNS}, ["n"]
    )


def compare_profiles(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``describe_money`` on several named datasets and return one combined report."""
    combined_df = union_with_source(
        {name: df.select(*MONEY_COLUMNS) for name, df in datasets.items()}, "dataset"
    )
    return describe_money(combined_df, "dataset", list(datasets))


def approx_money_stats(df: DataFrame, rank_error: float) -> DataFrame:
    """Compute money column statistics in one pass with bounded memory. Supports streaming.

    Only the quartiles are approximate: their relative rank error is less than ``rank_error``.
    """
    quartiles = percentile_approx(
        "value", list(QUARTILES.values()), int(2 / rank_error)
    )
    return (
        unpivot_money_columns(df)
        .groupBy("column_name")
        .agg(
            count_if(col("value").isNull()).alias("n_missing"),
            count("value").alias("n"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            *(
                get(quartiles, index).alias(name)
                for index, name in enumerate(QUARTILES)
            ),
            F.max("value").alias("max_value"),
        )
    )


def with_all_money_columns(stats_df: DataFrame) -> DataFrame:
    """Add zero-count rows for the money columns ``approx_money_stats`` omits on empty input."""
    return fill_missing_groups(
        stats_df, {"column_name": MONEY_COLUMNS}, ["n_missing", "n"]
    )


def compute_batch_shifts(staged: DataFrame, train: DataFrame) -> DataFrame:
    """Compute statistics per batch and money column.

    ``shift`` is the batch mean minus the training mean, in training standard deviations.
    """
    batch_stats = exact_summary(
        unpivot_money_columns(staged, ["batch_id"]),
        ["batch_id", "column_name"],
        {"median": 0.5},
    )
    train_stats = (
        unpivot_money_columns(train)
        .groupBy("column_name")
        .agg(avg("value").alias("train_mean"), stddev_samp("value").alias("train_std"))
    )
    shift = try_divide(col("mean") - col("train_mean"), col("train_std"))
    return batch_stats.join(broadcast(train_stats), "column_name", "left").select(
        "batch_id", "column_name", "n", "mean", "std", "median", shift.alias("shift")
    )


def compute_money_drift(train: DataFrame, streamed: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance of streamed from training data per money column."""
    combined_df = union_with_source(
        {
            "train": train.select(*MONEY_COLUMNS),
            "streamed": streamed.select(*MONEY_COLUMNS),
        },
        "dataset",
    )
    distances = compute_ks_distance(
        unpivot_money_columns(combined_df, ["dataset"]),
        ["column_name"],
        col("dataset") == "train",
    ).withColumnsRenamed({"n_first": "n_train", "n_second": "n_streamed"})
    return fill_missing_groups(
        distances, {"column_name": MONEY_COLUMNS}, ["n_train", "n_streamed"]
    )


def category_distribution(
    datasets: Mapping[str, DataFrame], column: str = "type"
) -> DataFrame:
    """Compute the row count, share of rows and fraud rate of each category in each dataset."""
    combined_df = union_with_source(
        {name: df.select(column, LABEL) for name, df in datasets.items()}, "dataset"
    )
    counts = checkpoint(
        combined_df.groupBy("dataset", column).agg(
            *row_and_fraud_counts(), count_if(is_labelled()).alias("n_labelled")
        )
    )
    dataset_totals = counts.groupBy("dataset").agg(
        F.sum("n_rows").alias("dataset_rows")
    )
    return counts.join(broadcast(dataset_totals), "dataset").select(
        "dataset",
        column,
        "n_rows",
        (col("n_rows") / col("dataset_rows")).alias("share"),
        "n_frauds",
        try_divide("n_frauds", "n_labelled").alias("fraud_rate"),
    )
