"""Data profiling queries for the extract, the training set and the staged batches."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import profiling
from txnrisk.operators.extracts import filter_modelled_transactions, to_canonical
from txnrisk.operators.training_sets import filter_by_batches
from txnrisk.queries import shared_sql as sql
from txnrisk.schema import LABEL, MONEY_COLUMNS
from txnrisk.sources.snapshot import Snapshot

_MONEY = ", ".join(MONEY_COLUMNS)


def _unpivot_money_sql(relation: str) -> str:
    """Build a subquery that unpivots the money columns into ``x``, with non-finite values null."""
    return f"""(
    SELECT *, if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT *, unnest({list(MONEY_COLUMNS)}) AS column_name, unnest([{_MONEY}]) AS raw FROM {relation}))"""


def _summary_stats_sql(relation: str, group_col: str, group_values: str) -> str:
    statistics = {
        "mean": "avg(x)",
        "std": "stddev_samp(x)",
        "min_value": "min(x)",
        **{
            name: f"quantile_cont(x, {quantile})"
            for name, quantile in profiling.QUARTILES.items()
        },
        "max_value": "max(x)",
    }
    rounded_exprs = ", ".join(
        f"round_even({v} * 100, 0) / 100 AS {k}" for k, v in statistics.items()
    )
    return f"""
    SELECT {group_col}, column_name, count(x) AS n, {rounded_exprs}
    FROM (SELECT {group_col}, unnest({list(MONEY_COLUMNS)}) AS column_name FROM (SELECT unnest({group_values}) AS {group_col}))
    LEFT JOIN {_unpivot_money_sql(relation)} USING ({group_col}, column_name) GROUP BY {group_col}, column_name"""


def _union_datasets_sql(staged_relation: str) -> str:
    return f"""(
    SELECT 'train' AS dataset, type, isFraud, {_MONEY} FROM stored_sets WHERE split = 'train'
    UNION ALL SELECT 'streamed', type, isFraud, {_MONEY} FROM {staged_relation})"""


DESCRIBE_MONEY_SQL = _summary_stats_sql(
    f"{sql.EXTRACT} WHERE {sql.MODELLED}", LABEL, "[0, 1]::BIGINT[]"
)


def describe_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact money column statistics for modelled transactions, grouped by fraud label."""
    transactions_df = filter_modelled_transactions(
        Snapshot(spark, data_dir).table("raw_txns")
    )
    return profiling.describe_money(transactions_df, LABEL, [0, 1])


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the full extract's money columns in a single pass, with approximate quartiles."""
    transactions_df = to_canonical(Snapshot(spark, data_dir).table("raw_txns"))
    stats_df = profiling.approx_money_stats(transactions_df, rank_error=0.001)
    return profiling.with_all_money_columns(stats_df).drop("n_missing")


PROFILE_COMPARE_SQL = _summary_stats_sql(
    _union_datasets_sql(f"{sql.STAGED} WHERE source = 'used'"),
    "dataset",
    "['train', 'streamed']",
)


def profile_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact statistics of the training set and the consumed stream batches."""
    snapshot = Snapshot(spark, data_dir)
    consumed_df = filter_by_batches(
        snapshot.table("staged_rows"), snapshot.table("consumed_batches")
    )
    return profiling.compare_profiles(
        {"train": snapshot.stored_set("train"), "streamed": consumed_df}
    )


CATEGORY_PROFILE_SQL = f"""
    SELECT dataset, type, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share,
           count(*) FILTER (isFraud = 1) AS n_frauds,
           n_frauds / nullif(count(*) FILTER ({sql.LABELLED}), 0) AS fraud_rate
    FROM {_union_datasets_sql("staged_rows")} GROUP BY dataset, type"""


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction type's share and fraud rate in the training and streamed data."""
    snapshot = Snapshot(spark, data_dir)
    return profiling.category_distribution(
        {
            "train": snapshot.stored_set("train"),
            "streamed": snapshot.table("staged_rows"),
        }
    )


BATCH_PROFILE_SQL = f"""
    SELECT batch_id, column_name, n, mean, std, median, (mean - centre) / nullif(spread, 0) AS shift
    FROM (SELECT batch_id, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
                 quantile_cont(x, 0.5) AS median
          FROM {_unpivot_money_sql("staged_rows")} GROUP BY batch_id, column_name)
    LEFT JOIN (SELECT column_name, avg(x) AS centre, stddev_samp(x) AS spread
               FROM {_unpivot_money_sql("stored_sets WHERE split = 'train'")} GROUP BY column_name)
    USING (column_name)"""


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged batch against the training set, to detect anomalies before training."""
    snapshot = Snapshot(spark, data_dir)
    return profiling.compute_batch_shifts(
        snapshot.table("staged_rows"), snapshot.stored_set("train")
    )


DRIFT_DISTANCE_SQL = f"""
    WITH ranked AS (
        SELECT column_name,
               count(x) FILTER (dataset = 'train') OVER whole AS n_train,
               count(x) FILTER (dataset = 'streamed') OVER whole AS n_streamed,
               count(x) FILTER (dataset = 'train') OVER so_far AS train,
               count(x) FILTER (dataset = 'streamed') OVER so_far AS streamed
        FROM {_unpivot_money_sql(_union_datasets_sql("staged_rows"))}
        WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY x)
    )
    SELECT column_name, n_train, n_streamed,
           max(abs(train / nullif(n_train, 0) - streamed / nullif(n_streamed, 0))) AS distance
    FROM ranked GROUP BY ALL"""


def drift_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance of streamed from training data per money column."""
    snapshot = Snapshot(spark, data_dir)
    return profiling.compute_money_drift(
        snapshot.stored_set("train"), snapshot.table("staged_rows")
    )
