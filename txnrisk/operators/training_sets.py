"""Training set construction and size statistics."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
    width_bucket,
    xxhash64,
)

from txnrisk.functions.transactions import (
    class_weight,
    is_labelled,
    row_and_fraud_counts,
)
from txnrisk.operators.frames import (
    nans_to_nulls,
    union_with_source,
    union_all,
    fill_missing_groups,
)
from txnrisk.operators.lookup import join_lookup
from txnrisk.operators.ordering import running_totals
from txnrisk.operators.sampling import to_exact_fraction
from txnrisk.schema import FEATURES, LABEL, SPLIT_NAMES
from txnrisk.session import checkpoint

Hook = Callable[[DataFrame], DataFrame]

# Unique key of a training row. Transaction ids can repeat, as one may be staged many times.
TRAINING_KEY = ("source", "row_key")

_BATCH_RANGES = 32


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged. This is the default hook."""
    return rows


def complete_rows(rows: DataFrame) -> DataFrame:
    """Drop rows with any missing feature. Intended for use as a hook."""
    return rows.dropna(subset=list(FEATURES))


def apply_hook(datasets: Mapping[str, DataFrame], hook: Hook) -> dict[str, DataFrame]:
    """Apply the hook to each dataset separately, so rows cannot leak between datasets."""
    return {name: rows.transform(hook) for name, rows in datasets.items()}


def with_consumption_status(staged: DataFrame, consumed: DataFrame) -> DataFrame:
    """Add ``source``: ``used`` if an update has consumed the row's batch, else ``pending``."""
    consumed_batches = (
        consumed.select("batch_id").distinct().withColumn("source", lit("used"))
    )
    return join_lookup(staged, consumed_batches, ["batch_id"], "left").fillna(
        {"source": "pending"}
    )


def filter_by_batches(staged: DataFrame, batches: DataFrame) -> DataFrame:
    """Return staged rows whose ``batch_id`` is in ``batches``, which is evaluated more than once.

    A few range predicates covering the ids are pushed down to prune other batches' partitions
    or row groups, while keeping the query plan small for any number of ids.
    """
    batch_id = col("batch_id")
    ids = batches.select("batch_id").distinct()
    min_id, max_id = (
        ids.agg(agg_fn(batch_id).cast("double")).scalar() for agg_fn in (F.min, F.max)
    )
    ranges = (
        ids.withColumn(
            "range", width_bucket(batch_id, min_id, max_id + 1, _BATCH_RANGES)
        )
        .groupBy("range")
        .agg(F.min(batch_id), F.max(batch_id), count("*"))
        .collect()
    )
    predicate = " OR ".join(
        f"batch_id BETWEEN {first} AND {last}" for _, first, last, _ in ranges
    )
    rows = staged.filter(predicate or "false")
    if all(last - first + 1 == n_ids for _, first, last, n_ids in ranges):
        return rows
    return join_lookup(rows, ids, ["batch_id"])


def pending_rows(staged: DataFrame, consumed: DataFrame) -> DataFrame:
    """Return rows that no update has consumed. Only ``batch_id`` is read from consumed batches."""
    pending_batches = (
        staged.select("batch_id").distinct().join(consumed, "batch_id", "left_anti")
    )
    return filter_by_batches(staged, checkpoint(pending_batches))


def batch_states(staged: DataFrame, consumed: DataFrame, update_run: str) -> DataFrame:
    """Return the state, consumption record count and row count of each batch in either table.

    ``newly_used`` flags batches that were consumed only by ``update_run``.
    """
    consumption_stats = consumed.groupBy("batch_id").agg(
        lit("used").alias("state"),
        count("*").alias("n_marks"),
        bool_and(col("update_run") == update_run).alias("newly_used"),
    )
    row_counts = staged.groupBy("batch_id").agg(count("*").alias("n_rows"))
    return consumption_stats.join(row_counts, "batch_id", "full").fillna(
        {"state": "pending", "n_marks": 0, "newly_used": False, "n_rows": 0}
    )


def _with_training_key(rows: DataFrame, source: str, key_col: str) -> DataFrame:
    """Add the training key, falling back to a row hash if a hook has dropped the key column."""
    columns = rows.columns
    return rows.withColumns(
        {
            "source": col("source") if "source" in columns else lit(source),
            "row_key": col(key_col) if key_col in columns else xxhash64(*columns),
        }
    )


def build_training_set(base: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Union base and staged rows labelled 0 or 1, keeping duplicates, and add the training key.

    ``source`` is ``base`` or ``staged``, unless the input already has that column.
    """
    keyed_dfs = [_with_training_key(base, "base", "id")]
    if staged is not None:
        keyed_dfs.append(_with_training_key(staged, "staged", "staged_id"))
    return nans_to_nulls(union_all(keyed_dfs).filter(is_labelled()))


def with_fraud_rate(counts: DataFrame) -> DataFrame:
    """Add ``fraud_rate`` as ``n_frauds / n_rows``, or null when ``n_rows`` is zero."""
    return counts.withColumn("fraud_rate", try_divide("n_frauds", "n_rows"))


def group_sizes(rows: DataFrame, groups: Mapping[str, Sequence]) -> DataFrame:
    """Compute ``n_rows``, ``n_frauds`` and ``fraud_rate`` for each listed group, even if empty."""
    counts = rows.groupBy(*groups).agg(*row_and_fraud_counts())
    return with_fraud_rate(fill_missing_groups(counts, groups, ["n_rows", "n_frauds"]))


def set_sizes(splits: DataFrame, staged: DataFrame, consumed: DataFrame) -> DataFrame:
    """Compute the sizes of the stored splits, used and pending rows, and next training set."""
    labelled = with_consumption_status(staged, consumed).filter(is_labelled())
    rows = splits.select(col("split").alias("source"), LABEL).unionByName(
        labelled.select("source", LABEL)
    )
    is_training = col("source").isin("train", "used", "pending")
    set_names = when(is_training, array("source", lit("training"))).otherwise(
        array("source")
    )
    return group_sizes(
        rows.withColumn("set_name", explode(set_names)),
        {"set_name": (*SPLIT_NAMES, "used", "pending", "training")},
    )


def sample_fraud_rates(populations: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the size and fraud rate of each named population and of its ``in_sample`` rows."""
    scopes = when(col("in_sample"), lit(["population", "sample"]))
    rows = union_with_source(populations, "stage").withColumn(
        "scope", explode(scopes.otherwise(lit(["population"])))
    )
    return group_sizes(
        rows, {"stage": list(populations), "scope": ("population", "sample")}
    )


def hook_effects(
    datasets: Mapping[str, DataFrame], hooks: Mapping[str, Hook]
) -> DataFrame:
    """Count input rows, output rows and output frauds for each hook and dataset."""

    def count_output(hook: Hook) -> DataFrame:
        outputs = apply_hook(datasets, hook).items()
        return union_with_source(
            {name: rows.agg(*row_and_fraud_counts()) for name, rows in outputs},
            "set_name",
        )

    input_counts = count_output(unchanged).selectExpr("set_name", "n_rows AS rows_in")
    output_counts = union_with_source(
        {name: count_output(hook) for name, hook in hooks.items()}, "hook"
    )
    return output_counts.join(input_counts, "set_name").selectExpr(
        "hook", "set_name", "rows_in", "n_rows AS rows_out", "n_frauds AS frauds_out"
    )


def class_balance(rows: DataFrame, pos_weights: Sequence[int]) -> DataFrame:
    """Compute each class's row count, total weight and weight share for each fraud weight."""
    weight = col("total_weight")
    return (
        rows.groupBy(LABEL)
        .agg(count("*").alias("n_rows"))
        .select(explode(lit(list(pos_weights))).alias("pos_weight"), "*")
        .withColumn("total_weight", col("n_rows") * class_weight(col("pos_weight")))
        .withColumn(
            "weight_share",
            weight / F.sum(weight).over(Window.partitionBy("pos_weight")),
        )
    )


def get_step_quantile(rows: DataFrame, quantile: float) -> int | None:
    """Return the earliest step whose cumulative row share reaches ``quantile``, ignoring nulls."""
    step_counts = checkpoint(rows.dropna(subset=["step"]).groupBy("step").count())
    target_rank = math.ceil(
        to_exact_fraction(quantile) * (step_counts.agg(F.sum("count")).first()[0] or 0)
    )
    cumulative_counts = running_totals(step_counts, "step", {"so_far": col("count")})
    return (
        cumulative_counts.filter(col("so_far") >= target_rank)
        .agg(F.min("step"))
        .first()[0]
    )
