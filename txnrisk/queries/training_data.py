"""Queries on staged batches and the training set built from them and the base rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txnrisk.models.tuning import POS_WEIGHTS
from txnrisk.operators import training_sets
from txnrisk.operators.frames import nans_to_nulls
from txnrisk.queries import shared_sql as sql
from txnrisk.queries.scratch import create_empty_workspace
from txnrisk.schema import TRANSACTION_WITH_ID_SCHEMA
from txnrisk.sources.snapshot import Snapshot


def _staged_with_usage(snapshot: Snapshot) -> DataFrame:
    staged_df = snapshot.table("staged_rows")
    consumed_df = snapshot.table("consumed_batches")
    return training_sets.with_consumption_status(staged_df, consumed_df)


PENDING_SCAN_SQL = f"""
    SELECT staged_id, batch_id, {sql.NUMBERED_COLUMNS} FROM {sql.STAGED} WHERE source = 'pending'"""


def pending_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that no model update has consumed yet."""
    tables = map(Snapshot(spark, data_dir).table, ("staged_rows", "consumed_batches"))
    pending_df = training_sets.pending_rows(*tables)
    return nans_to_nulls(
        pending_df.select("staged_id", "batch_id", *TRANSACTION_WITH_ID_SCHEMA)
    )


UNION_TRAINING_SQL = f"""
    SELECT 'base' AS source, id AS row_key, NULL::BIGINT AS batch_id, {sql.NUMBERED_COLUMNS}
    FROM {sql.SETS} WHERE split = 'train'
    UNION ALL
    SELECT source, staged_id, batch_id, {sql.NUMBERED_COLUMNS}
    FROM {sql.STAGED} WHERE {sql.LABELLED}"""


def union_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the base rows with the consumed and pending batches to build the next training set."""
    snapshot = Snapshot(spark, data_dir)
    train_df = training_sets.build_training_set(
        snapshot.stored_set("train"), _staged_with_usage(snapshot)
    )
    return train_df.select(
        *training_sets.TRAINING_KEY, "batch_id", *TRANSACTION_WITH_ID_SCHEMA
    )


SET_COUNTS_SQL = f"""
    WITH members AS (
        SELECT split AS set_name, isFraud FROM stored_sets
        UNION ALL SELECT source, isFraud FROM {sql.STAGED} WHERE {sql.LABELLED}
        UNION ALL SELECT 'training', isFraud FROM ({UNION_TRAINING_SQL})
    )
    SELECT set_name, count(isFraud) AS n_rows, count(*) FILTER (isFraud = 1) AS n_frauds,
           n_frauds / nullif(n_rows, 0) AS fraud_rate
    FROM (SELECT unnest(['train', 'test', 'stream', 'used', 'pending', 'training']) AS set_name)
    LEFT JOIN members USING (set_name) GROUP BY set_name"""


def set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and fraud counts for each split, the staged data and the next training set."""
    table_names = ("stored_sets", "staged_rows", "consumed_batches")
    return training_sets.set_sizes(*map(Snapshot(spark, data_dir).table, table_names))


CLASS_WEIGHT_SQL = f"""
    SELECT *, total_weight / sum(total_weight) OVER (PARTITION BY pos_weight) AS weight_share
    FROM (SELECT pos_weight, isFraud, count(*) AS n_rows,
                 sum(if(isFraud = 1, pos_weight, 1))::DOUBLE AS total_weight
          FROM (SELECT isFraud, unnest([1, 9]) AS pos_weight FROM ({UNION_TRAINING_SQL}))
          GROUP BY pos_weight, isFraud)"""


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's class balance for each positive class weight in the search grid."""
    snapshot = Snapshot(spark, data_dir)
    train_df = training_sets.build_training_set(
        snapshot.stored_set("train"), snapshot.table("staged_rows")
    )
    return training_sets.class_balance(train_df, POS_WEIGHTS)


PREPROCESS_HOOK_SQL = f"""
    WITH members AS (
        SELECT split AS set_name, {sql.NUMBERED_COLUMNS} FROM {sql.SETS}
        UNION ALL SELECT 'new', {sql.NUMBERED_COLUMNS} FROM {sql.STAGED} WHERE source = 'pending'
    ), marked AS (
        SELECT set_name, isFraud, type IS NOT NULL AND list_count(
            [step, amount, oldBalanceOrig, newBalanceOrig, oldBalanceDest, newBalanceDest]) = 6
            AS complete
        FROM members
    ), expected AS (
        SELECT unnest(['default', 'complete']) AS hook, set_name
        FROM (SELECT unnest(['train', 'test', 'new']) AS set_name)
    )
    SELECT hook, set_name, count(complete) AS rows_in,
           count(complete) FILTER (hook = 'default' OR complete) AS rows_out,
           count(complete) FILTER ((hook = 'default' OR complete) AND isFraud = 1) AS frauds_out
    FROM expected LEFT JOIN marked USING (set_name) GROUP BY hook, set_name"""


def preprocess_hook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an update's input rows before and after the default and complete-rows-only hooks."""
    snapshot = Snapshot(spark, data_dir)
    datasets = {
        "train": snapshot.stored_set("train"),
        "test": snapshot.stored_set("test"),
        "new": pending_scan(spark, data_dir),
    }
    hooks = {
        "default": training_sets.unchanged,
        "complete": training_sets.complete_rows,
    }
    return training_sets.hook_effects(datasets, hooks)


ARCHIVE_BATCHES_SQL = """
    WITH batches AS (
        SELECT batch_id, coalesce(n_rows, 0) AS n_rows, coalesce(earlier, 0) AS earlier
        FROM (SELECT batch_id, count(*) AS n_rows FROM staged_rows GROUP BY batch_id)
        FULL JOIN (SELECT batch_id, count(*) AS earlier FROM consumed_batches GROUP BY batch_id)
        USING (batch_id)
    ), marked AS (
        SELECT *, earlier = 0 AND batch_id < max(batch_id) FILTER (earlier = 0) OVER () AS fresh
        FROM batches
    )
    SELECT batch_id, if(earlier > 0 OR fresh, 'used', 'pending') AS state,
           earlier + fresh::INT AS n_marks, fresh AS newly_used, n_rows
    FROM marked"""


def archive_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark an update's batches as consumed, simulate a retry, and return each batch's state.

    The latest pending batch is assumed to have arrived during the update, so it stays pending.
    """
    snapshot = Snapshot(spark, data_dir)
    update_run = "u-next"
    staged_df = snapshot.table("staged_rows")
    consumed_df = snapshot.table("consumed_batches")
    pending_df = (
        staged_df.select("batch_id")
        .distinct()
        .join(consumed_df, "batch_id", "left_anti")
    )
    processed_df = pending_df.filter(
        col("batch_id") < pending_df.agg(F.max("batch_id")).scalar()
    )

    staging = create_empty_workspace(spark).staging
    staging.marks.replace(consumed_df)
    for _ in range(2):
        staging.mark_used(processed_df, update_run)
    return training_sets.batch_states(staged_df, staging.marks.read(), update_run)
