"""Queries on promotion decisions, the model registry and the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txnrisk.functions.decisions import METRIC_COLUMNS
from txnrisk.operators.selection import build_display_names, rank_runs
from txnrisk.plans.status import build_inventory
from txnrisk.queries.quality import HOLDOUT_METRICS_SQL, holdout_metrics
from txnrisk.queries.scratch import create_empty_workspace
from txnrisk.sources.snapshot import Snapshot

_RANKED_RUNS = f"""(
    SELECT *, max(f1) OVER earlier AS champion_f1,
           arg_max(run_id, (f1, -run_id)) OVER earlier AS champion_run,
           CASE WHEN champion_f1 IS NULL THEN 'initial'
                WHEN f1 > champion_f1 THEN 'promoted' ELSE 'kept' END AS status
    FROM ({HOLDOUT_METRICS_SQL})
    WINDOW earlier AS (ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

CHAMPION_CHALLENGER_SQL = f"""
    SELECT run_id, champion_run, champion_f1, f1 AS challenger_f1, status = 'promoted' AS promoted
    FROM {_RANKED_RUNS} WHERE status <> 'initial'"""


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the champion at that time; promotion requires a strictly higher F1."""
    challengers_df = rank_runs(holdout_metrics(spark, data_dir)).filter(
        col("status") != "initial"
    )
    return challengers_df.select(
        "run_id",
        "champion_run",
        "champion_f1",
        col("f1").alias("challenger_f1"),
        (col("status") == "promoted").alias("promoted"),
    )


PROMOTE_MODEL_SQL = f"""
    SELECT *, if(version = max(version) OVER (), 'current', 'archived') AS status
    FROM (SELECT version, NULL::BIGINT AS run_id, created_at FROM model_versions
          UNION ALL
          SELECT (SELECT max(version) FROM model_versions) + row_number() OVER (ORDER BY run_id),
                 run_id, (SELECT max(scored_at) FROM holdout_scores s WHERE s.run_id = r.run_id)
          FROM {_RANKED_RUNS} r WHERE status = 'promoted')"""


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the promoted runs in a copy of the model registry and list all versions."""
    snapshot = Snapshot(spark, data_dir)
    registry = create_empty_workspace(spark).registry
    registry.restore(snapshot.table("model_versions"), snapshot.table("tree_nodes"))

    scores_df = snapshot.table("holdout_scores")
    end_times_df = scores_df.groupBy("run_id").agg(
        F.max("scored_at").alias("created_at")
    )
    promoted_df = rank_runs(holdout_metrics(spark, data_dir)).filter(
        col("status") == "promoted"
    )
    registry.promote(promoted_df.select("run_id").join(end_times_df, "run_id"))
    return registry.listing().select("version", "run_id", "created_at", "status")


RUN_LOG_SQL = f"""
    SELECT run_id, unnest(['Precision score', 'Recall score', 'F1 score']) AS metric,
           unnest(["precision", recall, f1]) AS value, status
    FROM {_RANKED_RUNS}"""


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each run's precision, recall, F1 and status to a run log, and read it back."""
    log = create_empty_workspace(spark).run_log
    log.append(
        rank_runs(holdout_metrics(spark, data_dir)).select(
            "run_id", "status", *METRIC_COLUMNS
        )
    )
    return log.entries.read()


CURRENT_MODEL_SQL = """
    SELECT version, created_at, max_depth, pos_weight, n_trees, n_leaves,
           count(*) OVER () - 1 AS n_archived,
           lag(version) OVER (ORDER BY version) AS previous_version
    FROM model_versions
    LEFT JOIN (SELECT version, count(DISTINCT tree_no) AS n_trees,
                      count(*) FILTER (feature = 'leaf') AS n_leaves
               FROM tree_nodes GROUP BY version) USING (version)
    ORDER BY version DESC LIMIT 1"""


def current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current model, its size and the versions it superseded."""
    current_df = Snapshot(spark, data_dir).registry().describe_current()
    return current_df.withColumn("pos_weight", col("pos_weight").cast("int"))


VERSION_LABEL_SQL = """
    SELECT *, count(*) OVER (PARTITION BY label) > 1 AS collides
    FROM (SELECT 'model' AS kind, version AS ref_id,
                 strftime(created_at, 'model_%Y%m%d_%H%M') AS label FROM model_versions
          UNION ALL
          SELECT 'batch', batch_id, strftime(max(staged_at), '%Y%m%d_%H%M_new_samples')
          FROM staged_rows GROUP BY batch_id)"""


def version_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model and batch display names, timestamped to the minute, and flag collisions."""
    snapshot = Snapshot(spark, data_dir)
    return build_display_names(
        snapshot.table("model_versions"), snapshot.table("staged_rows")
    )


STATE_INVENTORY_SQL = """
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY stored_at DESC, ref_id DESC) AS recency
    FROM (SELECT 'model' AS kind, version AS ref_id,
                 strftime(created_at, 'model_%Y%m%d_%H%M') AS name, created_at AS stored_at,
                 if(version = max(version) OVER (), 'current', 'archived') AS state,
                 (SELECT count(DISTINCT tree_no) FROM tree_nodes n WHERE n.version = v.version)
                     AS n_trees,
                 NULL::BIGINT AS n_rows, NULL::BIGINT AS n_frauds
          FROM model_versions v
          UNION ALL
          SELECT 'batch', batch_id, strftime(max(staged_at), '%Y%m%d_%H%M_new_samples'),
                 max(staged_at),
                 if(batch_id IN (SELECT batch_id FROM consumed_batches), 'used', 'pending'),
                 NULL, count(*), count(*) FILTER (isFraud = 1)
          FROM staged_rows GROUP BY batch_id)"""


def state_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the saved models and staged batches into a workspace and return its inventory."""
    read_table = Snapshot(spark, data_dir).table
    workspace = create_empty_workspace(spark)
    workspace.staging.restore(read_table("staged_rows"), read_table("consumed_batches"))
    workspace.registry.restore(read_table("model_versions"), read_table("tree_nodes"))
    return build_inventory(workspace)
