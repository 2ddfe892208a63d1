"""Queries for stream ingestion and monitoring."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.profiling import with_all_money_columns
from txnrisk.queries import shared_sql as sql
from txnrisk.queries.scoring import STREAM_SCORE_SQL
from txnrisk.queries.scratch import create_empty_workspace
from txnrisk.schema import TRANSACTION_WITH_ID_SCHEMA
from txnrisk.session import new_scratch_path
from txnrisk.sources.snapshot import Snapshot
from txnrisk.streaming import monitors
from txnrisk.streaming.ingest import drain_topic


def _run_to_completion(summary: monitors.Summary) -> DataFrame:
    """Run the streaming summary over all available input and return its result table."""
    output_dir = new_scratch_path(summary.rows.sparkSession, "monitor")
    return monitors.monitor(summary, output_dir).report()


STREAM_INGEST_SQL = (
    f"SELECT message_id, pos, {sql.NUMBERED_COLUMNS} FROM {sql.MESSAGE_ROWS}"
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into pending batches, quarantine invalid messages and return staged rows."""
    workspace = create_empty_workspace(spark)
    drain_topic(workspace, Snapshot(spark, data_dir).topic())
    return workspace.staging.read().select(
        "message_id", "pos", *TRANSACTION_WITH_ID_SCHEMA
    )


STREAM_TOTALS_SQL = f"""
    SELECT (SELECT count(*) FROM topic_messages) AS n_messages,
           (SELECT count(reason) FROM {sql.MESSAGES}) AS n_rejected, count(*) AS n_rows,
           count(*) FILTER (isFraud = 1) AS n_frauds, avg(isFraud) AS fraud_rate
    FROM {sql.MESSAGE_ROWS}"""


def stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of the messages, transactions and frauds received."""
    return _run_to_completion(
        monitors.received_totals(Snapshot(spark, data_dir).topic().stream())
    )


STREAM_WINDOW_TOTALS_SQL = f"""
    SELECT time_bucket(INTERVAL 10 MINUTE, sent_at) AS window_start,
           count(DISTINCT message_id) AS n_messages, count(reason) AS n_rejected,
           count(pos) AS n_rows, count(*) FILTER (isFraud = 1) AS n_frauds,
           coalesce(sum(amount), 0) AS total_amount
    FROM (SELECT message_id, sent_at, reason FROM {sql.MESSAGES})
    LEFT JOIN {sql.MESSAGE_ROWS} USING (message_id, sent_at) GROUP BY window_start"""


def stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate labelled data volume in ten-minute tumbling windows (the update interval)."""
    return _run_to_completion(
        monitors.arrivals(Snapshot(spark, data_dir).topic().stream())
    )


def stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute money column statistics incrementally, without retaining the input rows."""
    profile = monitors.money_profile(Snapshot(spark, data_dir).topic().stream())
    return with_all_money_columns(_run_to_completion(profile))


STREAM_METRICS_SQL = f"""
    SELECT sent_at::DATE AS sent_date, {sql.CONFUSION}, {sql.QUALITY}
    FROM {sql.build_scoring_subquery(f"FROM {sql.MESSAGE_ROWS}")} GROUP BY sent_date"""


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily classification metrics for the current model on the labelled stream."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = new_scratch_path(spark, "monitor")
    messages_df = snapshot.topic().stream()
    registry = snapshot.registry()
    return monitors.monitor_model(
        monitors.daily_quality, messages_df, registry, output_dir
    ).report()


STREAM_ALERT_COUNTS_SQL = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
           count(*) FILTER (status = 'rejected') AS n_rejected,
           count(*) FILTER (unseen_type) AS n_unseen, count(*) FILTER ({sql.FLAGGED}) AS n_flagged,
           avg(probability) AS mean_probability
    FROM score_requests JOIN ({STREAM_SCORE_SQL}) USING (request_id) GROUP BY hour_start"""


def stream_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, rejections, unseen types and alerts per hour in the scoring stream."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = new_scratch_path(spark, "monitor")
    requests_df = snapshot.request_stream()
    registry = snapshot.registry()
    return monitors.monitor_model(
        monitors.request_traffic, requests_df, registry, output_dir
    ).report()
