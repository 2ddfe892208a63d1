"""Queries that publish labelled batches to a topic and read the topic as a table."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import messages
from txnrisk.plans import publish
from txnrisk.queries import shared_sql as sql
from txnrisk.session import new_scratch_path
from txnrisk.sources.snapshot import Snapshot
from txnrisk.sources.tables import overwrite_table
from txnrisk.sources.topics import FolderTopic


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the whole stream pool in messages of 1,000 rows, and read them back."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    publish.publish_table(Snapshot(spark, data_dir).stored_set("stream"), topic, "pool")
    return publish.read_publication(topic, "pool")


def publish_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish five stratified batches of the stream pool, one message each, and read them back."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    publish.publish_batches(
        Snapshot(spark, data_dir).stored_set("stream"), topic, "batches"
    )
    return publish.read_publication(topic, "batches").selectExpr(
        "int(message_no) AS batch_no", "n_rows", "n_frauds", "value"
    )


DECODE_MESSAGES_SQL = f"""
    SELECT message_id, decoded, if(decoded, len(row_list), NULL) AS n_rows,
           if(decoded, len(label_list), NULL) AS n_labels,
           if(decoded, len([l FOR l IN label_list IF l::VARCHAR = '1']), NULL) AS n_frauds
    FROM {sql.MESSAGES}"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each message's two JSON layers parse, with row, label and fraud counts."""
    inspected_df = messages.inspect_messages(Snapshot(spark, data_dir).topic().read())
    return inspected_df.select(
        "message_id", "decoded", "n_rows", "n_labels", "n_frauds"
    )


FLATTEN_MESSAGES_SQL = f"""
    SELECT row_number() OVER (ORDER BY message_id, pos) - 1 AS row_no, message_id, pos,
           {sql.NUMBERED_COLUMNS}
    FROM {sql.MESSAGE_ROWS}"""


def flatten_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the topic's retained messages into transactions, numbered in arrival order."""
    return messages.flatten_messages(Snapshot(spark, data_dir).topic().read())


MESSAGE_REJECTS_SQL = f"""
    SELECT message_id, reason, value FROM {sql.MESSAGES} WHERE reason IS NOT NULL"""


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages and their rejection reasons to a quarantine table."""
    inspected_df = messages.inspect_messages(Snapshot(spark, data_dir).topic().read())
    return overwrite_table(
        messages.rejected_messages(inspected_df), new_scratch_path(spark, "quarantine")
    )


POOL_COVERAGE_SQL = f"""
    SELECT coalesce(times, 0) AS times_received, count(*) AS n_rows,
           count(*) FILTER (isFraud = 1) AS n_frauds
    FROM stored_sets
    LEFT JOIN (SELECT id, count(*) AS times FROM {sql.MESSAGE_ROWS} GROUP BY id) USING (id)
    WHERE split = 'stream' GROUP BY times_received"""


def pool_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stream pool transactions by number of occurrences in the topic, including zero."""
    snapshot = Snapshot(spark, data_dir)
    received_df = messages.message_rows(
        messages.inspect_messages(snapshot.topic().read())
    )
    return messages.pool_coverage(snapshot.stored_set("stream"), received_df)
