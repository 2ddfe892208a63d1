"""Publish labelled transactions to a topic.

A publication's name seeds the random sampling and is part of every message key, so a retry with
the same name sends identical messages, while a different name produces different ones.
"""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    from_json,
    lit,
    struct,
    to_json,
)

from txnrisk.functions.transactions import row_and_fraud_counts
from txnrisk.operators.frames import create_literal_df
from txnrisk.operators.messages import cut_into_messages, encode_messages
from txnrisk.operators.sampling import stratified_batches
from txnrisk.schema import MONEY_COLUMNS, to_ddl
from txnrisk.session import checkpoint
from txnrisk.sources.topics import Topic
from txnrisk.sources.workspace import Workspace

log = logging.getLogger(__name__)

BATCH_SIZES = (1000, 2000, 1000, 2000, 1000)
ROWS_PER_MESSAGE = 1000
# Each message is serialized, sent and parsed as a unit, so its size must be bounded.
MAX_ROWS_PER_MESSAGE = 50_000

# Keys hold message metadata, so a topic can be audited without deserializing any values.
_MESSAGE_KEY_SCHEMA = {
    "publication": "string",
    "message_no": "bigint",
    "n_rows": "bigint",
    "n_frauds": "bigint",
    "first_id": "bigint",
    "last_id": "bigint",
}


class Sent(NamedTuple):
    """Publication counts. ``n_nulled`` counts rows with an infinite monetary value sent as null."""

    n_rows: int
    n_frauds: int
    n_nulled: int


def _validate_batch_sizes(sizes: Sequence[int]) -> None:
    if not all(1 <= size <= MAX_ROWS_PER_MESSAGE for size in sizes):
        raise ValueError(
            f"a message holds 1 to {MAX_ROWS_PER_MESSAGE} rows, not {list(sizes)}"
        )


def _send_messages(rows: DataFrame, topic: Topic, name: str) -> None:
    messages = encode_messages(rows).withColumn("publication", lit(name))
    topic.send(
        messages.select(
            "message_no", to_json(struct(*_MESSAGE_KEY_SCHEMA)).alias("key"), "value"
        )
    )


def _report_publication(rows: DataFrame, name: str) -> Sent:
    has_infinity = array_contains(array(*map(F.abs, MONEY_COLUMNS)), math.inf)
    stats = Sent(*rows.agg(*row_and_fraud_counts(), count_if(has_infinity)).first())
    log.info(
        "Sent %s: %d transactions, %d frauds, %d with an infinity sent as null",
        name,
        *stats,
    )
    return stats


def publish_batches(
    pool: DataFrame, topic: Topic, name: str, sizes: Sequence[int] = BATCH_SIZES
) -> Sent:
    """Publish one message per batch size, each an independent stratified sample of the pool."""
    _validate_batch_sizes(sizes)
    sampled_batches = checkpoint(stratified_batches(pool, ["id"], sizes, seed=name))
    _send_messages(
        sampled_batches.withColumnRenamed("batch_no", "message_no"), topic, name
    )
    return _report_publication(sampled_batches, name)


def publish_table(
    rows: DataFrame, topic: Topic, name: str, rows_per_message: int = ROWS_PER_MESSAGE
) -> Sent:
    """Publish an entire table in ``id`` order, in chunks of ``rows_per_message`` rows."""
    _validate_batch_sizes([rows_per_message])
    _send_messages(cut_into_messages(rows, rows_per_message), topic, name)
    return _report_publication(rows, name)


def publish_from_pool(
    workspace: Workspace, topic: Topic, name: str, sizes: Sequence[int] = BATCH_SIZES
) -> Sent:
    """Publish batches from the workspace's stream set, unless ``name`` was already published."""
    publications = workspace.publications
    existing = publications.read().filter(col("publication") == name).first()
    if existing is not None:
        return Sent(existing.n_rows, existing.n_frauds, existing.n_nulled)
    stats = publish_batches(workspace.sets.read("stream"), topic, name, sizes)
    publications.append(
        create_literal_df(workspace.spark, [(name, *stats)], publications.layout)
    )
    return stats


def read_publication(topic: Topic, name: str) -> DataFrame:
    """Read a publication's messages from the topic, with their keys parsed into columns."""
    return (
        topic.read()
        .select(from_json("key", to_ddl(_MESSAGE_KEY_SCHEMA)).alias("key"), "value")
        .select("key.*", "value")
        .filter(col("publication") == name)
        .drop("publication")
    )
