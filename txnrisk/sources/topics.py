"""Kafka and file-backed topics for labelled batches and scoring requests.

Both return rows matching ``MESSAGE_SCHEMA``. A message's ``key`` is its producer-assigned ID.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    localtimestamp,
    make_valid_utf8,
    octet_length,
    shiftleft,
)

from txnrisk.operators.frames import repartition_for_parallelism
from txnrisk.schema import MESSAGE_SCHEMA
from txnrisk.session import checkpoint
from txnrisk.sources.tables import Table

# A Kafka message ID packs the offset into this many low bits and the partition into the high bits.
_OFFSET_BITS = 48
_MESSAGES_PER_CORE = 1000
# The producer's default max.request.size, and an allowance for Kafka's per-record overhead.
_MAX_REQUEST_BYTES = 1 << 20
_RECORD_OVERHEAD_BYTES = 128


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    def stream(self) -> DataFrame:
        """Stream messages, starting from the earliest."""

    def send(self, messages: DataFrame) -> None:
        """Publish rows of ``key``, ``value`` and a unique, non-negative ``message_no``."""


class FolderTopic:
    """A topic backed by a directory of Parquet files instead of a broker."""

    def __init__(
        self, spark: SparkSession, path: str, bytes_per_batch: int | None = None
    ):
        self._table = Table(spark, path, MESSAGE_SCHEMA)
        self._bytes_per_batch = bytes_per_batch

    def read(self) -> DataFrame:
        """Read all messages as a batch DataFrame."""
        return repartition_for_parallelism(self._table.read(), ["message_id"])

    def stream(self) -> DataFrame:
        """Stream existing and new messages."""
        return self._table.stream("message_id", self._bytes_per_batch)

    def send(self, messages: DataFrame) -> None:
        """Append only messages with new keys, so retries do not create duplicates."""
        existing = self._table.read()
        next_id = existing.agg(F.max("message_id") + 1).first()[0] or 0
        metadata = {
            "message_id": col("message_no") + next_id,
            "sent_at": localtimestamp(),
        }
        self._table.append(
            messages.join(existing, "key", "left_anti").withColumns(metadata)
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``.

    Invalid UTF-8 sequences are replaced so that they cannot fail a streaming query.
    """
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("message_id"),
        col("timestamp").cast("timestamp_ntz").alias("sent_at"),
        *(
            make_valid_utf8(col(name).cast("string")).alias(name)
            for name in ("key", "value")
        ),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector, e.g. for security settings or rate limits.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        """Return the connector's read options. Even one Kafka partition is split across all cores."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def stream_options(self) -> dict[str, str]:
        """Return the read options with a rate limit that splits a backlog into micro-batches."""
        max_offsets = _MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return {"maxOffsetsPerTrigger": str(max_offsets), **self.read_options()}

    def write_options(self) -> dict[str, str]:
        """Return the connector's write options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self) -> DataFrame:
        """Stream messages, starting from the earliest."""
        records = self.spark.readStream.load(format="kafka", **self.stream_options())
        return from_kafka_records(records)

    def send(self, messages: DataFrame) -> None:
        """Publish messages with at-least-once delivery: task retries may produce duplicates.

        Nothing is sent if any message exceeds the producer's size limit.
        """
        records = checkpoint(messages.select("key", "value"))
        limit = int(self.options.get("kafka.max.request.size", _MAX_REQUEST_BYTES))
        record_size = (
            octet_length(concat_ws("", "key", "value")) + _RECORD_OVERHEAD_BYTES
        )
        if (largest_size := records.agg(F.max(record_size)).first()[0] or 0) > limit:
            raise ValueError(
                f"a message of {largest_size} bytes exceeds the limit of {limit}; "
                "send fewer rows in each, or raise kafka.max.request.size"
            )
        records.write.save(format="kafka", **self.write_options())


def open_topic(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> Topic:
    """The topic at ``kafka://host:port/name`` with these connector options, or else a folder."""
    if not location.startswith("kafka://"):
        return FolderTopic(spark, location)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/name, not {location}")
    return KafkaTopic(spark, servers, name, dict(options or {}))
