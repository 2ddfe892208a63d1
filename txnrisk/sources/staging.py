"""Stage labelled batches from the topic and track which ones model updates have consumed.

Staged rows are never moved. A batch is committed once it is in the batch manifest, and consumed
once it has a marker. Both metadata tables hold one row per batch, regardless of batch size.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    localtimestamp,
    when,
    xxhash64,
)

from txnrisk.functions.transactions import is_fraud, is_labelled
from txnrisk.operators.frames import create_literal_df, nans_to_nulls
from txnrisk.operators.selection import batch_name
from txnrisk.operators.training_sets import filter_by_batches
from txnrisk.schema import TRANSACTION_WITH_ID_SCHEMA
from txnrisk.session import checkpoint
from txnrisk.sources.tables import MICRO_BATCH, CompactingTable, PartitionedTable

CONSUMED_MARKER_SCHEMA = {"batch_id": "bigint", "update_run": "string"}
_BATCH_SCHEMA = {
    "batch_id": "bigint",
    MICRO_BATCH: "bigint",
    "name": "string",
    "staged_at": "timestamp_ntz",
    "n_rows": "bigint",
    "n_labelled": "bigint",
    "n_frauds": "bigint",
}
_STAGED_ROW_SCHEMA = {
    "staged_id": "bigint",
    "staged_at": "timestamp_ntz",
    "message_id": "bigint",
    "pos": "int",
    **TRANSACTION_WITH_ID_SCHEMA,
}


class Backlog(NamedTuple):
    """A point-in-time view of the staged batches.

    ``used`` stays a DataFrame because the number of consumed batches grows without bound.
    ``pending`` maps each pending batch id to its labelled row count, in ascending id order.
    """

    used: DataFrame
    pending: dict[int, int]


def create_batch_ids_df(spark: SparkSession, batch_ids: Iterable[int]) -> DataFrame:
    """Create a single-column DataFrame of ``batch_id`` values."""
    return create_literal_df(
        spark, [(batch_id,) for batch_id in batch_ids], {"batch_id": "bigint"}
    )


def _build_batch_entries(df: DataFrame, micro_batch_id: int | None) -> DataFrame:
    batch_stats_df = df.groupBy("batch_id").agg(
        F.max("staged_at").alias("staged_at"),
        count("staged_id").alias("n_rows"),
        count_if(is_labelled()).alias("n_labelled"),
        count_if(is_fraud()).alias("n_frauds"),
    )
    return batch_stats_df.withColumns(
        {"name": batch_name(), MICRO_BATCH: lit(micro_batch_id)}
    )


class StagingArea:
    """Staged batches stored under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._rows = PartitionedTable(
            spark, f"{root}/rows", _STAGED_ROW_SCHEMA, "batch_id"
        )
        self.batches = CompactingTable(spark, f"{root}/batches", _BATCH_SCHEMA)
        self.marks = CompactingTable(spark, f"{root}/consumed", CONSUMED_MARKER_SCHEMA)

    def stage(self, df: DataFrame, micro_batch_id: int) -> int:
        """Write a non-empty micro-batch of decoded rows as a pending batch and return its id.

        Rows are written before the manifest entry is committed. After a failure in between, a
        retry gets the same id and overwrites its partition; after the commit, a retry is a no-op.
        """
        matching_id = when(col(MICRO_BATCH) == micro_batch_id, col("batch_id"))
        existing_id, max_id = (
            self.batches.read().agg(F.max(matching_id), F.max("batch_id")).first()
        )
        if existing_id is not None:
            return existing_id

        batch_id = (max_id or 0) + 1
        metadata_columns = {
            "staged_id": xxhash64("message_id", "pos"),
            "staged_at": localtimestamp(),
        }
        partition = self._rows.part(batch_id)
        partition.replace(df.withColumns(metadata_columns))
        staged_df = partition.read().withColumn("batch_id", lit(batch_id))
        self.batches.append(_build_batch_entries(staged_df, micro_batch_id).coalesce(1))
        return batch_id

    def restore(self, staged_df: DataFrame, markers_df: DataFrame) -> None:
        """Overwrite the staging area with exported staged rows and consumed markers."""
        null_columns = {"message_id": lit(None), "pos": lit(None)}
        self._rows.whole.replace(
            nans_to_nulls(staged_df).withColumns(null_columns), ["batch_id"]
        )
        self.marks.replace(markers_df)
        # Include consumed batches with no rows in the manifest so their ids are not reused.
        self.batches.replace(
            _build_batch_entries(
                staged_df.unionByName(markers_df, allowMissingColumns=True), None
            )
        )

    def listing(self) -> DataFrame:
        """Return all batches with their name, counts and ``state`` (``used`` or ``pending``)."""
        consumed_df = (
            self.marks.read().select("batch_id", lit("used").alias("state")).distinct()
        )
        return (
            self.batches.read()
            .join(consumed_df, "batch_id", "left")
            .fillna({"state": "pending"})
        )

    def backlog(self) -> Backlog:
        """Return a point-in-time view of the consumed and pending batches."""
        batches_df = checkpoint(self.listing())
        is_consumed = col("state") == "used"
        pending_df = batches_df.filter(~is_consumed).select("batch_id", "n_labelled")
        return Backlog(
            batches_df.filter(is_consumed), dict(sorted(pending_df.collect()))
        )

    def read(self, batches_df: DataFrame | None = None) -> DataFrame:
        """Read the rows for each ``batch_id`` in ``batches_df``, or for all batches by default."""
        selected_batches_df = self.batches.read() if batches_df is None else batches_df
        return filter_by_batches(self._rows.read(), selected_batches_df)

    def mark_used(self, batches_df: DataFrame, update_run: str) -> bool:
        """Idempotently mark each ``batch_id`` as consumed; return whether any marker was added."""
        markers_df = (
            batches_df.select("batch_id")
            .distinct()
            .withColumn("update_run", lit(update_run))
        )
        return self.marks.record(markers_df, ["batch_id"])
