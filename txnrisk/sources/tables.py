"""Parquet table abstractions with retry-safe write operations.

Each table supports one writer at a time. Paths may be on any file system that Spark supports.
"""

import bisect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct

from txnrisk.operators.frames import create_literal_df, repartition_for_parallelism
from txnrisk.schema import ColumnTypes, conform_to_schema, to_ddl
from txnrisk.session import checkpoint

MICRO_BATCH = "micro_batch"
# Number of small writes after which a table is compacted.
COMPACT_AFTER = 100

_BATCH_BYTES_PER_CORE = 256 << 20
_COMPACTED_BATCH_ID = -1


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists, using the session's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf).exists(hadoop_path)


def read_with_schema(spark: SparkSession, path: str, layout: ColumnTypes) -> DataFrame:
    """Read an external Parquet table and cast its columns to the declared types.

    Missing columns are not filled with nulls, so a downstream step that needs one fails with an
    error naming the column.
    """
    df = spark.read.parquet(path)
    columns_to_cast = [
        name for name, dtype in df.dtypes if layout.get(name, dtype) != dtype
    ]
    return df.withColumns(
        {name: col(name).cast(layout[name]) for name in columns_to_cast}
    )


def _create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that forces a static overwrite and a ``_SUCCESS`` marker in any session."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory with a declared schema. Reads as empty until first written."""

    spark: SparkSession
    path: str
    layout: ColumnTypes

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        if not path_exists(self.spark, self.path):
            return create_literal_df(self.spark, [], self.layout)
        return (
            self.spark.read.schema(to_ddl(self.layout))
            .parquet(self.path)
            .select(*self.layout)
        )

    def stream(self, key: str, bytes_per_batch: int | None = None) -> DataFrame:
        """Stream existing and new files, repartitioning by ``key`` if the table is small.

        A backlog is split into micro-batches, sized by default to fit in cluster memory.
        """
        cores = self.spark.sparkContext.defaultParallelism
        max_bytes = bytes_per_batch or _BATCH_BYTES_PER_CORE * cores
        reader = self.spark.readStream.schema(to_ddl(self.layout)).option(
            "maxBytesPerTrigger", max_bytes
        )
        # A glob pattern allows the path to be a single file, or not to exist yet.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        stream_df = reader.parquet(f"{parent}{slash}{{{name}}}")
        return repartition_for_parallelism(stream_df, [key], sized_like=self.read())

    def is_complete(self) -> bool:
        """Check whether the last ``replace`` completed successfully."""
        return path_exists(self.spark, f"{self.path}/_SUCCESS")

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``."""
        writer = _create_overwrite_writer(conform_to_schema(df, self.layout, self.path))
        writer.parquet(self.path, partitionBy=list(partition_by) or None)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        conform_to_schema(df, self.layout, self.path).write.mode("append").parquet(
            self.path
        )

    def record(self, entries: DataFrame, keys: Sequence[str]) -> bool:
        """Insert metadata entries with new keys, and return whether any were inserted.

        The entries are written as a single file so that the insert is atomic.
        """
        new_entries = checkpoint(entries.join(self.read(), list(keys), "left_anti"))
        if new_entries.isEmpty():
            return False
        self.append(new_entries.coalesce(1))
        return True


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, dict(df.dtypes))
    table.replace(df)
    return table.read()


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by ``column``. Each partition can be overwritten independently."""

    spark: SparkSession
    path: str
    layout: ColumnTypes
    column: str = MICRO_BATCH
    column_type: str = "bigint"

    @property
    def whole(self) -> Table:
        """The full table, including the partition column."""
        return Table(
            self.spark, self.path, {self.column: self.column_type, **self.layout}
        )

    def part(self, value: int | str) -> Table:
        """Return a single partition. Reading it does not list or scan the others."""
        return Table(self.spark, f"{self.path}/{self.column}={value}", self.layout)

    def read(self) -> DataFrame:
        """Read all partitions."""
        return self.whole.read()


def _generation_path(path: str, generation: int) -> str:
    return f"{path}-{generation}" if generation else path


def _find_latest_generation(is_complete: Callable[[int], bool]) -> int:
    """Return the latest complete generation, counting from 1, or 0 if there is none."""
    upper_bound = 1
    while is_complete(upper_bound):
        upper_bound *= 2
    return bisect.bisect(range(1, upper_bound), False, key=lambda n: not is_complete(n))


@dataclass(frozen=True)
class CompactingTable:
    """A metadata ``Table`` that compacts small files to keep the file count bounded.

    When there are too many files, they are compacted into a new generation directory. Older
    generations are retained for in-flight readers but are never reopened.
    """

    spark: SparkSession
    path: str
    layout: ColumnTypes

    def read(self) -> DataFrame:
        """Read all entries."""
        return self._generation(self._latest()).read()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._generation(self._latest()).replace(df)

    def append(self, df: DataFrame) -> None:
        """Append entries, compacting first if needed."""
        self._compacted().append(df)

    def record(self, entries: DataFrame, keys: Sequence[str]) -> bool:
        """Atomically insert entries with new keys, and return whether any were inserted."""
        return self._compacted().record(entries, keys)

    def _generation(self, generation: int) -> Table:
        return Table(self.spark, _generation_path(self.path, generation), self.layout)

    def _latest(self) -> int:
        return _find_latest_generation(lambda n: self._generation(n).is_complete())

    def _compacted(self) -> Table:
        generation = self._latest()
        entries = self._generation(generation).read()
        if len(entries.inputFiles()) > COMPACT_AFTER:
            generation += 1
            self._generation(generation).replace(entries.repartition(1))
        return self._generation(generation)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table for streaming upserts.

    Each micro-batch writes only changed rows, and reads return the latest row per key. Periodic
    compaction into a new generation bounds the number of partitions to read. Older data is never
    rewritten, so an interruption cannot cause data loss.
    """

    spark: SparkSession
    path: str
    layout: ColumnTypes
    keys: Sequence[str]

    @property
    def changes(self) -> PartitionedTable:
        """The current generation's compacted snapshot and all subsequent changes."""
        return self._generation(self._latest())

    def upsert(self, df: DataFrame, micro_batch_id: int) -> None:
        """Insert or update rows by key."""
        next_generation = self._latest() + 1
        if micro_batch_id >= next_generation * COMPACT_AFTER:
            self._generation(next_generation).part(_COMPACTED_BATCH_ID).replace(
                self.read(before=micro_batch_id)
            )
        self.changes.part(micro_batch_id).replace(df)

    def add(self, increments: DataFrame, micro_batch_id: int) -> None:
        """Idempotently add a micro-batch's increments to the running totals per key."""
        combined = increments.withColumn("_changed", lit(True)).unionByName(
            self.read(before=micro_batch_id), allowMissingColumns=True
        )
        sums = (
            F.sum(name).alias(name) for name in self.layout if name not in self.keys
        )
        totals = combined.groupBy(*self.keys).agg(
            bool_or("_changed").alias("_changed"), *sums
        )
        self.upsert(totals.filter("_changed"), micro_batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally only from micro-batches prior to ``before``."""
        changes = self.changes.read()
        if before is not None:
            changes = changes.filter(col(MICRO_BATCH) < before)
        values = struct(*(name for name in self.layout if name not in self.keys))
        latest = max_by(values, MICRO_BATCH).alias("latest")
        return changes.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")

    def _generation(self, generation: int) -> PartitionedTable:
        return PartitionedTable(
            self.spark, _generation_path(self.path, generation), self.layout
        )

    def _latest(self) -> int:
        return _find_latest_generation(
            lambda n: self._generation(n).part(_COMPACTED_BATCH_ID).is_complete()
        )
