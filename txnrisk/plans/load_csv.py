"""Incrementally load CSV files into a typed table, ingesting each file only once."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from txnrisk.operators.csv_lines import (
    accepted_lines,
    parse_lines,
    read_headers,
    rejected_lines,
)
from txnrisk.operators.lookup import join_lookup
from txnrisk.operators.ordering import running_totals
from txnrisk.schema import EXTRACT_SCHEMA, RAW_TRANSACTION_SCHEMA
from txnrisk.session import checkpoint
from txnrisk.sources.csv_files import list_files, scan_files
from txnrisk.sources.tables import PartitionedTable, Table

FILES_PER_LOAD = 10_000

_FILE_SCHEMA = {
    "load_id": "bigint",
    "n_columns": "int",
    "absent": "string",
    "n_extra": "int",
    "usable": "boolean",
    "in_order": "boolean",
    "data_lines": "bigint",
}
_LINE_SCHEMA = {
    "line_no": "bigint",
    **RAW_TRANSACTION_SCHEMA,
    "reason": "string",
    "line": "string",
}


class CsvIngestStore:
    """Store for the transactions, rejected lines and header reports of ingested CSV files.

    A load writes its lines first, then commits by appending to the ``files`` manifest. Only
    committed loads are visible, and an interrupted load is overwritten by the next one.
    """

    def __init__(self, spark: SparkSession, root: str, file_id_type: str = "string"):
        self._spark = spark
        file_id_field = {"file_id": file_id_type}
        self.files = Table(spark, f"{root}/files", {**file_id_field, **_FILE_SCHEMA})
        self._lines = PartitionedTable(
            spark,
            f"{root}/lines",
            {**file_id_field, **_LINE_SCHEMA, "outcome": "string"},
            "load_id",
        )

    def load_files(self, paths: str | list[str]) -> None:
        """Ingest new files at the given paths without opening previously loaded files."""
        new_files = list_files(self._spark, paths).join(
            self.files.read(), "file_id", "left_anti"
        )
        file_ids = (row.file_id for row in checkpoint(new_files).toLocalIterator())
        while file_batch := list(itertools.islice(file_ids, FILES_PER_LOAD)):
            self.load(*scan_files(self._spark, paths, only=file_batch))

    def load(self, lines: DataFrame, headers: DataFrame | None = None) -> None:
        """Ingest new files from a DataFrame of ``file_id``, ``line_no`` and ``line``.

        One pass reads the ``headers``, unless they are provided. A second parses the lines and
        writes accepted and quarantined lines to separate partitions.
        """
        headers = read_headers(lines) if headers is None else headers
        headers = checkpoint(headers.join(self.files.read(), "file_id", "left_anti"))
        if headers.isEmpty():
            return
        load_id = self._last_load() + 1
        outcome = when(col("reason").isNull(), "accepted").otherwise("quarantined")
        parsed = parse_lines(lines, headers).withColumn("outcome", outcome)
        self._lines.part(load_id).replace(parsed, partition_by=["outcome"])
        self.files.append(headers.withColumn("load_id", lit(load_id)).repartition(1))

    def transactions(self) -> DataFrame:
        """Return the accepted lines as typed rows with the raw column names."""
        return accepted_lines(self._read("accepted"))

    def rejects(self) -> DataFrame:
        """Return the quarantined lines with their file, line number and rejection reason."""
        return rejected_lines(self._read("quarantined"))

    def as_extract(self) -> DataFrame:
        """Combine all transactions into a single extract.

        ``line_no`` is offset to continue across files in ``file_id`` order. Assumes that each
        file's lines are numbered consecutively from 1.
        """
        line_count = col("data_lines") + 1
        offsets = running_totals(
            self.files.read(), "file_id", {"end": line_count}
        ).select("file_id", (col("end") - line_count).alias("start"))
        joined = join_lookup(self.transactions(), checkpoint(offsets), ["file_id"])
        return joined.withColumn("line_no", col("start") + col("line_no")).select(
            *EXTRACT_SCHEMA
        )

    def _last_load(self) -> int:
        return self.files.read().agg(F.max("load_id")).first()[0] or 0

    def _read(self, outcome: str) -> DataFrame:
        is_committed = col("load_id") <= self._last_load()
        return self._lines.read().filter(is_committed & (col("outcome") == outcome))
