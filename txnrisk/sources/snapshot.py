"""A read-only export of a fraud system's data: a directory with a ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.operators.frames import repartition_for_parallelism
from txnrisk.schema import (
    EXTRACT_SCHEMA,
    MESSAGE_SCHEMA,
    TRANSACTION_WITH_ID_SCHEMA,
    REQUEST_SCHEMA,
)
from txnrisk.sources.registry import TREE_NODE_SCHEMA, VERSION_SCHEMA, ModelRegistry
from txnrisk.sources.staging import CONSUMED_MARKER_SCHEMA
from txnrisk.sources.tables import Table, read_with_schema
from txnrisk.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "raw_txns": EXTRACT_SCHEMA,
    "csv_lines": {"file_id": "bigint", "line_no": "bigint", "line": "string"},
    "stored_sets": {"split": "string", **TRANSACTION_WITH_ID_SCHEMA},
    "topic_messages": MESSAGE_SCHEMA,
    "staged_rows": {
        "staged_id": "bigint",
        "batch_id": "bigint",
        "staged_at": "timestamp_ntz",
        **TRANSACTION_WITH_ID_SCHEMA,
    },
    "consumed_batches": CONSUMED_MARKER_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "model_versions": VERSION_SCHEMA,
    "tree_nodes": TREE_NODE_SCHEMA,
    "holdout_labels": {"id": "bigint", "isFraud": "bigint"},
    "holdout_scores": {
        "run_id": "bigint",
        "id": "bigint",
        "probability": "double",
        "scored_at": "timestamp_ntz",
    },
    "fold_scores": {
        "search_id": "bigint",
        "max_depth": "int",
        "pos_weight": "int",
        "fold": "int",
        "id": "bigint",
        "isFraud": "bigint",
        "probability": "double",
    },
}


class Snapshot:
    """Reader for the tables in ``TABLE_SCHEMAS``. Each may be a single file or a directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if name not in self._opened:
            self._opened[name] = read_with_schema(
                self._spark, self.path(name), TABLE_SCHEMAS[name]
            )
        return self._opened[name]

    def stored_set(self, split: str) -> DataFrame:
        """Read the ``train``, ``test`` or ``stream`` split."""
        return self.table("stored_sets").filter(col("split") == split).drop("split")

    def topic(self) -> FolderTopic:
        """Return the topic of labelled batches."""
        return FolderTopic(self._spark, self.path("topic_messages"))

    def requests(self) -> DataFrame:
        """Read the scoring requests as a batch DataFrame."""
        return repartition_for_parallelism(self.table("score_requests"), ["request_id"])

    def request_stream(self) -> DataFrame:
        """Read the scoring requests as a streaming DataFrame."""
        return Table(self._spark, self.path("score_requests"), REQUEST_SCHEMA).stream(
            "request_id"
        )

    def registry(self) -> ModelRegistry:
        """Return the snapshot's model registry."""
        return ModelRegistry(self._spark, self._folder)
