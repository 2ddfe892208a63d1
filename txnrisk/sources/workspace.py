"""Workspace directory for state shared between jobs."""

from pyspark.sql import SparkSession

from txnrisk.models.tuning import FOLD_RESULT
from txnrisk.sources.registry import ModelRegistry
from txnrisk.sources.run_log import RunLog
from txnrisk.sources.sets import SplitStore
from txnrisk.sources.staging import StagingArea
from txnrisk.sources.tables import PartitionedTable, Table


class Workspace:
    """Persistent state for one fraud model's jobs, under a single root on shared storage.

    Jobs may run concurrently, with at most one training job and one job of each other type at a
    time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.sets = SplitStore(spark, self.path("sets"))
        self.staging = StagingArea(spark, self.path("staging"))
        self.registry = ModelRegistry(spark, self.path("models"))
        self.run_log = RunLog(spark, self.path("run_log"))
        # The pending batches that each run read.
        self.run_batches = PartitionedTable(
            spark, self.path("run_batches"), {"batch_id": "bigint"}, "run_id"
        )
        # Hyperparameter search results per run, candidate and fold.
        self.searches = PartitionedTable(
            spark, self.path("searches"), FOLD_RESULT, "run_id"
        )
        # Counts sent per publication, and the outcome of each received message.
        self.publications = Table(
            spark,
            self.path("publications"),
            {"publication": "string"}
            | dict.fromkeys(["n_rows", "n_frauds", "n_nulled"], "bigint"),
        )
        self.receipts = PartitionedTable(
            spark,
            self.path("receipts"),
            {"message_id": "bigint", "accepted": "boolean"},
        )
        self.rejected_messages = PartitionedTable(
            spark,
            self.path("quarantine/messages"),
            {"message_id": "bigint", "reason": "string", "value": "string"},
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self.root}/{name}"
