"""Append-only log of training runs, with one row per run and metric."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from txnrisk.operators.frames import create_literal_df
from txnrisk.sources.tables import CompactingTable

# Maps each metric column to its logged name and SQL type.
METRICS = {
    "f1": ("F1 score", "double"),
    "precision": ("Precision score", "double"),
    "recall": ("Recall score", "double"),
    "base_rows": ("Number of samples used for original model", "bigint"),
    "new_rows": ("Number of new samples used for updated model", "bigint"),
    "train_rows": ("Train size", "bigint"),
    "used_rows": ("Rows of used batches", "bigint"),
    "pending_rows": ("Rows of pending batches", "bigint"),
    "sample_rows": ("Sample size", "bigint"),
    "test_rows": ("Test size", "bigint"),
    "stream_rows": ("Stream pool size", "bigint"),
    "train_fraud_rate": ("Train fraud rate", "double"),
    "sample_fraud_rate": ("Sample fraud rate", "double"),
    "search_f1": ("Best search F1 score", "double"),
    "search_precision": ("Best search precision score", "double"),
    "search_recall": ("Best search recall score", "double"),
    "search_average_precision": ("Best search average precision", "double"),
    "max_depth": ("Maximum depth", "int"),
    "pos_weight": ("Fraud weight", "double"),
    "n_trees": ("Number of trees", "int"),
    "learning_rate": ("Learning rate", "double"),
    "balance_features": ("Balance features", "boolean"),
    "tp": ("True positives", "bigint"),
    "fp": ("False positives", "bigint"),
    "fn": ("False negatives", "bigint"),
    "tn": ("True negatives", "bigint"),
    "champion_f1": ("Champion F1 score", "double"),
    "champion_precision": ("Champion precision score", "double"),
    "champion_recall": ("Champion recall score", "double"),
}
_METRIC_NAME_BY_COLUMN = {column: name for column, (name, _) in METRICS.items()}
_ENTRY_SCHEMA = {
    "run_id": "bigint",
    "metric": "string",
    "value": "double",
    "status": "string",
}


class RunLog:
    """Each run's metrics and status: ``initial``, ``promoted`` or ``kept`` (champion retained)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.entries = CompactingTable(spark, path, _ENTRY_SCHEMA)

    def append(self, runs_df: DataFrame) -> None:
        """Append runs not yet logged. Expects ``run_id``, ``status`` and any metric columns."""
        metric_columns = [
            col(name).cast("double").alias(_METRIC_NAME_BY_COLUMN[name])
            for name in runs_df.columns
            if name in _METRIC_NAME_BY_COLUMN
        ]
        entries_df = runs_df.unpivot(
            ["run_id", "status"], metric_columns, "metric", "value"
        )
        self.entries.record(entries_df.dropna(subset=["value"]), ["run_id"])

    def log_run(
        self, run_id: int, status: str, metrics: Mapping[str, float | None]
    ) -> None:
        """Log a single run unless it is already logged. Metrics set to ``None`` are skipped."""
        entries = [
            (run_id, _METRIC_NAME_BY_COLUMN[name], float(value), status)
            for name, value in metrics.items()
            if value is not None
        ]
        self.entries.record(
            create_literal_df(self._spark, entries, _ENTRY_SCHEMA), ["run_id"]
        )

    def runs(self) -> DataFrame:
        """Pivot to one row per run with its status and a column per metric (null if not logged)."""
        metric_columns = [
            expr(
                f"CAST(max(value) FILTER (WHERE metric = '{name}') AS {dtype}) AS {column}"
            )
            for column, (name, dtype) in METRICS.items()
        ]
        return self.entries.read().groupBy("run_id", "status").agg(*metric_columns)

    def latest(self) -> Row | None:
        """Return the row from ``runs`` with the highest id, or ``None`` if the log is empty."""
        return self.runs().orderBy(desc("run_id")).first()

    def next_run_id(self) -> int:
        """Return the id to assign to the next run."""
        return (self.entries.read().agg(F.max("run_id")).first()[0] or 0) + 1
