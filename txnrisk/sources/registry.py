"""Versioned model registry.

The versions table is append-only, and the highest version is current. Appending a row therefore
atomically promotes one model and archives the previous one, so exactly one is always current.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    row_number,
    when,
)

from txnrisk.models.recipes import model_from_trees
from txnrisk.models.trees import LEAF, count_leaves, trees_from_nodes
from txnrisk.operators.frames import union_all
from txnrisk.operators.selection import model_name
from txnrisk.sources.tables import Table

VERSION_SCHEMA = {
    "version": "bigint",
    "run_id": "bigint",
    "created_at": "timestamp_ntz",
    "max_depth": "int",
    "pos_weight": "int",
}
_VERSION_LISTING_SCHEMA = {
    **VERSION_SCHEMA,
    "pos_weight": "double",
    "n_trees": "bigint",
    "name": "string",
}
TREE_NODE_SCHEMA = {
    "version": "bigint",
    "tree_no": "int",
    "node_no": "int",
    "feature": "string",
    "node_value": "double",
    "missing_left": "boolean",
}


class ModelRegistry:
    """Model versions stored under a root directory.

    A version with a ``run_id`` refers to the pipeline saved by that run. A version without one
    was trained externally, and its trees are stored as rows in ``tree_nodes``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self.versions = Table(
            spark, f"{root}/model_versions.parquet", _VERSION_LISTING_SCHEMA
        )
        self.tree_nodes = Table(spark, f"{root}/tree_nodes.parquet", TREE_NODE_SCHEMA)

    def current(self) -> Row:
        """Return the current model version."""
        version = self.versions.read().orderBy(desc("version")).first()
        if version is None:
            raise LookupError(
                f"no model is registered at {self._root}; train one first"
            )
        return version

    def history(self) -> list[Row]:
        """Return all versions in ascending order."""
        return sorted(self.versions.read().collect(), key=lambda row: row.version)

    def between(self, start: Column, end: Column) -> list[Row]:
        """Return the version current at time ``start`` and later versions created up to ``end``."""
        versions_df = self.versions.read().filter(col("created_at") <= end)
        start_version = (
            versions_df.filter(col("created_at") <= start)
            .agg(F.max("version"))
            .scalar()
        )
        in_range_df = versions_df.filter(
            col("version") >= coalesce(start_version, "version")
        )
        return sorted(in_range_df.collect(), key=lambda row: row.version)

    def load(self, version: Row) -> PipelineModel:
        """Load the model for a row returned by ``current``, ``history`` or ``between``."""
        if version.run_id is not None:
            return PipelineModel.load(self._pipeline_path(version.run_id))
        return model_from_trees(trees_from_nodes(self._nodes(version)))

    def load_current(self) -> PipelineModel:
        """Load the current model."""
        return self.load(self.current())

    def save(self, run_id: int, model: PipelineModel) -> None:
        """Save a run's model with its feature stages. It is not served until promoted."""
        if not self.versions.read().filter(col("run_id") == run_id).isEmpty():
            raise ValueError(
                f"the model of run {run_id} is a version and cannot be replaced"
            )
        model.write().overwrite().save(self._pipeline_path(run_id))

    def promote(self, runs_df: DataFrame) -> bool:
        """Register each unregistered run as the next version; return whether any were added.

        ``runs_df`` contains ``run_id``, ``created_at`` and, if known, the hyperparameters.
        """
        versions_df = self.versions.read()
        max_version = versions_df.agg(F.max("version")).first()[0] or 0
        next_version = lit(max_version).cast("bigint") + row_number().over(
            Window.orderBy("run_id")
        )
        metadata_columns = {"version": next_version, "name": model_name()}
        new_df = runs_df.join(versions_df, "run_id", "left_anti").withColumns(
            metadata_columns
        )
        return self.versions.record(
            union_all([versions_df.limit(0), new_df]), ["version"]
        )

    def restore(self, versions_df: DataFrame, nodes_df: DataFrame) -> None:
        """Overwrite the registry with exported version and tree node tables."""
        self.tree_nodes.replace(nodes_df)
        tree_counts_df = nodes_df.groupBy("version").agg(
            count_distinct("tree_no").alias("n_trees")
        )
        named_df = versions_df.withColumns({"run_id": lit(None), "name": model_name()})
        self.versions.replace(
            named_df.join(tree_counts_df, "version", "left").fillna({"n_trees": 0})
        )

    def listing(self) -> DataFrame:
        """Return all versions with a ``status`` of ``current`` or ``archived``."""
        versions_df = self.versions.read()
        is_current = col("version") == versions_df.agg(F.max("version")).scalar()
        return versions_df.withColumn(
            "status", when(is_current, "current").otherwise("archived")
        )

    def describe_current(self) -> DataFrame:
        """Return a one-row summary of the current version, its model size and archived versions."""
        current = self.current()
        n_trees, n_leaves = self._size(current)
        archived_version = when(col("version") < current.version, col("version"))
        return (
            self.versions.read()
            .filter(col("version") <= current.version)
            .agg(
                *(
                    max_by(name, "version").alias(name)
                    for name in VERSION_SCHEMA
                    if name != "run_id"
                ),
                lit(n_trees).cast("bigint").alias("n_trees"),
                lit(n_leaves).cast("bigint").alias("n_leaves"),
                count(archived_version).alias("n_archived"),
                F.max(archived_version).alias("previous_version"),
            )
        )

    def _nodes(self, version: Row) -> DataFrame:
        return self.tree_nodes.read().filter(col("version") == version.version)

    def _size(self, version: Row) -> tuple[int, int]:
        """Return the model's tree count and leaf count."""
        if version.run_id is None:
            count_exprs = count_distinct("tree_no"), count_if(col("feature") == LEAF)
            return tuple(self._nodes(version).agg(*count_exprs).first())
        trees = self.load(version).stages[-1].get_trees()
        return len(trees), sum(map(count_leaves, trees))

    def _pipeline_path(self, run_id: int) -> str:
        return f"{self._root}/pipelines/run_{run_id}"
