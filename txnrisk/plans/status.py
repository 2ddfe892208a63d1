"""Inventory of a workspace's models and staged batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from txnrisk.operators.frames import union_with_source
from txnrisk.sources.workspace import Workspace


def build_inventory(workspace: Workspace) -> DataFrame:
    """List every stored model and non-empty batch with its timestamped name, state and size.

    ``recency`` ranks the items of each kind, newest first. Reads only version and batch metadata,
    without scanning transactions or writing anything.
    """
    models = workspace.registry.listing().selectExpr(
        "version AS ref_id",
        "name",
        "created_at AS stored_at",
        "status AS state",
        "n_trees",
    )
    batches = (
        workspace.staging.listing()
        .filter("n_rows > 0")
        .selectExpr(
            "batch_id AS ref_id",
            "name",
            "staged_at AS stored_at",
            "state",
            "n_rows",
            "n_frauds",
        )
    )
    recency_window = Window.partitionBy("kind").orderBy(
        desc("stored_at"), desc("ref_id")
    )
    inventory = union_with_source({"model": models, "batch": batches}, "kind")
    return inventory.withColumn(
        "recency", row_number().over(recency_window).cast("bigint")
    )
