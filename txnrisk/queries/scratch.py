"""Scratch workspaces for queries that write data."""

from pyspark.sql import SparkSession

from txnrisk.plans.restore import restore_workspace
from txnrisk.session import new_scratch_path
from txnrisk.sources.snapshot import Snapshot
from txnrisk.sources.workspace import Workspace


def create_empty_workspace(spark: SparkSession) -> Workspace:
    """Create an empty workspace in a new scratch directory."""
    return Workspace(spark, new_scratch_path(spark, "workspace"))


def restored_workspace(
    spark: SparkSession, data_dir: str, with_staged: bool = True
) -> Workspace:
    """Create a workspace and restore its state from the snapshot."""
    workspace = create_empty_workspace(spark)
    restore_workspace(workspace, Snapshot(spark, data_dir), with_staged)
    return workspace
