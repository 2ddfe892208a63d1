"""Helpers for seeding test workspaces with synthetic splits, batches and hard-coded models."""

from datetime import datetime

from tests.support import create_df, make_learnable_transactions
from txnrisk.models.recipes import model_from_trees
from txnrisk.schema import TRANSACTION_WITH_ID_SCHEMA
from txnrisk.sources.registry import TREE_NODE_SCHEMA, VERSION_SCHEMA

ALWAYS_NEGATIVE_TREE = [(1, "leaf", -2.0)]
PERFECT_TREE = [
    (1, "amount", 500.0),
    (2, "leaf", -2.0),
    (3, "type", 0.5),
    (6, "leaf", -2.0),
    (7, "leaf", 2.0),
]


def set_up_champion(workspace, nodes):
    """Write 100 training and 50 test rows, and register a single-tree champion as version 7."""
    spark = workspace.spark
    rows = make_learnable_transactions(range(1000, 1100), split="train")
    rows += make_learnable_transactions(range(2000, 2050), split="test")
    workspace.sets.replace(
        create_df(spark, rows, {**TRANSACTION_WITH_ID_SCHEMA, "split": "string"})
    )
    workspace.registry.restore(
        create_df(spark, [(7, None, datetime(2024, 5, 1), 2, 1)], VERSION_SCHEMA),
        create_df(spark, [(7, 0, *node, True) for node in nodes], TREE_NODE_SCHEMA),
    )


def stage(workspace, micro_batch_id, ids):
    rows = [{**row, "pos": n} for n, row in enumerate(make_learnable_transactions(ids))]
    schema = {**TRANSACTION_WITH_ID_SCHEMA, "message_id": "bigint", "pos": "int"}
    decoded_df = create_df(
        workspace.spark, [{**row, "message_id": micro_batch_id} for row in rows], schema
    )
    return workspace.staging.stage(decoded_df, micro_batch_id)


def backlog(workspace):
    used_batches_df, pending = workspace.staging.backlog()
    return (
        dict(sorted(used_batches_df.select("batch_id", "n_labelled").collect())),
        pending,
    )


def promote(workspace, run_id, trees):
    workspace.registry.save(run_id, model_from_trees(trees))
    run_df = workspace.spark.sql(
        f"SELECT {run_id} AS run_id, localtimestamp() AS created_at"
    )
    workspace.registry.promote(run_df)


def versions(workspace):
    return [row.version for row in workspace.registry.history()]


def get_run_statuses(workspace):
    return [run.status for run in workspace.run_log.runs().orderBy("run_id").collect()]
