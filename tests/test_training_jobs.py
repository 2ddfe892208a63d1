from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    as_extract,
    create_df,
)
from tests.workspaces import backlog, stage, versions
from txnrisk.plans.train import train_initial
from txnrisk.schema import EXTRACT_SCHEMA


def test_run_logging_and_promotion_are_idempotent(spark, workspace):
    schema = {
        "run_id": "bigint",
        "status": "string",
        "f1": "double",
        "created_at": "timestamp_ntz",
    }
    noon = datetime(2024, 5, 1, 12)
    for rows in (
        [(5, "initial", 0.5, noon)],
        [(5, "kept", 0.1, noon), (6, "promoted", 0.6, noon)],
    ):
        workspace.run_log.append(create_df(spark, rows, schema))
        workspace.registry.promote(create_df(spark, rows, schema))

    assert sorted(workspace.run_log.entries.read().collect()) == [
        (5, "F1 score", 0.5, "initial"),
        (6, "F1 score", 0.6, "promoted"),
    ]
    assert [(row.version, row.run_id) for row in workspace.registry.history()] == [
        (1, 5),
        (2, 6),
    ]
    with pytest.raises(ValueError, match="cannot be replaced"):
        workspace.registry.save(5, model=None)
