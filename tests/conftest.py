import os
from pathlib import Path

import pytest

from tests.odd_snapshot import write_edge_case_snapshot
from txnrisk.session import build_session
from txnrisk.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose code that treats local times as instants.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_snapshot(snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path / "workspace")
