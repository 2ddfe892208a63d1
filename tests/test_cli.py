from datetime import datetime

import pytest

from tests.support import (
    as_extract,
    make_learnable_transactions,
    request_body,
    write_parquet,
)
from txnrisk import cli
from txnrisk.schema import EXTRACT_SCHEMA, MESSAGE_SCHEMA


def test_cli_end_to_end_from_extract_to_serving(spark, workspace, tmp_path, capsys):
    rows = make_learnable_transactions(range(60))
    extract_path = write_parquet(
        tmp_path / "extract.parquet", as_extract(rows), EXTRACT_SCHEMA
    )
    score_request = (0, datetime(2024, 5, 1), None, request_body(rows[0]))
    requests_path = write_parquet(
        tmp_path / "calls.parquet", [score_request], MESSAGE_SCHEMA
    )
    topic_path = str(tmp_path / "topic")
    (tmp_path / "config.json").write_text(
        '{"n_trees": 50, "max_depth": 2, "stream_share": 0.5}'
    )
    small_model_args = [
        "--config",
        str(tmp_path / "config.json"),
        "--trees",
        "1",
        "--fraud-weights",
        "1",
    ]

    def run_cli(*args):
        cli.main([*args, "--workspace", workspace.root], spark)
        return capsys.readouterr().out

    assert "isFlaggedFraud" in run_cli("validate", extract_path)
    run_cli("train", extract_path, *small_model_args)
    assert "15 transactions, 3 frauds" in run_cli(
        "publish", topic_path, "--sizes", "5", "10"
    )
    assert "staged 15 rows" in run_cli("ingest", topic_path)
    assert "pending batches: [1]" in run_cli("status")
    run_cli("update", *small_model_args)
    assert "pending batches: []" in run_cli("status")
    assert "|15 " in run_cli("monitor", topic_path, "totals")
    assert "distance" in run_cli("profile")
    assert spark.read.parquet(workspace.path("reports/drift")).count() == 5
    assert workspace.registry.current()[3:6] == (2, 1, 1)
    assert "top_feature" in run_cli("explain", extract_path)
    assert "beats_current" in run_cli("backtest")
    assert "predicted" in run_cli("score", extract_path)
    run_cli("serve", requests_path)
    assert spark.read.parquet(workspace.path("serving/answers")).first().predicted == 1


def test_status_lists_all_runs_newest_first(spark, workspace, capsys):
    workspace.run_log.append(
        spark.range(1, 301).selectExpr("id run_id", "'kept' status", "0 f1")
    )
    cli.main(["status", "--workspace", workspace.root], spark)
    run_lines = [
        line for line in capsys.readouterr().out.splitlines() if "kept" in line
    ]
    assert [int(line.split("|")[1]) for line in run_lines] == list(range(300, 0, -1))


def test_kafka_options_are_passed_to_topic(spark, workspace, monkeypatch):
    topics = []
    monkeypatch.setattr(cli, "drain_topic", lambda _, topic: topics.append(topic))
    cli.main(
        ["ingest", "-w", workspace.root, "kafka://one:1/a", "--kafka-option", "k=v=w"],
        spark,
    )
    assert topics[0].options == {"k": "v=w"}


def test_workspace_argument_is_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["status"])
    assert "--workspace" in capsys.readouterr().err
