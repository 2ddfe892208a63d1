"""Tests for metadata table compaction and predicate pushdown on batch IDs."""

import pytest

from tests.support import create_df, get_physical_plan
from txnrisk.operators import profiling
from txnrisk.operators.training_sets import filter_by_batches
from txnrisk.queries.profiles import profile_compare
from txnrisk.queries.training_data import pending_scan, preprocess_hook
from txnrisk.sources import tables


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)


def test_compaction_preserves_rows_and_limits_file_count(spark, tmp_path):
    table = tables.CompactingTable(spark, str(tmp_path / "ledger"), {"id": "bigint"})
    for id_ in range(9):
        table.append(create_df(spark, [(id_,)], table.layout))
    assert not table.record(create_df(spark, [(0,)], table.layout), ["id"])
    assert sorted(row.id for row in table.read().collect()) == list(range(9))
    assert len(table.read().inputFiles()) <= 3


def test_totals_are_correct_after_compaction_and_micro_batch_replay(spark, tmp_path):
    schema = {"key": "string", "n": "bigint"}
    table = tables.UpsertTable(spark, str(tmp_path / "totals"), schema, ["key"])
    for micro_batch, key in [
        (0, "old"),
        (1, None),
        (2, None),
        (2, None),
        (3, "new"),
        (4, None),
    ]:
        table.add(create_df(spark, [(key, 1)], schema), micro_batch)
    assert dict(table.read().collect()) == {"old": 1, None: 3, "new": 1}
    assert table.changes.read().select("micro_batch").distinct().count() == 2


@pytest.mark.parametrize("wanted", [[], [7], [3, 4, 5, 900], range(0, 1000, 3)])
def test_filter_by_batches_returns_exactly_the_requested_batches(spark, wanted):
    staged_df = spark.range(2000).selectExpr("id % 1000 AS batch_id")
    batches_df = create_df(
        spark, [(batch_id,) for batch_id in wanted] * 2, {"batch_id": "bigint"}
    )
    actual = [
        row.batch_id for row in filter_by_batches(staged_df, batches_df).collect()
    ]
    assert sorted(actual) == sorted([*wanted, *wanted])


@pytest.mark.parametrize("query", [pending_scan, preprocess_hook, profile_compare])
def test_batch_id_filter_is_pushed_down_to_scan(
    spark, tiny_dir, capsys, monkeypatch, query
):
    # Bypass profiling because its checkpoint would hide the input scan from the physical plan.
    monkeypatch.setattr(
        profiling, "compare_profiles", lambda datasets: datasets["streamed"]
    )
    plan_nodes = get_physical_plan(query(spark, tiny_dir), capsys).split("\n\n")
    pushed_filters = [
        node.partition("PushedFilters")[2]
        for node in plan_nodes
        if "staged_rows" in node
    ]
    assert pushed_filters and all(
        "GreaterThanOrEqual(batch_id" in filters for filters in pushed_filters
    )
