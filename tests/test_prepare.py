"""Data preparation tests using synthetic CSV files, some intentionally malformed."""

import csv
import gzip
import io
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    NAN,
    SimulatedCrash,
    as_extract,
    create_df,
    make_learnable_transactions,
    collect_records,
    fail_once,
    make_transaction,
    write_parquet,
)
from txnrisk.plans import load_csv, prepare
from txnrisk.plans.load_csv import CsvIngestStore
from txnrisk.queries import extracts
from txnrisk.schema import EXTRACT_SCHEMA, RAW_TRANSACTION_SCHEMA, MissingColumnsError
from txnrisk.sources.csv_files import scan_files
from txnrisk.sources.tables import Table


def to_csv_text(transactions, columns=tuple(RAW_TRANSACTION_SCHEMA)):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(as_extract(transactions))
    return buffer.getvalue()


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_line_numbers_are_preserved_across_file_splits(spark, inbox):
    lines = [f"line {n}" if n % 9 else "" for n in range(1, 2001)]
    (inbox / "large.csv").write_text("\n".join(lines))
    (inbox / "packed.csv.gz").write_bytes(gzip.compress(b"\xef\xbb\xbfone\r\ntwo\r\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        actual = (
            scan_files(spark, str(inbox)).lines.orderBy("file_id", "line_no").collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [*enumerate(lines, start=1), (1, "one\r"), (2, "two\r")]
    assert [(row.line_no, row.line) for row in actual] == expected


def test_scan_rereads_source_files_and_fails_if_splits_change(spark, inbox):
    (inbox / "large.csv").write_text("line\n" * 2000)
    files = scan_files(spark, str(inbox))
    assert len(files.lines.inputFiles()) == 1 and files.headers.inputFiles() == []
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        with pytest.raises(SparkRuntimeException, match="changed while being read"):
            files.lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_read_extract_defaults_to_ingested_data(workspace, inbox, monkeypatch):
    with pytest.raises(FileNotFoundError, match="no CSV files were loaded"):
        prepare.read_extract(workspace)
    monkeypatch.setattr(load_csv, "FILES_PER_LOAD", 2)
    for n in range(3):
        (inbox / f"{n}.csv").write_text(to_csv_text([make_transaction(n)]))
    prepare.get_csv_store(workspace).load_files(str(inbox))

    extract_df = prepare.read_extract(workspace).select("line_no", "nameOrig")
    assert sorted(extract_df.collect()) == [(2, "C0"), (4, "C1"), (6, "C2")]
    assert not any(path.endswith(".csv") for path in extract_df.inputFiles())


def test_files_are_ingested_exactly_once_after_crash(
    spark, tmp_path, inbox, monkeypatch
):
    store = CsvIngestStore(spark, str(tmp_path / "deliveries"))
    (inbox / "a.csv").write_text(
        to_csv_text([make_transaction(1, nameOrig='Kiosk "A", 1')]) + "1,2\n"
    )
    store.load_files(str(inbox))

    (inbox / "b 2.csv").write_text(
        to_csv_text([make_transaction(2)], ["note", *reversed(RAW_TRANSACTION_SCHEMA)])
    )
    fail_once(monkeypatch, Table, "append")
    with pytest.raises(SimulatedCrash):
        store.load_files(str(inbox))
    assert store.transactions().count() == 1

    for _ in range(2):
        store.load_files(str(inbox))
    store.load(scan_files(spark, str(inbox)).lines)
    loaded_df = store.transactions().select("nameOrig", "oldbalanceOrg")
    assert sorted(loaded_df.collect()) == [("C2", 500), ('Kiosk "A", 1', 500)]
    (rejected_row,) = store.rejects().collect()
    assert rejected_row.file_id.endswith("a.csv") and rejected_row[1:] == (
        3,
        "field_count",
        "1,2",
    )


def test_splits_are_complete_disjoint_and_overwritten_on_rerun(spark, workspace):
    valid_rows = make_learnable_transactions(range(0, 2000, 2))
    excluded_rows = [
        make_transaction(1, isFraud=None, amount=NAN),
        make_transaction(3, type="PAYMENT"),
    ]
    split_counts = prepare.prepare_sets(
        workspace,
        create_df(spark, as_extract(valid_rows + excluded_rows), EXTRACT_SCHEMA),
    )
    assert (split_counts["train"].n_rows, split_counts["train"].n_frauds) == (
        21,
        21 // 5,
    )

    rows = workspace.sets.read_all().orderBy("id").collect()
    assert [row.id for row in rows] == [0, *range(2, 1001)]
    assert [row.nameOrig for row in rows] == [row["nameOrig"] for row in valid_rows]
    assert Counter(row.split for row in rows) == {
        "train": 21,
        "test": 300,
        "stream": 679,
    }
    assert workspace.sets.quarantined().select("id", "amount").collect() == [(1, None)]
    assert all(
        "split=test" in path for path in workspace.sets.read("test").inputFiles()
    )

    prepare.prepare_sets(
        workspace, create_df(spark, as_extract(valid_rows[:10]), EXTRACT_SCHEMA)
    )
    assert workspace.sets.read_all().count() == 10
    assert (
        workspace.sets.read("train").isEmpty()
        and workspace.sets.quarantined().isEmpty()
    )


def test_csv_files_are_prepared_in_filename_order(workspace, inbox):
    rows = make_learnable_transactions(range(60))
    (inbox / "2.csv").write_text(
        to_csv_text(rows[25:], list(reversed(RAW_TRANSACTION_SCHEMA)))
    )
    (inbox / "1.csv").write_text(to_csv_text(rows[:25]) + "\nnot a row\n")
    prepare.prepare_sets(workspace, prepare.read_extract(workspace, str(inbox), "csv"))

    assert (
        collect_records(workspace.sets.read_all().drop("split").orderBy("id")) == rows
    )
    assert (
        workspace.spark.read.parquet(workspace.path("quarantine/csv_lines")).count()
        == 1
    )


@pytest.mark.parametrize("extract_format", prepare.EXTRACT_FORMATS)
def test_missing_column_is_reported_before_any_write(workspace, inbox, extract_format):
    schema = {
        name: dtype
        for name, dtype in EXTRACT_SCHEMA.items()
        if name != "oldbalanceDest"
    }
    if extract_format == "csv":
        (inbox / "extract").write_text(to_csv_text([make_transaction(1)], list(schema)))
    else:
        write_parquet(inbox / "extract", as_extract([make_transaction(1)]), schema)

    with pytest.raises(MissingColumnsError, match="oldbalanceDest"):
        prepare.read_extract(workspace, str(inbox), extract_format)
    assert not Path(workspace.root).exists()
    with pytest.raises(FileNotFoundError, match="prepare them first"):
        workspace.sets.read("train")


def test_invalid_row_is_quarantined_once_with_all_failing_columns(spark, workspace):
    rows = [make_transaction(1), make_transaction(2, step=0, amount=NAN, nameDest="")]
    report_df = prepare.validate_extract(
        workspace, create_df(spark, as_extract(rows), EXTRACT_SCHEMA)
    )

    quarantine_df = spark.read.parquet(workspace.path("quarantine/invalid_rows"))
    failing_columns = ["step", "amount", "nameDest"]
    assert quarantine_df.select("line_no", "failing_columns").collect() == [
        (2, failing_columns)
    ]
    assert [
        row.column_name for row in report_df.collect() if not row.passed
    ] == failing_columns


def test_prepared_splits_match_labelled_canonical_rows(spark, odd_dir):
    stored_df = extracts.prepare_sets(spark, odd_dir).drop("split")
    canonical_df = (
        extracts.canonical_txns(spark, odd_dir)
        .filter("isFraud IN (0, 1)")
        .drop("line_no")
    )
    assert stored_df.orderBy("id").collect() == canonical_df.orderBy("id").collect()
