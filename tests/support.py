"""Test data builders and pure-Python reference implementations of the wire formats.

All accounts and transactions here are synthetic.
"""

import json
import math
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from txnrisk.models.tuning import SearchGrid
from txnrisk.schema import FEATURES, MESSAGE_ROW_SCHEMA, RAW_COLUMN_NAMES

NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(records, schema):
    """Build an Arrow table from dicts, or from tuples in schema column order."""
    rows = [
        r if isinstance(r, dict) else dict(zip(schema, r, strict=True)) for r in records
    ]
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def create_df(spark, records, schema):
    return spark.createDataFrame(create_arrow_table(records, schema))


def write_parquet(path, records, schema):
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(create_arrow_table(records, schema), temp_path)
    return str(temp_path.rename(path))


def collect_records(df):
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dicts are equal, ignoring order and comparing floats approximately."""

    def sort_key(row):
        names = sorted(row, key=lambda name: (isinstance(row[name], float), name))
        return [repr(row[name]) for name in names]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row == {
            name: (
                pytest.approx(value, rel=1e-9, abs=tolerance)
                if type(value) is float
                else value
            )
            for name, value in expected_row.items()
        }


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def make_transaction(id_, **overrides):
    return {
        "id": id_,
        "step": 1,
        "type": "TRANSFER",
        "amount": 100.0,
        "nameOrig": f"C{id_}",
        "oldBalanceOrig": 500.0,
        "newBalanceOrig": 400.0,
        "nameDest": "C0",
        "oldBalanceDest": 10.0,
        "newBalanceDest": 110.0,
        "isFraud": 0,
        "isFlaggedFraud": 0,
        **overrides,
    }


def make_learnable_transactions(ids, **overrides):
    """Build transactions where every fifth ID is a large, fraudulent transfer.

    Cash-outs, including large ones, and small transfers are legitimate.
    """
    rows = []
    for id_ in ids:
        rng = random.Random(id_)
        txn_type, is_large = {
            0: ("TRANSFER", 1),
            1: ("CASH_OUT", 1),
            2: ("CASH_OUT", 0),
        }.get(id_ % 5, ("TRANSFER", 0))
        values = {
            "step": rng.randint(1, 100),
            "type": txn_type,
            "amount": 1000.0 if is_large else round(rng.uniform(1, 100), 2),
            "isFraud": int(id_ % 5 == 0),
        }
        rows.append(make_transaction(id_, **{**values, **overrides}))
    return rows


def as_extract(transactions):
    column_mapping = {**RAW_COLUMN_NAMES, "id": "line_no"}
    return [
        {column_mapping.get(name, name): value for name, value in t.items()}
        for t in transactions
    ]


def message_value(transactions):
    rows = [[t[name] for name in MESSAGE_ROW_SCHEMA] for t in transactions]
    return json.dumps(
        [json.dumps(rows), json.dumps([t["isFraud"] for t in transactions])]
    )


def _parse_strict_json(text):
    def parse_constant(token):
        if token != "NaN":
            raise ValueError(token)

    return json.loads(text, parse_constant=parse_constant)


def _matches_type(value, kind):
    if value is None:
        return True
    if kind == "string":
        return type(value) is str
    if kind == "bigint":
        return type(value) is int and -(2**63) <= value < 2**63
    return type(value) in (int, float) and abs(value) < 2**1024


def decode_message(value):
    """Return (None, transactions) for a valid message, or (rejection reason, []) otherwise."""
    try:
        envelope = _parse_strict_json(value)
        rows, labels = (_parse_strict_json(part) for part in envelope)
    except (TypeError, ValueError):
        return "bad_json", []
    if not all(type(part) is list for part in (envelope, rows, labels)):
        return "bad_json", []
    if len(rows) != len(labels):
        return "count_mismatch", []
    if not all(
        type(row) is list and len(row) == len(MESSAGE_ROW_SCHEMA) for row in rows
    ):
        return "bad_width", []
    if not all(
        all(map(_matches_type, row, MESSAGE_ROW_SCHEMA.values())) for row in rows
    ):
        return "bad_field", []
    if not all(type(label) is int and label in (0, 1) for label in labels):
        return "bad_label", []
    return None, [
        dict(zip(MESSAGE_ROW_SCHEMA, row), isFraud=label)
        for row, label in zip(rows, labels)
    ]


def decode_request(body):
    """Parse a request body and return its validation status and feature values."""
    null_features = dict.fromkeys(FEATURES)
    try:
        fields = _parse_strict_json(body)
    except (TypeError, ValueError):
        fields = None
    if type(fields) is not dict:
        return {"status": "bad_json", **null_features}
    if not fields.keys() >= set(FEATURES):
        return {"status": "absent_field", **null_features}
    if not all(
        _matches_type(fields[name], "string" if name == "type" else "double")
        for name in FEATURES
    ):
        return {"status": "bad_value", **null_features}
    values = {
        n: float(fields[n]) if type(fields[n]) is int else fields[n] for n in FEATURES
    }
    return {"status": "ok", **values}


def request_body(transaction_):
    return json.dumps({name: transaction_[name] for name in FEATURES})


def fraud_f1(rows, probability_col="probability"):
    flagged_rows = [row for row in rows if row[probability_col] > 0.5]
    true_positives, n_frauds = (
        sum(row["isFraud"] for row in subset) for subset in (flagged_rows, rows)
    )
    return 2 * true_positives / (len(flagged_rows) + n_frauds)


def within_rank_error(estimate, values, quantile, rank_error):
    sorted_values, n = sorted(values), len(values)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n + 1), n)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def fail_once(monkeypatch, target, method_name):
    """Patch a method so that its next call raises SimulatedCrash instead of running."""
    original = getattr(target, method_name)

    def fail(*_, **__):
        monkeypatch.setattr(target, method_name, original)
        raise SimulatedCrash

    monkeypatch.setattr(target, method_name, fail)


def get_physical_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
