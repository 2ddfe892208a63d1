"""All messages here are synthetic, and most are deliberately malformed."""

import json
import random

import pytest

from tests.support import (
    INF,
    NAN,
    decode_message,
    create_df,
    make_learnable_transactions,
    message_value,
    run_sql,
    make_transaction,
)
from txnrisk.plans import publish
from txnrisk.queries import messages as message_queries
from txnrisk.queries import shared_sql
from txnrisk.schema import TRANSACTION_WITH_ID_SCHEMA
from txnrisk.sources.topics import FolderTopic


def make_envelope(rows_json, labels_json="[0]"):
    return json.dumps([rows_json, labels_json])


def make_single_row_json(id_="7", kind='"TRANSFER"', amount="1.5"):
    return f'[[{id_}, 3, {kind}, {amount}, "C1", 0, -0.0, null, NaN, 1E+2, 0]]'


CASES = [
    (make_envelope(make_single_row_json()), None),
    (make_envelope("[]", "[]"), None),
    (
        f' \n{make_envelope(make_single_row_json().replace(" ", chr(10)), " [ 1 ] ")}\t',
        None,
    ),
    (
        make_envelope(make_single_row_json(id_="9223372036854775807", amount="1e308")),
        None,
    ),
    (
        make_envelope(
            make_single_row_json(id_="-9223372036854775808", amount="1" + "0" * 30)
        ),
        None,
    ),
    (make_envelope(make_single_row_json(id_="NaN", kind="NaN")), None),
    (make_envelope(make_single_row_json(kind=r'"NaN \"NaN\" \\"')), None),
    (make_envelope(make_single_row_json(kind=r'"], [é🏧"')), None),
    (None, "bad_json"),
    ("", "bad_json"),
    (f"[{make_single_row_json()}, [0]]", "bad_json"),
    (json.dumps([make_single_row_json(), "[0]", "[]"]), "bad_json"),
    (make_envelope(make_single_row_json())[:-1], "bad_json"),
    (make_envelope(make_single_row_json()) + "]", "bad_json"),
    (make_envelope(make_single_row_json() + "]"), "bad_json"),
    (make_envelope(make_single_row_json() + ",[]"), "bad_json"),
    (make_envelope(make_single_row_json(), "0"), "bad_json"),
    (make_envelope(make_single_row_json(), "[0,]"), "bad_json"),
    (make_envelope(make_single_row_json(amount="Infinity")), "bad_json"),
    (make_envelope(make_single_row_json(amount="-NaN")), "bad_json"),
    (make_envelope(make_single_row_json(id_="07")), "bad_json"),
    (make_envelope(make_single_row_json(kind="'TRANSFER'")), "bad_json"),
    (make_envelope("[[1]]", "[0, 5]"), "count_mismatch"),
    (make_envelope(make_single_row_json(amount="1, 2"), "[5]"), "bad_width"),
    (make_envelope("[null]"), "bad_width"),
    (make_envelope(json.dumps(["[1,2,3,4,5,6,7,8,9,10,11]"])), "bad_width"),
    (make_envelope(make_single_row_json(amount='"1.5"'), "[5]"), "bad_field"),
    (make_envelope(make_single_row_json(amount='"NaN"')), "bad_field"),
    (make_envelope(make_single_row_json(amount="1e999")), "bad_field"),
    (make_envelope(make_single_row_json(amount="true")), "bad_field"),
    (make_envelope(make_single_row_json(amount='{"a": [1], "a": NaN}')), "bad_field"),
    (make_envelope(make_single_row_json(id_="9223372036854775808")), "bad_field"),
    (make_envelope(make_single_row_json(id_="1.0")), "bad_field"),
    (make_envelope(make_single_row_json(id_="1e0")), "bad_field"),
    (make_envelope(make_single_row_json(kind="5")), "bad_field"),
    *(
        (make_envelope(make_single_row_json(), f"[{x}]"), "bad_label")
        for x in ("2", "1.0", '"1"', "true", "NaN")
    ),
]


def create_topic_df(spark, messages, n_partitions):
    schema = {"message_id": "bigint", "value": "string"}
    return create_df(spark, messages, schema).repartition(n_partitions)


def make_batch_message(*ids):
    return message_value([make_transaction(id_) for id_ in ids])


def test_non_finite_values_are_published_as_missing(spark, tmp_path):
    rows = [
        make_transaction(n, amount=amount) for n, amount in enumerate([NAN, INF, -INF])
    ]
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    result = publish.publish_table(
        create_df(spark, rows, TRANSACTION_WITH_ID_SCHEMA), topic, "all"
    )
    assert result.n_nulled == 2
    assert [row["amount"] for row in decode_message(topic.read().first().value)[1]] == [
        None
    ] * 3


def test_publish_is_idempotent_and_new_name_samples_different_rows(spark, tmp_path):
    pool_df = create_df(
        spark, make_learnable_transactions(range(200)), TRANSACTION_WITH_ID_SCHEMA
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for name in ("monday", "monday", "tuesday"):
        assert publish.publish_batches(pool_df, topic, name, [10, 20]) == (30, 6, 0)

    messages = topic.read().orderBy("message_id").collect()
    assert (
        len({m.message_id for m in messages}) == len({m.value for m in messages}) == 4
    )
    assert [json.loads(m.key)["publication"] for m in messages] == ["monday"] * 2 + [
        "tuesday"
    ] * 2


def test_publish_skips_empty_input_and_rejects_oversized_messages(spark, tmp_path):
    empty_df = create_df(spark, [], TRANSACTION_WITH_ID_SCHEMA)
    topic = FolderTopic(spark, str(tmp_path / "t"))
    assert publish.publish_batches(empty_df, topic, "none") == (0, 0, 0)
    assert topic.read().isEmpty()
    with pytest.raises(ValueError, match="a message holds"):
        publish.publish_table(empty_df, topic, "huge", 10**9)


def test_published_batches_are_stratified_samples_of_stream_split(spark, small_dir):
    sql = f"SELECT {shared_sql.NUMBERED_COLUMNS} FROM {shared_sql.SETS} WHERE split = 'stream'"
    rows_by_id = {
        row["id"]: row for row in run_sql(f"{sql} ORDER BY id", small_dir).to_pylist()
    }
    fraud_rate = sum(row["isFraud"] for row in rows_by_id.values()) / len(rows_by_id)

    batches = (
        message_queries.publish_batches(spark, small_dir).orderBy("batch_no").collect()
    )
    assert [batch.n_rows for batch in batches] == list(publish.BATCH_SIZES)
    for batch in batches:
        _, rows = decode_message(batch.value)
        assert (
            len({row["id"] for row in rows if row == rows_by_id[row["id"]]})
            == batch.n_rows
        )
        assert batch.n_frauds == sum(row["isFraud"] for row in rows)
        assert abs(batch.n_frauds - fraud_rate * batch.n_rows) <= 0.5

    all_messages = (
        message_queries.encode_messages(spark, small_dir)
        .orderBy("message_no")
        .collect()
    )
    assert [row for m in all_messages for row in decode_message(m.value)[1]] == list(
        rows_by_id.values()
    )
    assert [(m.first_id, m.last_id) for m in all_messages[:1]] == [
        (list(rows_by_id)[0], list(rows_by_id)[999])
    ]
