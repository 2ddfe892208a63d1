"""Streaming tests using synthetic messages and requests, some intentionally malformed."""

import json
import math
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.support import (
    as_extract,
    decode_message,
    create_df,
    make_learnable_transactions,
    message_value,
    request_body,
    run_sql,
    fail_once,
    make_transaction,
    within_rank_error,
    write_parquet,
)
from tests.workspaces import (
    ALWAYS_NEGATIVE_TREE,
    backlog,
    set_up_champion,
    promote,
    versions,
)
from txnrisk.operators.profiling import QUARTILES
from txnrisk.queries.streams import stream_profile
from txnrisk.schema import EXTRACT_SCHEMA, MESSAGE_SCHEMA, REQUEST_SCHEMA
from txnrisk.sources.registry import TREE_NODE_SCHEMA, VERSION_SCHEMA
from txnrisk.sources.tables import UpsertTable, Table
from txnrisk.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from txnrisk.streaming import monitors
from txnrisk.streaming.serve import ScoringService, as_requests

NOON = datetime(2024, 5, 20, 12)


class FileTopicProducer:
    """Publishes messages to a file-based topic, writing one Parquet file per send."""

    def __init__(self, spark, topic_dir):
        self.topic = FolderTopic(spark, str(topic_dir))
        self._folder = topic_dir
        self._next_id = 0

    def send(self, *values, at=NOON):
        rows = [(self._next_id + n, at, None, value) for n, value in enumerate(values)]
        write_parquet(self._folder / f"{self._next_id}.parquet", rows, MESSAGE_SCHEMA)
        self._next_id += len(values)


@pytest.fixture
def sender(spark, tmp_path):
    return FileTopicProducer(spark, tmp_path / "topic")


def batch(n_rows):
    return message_value(make_learnable_transactions(range(n_rows)))


def test_quality_monitor_uses_promoted_model_without_double_counting(workspace, sender):
    def start_monitor(trigger_interval=None):
        summary_fn = monitors.daily_quality
        messages_df = sender.topic.stream()
        output_dir = workspace.path("monitor")
        return monitors.monitor_model(
            summary_fn, messages_df, workspace.registry, output_dir, trigger_interval
        )

    set_up_champion(workspace, ALWAYS_NEGATIVE_TREE)
    sender.send(batch(10))
    monitor = start_monitor("1 second")
    try:
        monitor.query.processAllAvailable()
        promote(workspace, 1, [2.0])
        sender.send(batch(5))
        monitor.query.processAllAvailable()
    finally:
        monitor.query.stop()
    assert [row[:5] for row in start_monitor().report().collect()] == [
        (NOON.date(), 1, 4, 2, 8)
    ]


def test_service_uses_promoted_model_and_responds_exactly_once(
    spark, workspace, sender
):
    set_up_champion(workspace, ALWAYS_NEGATIVE_TREE)
    registry = workspace.registry
    body = request_body(make_transaction(1, type="DEBIT"))
    service = ScoringService(spark, registry, workspace.path("serving"))

    sender.send(body, "{}")
    query = service.run(as_requests(sender.topic.stream()), every="1 second")
    try:
        query.processAllAvailable()
        promote(workspace, 1, [math.log(7)])
        sender.send(body)
        query.processAllAvailable()
    finally:
        query.stop()
    service.run(as_requests(sender.topic.stream()))

    responses_df = service.answers.read().orderBy("request_id")
    assert responses_df.select(
        "status", "version", "unseen_type", "response"
    ).collect() == [
        ("ok", 7, True, '{"Probability of fraud":"% 11.92"}'),
        ("rejected", None, None, None),
        ("ok", 8, True, '{"Probability of fraud":"% 87.5"}'),
    ]
    assert service.rejects.read().drop("micro_batch").collect() == [
        (1, "absent_field", "{}")
    ]


def test_point_in_time_scoring_loads_only_versions_active_in_time_range(
    spark, workspace
):
    registry, days = workspace.registry, range(1, 21)
    registry.restore(
        create_df(
            spark,
            [(day, None, NOON + timedelta(days=day), 1, 1) for day in days],
            VERSION_SCHEMA,
        ),
        create_df(
            spark, [(day, 0, 1, "leaf", 0.0, True) for day in days], TREE_NODE_SCHEMA
        ),
    )
    timestamps = [None, *(NOON + timedelta(days=day) for day in (5.5, 7))]
    time_range = (lit(ts.isoformat()).cast("timestamp_ntz") for ts in timestamps[1:])
    assert [row.version for row in registry.between(*time_range)] == [5, 6, 7]

    body = request_body(make_transaction(1))
    service = ScoringService(
        spark, registry, workspace.path("serving"), as_received=True
    )
    service.answer(
        create_df(
            spark, [(n, ts, body) for n, ts in enumerate(timestamps)], REQUEST_SCHEMA
        ),
        0,
    )
    service.answer(create_df(spark, [(3, None, body)], REQUEST_SCHEMA), 1)
    responses = service.answers.read().select("request_id", "version").collect()
    assert sorted(responses) == [(0, None), (1, 5), (2, 7), (3, None)]


def test_monitor_upserts_late_data_without_double_counting(
    sender, tmp_path, monkeypatch
):
    def process_available_messages():
        summary = monitors.arrivals(sender.topic.stream())
        return monitors.monitor(summary, str(tmp_path / "monitor")).table

    later = NOON + timedelta(days=3)
    sender.send(batch(5), at=NOON)
    sender.send(batch(1), at=later)
    process_available_messages()

    sender.send(batch(10), "not JSON", at=NOON + timedelta(minutes=9))
    fail_once(monkeypatch, UpsertTable, "upsert")
    with pytest.raises(StreamingQueryException):
        process_available_messages()
    table = process_available_messages()

    assert sorted(table.read().drop("total_amount").collect()) == [
        (NOON, 3, 1, 15, 3),
        (later, 1, 0, 1, 1),
    ]
    assert table.changes.read().count() == 3


def test_money_profile_is_independent_of_micro_batch_boundaries(
    spark, small_dir, tmp_path
):
    payloads = run_sql("SELECT value FROM topic_messages", small_dir)[0].to_pylist()
    rows = [row for payload in payloads for row in decode_message(payload)[1]]
    producer = FileTopicProducer(spark, tmp_path / "topic")
    for chunk in (payloads[:70], payloads[70:]):
        producer.send(*chunk)
        summary = monitors.money_profile(producer.topic.stream())
        incremental_df = monitors.monitor(
            summary, str(tmp_path / "monitor")
        ).table.read()

    profiles = [*incremental_df.collect(), *stream_profile(spark, small_dir).collect()]
    assert len(profiles) == 10
    for profile in profiles:
        values = [
            row[profile.column_name]
            for row in rows
            if row[profile.column_name] is not None
        ]
        assert (profile.n, profile.n_missing) == (len(values), len(rows) - len(values))
        assert (profile.mean, profile.max_value) == pytest.approx(
            (sum(values) / profile.n, max(values))
        )
        assert all(
            within_rank_error(profile[q], values, p, 0.01) for q, p in QUARTILES.items()
        )


def test_kafka_uri_is_parsed_into_connector_options(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/labelled")
    assert topic == KafkaTopic(spark, "one:9092,two:9092", "labelled")
    assert topic.write_options() == {
        "kafka.bootstrap.servers": topic.servers,
        "topic": "labelled",
    }
    assert topic.read_options().items() >= {
        ("subscribe", "labelled"),
        ("startingOffsets", "earliest"),
    }
    with pytest.raises(ValueError, match="kafka://host:port/name"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_streams_are_rate_limited_and_oversized_messages_are_rejected(spark):
    assert (
        int(
            open_topic(spark, "kafka://one:9092/a").stream_options()[
                "maxOffsetsPerTrigger"
            ]
        )
        > 0
    )
    options = {"maxOffsetsPerTrigger": "5", "kafka.max.request.size": "1000"}
    topic = open_topic(spark, "kafka://one:9092/a", options)
    assert topic.stream_options().items() >= options.items()
    with pytest.raises(ValueError, match="exceeds the limit of 1000"):
        topic.send(spark.sql("SELECT string(NULL) AS key, repeat('é', 500) AS value"))


def test_kafka_message_ids_are_unique_across_partitions(spark):
    records_df = spark.range(2).select(
        col("id").cast("int").alias("partition"),
        lit(5).cast("bigint").alias("offset"),
        lit("2024-05-20 12:00:00").cast("timestamp").alias("timestamp"),
        lit(b"\xff").alias("key"),
        lit(json.dumps(["é"], ensure_ascii=False).encode()).alias("value"),
    )
    messages_df = from_kafka_records(records_df)
    assert dict(messages_df.dtypes) == MESSAGE_SCHEMA
    assert messages_df.collect() == [
        (id_, NOON, "�", '["é"]') for id_ in (5, 2**48 + 5)
    ]
