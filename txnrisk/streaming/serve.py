"""Scoring service that reads a stream of JSON requests and writes responses to a table."""

import functools
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.decisions import response_json
from txnrisk.models.recipes import predict
from txnrisk.operators.frames import create_literal_df, union_all
from txnrisk.operators.requests import is_well_formed, parse_requests
from txnrisk.session import cached
from txnrisk.sources.registry import ModelRegistry
from txnrisk.sources.tables import PartitionedTable
from txnrisk.streaming.runner import run_stream

RESPONSE_SCHEMA = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "status": "string",
    "version": "bigint",
    "probability": "double",
    "predicted": "int",
    "unseen_type": "boolean",
    "response": "string",
}
_REJECT_SCHEMA = {"request_id": "bigint", "reason": "string", "body": "string"}
_MODEL_CACHE_SIZE = 16


def as_requests(messages: DataFrame) -> DataFrame:
    """Convert topic messages to ``REQUEST_SCHEMA``."""
    return messages.selectExpr(
        "message_id request_id", "sent_at received_at", "value body"
    )


class _ServingPeriod(NamedTuple):
    """The interval in which a model version was active; ``end`` is None for the current one."""

    version: Row
    start: datetime
    end: datetime | None


def _get_serving_periods(history: Sequence[Row]) -> list[_ServingPeriod]:
    """Return serving periods chronologically. A higher version supersedes all lower ones."""
    periods: list[_ServingPeriod] = []
    end = None
    for version in reversed(history):
        if end is None or version.created_at < end:
            periods.append(_ServingPeriod(version, version.created_at, end))
            end = version.created_at
    return periods[::-1]


def _to_timestamp_ntz(time: datetime) -> Column:
    """Convert via a string, as Spark would treat a datetime literal as time-zone-aware."""
    return lit(time.isoformat()).cast("timestamp_ntz")


def _received_before(time: datetime | None) -> Column:
    """Match requests received before ``time``, if given. A null ``received_at`` always matches."""
    if time is None:
        return lit(True)
    return col("received_at").isNull() | (col("received_at") < _to_timestamp_ntz(time))


class ScoringService:
    """Processes each request exactly once and picks up new model versions without a restart.

    By default, requests are scored with the version that is current at processing time. With
    ``as_received``, the version active at ``received_at`` is used instead, so responses do not
    depend on processing delay. In that mode, requests that predate every version or have no
    timestamp are not scored.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry: ModelRegistry,
        root: str,
        as_received: bool = False,
    ):
        self._spark = spark
        self._registry = registry
        self._root = root
        self._as_received = as_received
        self._load = functools.lru_cache(_MODEL_CACHE_SIZE)(registry.load)
        self.answers = PartitionedTable(spark, f"{root}/answers", RESPONSE_SCHEMA)
        self.rejects = PartitionedTable(spark, f"{root}/quarantine", _REJECT_SCHEMA)

    def run(self, requests: DataFrame, every: str | None = None) -> StreamingQuery:
        """Score a ``REQUEST_SCHEMA`` stream until caught up, or at trigger interval ``every``."""
        return run_stream(requests, self.answer, f"{self._root}/checkpoint", every)

    def answer(self, requests: DataFrame, micro_batch_id: int) -> None:
        """Write a micro-batch's responses and quarantine its invalid requests."""
        invalid_body = when(~is_well_formed(), col("body"))
        with cached(
            parse_requests(requests).withColumn("body", invalid_body)
        ) as parsed:
            invalid = parsed.filter(~is_well_formed())
            valid = parsed.filter(is_well_formed())
            self.rejects.part(micro_batch_id).replace(
                invalid.withColumnRenamed("status", "reason")
            )
            responses = [
                create_literal_df(self._spark, [], RESPONSE_SCHEMA),
                invalid.withColumn("status", lit("rejected")),
                *self._scored(valid),
            ]
            self.answers.part(micro_batch_id).replace(union_all(responses))

    def _scored(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Yield one scored DataFrame per model version; requests with no version stay unscored."""
        if not self._as_received:
            yield self._scored_by(self._registry.current(), requests)
            return

        time_range = requests.agg(F.min("received_at"), F.max("received_at")).first()
        periods = (
            _get_serving_periods(
                self._registry.between(*map(_to_timestamp_ntz, time_range))
            )
            if all(time_range)
            else []
        )
        yield requests.filter(_received_before(periods[0].start if periods else None))
        for version, start, end in periods:
            in_period = ~_received_before(start) & _received_before(end)
            yield self._scored_by(version, requests.filter(in_period))

    def _scored_by(self, version: Row, requests: DataFrame) -> DataFrame:
        return predict(self._load(version), requests).withColumns(
            {
                "version": lit(version.version),
                "response": response_json(col("probability")),
            }
        )
