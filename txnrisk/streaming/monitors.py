"""Running summaries of the labelled topic and of the scoring requests.

Each summary is an aggregation that works on both batch and streaming DataFrames; ``monitor``
incrementally materializes it to a table. No watermark is used, because all late messages must be
counted. State stays small: one row per window or column, with no raw records.

Summaries that need a model use ``monitor_model``, which picks up newly promoted versions.
"""

import functools
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.decisions import (
    confusion_counts,
    is_flagged,
    classification_metrics,
)
from txnrisk.functions.numbers import finite_sum
from txnrisk.functions.transactions import is_fraud
from txnrisk.models.recipes import model_from_trees, predict, score
from txnrisk.operators.messages import inspect_messages, message_rows, message_totals
from txnrisk.operators.profiling import approx_money_stats
from txnrisk.operators.requests import is_well_formed, parse_requests
from txnrisk.operators.training_sets import unchanged, with_fraud_rate
from txnrisk.sources.registry import ModelRegistry
from txnrisk.sources.tables import UpsertTable
from txnrisk.streaming.runner import run_stream


class Summary(NamedTuple):
    """An aggregation, its key columns, and a post-processing transform for reporting."""

    rows: DataFrame
    keys: Sequence[str]
    finish: Callable[[DataFrame], DataFrame] = unchanged


class Monitor(NamedTuple):
    """A summary's sink table, streaming query and post-processing transform."""

    table: UpsertTable
    query: StreamingQuery
    finish: Callable[[DataFrame], DataFrame]

    def report(self) -> DataFrame:
        """Read the current summary and apply post-processing."""
        return self.finish(self.table.read())


def _table(summary: Summary, root: str) -> UpsertTable:
    df = summary.rows
    return UpsertTable(df.sparkSession, f"{root}/table", dict(df.dtypes), summary.keys)


def monitor(summary: Summary, root: str, every: str | None = None) -> Monitor:
    """Upsert a streaming summary's changed rows into a table under ``root``.

    Aggregation state is checkpointed with the source offsets, so restarts do not double-count.
    """
    table = _table(summary, root)
    query = run_stream(
        summary.rows, table.upsert, f"{root}/checkpoint", every, "update"
    )
    return Monitor(table, query, summary.finish)


def monitor_model(
    summarize: Callable[[DataFrame, PipelineModel], Summary],
    stream: DataFrame,
    registry: ModelRegistry,
    root: str,
    every: str | None = None,
) -> Monitor:
    """Aggregate each micro-batch using the model that is current at processing time.

    The summary's metrics must be additive (counts or sums). They are added to the totals from
    earlier micro-batches, so restarts do not double-count.
    """
    load_model = functools.lru_cache(1)(registry.load)
    template = summarize(stream, model_from_trees([0.0]))
    table = _table(template, root)

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        table.add(
            summarize(batch_df, load_model(registry.current())).rows, micro_batch_id
        )

    return Monitor(
        table,
        run_stream(stream, process_batch, f"{root}/checkpoint", every),
        template.finish,
    )


def received_totals(messages: DataFrame) -> Summary:
    """Count received messages, rejects, transactions and frauds to reconcile with sent totals."""
    return Summary(
        with_fraud_rate(inspect_messages(messages).agg(*message_totals())), []
    )


def arrivals(messages: DataFrame, window: str = "10 minutes") -> Summary:
    """Aggregate messages, rejects, transactions, frauds and amounts per ``sent_at`` window."""
    exploded = message_rows(
        inspect_messages(messages), "sent_at", "reason", keep_empty=True
    )
    totals = exploded.groupBy(
        F.window("sent_at", window).start.alias("window_start")
    ).agg(
        count_if(coalesce("pos", lit(0)) == 0).alias("n_messages"),
        count("reason").alias("n_rejected"),
        count("pos").alias("n_rows"),
        count_if(is_fraud()).alias("n_frauds"),
        finite_sum(col("amount")).alias("total_amount"),
    )
    return Summary(totals, ["window_start"])


def money_profile(messages: DataFrame, rank_error: float = 0.005) -> Summary:
    """Compute statistics for each monetary column over all received transactions."""
    transactions = message_rows(inspect_messages(messages))
    return Summary(approx_money_stats(transactions, rank_error), ["column_name"])


def daily_quality(messages: DataFrame, model: PipelineModel) -> Summary:
    """Compute a model's confusion matrix counts, precision, recall and F1 per ``sent_date``."""
    scored = score(model, message_rows(inspect_messages(messages), "sent_at"))
    sent_date = col("sent_at").cast("date").alias("sent_date")
    counts = scored.groupBy(sent_date).agg(*confusion_counts())
    return Summary(
        counts,
        ["sent_date"],
        lambda totals: totals.withColumns(classification_metrics()),
    )


def _with_mean_probability(totals: DataFrame) -> DataFrame:
    mean = try_divide("probability_sum", col("n_requests") - col("n_rejected"))
    return totals.withColumn("mean_probability", mean).drop("probability_sum")


def request_traffic(requests: DataFrame, model: PipelineModel) -> Summary:
    """Aggregate requests, rejects, unseen types, alerts and mean probability by hour received."""
    is_valid = is_well_formed()
    totals = (
        predict(model, parse_requests(requests))
        .groupBy(F.window("received_at", "1 hour").start.alias("hour_start"))
        .agg(
            count("*").alias("n_requests"),
            count_if(~is_valid).alias("n_rejected"),
            count_if(is_valid & col("unseen_type")).alias("n_unseen"),
            count_if(is_valid & is_flagged()).alias("n_flagged"),
            F.sum(when(is_valid, col("probability"))).alias("probability_sum"),
        )
    )
    return Summary(totals, ["hour_start"], _with_mean_probability)
