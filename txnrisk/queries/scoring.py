"""Queries for batch and streaming scoring with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.functions.transactions import day_number, is_labelled
from txnrisk.operators import alerts, requests
from txnrisk.operators.evaluation import classification_report
from txnrisk.operators.extracts import filter_modelled_transactions
from txnrisk.plans.score import (
    backtest,
    explain_extract,
    predict_with_current,
    score_extract,
)
from txnrisk.queries import shared_sql as sql
from txnrisk.schema import FEATURES
from txnrisk.session import new_scratch_path
from txnrisk.sources.snapshot import Snapshot
from txnrisk.streaming.serve import ScoringService

_UNSEEN_TYPE = f"NOT coalesce({sql.MODELLED}, false)"
_SCORED_EXTRACT = sql.build_scoring_subquery(f"FROM {sql.EXTRACT} WHERE {sql.MODELLED}")
_VALID_REQUESTS = f"FROM {sql.REQUESTS} WHERE status = 'ok'"


def _score_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    transactions_df = filter_modelled_transactions(snapshot.table("raw_txns"))
    return predict_with_current(snapshot.registry(), transactions_df)


BATCH_SCORE_SQL = f"""
    SELECT line_no, version, probability, {sql.FLAGGED}::INT AS predicted,
           {_UNSEEN_TYPE} AS unseen_type
    FROM {sql.build_scoring_subquery(f"FROM {sql.EXTRACT}")}"""


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with the current model and write the results to a table."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = new_scratch_path(spark, "scoring")
    return score_extract(snapshot.registry(), snapshot.table("raw_txns"), output_dir)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature contributions to each transfer and cash-out's fraud score to a table."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = new_scratch_path(spark, "explaining")
    return explain_extract(snapshot.registry(), snapshot.table("raw_txns"), output_dir)


SEGMENT_METRICS_SQL = f"""
    SELECT type, {sql.DAY_NO} AS day_no, {sql.CONFUSION}, {sql.QUALITY}
    FROM {_SCORED_EXTRACT} WHERE {sql.LABELLED} GROUP BY type, day_no"""


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current model on the extract by type and day, to find weak segments."""
    labelled_df = _score_extract(spark, data_dir).filter(is_labelled())
    return classification_report(labelled_df, ["type", day_number().alias("day_no")])


TOP_ALERTS_SQL = f"""
    SELECT {sql.DAY_NO} AS day_no,
           (row_number() OVER (PARTITION BY day_no ORDER BY probability DESC, line_no))::INT
               AS alert_rank,
           line_no, probability, amount, nameDest
    FROM {_SCORED_EXTRACT} WHERE step >= 1 AND {sql.FLAGGED} QUALIFY alert_rank <= 20"""


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 flagged transfers and cash-outs per day, by fraud probability."""
    return alerts.daily_top_alerts(_score_extract(spark, data_dir))


ACCOUNT_ALERTS_SQL = f"""
    SELECT nameDest, count(*) AS n_rows, avg(probability) AS mean_probability,
           count(*) FILTER ({sql.FLAGGED}) AS n_flagged,
           coalesce(sum(amount) FILTER ({sql.FLAGGED} AND isfinite(amount)), 0) AS flagged_amount,
           count(DISTINCT nameOrig) FILTER ({sql.FLAGGED}) AS flagged_senders
    FROM {_SCORED_EXTRACT} WHERE nameDest IS NOT NULL GROUP BY nameDest HAVING n_flagged > 0"""


def account_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged transactions by destination account, to trace suspicious funds."""
    return alerts.alerts_by_account(_score_extract(spark, data_dir))


_TEST_ROWS_PER_VERSION = f"""
    SELECT s.*, v.version AS tried FROM {sql.SETS} s JOIN model_versions v ON s.split = 'test'"""
VERSION_BACKTEST_SQL = f"""
    WITH decisions AS (
        SELECT *, {sql.FLAGGED} <> arg_max({sql.FLAGGED}, version) OVER (PARTITION BY id) AS changed
        FROM {sql.build_scoring_subquery(_TEST_ROWS_PER_VERSION, version="tried")}
    ), measured AS (
        SELECT version, {sql.CONFUSION}, {sql.QUALITY}, count(*) FILTER (changed) AS n_changed
        FROM model_versions LEFT JOIN decisions USING (version) GROUP BY version
    )
    SELECT *, f1 > arg_max(f1, version) OVER () AS beats_current FROM measured"""


def version_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current and archived models on the test set, to see if a rollback would help."""
    snapshot = Snapshot(spark, data_dir)
    return backtest(snapshot.registry(), snapshot.stored_set("test"))


PARSE_REQUESTS_SQL = f"SELECT * EXCLUDE (received_at) FROM {sql.REQUESTS}"


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scoring request and return its features or its rejection reason."""
    parsed_df = requests.parse_requests(Snapshot(spark, data_dir).requests())
    return parsed_df.select("request_id", "status", *FEATURES)


def _run_scoring_service(
    spark: SparkSession, data_dir: str, as_received: bool
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    output_dir = new_scratch_path(spark, "serving")
    service = ScoringService(spark, snapshot.registry(), output_dir, as_received)
    service.run(snapshot.request_stream())
    return service.answers.read()


STREAM_SCORE_SQL = f"""
    SELECT request_id, coalesce(status, 'rejected') AS status, version, probability,
           if(status = 'ok', {_UNSEEN_TYPE}, NULL) AS unseen_type,
           '{{"Probability of fraud":"% ' || (round_even(probability * 100 * 100, 0) / 100) || '"}}'
               AS response
    FROM score_requests LEFT JOIN {sql.build_scoring_subquery(_VALID_REQUESTS)} USING (request_id)"""


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring service on the request stream and return its responses."""
    return _run_scoring_service(spark, data_dir, as_received=False).select(
        "request_id", "status", "version", "probability", "unseen_type", "response"
    )


_VERSION_AT_RECEIPT = (
    "(SELECT max(version) FROM model_versions WHERE created_at <= received_at)"
)
STREAM_SCORE_PROMOTIONS_SQL = f"""
    SELECT request_id, version, probability, (probability > 0.5)::INT AS predicted
    FROM {sql.build_scoring_subquery(_VALID_REQUESTS, version=_VERSION_AT_RECEIPT)}"""


def stream_score_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed request with the model version that was active when it was received."""
    scored_df = _run_scoring_service(spark, data_dir, as_received=True).filter(
        col("status") == "ok"
    )
    return scored_df.select("request_id", "version", "probability", "predicted")
