"""Predictions and evaluation metrics from scores logged by runs and hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.functions.decisions import is_flagged, percent_text, response_json
from txnrisk.operators import evaluation
from txnrisk.operators.selection import CANDIDATE, rank_candidates
from txnrisk.queries import shared_sql as sql
from txnrisk.schema import LABEL
from txnrisk.sources.snapshot import Snapshot

_SCORES = f"""(
    SELECT DISTINCT run_id, id, {sql.nan_to_null("probability")} AS probability
    FROM holdout_scores)"""
# One row per run and labelled test row; probability is null if the run did not score it.
_TEST_SCORES = f"""(
    SELECT run_id, isFraud, probability
    FROM (SELECT DISTINCT run_id FROM holdout_scores)
    LEFT JOIN holdout_labels ON {sql.LABELLED} LEFT JOIN {_SCORES} USING (run_id, id))"""


def _load_scores_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = Snapshot(spark, data_dir)
    return snapshot.table("holdout_scores"), snapshot.table("holdout_labels")


THRESHOLD_FLAG_SQL = f"SELECT *, {sql.FLAGGED}::INT AS predicted FROM {_SCORES}"


def threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged probability to a binary prediction."""
    scores_df = evaluation.deduplicate_scores(
        Snapshot(spark, data_dir).table("holdout_scores")
    )
    return scores_df.withColumn("predicted", is_flagged().cast("int"))


FORMAT_PROBABILITY_SQL = f"""
    SELECT run_id, id,
           regexp_replace(printf('%% %d.%02d', h // 100, h % 100), '0$', '') AS percent_text,
           '{{"Probability of fraud":"' || percent_text || '"}}' AS response
    FROM (SELECT *, if(probability BETWEEN 0 AND 1,
                       round_even(probability * 100 * 100, 0), NULL)::BIGINT AS h
          FROM {_SCORES})"""


def format_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each logged probability as a scoring service response."""
    scores_df = evaluation.deduplicate_scores(
        Snapshot(spark, data_dir).table("holdout_scores")
    )
    probability = col("probability")
    text_cols = {
        "percent_text": percent_text(probability),
        "response": response_json(probability),
    }
    return scores_df.withColumns(text_cols).drop("probability")


ATTACH_LABELS_SQL = f"""
    SELECT s.*, isFraud, l.id IS NOT NULL AS listed
    FROM {_SCORES} s LEFT JOIN holdout_labels l ON s.id = l.id"""


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the deduplicated scores to the hold-out labels, preserving the row count."""
    scores_df, labels_df = _load_scores_and_labels(spark, data_dir)
    labelled_df = evaluation.attach_labels(
        evaluation.deduplicate_scores(scores_df), labels_df
    )
    return labelled_df.select("run_id", "id", "probability", LABEL, "listed")


HOLDOUT_METRICS_SQL = f"""
    SELECT run_id, {sql.CONFUSION}, {sql.QUALITY} FROM {_TEST_SCORES} GROUP BY run_id"""


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, precision, recall and F1 on the hold-out set."""
    return evaluation.compute_run_metrics(*_load_scores_and_labels(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
    WITH decisions AS (
        SELECT *, coalesce(probability > threshold_pct::DOUBLE / 100, false) AS flagged
        FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM {_TEST_SCORES})
    ), measured AS (
        SELECT run_id, threshold_pct,
               count(*) FILTER (flagged AND isFraud = 1) AS tp,
               count(*) FILTER (flagged AND isFraud = 0) AS fp,
               count(*) FILTER (NOT flagged AND isFraud = 1) AS fn,
               count(*) FILTER (NOT flagged AND isFraud = 0) AS tn, {sql.QUALITY}
        FROM decisions GROUP BY run_id, threshold_pct
    )
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold_pct) = 1 AS best
    FROM measured"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run at thresholds from 1% to 99% and flag the one with the best F1."""
    return evaluation.threshold_sweep(*_load_scores_and_labels(spark, data_dir))


AVERAGE_PRECISION_SQL = f"""
    SELECT run_id, count(probability) AS n_scored, count(*) FILTER (isFraud = 1) AS n_frauds,
           coalesce(sum(share) FILTER (isFraud = 1 AND probability IS NOT NULL) / n_frauds, 0)
               AS average_precision
    FROM (SELECT *, avg(isFraud) OVER (PARTITION BY run_id ORDER BY probability DESC NULLS LAST)
                 AS share
          FROM {_TEST_SCORES})
    GROUP BY run_id"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact average precision, a threshold-independent metric."""
    return evaluation.average_precision(*_load_scores_and_labels(spark, data_dir))


def average_precision_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's average precision to within 0.01, without sorting its scores."""
    return evaluation.estimate_average_precision(
        *_load_scores_and_labels(spark, data_dir)
    )


CV_FOLD_METRICS_SQL = f"""
    SELECT search_id, max_depth, pos_weight, fold, {sql.CONFUSION}, {sql.QUALITY}
    FROM fold_scores GROUP BY search_id, max_depth, pos_weight, fold"""


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validation metrics per candidate and fold for each logged search."""
    fold_scores_df = Snapshot(spark, data_dir).table("fold_scores")
    return evaluation.classification_report(
        fold_scores_df, ["search_id", *CANDIDATE, "fold"]
    )


BEST_CANDIDATE_SQL = f"""
    WITH candidates AS (
        SELECT search_id, max_depth, pos_weight, avg(f1) AS mean_f1,
               count(*) OVER search AS n_candidates, max(avg(f1)) OVER search AS highest
        FROM ({CV_FOLD_METRICS_SQL}) GROUP BY search_id, max_depth, pos_weight
        WINDOW search AS (PARTITION BY search_id)
    )
    SELECT * EXCLUDE (highest) FROM candidates WHERE mean_f1 >= highest - 1e-12
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY max_depth, pos_weight) = 1"""


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max depth and positive class weight with the best mean F1 in each search."""
    candidates_df = rank_candidates(cv_fold_metrics(spark, data_dir), by=["search_id"])
    return candidates_df.filter("best").drop("best")
