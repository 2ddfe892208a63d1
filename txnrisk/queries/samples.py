"""Queries for reproducible random splits, samples, batches and folds."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.transactions import is_labelled, is_modelled_type
from txnrisk.operators import sampling
from txnrisk.operators.frames import union_with_source
from txnrisk.operators.training_sets import (
    TRAINING_KEY,
    sample_fraud_rates,
    build_training_set,
)
from txnrisk.plans.publish import BATCH_SIZES
from txnrisk.schema import LABEL
from txnrisk.settings import Settings
from txnrisk.sources.snapshot import Snapshot


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the extract's labelled rows exactly 70/30, stratified by fraud label."""
    labelled_df = Snapshot(spark, data_dir).table("raw_txns").filter(is_labelled())
    return sampling.stratified_split(labelled_df, ["line_no"]).select(
        "line_no", LABEL, "side"
    )


def split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to splits by key hash, so assignments stay stable as the extract grows."""
    df = (
        Snapshot(spark, data_dir)
        .table("raw_txns")
        .filter(is_modelled_type() & is_labelled())
    )
    return sampling.hash_split(df, ["line_no"]).select("line_no", LABEL, "split")


def _draw_tuning_samples(snapshot: Snapshot) -> dict[str, DataFrame]:
    train_df = snapshot.stored_set("train")
    settings = Settings()
    combined_df = build_training_set(train_df, snapshot.table("staged_rows"))
    stages = {
        "initial": (build_training_set(train_df), settings.initial_sample_share),
        "update": (combined_df, settings.update_sample_share),
    }
    return {
        stage: sampling.stratified_sample(
            df.select(*TRAINING_KEY, LABEL), TRAINING_KEY, fraction, seed=stage
        )
        for stage, (df, fraction) in stages.items()
    }


def tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows sampled for hyperparameter tuning in the initial and update stages."""
    return union_with_source(_draw_tuning_samples(Snapshot(spark, data_dir)), "stage")


CLASS_RATE_SQL = """
    WITH train AS (SELECT isFraud FROM stored_sets WHERE split = 'train'),
    populations AS (
        SELECT 'initial' AS stage, 2 AS tenths, count(*) AS n, count(*) FILTER (isFraud = 1) AS f
        FROM train
        UNION ALL
        SELECT 'update', 3, count(*), count(*) FILTER (isFraud = 1)
        FROM (FROM train UNION ALL SELECT isFraud FROM staged_rows WHERE isFraud IN (0, 1))
    ), scopes AS (
        SELECT stage, 'population' AS scope, n AS n_rows, f AS n_frauds FROM populations
        UNION ALL
        SELECT stage, 'sample', n * tenths // 10 AS size,
               if(n = 0, 0, (2 * size * f + n - 1) // (2 * n))
        FROM populations
    )
    SELECT *, n_frauds / nullif(n_rows, 0) AS fraud_rate FROM scopes"""


def class_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed fraud rate of each tuning sample with that of its population."""
    return sample_fraud_rates(_draw_tuning_samples(Snapshot(spark, data_dir)))


def stratified_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw five independent samples from the stream pool, stratified by fraud label."""
    pool_df = Snapshot(spark, data_dir).stored_set("stream")
    batches_df = sampling.stratified_batches(pool_df, ["id"], BATCH_SIZES)
    return batches_df.select("batch_no", "pos", "id", LABEL)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the base and staged training rows to three folds, stratified by fraud label."""
    snapshot = Snapshot(spark, data_dir)
    train_df = build_training_set(
        snapshot.stored_set("train"), snapshot.table("staged_rows")
    )
    return sampling.stratified_folds(train_df, TRAINING_KEY).select(
        *TRAINING_KEY, LABEL, "fold"
    )
