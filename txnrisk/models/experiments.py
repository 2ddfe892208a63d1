"""Offline experiments that guide model settings. None of them changes the production model."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    posexplode_outer,
    row_number,
    when,
)

from txnrisk.functions.decisions import (
    CONFUSION_COLUMNS,
    confusion_counts,
    classification_metrics,
)
from txnrisk.functions.transactions import is_fraud, is_labelled
from txnrisk.models.recipes import (
    PARALLEL_FITS,
    Recipe,
    evaluate,
    transform_features,
    score,
)
from txnrisk.models.steps import PASSTHROUGH_PREFIX, NON_FEATURES
from txnrisk.models.trees import to_probability
from txnrisk.operators.frames import union_with_source
from txnrisk.operators.sampling import nested_samples
from txnrisk.operators.training_sets import get_step_quantile
from txnrisk.schema import LABEL
from txnrisk.session import run_in_parallel

LEARNING_CURVE_FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)
_MIN_PROBABILITY = 1e-15


class Trial(NamedTuple):
    """A model recipe with its train and test sets."""

    recipe: Recipe
    train: DataFrame
    test: DataFrame


def _run_trial(trial: Trial) -> DataFrame:
    model = trial.recipe.fit(trial.train)
    train_metrics = evaluate(model, trial.train)
    n_features = len(
        set(transform_features(model, trial.train).columns) - set(NON_FEATURES)
    )
    test_stats_df = score(model, trial.test.filter(is_labelled())).agg(
        count("*").alias("test_rows"),
        count_if(is_fraud()).alias("test_frauds"),
        avg("probability").alias("mean_probability"),
        *confusion_counts(),
    )
    return test_stats_df.withColumns(
        {
            **classification_metrics(),
            "n_features": lit(n_features),
            "train_rows": lit(
                sum(train_metrics[name] for name in CONFUSION_COLUMNS)
            ).cast("bigint"),
            "train_frauds": lit(train_metrics.tp + train_metrics.fn).cast("bigint"),
            "train_f1": lit(train_metrics.f1),
        }
    )


def run_trials(
    trials: Mapping[str | int, Trial],
    name_column: str,
    parallel_fits: int = PARALLEL_FITS,
) -> DataFrame:
    """Run trials in parallel and return one row per trial with dataset sizes and test metrics."""
    spark = next(iter(trials.values())).train.sparkSession
    results = list(run_in_parallel(spark, _run_trial, trials.values(), parallel_fits))
    return union_with_source(dict(zip(trials, results)), name_column)


def learning_curve(
    train: DataFrame,
    test: DataFrame,
    keys: Sequence[str] = ("id",),
    shares: Sequence[float] = LEARNING_CURVE_FRACTIONS,
    recipe: Recipe = Recipe(),
    parallel_fits: int = PARALLEL_FITS,
) -> DataFrame:
    """Run trials on growing stratified samples of ``train``, numbered by ``size_no`` from 1."""
    sampled_df = nested_samples(train, keys, shares)
    trials = {
        index + 1: Trial(recipe, sampled_df.filter(col("sample_no") <= index), test)
        for index in range(len(shares))
    }
    return run_trials(trials, "size_no", parallel_fits)


def compare_holdouts(
    splits_df: DataFrame, train_fraction: float = 0.7, recipe: Recipe = Recipe()
) -> DataFrame:
    """Compare the stored ``random`` holdout with a ``time`` holdout split at ``cut_step``.

    A random holdout allows temporal leakage: the model trains on rows later than its test rows.
    """
    cutoff = lit(get_step_quantile(splits_df, train_fraction)).cast("bigint")
    split, step = col("split"), col("step")
    trials = {
        "random": Trial(
            recipe,
            splits_df.filter(split == "train"),
            splits_df.filter(split == "test"),
        ),
        "time": Trial(
            recipe, splits_df.filter(step <= cutoff), splits_df.filter(step > cutoff)
        ),
    }
    results = run_trials(trials, "scheme")
    return results.withColumn("cut_step", when(col("scheme") == "time", cutoff))


def loss_curve(model: PipelineModel, splits_df: DataFrame) -> DataFrame:
    """Compute train and test log loss for each ``n_trees``, and flag the lowest test loss."""
    df = splits_df.filter(col("split").isin("train", "test") & is_labelled())
    split_col = f"{PASSTHROUGH_PREFIX}split"
    staged_df = model.stages[-1].with_stages(
        transform_features(model, df.withColumn(split_col, df.split))
    )

    true_class_prob = to_probability(
        when(is_fraud(), 1).otherwise(-1) * col("log_odds")
    )
    loss = F.abs(log(greatest(true_class_prob, lit(_MIN_PROBABILITY))))
    loss_window = Window.orderBy(asc_nulls_last("test_loss"), "n_trees")
    return (
        staged_df.select(
            split_col, LABEL, posexplode_outer("stages").alias("tree_no", "log_odds")
        )
        .groupBy((col("tree_no") + 1).alias("n_trees"))
        .agg(
            avg(when(col(split_col) == "train", loss)).alias("train_loss"),
            avg(when(col(split_col) == "test", loss)).alias("test_loss"),
        )
        .withColumn("best", row_number().over(loss_window) == 1)
    )
