"""Hyperparameter and champion model selection. Inputs have one row per fold, run or batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofmonth,
    format_string,
    hour,
    lit,
    minute,
    month,
    struct,
    when,
    year,
)

CANDIDATE = ("max_depth", "pos_weight")
# Treat means as tied if they differ only by floating-point error from summation order.
TIE_TOLERANCE = 1e-12


def candidate_params_as_int() -> list[Column]:
    """Return ``max_depth`` and ``pos_weight`` cast to integers, as in the default grid."""
    return [col(name).cast("int") for name in CANDIDATE]


def rank_candidates(folds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each candidate's ``mean_f1`` across folds and flag the ``best`` in each search.

    Ties go to the simpler model: the lower depth, then the lower fraud weight.
    """
    search_window = Window.partitionBy(*by)
    candidate = struct(*CANDIDATE)
    has_top_f1 = col("mean_f1") >= F.max("mean_f1").over(search_window) - TIE_TOLERANCE
    return (
        folds.groupBy(*by, *CANDIDATE)
        .agg(avg("f1").alias("mean_f1"))
        .withColumns(
            {"n_candidates": count("*").over(search_window), "leads": has_top_f1}
        )
        .withColumn(
            "best",
            candidate == F.min(when(col("leads"), candidate)).over(search_window),
        )
        .drop("leads")
    )


def rank_runs(metrics: DataFrame) -> DataFrame:
    """Compare each run with the champion among the runs that preceded it.

    Adds ``champion_run``, ``champion_f1`` and ``status``: ``initial`` for the first run,
    ``promoted`` for a strictly higher F1 and ``kept`` when the champion is retained.
    """
    prior_runs_window = Window.orderBy("run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    champion_f1 = col("champion_f1")
    status = when(champion_f1.isNull(), "initial").when(
        col("f1") > champion_f1, "promoted"
    )
    promoted_run_id = when(col("status") != "kept", col("run_id"))
    return (
        metrics.withColumn("champion_f1", F.max("f1").over(prior_runs_window))
        .withColumn("status", status.otherwise("kept"))
        .withColumn("champion_run", F.max(promoted_run_id).over(prior_runs_window))
    )


def _format_timestamped_name(template: str, timestamp_col: str) -> Column:
    """Fill the template with ``yyyyMMdd_HHmm``, built from parts to avoid time zone conversion."""
    parts = (
        part_fn(timestamp_col) for part_fn in (year, month, dayofmonth, hour, minute)
    )
    return format_string(template.format("%04d%02d%02d_%02d%02d"), *parts)


def model_name() -> Column:
    """Build a model version's display name from ``created_at``, at minute precision."""
    return _format_timestamped_name("model_{}", "created_at")


def batch_name() -> Column:
    """Build a batch's display name from ``staged_at``, at minute precision."""
    return _format_timestamped_name("{}_new_samples", "staged_at")


def build_display_names(versions: DataFrame, staged: DataFrame) -> DataFrame:
    """Build model and batch display names. Names can collide, so numeric ids are the keys."""
    models = versions.select(
        lit("model").alias("kind"),
        col("version").alias("ref_id"),
        model_name().alias("label"),
    )
    batches = (
        staged.groupBy("batch_id")
        .agg(F.max("staged_at").alias("staged_at"))
        .select(
            lit("batch").alias("kind"),
            col("batch_id").alias("ref_id"),
            batch_name().alias("label"),
        )
    )
    is_duplicate_name = count("*").over(Window.partitionBy("label")) > 1
    return models.unionByName(batches).withColumn("collides", is_duplicate_name)
