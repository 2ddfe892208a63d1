"""Model evaluation metrics computed from logged scores.

``scores`` has ``run_id``, ``id`` and ``probability``; retried writes may have left duplicates.
``labels`` has one row per ``id``; those labelled 0 or 1 are the test set. A test row that a run
did not score counts as not flagged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from txnrisk.functions.decisions import (
    CONFUSION_COLUMNS,
    THRESHOLD,
    confusion_counts,
    is_flagged,
    classification_metrics,
)
from txnrisk.functions.numbers import nan_to_null, ratio_or_zero
from txnrisk.functions.transactions import is_fraud, is_labelled
from txnrisk.operators.lookup import join_lookup
from txnrisk.operators.ordering import running_totals
from txnrisk.schema import LABEL
from txnrisk.session import checkpoint

# Score histogram bins have equal width in log-odds, so they are narrowest near 0 and 1, where a
# confident model's scores concentrate. There are fewer than 15,000 bins.
_BINS_PER_LOGIT = 256
_SCORE_EPSILON = 1e-12
# Per refinement pass: the maximum number of bins to split per run, and the sub-bins for each.
_BINS_TO_SPLIT = 256
_SUB_BINS_PER_BIN = 64


def classification_report(
    scored_df: DataFrame, by: Sequence[str | Column] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for labelled rows with ``probability``."""
    counts = scored_df.groupBy(*by).agg(*confusion_counts(threshold=threshold))
    return counts.withColumns(classification_metrics())


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Keep the highest score per run and id, with NaN as null. Duplicates are combined map-side."""
    probability = F.max(nan_to_null("probability"))
    return scores.groupBy("run_id", "id").agg(probability.alias("probability"))


def separate_labels(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows without label-leaking columns, and the labels keyed by ``id``."""
    return df.drop(LABEL, "isFlaggedFraud"), df.select("id", LABEL)


def attach_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join the labels on ``id``, adding a ``listed`` flag for ids that matched."""
    label_lookup = labels.select("id", LABEL, lit(True).alias("listed"))
    return df.join(label_lookup, "id", "left").fillna({"listed": False})


def _get_test_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop missing scores, deduplicate the rest and join them to the test set labels."""
    valid_scores = scores.dropna(subset=["probability"])
    return deduplicate_scores(valid_scores).join(labels.filter(is_labelled()), "id")


def _get_run_class_counts(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ``run_id`` with the test set's ``n_frauds`` and ``n_others``."""
    count_exprs = count_if(is_fraud()).alias("n_frauds"), count_if(~is_fraud()).alias(
        "n_others"
    )
    class_counts = labels.filter(is_labelled()).agg(struct(*count_exprs))
    runs = scores.select("run_id").distinct()
    return runs.withColumn("sizes", class_counts.scalar()).select("run_id", "sizes.*")


def _tp_fp_counts() -> list[Column]:
    return [count_if(is_fraud()).alias("tp"), count_if(~is_fraud()).alias("fp")]


def _with_confusion_metrics(counts: DataFrame, *keys: str) -> DataFrame:
    negative_counts = {
        "fn": col("n_frauds") - col("tp"),
        "tn": col("n_others") - col("fp"),
    }
    return (
        counts.withColumns(negative_counts)
        .select(*keys, *CONFUSION_COLUMNS)
        .withColumns(classification_metrics())
    )


def compute_run_metrics(
    scores: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per run, joining only flagged scores."""
    flagged_df = _get_test_scores(
        scores.filter(is_flagged(threshold=threshold)), labels
    )
    counts = _get_run_class_counts(scores, labels).join(
        flagged_df.groupBy("run_id").agg(*_tp_fp_counts()), "run_id", "left"
    )
    return _with_confusion_metrics(counts.fillna(0, subset=["tp", "fp"]), "run_id")


def threshold_sweep(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the metrics of ``compute_run_metrics`` at every ``threshold_pct`` from 1 to 99.

    ``best`` marks the threshold with the highest F1 in each run. Each score is counted once, at
    the highest threshold it exceeds, and the counts are then summed cumulatively.
    """
    probability = col("probability")
    nearest_pct = least(greatest(rint(probability * 100), lit(1)), lit(99))
    max_exceeded_pct = (
        when(probability > nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .cast("int")
    )
    threshold_counts = (
        _get_test_scores(scores.filter(is_flagged(threshold=0.01)), labels)
        .groupBy("run_id", max_exceeded_pct.alias("threshold_pct"))
        .agg(*_tp_fp_counts())
    )
    run_window = Window.partitionBy("run_id")
    cumulative_window = run_window.orderBy(desc("threshold_pct"))
    cumulative_counts = (
        _get_run_class_counts(scores, labels)
        .withColumn("threshold_pct", explode(sequence(lit(1), lit(99))))
        .join(threshold_counts, ["run_id", "threshold_pct"], "left")
        .fillna(0, subset=["tp", "fp"])
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("tp", "fp")}
        )
    )
    is_best = row_number().over(run_window.orderBy(desc("f1"), "threshold_pct")) == 1
    return _with_confusion_metrics(
        cumulative_counts, "run_id", "threshold_pct"
    ).withColumn("best", is_best)


def _score_level_counts() -> list[Column]:
    return [count("*").alias("ids"), count_if(is_fraud()).alias("frauds")]


def _mean_over_frauds(
    score_levels: DataFrame, runs: DataFrame, **metrics: Column
) -> DataFrame:
    """Average each metric over all test frauds per run, evaluated at each fraud's score level."""
    weighted_sums = score_levels.groupBy("run_id").agg(
        F.sum("ids").alias("n_scored"),
        *(
            F.sum(col("frauds") * metric).alias(name)
            for name, metric in metrics.items()
        ),
    )
    return runs.join(weighted_sums, "run_id", "left").select(
        "run_id",
        coalesce("n_scored", lit(0)).alias("n_scored"),
        "n_frauds",
        *(ratio_or_zero(col(name), col("n_frauds")).alias(name) for name in metrics),
    )


def _average_precision(
    scored_df: DataFrame, runs: DataFrame, sample_from: DataFrame
) -> DataFrame:
    negated_score = (-col("probability")).alias("level")
    score_levels = running_totals(
        scored_df.groupBy("run_id", negated_score).agg(*_score_level_counts()),
        "level",
        {"ids_so_far": col("ids"), "frauds_so_far": col("frauds")},
        by=["run_id"],
        sample_from=sample_from.select(negated_score).dropna(),
    )
    precision = col("frauds_so_far") / col("ids_so_far")
    return _mean_over_frauds(score_levels, runs, average_precision=precision)


def average_precision(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the exact average precision of each run. Tied scores share one threshold."""
    return _average_precision(
        _get_test_scores(scores, labels), _get_run_class_counts(scores, labels), scores
    )


def average_precision_of(scored_df: DataFrame) -> float:
    """Compute average precision for labelled rows with ``probability``; 0 if none are frauds."""
    labelled_df = scored_df.select(lit(0).alias("run_id"), "probability", LABEL).filter(
        is_labelled()
    )
    result = _average_precision(
        labelled_df, _get_run_class_counts(labelled_df, labelled_df), labelled_df
    ).first()
    return result.average_precision if result else 0.0


def _flag_bins_to_split(bins: DataFrame, tolerance: float) -> DataFrame:
    """Add each bin's ``precision`` and a ``split`` flag for bins to refine to meet ``tolerance``."""
    run_window = Window.partitionBy("run_id")
    cum_ids, cum_frauds = (
        F.sum(name).over(run_window.orderBy(desc("high"))) for name in ("ids", "frauds")
    )
    # Precision is highest if a bin's frauds rank first, and lowest at its first fraud if they rank last.
    max_precision = try_divide(cum_frauds, cum_ids - col("ids") + col("frauds"))
    min_precision = (cum_frauds - col("frauds") + 1) / (cum_ids - col("frauds") + 1)
    error_bound = when(
        col("low") < col("high"), col("frauds") * (max_precision - min_precision)
    )
    should_split = (
        (F.sum("doubt").over(run_window) > tolerance * F.sum("frauds").over(run_window))
        & (
            row_number().over(run_window.orderBy(desc("doubt"), "low"))
            <= _BINS_TO_SPLIT
        )
        & (col("doubt") > 0)
    )
    bin_metrics = {
        "precision": cum_frauds / cum_ids,
        "doubt": coalesce(error_bound, lit(0.0)),
    }
    return bins.withColumns(bin_metrics).withColumn("split", should_split)


def estimate_average_precision(
    scores: DataFrame, labels: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compute an ``estimate`` of each run's average precision from a bounded-size histogram.

    The histogram also gives an error bound. If scores are so concentrated that the bound exceeds
    ``tolerance``, the bins contributing most to it are split in further passes until it is met.
    """
    probability = col("probability")
    low = col("low")
    high = col("high")
    clipped = least(greatest(probability, lit(_SCORE_EPSILON)), lit(1 - _SCORE_EPSILON))
    initial_bin = floor(log(clipped / (1 - clipped)) * _BINS_PER_LOGIT)
    # The min and max get their own sub-bins, so that even a bin of infinite width shrinks.
    relative_position = nanvl(
        try_divide(probability / 2 - low / 2, high / 2 - low / 2), lit(0.0)
    )
    sub_bin_key = (
        probability == low,
        probability == high,
        floor(relative_position * _SUB_BINS_PER_BIN),
    )

    def build_histogram(df: DataFrame) -> DataFrame:
        bounds = F.min(probability).alias("low"), F.max(probability).alias("high")
        return df.groupBy("run_id", "cell").agg(*_score_level_counts(), *bounds)

    binned_df = _get_test_scores(scores, labels).withColumn("cell", initial_bin)
    bins = checkpoint(_flag_bins_to_split(build_histogram(binned_df), tolerance))
    while not (
        bins_to_split := bins.filter("split").select("run_id", "cell", low, high)
    ).isEmpty():
        scores_to_rebin = join_lookup(binned_df, bins_to_split, ["run_id", "cell"])
        binned_df = checkpoint(
            scores_to_rebin.withColumn("cell", xxhash64("cell", *sub_bin_key)).drop(
                "low", "high"
            )
        )
        sub_bins = build_histogram(binned_df)
        unsplit_bins = bins.filter("NOT split").select(sub_bins.columns)
        bins = checkpoint(_flag_bins_to_split(unsplit_bins.union(sub_bins), tolerance))
    return _mean_over_frauds(
        bins, _get_run_class_counts(scores, labels), estimate=col("precision")
    )
