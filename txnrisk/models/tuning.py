"""Cross-validated grid search over any settings of a recipe."""

import itertools
import logging
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from txnrisk.functions.decisions import CONFUSION_COLUMNS, METRIC_COLUMNS
from txnrisk.functions.transactions import row_and_fraud_counts
from txnrisk.models.recipes import (
    BOOSTING_SETTINGS,
    PARALLEL_FITS,
    PreparedTrainingData,
    Recipe,
    evaluate,
    score,
)
from txnrisk.operators.evaluation import average_precision_of
from txnrisk.operators.frames import create_literal_df
from txnrisk.operators.sampling import SEED, stratified_folds
from txnrisk.operators.selection import TIE_TOLERANCE
from txnrisk.schema import LABEL, require_columns
from txnrisk.session import checkpoint, run_in_parallel

log = logging.getLogger(__name__)

DEPTHS = (1, 3)
POS_WEIGHTS = (1, 9)
SEARCH_METRICS = (*METRIC_COLUMNS, "average_precision")
# Settings reported as separate columns.
REPORTED_SETTINGS = {
    "max_depth": "int",
    "pos_weight": "double",
    "n_trees": "int",
    "learning_rate": "double",
    "balance_features": "boolean",
}
FOLD_RESULT = {
    "candidate": "int",
    "settings": "string",
    **REPORTED_SETTINGS,
    "fold": "int",
    "fit_rows": "bigint",
    **dict.fromkeys(CONFUSION_COLUMNS, "bigint"),
    "score": "double",
    "mean_score": "double",
    "best": "boolean",
}


@dataclass(frozen=True)
class SearchGrid:
    """Parameter grid, metric and cross-validation settings for a search.

    ``settings`` maps any key accepted by ``Recipe.with_settings`` to its candidate values. List the
    simplest first: ties go to the earliest combination. The first combination is also the fallback,
    without evaluation, if the sample cannot give every fold ``min_per_class`` rows of both classes.
    """

    settings: Mapping[str, Sequence] = field(
        default_factory=lambda: {"max_depth": DEPTHS, "pos_weight": POS_WEIGHTS}
    )
    metric: str = "f1"
    n_folds: int = 3
    min_per_class: int = 1

    def __post_init__(self) -> None:
        if self.metric not in SEARCH_METRICS:
            raise ValueError(
                f"unknown metric {self.metric!r}; choose from {SEARCH_METRICS}"
            )
        for name, values in self.settings.items():
            if (
                isinstance(values, str)
                or not isinstance(values, Sequence)
                or not values
            ):
                raise ValueError(f"the grid needs a list of values for {name!r}")

    def candidates(self) -> list[dict[str, object]]:
        """Return every combination of values, with the last setting varying fastest."""
        combinations = itertools.product(*self.settings.values())
        return [dict(zip(self.settings, values)) for values in combinations]

    def recipes(self, base_recipe: Recipe) -> list[Recipe]:
        """Return one recipe per candidate by applying its settings to ``base_recipe``."""
        return list(map(base_recipe.with_settings, self.candidates()))


@dataclass(frozen=True)
class TuningResult:
    """The selected recipe and sample counts, plus mean score and fold results if a search ran."""

    recipe: Recipe
    mean_score: float | None
    sample_rows: int
    sample_frauds: int
    folds: DataFrame | None = None


def build_cv_sample(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float,
    recipe: Recipe = Recipe(),
    grid: SearchGrid = SearchGrid(),
    seed: int | str = SEED,
) -> DataFrame:
    """Checkpoint the features, label and ``fold`` of a stratified sample for reuse across fits."""
    features = dict.fromkeys(
        name for candidate in grid.recipes(recipe) for name in candidate.features
    )
    require_columns(df, features, "the search")
    sample_df = stratified_folds(df, keys, grid.n_folds, fraction, seed).dropna(
        subset=["fold"]
    )
    return checkpoint(
        sample_df.select(xxhash64(*keys).alias("id"), *features, LABEL, "fold")
    )


def cross_validate(
    sample_df: DataFrame,
    recipe: Recipe = Recipe(),
    grid: SearchGrid = SearchGrid(),
    parallel_fits: int = PARALLEL_FITS,
) -> DataFrame:
    """Return one ``FOLD_RESULT`` row per candidate and fold, with candidates numbered from 1.

    A fold is prepared once for all candidates that differ only in boosting settings. Each fit is
    distributed, and up to ``parallel_fits`` of them run concurrently.
    """
    spark = sample_df.sparkSession
    candidates = grid.candidates()
    recipes = grid.recipes(recipe)
    prep_settings = [
        {k: v for k, v in params.items() if k not in BOOSTING_SETTINGS}
        for params in candidates
    ]
    trials = list(itertools.product(range(len(candidates)), range(grid.n_folds)))
    prep_keys = {
        (index, fold): (prep_settings.index(prep_settings[index]), fold)
        for index, fold in trials
    }
    concurrency = min(parallel_fits, len(trials))

    def prepare_fold(trial: tuple[int, int]) -> PreparedTrainingData:
        index, fold = trial
        return recipes[index].prepare(
            sample_df.filter(col("fold") != fold), concurrency
        )

    unique_keys = sorted(set(prep_keys.values()))
    prepared = dict(
        zip(
            unique_keys,
            run_in_parallel(spark, prepare_fold, unique_keys, parallel_fits),
        )
    )

    def run_trial(trial: tuple[int, int]) -> dict:
        (index, fold), train_data = trial, prepared[prep_keys[trial]]
        model = recipes[index].fit_prepared(train_data)
        validation_df = sample_df.filter(col("fold") == fold)
        metrics = evaluate(model, validation_df).asDict()
        if grid.metric not in metrics:
            metrics[grid.metric] = average_precision_of(score(model, validation_df))
        return {
            **vars(recipes[index]),
            **metrics,
            "candidate": index + 1,
            "settings": str(candidates[index]),
            "fold": fold,
            "fit_rows": train_data.examples.bins.n_rows,
            "score": metrics[grid.metric],
        }

    slowest_first = sorted(trials, key=lambda trial: -recipes[trial[0]].max_depth)
    results = dict(
        zip(
            slowest_first,
            run_in_parallel(spark, run_trial, slowest_first, parallel_fits),
        )
    )
    means = [
        statistics.fmean(results[index, fold]["score"] for fold in range(grid.n_folds))
        for index in range(len(candidates))
    ]
    best_index = next(
        index for index, mean in enumerate(means) if mean >= max(means) - TIE_TOLERANCE
    )
    for (index, _), result in results.items():
        result |= {"mean_score": means[index], "best": index == best_index}
    records = [[results[trial][name] for name in FOLD_RESULT] for trial in trials]
    return create_literal_df(spark, records, FOLD_RESULT)


def tune(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float,
    recipe: Recipe = Recipe(),
    grid: SearchGrid = SearchGrid(),
    seed: int | str = SEED,
    parallel_fits: int = PARALLEL_FITS,
) -> TuningResult:
    """Select the candidate with the best mean cross-validation score on a stratified sample."""
    sample_df = build_cv_sample(df, keys, fraction, recipe, grid, seed)
    n_rows, n_frauds = sample_df.agg(*row_and_fraud_counts()).first()
    if min(n_frauds, n_rows - n_frauds) < grid.n_folds * grid.min_per_class:
        log.warning(
            "A sample of %d rows with %d frauds is too small to search",
            n_rows,
            n_frauds,
        )
        return TuningResult(grid.recipes(recipe)[0], None, n_rows, n_frauds)
    results_df = cross_validate(sample_df, recipe, grid, parallel_fits)
    best = results_df.filter("best").first()
    log.info(
        "%s won with a mean %s of %.3f", best.settings, grid.metric, best.mean_score
    )
    return TuningResult(
        grid.recipes(recipe)[best.candidate - 1],
        best.mean_score,
        n_rows,
        n_frauds,
        results_df,
    )
