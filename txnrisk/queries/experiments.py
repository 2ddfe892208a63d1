"""Model training and comparison experiments on the stored splits."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from txnrisk.functions.decisions import CONFUSION_COLUMNS, METRIC_COLUMNS
from txnrisk.models import experiments
from txnrisk.models.experiments import Trial, run_trials
from txnrisk.models.recipes import Recipe, predict, score
from txnrisk.models.tuning import POS_WEIGHTS, cross_validate, build_cv_sample
from txnrisk.operators.selection import CANDIDATE, candidate_params_as_int
from txnrisk.operators.training_sets import build_training_set
from txnrisk.queries.quality import best_candidate
from txnrisk.schema import LABEL
from txnrisk.session import new_scratch_path
from txnrisk.settings import Settings
from txnrisk.sources.snapshot import Snapshot


def _load_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = Snapshot(spark, data_dir)
    return snapshot.stored_set("train"), snapshot.stored_set("test")


def _save_and_reload(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    path = new_scratch_path(spark, "model")
    model.save(path)
    return PipelineModel.load(path)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default model on the training set and score the test set."""
    train, test = _load_train_and_test(spark, data_dir)
    return predict(Recipe().fit(train), test).select(
        "id", LABEL, "probability", "predicted"
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a fitted model's test set scores before and after saving and reloading it."""
    train, test = _load_train_and_test(spark, data_dir)
    model = Recipe().fit(train)
    scored = score(
        _save_and_reload(spark, model), score(model, test, "p_fitted"), "p_loaded"
    )
    scores_match = F.abs(col("p_fitted") - col("p_loaded")) <= 1e-12
    return scored.select(
        "id", LABEL, "p_fitted", "p_loaded", scores_match.alias("same")
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each depth and fraud weight on a 20% stratified sample of the training set."""
    train = Snapshot(spark, data_dir).stored_set("train")
    sample = build_cv_sample(train, ["id"], Settings().initial_sample_share)
    sample_size = lit(sample.count()).cast("bigint").alias("sample_rows")
    folds = cross_validate(sample).withColumnsRenamed(
        {"score": "f1", "mean_score": "mean_f1"}
    )
    return folds.select(
        *candidate_params_as_int(),
        "fold",
        sample_size,
        *CONFUSION_COLUMNS,
        "f1",
        "mean_f1",
        "best"
    )


def refit_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the latest search's best model on all training rows, save it and score the test set."""
    snapshot = Snapshot(spark, data_dir)
    best_params = best_candidate(spark, data_dir).orderBy(desc("search_id")).first()
    if best_params is None:
        raise LookupError("no parameter search has been logged")
    train = build_training_set(
        snapshot.stored_set("train"), snapshot.table("staged_rows")
    )
    model = Recipe(
        max_depth=best_params.max_depth, pos_weight=best_params.pos_weight
    ).fit(train)
    scored = score(_save_and_reload(spark, model), snapshot.stored_set("test"))
    param_cols = (lit(best_params[name]).alias(name) for name in CANDIDATE)
    return scored.select("id", LABEL, *param_cols, "probability")


def class_weight_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision-recall trade-off across fraud class weights, using depth-1 trees."""
    train, test = _load_train_and_test(spark, data_dir)
    trials = {
        weight: Trial(Recipe(max_depth=1, pos_weight=weight), train, test)
        for weight in POS_WEIGHTS
    }
    return run_trials(trials, "pos_weight").select(
        "pos_weight",
        "test_rows",
        "test_frauds",
        "mean_probability",
        *CONFUSION_COLUMNS,
        *METRIC_COLUMNS
    )


def balance_features_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation comparing models with and without the balance features."""
    train, test = _load_train_and_test(spark, data_dir)
    trials = {
        "plain": Trial(Recipe(), train, test),
        "balances": Trial(Recipe(balance_features=True), train, test),
    }
    return run_trials(trials, "variant").select(
        "variant", "n_features", "test_rows", "test_frauds", *CONFUSION_COLUMNS, "f1"
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test loss per boosting iteration to show how many trees are needed."""
    snapshot = Snapshot(spark, data_dir)
    model = Recipe().fit(snapshot.stored_set("train"))
    return experiments.loss_curve(model, snapshot.table("stored_sets"))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure model performance as a function of training set size."""
    return experiments.learning_curve(
        *_load_train_and_test(spark, data_dir)
    ).selectExpr(
        "size_no",
        "train_rows",
        "train_frauds",
        "train_f1",
        *CONFUSION_COLUMNS,
        "f1 AS test_f1"
    )


def out_of_time_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare performance on the random holdout with an out-of-time holdout."""
    return experiments.compare_holdouts(
        Snapshot(spark, data_dir).table("stored_sets")
    ).select(
        "scheme",
        "cut_step",
        "train_rows",
        "test_rows",
        "test_frauds",
        *CONFUSION_COLUMNS,
        "f1"
    )
