"""Tests for how training partitioning and concurrency scale with row count, using synthetic data."""

import threading
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import create_df, make_learnable_transactions
from tests.workspaces import stage
from txnrisk.models import boosting, tuning
from txnrisk.models.boosting import BoostedTrees
from txnrisk.models.recipes import Recipe
from txnrisk.plans.train import train_initial
from txnrisk.schema import TRANSACTION_WITH_ID_SCHEMA
from txnrisk.session import WeightedSemaphore, run_in_parallel


def test_deduplicating_binned_rows_preserves_predictions(spark, monkeypatch):
    df = spark.range(30_000).selectExpr(
        "exp(hash(id, 1) / 1e9) AS x",
        "nullif(id % 5, 0) AS y",
        "int(x > 3 + id % 7) AS isFraud",
    )
    estimator = BoostedTrees(n_trees=3, pos_weight=4.5)
    n_examples, n_rows = (
        estimator.prepare(df).rows.agg(count("*"), F.sum("copies")).first()
    )
    assert n_examples < 3_000 and n_rows == 30_000

    def fit_and_predict():
        return [row.probability for row in estimator.fit(df).transform(df).collect()]

    probabilities_with_dedup = fit_and_predict()
    monkeypatch.setattr(boosting, "MIN_EXAMPLES_PER_TASK", 30_000)
    assert probabilities_with_dedup == pytest.approx(fit_and_predict(), abs=1e-9)


@pytest.mark.parametrize("n_rows", [10, 300_000, 2_000_000_000])
def test_max_bins_avoids_sampling_in_split_threshold_search(n_rows):
    assert n_rows <= boosting._get_mllib_max_bins(n_rows, boosting.N_BINS) ** 2 < 2**31


def test_fit_handles_all_duplicate_rows(spark):
    df = spark.range(30_000).selectExpr("double(NULL) AS x", "1 AS isFraud")
    assert BoostedTrees(n_trees=2).fit(df).transform(df).first().probability > 0.5


@pytest.mark.parametrize(("rows_per_core", "at_once"), [(5, 1), (25, 2), (40, 4)])
def test_fit_concurrency_is_limited_by_cache_capacity(
    spark, monkeypatch, rows_per_core, at_once
):
    df = spark.range(10 * spark.sparkContext.defaultParallelism).selectExpr(
        "id x", "0 isFraud"
    )
    active_fits = []
    active_counts = []
    barrier = threading.Barrier(at_once, timeout=60)

    def fake_boost(examples, **params):
        active_fits.append(examples)
        barrier.wait()
        time.sleep(0.3)
        active_counts.append(len(active_fits))
        active_fits.pop()
        return [0.0]

    monkeypatch.setattr(boosting, "boost", fake_boost)
    monkeypatch.setattr(boosting, "CACHED_ROWS_PER_CORE", rows_per_core)
    estimator = BoostedTrees(n_trees=1)
    assert (
        list(
            run_in_parallel(spark, estimator.fit_trees, [estimator.prepare(df)] * 4, 4)
        )
        == [[0.0]] * 4
    )
    assert max(active_counts) == at_once


def test_semaphore_releases_permits_on_exception():
    semaphore = WeightedSemaphore()
    acquired = threading.Event()
    with pytest.raises(ValueError), semaphore.share(1, 1):
        raise ValueError

    def acquire():
        with semaphore.share(1, 1):
            acquired.set()

    threading.Thread(target=acquire, daemon=True).start()
    assert acquired.wait(30)


@pytest.fixture
def tasks_per_fit(monkeypatch):
    """Stub out training and record each fit's partition count, with a minimum of ten rows per task."""
    partition_counts = []

    def fake_boost(examples, **params):
        partition_counts.append(examples.rdd.getNumPartitions())
        return [0.0]

    monkeypatch.setattr(boosting, "boost", fake_boost)
    monkeypatch.setattr(boosting, "MIN_EXAMPLES_PER_TASK", 10)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 8)
    return partition_counts


@pytest.mark.parametrize(("parallel_fits", "n_tasks"), [(12, 2), (1, 8)])
def test_grid_search_divides_cores_among_concurrent_fits(
    spark, tasks_per_fit, parallel_fits, n_tasks
):
    sample_df = spark.range(160).selectExpr(
        "id amount", "int(id > 99) isFraud", "id % 2 fold"
    )
    grid = tuning.SearchGrid({"max_depth": [1, 3]}, n_folds=2)
    folds_df = tuning.cross_validate(
        sample_df, Recipe(features=["amount"]), grid, parallel_fits
    )
    assert tasks_per_fit == [n_tasks] * 4
    assert [row.fit_rows for row in folds_df.collect()] == [80] * 4


def test_large_fits_use_all_cores_even_when_concurrent():
    row_counts = [0, 100_000, 1_000_000, 6_000_000]
    assert [boosting._get_num_partitions(n_rows, 12, 12) for n_rows in row_counts] == [
        1,
        1,
        5,
        12,
    ]


@pytest.mark.parametrize(
    ("millions", "n_tasks"), [(24, 12), (25, 24), (33, 24), (49, 36)]
)
def test_large_fit_partition_count_is_multiple_of_core_count(millions, n_tasks):
    assert boosting._get_num_partitions(millions * 1_000_000, 12) == n_tasks


def write_splits(workspace, n_train):
    rows = make_learnable_transactions(range(n_train), split="train")
    rows += make_learnable_transactions(range(n_train, n_train + 20), split="test")
    schema = {**TRANSACTION_WITH_ID_SCHEMA, "split": "string"}
    workspace.sets.replace(create_df(workspace.spark, rows, schema))


def test_duplicate_rows_do_not_inflate_example_or_partition_counts(spark):
    df = spark.range(400_000).selectExpr("id % 10 AS x", "int(id % 10 = 9) AS isFraud")
    examples_df = BoostedTrees().prepare(df).rows
    n_examples, n_rows = examples_df.agg(count("*"), F.sum("copies")).first()
    assert n_examples < 600 and n_rows == 400_000
    assert examples_df.rdd.getNumPartitions() == 1


def test_fits_reserve_cache_capacity_by_deduplicated_example_count(spark, monkeypatch):
    barrier = threading.Barrier(2, timeout=20)

    def fake_boost(examples, **params):
        barrier.wait()
        return [0.0]

    monkeypatch.setattr(boosting, "boost", fake_boost)
    monkeypatch.setattr(boosting, "CACHED_ROWS_PER_CORE", 1_000)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 8)
    estimator = BoostedTrees(n_trees=1)
    examples = estimator.prepare(
        spark.range(30_000).selectExpr("id % 10 AS x", "0 AS isFraud")
    )
    assert (
        list(run_in_parallel(spark, estimator.fit_trees, [examples] * 2, 2))
        == [[0.0]] * 2
    )


def test_duplicating_only_features_with_nulls_yields_same_trees(spark, monkeypatch):
    df = spark.range(500).selectExpr(
        "id % 17 AS x",
        "nullif(id % 5, 0) AS y",
        "int(x + nvl(y, 9) > 12 + id % 3) AS isFraud",
    )
    estimator = BoostedTrees(n_trees=3)
    narrow_examples = estimator.prepare(df)
    original_init = boosting.Bins.__init__
    monkeypatch.setattr(
        boosting.Bins,
        "__init__",
        lambda bins, edges, n_rows, _: original_init(bins, edges, n_rows, [*edges]),
    )
    wide_examples = estimator.prepare(df)
    assert [
        len(examples.rows.first().features)
        for examples in (narrow_examples, wide_examples)
    ] == [3, 4]
    assert estimator.fit_trees(narrow_examples) == estimator.fit_trees(wide_examples)
