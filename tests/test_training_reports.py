"""Tests for the training reports, evaluated on held-out rows of the sample data.

By default each fit is limited to a few trees. Use ``-m full_size`` to run with all 100.
"""

import math

import pytest

from tests.support import fraud_f1, run_sql
from txnrisk.models import boosting, mllib
from txnrisk.queries import experiments, scoring
from txnrisk.queries.quality import BEST_CANDIDATE_SQL
from txnrisk.queries.streams import STREAM_TOTALS_SQL
from txnrisk.queries.training_data import SET_COUNTS_SQL

MIN_F1 = 0.7


@pytest.fixture(
    autouse=True, params=[10, pytest.param(100, marks=pytest.mark.full_size)]
)
def n_trees(request, monkeypatch):
    def boost_with_tree_limit(examples, **params):
        return mllib.boost(examples, **params | {"maxIter": request.param})

    monkeypatch.setattr(boosting, "boost", boost_with_tree_limit)
    return request.param


@pytest.fixture(scope="module")
def sizes(small_dir):
    counts = run_sql(SET_COUNTS_SQL, small_dir).to_pylist()
    return {row["set_name"]: row["n_rows"] for row in counts}


@pytest.fixture(scope="module")
def champion(small_dir):
    versions = run_sql(scoring.VERSION_BACKTEST_SQL, small_dir).to_pylist()
    return max(versions, key=lambda row: row["version"])


def n_decisions(row):
    return row.tp + row.fp + row.fn + row.tn


def test_reloaded_model_matches_fitted_model_scores(spark, small_dir, sizes):
    rows = experiments.model_roundtrip(spark, small_dir).collect()
    assert (
        sum(row.same for row in rows) == sizes["test"]
        and fraud_f1(rows, "p_loaded") >= MIN_F1
    )


def test_grid_search_scores_each_sampled_row_once_per_candidate(spark, medium_dir):
    folds = experiments.grid_search(spark, medium_dir).collect()
    n_train = run_sql("FROM stored_sets WHERE split = 'train'", medium_dir).num_rows
    assert {row.sample_rows for row in folds} == {n_train // 5}
    assert max(row.mean_f1 for row in folds) >= MIN_F1
    assert sum(map(n_decisions, folds)) == 4 * folds[0].sample_rows
    assert [row.mean_f1 for row in folds if row.best] == [
        max(row.mean_f1 for row in folds)
    ] * 3


def test_refit_uses_best_params_from_latest_search(spark, small_dir):
    best_candidate = max(
        run_sql(BEST_CANDIDATE_SQL, small_dir).to_pylist(), key=lambda r: r["search_id"]
    )
    rows = experiments.refit_best(spark, small_dir).collect()
    assert (rows[0].max_depth, rows[0].pos_weight) == (
        best_candidate["max_depth"],
        best_candidate["pos_weight"],
    )
    assert fraud_f1(rows) >= MIN_F1


# Use all 100 trees: decision stumps converge slowly and are cheap to train.
@pytest.mark.parametrize("n_trees", [100], indirect=True)
def test_class_weighting_increases_positive_predictions(spark, small_dir):
    unweighted, weighted = sorted(
        experiments.class_weight_effect(spark, small_dir).collect()
    )
    assert weighted.mean_probability > unweighted.mean_probability
    assert weighted.tp + weighted.fp > unweighted.tp + unweighted.fp
    assert min(unweighted.f1, weighted.f1) >= MIN_F1


def test_balance_features_add_two_model_inputs(spark, small_dir):
    rows = sorted(experiments.balance_features_model(spark, small_dir).collect())
    assert [row[:2] for row in rows] == [("balances", 9), ("plain", 7)]
    assert all(row.f1 >= MIN_F1 and n_decisions(row) == row.test_rows for row in rows)


def test_training_loss_decreases_as_trees_are_added(spark, small_dir, n_trees):
    curve = sorted(experiments.boosting_loss_curve(spark, small_dir).collect())
    assert [row.n_trees for row in curve] == list(range(1, n_trees + 1))
    assert curve[0].train_loss > curve[n_trees // 10].train_loss > curve[-1].train_loss
    (best,) = (row for row in curve if row.best)
    assert best.test_loss == min(row.test_loss for row in curve) < 0.2


def test_learning_curve_reaches_min_f1_with_enough_fraud_examples(
    spark, small_dir, sizes
):
    curve = sorted(experiments.learning_curve(spark, small_dir).collect())
    per_mille = (100, 325, 550, 775, 1000)
    assert [row.train_rows for row in curve] == [
        sizes["train"] * n // 1000 for n in per_mille
    ]
    assert min(row.test_f1 for row in curve if row.train_frauds >= 100) >= MIN_F1


def test_model_reaches_min_f1_on_out_of_time_split(spark, small_dir):
    _, out_of_time = sorted(experiments.out_of_time_eval(spark, small_dir).collect())
    assert (
        0.7
        <= out_of_time.train_rows / (out_of_time.train_rows + out_of_time.test_rows)
        < 0.72
    )
    assert out_of_time.f1 >= MIN_F1


def assert_valid_challenger_run(run, champion, n_training_rows):
    should_promote = run.challenger_f1 > run.champion_f1
    assert run.champion_f1 == champion["f1"] and run.challenger_f1 >= MIN_F1
    assert (run.status == "promoted", run.current_version) == (
        should_promote,
        champion["version"] + should_promote,
    )
    assert run.sample_rows == n_training_rows * 3 // 10
