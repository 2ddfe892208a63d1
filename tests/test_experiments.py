import math
from dataclasses import replace

import pytest
from pyspark.ml.feature import Binarizer, SQLTransformer

from tests.support import create_df, make_learnable_transactions, make_transaction
from txnrisk.models import experiments, tuning
from txnrisk.models.recipes import Recipe, model_from_trees
from txnrisk.schema import TRANSACTION_WITH_ID_SCHEMA

ONE_TREE = Recipe(n_trees=1)
SPLITS_SCHEMA = {**TRANSACTION_WITH_ID_SCHEMA, "split": "string"}


def transactions(spark, ids):
    return create_df(
        spark, make_learnable_transactions(ids), TRANSACTION_WITH_ID_SCHEMA
    )


def test_cross_validation_reuses_folds_and_selects_simplest_top_candidate(
    spark, monkeypatch
):
    prepare_calls = []
    original_prepare = Recipe.prepare
    monkeypatch.setattr(
        Recipe,
        "prepare",
        lambda *args: prepare_calls.append(1) or original_prepare(*args),
    )
    sample = tuning.build_cv_sample(transactions(spark, range(500)), ["id"], 0.2)
    fold_results = tuning.cross_validate(sample, ONE_TREE).collect()

    assert (len(fold_results), len(prepare_calls)) == (12, 3)
    class_counts = {
        (row.fold, row.tp + row.fn, row.fp + row.tn) for row in fold_results
    }
    assert sorted(counts[1:] for counts in class_counts) == [(6, 27), (7, 26), (7, 27)]
    assert [
        (r.max_depth, r.pos_weight, r.mean_score) for r in fold_results if r.best
    ] == [(3, 1, 1.0)] * 3
    assert all(row.mean_score < 1 for row in fold_results if row.max_depth == 1)


def test_tune_falls_back_to_simplest_candidate_when_sample_is_too_small(spark):
    result = tuning.tune(transactions(spark, range(50)), ["id"], 0.2, ONE_TREE)
    assert result == tuning.TuningResult(
        replace(ONE_TREE, max_depth=1, pos_weight=1), None, 10, 2
    )


def test_tune_selects_transformer_param_by_average_precision(spark):
    binarizer = Binarizer(inputCol="amount", outputCol="large")
    drop_amount = SQLTransformer(statement="SELECT * EXCEPT (amount) FROM __THIS__")
    recipe = replace(
        ONE_TREE, features=["type", "amount"], extra_steps=[binarizer, drop_amount]
    )
    grid = tuning.SearchGrid(
        {"Binarizer.threshold": [5000.0, 500.0]}, "average_precision", n_folds=2
    )
    result = tuning.tune(
        transactions(spark, range(100)), ["id"], 1, recipe, grid, parallel_fits=1
    )

    assert (result.recipe.extra_steps[0].getThreshold(), result.mean_score) == (500, 1)
    # With no signal from the amount, all transfers get the same score and a third are fraudulent.
    assert result.folds.first().mean_score == pytest.approx(1 / 3, abs=0.02)


def test_learning_curve_uses_exact_sample_sizes(spark):
    train_df = transactions(spark, range(200))
    test_df = transactions(spark, range(200, 250))
    curve_df = experiments.learning_curve(
        train_df, test_df, shares=[0.01, 0.325, 1], recipe=ONE_TREE
    )
    assert sorted(
        curve_df.select("size_no", "train_rows", "train_frauds", "tp", "f1").collect()
    ) == [
        (1, 2, 0, 0, 0.0),
        (2, 65, 13, 10, 1.0),
        (3, 200, 40, 10, 1.0),
    ]


def test_time_holdout_starts_after_cutoff_and_excludes_null_steps(spark):
    rows = [
        {
            **row,
            "step": None if n >= 100 else n // 4,
            "split": ("train", "test", "stream")[n % 3],
        }
        for n, row in enumerate(make_learnable_transactions(range(120)))
    ]
    splits_df = create_df(spark, rows, SPLITS_SCHEMA)
    report_df = experiments.compare_holdouts(splits_df, recipe=ONE_TREE)
    assert sorted(
        report_df.select("scheme", "cut_step", "train_rows", "test_rows").collect()
    ) == [
        ("random", None, 40, 40),
        ("time", 17, 72, 28),
    ]


def test_loss_curve_reports_clipped_log_loss_per_iteration(spark):
    model = model_from_trees([["amount", 50.0, True, -1.0, 1.0], 0.0, 100.0])
    rows = [
        make_transaction(1, amount=None, split=name)
        for name in ("train", "test", "stream")
    ]
    splits_df = create_df(
        spark, rows + [make_transaction(2, isFraud=1, split="train")] * 3, SPLITS_SCHEMA
    )
    base_loss = math.log(1 + math.exp(-1))
    clipped_loss = -math.log(1e-15)

    assert sorted(map(tuple, experiments.loss_curve(model, splits_df).collect())) == [
        pytest.approx((1, base_loss, base_loss, True)),
        pytest.approx((2, base_loss, base_loss, False)),
        pytest.approx((3, clipped_loss / 4, clipped_loss, False)),
    ]
