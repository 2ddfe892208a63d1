import math
import random

import pytest

from tests.support import create_df
from txnrisk.operators import evaluation, selection

SCORE_SCHEMA = {"run_id": "bigint", "id": "bigint", "probability": "double"}
LABEL_SCHEMA = {"id": "bigint", "isFraud": "bigint"}


def test_run_metrics_are_computed_for_fraud_class_only(spark):
    labels_df = create_df(
        spark, [(id_, int(id_ < 3)) for id_ in range(10)], LABEL_SCHEMA
    )
    scores_df = create_df(
        spark,
        [(1, 0, 0.9), (1, 0, 0.9), (1, 5, 0.6), (1, 1, 0.5), (2, 0, 0.1)],
        SCORE_SCHEMA,
    )
    assert sorted(
        map(tuple, evaluation.compute_run_metrics(scores_df, labels_df).collect())
    ) == [
        (1, 1, 1, 2, 6, 0.5, 1 / 3, 0.4),
        (2, 0, 0, 3, 7, 0, 0, 0),
    ]


def test_average_precision_estimate_is_accurate_across_score_scales(spark, monkeypatch):
    monkeypatch.delattr(evaluation, "running_totals")
    rng = random.Random(0)
    labels = [int(rng.random() < 0.1) for _ in range(1500)]
    raw_scores = [
        min(max(rng.gauss(0.3 + 0.3 * label, 0.15), 0), 1) for label in labels
    ]
    scalings = [
        lambda p: p,
        lambda p: 0.5 + p * 1e-9,
        lambda p: 1 - (1 - p) ** 8,
        lambda p: p + 7,
    ]
    scalings.append(
        lambda p: {0: -math.inf, max(raw_scores): math.inf}.get(p, 1e300 * p)
    )
    scores_df = create_df(
        spark,
        [
            (run_id, id_, scale(p))
            for run_id, scale in enumerate(scalings)
            for id_, p in enumerate(raw_scores)
        ],
        SCORE_SCHEMA,
    )

    def precision_at(threshold):
        flagged_labels = [
            label for label, p in zip(labels, raw_scores) if p >= threshold
        ]
        return sum(flagged_labels) / len(flagged_labels)

    exact_ap = sum(
        precision_at(p) for p, label in zip(raw_scores, labels) if label
    ) / sum(labels)
    labels_df = create_df(spark, enumerate(labels), LABEL_SCHEMA)
    estimates = (
        evaluation.estimate_average_precision(scores_df, labels_df)
        .orderBy("run_id")
        .collect()
    )
    assert [tuple(row) for row in estimates] == [
        (run_id, 1500, sum(labels), pytest.approx(exact_ap, abs=0.01))
        for run_id in range(5)
    ]


def test_only_a_strictly_better_run_becomes_champion(spark):
    runs_df = create_df(
        spark,
        enumerate([0.8, 0.8, 0.7, 0.9, 0.85]),
        {"run_id": "bigint", "f1": "double"},
    )
    ranked_df = selection.rank_runs(runs_df).orderBy("run_id")
    assert ranked_df.select("status", "champion_run", "champion_f1").collect() == [
        ("initial", None, None),
        ("kept", 0, 0.8),
        ("kept", 0, 0.8),
        ("promoted", 0, 0.8),
        ("kept", 3, 0.9),
    ]


def test_near_tie_selects_simpler_candidate(spark):
    fold_scores = [(3, 1, 0.9 + 1e-13), (1, 9, 0.8), (1, 9, 1.0), (1, 1, 0.9 - 1e-9)]
    scores_df = create_df(
        spark, fold_scores, {"max_depth": "int", "pos_weight": "int", "f1": "double"}
    )
    best_df = selection.rank_candidates(scores_df).filter("best")
    assert best_df.select("max_depth", "pos_weight", "n_candidates").collect() == [
        (1, 9, 3)
    ]
