import math
import random

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    create_df,
    fraud_f1,
    make_learnable_transactions,
    get_physical_plan,
    collect_records,
    make_transaction,
)
from txnrisk.models import steps
from txnrisk.models.boosting import Bins, BoostedTrees
from txnrisk.models.mllib import boost
from txnrisk.models.recipes import Recipe, evaluate, predict, score
from txnrisk.models.trees import TreeEnsemble
from txnrisk.queries.experiments import boosted_trees
from txnrisk.queries.features import EmptiedAccount
from txnrisk.queries.scoring import top_alerts
from txnrisk.schema import TRANSACTION_WITH_ID_SCHEMA, MissingColumnsError


def transactions(spark, rows):
    return create_df(spark, rows, TRANSACTION_WITH_ID_SCHEMA)


def test_balance_steps_mask_untracked_balances_before_computing_errors(spark):
    cases = {
        (100, 0, 0): [(-1, -1, 100), (None, None, None)],
        (0, 0, 0): [(0, 0, 0), (0, 0, 0)],
        (100, 500, 400): [(500, 400, 200), (500, 400, 0)],
        (100, 0, 100): [(0, 100, 0), (0, 100, 200)],
        (None, 0, 0): [(-1, -1, None), (None, None, None)],
        (NAN, -0.0, 0): [(-1, -1, None), (None, None, None)],
        (100, NAN, 0): [(None, 0, None), (None, 0, None)],
        (1, INF, INF): [(INF, INF, None), (INF, INF, None)],
    }
    steps_by_suffix = {
        "Dest": steps.DestinationBalances(),
        "Orig": steps.OriginBalances(),
    }
    for index, (suffix, step) in enumerate(steps_by_suffix.items()):
        schema = dict.fromkeys(
            ["amount", f"oldBalance{suffix}", f"newBalance{suffix}"], "double"
        )
        actual = (
            step.transform(create_df(spark, cases, schema)).drop("amount").collect()
        )
        assert actual == [expected[index] for expected in cases.values()]


@pytest.mark.parametrize(
    ("step", "column"),
    [
        (steps.SelectFeatures(), "step"),
        (steps.OriginBalances(), "amount"),
        (steps.OriginBalances(), "newBalanceOrig"),
        (steps.DestinationBalances(), "oldBalanceDest"),
    ],
)
def test_step_reports_missing_column(spark, step, column):
    with pytest.raises(MissingColumnsError, match=column):
        step.transform(transactions(spark, []).drop(column))


def test_select_features_preserves_requested_order(spark):
    selected_df = steps.SelectFeatures(["amount", "step"], carry=[]).transform(
        transactions(spark, [])
    )
    assert selected_df.columns == ["amount", "step"]


@pytest.mark.parametrize("listed", [2, 1], ids=["list", "table"])
def test_category_encoding_is_fixed_at_fit_time(spark, monkeypatch, listed):
    monkeypatch.setattr(steps, "MAX_LISTED_CATEGORIES", listed)

    def create_types_df(*names):
        return create_df(spark, [(name,) for name in names], {"type": "string"})

    encoder = steps.CategoryEncoder(["type"])
    model = encoder.fit(create_types_df("TRANSFER", "TRANSFER", None, "CASH_OUT"))
    assert model.transform(create_types_df("TRANSFER", "DEBIT", None)).collect() == [
        (1.0,),
        (None,),
        (None,),
    ]
    assert (model.dictionary is None) == (listed == 2)


@pytest.mark.parametrize("compiled", [100, 0], ids=["compiled", "walked"])
def test_trees_route_ties_right_and_missing_values_in_default_direction(
    spark, monkeypatch, compiled
):
    monkeypatch.setattr("txnrisk.models.trees.MAX_COMPILED_NODES", compiled)
    model = TreeEnsemble(
        [["x", 5.0, True, -1.0, 1.0], ["x", 5.0, False, -0.25, 0.25], 0.5]
    )
    log_odds = {4.0: -0.75, 5.0: 1.75, None: -0.25, NAN: -0.25, -INF: -0.75, INF: 1.75}
    scored_df = model.transform(
        create_df(spark, [(x,) for x in log_odds], {"x": "double"})
    )
    assert [row.probability for row in scored_df.collect()] == pytest.approx(
        [1 / (1 + math.exp(-value)) for value in log_odds.values()]
    )


def test_tree_scores_on_raw_values_match_mllib_on_binned_values(spark):
    rng = random.Random(0)
    xs = [None, *range(-4, 5)]
    ys = [None] * 30 + [rng.gauss(0, 1e6) for _ in range(200)]
    points = [(rng.choice(xs), rng.choice(ys)) for _ in range(600)]
    labelled_rows = [(x, y, int(x is None or x * (y or 0) > 0)) for x, y in points]
    df = create_df(
        spark, labelled_rows, {"x": "double", "y": "double", "isFraud": "bigint"}
    ).coalesce(1)

    bins = Bins.learn(df, ["x", "y"], 16)
    binned_df = bins.apply(df).withColumn("features", bins.vector())
    params = {"maxIter": 4, "maxDepth": 3, "stepSize": 0.3, "labelCol": "isFraud"}
    mllib_model = GBTClassifier(**params).fit(binned_df)
    trees = list(map(bins.over_values, boost(binned_df, **params)))

    mllib_scores = [
        row.probability[1] for row in mllib_model.transform(binned_df).collect()
    ]
    scored_rows = TreeEnsemble(trees).transform(df).collect()
    assert len(set(mllib_scores)) > 5
    assert [row.probability for row in scored_rows] == pytest.approx(
        mllib_scores, abs=1e-12
    )


def test_binning_limits_bin_count_and_isolates_frequent_value(spark):
    df = spark.range(50_000).selectExpr(
        "0 AS isFraud", "if(id % 2 = 0, 0, id - 10.5D) AS x"
    )
    bin_sizes = Bins.learn(df, ["x"], 16).apply(df).groupBy("x").count().collect()
    assert len(bin_sizes) <= 17 and max(size for _, size in bin_sizes) == 25_000


def test_detects_fraud_in_top_half_percent_of_amounts(spark):
    df = spark.range(50_000).selectExpr(
        "id + 1e6 AS amount", "int(id >= 49750) AS isFraud"
    )
    model = BoostedTrees(n_trees=10, max_depth=1).fit(df)
    assert fraud_f1(model.transform(df).collect()) == 1


@pytest.mark.parametrize("n_rows", [20_000, 45_000], ids=["one task", "three tasks"])
def test_trees_do_not_depend_on_partitioning(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "exp(hash(id, 1) / 3e8) AS x",
        "hash(id, 2) AS y",
        "int(x * y + hash(id) > 1e11) isFraud",
    )
    models = (
        BoostedTrees(n_trees=3).fit(train_df) for train_df in (df, df.repartition(7))
    )
    original_trees, repartitioned_trees = (model.get_trees() for model in models)
    assert original_trees == repartitioned_trees


@pytest.mark.parametrize("label_of_missing", [0, 1])
def test_single_split_learns_default_direction_for_missing_values(
    spark, label_of_missing
):
    labels = {-INF: 0, 1.0: 0, 2.0: 0, 8.0: 1, INF: 1, None: label_of_missing}
    df = create_df(
        spark, list(labels.items()) * 5, {"x": "double", "isFraud": "bigint"}
    )
    model = BoostedTrees(n_trees=1, max_depth=1).fit(df)
    assert fraud_f1(model.transform(df).collect()) == 1


@pytest.mark.parametrize(("pos_weight", "flagged"), [(1, False), (9, True)])
def test_fit_accounts_for_duplicate_rows_and_class_weight(spark, pos_weight, flagged):
    df = create_df(
        spark, [(1.0, 1)] + [(1.0, 0)] * 4, {"x": "double", "isFraud": "bigint"}
    )
    model = BoostedTrees(n_trees=1, pos_weight=pos_weight).fit(df)
    probability = model.transform(df).first().probability
    assert probability != 0.5 and (probability > 0.5) == flagged


def test_fit_depends_only_on_features_and_labels(spark):
    rows = make_learnable_transactions(range(200))
    modified_rows = [
        {**row, "id": -row["id"], "isFlaggedFraud": row["isFraud"]}
        for row in rows[::-1]
    ]
    invalid_label_rows = make_learnable_transactions(range(30), isFraud=2, type="AAA")

    def fit_trees(df):
        return Recipe(n_trees=2, max_depth=1).fit(df).stages[-1].get_trees()

    modified_df = transactions(spark, modified_rows + invalid_label_rows).repartition(5)
    assert fit_trees(transactions(spark, rows)) == fit_trees(modified_df)


@pytest.mark.parametrize("n_rows", [0, 20])
def test_model_trained_without_fraud_predicts_no_fraud(spark, n_rows):
    train_df = transactions(
        spark, make_learnable_transactions(range(n_rows), isFraud=0)
    )
    test_df = transactions(spark, make_learnable_transactions(range(10)))
    metrics = evaluate(Recipe(n_trees=2).fit(train_df), test_df)
    assert metrics.asDict() == dict(tp=0, fp=0, fn=2, tn=8, precision=0, recall=0, f1=0)


def test_saved_model_preserves_stages_and_input_columns(spark, tmp_path):
    def make_emptied_account_rows(ids):
        rows = [
            make_transaction(n, amount=n + 1.0, oldBalanceOrig=n + 1.0 + n % 2)
            for n in ids
        ]
        return [
            {**row, "isFraud": 1 - row["id"] % 2, "newBalanceOrig": None}
            for row in rows
        ]

    recipe = Recipe(
        n_trees=2, max_depth=1, balance_features=True, extra_steps=[EmptiedAccount()]
    )
    fitted = recipe.fit(transactions(spark, make_emptied_account_rows(range(60))))
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))

    untracked_row = make_transaction(
        -1, type="DEBIT", oldBalanceDest=0.0, newBalanceDest=0.0
    )
    rows = [*make_emptied_account_rows(range(100, 120)), untracked_row]
    scored_rows = collect_records(
        predict(loaded, score(fitted, transactions(spark, rows), "before"))
    )
    assert fraud_f1(scored_rows) == 1
    assert all(row["probability"] == row["before"] for row in scored_rows)
    assert [row["id"] for row in scored_rows if row["unseen_type"]] == [-1]
    assert_same_rows(
        [{name: row[name] for name in untracked_row} for row in scored_rows], rows
    )


def test_unfitted_pipeline_save_and_load_preserves_params(spark, tmp_path):
    pipeline = Pipeline(
        stages=[*Recipe().feature_steps(), BoostedTrees(max_depth=1, pos_weight=9)]
    )
    pipeline.save(str(tmp_path / "chain"))
    *_, encoder, classifier = Pipeline.load(str(tmp_path / "chain")).getStages()
    assert encoder.get_features() == ["type"]
    assert (
        classifier.getOrDefault("max_depth"),
        classifier.getOrDefault("pos_weight"),
    ) == (1, 9)


def test_scoring_prunes_columns_pushes_down_filters_and_evaluates_trees_once(
    spark, tiny_dir, capsys
):
    plan = get_physical_plan(top_alerts(spark, tiny_dir), capsys)
    (read_schema,) = (
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert "nameOrig" not in read_schema and "In(type, [CASH_OUT,TRANSFER])" in plan
    assert (
        plan.count("EXP(") == 1 and "Python" not in plan and "WindowGroupLimit" in plan
    )


def test_default_model_detects_held_out_fraud(spark, small_dir):
    scored_rows = boosted_trees(spark, small_dir).collect()
    assert fraud_f1(scored_rows) >= 0.8
    assert all(row.predicted == (row.probability > 0.5) for row in scored_rows)
