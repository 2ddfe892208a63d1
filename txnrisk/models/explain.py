"""Explain a transaction's score as per-feature contributions to its log-odds.

A node's mean is the average leaf value of the rows that reach it. Each split on the decision path
attributes the change in that mean to its feature. A path's contributions depend only on its leaf,
so one aggregation counts the rows per leaf, and explaining is then a projection like scoring.
"""

import itertools
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, explode_outer, lit, when

from txnrisk.models.recipes import with_pipeline_outputs, transform_features
from txnrisk.models.steps import NON_FEATURES
from txnrisk.models.trees import (
    Tree,
    leaf_sum,
    leaf_values,
    to_probability,
    with_tree_columns,
)

_TIE_TOLERANCE = 1e-9


class _NodeStats(NamedTuple):
    """A subtree's row count, mean leaf value and feature contributions for each leaf."""

    n_rows: int
    mean: float
    credits: list[Counter]


def _replace_leaves(tree: Tree, leaves: Iterator[float]) -> Tree:
    """Replace leaf values from left to right, and prune splits whose children are identical."""
    if not isinstance(tree, list):
        return float(next(leaves))
    left, right = (_replace_leaves(child, leaves) for child in tree[3:])
    return left if left == right else [*tree[:3], left, right]


def _compute_node_stats(tree: Tree, leaf_counts: Iterator[int]) -> _NodeStats:
    if not isinstance(tree, list):
        return _NodeStats(next(leaf_counts), tree, [Counter()])
    left, right = children = [
        _compute_node_stats(child, leaf_counts) for child in tree[3:]
    ]
    n_rows = left.n_rows + right.n_rows
    mean = sum(
        child.mean * (child.n_rows / n_rows) for child in children if child.n_rows
    )
    for child in children:
        for contributions in child.credits:
            contributions[tree[0]] += child.mean - mean
    return _NodeStats(n_rows, mean, left.credits + right.credits)


def _count_rows_per_leaf(
    features_df: DataFrame, trees: list[Tree]
) -> Mapping[float, int]:
    """Count rows per leaf, with leaves numbered consecutively from 0 across all trees."""
    leaf_ids = itertools.count()
    numbered_trees = [_replace_leaves(tree, leaf_ids) for tree in trees]
    leaves_df = with_tree_columns(
        features_df, trees, {"leaves": leaf_values(numbered_trees)}
    )
    return dict(
        leaves_df.select(explode_outer("leaves")).groupBy("col").count().collect()
    )


def explain(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability``, ``baseline``, ``push_<feature>`` contributions and ``top_feature``.

    The baseline is the mean log-odds of ``df``; adding a row's contributions gives its log-odds.
    The top feature contributes most towards fraud, with near ties resolved by column order.
    """
    trees = model.stages[-1].get_trees()
    features_df = transform_features(model, df)
    features = [name for name in features_df.columns if name not in NON_FEATURES]
    leaf_counts = map(
        _count_rows_per_leaf(features_df, trees).get,
        itertools.count(),
        itertools.repeat(0),
    )
    tree_stats = [_compute_node_stats(tree, leaf_counts) for tree in trees]

    columns = {
        "probability": to_probability(leaf_sum(trees)),
        "baseline": lit(float(sum(stats.mean for stats in tree_stats))),
    }
    for name in features:
        contribution_trees = (
            _replace_leaves(
                tree, (contributions[name] for contributions in stats.credits)
            )
            for tree, stats in zip(trees, tree_stats)
        )
        columns[f"push_{name}"] = leaf_sum(
            [tree for tree in contribution_trees if tree] or [0.0]
        )

    contribution_cols = {name: F.col(f"`push_{name}`") for name in features}
    tie_threshold = array_max(array(*contribution_cols.values())) - _TIE_TOLERANCE
    top_feature = coalesce(
        *(when(col >= tie_threshold, name) for name, col in contribution_cols.items())
    )
    return with_pipeline_outputs(
        df,
        lambda input_df: with_tree_columns(
            transform_features(model, input_df), trees, columns
        ),
        {**{name: F.col(f"`{name}`") for name in columns}, "top_feature": top_feature},
    )
