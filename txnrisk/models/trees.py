"""Fitted boosted trees, evaluated as plain SQL expressions.

Scoring is a projection in generated JVM code. It needs no join, shuffle or UDF, and is identical
for batch and streaming. A model too large for codegen falls back to traversing an array of nodes,
which is slower but gives the same result.

A tree is either a leaf's log-odds or ``[feature, threshold, missing_left, left, right]``. A row
goes left if its feature is strictly below the threshold, or is missing and ``missing_left``.
"""

import json
from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    exp,
    expr,
    from_json,
    lit,
    transform,
    when,
    zip_with,
)

from txnrisk.models.steps import Stage
from txnrisk.operators.frames import prevent_pushdown
from txnrisk.schema import require_columns

Tree = float | list

LEAF = "leaf"
MAX_COMPILED_NODES = 20_000
# Keeps each generated method below the JVM's 8,000-byte limit for JIT compilation.
_NODES_PER_METHOD = 150


def trees_from_nodes(nodes_df: DataFrame) -> list[Tree]:
    """Build one model's trees from a table in which node n has children 2n and 2n + 1."""
    rows = nodes_df.collect()
    if not rows:
        raise ValueError("a model must have a node")
    nodes_by_key = {(row.tree_no, row.node_no): row for row in rows}

    def build_subtree(tree_no: int, node_no: int) -> Tree:
        node = nodes_by_key[tree_no, node_no]
        if node.feature == LEAF:
            return node.node_value
        children = build_subtree(tree_no, 2 * node_no), build_subtree(
            tree_no, 2 * node_no + 1
        )
        return [node.feature, node.node_value, node.missing_left, *children]

    return [
        build_subtree(tree_no, 1) for tree_no in sorted({row.tree_no for row in rows})
    ]


def to_probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + exp(-log_odds))


def _iter_splits(tree: Tree) -> Iterator[tuple[str, bool]]:
    """Yield the split feature and missing-value direction of each internal node."""
    if isinstance(tree, list):
        feature, _, missing_left, left, right = tree
        yield feature, missing_left
        yield from _iter_splits(left)
        yield from _iter_splits(right)


def count_leaves(tree: Tree) -> int:
    """Return the number of leaves, which is the number of internal nodes plus one."""
    return len(list(_iter_splits(tree))) + 1


def _imputed_column_name(feature: str, missing_left: bool) -> str:
    return f"_{'low' if missing_left else 'high'}_{feature}"


def _build_imputed_columns(trees: Sequence[Tree]) -> dict[str, str]:
    """Build SQL that imputes missing values as infinities, so each split is one comparison."""
    columns = {}
    for feature, missing_left in sorted(
        {split for tree in trees for split in _iter_splits(tree)}
    ):
        fill_value = "double('-Infinity')" if missing_left else "double('Infinity')"
        name = _imputed_column_name(feature, missing_left)
        columns[name] = (
            f"coalesce(nanvl(double(`{feature}`), NULL), {fill_value}) AS `{name}`"
        )
    return columns


def _tree_to_sql(tree: Tree) -> str:
    if not isinstance(tree, list):
        return f"{tree!r}D"
    feature, threshold, missing_left, left, right = tree
    goes_left = f"`{_imputed_column_name(feature, missing_left)}` < {threshold!r}D"
    return f"if({goes_left}, {_tree_to_sql(left)}, {_tree_to_sql(right)})"


def _force_codegen_split(sql: str) -> str:
    """Repeat the expression so that subexpression elimination generates a separate method for it.

    The value is unchanged. A single method for all trees would be too large to JIT-compile and
    would run over ten times slower.
    """
    return f"least({sql}, {sql})"


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:])


def _fits_codegen_limit(trees: Sequence[Tree]) -> bool:
    return sum(2 * count_leaves(tree) - 1 for tree in trees) <= MAX_COMPILED_NODES


def _traverse_trees(trees: Sequence[Tree]) -> Column:
    """Return each tree's leaf value by traversing a single level-order array of all nodes."""
    splits = sorted({split for tree in trees for split in _iter_splits(tree)})
    slots = {split: slot for slot, split in enumerate(splits)}
    nodes, level, depth = [], list(trees), 0
    while level:
        next_level = []
        next_level_offset = len(nodes) + len(level)
        for node in level:
            if isinstance(node, list):
                feature, threshold, missing_left, *children = node
                slot, left_index = slots[
                    feature, missing_left
                ], next_level_offset + len(next_level)
                nodes.append({"value": threshold, "slot": slot, "left": left_index})
                next_level += children
            else:
                nodes.append({"value": node})
        level, depth = next_level, depth + 1

    node_array = from_json(
        lit(json.dumps(nodes)), "array<struct<value double, slot int, left int>>"
    )
    inputs = array(*(f"`{_imputed_column_name(*split)}`" for split in splits), lit(0.0))

    def descend(node: Column, _: Column) -> Column:
        goes_right = (inputs[node["slot"]] >= node["value"]).cast("int")
        return when(node["left"].isNull(), node).otherwise(
            node_array[node["left"] + goes_right]
        )

    levels = array_repeat(lit(0), depth - 1)
    roots = F.slice(node_array, 1, len(trees))
    return transform(roots, lambda root: aggregate(levels, root, descend)["value"])


def leaf_values(trees: Sequence[Tree]) -> Column:
    """Return an array of a row's leaf values, one per tree, for use with ``with_tree_columns``."""
    if not _fits_codegen_limit(trees):
        return _traverse_trees(trees)
    return expr(
        f"array({', '.join(_force_codegen_split(_tree_to_sql(tree)) for tree in trees)})"
    )


def leaf_sum(trees: Sequence[Tree]) -> Column:
    """Return the sum of a row's leaf values, for use with ``with_tree_columns``."""
    if not _fits_codegen_limit(trees):
        return aggregate(
            _traverse_trees(trees), lit(0.0), lambda total, leaf: total + leaf
        )
    groups: list[list[str]] = []
    remaining_capacity = 0
    for tree in trees:
        n_nodes = 2 * count_leaves(tree) - 1
        if n_nodes > remaining_capacity:
            groups.append([])
            remaining_capacity = _NODES_PER_METHOD
        groups[-1].append(_tree_to_sql(tree))
        remaining_capacity -= n_nodes
    return _balanced_sum(
        [expr(_force_codegen_split(" + ".join(group))) for group in groups]
    )


def with_tree_columns(
    df: DataFrame, trees: Sequence[Tree], columns: Mapping[str, Column]
) -> DataFrame:
    """Add ``leaf_values`` or ``leaf_sum`` columns. ``trees`` must cover all splits they use."""
    imputed = _build_imputed_columns(trees)
    return (
        df.selectExpr("*", *imputed.values()).withColumns(dict(columns)).drop(*imputed)
    )


class TreeEnsemble(Stage, Model):
    """Model that adds ``probability``, the logistic function of the summed leaf values."""

    trees = Param(Params._dummy(), "trees", "the fitted trees, as nested lists")
    settings = Param(
        Params._dummy(), "settings", "the settings that the model was built with"
    )

    def __init__(self, trees: Sequence[Tree] = (0.0,), settings: Mapping | None = None):
        super().__init__(
            sorted({feature for tree in trees for feature, _ in _iter_splits(tree)})
        )
        self._set(trees=list(trees), settings=dict(settings or {}))

    def get_trees(self) -> list[Tree]:
        """Return the trees in the order in which they were fitted."""
        return self.getOrDefault(self.trees)

    def get_settings(self) -> dict:
        """Return the recipe's settings by name; empty for externally trained trees."""
        return self.getOrDefault(self.settings)

    def _with_column(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        require_columns(df, self.get_features(), "the model")
        return prevent_pushdown(
            with_tree_columns(df, self.get_trees(), {name: value}), name
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        log_odds = leaf_sum(self.get_trees())
        return self._with_column(dataset, "probability", to_probability(log_odds))

    def with_stages(self, df: DataFrame) -> DataFrame:
        """Add ``stages``, an array of the cumulative log-odds after each tree."""
        trees = self.get_trees()
        df = self._with_column(df, "stages", leaf_values(trees))
        # Compute prefix sums by adding the array to itself, shifted by 1, 2, 4 and so on.
        for power in range((len(trees) - 1).bit_length()):
            shifted = concat(array_repeat(lit(0.0), 1 << power), "stages")
            sums = zip_with(
                "stages", F.slice(shifted, 1, len(trees)), lambda a, b: a + b
            )
            df = df.withColumn("stages", sums)
        return df
