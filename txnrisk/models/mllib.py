"""Train MLlib gradient-boosted models and extract their trees."""

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame

from txnrisk.session import new_scratch_path

# A leaf's log-odds, or ``[feature_index, threshold, left, right]``; values <= threshold go left.
IndexedTree = float | list


class _LightweightModel(GBTClassificationModel):
    trees = ()


class _Classifier(GBTClassifier):
    """Skips PySpark's per-tree wrappers to save seconds. Results do not depend on this hook."""

    def _create_model(self, java_model: object) -> _LightweightModel:
        return _LightweightModel(java_model)


def boost(train_df: DataFrame, **settings: object) -> list[IndexedTree]:
    """Fit a ``GBTClassifier`` with these settings to ``features`` and ``label``.

    The returned trees are rebuilt from the saved model's Parquet node data.
    """
    model_path = new_scratch_path(train_df.sparkSession, "trees")
    model = _Classifier(seed=0, **settings).fit(train_df)
    model.save(model_path)
    nodes_df = train_df.sparkSession.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.*"
    )
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}

    def build_subtree(tree_id: int, node_id: int, scale: float) -> IndexedTree:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return scale * node.prediction
        children = (
            build_subtree(tree_id, child, scale)
            for child in (node.leftChild, node.rightChild)
        )
        return [
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold[0],
            *children,
        ]

    # MLlib's margin is half the log-odds.
    return [
        build_subtree(tree_id, 0, 2 * weight)
        for tree_id, weight in enumerate(model.treeWeights)
    ]
