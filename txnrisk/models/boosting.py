"""Distributed training of boosted trees with MLlib.

Preparation takes two scans: one for a feature histogram, and one to bin, deduplicate, repartition
and checkpoint the rows. The result can be reused across fits. Each fit then scans the examples in
MLlib's cache once per level of every tree, so its cost is at most linear in the row count.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import Estimator
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    log2,
    posexplode_outer,
    rint,
    sequence,
    signum,
)

from txnrisk.functions.transactions import class_weight, is_labelled
from txnrisk.models.mllib import IndexedTree, boost
from txnrisk.models.steps import NON_FEATURES, Stage
from txnrisk.models.trees import Tree, TreeEnsemble
from txnrisk.schema import LABEL, require_columns
from txnrisk.session import WeightedSemaphore, cached, checkpoint

N_BINS = 128
# Tasks should be large enough to amortize scheduling overhead, and small enough to stay cached.
MIN_EXAMPLES_PER_TASK = 20_000
MAX_EXAMPLES_PER_TASK = 2_000_000
# MLlib caches about 300 bytes per example, and rereads spilled data at every level of every tree.
# Fits therefore run concurrently only while their combined examples stay within this budget.
CACHED_ROWS_PER_CORE = 1_500_000
_ROW_CACHE_BUDGET = WeightedSemaphore()

_CELLS_PER_DOUBLING = 256
_MIN_MLLIB_BINS = 512
_MAX_MLLIB_BINS = math.isqrt(2**31 - 1)


def _compute_feature_histogram(df: DataFrame, features: Sequence[str]) -> pd.DataFrame:
    """Compute ``n``, ``low`` and ``high`` per feature, label and fixed log-scale bucket.

    Counts, minima and maxima are exact, so they do not depend on how the rows are partitioned.
    """
    values = array(*(col(f"`{name}`").cast("double") for name in features))
    bucket = rint(log2(F.abs("value")) * _CELLS_PER_DOUBLING)
    histogram_df = (
        df.select(LABEL, posexplode_outer(values).alias("feature", "value"))
        .groupBy("feature", LABEL, signum("value"), bucket)
        .agg(
            count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    return histogram_df.toArrow().to_pandas().sort_values(["low", "high", LABEL])


def _get_bin_edges(buckets: pd.DataFrame, quantiles: np.ndarray) -> set[float]:
    """Return edges below each quantile's bucket, and above frequent buckets and quantile 1."""
    if buckets.empty:
        return set()
    cumulative_counts = buckets["n"].cumsum().to_numpy()
    indices = np.searchsorted(
        cumulative_counts, quantiles * cumulative_counts[-1], side="right"
    )
    hits = np.bincount(indices, minlength=len(buckets) + 1)
    needs_upper_edge = hits[:-1] > 1
    needs_upper_edge[-1] |= hits[-1] > 0
    upper_edges = np.nextafter(buckets["high"][needs_upper_edge], np.inf)
    return {*buckets["low"][hits[:-1] > 0].tolist(), *upper_edges.tolist()}


class Bins:
    """Per-feature bin thresholds, with conversions to and from MLlib's representation.

    MLlib does not support missing values, so they are encoded as the lowest bin index. Each of
    ``features_with_nulls`` is added a second time with missing values as the highest index, so
    that every split learns a default direction for them.
    """

    def __init__(
        self,
        thresholds: Mapping[str, Sequence[float]],
        n_rows: int,
        features_with_nulls: Sequence[str],
    ):
        self.n_rows = n_rows
        self._thresholds = thresholds
        self._slots = [(name, True) for name in thresholds] + [
            (name, False) for name in features_with_nulls
        ]

    @classmethod
    def learn(cls, df: DataFrame, features: Sequence[str], n_bins: int) -> "Bins":
        """Fit up to about ``n_bins`` bins per feature. Frequent values, like zero, get their own.

        Half of the edges are evenly spaced quantiles of all rows. Fraud is rare and concentrated
        in the tails, so a quarter are quantiles of the fraud rows, and a quarter repeatedly halve
        each tail.
        """
        uniform = np.linspace(0, 1, max(n_bins // 2, 1), endpoint=False)
        tail = 0.5 ** np.arange(1, n_bins // 8 + 1) / len(uniform)
        overall_quantiles = np.concatenate([uniform, tail, 1 - tail])
        fraud_quantiles = np.linspace(0, 1, max(n_bins // 4, 2))
        histogram = _compute_feature_histogram(df, features)
        thresholds = {}
        for index, name in enumerate(features):
            buckets = histogram[
                (histogram["feature"] == index) & histogram["low"].notna()
            ]
            edges = _get_bin_edges(buckets, overall_quantiles) | _get_bin_edges(
                buckets[buckets[LABEL] == 1], fraud_quantiles
            )
            thresholds[name] = sorted(
                edge + 0.0 for edge in edges if math.isfinite(edge)
            ) or [0.0]
        indices_with_nulls = set(histogram["feature"][histogram["low"].isna()])
        features_with_nulls = [
            name for index, name in enumerate(features) if index in indices_with_nulls
        ]
        return cls(
            thresholds,
            int(histogram["n"][histogram["feature"] == 0].sum()),
            features_with_nulls,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature value with its bin index, preserving nulls."""
        bin_columns = {
            f"_bin_{index}": name for index, name in enumerate(self._thresholds)
        }
        bucketizer = Bucketizer(
            splitsArray=[
                [-math.inf, *edges, math.inf] for edges in self._thresholds.values()
            ],
            inputCols=list(bin_columns.values()),
            outputCols=list(bin_columns),
        )
        return (
            bucketizer.transform(df)
            .drop(*bin_columns.values())
            .withColumnsRenamed(bin_columns)
        )

    def vector(self) -> Column:
        """Build the MLlib feature vector for a binned row."""
        slot_exprs = (
            f"coalesce(`{name}`, {-1 if missing_left else len(self._thresholds[name]) + 1})"
            for name, missing_left in self._slots
        )
        return array_to_vector(expr(f"array({', '.join(slot_exprs)})"))

    def over_values(self, tree: IndexedTree) -> Tree:
        """Convert a tree that splits on bin indices to an equivalent one on raw feature values."""
        if not isinstance(tree, list):
            return tree
        slot, bin_threshold, *children = tree
        feature, missing_left = self._slots[slot]
        # The outermost thresholds separate missing values from all others.
        bin_starts = [
            -sys.float_info.max,
            *self._thresholds[feature],
            sys.float_info.max,
        ]
        threshold = bin_starts[math.floor(bin_threshold) + 1]
        return [feature, threshold, missing_left, *map(self.over_values, children)]


class BinnedDataset(NamedTuple):
    """Checkpointed rows with a label and a ``features`` vector, and the bins that encoded them.

    ``size`` is the row count. The ``copies`` column is how many training rows each represents.
    """

    rows: DataFrame
    bins: Bins
    size: int


def _merge_duplicate_rows(binned_df: DataFrame, n_rows: int) -> DataFrame:
    """Merge duplicate rows, recording in ``_copies`` how many rows each result represents.

    MLlib allows no more bins than examples, so the most frequent rows are split into chunks.
    """
    max_copies = lit(max(n_rows // _MIN_MLLIB_BINS, 1))
    counts_df = binned_df.groupBy(*binned_df.columns).agg(count("*").alias("_copies"))
    chunks_df = counts_df.withColumn(
        "_copies", explode(sequence("_copies", lit(1), -max_copies))
    )
    return chunks_df.withColumn("_copies", least("_copies", max_copies))


def _get_mllib_max_bins(n_rows: int, n_bins: int) -> int:
    """Size ``maxBins`` so MLlib's split sample of ``maxBins ** 2`` rows keeps rare bins."""
    return max(
        _MIN_MLLIB_BINS, 2 * n_bins, min(math.isqrt(n_rows) + 1, _MAX_MLLIB_BINS)
    )


def _get_num_partitions(n_examples: int, cores: int, parallel_fits: int = 1) -> int:
    """Return the partition count for each of ``parallel_fits`` concurrent fits.

    Tasks are relaunched for every tree level, so a fit uses only its share of the cores until
    its tasks are large enough to amortize that overhead. Counts above ``cores`` are rounded up
    to a multiple of it, because every level waits for its last task.
    """
    standalone_tasks = math.ceil(n_examples / MIN_EXAMPLES_PER_TASK)
    target_tasks = min(
        cores, standalone_tasks, math.ceil(max(cores, standalone_tasks) / parallel_fits)
    )
    n_tasks = max(1, target_tasks, math.ceil(n_examples / MAX_EXAMPLES_PER_TASK))
    return n_tasks if n_tasks <= cores else cores * math.ceil(n_tasks / cores)


def _repartition_examples(
    binned_df: DataFrame, bins: Bins, n_examples: int, parallel_fits: int
) -> BinnedDataset:
    """Repartition binned rows with their ``_copies`` for training, and checkpoint them.

    Partitioning and sorting by all columns makes a fit independent of the layout of its input.
    """
    cores = binned_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = _get_num_partitions(n_examples, cores, parallel_fits)
    partitioned_df = binned_df.repartition(
        n_partitions, *binned_df.columns
    ).sortWithinPartitions(*binned_df.columns)
    columns = LABEL, bins.vector().alias("features"), col("_copies").alias("copies")
    return BinnedDataset(checkpoint(partitioned_df.select(*columns)), bins, n_examples)


class BoostedTrees(Stage, Estimator):
    """Fit a ``TreeEnsemble`` to the rows labelled 0 or 1.

    ``features`` defaults to every column except the id and the label. More bins allow finer
    thresholds.
    """

    n_trees = Param(Params._dummy(), "n_trees", "number of trees", TypeConverters.toInt)
    max_depth = Param(
        Params._dummy(), "max_depth", "splits per path", TypeConverters.toInt
    )
    learning_rate = Param(
        Params._dummy(), "learning_rate", "shrinkage", TypeConverters.toFloat
    )
    pos_weight = Param(
        Params._dummy(), "pos_weight", "weight of a fraud", TypeConverters.toFloat
    )
    n_bins = Param(Params._dummy(), "n_bins", "bins per feature", TypeConverters.toInt)

    def __init__(
        self,
        features: Sequence[str] = (),
        n_trees: int = 100,
        max_depth: int = 3,
        learning_rate: float = 0.3,
        pos_weight: float = 1,
        n_bins: int = N_BINS,
    ):
        super().__init__(features)
        self._set(n_trees=n_trees, max_depth=max_depth, learning_rate=learning_rate)
        self._set(pos_weight=pos_weight, n_bins=n_bins)

    def prepare(self, dataset: DataFrame, parallel_fits: int = 1) -> BinnedDataset:
        """Bin and checkpoint the training data for reuse by fits with the same features and bins.

        Rows with the same bins and label are indistinguishable to a tree, so they are merged into
        one weighted example, unless the dataset is too small to justify the extra shuffle.
        ``parallel_fits`` is the number of concurrent fits that will share the cores.
        """
        features = self.get_features() or [
            c for c in dataset.columns if c not in NON_FEATURES
        ]
        require_columns(dataset, [LABEL, *features], "training")
        # Adding zero normalizes -0.0 to 0.0, which MLlib would otherwise treat as distinct.
        feature_exprs = (
            f"nanvl(double(`{name}`), NULL) + 0 AS `{name}`" for name in features
        )
        labelled_df = dataset.where(is_labelled()).selectExpr(LABEL, *feature_exprs)

        bins = Bins.learn(labelled_df, features, self.getOrDefault(self.n_bins))
        binned_df = bins.apply(labelled_df)
        if bins.n_rows <= MIN_EXAMPLES_PER_TASK:
            return _repartition_examples(
                binned_df.withColumn("_copies", lit(1)),
                bins,
                bins.n_rows,
                parallel_fits,
            )
        with cached(_merge_duplicate_rows(binned_df, bins.n_rows)) as merged_df:
            return _repartition_examples(
                merged_df, bins, merged_df.count(), parallel_fits
            )

    def fit_trees(self, examples: BinnedDataset) -> list[Tree]:
        """Train gradient-boosted trees on prepared examples."""
        get_param = self.getOrDefault
        if examples.bins.n_rows == 0:
            return [0.0] * get_param(self.n_trees)
        weight = col("copies") * class_weight(lit(get_param(self.pos_weight)))
        cores = examples.rows.sparkSession.sparkContext.defaultParallelism
        with _ROW_CACHE_BUDGET.share(examples.size, CACHED_ROWS_PER_CORE * cores):
            trees = boost(
                examples.rows.withColumn("weight", weight),
                labelCol=LABEL,
                weightCol="weight",
                maxIter=get_param(self.n_trees),
                maxDepth=get_param(self.max_depth),
                stepSize=get_param(self.learning_rate),
                maxBins=_get_mllib_max_bins(
                    examples.bins.n_rows, get_param(self.n_bins)
                ),
            )
        return list(map(examples.bins.over_values, trees))

    def _fit(self, dataset: DataFrame) -> TreeEnsemble:
        return TreeEnsemble(self.fit_trees(self.prepare(dataset)))
