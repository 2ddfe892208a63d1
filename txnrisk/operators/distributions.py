"""Exact quantiles and distribution distances in two scans, without a full sort.

The first scan builds a histogram with narrow logarithmic bins (the ``cell`` column) to identify
the few bins that can contain the result. The second scan sorts only the distinct values in those
bins. If all values fall into one bin, it becomes a distributed sort, never a single task.

Input is in long format: grouping columns and a ``value`` that is finite or null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    exists,
    floor,
    greatest,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from txnrisk.operators.lookup import join_lookup
from txnrisk.operators.ordering import running_totals
from txnrisk.session import checkpoint

# Bins per factor of e. Finite doubles span fewer than 3,000 such factors, monetary amounts about
# 25. For similar distributions many bins are near the maximum CDF gap, so distances use finer bins.
QUANTILE_RESOLUTION = 64
DISTANCE_RESOLUTION = 512
# Offset that makes the natural logarithm of the smallest positive double greater than zero.
_LOG_OFFSET = 746

_VALUE = "value"


def _with_bin(df: DataFrame, resolution: int) -> DataFrame:
    """Add a bin index that is non-decreasing in the value. Zero has its own bin."""
    value = col(_VALUE)
    magnitude = floor((log(F.abs(value)) + _LOG_OFFSET) * resolution)
    bin_index = (
        when(value > 0, magnitude).when(value < 0, -magnitude).when(value == 0, 0)
    )
    return df.withColumn("cell", bin_index)


def _histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    counts: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each bin's value range and, for each count c, ``c``, ``c_before`` and ``c_total``."""
    window = Window.partitionBy(*group_cols)
    bins_df = df.groupBy(*group_cols, "cell").agg(
        F.min(_VALUE).alias("low"),
        F.max(_VALUE).alias("high"),
        *(count_expr.alias(name) for name, count_expr in counts.items()),
        *extra_aggs,
    )
    return bins_df.select(
        "*",
        *(
            (F.sum(c).over(window.orderBy("cell")) - col(c)).alias(f"{c}_before")
            for c in counts
        ),
        *(F.sum(c).over(window).alias(f"{c}_total") for c in counts),
    )


def _zoom(
    df: DataFrame,
    bins_df: DataFrame,
    group_cols: Sequence[str],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Refine the selected bins into one row per distinct value, with the same count columns."""
    keys = [*group_cols, "cell"]
    bin_count_cols = [
        f"{name}_{suffix}" for name in counts for suffix in ("before", "total")
    ]
    value_counts_df = checkpoint(
        join_lookup(df, bins_df.select(*keys, *bin_count_cols), keys)
        .groupBy(*keys, *bin_count_cols, _VALUE)
        .agg(*(count_expr.alias(name) for name, count_expr in counts.items()))
    )
    cumulative_df = running_totals(
        value_counts_df, _VALUE, {f"{c}_so_far": col(c) for c in counts}, keys
    )
    return cumulative_df.withColumns(
        {
            f"{c}_before": col(f"{c}_before") + col(f"{c}_so_far") - col(c)
            for c in counts
        }
    )


def _quantile_position(quantile: float) -> Column:
    """Return the quantile's zero-based, possibly fractional position in the sorted values."""
    return (col("n_total") - 1) * quantile


def _bin_contains_rank(rank: Column) -> Column:
    return (col("n_before") <= rank) & (rank < col("n_before") + col("n"))


def _interpolate_quantile(quantile: float) -> Column:
    position = _quantile_position(quantile)
    lower = F.max(when(_bin_contains_rank(floor(position)), col(_VALUE)))
    upper = F.max(when(_bin_contains_rank(ceil(position)), col(_VALUE)))
    return lower + (upper - lower) * F.max(position - floor(position))


def _pool_moments(bins_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pool the per-bin means and variances using the law of total variance."""
    n, bin_mean = col("n"), col("cell_mean")
    mean = F.sum(bin_mean * try_divide(n, col("n_total"))).over(
        Window.partitionBy(*group_cols)
    )
    sum_of_squares = F.sum(n * (col("cell_variance") + (bin_mean - col("mean")) ** 2))
    return (
        bins_df.withColumn("mean", mean)
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("n"),
            F.max("mean").alias("mean"),
            sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("std"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
        )
    )


def exact_summary(
    df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, min, max and the named quantiles per group.

    Quantiles are interpolated linearly between the two nearest values.
    """
    df = _with_bin(df, QUANTILE_RESOLUTION)
    counts = {"n": count(_VALUE)}
    moments = (avg(_VALUE).alias("cell_mean"), var_pop(_VALUE).alias("cell_variance"))
    bins_df = checkpoint(_histogram(df, group_cols, counts, *moments))

    ranks = [
        round_fn(_quantile_position(q))
        for q in quantiles.values()
        for round_fn in (floor, ceil)
    ]
    candidate_bins_df = bins_df.filter(exists(array(*ranks), _bin_contains_rank))
    quantiles_df = (
        _zoom(df, candidate_bins_df, group_cols, counts)
        .groupBy(*group_cols)
        .agg(*(_interpolate_quantile(q).alias(name) for name, q in quantiles.items()))
    )
    stat_cols = ["n", "mean", "std", "min_value", *quantiles, "max_value"]
    return (
        _pool_moments(bins_df, group_cols)
        .unionByName(quantiles_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*(F.max(name).alias(name) for name in stat_cols))
    )


def _cdf_before_bin(count_col: str) -> Column:
    return try_divide(col(f"{count_col}_before"), col(f"{count_col}_total"))


def _cdf_through_bin(count_col: str) -> Column:
    return try_divide(
        col(f"{count_col}_before") + col(count_col), col(f"{count_col}_total")
    )


def compute_ks_distance(
    df: DataFrame, group_cols: Sequence[str], is_first: Column
) -> DataFrame:
    """Compute ``n_first``, ``n_second`` and the exact Kolmogorov-Smirnov ``distance`` per group.

    The distance is the maximum gap between the samples' empirical CDFs, or null if one is empty.
    """
    df = _with_bin(df, DISTANCE_RESOLUTION)
    not_null = col(_VALUE).isNotNull()
    counts = {
        "first": count_if(not_null & is_first),
        "second": count_if(not_null & ~is_first),
    }
    cdf_gap = F.abs(_cdf_through_bin("first") - _cdf_through_bin("second"))
    bins_df = checkpoint(
        _histogram(df, group_cols, counts).withColumn(
            "widest_at_edges", F.max(cdf_gap).over(Window.partitionBy(*group_cols))
        )
    )

    # Within a bin, the gap is largest when all of one sample's values precede the other's.
    gap_upper_bound = greatest(
        _cdf_through_bin("first") - _cdf_before_bin("second"),
        _cdf_through_bin("second") - _cdf_before_bin("first"),
    )
    candidate_bins_df = bins_df.filter(
        (gap_upper_bound > col("widest_at_edges")) & (col("low") < col("high"))
    )
    return (
        bins_df.unionByName(
            _zoom(df, candidate_bins_df, group_cols, counts), allowMissingColumns=True
        )
        .groupBy(*group_cols)
        .agg(
            F.max("first_total").alias("n_first"),
            F.max("second_total").alias("n_second"),
            F.max(cdf_gap).alias("distance"),
        )
    )
