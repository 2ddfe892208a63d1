"""Running totals and consecutive row numbers without moving a whole table or group to one task.

The order column is range-partitioned into blocks at sampled bounds. Each block is summed, and its
running total is then offset by the cumulative sum of the preceding blocks.
The bounds are literals in the plan, so a recomputed task assigns every row to the same block.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, min_by, pmod, when, xxhash64
from pyspark.sql.types import ArrayType

# Block sizes are random, so several blocks per shuffle partition keep partitions balanced.
BLOCKS_PER_PARTITION = 16
MAX_BLOCKS = 1 << 16

BLOCK = "_block"
_IS_ROW = "_is_row"


def sample_range_bounds(df: DataFrame, order_col: str) -> list:
    """Return a sorted random sample of distinct values, one per hash bucket, in a single pass."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bounds = min(BLOCKS_PER_PARTITION * n_partitions, MAX_BLOCKS) - 1
    bounds_df = (
        df.filter(col(order_col).isNotNull())
        .groupBy(pmod(F.hash(order_col), lit(n_bounds)))
        .agg(min_by(order_col, xxhash64(order_col)).alias("cut"))
    )
    return sorted(row.cut for row in bounds_df.collect())


def with_block(df: DataFrame, order_col: str, bounds: list) -> DataFrame:
    """Add ``BLOCK``: the number of range bounds at or below each row's value.

    This is a binary search with one projection per bit, each embedding only the bounds it needs.
    """
    block, value = col(BLOCK), col(order_col)
    array_type = ArrayType(df.schema[order_col].dataType)
    df = df.withColumn(BLOCK, lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = from_json(
            lit(json.dumps(bounds[2**bit - 1 :: 2 * 2**bit])), array_type
        )
        bit_value = when(get(midpoints, block) <= value, 1).otherwise(0)
        df = df.withColumn(BLOCK, 2 * block + bit_value)
    return df


def running_totals(
    df: DataFrame,
    order_col: str,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    sample_from: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of each measure, including the current row, per ``by`` group.

    ``order_col`` is a numeric or string column without NaN. It must be unique within a group, so
    aggregate ties first; that also prevents a frequent value from skewing a block.
    ``sample_from`` is a cheaper table with the same order values, used to sample the bounds.
    ``partitions`` is the number of tasks that sort the blocks. By default, Spark sizes partitions
    by compressed bytes, which can give one task a very large number of narrow rows.
    """
    bounds = sample_range_bounds(df if sample_from is None else sample_from, order_col)
    blocked_df = with_block(df, order_col, bounds).withColumns(dict(measures))

    # Even without grouping columns, this window covers at most MAX_BLOCKS rows.
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocked_df.groupBy(*by, BLOCK)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns({name: F.sum(name).over(preceding_window) for name in measures})
    )

    # Add each block's offset as an extra first row to avoid a join.
    cumulative_window = (
        Window.partitionBy(BLOCK, *by)
        .orderBy(col(_IS_ROW).asc_nulls_first(), order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined_df = blocked_df.withColumn(_IS_ROW, lit(True)).unionByName(
        block_offsets, allowMissingColumns=True
    )
    if partitions:
        combined_df = combined_df.repartition(partitions, BLOCK, *by)
    return (
        combined_df.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in measures}
        )
        .filter(col(_IS_ROW))
        .drop(BLOCK, _IS_ROW)
    )


def with_row_number(
    df: DataFrame,
    order_col: str,
    output_col: str,
    by: Sequence[str] = (),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based 64-bit row number per ``by`` group, in ``order_col`` order."""
    numbered_df = running_totals(
        df, order_col, {output_col: lit(1).cast("bigint")}, by, sample_from
    )
    return numbered_df.withColumn(output_col, col(output_col) - 1)
