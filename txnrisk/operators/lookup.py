"""Joins between a large, skewed table and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from txnrisk.session import checkpoint

BROADCAST_BYTES = 32 << 20
# A key is hot if it has more than 1 / HOT_KEYS of the rows, so fewer than HOT_KEYS keys can be hot.
HOT_KEYS = 10_000
_BYTES_PER_FIELD = 16


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    base_size = lit(_BYTES_PER_FIELD).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(0),
        )
    if isinstance(kind, ArrayType):
        array_size = aggregate(
            value,
            base_size,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return coalesce(array_size, base_size)
    if isinstance(kind, (StringType, BinaryType)):
        return base_size + coalesce(octet_length(value), lit(0))
    return base_size


def _is_broadcastable(df: DataFrame) -> bool:
    """Scan a table to check whether its estimated size is within the broadcast limit."""
    struct_df = df.select(struct("*").alias("row"))
    size_bytes = struct_df.agg(
        F.sum(_estimate_value_bytes(col("row"), df.schema))
    ).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the table is small, otherwise a sort-merge join.

    Intended for materialized tables joined on keys that are not skewed.
    """
    return broadcast(df) if _is_broadcastable(df) else df.hint("merge")


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, keeping the join keys from ``left`` only."""
    key_aliases = {name: f"_other_{name}" for name in on}
    join_conditions = [col(name).eqNullSafe(col(key_aliases[name])) for name in on]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    key_counts = df.groupBy(*on).agg(count("*").alias("_rows"))
    total_rows = key_counts.agg(F.sum("_rows")).scalar()
    return checkpoint(
        key_counts.filter(col("_rows") > total_rows / HOT_KEYS).select(*on)
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, which must have one row per join key.

    The lookup table is broadcast if its estimated size is small. Otherwise only its hot-key rows
    are broadcast, and only rows with the remaining keys are shuffled. ``lookup_df`` is read more
    than once, so materialize or checkpoint it if it is expensive to compute.
    """
    if _is_broadcastable(lookup_df):
        return _null_safe_join(df, broadcast(lookup_df), on, how)

    hot_keys = broadcast(_find_hot_keys(df, on))
    hot_lookup_df = broadcast(_null_safe_join(lookup_df, hot_keys, on, "left_semi"))
    hot_df = _null_safe_join(
        _null_safe_join(df, hot_keys, on, "left_semi"), hot_lookup_df, on, how
    )
    cold_df = _null_safe_join(
        _null_safe_join(df, hot_keys, on, "left_anti"), lookup_df.hint("merge"), on, how
    )
    return hot_df.unionByName(cold_df)
