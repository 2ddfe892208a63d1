"""Category dictionaries stored as tables, for columns of any cardinality.

A value's code is its position among the column's distinct values in code point order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    xxhash64,
)

from txnrisk.operators.frames import fill_missing_groups
from txnrisk.operators.lookup import join_lookup
from txnrisk.operators.ordering import with_row_number
from txnrisk.schema import require_columns
from txnrisk.session import checkpoint

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(df, columns, "category encoding")
    return df.unpivot([], list(columns), "column_name", "value").dropna()


def build_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``code`` for each column's distinct non-null values."""
    values_df = _unpivot_columns(df, columns)
    return with_row_number(
        values_df.distinct(), "value", "code", ["column_name"], sample_from=values_df
    )


def apply_dictionary(
    df: DataFrame, dictionary_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add a code column per ``{input: output}`` entry; values not in the dictionary get null."""
    require_columns(df, output_cols, "category encoding")
    for input_col, output_col in output_cols.items():
        codes_df = dictionary_df.filter(col("column_name") == input_col).select(
            col("value").alias(input_col), col("code").alias(output_col)
        )
        df = join_lookup(df, codes_df, [input_col], "left")
    return df


def compare_batch_codes(
    df: DataFrame, column: str, batch_col: str = "batch_id"
) -> DataFrame:
    """Add each row's per-batch code, its overall code, and a flag for whether they differ.

    They can differ when a batch is missing a value, which is why models fit their codes only once.
    """
    batch_values_df = checkpoint(
        df.select(batch_col, column).dropna(subset=[column]).distinct()
    )
    overall_df = with_row_number(
        batch_values_df.select(column).distinct(),
        column,
        "overall_code",
        sample_from=batch_values_df,
    )
    codes_df = checkpoint(
        with_row_number(batch_values_df, column, "batch_code", [batch_col]).join(
            overall_df, column
        )
    )
    differs = ~col("batch_code").eqNullSafe(col("overall_code"))
    return join_lookup(df, codes_df, [batch_col, column], "left").withColumn(
        "differs", differs
    )


def estimate_dictionary_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and approximate distinct count."""
    # Hash the values first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("value"), _SKETCH_BITS)
    sketches_df = (
        _unpivot_columns(df, columns)
        .groupBy("column_name")
        .agg(count("*").alias("n_values"), sketch.alias("sketch"))
    )
    # A merged sketch estimates from its registers alone, so input order does not affect the result.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    report_df = sketches_df.select(
        "column_name", "n_values", estimate.alias("n_distinct")
    )
    return fill_missing_groups(
        report_df, {"column_name": columns}, ["n_values", "n_distinct"]
    )
