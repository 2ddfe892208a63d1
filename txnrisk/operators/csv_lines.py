"""Parse input CSV files from a table of ``file_id``, ``line_no`` and ``line``.

A file's lowest-numbered line is its header. Fields are mapped by header name, so files may have
columns in any order and include extra columns.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    size,
    sort_array,
    split,
    when,
)

from txnrisk.functions import csv_text
from txnrisk.operators.frames import prevent_pushdown, repartition_for_parallelism
from txnrisk.operators.lookup import join_lookup
from txnrisk.schema import RAW_TRANSACTION_SCHEMA

HEADER_REPORT = (
    "file_id",
    "n_columns",
    "absent",
    "n_extra",
    "usable",
    "in_order",
    "data_lines",
)
_POSITION_COLUMNS = {name: f"{name}_place" for name in RAW_TRANSACTION_SCHEMA}


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Find each file's first line in a single pass and apply ``describe_headers``."""
    first_lines_df = lines_df.groupBy("file_id").agg(
        F.min("line_no").alias("line_no"),
        min_by("line", "line_no").alias("line"),
        (count("*") - 1).alias("data_lines"),
    )
    return describe_headers(first_lines_df)


def describe_headers(first_lines_df: DataFrame) -> DataFrame:
    """Build ``HEADER_REPORT`` and column positions from each file's first line and ``data_lines``.

    A header is ``usable`` if it contains each required column exactly once.
    """
    header = csv_text.strip_carriage_return(col("line"))
    required = lit(list(RAW_TRANSACTION_SCHEMA))
    known = col("known")
    names = coalesce(csv_text.split_fields(header), split(header, ","))
    return (
        first_lines_df.withColumn("names", names)
        .withColumn(
            "known", F.filter("names", lambda name: name.isin(*RAW_TRANSACTION_SCHEMA))
        )
        .select(
            "file_id",
            size("names").alias("n_columns"),
            array_join(array_except(required, known), ",").alias("absent"),
            (size("names") - size(known)).alias("n_extra"),
            (sort_array(known) == sort_array(required)).alias("usable"),
            (known == required).alias("in_order"),
            "data_lines",
            col("line_no").alias("header_line_no"),
            *(
                (array_position("names", name) - 1).cast("int").alias(position_col)
                for name, position_col in _POSITION_COLUMNS.items()
            ),
        )
    )


def parse_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into the typed raw columns and a rejection ``reason``.

    The reason is null for a valid line; otherwise it is the first of ``bad_header``,
    ``field_count`` and ``bad_number`` that applies, and the raw ``line`` is retained.
    """
    layouts_df = headers_df.select(
        "file_id", "header_line_no", "n_columns", "usable", *_POSITION_COLUMNS.values()
    )
    raw_fields = {name: col(f"{name}_text") for name in RAW_TRANSACTION_SCHEMA}
    cast_failures = (
        raw_fields[name].isNotNull() & col(name).isNull()
        for name in RAW_TRANSACTION_SCHEMA
    )
    reason = (
        when(~col("usable"), "bad_header")
        .when(~size("fields").eqNullSafe(col("n_columns")), "field_count")
        .when(reduce(operator.or_, cast_failures), "bad_number")
    )
    line = col("line")
    non_empty_df = repartition_for_parallelism(lines_df, ["file_id", "line_no"]).filter(
        ~line.isin("", "\r")
    )
    parsed_df = (
        join_lookup(non_empty_df, layouts_df, ["file_id"])
        .filter(col("line_no") > col("header_line_no"))
        .withColumn(
            "fields", csv_text.split_fields(csv_text.strip_carriage_return(line))
        )
        .withColumns(
            {
                f"{name}_text": csv_text.missing_to_null(
                    get("fields", col(position_col))
                )
                for name, position_col in _POSITION_COLUMNS.items()
            }
        )
        .withColumns(
            {
                name: csv_text.cast_field(raw_fields[name], dtype)
                for name, dtype in RAW_TRANSACTION_SCHEMA.items()
            }
        )
        .select(
            "file_id",
            "line_no",
            *RAW_TRANSACTION_SCHEMA,
            reason.alias("reason"),
            "line",
        )
    )
    return prevent_pushdown(parsed_df, "reason").withColumn(
        "line", when(col("reason").isNotNull(), line)
    )


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the transactions parsed from valid lines."""
    return parsed_df.filter(col("reason").isNull()).select(
        "file_id", "line_no", *RAW_TRANSACTION_SCHEMA
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text and rejection reason of each invalid line."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_id", "line_no", "reason", "line"
    )
