"""Read CSV files into the DataFrame of numbered lines that ``operators.csv_lines`` expects.

Spark reads a large file as parallel file splits. The first pass counts the lines in each split and
extracts the headers. A later pass computes each line number as the position within its split plus
the line count of all preceding splits, which avoids shuffling or copying the text.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    when,
)

from txnrisk.operators.csv_lines import describe_headers
from txnrisk.operators.lookup import join_lookup
from txnrisk.session import checkpoint

_FILE_PATH = "_metadata.file_path"
_FILE_SPLIT_COLUMNS = ["file_id", "piece", "piece_bytes"]
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


class ScannedFiles(NamedTuple):
    """Lines (path as ``file_id``, 1-based ``line_no``, ``line``) and a header report per file."""

    lines: DataFrame
    headers: DataFrame


def list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return the ``file_id`` of each file at ``paths`` without reading its contents."""
    return spark.read.load(paths, format="binaryFile").select(
        col(_FILE_PATH).alias("file_id")
    )


def scan_files(
    spark: SparkSession, paths: str | list[str], only: Sequence[str] | None = None
) -> ScannedFiles:
    """Run the first pass over files or directories, limited to the file ids in ``only`` if set."""
    # Pin this setting so file splits don't depend on cluster size, which may change between passes.
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    text_df = spark.read.text(paths, lineSep="\n")
    if only is not None:
        text_df = text_df.filter(col(_FILE_PATH).isin(list(only)))
    lines_df = text_df.select(
        col(_FILE_PATH).alias("file_id"),
        col("_metadata.file_block_start").alias("piece"),
        col("_metadata.file_block_length").alias("piece_bytes"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )
    file_window = Window.partitionBy("file_id").orderBy("piece")
    split_stats_df = checkpoint(
        lines_df.withColumn("line", when(col("piece") == 0, col("line")))
        .groupBy(_FILE_SPLIT_COLUMNS)
        .agg(
            count("*").alias("n_lines"),
            F.min("position").alias("start"),
            min_by("line", "position").alias("header"),
        )
        .withColumn("lines_before", F.sum("n_lines").over(file_window) - col("n_lines"))
    )
    headers_df = split_stats_df.groupBy("file_id").agg(
        lit(1).cast("bigint").alias("line_no"),
        F.max("header").alias("line"),
        (F.sum("n_lines") - 1).alias("data_lines"),
    )

    pos_in_split = col("position") - col("start") + 1
    line_no = when(
        pos_in_split.between(1, col("n_lines")), col("lines_before") + pos_in_split
    ).otherwise(
        raise_error(
            lit("the files, or the settings that cut them, changed while being read")
        )
    )
    joined_df = join_lookup(
        lines_df, split_stats_df.drop("header"), _FILE_SPLIT_COLUMNS, "left"
    )
    numbered_df = joined_df.select("file_id", line_no.alias("line_no"), "line")
    return ScannedFiles(numbered_df, describe_headers(headers_df))
