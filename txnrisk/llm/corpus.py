"""Corpus loading and column helpers shared by all text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if needed for expensive per-row processing."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/documents.parquet"))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame that would use fewer than half of the cores."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    if 0 < 2 * len(docs.inputFiles()) < parallelism:
        if 2 * docs.select(spark_partition_id()).distinct().count() < parallelism:
            return docs.repartition(parallelism)
    return docs


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def row_key() -> Column:
    """Return a compact, non-null join key that distinguishes rows with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column, preserving nulls, and recompute ``n_chars`` if present."""
    docs = docs.withColumn("text", when(col("text").isNotNull(), text))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("bigint"))
