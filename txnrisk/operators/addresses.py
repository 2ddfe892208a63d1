"""Add columns to a wide, checkpointed DataFrame without shuffling it.

A narrow projection records each row's address (partition and offset), goes through the shuffles,
and is then realigned with the original. A join would also shuffle the wide rows, or broadcast an
entry for each of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

_PARTITION = "_partition"
_ROW_OFFSET = "_place"


def with_row_address(checkpointed_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from a checkpoint and add each row's partition ID and offset."""
    return checkpointed_df.select(
        *columns,
        spark_partition_id().alias(_PARTITION),
        monotonically_increasing_id().alias(_ROW_OFFSET),
    )


def _zip_dataframes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Run ``RDD.zip`` in the JVM, bypassing Python. Fails if partition counts or sizes differ."""
    spark = left.sparkSession
    zipped_rdd = left._jdf.javaRDD().zip(right._jdf.javaRDD())
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    encoder = encoders.tuple(left._jdf.encoder(), right._jdf.encoder())
    zipped_jdf = spark._jsparkSession.createDataset(zipped_rdd.rdd(), encoder).toDF()
    return DataFrame(zipped_jdf, spark).select("_1.*", "_2.*")


def attach_by_address(
    checkpointed_df: DataFrame, addressed_df: DataFrame, *columns: str
) -> DataFrame:
    """Add ``columns`` from ``addressed_df``, aligning rows by address.

    ``addressed_df`` must contain each row of ``with_row_address(checkpointed_df)`` exactly once.
    ``checkpointed_df`` must be a checkpoint, so that row addresses are stable across reads.
    """
    if checkpointed_df.isEmpty():
        # An empty Spark result has no partitions to zip.
        return checkpointed_df.unionByName(
            addressed_df.select(*columns), allowMissingColumns=True
        )
    repartitioned_df = addressed_df.repartitionById(
        checkpointed_df.rdd.getNumPartitions(), _PARTITION
    )
    return _zip_dataframes(
        checkpointed_df,
        repartitioned_df.sortWithinPartitions(_ROW_OFFSET).select(*columns),
    )
