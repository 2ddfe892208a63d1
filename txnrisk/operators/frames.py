"""General-purpose DataFrame helpers shared by the other operators."""

import itertools
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from txnrisk.functions.numbers import nan_to_null
from txnrisk.schema import ColumnTypes, to_ddl


def create_literal_df(
    spark: SparkSession, records: Sequence[Sequence], schema: ColumnTypes
) -> DataFrame:
    """Create a DataFrame embedded in the query plan from a few records, such as a run's results."""
    columns = {
        name: [record[index] for record in records] for index, name in enumerate(schema)
    }
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(datasets: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union named DataFrames, recording each row's source name in ``source_col``."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in datasets.items()
    )


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: nan_to_null(name) for name in float_cols})


def fill_missing_groups(
    report: DataFrame, key_values: Mapping[str, Sequence], count_cols: Sequence[str]
) -> DataFrame:
    """Return one report row per combination of key values, filling ``count_cols`` with 0."""
    dtypes = dict(report.dtypes)
    expected_groups = create_literal_df(
        report.sparkSession,
        list(itertools.product(*key_values.values())),
        {name: dtypes[name] for name in key_values},
    )
    return expected_groups.join(report, list(key_values), "left").fillna(
        0, subset=list(count_cols)
    )


def prevent_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown so that an expensive column is evaluated once per row.

    Spark pushes a filter down by inlining the expression behind each column it references, which
    would parse or score a row several times. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(column, explode(array(column)))


def repartition_for_parallelism(
    df: DataFrame, keys: Sequence[str], sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small materialized table across all cores before expensive parsing.

    A table with more partitions than cores is already parallel and is not shuffled. A stream has
    no partition count to inspect, so that of the static table ``sized_like`` is used instead.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = (df if sized_like is None else sized_like).rdd.getNumPartitions()
    return df.repartition(n_cores, *keys) if n_partitions <= n_cores else df
