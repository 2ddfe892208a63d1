"""Helpers for running Python text UDFs on executors with bounded memory."""

import os
from collections.abc import Callable, Sized
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_PACKAGE_PARENT = str(Path(__file__).parents[2])


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless the session already sets a limit.

    In local mode, also add this package to the workers' ``PYTHONPATH``. On a cluster, ship it
    with ``--py-files`` or in the image.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and _PACKAGE_PARENT not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, _PACKAGE_PARENT])
        )


def make_broadcast_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each value, with SQL type ``return_type``.

    ``func`` is broadcast, so its lookup tables and caches are reused across a worker's tasks.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array(list(map(broadcast_func.value, values.to_pylist())), arrow_type)

    # Mark as nondeterministic so Spark does not inline the UDF into a filter and run it twice.
    return arrow_udf(apply, spark_type).asNondeterministic()


class TransientCacheMixin:
    """Mixin that excludes cached properties from pickling, so they are recomputed on access."""

    def __getstate__(self) -> dict:
        class_attrs = vars(type(self))
        return {
            k: v
            for k, v in vars(self).items()
            if not isinstance(class_attrs.get(k), cached_property)
        }


class BoundedCache(dict):
    """A cache that memoizes ``compute`` for short keys and evicts all entries when full.

    ``map(cache.__getitem__, keys)`` runs no Python code on cache hits.
    """

    def __init__(self, compute: Callable, max_entries: int, max_key_length: int = 64):
        super().__init__()
        self._compute = compute
        self._max_entries = max_entries
        self._max_key_length = max_key_length

    def __missing__(self, key: Sized):
        value = self._compute(key)
        if len(key) <= self._max_key_length:
            if len(self) >= self._max_entries:
                self.clear()
            self[key] = value
        return value
