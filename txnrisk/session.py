"""Spark session setup and utilities for checkpointing, caching and concurrent jobs."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults. Any other session also works."""
    options = {**SESSION_DEFAULTS, **(overrides or {})}
    spark = SparkSession.builder.appName("txnrisk").config(map=options).getOrCreate()
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and intermediate tables.

    On a cluster, it must be configured through ``spark.checkpoint.dir``. Only local sessions
    fall back to a temporary directory, which is removed on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="txnrisk-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int,
) -> Iterator[Result]:
    """Apply ``func`` to each item using up to ``at_once`` threads; yield results in input order.

    The threads inherit the caller's Spark job group and scheduler pool. Items that have not
    started are cancelled when one fails or the caller stops iterating.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        for future in futures:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)


class WeightedSemaphore:
    """A weighted semaphore that allocates a resource, such as cache capacity, in arrival order."""

    def __init__(self) -> None:
        self._taken = 0
        self._next_in_line = threading.Lock()
        self._changed = threading.Condition()

    @contextmanager
    def share(self, permits: int, capacity: int) -> Iterator[None]:
        """Wait for ``permits`` and hold them. A request exceeding ``capacity`` runs exclusively."""
        with self._next_in_line, self._changed:
            self._changed.wait_for(
                lambda: not self._taken or self._taken + permits <= capacity
            )
            self._taken += permits
        try:
            yield
        finally:
            with self._changed:
                self._taken -= permits
                self._changed.notify()
