"""Helpers for staging intermediate results on shared storage and running independent writes concurrently."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from custview import filesystem

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Parquet size statistics and Hadoop's _SUCCESS marker are unused here and add noticeable write overhead.
LOW_OVERHEAD_PARQUET_OPTIONS = {
    "parquet.size.statistics.enabled": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Intermediate files are only read once or twice, so write speed matters more than file size.
FAST_WRITE_PARQUET_OPTIONS = {
    **LOW_OVERHEAD_PARQUET_OPTIONS,
    "parquet.enable.dictionary": "false",
}


def unique_token() -> str:
    """Return a short random token to avoid name collisions between concurrent runs."""
    return uuid.uuid4().hex[:12]


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary directory, which
    is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="custview-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{unique_token()}"


class StagingArea:
    """A dedicated directory for intermediate results reused by downstream steps.

    Staged DataFrames are materialized on shared storage, so they are computed once, retain size
    statistics and survive executor loss. When used as a context manager, the directory is
    deleted on exit; otherwise it is kept for the DataFrames that depend on it. Each instance
    uses a new directory under ``parent``, which defaults to the shared directory.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        self._folder = f"{parent or shared_folder(spark)}/scratch-{unique_token()}"

    def new_path(self) -> str:
        """Return a unique path in the staging directory."""
        return f"{self._folder}/{unique_token()}"

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` to the staging directory as Parquet and return a DataFrame backed by those files."""
        path = self.new_path()
        rows.write.options(**FAST_WRITE_PARQUET_OPTIONS).partitionBy(
            list(partition_by)
        ).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_exc_info) -> None:
        fs, path = filesystem.locate(self.spark, self._folder)
        fs.delete(path, True)


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and return a DataFrame backed by those files."""
    return StagingArea(rows.sparkSession).stage(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
