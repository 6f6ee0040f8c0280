"""Size-based tuning helpers. Estimates come from file sizes, so none of them triggers a Spark job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

KIB = 2**10
MIB = 2**20

# At or above this input size per core, a scan already has enough splits to keep every core busy.
_SCAN_BYTES_PER_CORE = 32 * MIB


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``. It is close for scans but far too high for joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(
    spark: SparkSession, total_work: float, *, least_per_task: int, most_per_task: int
) -> int:
    """Return the number of tasks: one per core, adjusted if tasks would be too small or too large."""
    target_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / least_per_task)
    )
    return max(1, target_tasks, math.ceil(total_work / most_per_task))


def repartition_small_input(df: DataFrame, key: str, bytes_per_task: int) -> DataFrame:
    """Repartition a small input to increase parallelism before a step that costs far more than the scan.

    Large inputs are returned unchanged to avoid a shuffle. ``key`` should be unique.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    if not bytes_per_task < size_bytes < num_cores * _SCAN_BYTES_PER_CORE:
        return df
    return df.repartition(min(num_cores, math.ceil(size_bytes / bytes_per_task)), key)
