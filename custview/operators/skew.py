"""Skew handling for shuffles where a hot key, such as the walk-in account, holds much of the data.

Adaptive query execution can't split a skewed join when the other side comes directly from an
aggregation on the join key, which is the usual case here. Hot keys are salted instead: their rows are
spread over several salt buckets, the matching dimension rows are replicated to each bucket, and the
salt is added to the join key.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.frames import unique_column_name
from custview.sizing import (
    KIB,
    MIB,
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
)
from custview.workspace import stage

# Salt buckets are hash-partitioned across tasks, so an even load requires several per task.
SALT_BUCKETS_PER_TASK = 4
# Dimension rows for hot keys are broadcast only if their measured size is within this limit.
MAX_REPLICATED_BYTES = 8 * MIB

# Size of the key sample used to detect hot keys: bytes per shuffle partition, and the overall minimum.
_SAMPLE_BYTES_PER_TASK = 32 * KIB
_MIN_SAMPLE_BYTES = 4 * MIB
# With fewer occurrences in the sample, a key's frequency can't be estimated reliably.
_MIN_SAMPLE_OCCURRENCES = 16


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    sized_like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    has_copies: bool = False,
) -> DataFrame:
    """Compute ``facts.join(dimension, on, how)`` without sending all rows of a hot key to one task.

    The dimension is broadcast if it is small enough. Otherwise this uses a shuffle join in which
    only the hot keys are salted, each in proportion to its row count. The keyword-only arguments
    affect performance, never the result.

    Args:
        facts: The large side of the join.
        dimension: The side with one or a few rows per key.
        on: The join key columns.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_like: A proxy for ``facts`` that has a similar key distribution but is cheaper to scan.
        sized_like: A size proxy for ``dimension``, with at least as many rows of a similar width.
            Useful when the dimension comes from a join, whose size the optimizer greatly overestimates.
        spread_by: The columns hashed to compute the salt, which should distinguish rows with the same
            key. Defaults to all columns, which then have to be computed even if nothing else reads them.
        has_copies: Whether ``facts`` may contain many duplicate rows, which would all get the same
            salt. Hot keys then use a broadcast join, provided their dimension rows are small enough.
    """
    on = list(on)
    if (sized_like is not None and fits_broadcast(sized_like)) or fits_broadcast(
        dimension
    ):
        return facts.join(F.broadcast(dimension), on, how)

    num_buckets = _salt_buckets_by_key(facts if keys_like is None else keys_like, on)
    if num_buckets is None:
        return facts.join(dimension, on, how)
    if (
        has_copies
        and estimated_bytes(hot_dimension := stage(dimension.where(num_buckets > 1)))
        <= MAX_REPLICATED_BYTES
    ):
        hot_joined = facts.where(num_buckets > 1).join(
            F.broadcast(hot_dimension), on, how
        )
        return (
            facts.where(num_buckets == 1)
            .join(dimension, on, how)
            .unionByName(hot_joined)
        )

    salt_col = unique_column_name(facts, "_lane")
    salted = with_salt(facts, num_buckets, salt_col, by=spread_by or facts.columns)
    return salted.join(
        replicate_across_salts(dimension, num_buckets, salt_col), [*on, salt_col], how
    ).drop(salt_col)


def with_salt(
    df: DataFrame, num_buckets: Column, salt_col: str, *, by: Sequence[str]
) -> DataFrame:
    """Assign each row a salt bucket by hashing the ``by`` columns, so the salt is deterministic across task retries."""
    return df.withColumn(salt_col, F.pmod(F.xxhash64(*by), num_buckets).cast("int"))


def replicate_across_salts(
    df: DataFrame, num_buckets: Column, salt_col: str
) -> DataFrame:
    """Replicate each row once per salt bucket."""
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1)))


def deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Keep only the latest row per key within each Arrow batch.

    Streaming deduplication has no map-side combine, so a record that is redelivered millions of
    times would otherwise send every duplicate to one task. The latest row is kept because a
    watermark never drops it as late while accepting one of its duplicates.
    """
    keys = list(keys)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(time_col)
            indexed = pa.table(batch.select(keys)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            latest = indexed.group_by(keys, use_threads=False).aggregate(
                [("place", "max")]
            )
            yield batch.take(latest["place_max"].combine_chunks())

    return df.mapInArrow(deduplicate, df.schema)


def _salt_buckets_by_key(df: DataFrame, on: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt bucket count, or None if there are no hot keys.

    Each bucket is sized to a fraction of an average task's load. There are always fewer hot keys
    than total buckets, which bounds the data collected to the driver.
    """
    num_tasks = shuffle_partitions(df.sparkSession)
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    keys = df.select(F.expr(hash_sql).alias("key"))
    sample_bytes = max(_MIN_SAMPLE_BYTES, num_tasks * _SAMPLE_BYTES_PER_TASK)
    # The lower bound keeps the sample large enough when a join has inflated the size estimate.
    fraction = max(1e-4, min(1.0, sample_bytes / max(estimated_bytes(keys), 1)))
    counts = (
        keys.sample(fraction, seed=0)
        .rollup("key")
        .count()
        .where(F.col("count") >= _MIN_SAMPLE_OCCURRENCES)
    )
    counts_by_key = dict(
        counts.orderBy(F.desc("count"), "key").take(
            num_tasks * SALT_BUCKETS_PER_TASK + 1
        )
    )
    rows_per_bucket = counts_by_key.pop(None, 0) / (num_tasks * SALT_BUCKETS_PER_TASK)

    # Rounding up to powers of two groups the keys into a few sets, each checked with one hash lookup.
    keys_by_buckets = defaultdict(list)
    for key, count in counts_by_key.items():
        if count > rows_per_bucket:
            keys_by_buckets[2 ** math.ceil(math.log2(count / rows_per_bucket))].append(
                f"{key}L"
            )
    cases = [
        f"WHEN {hash_sql} IN ({', '.join(hot_keys)}) THEN {buckets}"
        for buckets, hot_keys in keys_by_buckets.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None
