"""Helpers for starting streaming queries and replaying historical tables through them."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from custview import filesystem
from custview.functions.times import to_micros
from custview.session import session_settings
from custview.sizing import KIB, estimated_bytes, shuffle_partitions
from custview.sources.tables import read_table, stream_table, table_path
from custview.workspace import FAST_WRITE_PARQUET_OPTIONS, run_concurrently, new_folder

# Exceeds the gap between any two timestamps.
UNBOUNDED_LATENESS = timedelta(days=366 * 10_000)
# Gives a replay one micro-batch before its restart and more than one after.
MIN_REPLAY_BATCHES = 3
EVENT_TIME = "event_time"

# The initial watermark is the Unix epoch, which would drop rows whose timestamp defaults to zero
# or earlier. Event times are therefore shifted forward, by whole days to keep windows aligned.
_EVENT_TIME_SHIFT = timedelta(days=1_000_000)
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each partition commits its state in every micro-batch, so it needs this much replay input to justify the overhead.
_INPUT_BYTES_PER_PARTITION = 512 * KIB


@dataclass(frozen=True)
class StreamSettings:
    """Streaming query settings. State is always stored in RocksDB, so it can exceed available memory.

    Attributes:
        checkpoint: Checkpoint location on shared storage.
        interval: Trigger interval. If None, the query processes all available input and stops.
        state_partitions: Defaults to the session's shuffle partitions. Fixed once the checkpoint is created.
    """

    checkpoint: str
    interval: timedelta | None = None
    state_partitions: int | None = None

    def start(
        self,
        df: DataFrame,
        configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    ) -> StreamingQuery:
        """Start a streaming query that writes to the sink set up by ``configure_sink``."""
        trigger = (
            {"processingTime": _format_interval(self.interval)}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            configure_sink(df.writeStream)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        # No job relies on the watermark to emit rows, so state eviction can wait for the next non-empty micro-batch.
        spark_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            **_ROCKSDB_STATE_SETTINGS,
        }
        if self.state_partitions:
            spark_conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(df.sparkSession, spark_conf):
            return writer.start()

    def for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and a load ID that is stable across retries.

        Batch IDs restart at 0 for a new checkpoint. The load ID includes the checkpoint's query
        ID so that new batches don't overwrite the output of an earlier query.
        """

        def process_with_load_id(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process_batch(batch_df, f"{query_id}-batch-{batch_id}")

        return self.start(
            df,
            lambda writer: writer.outputMode(output_mode).foreachBatch(
                process_with_load_id
            ),
        )


def with_event_time(
    df: DataFrame, time_column: str, lateness: timedelta | None
) -> DataFrame:
    """Add the shifted ``EVENT_TIME`` column used for windowing and deduplication.

    ``lateness`` sets the watermark delay, which bounds state by dropping later rows; None keeps all rows.
    """
    shifted_df = df.withColumn(
        EVENT_TIME,
        F.timestamp_micros(F.unix_micros(time_column) + to_micros(_EVENT_TIME_SHIFT)),
    )
    return (
        shifted_df
        if lateness is None
        else shifted_df.withWatermark(EVENT_TIME, _format_interval(lateness))
    )


def window_start() -> Column:
    """Return the start of a ``window`` over ``EVENT_TIME``, with the event time shift removed."""
    return F.timestamp_micros(
        F.unix_micros("window.start") - to_micros(_EVENT_TIME_SHIFT)
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    start_query: Callable[[list[DataFrame], StreamSettings], StreamingQuery],
    min_batches: int = 1,
) -> None:
    """Run a streaming job over historical tables in place, to backfill its output or test checkpoint recovery.

    ``start_query`` receives one stream per table and the stream settings. The job processes one file
    per table and stops, then restarts from its checkpoint and processes the rest in bounded micro-batches.
    Micro-batches consist of whole files, so if ``min_batches`` is greater than 1, a single-file table
    is first repartitioned into that many files. No other data is copied.
    """
    replay_dir = new_folder(spark, "replay")
    input_bytes = sum(
        estimated_bytes(read_table(spark, data_dir, name)) for name in tables
    )
    num_partitions = min(
        math.ceil(input_bytes / _INPUT_BYTES_PER_PARTITION), shuffle_partitions(spark)
    )
    settings = StreamSettings(f"{replay_dir}/progress", state_partitions=num_partitions)

    def build_replay_streams(name: str) -> list[DataFrame]:
        source_dir, batch_bytes = data_dir, None
        if len(_list_data_files(spark, source_dir, name)) < min(2, min_batches):
            repartitioned_df = read_table(spark, source_dir, name).repartition(
                min_batches
            )
            repartitioned_df.write.options(**FAST_WRITE_PARQUET_OPTIONS).parquet(
                table_path(replay_dir, name)
            )
            source_dir, batch_bytes = replay_dir, 1
        first_file_glob = re.sub(
            r"(\W)", r"\\\1", min(_list_data_files(spark, source_dir, name))
        )
        return [
            stream_table(spark, source_dir, name, files=glob, batch_bytes=batch_bytes)
            for glob in (first_file_glob, "*")
        ]

    for streams in zip(
        *run_concurrently(
            spark, *[partial(build_replay_streams, name) for name in tables]
        )
    ):
        start_query(list(streams), settings).awaitTermination()


def _list_data_files(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    return [
        name
        for name in filesystem.list_directory(spark, table_path(data_dir, table))
        if name[0] not in "_."
    ]


def _format_interval(duration: timedelta) -> str:
    return f"{duration.days} days {duration.seconds} seconds {duration.microseconds} microseconds"
