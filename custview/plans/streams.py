"""Run the streaming jobs by replaying recorded tables, including a stop and a restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from custview.feeds import CUSTOMERS, FEEDBACK, FEEDS, PURCHASES, Feed
from custview.jobs.lake import Lake
from custview.jobs.profile_store import ProfileStore
from custview.operators.curation import Feeds
from custview.sentiment.lexicon import default_scorer
from custview.sinks.tables import KeyedTable
from custview.streaming.intake import (
    QUALITY_WINDOW_KEYS,
    deduplicate_purchase_stream,
    validate_uploads,
    monitor_quality,
)
from custview.streaming.monitoring import (
    FAILURE_WINDOW_KEYS,
    RunStatusBoard,
    monitor_failures,
)
from custview.streaming.orphans import PendingPurchaseBuffer
from custview.streaming.profiles import maintain_profiles
from custview.streaming.running import (
    UNBOUNDED_LATENESS,
    MIN_REPLAY_BATCHES,
    StreamSettings,
    replay,
)
from custview.streaming.sentiment import LiveSentiment
from custview.workspace import new_folder


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each arriving file exactly once and return the ingestion ledger."""
    lake = Lake(spark, new_folder(spark, "lake"))
    replay(
        spark,
        data_dir,
        ["landing_files"],
        lambda streams, settings: validate_uploads(*streams, lake, settings),
        MIN_REPLAY_BATCHES,
    )
    return lake.ledger.read().drop("arrived_at", "size_bytes", "dq_score")


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each feed's quality score in hourly windows as records arrive, and flag low-quality windows.

    A window is in alarm if more than 10% of its records are invalid.
    """
    windows = KeyedTable(spark, new_folder(spark, "quality-hours"), QUALITY_WINDOW_KEYS)
    _replay_feeds(
        spark,
        data_dir,
        FEEDS,
        lambda feeds, settings: monitor_quality(feeds, windows, settings),
    )
    return windows.read()


def stream_dedup_purchases(
    spark: SparkSession, data_dir: str, memory: timedelta = UNBOUNDED_LATENESS
) -> DataFrame:
    """Deduplicate the stream of valid purchases; by default, state is retained for the table's full time span."""
    path = new_folder(spark, "purchases")
    replay(
        spark,
        data_dir,
        [PURCHASES.table],
        lambda streams, settings: deduplicate_purchase_stream(
            *streams, path, settings, memory=memory
        ),
    )
    return spark.read.parquet(path)


def stream_release_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer purchases from unknown customers, and release them if the profile arrives within a week.

    A purchase is 'matched' if its customer was known on arrival, 'released' if the profile
    arrived in time, and otherwise quarantined as an 'orphan'.
    """
    buffer = PendingPurchaseBuffer(spark, new_folder(spark, "waiting-room"))
    _replay_feeds(spark, data_dir, [CUSTOMERS, PURCHASES], buffer.start)
    buffer.close()
    return buffer.outcomes()


def stream_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the customer profile table from the three streaming feeds."""
    store = ProfileStore(spark, new_folder(spark, "profiles"))
    _replay_feeds(
        spark,
        data_dir,
        FEEDS,
        lambda feeds, settings: maintain_profiles(feeds, store, settings),
        MIN_REPLAY_BATCHES,
    )
    return store.read()


def stream_feedback_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label feedback as it arrives and maintain the daily sentiment distribution."""
    job = LiveSentiment(spark, new_folder(spark, "live-sentiment"))
    scorer = default_scorer(spark, data_dir)
    replay(
        spark,
        data_dir,
        [FEEDBACK.table],
        lambda streams, settings: job.start(*streams, scorer, settings),
    )
    return job.distribution()


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five-minute failure alarm on the metric stream, accounting for late-arriving data.

    A data point is late if it is received over ten minutes after its window ended. ``missed_alarm``
    flags windows that exceed the threshold only when late data points are included.
    """
    windows = KeyedTable(
        spark, new_folder(spark, "failure-windows"), FAILURE_WINDOW_KEYS
    )
    replay(
        spark,
        data_dir,
        ["metric_points"],
        lambda streams, settings: monitor_failures(*streams, windows, settings),
    )
    return windows.read()


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's current status from the event stream, emitting one notification per failure."""
    tracker = RunStatusBoard(spark, new_folder(spark, "run-status"))
    replay(
        spark,
        data_dir,
        ["run_events"],
        lambda streams, settings: tracker.start(*streams, settings),
        MIN_REPLAY_BATCHES,
    )
    return tracker.read()


def _replay_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    start: Callable[[Feeds, StreamSettings], StreamingQuery],
    least_batches: int = 1,
) -> None:
    tables = [feed.table for feed in feeds]
    replay(
        spark,
        data_dir,
        tables,
        lambda streams, settings: start(Feeds(dict(zip(feeds, streams))), settings),
        least_batches,
    )
