"""Run the streaming jobs on input tables that keep receiving new Parquet files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from custview.feeds import CUSTOMERS, FEEDBACK, FEEDS, PURCHASES, Feed
from custview.jobs.profile_store import ProfileStore
from custview.operators.curation import Feeds
from custview.sentiment.lexicon import default_scorer
from custview.sinks.tables import KeyedTable
from custview.sources.tables import stream_table
from custview.streaming.intake import (
    QUALITY_WINDOW_KEYS,
    deduplicate_purchase_stream,
    monitor_quality,
)
from custview.streaming.monitoring import (
    FAILURE_WINDOW_KEYS,
    RunStatusBoard,
    monitor_failures,
)
from custview.streaming.orphans import PendingPurchaseBuffer
from custview.streaming.profiles import maintain_profiles
from custview.streaming.running import UNBOUNDED_LATENESS, StreamSettings
from custview.streaming.sentiment import LiveSentiment

JOB_NAMES = (
    "quality",
    "purchases",
    "orphans",
    "profiles",
    "sentiment",
    "failures",
    "runs",
)


@dataclass(frozen=True)
class LiveJob:
    """Streaming job configuration, with one method to start each job in ``JOB_NAMES``.

    Attributes:
        spark: The Spark session.
        data_dir: Directory containing the input tables.
        out_dir: Dedicated directory for the job's output tables and checkpoint.
        interval: Trigger interval. If None, the job processes all available files and stops.
        lateness: Maximum time a row may lag behind the latest row. Bounds state size, but later rows may be
            ignored. If None, and always in ``profiles`` and ``runs``, rows are processed however late they are.
    """

    spark: SparkSession
    data_dir: str
    out_dir: str
    interval: timedelta | None = None
    lateness: timedelta | None = None

    def quality(self) -> StreamingQuery:
        """Upsert each feed's hourly data quality score into the ``hours`` table."""
        hourly_table = KeyedTable(
            self.spark, f"{self.out_dir}/hours", QUALITY_WINDOW_KEYS
        )
        return monitor_quality(
            self._feeds(*FEEDS), hourly_table, self._settings(), lateness=self.lateness
        )

    def purchases(self) -> StreamingQuery:
        """Append valid, deduplicated purchases to the ``purchases`` Parquet folder."""
        path = f"{self.out_dir}/purchases"
        watermark_delay = UNBOUNDED_LATENESS if self.lateness is None else self.lateness
        return deduplicate_purchase_stream(
            self._stream(PURCHASES.table),
            path,
            self._settings(),
            memory=watermark_delay,
        )

    def orphans(self) -> StreamingQuery:
        """Buffer purchases from unknown customers in a ``PendingPurchaseBuffer``."""
        buffer = PendingPurchaseBuffer(self.spark, self.out_dir, lateness=self.lateness)
        return buffer.start(self._feeds(CUSTOMERS, PURCHASES), self._settings())

    def profiles(self) -> StreamingQuery:
        """Incrementally update a ``ProfileStore``."""
        return maintain_profiles(
            self._feeds(*FEEDS),
            ProfileStore(self.spark, self.out_dir),
            self._settings(),
        )

    def sentiment(self) -> StreamingQuery:
        """Label feedback using the sentiment lexicon and write it to the ``LiveSentiment`` tables."""
        live_sentiment = LiveSentiment(self.spark, self.out_dir)
        scorer = default_scorer(self.spark, self.data_dir)
        return live_sentiment.start(
            self._stream(FEEDBACK.table),
            scorer,
            self._settings(),
            lateness=self.lateness,
        )

    def failures(self) -> StreamingQuery:
        """Upsert five-minute failure totals and alarm flags into the ``windows`` table."""
        windows_table = KeyedTable(
            self.spark, f"{self.out_dir}/windows", FAILURE_WINDOW_KEYS
        )
        return monitor_failures(
            self._stream("metric_points"),
            windows_table,
            self._settings(),
            lateness=self.lateness,
        )

    def runs(self) -> StreamingQuery:
        """Incrementally update a ``RunStatusBoard``."""
        return RunStatusBoard(self.spark, self.out_dir).start(
            self._stream("run_events"), self._settings()
        )

    def _settings(self) -> StreamSettings:
        return StreamSettings(f"{self.out_dir}/progress", self.interval)

    def _stream(self, table: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, table)

    def _feeds(self, *feeds: Feed) -> Feeds:
        return Feeds({feed: self._stream(feed.table) for feed in feeds})
