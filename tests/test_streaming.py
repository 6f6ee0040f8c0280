"""Streaming tests for out-of-order data, micro-batch retries and state eviction."""

from __future__ import annotations

import os
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from custview.feeds import CUSTOMERS, FEEDS, PURCHASES
from custview.operators.curation import Feeds
from custview.plans import streams
from custview.sinks.tables import KeyedTable, Table
from custview.sources.tables import SCHEMAS, read_table, table_path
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
from custview.streaming.running import StreamSettings
from custview.workspace import run_concurrently
from tests import odd_tables
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    run_reference_sql,
    collect_tuples,
)


class StreamHarness:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.settings = StreamSettings(f"{folder}/progress", state_partitions=2)

    def deliver(self, table, df):
        df.write.parquet(f"{self.folder}/{table}", mode="append")

    def stream(self, table):
        return self.spark.readStream.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}"
        )

    def feeds(self, *feeds):
        return Feeds({feed: self.stream(feed.table) for feed in feeds})

    def run_shuffled(self, data_dir, tables, start_query):
        """Stream the tables out of order in two hash buckets. The second batch is processed, fails before commit and is retried."""
        for bucket in (0, 1):
            for table in tables:
                self.deliver(
                    table,
                    read_table(self.spark, data_dir, table).where(
                        F.pmod(F.hash("*"), F.lit(2)) == bucket
                    ),
                )
            if bucket:
                with pytest.raises(
                    StreamingQueryException, match="died before its commit"
                ):
                    start_query(
                        _FailBeforeCommit(self.settings.checkpoint)
                    ).awaitTermination()
            start_query(self.settings).awaitTermination()


class _FailBeforeCommit(StreamSettings):
    def for_each_batch(self, df, process_batch, output_mode="append"):
        def process_and_fail(batch_df, load_id):
            process_batch(batch_df, load_id)
            raise OSError("died before its commit")

        return super().for_each_batch(df, process_and_fail, output_mode)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_quality_windows(spark, odd_dir, inbox):
    sink = KeyedTable(spark, f"{inbox.folder}/out", QUALITY_WINDOW_KEYS)
    inbox.run_shuffled(
        odd_dir,
        [feed.table for feed in FEEDS],
        lambda settings: monitor_quality(inbox.feeds(*FEEDS), sink, settings),
    )
    assert_rows_equal(sink.read(), run_reference_sql(odd_dir, "hourly_quality"))


def test_failure_windows(spark, odd_dir, inbox):
    sink = KeyedTable(spark, f"{inbox.folder}/out", FAILURE_WINDOW_KEYS)

    def start_query(settings):
        return monitor_failures(
            inbox.stream("metric_points"), sink, settings, lateness=timedelta(days=400)
        )

    inbox.run_shuffled(odd_dir, ["metric_points"], start_query)
    assert_rows_equal(sink.read(), run_reference_sql(odd_dir, "failure_windows"))


def test_run_status(spark, odd_dir, inbox):
    def create_status_board():
        return RunStatusBoard(spark, f"{inbox.folder}/out")

    inbox.run_shuffled(
        odd_dir,
        ["run_events"],
        lambda settings: create_status_board().start(
            inbox.stream("run_events"), settings
        ),
    )
    assert_rows_equal(
        create_status_board().read(), run_reference_sql(odd_dir, "run_statuses")
    )


def test_pending_purchase_buffer(spark, odd_dir, inbox):
    def create_buffer():
        return PendingPurchaseBuffer(spark, f"{inbox.folder}/out")

    inbox.run_shuffled(
        odd_dir,
        [CUSTOMERS.table, PURCHASES.table],
        lambda settings: create_buffer().start(
            inbox.feeds(CUSTOMERS, PURCHASES), settings
        ),
    )
    assert_rows_equal(
        create_buffer().outcomes(), run_reference_sql(odd_dir, "purchase_outcomes")
    )
    create_buffer().close()
    create_buffer().close()
    assert_rows_equal(
        create_buffer().outcomes(), run_reference_sql(odd_dir, "purchase_outcomes")
    )


def test_streams_multi_file_tables_in_place_with_latest_rows_first(
    spark, odd_dir, tmp_path
):
    for name in [
        *(feed.table for feed in FEEDS),
        "metric_points",
        "run_events",
        "sentiment_lexicon",
    ]:
        table = pq.read_table(table_path(odd_dir, name))
        table = table.sort_by([(table.column_names[-1], "descending")])
        (folder := Path(table_path(f"{tmp_path}/tables", name))).mkdir(parents=True)
        pq.write_table(table[: len(table) // 2], folder / "a [new].parquet")
        pq.write_table(table[len(table) // 2 :], folder / "b.parquet")
        os.utime(folder / "b.parquet", (0, 0))
    reference_by_query = {
        streams.stream_release_orphans: "purchase_outcomes",
        streams.stream_quality_windows: "hourly_quality",
        streams.stream_customer_profiles: "profiles",
        streams.stream_feedback_sentiment: "daily_sentiment",
        streams.stream_failure_windows: "failure_windows",
        streams.stream_run_status: "run_statuses",
    }

    def assert_matches_reference(query):
        session = spark.newSession()
        assert_rows_equal(
            query(session, f"{tmp_path}/tables"),
            run_reference_sql(odd_dir, reference_by_query[query]),
        )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_replay_dirs = set(checkpoint_dir.glob("replay-*"))
    run_concurrently(
        spark,
        *[partial(assert_matches_reference, query) for query in reference_by_query],
    )
    new_replay_dirs = set(checkpoint_dir.glob("replay-*")) - existing_replay_dirs
    assert [
        [entry.name for entry in folder.iterdir()] for folder in new_replay_dirs
    ] == [["progress"]] * len(reference_by_query)
    assert all(
        (folder / "progress" / "commits" / "1").exists() for folder in new_replay_dirs
    )


def test_pending_purchases_survive_restarts_and_resolve_as_event_time_advances(
    spark, inbox
):
    def ingest_customers(*arrivals):
        rows = [
            (str(customer_id), "N", "C", None, None, None, "f", timestamp_at(hours))
            for customer_id, hours in arrivals
        ]
        inbox.deliver(CUSTOMERS.table, create_df(spark, CUSTOMERS.table, rows))
        buffer = PendingPurchaseBuffer(
            spark, f"{inbox.folder}/out", lateness=timedelta(hours=1)
        )
        buffer.start(
            inbox.feeds(CUSTOMERS, PURCHASES), inbox.settings
        ).awaitTermination()
        return buffer

    purchases = [
        (str(customer_id), "5", "mug", "2024-3-1", None, "f", timestamp_at(0))
        for customer_id in (1, 2, 3)
    ]
    inbox.deliver(PURCHASES.table, create_df(spark, PURCHASES.table, purchases))

    buffer = ingest_customers((1, 0))
    assert_rows_equal(buffer.waiting.read().select("customer_id"), [(2,), (3,)])

    buffer = ingest_customers((2, 168), (3, 170))
    assert_rows_equal(
        buffer.available.read().select("customer_id", "outcome", "available_at"),
        [(1, "matched", timestamp_at(0)), (2, "released", timestamp_at(168))],
    )
    assert_rows_equal(
        buffer.quarantine.read().select("customer_id", "reasons"),
        [(3, "unknown_customer")],
    )
    assert buffer.waiting.read().count() == 0


def test_stream_with_new_checkpoint_preserves_existing_output(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/out")
    for name in ("backfill", "live"):
        harness = StreamHarness(spark, tmp_path / name)
        harness.deliver(
            "sentiment_lexicon", create_df(spark, "sentiment_lexicon", [(name, 1)])
        )
        harness.settings.for_each_batch(
            harness.stream("sentiment_lexicon"), table.append
        ).awaitTermination()

    assert_rows_equal(table.read(), [("backfill", 1), ("live", 1)])


def test_stream_deduplicates_purchases(spark, data_dir):
    result_df = streams.stream_dedup_purchases(spark, data_dir)
    checked_purchases = run_reference_sql(data_dir, "checked_purchases")
    valid_rows = set(
        collect_tuples(
            checked_purchases.filter(checked_purchases["is_valid"]).select(
                result_df.columns
            )
        )
    )
    actual_rows = collect_tuples(result_df)

    assert_rows_equal([row[:3] for row in actual_rows], {row[:3] for row in valid_rows})
    assert set(actual_rows) <= valid_rows


def test_rows_at_or_before_epoch_are_not_dropped_as_late(spark, tmp_path):
    timestamps = [datetime(year, 1, 1, tzinfo=UTC) for year in (2, 1970, 9999)]
    tables = {
        "purchase_records": [
            ("1", "5", f"mug {timestamp.year}", "2024-3-1", None, "f", timestamp)
            for timestamp in timestamps
        ],
        "feedback_records": [
            ("1", "5", "good", None, "f", timestamp) for timestamp in timestamps
        ],
    }
    data_dir = odd_tables.write(tmp_path, tables)

    assert_rows_equal(
        streams.stream_dedup_purchases(spark, data_dir).select("arrived_at"),
        zip(timestamps),
    )
    assert_rows_equal(
        streams.stream_feedback_sentiment(spark, data_dir),
        run_reference_sql(data_dir, "daily_sentiment"),
    )


def test_deduplication_state_expires_after_watermark_delay(spark, inbox):
    output_path = f"{inbox.folder}/out"
    for product, hours in [
        ("mug", 0),
        ("mug", 1),
        ("pen", 100),
        ("cup", 101),
        ("mug", 102),
    ]:
        inbox.deliver(
            PURCHASES.table,
            create_df(
                spark,
                PURCHASES.table,
                [("1", "5", product, "2024-3-1", None, "f", timestamp_at(hours))],
            ),
        )
        deduplicate_purchase_stream(
            inbox.stream(PURCHASES.table),
            output_path,
            inbox.settings,
            memory=timedelta(hours=5),
        ).awaitTermination()

    assert_rows_equal(
        spark.read.parquet(output_path).where("product = 'mug'").select("arrived_at"),
        [(timestamp_at(0),), (timestamp_at(102),)],
    )
