"""Validate files and records as they arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custview.feeds import PURCHASES
from custview.jobs.arrivals import handle_notices
from custview.jobs.golden import LakeJob
from custview.jobs.lake import Lake
from custview.operators.curation import BUSINESS_KEYS, Feeds
from custview.operators.quality import (
    validity_counts,
    union_validation_results,
    with_dq_score,
)
from custview.operators.runs import MAX_FAILURE_PCT
from custview.operators.skew import deduplicate_within_batches
from custview.operators.validation import filter_valid_records
from custview.sinks.tables import KeyedTable
from custview.streaming.running import (
    EVENT_TIME,
    UNBOUNDED_LATENESS,
    StreamSettings,
    window_start,
    with_event_time,
)

QUALITY_WINDOW_KEYS = ["feed", "hour_start"]


def validate_uploads(
    uploads: DataFrame, lake: Lake, settings: StreamSettings
) -> StreamingQuery:
    """Load each micro-batch of files into the lake. The lake's ledger makes retries idempotent."""
    return settings.for_each_batch(
        uploads, lambda batch_df, _load_id: lake.load(batch_df)
    )


def publish_on_notifications(
    events: DataFrame, uploads: DataFrame, job: LakeJob, settings: StreamSettings
) -> StreamingQuery:
    """Load the files in arrival notifications into the lake zones, then run the quality gate and publish.

    With a trigger interval, the gate runs after every micro-batch. Without one, this blocks until
    all available input is processed and the query stops, then runs the gate once.
    """

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        handle_notices(batch_df, uploads, job.lake)
        if settings.interval:
            job.run()

    query = settings.for_each_batch(events, process_batch)
    if not settings.interval:
        query.awaitTermination()
        job.run()
    return query


def monitor_quality(
    feeds: Feeds,
    hourly_table: KeyedTable,
    settings: StreamSettings,
    *,
    lateness: timedelta | None = None,
    max_failure_pct: float = MAX_FAILURE_PCT,
) -> StreamingQuery:
    """Upsert each feed's hourly data quality score. The state holds one row per feed and hour."""
    counts = (
        with_event_time(union_validation_results(feeds), "arrived_at", lateness)
        .groupBy("feed", F.window(EVENT_TIME, "1 hour"))
        .agg(*validity_counts())
        .select(
            "feed", window_start().alias("hour_start"), "valid_count", "invalid_count"
        )
    )
    invalid_count = F.col("invalid_count")
    in_alarm = (
        invalid_count * 100 > (F.col("valid_count") + invalid_count) * max_failure_pct
    )
    scored_df = with_dq_score(counts).withColumn("in_alarm", in_alarm)
    return settings.for_each_batch(
        scored_df, lambda batch_df, _load_id: hourly_table.upsert(batch_df), "update"
    )


def deduplicate_purchase_stream(
    purchases: DataFrame,
    path: str,
    settings: StreamSettings,
    *,
    memory: timedelta = UNBOUNDED_LATENESS,
) -> StreamingQuery:
    """Deduplicate valid purchases and append each to a Parquet folder in the micro-batch where it first appears.

    ``memory`` is the watermark delay on arrival time: how long keys stay in state and late rows are accepted.
    """
    keys = list(BUSINESS_KEYS[PURCHASES])
    valid_df = filter_valid_records(purchases, PURCHASES).select(
        *keys, "purchase_date", "amount", "arrived_at"
    )
    batch_deduped_df = deduplicate_within_batches(valid_df, keys, "arrived_at")
    deduped_df = with_event_time(
        batch_deduped_df, "arrived_at", memory
    ).dropDuplicatesWithinWatermark(keys)
    return settings.start(
        deduped_df.drop(EVENT_TIME),
        lambda writer: writer.format("parquet").option("path", path),
    )
