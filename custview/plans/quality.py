"""Validation and data quality checks for the record tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custview.feeds import CUSTOMERS, FEEDBACK, PURCHASES, Feed
from custview.operators import quality
from custview.operators.curation import Feeds
from custview.sinks.tables import KeyedTable, Table
from custview.workspace import new_folder

DELIVERY_GAP_THRESHOLD = timedelta(hours=2)


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each customer record has a numeric id, a name and a city, and report failure reasons."""
    return _validate_feed(spark, data_dir, CUSTOMERS, "customer_name", "city")


def validate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and cast each purchase record: numeric id, positive amount, product and valid date."""
    return _validate_feed(
        spark,
        data_dir,
        PURCHASES,
        "raw_amount",
        "amount",
        "product",
        "raw_date",
        "purchase_date",
    )


def validate_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and cast each feedback record: numeric id, integer rating from 1 to 5, and feedback text."""
    return _validate_feed(spark, data_dir, FEEDBACK, "raw_rating", "rating", "feedback")


def quarantine_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records and records of unknown customers, with rejection reasons and source.

    ``raw_record`` holds the original fields as JSON, from which the record can be restored
    exactly.
    """
    quarantine = Table(spark, out_dir or new_folder(spark, "quarantine"))
    return quarantine.replace(quality.rejected_records(Feeds.read(spark, data_dir)))


def dq_score_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of valid records per feed and overall, and whether the batch job may start."""
    return quality.score_by_feed(Feeds.read(spark, data_dir))


def dq_score_by_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each source file's quality score, error count, status and validated path into the audit table."""
    audit = KeyedTable(
        spark, out_dir or new_folder(spark, "file-audit"), ["feed", "source_file"]
    )
    audit.upsert(
        quality.score_by_file(Feeds.read(spark, data_dir)).withColumn(
            "processed_at", F.current_timestamp()
        )
    )
    return audit.read().drop("processed_at")


def dq_failures_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures and affected files by day, feed and rule.

    A record that fails several rules is counted under each. ``sole_fault_rows`` is the number of
    records that would become valid if only that failure were fixed.
    """
    return quality.failures_by_reason(Feeds.read(spark, data_dir))


def dq_running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative quality score and quality gate decision after each delivery."""
    return quality.running_score(Feeds.read(spark, data_dir))


def record_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input records by outcome: rejected, dropped as a duplicate or an orphan, or retained."""
    return quality.build_record_funnel(Feeds.read(spark, data_dir))


def purchase_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure purchase arrival lag, for tuning streaming watermarks and report lookback windows."""
    return quality.arrival_lag(Feeds.read(spark, data_dir, PURCHASES).valid(PURCHASES))


def feed_delivery_gaps(
    spark: SparkSession, data_dir: str, longer_than: timedelta = DELIVERY_GAP_THRESHOLD
) -> DataFrame:
    """Find periods in which a feed delivered no data, which quality scores and failure alarms cannot detect."""
    return quality.delivery_gaps(Feeds.read(spark, data_dir), longer_than)


def unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer ids with purchases or feedback but no valid profile, and the spend excluded from reports.

    The ``cause`` is 'profile_rejected' if a customer record with that id was received but invalid,
    and otherwise 'profile_missing'.
    """
    return quality.unknown_customers(Feeds.read(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys with conflicting duplicates, where deduplication silently discards information."""
    return quality.duplicate_conflicts(Feeds.read(spark, data_dir))


def _validate_feed(
    spark: SparkSession, data_dir: str, feed: Feed, *columns: str
) -> DataFrame:
    validation_results = Feeds.read(spark, data_dir, feed).checked(feed)
    return validation_results.select(
        "source_file", "raw_id", "customer_id", *columns, "is_valid", "reasons"
    )
