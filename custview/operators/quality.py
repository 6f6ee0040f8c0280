"""Data quality reports for the record tables: scores, validation failures and an audit of dropped records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custview.feeds import CUSTOMERS, FEEDBACK, FEEDS, PURCHASES, VALIDATED, Feed
from custview.frames import create_grid_df
from custview.functions.measures import money_sum, zero_if_null, percent, quality_score
from custview.functions.object_keys import zone_key
from custview.functions.times import (
    floor_div,
    to_micros,
    micros_between,
    utc_date,
    utc_month,
)
from custview.operators.curation import BUSINESS_KEYS, Feeds
from custview.operators.ordered import partition_by_range, running_sum
from custview.operators.validation import RAW_COLUMNS

ALL_FEEDS = "all"
UNKNOWN_CUSTOMER = "unknown_customer"

# Columns compared to detect conflicts between duplicates of a business key.
_VERSION_COLUMNS = {
    CUSTOMERS: ("customer_name", "city"),
    PURCHASES: ("amount",),
    FEEDBACK: ("rating",),
}
_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class QualityTotals:
    """Record counts that the quality gate uses to decide whether the batch job runs."""

    valid_count: int
    error_count: int

    @property
    def dq_score(self) -> float:
        """The percentage of valid records, or 0 if there are no records."""
        return 100 * self.valid_count / max(self.valid_count + self.error_count, 1)

    @property
    def should_run(self) -> bool:
        """Whether the batch job should run: True if any record is valid, regardless of the score."""
        return self.valid_count > 0


def union_validation_results(feeds: Feeds) -> DataFrame:
    """Return the source metadata and validation result of every record across all feeds."""
    return feeds.stacked(
        lambda feed: feeds.checked(feed).select(
            "source_file", "arrived_at", "is_valid", "reasons"
        )
    )


def validity_counts() -> list[Column]:
    """Return the ``valid_count`` and ``invalid_count`` aggregate expressions for validated records."""
    return [
        F.count_if("is_valid").alias("valid_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"),
    ]


def with_dq_score(counts: DataFrame) -> DataFrame:
    """Add ``dq_score`` to rows that have ``valid_count`` and ``invalid_count``."""
    return counts.withColumn(
        "dq_score", quality_score(F.col("valid_count"), F.col("invalid_count"))
    )


def quality_totals(feeds: Feeds) -> QualityTotals:
    """Count valid and invalid records across all feeds."""
    return QualityTotals(
        *union_validation_results(feeds).agg(*validity_counts()).first()
    )


def score_by_feed(feeds: Feeds) -> DataFrame:
    """Return record counts, score and quality gate decision per feed and overall."""
    counts = _with_empty_feeds_and_total(
        union_validation_results(feeds).groupBy("feed").agg(*validity_counts())
    )
    return with_dq_score(counts).withColumn("has_valid", F.col("valid_count") > 0)


def score_by_file(feeds: Feeds) -> DataFrame:
    """Return counts and score per source file. A file succeeds and gets a validated path if any record is valid."""
    last_arrival = F.max("arrived_at").alias("arrived_at")
    file_counts = (
        union_validation_results(feeds)
        .groupBy("feed", "source_file")
        .agg(last_arrival, *validity_counts())
    )
    has_valid = F.col("valid_count") > 0
    return (
        with_dq_score(file_counts)
        .withColumnRenamed("invalid_count", "error_count")
        .withColumn("status", F.when(has_valid, "SUCCESS").otherwise("FAILED"))
        .withColumn(
            "validated_path",
            F.when(has_valid, zone_key(F.col("source_file"), VALIDATED)),
        )
    )


def failures_by_reason(feeds: Feeds) -> DataFrame:
    """Count failed rows, rows with no other failure, and affected files per feed, day and failure reason."""
    arrival_day = utc_date(F.col("arrived_at")).alias("arrival_day")
    affected_file = F.when(~F.col("is_valid"), F.col("source_file")).alias(
        "source_file"
    )
    per_file = (
        union_validation_results(feeds)
        .groupBy("feed", arrival_day, affected_file, "reasons")
        .count()
    )
    # Also count every row under an empty reason to get the daily total in the same pass.
    reasons = F.array_union(F.split("reasons", ","), F.array(F.lit("")))
    daily_total = F.max("failed_rows").over(Window.partitionBy("feed", "arrival_day"))
    return (
        per_file.withColumn("reason", F.explode(reasons))
        .groupBy("feed", "arrival_day", "reason")
        .agg(
            F.sum("count").alias("failed_rows"),
            zero_if_null(
                F.sum(F.when(F.col("reasons") == F.col("reason"), F.col("count")))
            ).alias("sole_fault_rows"),
            F.count_distinct("source_file").alias("files"),
        )
        .withColumn("failure_pct", percent(F.col("failed_rows"), daily_total))
        .where(F.col("reason") != "")
    )


def running_score(feeds: Feeds) -> DataFrame:
    """Return the cumulative score and quality gate decision at each arrival timestamp."""
    arrival_counts = (
        union_validation_results(feeds).groupBy("arrived_at").agg(*validity_counts())
    )
    totals = (
        partition_by_range(arrival_counts, by=[], order=["arrived_at"])
        .looking_back(
            total_valid=running_sum(F.col("valid_count")),
            total_invalid=running_sum(F.col("invalid_count")),
        )
        .rows()
    )
    return totals.select(
        "arrived_at",
        (F.col("valid_count") + F.col("invalid_count")).alias("new_rows"),
        "total_valid",
        "total_invalid",
        quality_score(F.col("total_valid"), F.col("total_invalid")).alias("dq_score"),
        (F.col("total_valid") > 0).alias("should_run"),
    )


def build_record_funnel(feeds: Feeds) -> DataFrame:
    """Count each feed's records by outcome: invalid, duplicate, orphaned (unknown customer) or kept."""

    def count_by_customer(feed: Feed) -> DataFrame:
        # Group invalid records under a null key so they are counted in the same pass.
        keys = [
            F.when(F.col("is_valid"), F.col(name)).alias(name)
            for name in BUSINESS_KEYS[feed]
        ]
        per_key = feeds.checked(feed).groupBy(keys).count()
        return per_key.groupBy("customer_id").agg(
            F.sum("count").alias("rows"), F.count("*").alias("keys")
        )

    is_valid = F.col("customer_id").isNotNull()
    is_known = F.col("is_known")
    row_count = F.col("rows")
    key_count = F.col("keys")
    counts = (
        feeds.stacked(count_by_customer)
        .withColumn(
            "is_known",
            F.bool_or(F.col("feed") == CUSTOMERS.name).over(
                Window.partitionBy("customer_id")
            ),
        )
        .groupBy("feed")
        .agg(
            F.sum(row_count).alias("raw_count"),
            F.sum(F.when(~is_valid, row_count)).alias("invalid_count"),
            F.sum(F.when(is_valid, row_count - key_count)).alias("duplicate_count"),
            F.sum(F.when(is_valid & ~is_known, key_count)).alias("orphan_count"),
            F.sum(F.when(is_valid & is_known, key_count)).alias("kept_count"),
        )
    )
    return _with_empty_feeds_and_total(counts)


def _with_empty_feeds_and_total(counts: DataFrame) -> DataFrame:
    """Add zero-filled rows for empty feeds and a grand total row."""
    feed_names = create_grid_df(counts.sparkSession, feed=[feed.name for feed in FEEDS])
    return (
        counts.unionByName(feed_names, allowMissingColumns=True)
        .withColumn("feed", F.explode(F.array("feed", F.lit(ALL_FEEDS))))
        .groupBy("feed")
        .agg(
            *[
                zero_if_null(F.sum(name)).alias(name)
                for name in counts.columns
                if name != "feed"
            ]
        )
    )


def rejected_records(feeds: Feeds) -> DataFrame:
    """Return invalid and orphaned (unknown customer) records, with their raw fields serialized as JSON."""

    def select_rejected(feed: Feed) -> DataFrame:
        records = feeds.checked(feed)
        if feed is not CUSTOMERS:
            known_ids = feeds.known_ids().withColumn("is_known", F.lit(True))
            is_orphan = F.col("is_valid") & F.col("is_known").isNull()
            records = feeds.join_customers(
                records, feed, known_ids, "left", has_copies=True
            )
            records = records.withColumn(
                "reasons",
                F.when(is_orphan, UNKNOWN_CUSTOMER).otherwise(F.col("reasons")),
            )
        raw_record = F.struct(
            *[
                F.col(RAW_COLUMNS.get(name, name)).alias(name)
                for name in feeds.records[feed].columns
            ]
        )
        return records.where(F.col("reasons") != "").select(
            "source_file",
            "arrived_at",
            "raw_id",
            "reasons",
            F.to_json(raw_record, _LOSSLESS_JSON).alias("raw_record"),
        )

    return feeds.stacked(select_rejected)


def unknown_customers(feeds: Feeds) -> DataFrame:
    """Return customer ids with valid purchases or feedback but no valid profile, along with their unreported spend."""

    def get_customer_activity(feed: Feed) -> DataFrame:
        if feed is CUSTOMERS:
            return feeds.checked(feed).select(
                "customer_id", F.col("is_valid").alias("has_profile")
            )
        amount = [F.min("amount").alias("amount")] if feed is PURCHASES else []
        per_key = (
            feeds.valid(feed)
            .groupBy(*BUSINESS_KEYS[feed])
            .agg(F.min("arrived_at").alias("arrived_at"), *amount)
        )
        return per_key.drop(*BUSINESS_KEYS[feed][1:])

    per_customer = (
        feeds.stacked(get_customer_activity)
        .groupBy("customer_id")
        .agg(
            F.bool_or("has_profile").alias("has_profile"),
            F.count_if(F.col("feed") == PURCHASES.name).alias("purchase_count"),
            money_sum("amount").alias("lost_spend"),
            F.count_if(F.col("feed") == FEEDBACK.name).alias("feedback_count"),
            F.min("arrived_at").alias("first_seen_at"),
        )
    )
    cause = F.when(F.col("has_profile").isNull(), "profile_missing").when(
        ~F.col("has_profile"), "profile_rejected"
    )
    return per_customer.select(
        "customer_id",
        cause.alias("cause"),
        "purchase_count",
        "lost_spend",
        "feedback_count",
        "first_seen_at",
    ).dropna(subset=["cause", "first_seen_at"])


def duplicate_conflicts(feeds: Feeds) -> DataFrame:
    """Return business keys whose valid duplicates conflict, forcing deduplication to discard a value."""

    def find_conflicts(feed: Feed) -> DataFrame:
        keys = BUSINESS_KEYS[feed]
        key_text, raw_date, *_ = [*map(F.col, keys[1:]), F.lit(""), F.lit("")]
        return (
            feeds.valid(feed)
            .groupBy(*keys, *_VERSION_COLUMNS[feed])
            .count()
            .groupBy(*keys)
            .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
            .where(F.col("versions") > 1)
            .select(
                "customer_id",
                key_text.alias("key_text"),
                raw_date.alias("raw_date"),
                "copies",
                "versions",
            )
        )

    return feeds.stacked(find_conflicts)


def arrival_lag(valid_purchases: DataFrame) -> DataFrame:
    """Summarise the lag in days between purchase date and first arrival, per arrival month.

    The percentiles are exact. They are computed from a histogram of whole days instead of sorting the rows.
    """
    first_arrivals = valid_purchases.groupBy(
        *BUSINESS_KEYS[PURCHASES], "purchase_date"
    ).agg(F.min("arrived_at").alias("arrived_at"))
    histogram = first_arrivals.groupBy(
        utc_month(F.col("arrived_at")).alias("month_start"),
        F.datediff(utc_date(F.col("arrived_at")), "purchase_date").alias("lag"),
    ).count()
    month_window = Window.partitionBy("month_start")
    lag, count = F.col("lag"), F.col("count")

    def percentile(rank: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("in_month") * rank, lag))

    return (
        histogram.withColumns(
            {
                "so_far": F.sum(count).over(month_window.orderBy(lag)),
                "in_month": F.sum(count).over(month_window),
            }
        )
        .groupBy("month_start")
        .agg(
            F.sum(count).alias("purchases"),
            zero_if_null(F.sum(F.when(lag < 0, count))).alias("future_dated"),
            zero_if_null(F.sum(F.when(lag > 7, count))).alias("over_week_late"),
            percentile(50).alias("median_lag"),
            percentile(99).alias("p99_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def delivery_gaps(feeds: Feeds, gap_threshold: timedelta) -> DataFrame:
    """Return the periods longer than ``gap_threshold`` in which a feed delivered no records.

    A gap that is still open at the latest arrival across all feeds has a null ``resumed_at``.

    A qualifying gap cannot fit inside a time bucket of length ``gap_threshold``, so only each bucket's
    first and last arrival are needed. The window size therefore depends on the time span, not the row count.
    """
    arrivals = feeds.stacked(lambda feed: feeds.records[feed].select("arrived_at"))
    time_bucket = floor_div(F.unix_micros("arrived_at"), to_micros(gap_threshold))
    latest_arrival = arrivals.agg(F.max("arrived_at")).scalar()
    gap_micros = micros_between(
        F.col("silent_since"), F.coalesce("resumed_at", latest_arrival)
    )
    return (
        arrivals.groupBy("feed", time_bucket.alias("slot"))
        .agg(
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("silent_since"),
        )
        .withColumn(
            "resumed_at",
            F.lead("first_at").over(Window.partitionBy("feed").orderBy("slot")),
        )
        .withColumn(
            "silent_minutes", floor_div(gap_micros, to_micros(timedelta(minutes=1)))
        )
        .where(gap_micros > to_micros(gap_threshold))
        .select("feed", "silent_since", "resumed_at", "silent_minutes")
    )
