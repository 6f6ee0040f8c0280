"""Match object store notifications to uploaded files and report the outcome of each entry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.frames import with_columns_evaluated_once
from custview.functions.measures import zero_if_null
from custview.functions.payloads import (
    form_decoded,
    json_elements,
    json_member,
    json_string,
)
from custview.operators.alarms import ERROR_METRIC, metric_point, generate_metric_points
from custview.operators.bloom import bloom_filter_join
from custview.operators.ordered import partition_by_range, running_max
from custview.operators.skew import skew_aware_join
from custview.operators.uploads import is_corrupt, upload_sort_key
from custview.sources.cutting import UNPARSEABLE
from custview.workspace import stage

# Statuses that the validator returns for a notification.
NO_RECORDS = "No Records"
READ_FAILED = "Failed to read file"
COMPLETE = "Record-level processing complete"

# The payload field that lists the entries, and the JSON path to each entry's object key.
_RECORDS_FIELD = "Records"
_KEY_PATH = "$.s3.object.key"


def explode_notification_entries(events: DataFrame) -> DataFrame:
    """Deduplicate notifications and return one row per entry, with its decoded object key.

    A notification with no entries yields a single row with ``entry_no`` 0.
    """
    entries = json_elements(json_member(F.col("payload"), _RECORDS_FIELD))
    exploded = (
        events.dropDuplicates(["event_id"])
        .select(
            "event_id",
            "received_at",
            F.posexplode_outer(entries).alias("place", "entry"),
        )
        .withColumn("encoded_key", json_string(F.col("entry"), _KEY_PATH))
    )
    decoded = with_columns_evaluated_once(
        exploded, {"object_key": form_decoded(F.col("encoded_key"))}
    )
    return decoded.select(
        "event_id",
        zero_if_null(F.col("place") + 1).alias("entry_no"),
        "received_at",
        "object_key",
    )


def with_upload_id_as_of(entries: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add the latest ``upload_id`` for each entry's object key as of when the notification was received.

    This as-of join unions uploads and notifications into one timeline per key, which avoids a
    many-to-many join on hot keys.
    """
    arrivals = uploads.select(
        "object_key",
        F.col("arrived_at").alias("received_at"),
        upload_sort_key().alias("upload"),
    )
    combined = entries.unionByName(arrivals, allowMissingColumns=True)
    # Uploads have a null event id, so they sort before notifications with the same timestamp.
    timeline = (
        partition_by_range(
            combined,
            by=["object_key"],
            order=["received_at", "event_id", "entry_no", "upload"],
        )
        .looking_back(named=running_max(F.col("upload")))
        .rows()
    )
    return timeline.where(F.col("event_id").isNotNull()).select(
        *entries.columns, "named.upload_id"
    )


def process_notifications(
    events: DataFrame, uploads: DataFrame, validate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Validate each referenced file once and return a status for every notification entry.

    ``validate`` maps uploads to their ledger rows. The status it assigns is returned as ``upload_status``.
    """
    entries = stage(
        with_upload_id_as_of(stage(explode_notification_entries(events)), uploads)
    )
    referenced_uploads = bloom_filter_join(uploads, entries, ["upload_id"], "left_semi")
    validation_results = validate(referenced_uploads).select(
        "upload_id", "status", "valid_count", "invalid_count"
    )
    status = (
        F.when(F.col("entry_no") == 0, NO_RECORDS)
        .when(~is_corrupt(), COMPLETE)
        .otherwise(READ_FAILED)
    )
    return skew_aware_join(
        entries, validation_results, ["upload_id"], "left", sized_like=entries
    ).select(
        *entries.columns,
        status.alias("status"),
        zero_if_null("valid_count").alias("valid_count"),
        zero_if_null("invalid_count").alias("invalid_count"),
        F.col("status").alias("upload_status"),
    )


def failure_metrics(results: DataFrame) -> DataFrame:
    """Return one failure metric point per failed entry, regardless of how many of its records are invalid."""
    points = results.select(
        "event_id",
        "entry_no",
        _failure_cause().alias("cause"),
        *metric_point(F.col("received_at")),
    )
    return points.where(F.col("cause").isNotNull())


def notification_metrics(results: DataFrame) -> DataFrame:
    """Return the failure metric points, plus an error point per entry with a missing key or unparseable file."""
    received_at = F.col("received_at")
    is_error = (F.col("entry_no") > 0) & (
        F.isnull("object_key") | (F.col("upload_status") == UNPARSEABLE)
    )
    failure_point = metric_point(received_at)
    error_point = metric_point(received_at, ERROR_METRIC)
    points = generate_metric_points(
        (_failure_cause().isNotNull(), failure_point), (is_error, error_point)
    )
    return results.select(
        "event_id", "entry_no", _failure_cause().alias("cause"), points
    )


def _failure_cause() -> Column:
    return (
        F.when(F.col("status") == NO_RECORDS, "no_records")
        .when(F.col("status") == READ_FAILED, "unreadable_file")
        .when(F.col("invalid_count") > 0, "invalid_records")
    )


def reconcile_notifications(events: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the object keys whose notification count differs from their upload count."""
    notifications = explode_notification_entries(events).select(
        "object_key", "event_id"
    )
    upload_count = F.col("upload_count")
    notification_count = F.col("notice_count")
    finding = (
        F.when(upload_count == 0, "no_file")
        .when(notification_count == 0, "never_noticed")
        .when(notification_count < upload_count, "notices_missing")
        .otherwise("notices_surplus")
    )
    return (
        notifications.unionByName(
            uploads.select("object_key", "upload_id"), allowMissingColumns=True
        )
        .groupBy("object_key")
        .agg(
            F.count("upload_id").alias("upload_count"),
            F.count("event_id").alias("notice_count"),
        )
        .where(F.col("object_key").isNotNull() & (upload_count != notification_count))
        .withColumn("finding", finding)
    )
