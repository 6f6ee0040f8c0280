"""Ingest uploaded files into the data lake zones and process their arrival notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custview.feeds import CUSTOMERS, FEEDBACK, PURCHASES, Feed
from custview.frames import create_single_row_df
from custview.functions.object_keys import matches_feed_extension
from custview.functions.text import has_text
from custview.jobs.arrivals import handle_notices
from custview.jobs.backfill import MonthlyTables, ZoneExport
from custview.jobs.lake import HANDOVER_SCHEMA, Handover, Lake
from custview.jobs.metrics import emit_metrics
from custview.operators import notices, uploads
from custview.operators.curation import Feeds
from custview.sinks.tables import InsertOnlyTable, Table
from custview.sources.tables import read_table
from custview.workspace import new_folder, stage


def validate_landing_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and route uploaded records to the zones, returning each upload's status and quality score.

    An upload is 'unreadable' if it isn't UTF-8, 'ignored' if its extension matches no feed,
    'unparseable' if it is malformed, and otherwise 'processed'. Corrupt files are quarantined,
    and each upload that is corrupt or has invalid records emits a failure metric point.
    """
    return (
        _load_lake(_read_uploads(spark, data_dir), out_dir)
        .ledger.read()
        .drop("arrived_at", "size_bytes")
    )


def handle_arrival_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the file referenced by each arrival notification entry and return its status.

    An entry resolves to the latest upload of its object key as of the notification time. An empty
    notification yields a single row with entry number 0. Records are routed to the zones, corrupt
    files are quarantined, and failure metrics for the entries are written to the lake.
    """
    events = read_table(spark, data_dir, "arrival_events")
    lake = Lake(spark, out_dir or new_folder(spark, "lake"))
    return handle_notices(events, _read_uploads(spark, data_dir), lake).drop(
        "upload_status"
    )


def emit_failure_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one failure metric point per empty notification, unreadable file or file with invalid records."""
    metrics_table = InsertOnlyTable(
        spark, out_dir or new_folder(spark, "metrics"), ["event_id", "entry_no"]
    )
    points = stage(notices.failure_metrics(handle_arrival_events(spark, data_dir)))
    emit_metrics(points, metrics_table.insert_new)
    return points


def reconcile_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate or unmatched arrival notifications to identify files for replay."""
    return notices.reconcile_notifications(
        read_table(spark, data_dir, "arrival_events"), _read_uploads(spark, data_dir)
    )


def zone_quality_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the zones, score their data quality, and request a batch job run if any records are valid."""
    lake = _load_lake(_read_uploads(spark, data_dir), out_dir)

    def request_run(job_args: Handover) -> None:
        Table(spark, f"{lake.root}/job_requests").append(
            create_single_row_df(spark, HANDOVER_SCHEMA, **job_args._asdict())
        )

    return lake.pass_gate(request_run)


def upsert_zone_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert files into the zones and return the current upload for each key, flagging stale content.

    An upload overwrites its key's content only in the zones for which it has records. A corrected
    file therefore leaves its earlier invalid records in place, and ``is_stale`` flags those.
    """
    lake = _load_lake(_read_uploads(spark, data_dir), out_dir)
    lake.settle()
    return lake.contents()


def ingest_customer_xml(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest Customer elements from XML uploads into the zones; blank strings are returned as null."""
    cleaned_columns = {
        name: F.when(has_text(F.col(name)), F.col(name))
        for name in ("raw_id", "customer_name", "city")
    }
    records = _ingest(_read_uploads(spark, data_dir), CUSTOMERS, out_dir).withColumns(
        cleaned_columns
    )
    return records.select(
        "upload_id", "raw_id", "customer_id", "customer_name", "city", "zone", "reasons"
    )


def ingest_purchase_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest records from JSON uploads into the zones; a field of the wrong type is treated as missing."""
    records = _ingest(_read_uploads(spark, data_dir), PURCHASES, out_dir)
    value_columns = ["customer_id", "amount", "product", "raw_date", "purchase_date"]
    return records.select("upload_id", *value_columns, "zone", "reasons")


def ingest_feedback_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest rows from CSV uploads into the zones, parsing each file with its own header."""
    records = _ingest(_read_uploads(spark, data_dir), FEEDBACK, out_dir)
    return records.select(
        "upload_id",
        "raw_id",
        "customer_id",
        "raw_rating",
        "rating",
        "feedback",
        "zone",
        "reasons",
    )


def discover_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw zone object keys with their feed and zone paths, flagging unknown types and misplaced files."""
    return uploads.build_key_inventory(_read_uploads(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier uploads; those under a new key are double-counted in the zones."""
    return uploads.find_duplicate_uploads(_read_uploads(spark, data_dir))


def quarantine_broken_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine files that can't be decoded or parsed, and identify the later upload that corrected each."""
    quarantine = InsertOnlyTable(
        spark, out_dir or new_folder(spark, "quarantine"), ["upload_id"]
    )
    files = stage(uploads.file_statuses(_read_uploads(spark, data_dir)))
    quarantine.insert_new(uploads.corrupt_files(files))
    return uploads.with_replacement_uploads(files)


def feed_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields received in each feed, with their frequency and when they were first seen."""
    return uploads.field_inventory(_read_uploads(spark, data_dir))


def split_feeds_into_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the record tables as XML, JSON and CSV, split by validity, and return read-back counts."""
    export = ZoneExport(spark, out_dir or new_folder(spark, "zones"))
    export.write(Feeds.read(spark, data_dir))
    return export.counts()


def compact_validated_zone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid records to typed tables by arrival month, reload the latest month, and return a summary."""
    feeds = Feeds.read(spark, data_dir)
    tables = MonthlyTables(spark, out_dir or new_folder(spark, "monthly"))
    tables.load(feeds)
    tables.reload_latest_months(feeds)
    return tables.summary()


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def _load_lake(files: DataFrame, root: str | None) -> Lake:
    lake = Lake(files.sparkSession, root or new_folder(files.sparkSession, "lake"))
    lake.load(files)
    return lake


def _ingest(files: DataFrame, feed: Feed, root: str | None) -> DataFrame:
    """Load one feed's files into the lake and return all of its stored records with validation results."""
    lake = _load_lake(
        files.where(matches_feed_extension(F.col("object_key"), feed)), root
    )
    return lake.checked.read().where(
        (F.col("feed") == feed.name) & F.col("zone").isNotNull()
    )
