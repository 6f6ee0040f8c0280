"""Validation of uploaded files, and reports derived from the upload ledger (one row per upload)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.feeds import ERROR, FEEDS, VALIDATED, ZONES
from custview.functions.object_keys import feed_name, is_misplaced, zone_key
from custview.operators.ordered import partition_by_range, running_min
from custview.operators.quality import validity_counts, with_dq_score
from custview.operators.skew import skew_aware_join
from custview.operators.validation import validate_mixed_records
from custview.sources.cutting import CORRUPT_STATUSES, PROCESSED
from custview.sources.uploads import CORRUPT_BYTES, FIELD_NAMES, parse_records
from custview.workspace import stage

LEDGER_SCHEMA = (
    "upload_id bigint, object_key string, arrived_at timestamp, size_bytes bigint, feed string, status string, "
    "valid_count bigint, invalid_count bigint, dq_score double"
)

_UPLOAD_COLUMNS = [
    "upload_id",
    "object_key",
    "arrived_at",
    "size_bytes",
    "feed",
    "status",
]


def upload_sort_key(*extra_columns: Column | str) -> Column:
    """Build a struct that sorts an object key's uploads in the order they apply, with ``extra_columns`` as payload."""
    return F.struct("arrived_at", "upload_id", *extra_columns)


def is_corrupt() -> Column:
    """True for an upload that couldn't be decoded or parsed."""
    return F.col("status").isin(*CORRUPT_STATUSES)


def validate_upload_records(uploads: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse uploads into records, validate them and assign a ``zone``, which is null for rows without a record."""
    validated = validate_mixed_records(parse_records(uploads, *extra_columns))
    is_valid = F.when(F.col("record_no") > 0, F.col("is_valid"))
    return validated.withColumns(
        {
            "is_valid": is_valid,
            "zone": F.when(is_valid, VALIDATED).when(~is_valid, ERROR),
        }
    )


def file_statuses(uploads: DataFrame) -> DataFrame:
    """Return one row per upload with its status, and its raw bytes if it is corrupt."""
    first_rows = parse_records(uploads, CORRUPT_BYTES).where(F.col("record_no") <= 1)
    return first_rows.select(*_UPLOAD_COLUMNS, "broken_bytes")


def corrupt_files(files: DataFrame) -> DataFrame:
    """Return the corrupt files in the quarantine table's schema."""
    corrupt = files.where(is_corrupt()).withColumnsRenamed(
        {"status": "reason", "broken_bytes": "file_bytes"}
    )
    return corrupt.select(
        "upload_id", "object_key", "arrived_at", "reason", "file_bytes"
    )


def build_ledger(validated: DataFrame) -> DataFrame:
    """Aggregate the status, record counts and data quality score per upload.

    An upload's records are co-located, so little data is shuffled.
    """
    return with_dq_score(validated.groupBy(_UPLOAD_COLUMNS).agg(*validity_counts()))


def build_key_inventory(uploads: DataFrame) -> DataFrame:
    """Return one row per object key with its feed, its destination key in each zone and its latest upload."""
    key = F.col("object_key")
    size = F.octet_length("file_bytes").cast("bigint").alias("size_bytes")
    per_key = (
        uploads.select(key, upload_sort_key(size).alias("upload"))
        .groupBy(key)
        .agg(F.count("*").alias("upload_count"), F.max("upload").alias("latest"))
        .withColumn("feed", feed_name(key))
    )
    return per_key.select(
        key,
        "feed",
        is_misplaced(key).alias("is_misplaced"),
        *[
            F.when(F.col("feed").isNotNull(), zone_key(key, zone)).alias(f"{zone}_key")
            for zone in ZONES
        ],
        "upload_count",
        F.col("latest.arrived_at").alias("last_arrived_at"),
        "latest.size_bytes",
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Find non-empty uploads that are byte-identical to an earlier one, and link each to the first occurrence.

    The files are read once, and only their digests are shuffled.
    """
    hashed = uploads.withColumns(
        {
            "size_bytes": F.octet_length("file_bytes").cast("bigint"),
            "digest": F.unhex(F.sha2("file_bytes", 256)),
        }
    )
    digests = stage(hashed.where(F.col("size_bytes") > 0).drop("file_bytes"))
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(upload_sort_key("object_key")).alias("first"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    duplicates = skew_aware_join(digests, originals, ["digest"]).where(
        F.col("upload_id") != F.col("first.upload_id")
    )
    return duplicates.select(
        "upload_id",
        "object_key",
        "arrived_at",
        "size_bytes",
        F.col("first.upload_id").alias("first_upload_id"),
        (F.col("first.object_key") == F.col("object_key")).alias("has_same_key"),
    )


def zone_contents(ledger: DataFrame) -> DataFrame:
    """Return the upload that supplies the current records for each object key and zone.

    An upload overwrites a zone's content only if it has records for that zone. Content is stale when
    a later upload of the key didn't overwrite it, e.g. when a corrected file leaves its old errors behind.
    """
    counts_by_zone = F.create_map(
        F.lit(VALIDATED), "valid_count", F.lit(ERROR), "invalid_count"
    )
    return (
        ledger.select("*", F.explode(counts_by_zone).alias("zone", "record_count"))
        .groupBy("object_key", "zone")
        .agg(
            F.max(
                F.when(F.col("record_count") > 0, upload_sort_key("record_count"))
            ).alias("current"),
            F.max(upload_sort_key()).alias("latest"),
        )
        .where(F.col("current").isNotNull())
        .select(
            "object_key",
            "zone",
            "current.upload_id",
            "current.record_count",
            (F.col("current.upload_id") != F.col("latest.upload_id")).alias("is_stale"),
        )
    )


def with_replacement_uploads(ledger: DataFrame) -> DataFrame:
    """Return each corrupt upload with the next successfully processed upload of the same object key, if any."""
    uploads = (
        partition_by_range(
            ledger.select(_UPLOAD_COLUMNS),
            by=["object_key"],
            order=["arrived_at", "upload_id"],
        )
        .looking_ahead(
            repair=running_min(F.when(F.col("status") == PROCESSED, upload_sort_key()))
        )
        .rows()
    )
    return uploads.where(is_corrupt()).select(
        "upload_id",
        "object_key",
        "arrived_at",
        F.col("status").alias("reason"),
        "size_bytes",
        F.col("repair.upload_id").alias("repaired_by"),
    )


def field_inventory(uploads: DataFrame) -> DataFrame:
    """List the fields observed in each feed, with record and upload counts and first and last seen times."""
    required_fields = [
        f"{feed.name}/{field}" for feed in FEEDS for field in feed.required
    ]
    return (
        parse_records(uploads, FIELD_NAMES)
        .withColumn("field_name", F.explode("field_names"))
        .groupBy("feed", "field_name")
        .agg(
            F.concat_ws("/", "feed", "field_name")
            .isin(required_fields)
            .alias("is_required"),
            F.count("*").alias("record_count"),
            F.count_distinct("upload_id").alias("upload_count"),
            F.min("arrived_at").alias("first_seen_at"),
            F.max("arrived_at").alias("last_seen_at"),
        )
    )
