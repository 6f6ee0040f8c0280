"""Parse uploads, given as one row per file: ``upload_id``, ``object_key``, ``arrived_at`` and ``file_bytes``.

Rows from ``list_uploads`` hold the file's location instead of its bytes, which are read during parsing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from custview.feeds import FEEDS, Feed
from custview.functions.object_keys import matches_feed_extension, feed_name
from custview.session import register_pickle_by_value
from custview.sizing import KIB, MIB, repartition_small_input, task_count
from custview.sources.cutting import (
    CORRUPT_STATUSES,
    UNREADABLE,
    Origin,
    Record,
    parse_file,
)
from custview.sources.raw_folder import RawFileReader, list_uploads

# Extra columns that ``parse_records`` can return, in addition to the feeds' optional columns.
ZONE_TEXTS = "zone_text string, zone_header string"
CORRUPT_BYTES = "broken_bytes binary"
FIELD_NAMES = "field_names array<string>"

_REQUIRED_COLUMNS = dict.fromkeys(
    f"{column} string" for feed in FEEDS for column in feed.required.values()
)
_FIELD_OF_COLUMN = {
    column: field for feed in FEEDS for field, column in feed.fields.items()
}
_BYTES_PER_PARSE_TASK = 384 * KIB
_MAX_BYTES_PER_PARSE_TASK = 128 * MIB
_ROWS_PER_BATCH = 2_000

register_pickle_by_value(__name__)


def read_delivered_records(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Read a feed's records directly from a folder of raw files.

    Files of other types are skipped. A corrupt file fails the read because this reader has no
    quarantine; use the validator for folders that may contain corrupt files.
    """
    uploads = list_uploads(spark, folder).where(
        matches_feed_extension(F.col("object_key"), feed)
    )
    if uploads.isEmpty():
        raise FileNotFoundError(f"there are no .{feed.file_format} files in {folder}")
    records = parse_records(
        uploads, *(f"{column} string" for column in feed.optional.values())
    )
    corrupt_file_error = F.raise_error(F.concat_ws(" is ", "object_key", "status"))
    is_record = F.when(
        F.col("status").isin(*CORRUPT_STATUSES), corrupt_file_error
    ).otherwise(F.col("record_no") > 0)
    return records.where(is_record).select(
        *feed.columns, F.col("object_key").alias("source_file"), "arrived_at"
    )


def parse_records(uploads: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse uploads into one row per record, with upload metadata, ``status`` and required fields as strings.

    ``record_no`` starts at 1. An upload with no records produces one placeholder row with ``record_no`` 0.
    """
    if "file_bytes" in uploads.columns:
        content = F.col("file_bytes")
        size = F.octet_length("file_bytes").cast("bigint")
        uploads = repartition_small_input(uploads, "upload_id", _BYTES_PER_PARSE_TASK)
    else:
        content = F.col("raw_folder")
        size = F.col("size_bytes")
        limits = {
            "least_per_task": _BYTES_PER_PARSE_TASK,
            "most_per_task": _MAX_BYTES_PER_PARSE_TASK,
        }
        num_tasks = task_count(
            uploads.sparkSession, uploads.agg(F.sum(size)).first()[0] or 0, **limits
        )
        uploads = uploads.repartition(num_tasks, "upload_id")
    feed = feed_name(F.col("object_key"))
    files_df = uploads.select(
        "upload_id",
        "object_key",
        "arrived_at",
        feed.alias("feed"),
        size.alias("size_bytes"),
        content.alias("content"),
    )
    record_schema = StructType.fromDDL(
        ", ".join(
            ["status string", "record_no int", *_REQUIRED_COLUMNS, *extra_columns]
        )
    )
    schema = StructType([*files_df.drop("content").schema, *record_schema])
    return files_df.mapInArrow(
        partial(_parse_batches, schema=to_arrow_schema(schema)), schema
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Parse Arrow batches of uploads into batches of at most ``_ROWS_PER_BATCH`` records matching ``schema``."""
    field_columns = [column for column in schema.names if column in _FIELD_OF_COLUMN]
    fields_type = pa.struct(
        [(_FIELD_OF_COLUMN[column], pa.string()) for column in field_columns]
    )
    file_reader = RawFileReader()
    for uploads in batches:
        parsed_rows = _parse_uploads(
            uploads, file_reader, with_zone_texts="zone_text" in schema.names
        )
        while chunk := list(islice(parsed_rows, _ROWS_PER_BATCH)):
            upload_indices, statuses, record_numbers, corrupt_bytes, records = zip(
                *chunk
            )
            fields, zone_texts, zone_headers = zip(*records)
            upload_metadata = uploads.drop_columns("content").take(
                pa.array(upload_indices)
            )
            columns = {
                **dict(zip(upload_metadata.column_names, upload_metadata.columns)),
                **dict(zip(field_columns, pa.array(fields, fields_type).flatten())),
                "status": statuses,
                "record_no": record_numbers,
                "broken_bytes": corrupt_bytes,
                "zone_text": zone_texts,
                "zone_header": zone_headers,
                "field_names": map(list, fields),
            }
            yield pa.record_batch(
                [columns[name] for name in schema.names], schema=schema
            )


def _parse_uploads(
    uploads: pa.RecordBatch, file_reader: RawFileReader, *, with_zone_texts: bool
) -> Iterator[tuple]:
    """Yield (upload index in the batch, upload status, record number, bytes if corrupt, record) per record."""
    upload_metadata = zip(
        *[uploads[name].to_pylist() for name in ("upload_id", "object_key", "feed")]
    )
    for upload_index, (upload_id, key, feed) in enumerate(upload_metadata):
        content = uploads["content"][upload_index].as_py()
        content = (
            file_reader.read(content, key) if isinstance(content, str) else content
        )
        origin = Origin(upload_id, key) if with_zone_texts else None
        status, records = (
            (UNREADABLE, []) if content is None else parse_file(feed, content, origin)
        )
        if not records:
            yield upload_index, status, 0, (
                content if status in CORRUPT_STATUSES else None
            ), Record({})
        for record_no, record in enumerate(records, start=1):
            yield upload_index, status, record_no, None, record
