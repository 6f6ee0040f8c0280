"""Schemas and readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custview.feeds import FEEDS, Feed
from custview.sizing import MIB, shuffle_partitions

# Micro-batch size limit per shuffle partition. A micro-batch always includes at least one file.
BATCH_BYTES_PER_TASK = 64 * MIB


def _record_schema(feed: Feed) -> str:
    fields = ", ".join(f"{column} string" for column in feed.columns)
    return f"{fields}, source_file string, arrived_at timestamp"


SCHEMAS = {
    **{feed.table: _record_schema(feed) for feed in FEEDS},
    "landing_files": "upload_id bigint, object_key string, arrived_at timestamp, file_bytes binary",
    "arrival_events": "event_id bigint, received_at timestamp, payload string",
    "run_events": (
        "write_id bigint, job_id string, job_name string, status string, start_time timestamp, "
        "end_time timestamp, record_count bigint, dq_score double, error_count bigint, "
        "input_paths array<string>, failed_stage string, error_message string, received_at timestamp"
    ),
    "metric_points": (
        "measured_at timestamp, metric_namespace string, metric_name string, metric_value double, "
        "unit string, received_at timestamp"
    ),
    "scorer_calls": (
        "call_id bigint, called_at timestamp, "
        "batch_rows array<struct<customer_id: string, feedback: string>>, response_body string"
    ),
    "model_replies": "reply_id bigint, prompt_line string, response_body string",
    "sentiment_labels": "label_id bigint, feedback string, sentiment string, labelled_at timestamp",
    "sentiment_lexicon": "term string, weight int",
    "alarm_rules": "alarm_name string, metric_name string, statistic string, period_seconds int, threshold double",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``. It may be a single file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_as(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read a Parquet file or folder using the schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_as(spark, table_name, table_path(data_dir, table_name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    *,
    files: str = "*",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream an input table in place, in micro-batches of bounded size, as new files arrive.

    Only files whose name matches the glob ``files`` are read. Files are never skipped because of their age.
    """
    batch_bytes = batch_bytes or BATCH_BYTES_PER_TASK * shuffle_partitions(spark)
    reader = spark.readStream.options(
        pathGlobFilter=files, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # A literal streaming path must be a folder, so use a glob, which can also match a single file.
    return reader.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, f"{{{table_name}}}")
    )


def read_records(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read a feed's unvalidated records."""
    return read_as(spark, feed.table, path)
