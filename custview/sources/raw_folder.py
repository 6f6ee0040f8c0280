"""List and read raw zone files inside Spark tasks.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, and in streaming
mode they process each path only once. The validator must account for every upload, so it uses
PyArrow filesystems instead, which support local storage, S3, GCS, Azure and HDFS.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custview import filesystem
from custview.feeds import RAW
from custview.frames import create_single_row_df
from custview.session import register_pickle_by_value
from custview.workspace import stage

_ENTRY_SCHEMA = "name string, is_folder boolean, modified_ns bigint, size_bytes bigint"
# Files are usually under raw/<feed folder>/<day>/. Folders at these top levels are distributed across tasks.
_SHARED_LEVELS = 2

register_pickle_by_value(__name__)


def list_uploads(spark: SparkSession, raw_folder: str) -> DataFrame:
    """List files recursively as uploads, with ``raw_folder`` and ``size_bytes`` instead of file contents.

    Files aren't opened until they are parsed, so those already in the ledger incur only the listing
    cost. ``upload_id`` hashes the path, modification time and size, so a rewritten file is a new upload.
    """
    root = quote(
        re.sub(r"\As3[an]:", "s3:", filesystem.qualify_path(spark, raw_folder)),
        safe="/:@",
    )
    entries_df = create_single_row_df(spark, _ENTRY_SCHEMA, name="", is_folder=True)
    for _ in range(_SHARED_LEVELS):
        entries_df = entries_df.mapInArrow(
            partial(_expand_folders, root=root, recursive=False), _ENTRY_SCHEMA
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "name"
        )
    listing_df = entries_df.mapInArrow(
        partial(_expand_folders, root=root, recursive=True), _ENTRY_SCHEMA
    )
    uploads_df = listing_df.where(~F.col("is_folder")).select(
        F.xxhash64("name", "modified_ns", "size_bytes").alias("upload_id"),
        F.concat(F.lit(RAW), "name").alias("object_key"),
        F.timestamp_micros(F.expr("modified_ns DIV 1000")).alias("arrived_at"),
        F.lit(root).alias("raw_folder"),
        "size_bytes",
    )
    return stage(uploads_df)


class RawFileReader:
    """Reader for listed uploads. Use one instance per task so connections are reused."""

    def __init__(self) -> None:
        self._stores: dict[str, tuple[fs.FileSystem, str]] = {}

    def read(self, raw_folder: str, object_key: str) -> bytes | None:
        """Return the file's bytes, or None if it no longer exists."""
        if raw_folder not in self._stores:
            self._stores[raw_folder] = fs.FileSystem.from_uri(raw_folder)
        arrow_fs, base_path = self._stores[raw_folder]
        try:
            with arrow_fs.open_input_stream(
                base_path + object_key.removeprefix(RAW), compression=None
            ) as file:
                return file.read()
        except FileNotFoundError:
            return None


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder with its entries and pass files through unchanged."""
    arrow_fs, base_path = fs.FileSystem.from_uri(root)
    for batch in batches:
        yield batch.filter(~batch["is_folder"].to_numpy(zero_copy_only=False))
        for folder in batch["name"].filter(batch["is_folder"]).to_pylist():
            entries = arrow_fs.get_file_info(
                fs.FileSelector(base_path + folder, recursive=recursive)
            )
            rows = [
                (
                    entry.path[len(base_path) :],
                    not entry.is_file,
                    entry.mtime_ns,
                    entry.size,
                )
                for entry in entries
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=batch.schema)
