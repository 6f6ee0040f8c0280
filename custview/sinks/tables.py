"""Versioned Parquet tables stored as a series of immutable folders.

Each write goes to a new ``version=...`` folder and finishes by creating a commit marker next to it.
Readers find committed versions with a single listing, so a failed run leaves the last committed
snapshot intact. Superseded folders are retained for in-flight readers and batch retries; ``history``
lists them.

Concurrent appends are safe. All other writes assume a single writer; if two jobs do overwrite
a table concurrently, the one that started later wins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custview import filesystem
from custview.frames import as_struct_type, create_empty_df
from custview.sizing import shuffle_partitions
from custview.workspace import LOW_OVERHEAD_PARQUET_OPTIONS, unique_token

VERSION = "version"
BUCKET = "key_bucket"
COMPACT_AFTER_VERSIONS = 16

_COMMIT_MARKER = "_committed."
_BUCKETS_MARKER = "_buckets."
# Shuffle partitions per bucket. The session that first writes a table fixes its bucket count.
_PARTITIONS_PER_BUCKET = 8
_MIN_BUCKETS = 4


class Version(NamedTuple):
    """Metadata for one write. Versions sort in the order they were started."""

    number: int
    load: str
    since: int
    path: str
    is_committed: bool

    def supersedes(self, other: Version) -> bool:
        """Return whether this version replaces ``other`` once committed."""
        return (
            self > other
            and self.path != other.path
            and (self.since <= other.number or self.load == other.load)
        )


class VersionedFolder:
    """A folder whose content consists of committed version subfolders.

    A version supersedes earlier versions numbered ``since`` or higher; a *full* version supersedes them all.
    It also supersedes versions with the same *load* name, which makes batch retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @contextmanager
    def new_version(
        self, load: str | None = None, *, full: bool = False, since: int | None = None
    ) -> Iterator[str]:
        """Yield a path to write to, and commit it if the block exits without an error."""
        number = 1 + max((version.number for version in self._begun()), default=0)
        if since is None:
            since = 0 if full else number + 1
        token = unique_token()
        name = f"{number:010d}.{since}.{token}.{load or token}"
        yield f"{self.path}/{VERSION}={name}"
        filesystem.touch(self.spark, f"{self.path}/{_COMMIT_MARKER}{name}")

    def versions(self, *, without: str | None = None) -> list[Version]:
        """Return the versions in the current snapshot, oldest first, as if load ``without`` never ran."""
        current_versions = []
        seen_loads = {without}
        superseded_from = math.inf
        for version in sorted(self._begun(), reverse=True):
            if version.is_committed and version.load not in seen_loads:
                seen_loads.add(version.load)
                if version.number < superseded_from:
                    current_versions.append(version)
                    superseded_from = version.since
        return current_versions[::-1]

    def history(self) -> list[tuple[str, Version]]:
        """Return every version with its state: 'current', 'replaced' or 'unfinished' (failed or in progress)."""
        all_versions = sorted(self._begun())
        current_versions = set(self.versions())

        def get_state(version: Version) -> str:
            if version in current_versions:
                return "current"
            is_superseded = version.is_committed or any(
                current.supersedes(version) for current in current_versions
            )
            return "replaced" if is_superseded else "unfinished"

        return [(get_state(version), version) for version in all_versions]

    def next_load(self) -> str:
        """Return a load name that is stable until this folder's next version is committed.

        A job that writes several tables commits this one last and uses the name for the others, so
        a retry replaces any output from the failed attempt.
        """
        return (
            f"after-{max((version.number for version in self.versions()), default=0)}"
        )

    def _begun(self) -> Iterator[Version]:
        entries = set(filesystem.list_directory(self.spark, self.path))
        for entry in entries:
            if (name := entry.removeprefix(f"{VERSION}=")) != entry:
                number, since, _token, load = name.split(".", 3)
                yield Version(
                    int(number),
                    load,
                    int(since),
                    f"{self.path}/{entry}",
                    _COMMIT_MARKER + name in entries,
                )


class Table(VersionedFolder):
    """A table that supports overwrite and append. Writes return the written rows, read back from storage.

    With a ``schema``, a table that was never written reads as empty. With ``bucket_by``, rows are
    hash-partitioned into folders on those columns, so ``read_near`` can prune the other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = None if schema is None else as_struct_type(schema)
        self.partition_by = list(partition_by)
        self.bucket_by = list(bucket_by)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.versions())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._content(self.versions())

    def read_load(self, load: str) -> DataFrame:
        """Read the rows written by the given load."""
        return self._content(
            [version for version in self.versions() if version.load == load]
        )

    def read_without(self, load: str) -> DataFrame:
        """Read the table excluding ``load``, so a retry sees what its first attempt saw."""
        return self._content(self.versions(without=load))

    def read_near(self, df: DataFrame, *, without: str | None = None) -> DataFrame:
        """Read only the buckets that the rows of ``df`` hash to."""
        buckets = {
            f"{BUCKET}={bucket_id}"
            for (bucket_id,) in df.select(self._bucket()).distinct().collect()
        }
        return self._content(self.versions(without=without), buckets)

    def replace(self, df: DataFrame, load: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``."""
        with self.new_version(load, full=True) as path:
            return self._write(df, path)

    def append(self, df: DataFrame, load: str | None = None) -> DataFrame:
        """Append ``df``, replacing any rows previously written under the same ``load`` name."""
        with self.appending(df, load) as written_df:
            return written_df

    @contextmanager
    def appending(self, df: DataFrame, load: str | None = None) -> Iterator[DataFrame]:
        """Write ``df`` immediately, but commit it only after the block succeeds."""
        with self.new_version(load) as path:
            yield self._write(df, path)

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact recent versions into one if there are enough of them to slow down reads.

        A version is compacted again only after as many writes have followed it as it covers, so the
        number of times a row is rewritten is logarithmic in the number of writes.
        """
        versions = self.versions()
        if len(versions) < COMPACT_AFTER_VERSIONS:
            return
        candidates = (
            v
            for v in versions[:-1]
            if v.number - v.since < versions[-1].number - v.number
        )
        oldest = next(candidates, versions[-2])
        since = min(oldest.number, oldest.since)
        with self.new_version(since=since) as path:
            # Create the folder before listing the input versions so concurrent writers can detect the compaction.
            filesystem.make_directory(self.spark, path)
            self._write(
                transform(
                    self._content([v for v in self.versions() if v.number >= since])
                ),
                path,
            )

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        self.schema = df.schema
        if self.bucket_by:
            df = df.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET)
        partition_cols = (
            [*self.partition_by, BUCKET] if self.bucket_by else self.partition_by
        )
        df.write.options(**LOW_OVERHEAD_PARQUET_OPTIONS).partitionBy(
            partition_cols
        ).parquet(path, mode="append")
        if self.bucket_by and not any(
            name.startswith(BUCKET)
            for name in filesystem.list_directory(self.spark, path)
        ):
            # An empty partitioned write produces no data files, so write one to preserve the schema.
            create_empty_df(self.spark, self.schema).write.parquet(f"{path}/{BUCKET}=0")
        return self._rows([path])

    def _bucket(self) -> Column:
        markers = [
            name
            for name in filesystem.list_directory(self.spark, self.path)
            if name.startswith(_BUCKETS_MARKER)
        ]
        if markers:
            num_buckets = int(markers[0].removeprefix(_BUCKETS_MARKER))
        else:
            num_buckets = max(
                _MIN_BUCKETS, shuffle_partitions(self.spark) // _PARTITIONS_PER_BUCKET
            )
            filesystem.touch(self.spark, f"{self.path}/{_BUCKETS_MARKER}{num_buckets}")
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(num_buckets))

    def _content(
        self, versions: Sequence[Version], buckets: Collection[str] | None = None
    ) -> DataFrame:
        return self._scan(versions, buckets)

    def _scan(
        self,
        versions: Sequence[Version],
        buckets: Collection[str] | None,
        *extra_columns: str,
    ) -> DataFrame:
        paths = [version.path for version in versions]
        if buckets is None:
            return self._rows(paths, *extra_columns)
        bucket_paths = [
            f"{path}/{name}"
            for path in paths
            for name in filesystem.list_directory(self.spark, path)
            if name in buckets
        ]
        return (
            self._rows(bucket_paths, *extra_columns)
            if bucket_paths
            else self._rows(paths, *extra_columns).limit(0)
        )

    def _rows(self, paths: Sequence[str], *extra_columns: str) -> DataFrame:
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is None:
            self.schema = reader.parquet(*paths).drop(VERSION, BUCKET).schema
        return (
            reader.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names, *extra_columns)
        )


class SharedLog(Table):
    """A log that supports compaction alongside concurrent appends. Rows are deduplicated on read."""

    def add(self, df: DataFrame) -> None:
        """Append ``df``, retrying whenever a concurrent compaction may have missed the write."""
        self.compact()
        load, needs_append = unique_token(), True
        while needs_append:
            self.append(df, load)
            all_versions = list(self._begun())
            written_version = max(
                version for version in all_versions if version.load == load
            )
            needs_append = any(
                version.supersedes(written_version) for version in all_versions
            )

    def _content(
        self, versions: Sequence[Version], buckets: Collection[str] | None = None
    ) -> DataFrame:
        return self._scan(versions, buckets).distinct()


class InsertOnlyTable(Table):
    """A table that keeps only the first row written for each key, such as a notification outbox."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def insert_new(self, df: DataFrame) -> DataFrame:
        """Append and return the rows with new keys. Keys in ``df`` must be unique and non-null."""
        if self.exists():
            self.compact()
            df = df.join(self.read(), self.keys, "left_anti").select(df.columns)
        return self.append(df)


class KeyedTable(Table):
    """A merge-on-read table that keeps the latest row for each key.

    An upsert writes only its own rows. They are merged with the base version on read and compacted
    periodically, so the cost of a small batch doesn't grow with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        bucketed: bool = False,
    ):
        super().__init__(spark, path, bucket_by=keys if bucketed else ())
        self.keys = list(keys)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys in ``df`` must be unique and non-null."""
        self.append(df)
        self.compact()

    def _content(
        self, versions: Sequence[Version], buckets: Collection[str] | None = None
    ) -> DataFrame:
        base_df = self._scan(versions[:1], buckets)
        if len(versions) < 2:
            return base_df
        updates_df = self._scan(versions[1:], buckets, VERSION)
        unchanged_df = base_df.join(
            updates_df.select(self.keys), self.keys, "left_anti"
        ).select(base_df.columns)
        if len(versions) > 2:
            latest_row = F.max_by(F.struct(*base_df.columns), VERSION)
            updates_df = (
                updates_df.groupBy(self.keys)
                .agg(latest_row.alias("row"))
                .select("row.*")
            )
        return unchanged_df.unionByName(updates_df.drop(VERSION))


class PartitionedTable(Table):
    """A table partitioned by one column, with dynamic partition overwrite semantics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str,
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, path, schema, [column])
        self.column = column

    def replace_partitions(self, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``df``."""
        # Rebalancing merges small partitions into few files and splits large ones over many tasks.
        return self.append(df.hint("rebalance", self.column))

    def partitions(self) -> dict[str, str]:
        """Map each partition value, as a string, to its current folder."""
        prefix = f"{self.column}="
        return {
            name.removeprefix(prefix): f"{version.path}/{name}"
            for version in self.versions()
            for name in filesystem.list_directory(self.spark, version.path)
            if name.startswith(prefix)
        }

    def read(self) -> DataFrame:
        """Read the latest load of every partition. Filtering on the partition column prunes the other folders."""
        return self._rows(list(self.partitions().values()))
