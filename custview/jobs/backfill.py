"""Backfill jobs that export the record tables to zones and to monthly partitioned tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custview import filesystem
from custview.feeds import (
    CUSTOMERS,
    ERROR,
    FEEDBACK,
    FEEDS,
    PURCHASES,
    VALIDATED,
    ZONES,
    Feed,
)
from custview.frames import create_grid_df, stacked
from custview.functions.measures import zero_if_null
from custview.functions.text import has_text
from custview.functions.times import DAY, utc_month
from custview.operators.curation import Feeds
from custview.operators.validation import RAW_COLUMNS
from custview.sinks.feed_files import write_columns
from custview.sinks.tables import PartitionedTable, VersionedFolder
from custview.sources.feed_files import read_feed_files
from custview.workspace import run_concurrently

MONTH_COLUMN = "arrival_month"

_MAIN_TEXT_COLUMNS = {
    CUSTOMERS: "customer_name",
    PURCHASES: "product",
    FEEDBACK: "feedback",
}


class ZoneExport:
    """An export of all records as XML, JSON and CSV files, partitioned as ``<feed folder>/zone=<zone>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.exports = VersionedFolder(spark, root)

    def write(self, feeds: Feeds) -> None:
        """Overwrite the export in one pass per feed. Raw values are preserved; empty zones get no directory."""

        def write_feed(root: str, feed: Feed) -> None:
            zone = F.when(F.col("is_valid"), VALIDATED).otherwise(ERROR)
            arrived_micros = F.unix_micros("arrived_at").cast("string")
            records_df = feeds.checked(feed).withColumns(
                {"zone": zone, "arrived_micros": arrived_micros}
            )
            raw_columns = {
                field: RAW_COLUMNS.get(column, column)
                for field, column in feed.fields.items()
            }
            lineage_columns = {
                "_source_file": "source_file",
                "_arrived_micros": "arrived_micros",
            }
            write_columns(
                records_df,
                feed,
                f"{root}/{feed.folder}",
                raw_columns | lineage_columns,
                partition_by="zone",
            )

        with self.exports.new_version(full=True) as root:
            run_concurrently(
                self.spark, *[partial(write_feed, root, feed) for feed in feeds.records]
            )

    def read(self, zone: str, feed: Feed) -> DataFrame:
        """Read one zone of a feed's export as unvalidated strings."""
        paths = [
            f"{version.path}/{feed.folder}/zone={zone}"
            for version in self.exports.versions()
        ]
        existing_paths = [path for path in paths if filesystem.exists(self.spark, path)]
        return read_feed_files(self.spark, feed, existing_paths, feed.fields)

    def counts(self) -> DataFrame:
        """Read the export back and return the record count and total main text length per feed and zone."""
        length_dfs = [
            self.read(zone, feed).select(
                F.lit(feed.name).alias("feed"),
                F.lit(zone).alias("zone"),
                F.when(
                    has_text(F.col(_MAIN_TEXT_COLUMNS[feed])),
                    F.length(_MAIN_TEXT_COLUMNS[feed]),
                )
                .otherwise(0)
                .alias("length"),
            )
            for feed in FEEDS
            for zone in ZONES
        ]
        feed_zone_grid_df = create_grid_df(
            self.spark, feed=[feed.name for feed in FEEDS], zone=ZONES
        )
        return (
            stacked([*length_dfs, feed_zone_grid_df])
            .groupBy("feed", "zone")
            .agg(
                F.count("length").alias("record_count"),
                zero_if_null(F.sum("length")).alias("text_length"),
            )
        )


class MonthlyTables:
    """One typed table of valid records per feed, partitioned by UTC arrival month."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = {
            feed: PartitionedTable(spark, f"{root}/{feed.name}", MONTH_COLUMN)
            for feed in FEEDS
        }

    def load(self, feeds: Feeds) -> None:
        """Overwrite only the month partitions that have valid records in the input."""

        def load_feed(feed: Feed) -> None:
            typed_df = feeds.valid(feed).drop("raw_id", "raw_amount", "raw_rating")
            self.tables[feed].replace_partitions(
                typed_df.withColumn(MONTH_COLUMN, utc_month(F.col("arrived_at")))
            )

        run_concurrently(
            self.spark, *[partial(load_feed, feed) for feed in feeds.records]
        )

    def reload_latest_months(self, feeds: Feeds) -> None:
        """Reload each feed's latest month partition to pick up late-arriving data."""
        latest_by_feed = {}
        for feed, records_df in feeds.records.items():
            if months := self.tables[feed].partitions():
                latest_by_feed[feed] = _filter_by_arrival_month(
                    records_df, F.lit(max(months)).cast("date")
                )
        self.load(Feeds(latest_by_feed))

    def summary(self) -> DataFrame:
        """Return record, source file and customer counts and the total amount per stored feed and month."""
        records_df = stacked(
            table.read().withColumn("feed", F.lit(feed.name))
            for feed, table in self.tables.items()
        )
        return records_df.groupBy("feed", F.col(MONTH_COLUMN).alias("month_start")).agg(
            F.count("*").alias("record_count"),
            F.count_distinct("source_file").alias("source_files"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("amount").alias("total_amount"),
        )


def _filter_by_arrival_month(df: DataFrame, month: Column) -> DataFrame:
    """Filter to one arrival month with a plain range predicate, so the filter is pushed down to the scan."""
    start, end = (
        F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY)
        for day in (month, F.add_months(month, 1))
    )
    return df.where((F.col("arrived_at") >= start) & (F.col("arrived_at") < end))
