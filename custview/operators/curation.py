"""Curate raw records: validate, deduplicate by business key, and filter to known customers.

Deduplication keeps the minimum record under a total ordering rather than the first one seen. It
therefore runs as an aggregation that reduces data before the shuffle, is deterministic when a task
is recomputed, and can be reapplied to the union of earlier results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custview.feeds import CUSTOMERS, FEEDBACK, FEEDS, PURCHASES, Feed
from custview.frames import stacked
from custview.operators import validation
from custview.operators.skew import skew_aware_join
from custview.sources.tables import read_table
from custview.workspace import StagingArea, run_concurrently

BUSINESS_KEYS = {
    CUSTOMERS: ("customer_id",),
    PURCHASES: ("customer_id", "product", "raw_date"),
    FEEDBACK: ("customer_id", "feedback"),
}
# Among duplicates, keep the record that sorts first by these columns (ascending, nulls last).
PRECEDENCE = {
    CUSTOMERS: (
        "customer_name",
        "city",
        "email",
        "phone",
        "segment",
        "loyalty_tier",
        CUSTOMERS.extras,
    ),
    PURCHASES: ("amount", "channel", "coupon_code", PURCHASES.extras),
    FEEDBACK: ("rating", "feedback_date", "survey", FEEDBACK.extras),
}


def deduplicate(valid_df: DataFrame, feed: Feed, *extra_keys: str) -> DataFrame:
    """Return one row per business key, with all values from the same record. Optional columns may be missing."""
    keys = [
        *BUSINESS_KEYS[feed],
        *extra_keys,
        *(["purchase_date"] if feed is PURCHASES else []),
    ]
    leading_col, *other_cols = [
        column for column in PRECEDENCE[feed] if column in valid_df.columns
    ]
    # Aggregate the leading column separately, so queries that read none of the others get a
    # hash aggregation instead of the sort aggregation required to compare whole rows.
    min_record = F.min(_nulls_last_sort_key([leading_col, *other_cols]))
    return valid_df.groupBy(keys).agg(
        F.min(leading_col).alias(leading_col),
        *[min_record[name].alias(name) for name in other_cols],
    )


def _nulls_last_sort_key(columns: Sequence[str]) -> Column:
    return F.struct(
        *[
            field
            for name in columns
            for field in (F.col(name).isNull().alias(f"no_{name}"), name)
        ]
    )


class Feeds:
    """Views of the feed tables at each curation stage. Only the feeds a job uses are required."""

    def __init__(self, records: Mapping[Feed, DataFrame]):
        self.records = dict(records)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, *feeds: Feed) -> Feeds:
        """Read the tables for the given feeds from ``data_dir``. Defaults to all three feeds."""
        return cls(
            {feed: read_table(spark, data_dir, feed.table) for feed in feeds or FEEDS}
        )

    def where(self, condition: Column) -> Feeds:
        """Return the same feeds with their raw records filtered by ``condition``."""
        return Feeds({feed: df.where(condition) for feed, df in self.records.items()})

    def checked(self, feed: Feed) -> DataFrame:
        """Return all records with typed columns and their validation errors."""
        return validation.validate_records(self.records[feed], feed)

    def valid(self, feed: Feed) -> DataFrame:
        """Return the records that pass validation, including duplicates."""
        return validation.filter_valid_records(self.records[feed], feed)

    def unique(self, feed: Feed) -> DataFrame:
        """Return one valid record per business key, including records of unknown customers."""
        return deduplicate(self.valid(feed), feed)

    def curated(self, feed: Feed) -> DataFrame:
        """Return one valid record per business key, for known customers only."""
        deduplicated = self.unique(feed)
        return (
            deduplicated
            if feed is CUSTOMERS
            else self.join_customers(deduplicated, feed, self.known_ids(), "left_semi")
        )

    def known_ids(self) -> DataFrame:
        """Return the ids of customers with a valid profile, regardless of arrival time."""
        return self.valid(CUSTOMERS).select("customer_id").distinct()

    def join_customers(
        self,
        df: DataFrame,
        feed: Feed,
        customers_df: DataFrame,
        how: str = "inner",
        *,
        has_copies: bool = False,
    ) -> DataFrame:
        """Join rows derived from ``feed`` to a table with one row per known customer, handling skewed customer ids."""
        return skew_aware_join(
            df,
            customers_df,
            ["customer_id"],
            how,
            keys_like=self._customer_ids(feed),
            sized_like=self.records[CUSTOMERS],
            spread_by=[key for key in BUSINESS_KEYS[feed] if key in df.columns],
            has_copies=has_copies,
        )

    def stacked(self, get_df: Callable[[Feed], DataFrame]) -> DataFrame:
        """Union the rows of all feeds with a leading ``feed`` column, filling missing columns with nulls."""
        return stacked(
            get_df(feed).select(F.lit(feed.name).alias("feed"), "*")
            for feed in self.records
        )

    def _customer_ids(self, feed: Feed) -> DataFrame:
        """Return a feed's customer ids for hot key detection, using the cheapest available scan."""
        return self.checked(feed).select("customer_id")


class StagedFeeds(Feeds):
    """Feeds whose deduplicated records are materialized once for reuse by multiple jobs."""

    def __init__(self, feeds: Feeds, staging: StagingArea):
        super().__init__(feeds.records)
        staging_tasks = [
            partial(staging.stage, feeds.unique(feed)) for feed in self.records
        ]
        self._unique = dict(
            zip(self.records, run_concurrently(staging.spark, *staging_tasks))
        )

    def unique(self, feed: Feed) -> DataFrame:
        """Return one valid record per business key from the staged data."""
        return self._unique[feed]

    def known_ids(self) -> DataFrame:
        """Return the ids of customers with a valid profile from the staged data."""
        return self._customer_ids(CUSTOMERS)

    def _customer_ids(self, feed: Feed) -> DataFrame:
        return self.unique(feed).select("customer_id")
