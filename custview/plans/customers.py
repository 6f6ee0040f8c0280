"""Curated feeds and per-customer views."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custview.feeds import CUSTOMERS, FEEDBACK, PURCHASES
from custview.jobs.profile_store import ProfileStore, build_profile_records
from custview.operators.curation import Feeds
from custview.operators.detail import with_last_purchase
from custview.operators.history import build_profile_versions, with_spend
from custview.operators.linking import link_accounts
from custview.operators.profiles import (
    aggregate_profiles_by_group,
    profiles_of,
    with_change_type,
)
from custview.sinks.tables import Table
from custview.workspace import new_folder

INCREMENT_SINCE = datetime(2024, 12, 1, tzinfo=UTC)


def curate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid customers by id, keeping the first ordered by name, city, email, phone and segment."""
    return Feeds.read(spark, data_dir, CUSTOMERS).curated(CUSTOMERS)


def curate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid purchases by known customer, product and raw date string, keeping the lowest amount."""
    return Feeds.read(spark, data_dir, CUSTOMERS, PURCHASES).curated(PURCHASES)


def curate_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid feedback by known customer and text, keeping the lowest rating."""
    return Feeds.read(spark, data_dir, CUSTOMERS, FEEDBACK).curated(FEEDBACK)


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with spend, purchase count, last purchase, average rating and feedback count.

    Customers without purchases or feedback are included, with a count of 0 and null for the related metrics.
    """
    return profiles_of(Feeds.read(spark, data_dir))


def merge_profile_increment(
    spark: SparkSession, data_dir: str, since: datetime = INCREMENT_SINCE
) -> DataFrame:
    """Store the profiles as of ``since``, incrementally merge the later records, and report the changes."""
    feeds = Feeds.read(spark, data_dir)
    store = ProfileStore(spark, new_folder(spark, "profiles"))
    store.merge(build_profile_records(feeds.where(F.col("arrived_at") < since)))
    previous_profiles = store.read()
    store.merge(build_profile_records(feeds.where(F.col("arrived_at") >= since)))
    return with_change_type(store.read(), previous_profiles)


def customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each customer's profile history (SCD Type 2), with the validity period and spend of every version.

    A record starts a new version if it differs from the previous one in arrival order, even if it reverts
    to earlier values. Purchases that predate the first version are attributed to that version.
    """
    feeds = Feeds.read(spark, data_dir, CUSTOMERS, PURCHASES)
    history = with_spend(build_profile_versions(feeds.valid(CUSTOMERS)), feeds)
    return Table(spark, out_dir or new_folder(spark, "history")).replace(history)


def feedback_with_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feedback record to the customer's most recent purchase rather than to every purchase."""
    return with_last_purchase(Feeds.read(spark, data_dir))


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that share an email or phone number, to identify a single person or household.

    Emails are trimmed and lowercased for matching, and phone numbers are reduced to digits. Links are
    transitive, and each group is identified by its smallest customer id.
    """
    return link_accounts(Feeds.read(spark, data_dir, CUSTOMERS).valid(CUSTOMERS))


def household_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per group of linked accounts, with spend and ratings aggregated across its profiles."""
    return aggregate_profiles_by_group(
        customer_profiles(spark, data_dir), link_customer_accounts(spark, data_dir)
    )
