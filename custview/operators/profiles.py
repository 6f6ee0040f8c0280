"""Build customer profiles, with one row per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.feeds import FEEDS
from custview.functions.measures import TOTAL_TYPE, zero_if_null
from custview.operators.curation import Feeds

PROFILE_COLUMNS = [
    "customer_id",
    "customer_name",
    "city",
    "total_spend",
    "purchase_count",
    "last_purchase_date",
    "avg_rating",
    "feedback_count",
]


def purchase_totals(purchases: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute spend, purchase count and latest date per customer, plus any extra aggregates in the same pass."""
    return purchases.groupBy("customer_id").agg(
        F.sum("amount").alias("total_spend"),
        F.count("*").alias("purchase_count"),
        F.max("purchase_date").alias("last_purchase_date"),
        *extra_aggregates,
    )


def feedback_totals(feedback: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute mean rating and feedback count per customer, plus any extra aggregates in the same pass."""
    return feedback.groupBy("customer_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count("*").alias("feedback_count"),
        *extra_aggregates,
    )


def join_customer_totals(
    customers: DataFrame, purchase_stats: DataFrame, feedback_stats: DataFrame
) -> DataFrame:
    """Left-join purchase and feedback totals to customers. Missing counts become 0; other metrics stay null."""
    joined = customers.join(purchase_stats, "customer_id", "left").join(
        feedback_stats, "customer_id", "left"
    )
    return joined.withColumns(
        {name: zero_if_null(name) for name in ("purchase_count", "feedback_count")}
    )


def build_profiles(
    customers: DataFrame, purchases: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Build profiles from deduplicated feeds.

    Purchases and feedback are aggregated to one row per customer before joining to avoid skew.
    The left joins also drop the totals of unknown customers.
    """
    return join_customer_totals(
        customers, purchase_totals(purchases), feedback_totals(feedback)
    ).select(PROFILE_COLUMNS)


def profiles_of(feeds: Feeds) -> DataFrame:
    """Build one profile per known customer from the three record tables."""
    return build_profiles(*(feeds.unique(feed) for feed in FEEDS))


def aggregate_profiles_by_group(profiles: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate the profiles of linked accounts by ``group_id``. The mean rating is weighted by feedback count."""
    rating_sum = F.sum(F.round(F.col("avg_rating") * F.col("feedback_count")))
    return (
        profiles.join(groups, "customer_id")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("accounts"),
            F.count_distinct("city").alias("cities"),
            F.sum("total_spend").cast(TOTAL_TYPE).alias("total_spend"),
            F.sum("purchase_count").alias("purchase_count"),
            F.max("last_purchase_date").alias("last_purchase_date"),
            F.try_divide(rating_sum, F.sum("feedback_count")).alias("avg_rating"),
            F.sum("feedback_count").alias("feedback_count"),
        )
    )


def with_change_type(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Mark each profile as 'inserted', 'updated' or 'unchanged' relative to the previous snapshot."""
    values = F.struct(*PROFILE_COLUMNS[1:])
    old_values = F.col("earlier")
    change_type = (
        F.when(old_values.isNull(), "inserted")
        .when(old_values.eqNullSafe(values), "unchanged")
        .otherwise("updated")
    )
    joined = current.join(
        previous.select("customer_id", values.alias("earlier")), "customer_id", "left"
    )
    return joined.select(*PROFILE_COLUMNS, change_type.alias("change_type"))
