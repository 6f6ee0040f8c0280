"""Estimates from sketches and machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from custview.feeds import CUSTOMERS, PURCHASES
from custview.operators import learning, sketches
from custview.operators.curation import Feeds
from custview.operators.profiles import profiles_of
from custview.sinks.tables import Table
from custview.workspace import new_folder

BACKTEST_CUT = date(2024, 10, 1)


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per day, month and year from persisted daily HyperLogLog sketches."""
    daily_sketches = sketches.daily_buyer_sketches(
        Feeds.read(spark, data_dir, PURCHASES).valid(PURCHASES)
    )
    stored_sketches = Table(
        spark, out_dir or new_folder(spark, "buyer-sketches")
    ).replace(daily_sketches)
    return sketches.active_customers(stored_sketches)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of purchase amounts, overall and by city."""
    return sketches.spend_quantiles(Feeds.read(spark, data_dir, CUSTOMERS, PURCHASES))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heavy-hitter customers and products in the purchase feed before they inflate the detail table.

    Every value that appears in at least 1 in 500 valid rows is reported. Its count may be slightly
    overestimated, but is never underestimated.
    """
    return sketches.find_heavy_hitters(
        Feeds.read(spark, data_dir, PURCHASES).valid(PURCHASES)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column to size target columns and estimate how many rows will be dropped due to nulls."""
    return sketches.profile_columns(Feeds.read(spark, data_dir))


def cluster_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by spend, purchase count and average rating."""
    return learning.cluster_profiles(profiles_of(Feeds.read(spark, data_dir)))


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cut: date = BACKTEST_CUT
) -> DataFrame:
    """Predict each customer's probability of buying within 90 days after ``cut``, alongside the actual outcome."""
    return learning.predict_repeat_purchases(
        Feeds.read(spark, data_dir, CUSTOMERS, PURCHASES), cut
    )
