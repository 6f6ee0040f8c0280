"""Dashboard reports and customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custview.feeds import CUSTOMERS, FEEDBACK, PURCHASES
from custview.operators import reports, segments
from custview.operators.curation import Feeds
from custview.sentiment.lexicon import default_scorer


def report_spend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer count, buyer count and total spend, overall and by city."""
    return reports.spend_by_city(Feeds.read(spark, data_dir, CUSTOMERS, PURCHASES))


def report_spend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly spend and buyer count, with the month-over-month change and running total."""
    return reports.spend_by_month(Feeds.read(spark, data_dir, CUSTOMERS, PURCHASES))


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 10 products by spend in each city."""
    return reports.top_products(Feeds.read(spark, data_dir, CUSTOMERS, PURCHASES))


def report_rating_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average rating and rating distribution, overall and by city."""
    return reports.rating_by_city(Feeds.read(spark, data_dir, CUSTOMERS, FEEDBACK))


def report_sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sentiment distribution overall and by star rating, to show where text and rating disagree."""
    feeds = Feeds.read(spark, data_dir, CUSTOMERS, FEEDBACK)
    return reports.sentiment_distribution(feeds, default_scorer(spark, data_dir))


def report_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the profiles of the top 100 customers by spend, with their favourite product."""
    return reports.top_customers(Feeds.read(spark, data_dir))


def report_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyer ratings by product, counting each buyer once."""
    return reports.product_ratings(Feeds.read(spark, data_dir))


def unhappy_high_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-value customers with low ratings or mostly negative sentiment, for follow-up.

    High-value means spending above the mean of all buyers. The ``evidence`` is a mean rating of at
    most 2, a majority of feedback labelled Negative, or both.
    """
    return segments.unhappy_high_spenders(
        Feeds.read(spark, data_dir), default_scorer(spark, data_dir)
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score increases by one for every 20% of buyers that rank strictly lower. Ties share a
    score, so the quintiles may differ in size.
    """
    return segments.rfm_scores(Feeds.read(spark, data_dir, CUSTOMERS, PURCHASES))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and spend for customer cohorts defined by first purchase month."""
    return segments.cohort_retention(Feeds.read(spark, data_dir, CUSTOMERS, PURCHASES))
