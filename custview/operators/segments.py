"""Customer segmentation by purchase behavior and feedback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from custview.feeds import CUSTOMERS, FEEDBACK, PURCHASES
from custview.functions.measures import TOTAL_TYPE, money_sum, percent
from custview.functions.times import floor_div
from custview.operators.curation import Feeds
from custview.operators.ordered import partition_by_range, running_sum
from custview.operators.profiles import (
    PROFILE_COLUMNS,
    feedback_totals,
    purchase_totals,
)
from custview.operators.reports import monthly_spend_per_customer
from custview.sentiment.labels import NEGATIVE, Scorer
from custview.workspace import stage

SCORE_LEVELS = 5
UNHAPPY_RATING = 2


def unhappy_high_spenders(feeds: Feeds, scorer: Scorer) -> DataFrame:
    """Return buyers with above-average spend whose average rating is low or whose feedback is mostly negative."""
    negative_count = F.count_if(F.col("sentiment") == NEGATIVE).alias("negative_count")
    low_rating = F.col("avg_rating") <= UNHAPPY_RATING
    mostly_negative = F.col("negative_count") * 2 > F.col("feedback_count")
    unhappy = feedback_totals(scorer(feeds.unique(FEEDBACK)), negative_count).where(
        low_rating | mostly_negative
    )
    customers = feeds.unique(CUSTOMERS).select("customer_id", "customer_name", "city")
    buyers = customers.join(purchase_totals(feeds.unique(PURCHASES)), "customer_id")
    buyers = stage(buyers.join(unhappy, "customer_id", "left"))

    totals = buyers.agg(
        F.struct(F.sum("total_spend").alias("spend"), F.count("*").alias("buyers"))
    ).scalar()
    # Cross-multiply instead of dividing to keep the comparison with the mean exact.
    above_mean = F.col("total_spend") * totals["buyers"] > totals["spend"]
    evidence = (
        F.when(low_rating & mostly_negative, "both")
        .when(low_rating, "rating")
        .otherwise("text")
    )
    return buyers.where(F.col("feedback_count").isNotNull() & above_mean).select(
        *PROFILE_COLUMNS, "negative_count", evidence.alias("evidence")
    )


def rfm_scores(feeds: Feeds) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, by the share of buyers with a strictly lower value.

    The ranks are exact without a global sort of buyers: cumulative counts over each metric's histogram
    give the minimum value for each score, and buyers are compared against those few thresholds.
    """
    buyers = stage(
        purchase_totals(feeds.unique(PURCHASES)).join(feeds.known_ids(), "customer_id")
    )
    metrics = {
        "recency_score": F.unix_date("last_purchase_date").cast(TOTAL_TYPE),
        "frequency_score": F.col("purchase_count").cast(TOTAL_TYPE),
        "spend_score": F.col("total_spend"),
    }
    thresholds = _score_thresholds(
        buyers.select([value.alias(name) for name, value in metrics.items()])
    )

    def score(name: str) -> Column:
        candidate_scores = [
            F.when(metrics[name] >= row.least, row.score)
            for row in thresholds
            if row.figure == name
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores)).cast("int").alias(name)

    return buyers.select(
        "customer_id",
        "last_purchase_date",
        "purchase_count",
        "total_spend",
        *map(score, metrics),
    )


def _score_thresholds(metrics: DataFrame) -> list[Row]:
    """Collect the minimum value (``least``) for each metric and score, at most five rows per metric."""
    histogram = (
        metrics.unpivot([], metrics.columns, "figure", "value")
        .groupBy("figure", "value")
        .count()
    )
    ranked = (
        partition_by_range(histogram, by=["figure"], order=["value"])
        .looking_back(up_to=running_sum(F.col("count")))
        .rows()
    )
    score = 1 + floor_div(
        (F.col("up_to") - F.col("count")) * SCORE_LEVELS, max(metrics.count(), 1)
    )
    return (
        ranked.groupBy("figure", score.alias("score"))
        .agg(F.min("value").alias("least"))
        .collect()
    )


def cohort_retention(feeds: Feeds) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of first purchase.

    In both windows, each partition holds at most one row per calendar month.
    """
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = _month_number("month_start") - _month_number("cohort_month")
    return (
        monthly_spend_per_customer(feeds)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("spend").alias("total_spend"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention_pct", percent(F.col("active_customers"), F.col("cohort_size"))
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention_pct",
            "total_spend",
        )
    )


def _month_number(date_column: str) -> Column:
    return F.year(date_column) * 12 + F.month(date_column)
