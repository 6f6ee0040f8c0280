"""Dashboard reports.

Most read the deduplicated feeds rather than the detail table, where the purchase-feedback fan-out
would cause double counting. Where possible, rows are pre-aggregated per customer to avoid hot keys
in the join with the customers table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custview.feeds import CUSTOMERS, FEEDBACK, PURCHASES
from custview.frames import create_grid_df, stacked
from custview.functions.measures import TOTAL_TYPE, money_sum, zero_if_null, percent
from custview.operators.curation import Feeds, deduplicate
from custview.operators.profiles import (
    PROFILE_COLUMNS,
    feedback_totals,
    profiles_of,
    purchase_totals,
)
from custview.sentiment.labels import LABELS, Scorer
from custview.workspace import stage

RATINGS = range(1, 6)
ALL_RATINGS = 0

_PROFILE_TEXTS = ("customer_name", "city")


def spend_by_city(feeds: Feeds) -> DataFrame:
    """Report customers, buyers, purchases and spend per city and overall, including cities with no purchases."""
    customers = feeds.unique(CUSTOMERS).join(
        purchase_totals(feeds.unique(PURCHASES)), "customer_id", "left"
    )
    report = _rollup_with_total(
        customers,
        "city",
        F.count("customer_id").alias("customers"),
        F.count("purchase_count").alias("buyers"),
        zero_if_null(F.sum("purchase_count")).alias("purchase_count"),
        money_sum("total_spend").alias("total_spend"),
    )
    # Stage the report so that the scalar subquery doesn't recompute it.
    report = stage(report)
    grand_total = report.where("is_total").select("total_spend").scalar()
    return report.withColumn("spend_pct", percent(F.col("total_spend"), grand_total))


def monthly_spend_per_customer(feeds: Feeds) -> DataFrame:
    """Return the purchase count and spend per known customer and calendar month."""
    return (
        feeds.unique(PURCHASES)
        .groupBy("customer_id", F.trunc("purchase_date", "month").alias("month_start"))
        .agg(F.count("*").alias("purchases"), F.sum("amount").alias("spend"))
        # Use an inner join because the optimizer would push a semi join below the aggregation.
        .join(feeds.known_ids(), "customer_id")
    )


def spend_by_month(feeds: Feeds) -> DataFrame:
    """Report spend per calendar month, with the month-over-month change and the running total.

    The unpartitioned windows stay small because they run over one row per month.
    """
    per_customer = monthly_spend_per_customer(feeds)
    monthly_totals = per_customer.groupBy("month_start").agg(
        F.sum("purchases").alias("purchase_count"),
        F.count("*").alias("buyers"),
        money_sum("spend").alias("total_spend"),
    )
    month_window = Window.orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    spend_change = F.when(
        is_consecutive, F.col("total_spend") - F.lag("total_spend").over(month_window)
    )
    return monthly_totals.select(
        "*",
        F.sum("total_spend").over(month_window).cast(TOTAL_TYPE).alias("running_spend"),
        spend_change.cast(TOTAL_TYPE).alias("spend_change"),
    )


def top_products(feeds: Feeds, per_city: int = 10) -> DataFrame:
    """Return the products with the highest spend in each city.

    Each task keeps only its local top products per city before the final ranking, so a large
    city's products are not all shuffled to one task.
    """
    cities = feeds.unique(CUSTOMERS).select("customer_id", "city")
    rank_window = Window.partitionBy("city").orderBy(F.desc("total_spend"), "product")
    return (
        feeds.join_customers(
            _product_spend_per_customer(feeds.unique(PURCHASES)), PURCHASES, cities
        )
        .groupBy("city", "product")
        .agg(
            money_sum("spend").alias("total_spend"),
            F.sum("purchases").alias("purchase_count"),
            F.count("*").alias("buyers"),
        )
        .withColumn("spend_rank", F.row_number().over(rank_window))
        .where(F.col("spend_rank") <= per_city)
        .select(
            "city", "spend_rank", "product", "total_spend", "purchase_count", "buyers"
        )
    )


def top_customers(feeds: Feeds, count: int = 100) -> DataFrame:
    """Return the highest-spending customers with their top product, which is computed only for those customers."""
    spend_order = [F.desc("total_spend"), F.asc("customer_id")]
    top_profiles = stage(
        profiles_of(feeds)
        .where(F.col("total_spend").isNotNull())
        .orderBy(*spend_order)
        .limit(count)
    )
    top_product = F.min_by("product", F.struct(-F.col("spend"), "product"))
    return (
        deduplicate(
            feeds.valid(PURCHASES).join(
                F.broadcast(top_profiles), "customer_id", "left_semi"
            ),
            PURCHASES,
        )
        .join(F.broadcast(top_profiles), "customer_id")
        .groupBy(*PROFILE_COLUMNS, "product")
        .agg(F.sum("amount").alias("spend"))
        .groupBy(PROFILE_COLUMNS)
        .agg(top_product.alias("top_product"))
        .select(
            F.row_number().over(Window.orderBy(*spend_order)).alias("spend_rank"), "*"
        )
    )


def product_ratings(feeds: Feeds) -> DataFrame:
    """Report spend, buyer counts and mean buyer rating per product.

    Feedback is not linked to a product, so each buyer contributes their own mean rating once.
    """
    customer_ratings = feeds.known_ids().join(
        feedback_totals(feeds.unique(FEEDBACK)), "customer_id", "left"
    )
    return (
        feeds.join_customers(
            _product_spend_per_customer(feeds.unique(PURCHASES)),
            PURCHASES,
            customer_ratings,
        )
        .groupBy("product")
        .agg(
            money_sum("spend").alias("total_spend"),
            F.count("*").alias("buyers"),
            F.count("avg_rating").alias("rated_buyers"),
            F.avg("avg_rating").alias("avg_buyer_rating"),
        )
    )


def rating_by_city(feeds: Feeds) -> DataFrame:
    """Report the rating distribution and mean rating (per feedback record and per customer) by city and overall."""
    star_columns = {f"stars_{rating}": rating for rating in RATINGS}
    per_customer = feedback_totals(
        feeds.unique(FEEDBACK),
        F.sum("rating").alias("rating_sum"),
        *[
            F.count_if(F.col("rating") == rating).alias(name)
            for name, rating in star_columns.items()
        ],
    )
    return _rollup_with_total(
        feeds.unique(CUSTOMERS).join(per_customer, "customer_id"),
        "city",
        zero_if_null(F.sum("feedback_count")).alias("feedback_count"),
        F.try_divide(F.sum("rating_sum"), F.sum("feedback_count")).alias("avg_rating"),
        F.avg("avg_rating").alias("avg_customer_rating"),
        *[zero_if_null(F.sum(name)).alias(name) for name in star_columns],
    )


def sentiment_distribution(feeds: Feeds, scorer: Scorer) -> DataFrame:
    """Count feedback for every combination of rating and sentiment label. Rating 0 represents all ratings."""
    grid = create_grid_df(
        feeds.records[FEEDBACK].sparkSession,
        rating=[ALL_RATINGS, *RATINGS],
        sentiment=LABELS,
    )
    counts = (
        scorer(feeds.curated(FEEDBACK))
        .select(
            "customer_id",
            "sentiment",
            F.explode(F.array("rating", F.lit(ALL_RATINGS))).alias("rating"),
        )
        .unionByName(grid, allowMissingColumns=True)
        .groupBy("rating", "sentiment")
        .agg(
            F.count("customer_id").alias("feedback_count"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    total_per_rating = F.sum("feedback_count").over(Window.partitionBy("rating"))
    return counts.withColumn(
        "share_pct", zero_if_null(percent(F.col("feedback_count"), total_per_rating))
    )


def build_dashboard(detail: DataFrame) -> DataFrame:
    """Report spend, rating, sentiment and customers per segment and overall, from the published detail table."""
    report = _rollup_with_total(
        _aggregate_detail_by_customer(detail, "segment"),
        "segment",
        *_dashboard_aggregates(),
    )
    return report.drop("last_purchase_date")


def build_dashboard_by_level(detail: DataFrame) -> DataFrame:
    """Report the dashboard metrics per customer, per city and overall; ``subject`` is the id, the city or empty."""
    subjects = {
        "customer": F.col("customer_id").cast("string"),
        "city": F.col("city"),
        "all": F.lit(""),
    }
    levels = F.map_from_arrays(F.lit(list(subjects)), F.array(*subjects.values()))
    customer_columns = [
        F.when(F.col("report_level") == "customer", F.col(name)).alias(name)
        for name in _PROFILE_TEXTS
    ]
    return (
        _aggregate_detail_by_customer(detail, *_PROFILE_TEXTS)
        .select("*", F.explode(levels).alias("report_level", "subject"))
        .unionByName(
            create_grid_df(detail.sparkSession, report_level=["all"], subject=[""]),
            allowMissingColumns=True,
        )
        .groupBy("report_level", "subject", *customer_columns)
        .agg(*_dashboard_aggregates())
    )


def _aggregate_detail_by_customer(detail: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate the detail table per customer, counting each purchase and feedback record once.

    Purchases and feedback are deduplicated separately on their own columns. The feedback text is
    hashed to avoid shuffling it.
    """
    group_columns = ["customer_id", *attributes]
    purchases = detail.select(
        *group_columns, "product", "raw_date", "purchase_date", "amount"
    ).distinct()
    feedback = detail.select(
        *group_columns, F.xxhash64("feedback").alias("digest"), "rating", "sentiment"
    ).distinct()
    return (
        stacked([purchases, feedback])
        .groupBy(group_columns)
        .agg(
            F.count("amount").alias("purchases"),
            F.sum("amount").alias("spend"),
            F.max("purchase_date").alias("last_purchase_date"),
            F.count("rating").alias("ratings"),
            F.sum("rating").alias("rating_sum"),
            *[F.count_if(F.col("sentiment") == label).alias(label) for label in LABELS],
        )
    )


def _dashboard_aggregates() -> list[Column]:
    return [
        F.count("customer_id").alias("customers"),
        zero_if_null(F.sum("purchases")).alias("purchase_count"),
        money_sum("spend").alias("total_spend"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
        *[
            zero_if_null(F.sum(label)).alias(f"{label.lower()}_count")
            for label in LABELS
        ],
    ]


def _product_spend_per_customer(purchases: DataFrame) -> DataFrame:
    per_product = purchases.groupBy("customer_id", "product")
    return per_product.agg(
        F.sum("amount").alias("spend"), F.count("*").alias("purchases")
    )


def _rollup_with_total(
    df: DataFrame, group_column: str, *aggregates: Column
) -> DataFrame:
    """Roll up by ``group_column``, with a grand total row even for empty input.

    The aggregates must ignore the all-null placeholder row that guarantees the grand total.
    """
    return (
        df.withColumn("is_total", F.explode(F.lit([False, True])))
        .unionByName(
            create_grid_df(df.sparkSession, is_total=[True]), allowMissingColumns=True
        )
        .groupBy(
            "is_total",
            F.when(F.col("is_total"), "")
            .otherwise(F.col(group_column))
            .alias(group_column),
        )
        .agg(*aggregates)
    )
