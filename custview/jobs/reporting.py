"""Refresh all dashboard tables in a single job so the feeds are validated and deduplicated only once."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from custview.operators import reports, segments
from custview.operators.curation import Feeds, StagedFeeds
from custview.operators.profiles import profiles_of
from custview.sentiment.labels import Scorer
from custview.sinks.tables import Table
from custview.workspace import StagingArea, run_concurrently


def publish_reports(
    spark: SparkSession, feeds: Feeds, scorer: Scorer, root: str
) -> dict[str, DataFrame]:
    """Overwrite one table per report under ``root`` and return the DataFrames keyed by report name."""
    builders: dict[str, Callable[[Feeds], DataFrame]] = {
        "profiles": profiles_of,
        "spend_by_city": reports.spend_by_city,
        "spend_by_month": reports.spend_by_month,
        "top_products": reports.top_products,
        "top_customers": reports.top_customers,
        "rating_by_city": reports.rating_by_city,
        "product_ratings": reports.product_ratings,
        "sentiment_by_rating": partial(reports.sentiment_distribution, scorer=scorer),
        "unhappy_spenders": partial(segments.unhappy_high_spenders, scorer=scorer),
        "buyer_scores": segments.rfm_scores,
        "cohorts": segments.cohort_retention,
    }
    with StagingArea(spark) as staging:
        staged_feeds = StagedFeeds(feeds, staging)

        def publish(name: str) -> DataFrame:
            return Table(spark, f"{root}/{name}").replace(builders[name](staged_feeds))

        return dict(
            zip(
                builders,
                run_concurrently(spark, *[partial(publish, name) for name in builders]),
            )
        )
