"""Approximate aggregations using bounded-size sketches, for queries whose exact result needs a large shuffle.

Each task produces one sketch per group. With few groups, a large scan would leave a single
task to merge hundreds of thousands of sketches, so those are merged in two stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.feeds import CUSTOMERS, PURCHASES, Feed
from custview.frames import create_grid_df, stacked
from custview.functions.measures import zero_if_null
from custview.functions.parsing import AMOUNT_TYPE
from custview.functions.text import has_text
from custview.operators.curation import Feeds

# 2^14 registers: a standard error of 0.8% in about 8 KB.
DISTINCT_PRECISION = 14
# A rank error of about 0.03%.
QUANTILE_PRECISION = 8_192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_ONE_IN = 500
# Counts are overestimated by at most about 0.01% of the total row count.
TRACKED_KEYS = 20_000

_MERGE_GROUPS = 256


def daily_buyer_sketches(valid_purchases: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of customer ids for each purchase date."""
    return valid_purchases.groupBy("purchase_date").agg(
        F.count("*").alias("purchase_rows"),
        F.hll_sketch_agg("customer_id", DISTINCT_PRECISION).alias("buyers"),
    )


def active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, month and year by merging the daily sketches."""
    periods = F.create_map(
        *(F.lit("day"), F.col("purchase_date")),
        *(F.lit("month"), F.trunc("purchase_date", "month")),
        *(F.lit("year"), F.trunc("purchase_date", "year")),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("purchase_rows").alias("purchase_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_customers"),
        )
    )


def spend_quantiles(feeds: Feeds) -> DataFrame:
    """Estimate purchase amount percentiles per city and overall.

    The KLL sketch stores integer cents, so each result is an actual amount from the data, even for large values.
    """
    cities = feeds.unique(CUSTOMERS).select("customer_id", "city")
    merged_sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_PRECISION)
    city_rollup = (
        feeds.join_customers(feeds.unique(PURCHASES), PURCHASES, cities)
        .groupBy("city", _merge_group())
        .agg(
            F.count("*").alias("purchase_count"),
            F.kll_sketch_agg_bigint(
                (F.col("amount") * 100).cast("bigint"), QUANTILE_PRECISION
            ).alias("sketch"),
            F.max("amount").alias("max_amount"),
        )
        .rollup("city")
        .agg(
            F.sum("purchase_count").alias("purchase_count"),
            F.kll_sketch_get_quantile_bigint(
                merged_sketch, F.lit(list(QUANTILES.values()))
            ).alias("cents"),
            F.max("max_amount").alias("max_amount"),
        )
    )
    return city_rollup.select(
        F.col("city").isNull().alias("is_total"),
        F.coalesce("city", F.lit("")).alias("city"),
        "purchase_count",
        *[
            (F.col("cents")[index].cast("decimal(18,0)") / 100)
            .cast(AMOUNT_TYPE)
            .alias(name)
            for index, name in enumerate(QUANTILES)
        ],
        "max_amount",
    )


def find_heavy_hitters(
    valid_purchases: DataFrame,
    one_in: int = HEAVY_HITTER_ONE_IN,
    tracked_keys: int = TRACKED_KEYS,
) -> DataFrame:
    """Find the customers and products that account for at least ``1 / one_in`` of all rows, in a single pass.

    A frequent-items sketch never undercounts, so no heavy hitter is missed, and the long tail of
    rare keys is never shuffled.
    """
    keys = valid_purchases.select(
        F.col("customer_id").cast("string").alias("customer"), "product"
    )
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("key_value"), F.lit(tracked_keys)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(tracked_keys)
    )
    top_keys = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in)
    )
    return (
        keys.unpivot([], keys.columns, "dimension", "key_value")
        .groupBy("dimension", _merge_group())
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("total_rows"))
        .groupBy("dimension")
        .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(
            "dimension",
            F.inline(top_keys).alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .where(F.col("estimated_rows") * one_in >= F.col("total_rows"))
    )


def profile_columns(feeds: Feeds) -> DataFrame:
    """Compute null, blank and approximate distinct counts and max length per raw column, in one scan per feed."""

    def build_column_stats(name: str) -> Column:
        value = F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(value.isNotNull() & ~has_text(value)).alias("blank_count"),
            F.max(F.length(value)).alias("max_length"),
            # Hash the values first, because the sketch would otherwise ignore empty strings.
            F.hll_sketch_agg(
                F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_PRECISION
            ).alias("sketch"),
        )

    def build_partial_profiles(feed: Feed) -> DataFrame:
        records = feeds.records[feed]
        stats = records.groupBy(_merge_group()).agg(
            F.array(*map(build_column_stats, feed.columns)).alias("fields")
        )
        return stacked(
            [
                stats.select(F.inline("fields")),
                create_grid_df(records.sparkSession, column_name=feed.columns),
            ]
        )

    return (
        feeds.stacked(build_partial_profiles)
        .groupBy("feed", "column_name")
        .agg(
            *[
                zero_if_null(F.sum(metric)).alias(metric)
                for metric in ("row_count", "null_count", "blank_count")
            ],
            F.max("max_length").alias("max_length"),
            zero_if_null(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).alias(
                "distinct_estimate"
            ),
        )
    )


def _merge_group() -> Column:
    """Return the grouping key for the first merge stage. Each row is in exactly one group, whichever task reads it."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
