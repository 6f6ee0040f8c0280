"""Customer profile history (SCD Type 2), preserving the versions that deduplication would discard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custview.feeds import CUSTOMERS, PURCHASES
from custview.frames import stacked
from custview.functions.measures import TOTAL_TYPE, zero_if_null
from custview.functions.times import utc_date
from custview.operators.curation import Feeds, deduplicate
from custview.operators.ordered import partition_by_range, running_count
from custview.workspace import stage

TRACKED_FIELDS = ["customer_name", "city", "email", "phone", "segment"]

_VERSION_KEY = ["customer_id", "version_no"]


def build_profile_versions(valid_customers: DataFrame) -> DataFrame:
    """Build one row per customer and interval of unchanged tracked fields. The current version has a null ``valid_to``.

    Records with the same arrival time are deduplicated by precedence. Adjacent records are found by a self-join
    on row number rather than a window function, so a customer with many records is spread across tasks.
    """
    fields = F.struct(*TRACKED_FIELDS)
    records = _with_row_number(deduplicate(valid_customers, CUSTOMERS, "arrived_at"))
    changes = _with_adjacent_value(records, -1, fields).where(
        ~fields.eqNullSafe(F.col("neighbour"))
    )
    versions = _with_adjacent_value(
        _with_row_number(changes.drop("number", "neighbour")), 1, F.col("arrived_at")
    )
    renamed = versions.withColumnsRenamed(
        {"number": "version_no", "arrived_at": "valid_from", "neighbour": "valid_to"}
    )
    return renamed.select(
        "customer_id",
        F.col("version_no").cast("int"),
        *TRACKED_FIELDS,
        "valid_from",
        "valid_to",
    )


def with_spend(versions: DataFrame, feeds: Feeds) -> DataFrame:
    """Add the purchase count and total spend to each profile version.

    Each purchase is attributed to the latest version as of its date, or to the first version if it predates them all.
    Both sides are first aggregated to one row per customer and day, so window size is bounded by the number of days.
    """
    version_starts = versions.select(
        *_VERSION_KEY, utc_date(F.col("valid_from")).alias("day")
    )
    purchases = feeds.unique(PURCHASES).select(
        "customer_id", F.col("purchase_date").alias("day"), "amount"
    )
    effective_version = F.max("version_no").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    totals = (
        stacked([version_starts, purchases])
        .groupBy("customer_id", "day")
        .agg(
            F.max("version_no").alias("version_no"),
            F.count("amount").alias("count"),
            F.sum("amount").alias("spend"),
        )
        .withColumn("version_no", F.coalesce(effective_version, F.lit(1)))
        .groupBy(_VERSION_KEY)
        .agg(F.sum("count").alias("count"), F.sum("spend").alias("spend"))
    )
    return versions.join(totals, _VERSION_KEY, "left").select(
        *versions.columns,
        zero_if_null("count").alias("purchase_count"),
        zero_if_null("spend").cast(TOTAL_TYPE).alias("total_spend"),
    )


def _with_row_number(df: DataFrame) -> DataFrame:
    by_arrival = partition_by_range(df, by=["customer_id"], order=["arrived_at"])
    return stage(by_arrival.looking_back(number=running_count(F.lit(True))).rows())


def _with_adjacent_value(numbered: DataFrame, offset: int, value: Column) -> DataFrame:
    shifted = numbered.select(
        "customer_id",
        (F.col("number") - offset).alias("number"),
        value.alias("neighbour"),
    )
    return numbered.join(shifted, ["customer_id", "number"], "left")
