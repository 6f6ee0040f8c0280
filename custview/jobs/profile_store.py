"""Customer profiles maintained by incremental merges instead of full rebuilds.

The store has two tables under its root::

    records/   business keys seen so far with their minimum amount or rating, one version per merge
    totals/    additive aggregates, one row per customer id, including ids without a customer record

A merge adds the incoming records to the totals. If a key already exists, the duplicate dropped by
deduplication is retracted. Both tables are bucketed by key, and a merge reads only the affected
buckets. Existing records are prefiltered by the incoming keys before the join, so the full
history is neither shuffled nor re-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custview.frames import stacked
from custview.functions.measures import TOTAL_TYPE, zero_if_null
from custview.operators.bloom import bloom_prefilter
from custview.operators.curation import Feeds
from custview.operators.profiles import PROFILE_COLUMNS
from custview.sinks.tables import KeyedTable, Table

# All feeds share one schema. Columns missing from a feed are filled with an empty string if they
# are part of the business key, and with null otherwise.
_PROFILE_TEXT_COLUMNS = ["customer_name", "city"]
_BUSINESS_KEY = ["customer_id", "product", "raw_date", "feedback"]
_VALUE_COLUMNS = ["amount", "rating"]


def build_profile_records(feeds: Feeds) -> DataFrame:
    """Union the valid records of all three feeds (batch or streaming) into the schema ``ProfileStore.merge`` expects."""
    records = feeds.stacked(feeds.valid).select(
        *_BUSINESS_KEY, *_PROFILE_TEXT_COLUMNS, "purchase_date", *_VALUE_COLUMNS
    )
    return records.fillna("", _BUSINESS_KEY)


class ProfileStore:
    """The profile table and the state that incremental merges need to match a full rebuild."""

    def __init__(self, spark: SparkSession, root: str):
        self.records = Table(spark, f"{root}/records", bucket_by=_BUSINESS_KEY)
        self.totals = KeyedTable(
            spark, f"{root}/totals", ["customer_id"], bucketed=True
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Merge a batch from ``build_profile_records``. Idempotent: replaying rows leaves the profiles unchanged.

        The totals are committed last. If a merge fails before that commit, the next merge ignores
        and overwrites its records.
        """
        load_id = self.totals.next_load()
        is_initial_load = not self.totals.exists()
        new_df = self.records.append(_min_values_per_key(batch_df), load_id)
        change_dfs = [new_df.withColumn("sign", F.lit(1))]
        existing_totals_dfs = []
        if not is_initial_load:
            existing_df = bloom_prefilter(
                self.records.read_near(new_df, without=load_id), new_df, _BUSINESS_KEY
            )
            change_dfs.append(
                _find_superseded_duplicates(existing_df, new_df).withColumn(
                    "sign", F.lit(-1)
                )
            )
            affected_ids_df = new_df.select("customer_id").distinct()
            existing_totals_dfs.append(
                self.totals.read_near(new_df).join(
                    affected_ids_df, "customer_id", "left_semi"
                )
            )
        self.totals.upsert(
            _aggregate_customer_totals(
                stacked([_compute_deltas(stacked(change_dfs)), *existing_totals_dfs])
            )
        )
        self.records.compact(_min_values_per_key)

    def read(self) -> DataFrame:
        """Return one profile per known customer. Other ids are excluded until their customer record arrives."""
        known_df = self.totals.read().where(F.col("customer_name").isNotNull())
        return known_df.withColumn(
            "avg_rating", F.try_divide("rating_sum", "feedback_count")
        ).select(PROFILE_COLUMNS)


def _min_values_per_key(records: DataFrame) -> DataFrame:
    grouped = records.groupBy(*_BUSINESS_KEY, *_PROFILE_TEXT_COLUMNS, "purchase_date")
    return grouped.agg(*[F.min(name).alias(name) for name in _VALUE_COLUMNS])


def _find_superseded_duplicates(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the value to retract (the higher of the two) for each purchase or feedback record in both inputs."""

    def prepare_join_side(records: DataFrame, side: str) -> DataFrame:
        facts_df = records.where(F.col("customer_name").isNull())
        return facts_df.select(
            F.hash(*_BUSINESS_KEY).alias("key_hash"),
            *_BUSINESS_KEY,
            F.struct(*_VALUE_COLUMNS).alias(side),
        )

    # Put the hash first in the join key so a sort-merge join rarely has to compare strings.
    join_key = ["key_hash", *_BUSINESS_KEY]
    return (
        prepare_join_side(existing_df, "earlier")
        .join(prepare_join_side(new_df, "new"), join_key)
        .groupBy(join_key)
        .agg(
            *[
                F.greatest(F.min(f"earlier.{name}"), F.min(f"new.{name}")).alias(name)
                for name in _VALUE_COLUMNS
            ]
        )
        .select("customer_id", *_VALUE_COLUMNS)
    )


def _compute_deltas(changes_df: DataFrame) -> DataFrame:
    """Compute the deltas to each customer's totals; rows with ``sign`` -1 are retractions."""
    sign = F.col("sign")
    return changes_df.groupBy("customer_id", *_PROFILE_TEXT_COLUMNS).agg(
        F.sum(F.when(sign > 0, F.col("amount")).otherwise(-F.col("amount"))).alias(
            "total_spend"
        ),
        F.sum(F.when(F.col("amount").isNotNull(), sign)).alias("purchase_count"),
        F.max("purchase_date").alias("last_purchase_date"),
        F.sum(F.col("rating") * sign).alias("rating_sum"),
        F.sum(F.when(F.col("rating").isNotNull(), sign)).alias("feedback_count"),
    )


def _aggregate_customer_totals(partial_totals_df: DataFrame) -> DataFrame:
    """Aggregate partial totals into one row per customer id, keeping the minimum (name, city) pair."""
    min_name_city = F.min(
        F.when(F.col("customer_name").isNotNull(), F.struct(*_PROFILE_TEXT_COLUMNS))
    )
    return partial_totals_df.groupBy("customer_id").agg(
        *[min_name_city[name].alias(name) for name in _PROFILE_TEXT_COLUMNS],
        F.sum("total_spend").cast(TOTAL_TYPE).alias("total_spend"),
        zero_if_null(F.sum("purchase_count")).alias("purchase_count"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.sum("rating_sum").alias("rating_sum"),
        zero_if_null(F.sum("feedback_count")).alias("feedback_count"),
    )
