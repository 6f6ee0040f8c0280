"""Buffer purchases from unknown customers and release them when the customer profile arrives."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custview.feeds import CUSTOMERS, PURCHASES
from custview.frames import stacked
from custview.functions.times import to_micros
from custview.operators.bloom import bloom_prefilter
from custview.operators.curation import Feeds
from custview.operators.quality import UNKNOWN_CUSTOMER
from custview.operators.skew import skew_aware_join
from custview.sinks.tables import Table
from custview.streaming.running import StreamSettings
from custview.workspace import StagingArea, run_concurrently

MATCHED = "matched"
RELEASED = "released"
ORPHAN = "orphan"

_PURCHASE_SCHEMA = "customer_id bigint, product string, raw_date string, amount decimal(18,2), arrived_at timestamp"
_OUTCOME_SCHEMA = f"{_PURCHASE_SCHEMA}, outcome string, available_at timestamp"
_PROFILE_SCHEMA = "customer_id bigint, first_at timestamp, last_at timestamp"
_PURCHASE_COLUMNS = ["customer_id", "product", "raw_date", "amount", "arrived_at"]
_MAX_TIMESTAMP = 2**63 - 1


class PendingPurchaseBuffer:
    """Classifies valid purchases using only arrival times.

    A purchase is *matched* if the customer's first valid profile arrived at or before it, *released*
    if the profile arrived within ``max_wait`` after it, and an *orphan* otherwise. Matches are final
    immediately. An out-of-order profile can change the other two outcomes, so those purchases stay
    pending with a provisional outcome, re-evaluated in every micro-batch until ``close`` is called.
    If ``lateness`` bounds how far out of order profiles can be, outcomes also become final once the
    profile watermark passes the first profile's arrival or the deadline, which bounds the buffer size.

    Pending purchases are stored in a table rather than in streaming state, so a hot key can't overload a task.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        max_wait: timedelta = timedelta(hours=168),
        lateness: timedelta | None = None,
    ):
        self.spark = spark
        self.patience = max_wait
        self.lateness = lateness
        self.profiles = Table(
            spark, f"{root}/profiles", _PROFILE_SCHEMA, bucket_by=["customer_id"]
        )
        self.waiting = Table(spark, f"{root}/waiting", _OUTCOME_SCHEMA)
        self.available = Table(spark, f"{root}/available", _OUTCOME_SCHEMA)
        self.quarantine = Table(
            spark, f"{root}/quarantine", f"{_OUTCOME_SCHEMA}, reasons string"
        )

    def start(self, feeds: Feeds, settings: StreamSettings) -> StreamingQuery:
        """Start consuming the customer and purchase streams in ``feeds``."""
        combined_df = feeds.stacked(feeds.valid).select("feed", *_PURCHASE_COLUMNS)
        return settings.for_each_batch(combined_df, self.take_in)

    def take_in(self, batch_df: DataFrame, load_id: str) -> None:
        """Process a micro-batch of valid rows from both feeds. Retrying the latest load overwrites its output."""
        with StagingArea(self.spark) as staging:
            batch_df = staging.stage(batch_df)
            arrivals = batch_df.withColumns(
                {"first_at": F.col("arrived_at"), "last_at": F.col("arrived_at")}
            )
            self.profiles.append(
                _profile_arrival_bounds(
                    arrivals.where(F.col("feed") == CUSTOMERS.name)
                ),
                load_id,
            )
            self.profiles.compact(_profile_arrival_bounds)

            watermark = F.lit(None)
            if self.lateness is not None:
                latest_profile_micros = (
                    self.profiles.read().agg(F.max(F.unix_micros("last_at"))).scalar()
                )
                watermark = latest_profile_micros - to_micros(self.lateness)
            purchases = batch_df.where(F.col("feed") == PURCHASES.name)
            self._settle(
                stacked([self.waiting.read_without(load_id), purchases]),
                watermark,
                load_id,
            )

    def close(self) -> None:
        """Finalize all pending outcomes. Call this after the feeds have ended."""
        load_id = f"closing-{self.profiles.next_load()}"
        self._settle(self.waiting.read_without(load_id), F.lit(_MAX_TIMESTAMP), load_id)

    def outcomes(self) -> DataFrame:
        """Return every purchase with its current outcome, whether final or provisional."""
        return stacked(
            [
                self.available.read(),
                self.waiting.read(),
                self.quarantine.read().drop("reasons"),
            ]
        )

    def _settle(self, purchases: DataFrame, watermark: Column, load_id: str) -> None:
        """Classify and route purchases. Profiles are complete before ``watermark`` (microseconds; null if unknown)."""
        purchases = purchases.select(_PURCHASE_COLUMNS)
        profiles = bloom_prefilter(
            self.profiles.read_near(purchases), purchases, ["customer_id"]
        )
        first_arrivals = _profile_arrival_bounds(profiles).select(
            "customer_id", "first_at"
        )
        purchase_ts = F.unix_micros("arrived_at")
        profile_ts = F.unix_micros("first_at")
        deadline = purchase_ts + to_micros(self.patience)
        is_final = (profile_ts <= purchase_ts) | (
            F.least(profile_ts, deadline) < watermark
        )
        outcome = (
            F.when(profile_ts <= purchase_ts, MATCHED)
            .when(profile_ts <= deadline, RELEASED)
            .otherwise(ORPHAN)
        )
        classified_df = skew_aware_join(
            purchases, first_arrivals, ["customer_id"], "left", has_copies=True
        ).select(
            *purchases.columns,
            outcome.alias("outcome"),
            F.when(profile_ts <= deadline, F.greatest("arrived_at", "first_at")).alias(
                "available_at"
            ),
            F.coalesce(is_final, F.lit(False)).alias("is_final"),
        )
        with StagingArea(self.spark) as staging:
            classified_df = staging.stage(classified_df)
            finalized_df = classified_df.where("is_final").drop("is_final")
            orphans = finalized_df.where(F.col("outcome") == ORPHAN).withColumn(
                "reasons", F.lit(UNKNOWN_CUSTOMER)
            )
            run_concurrently(
                self.spark,
                lambda: self.available.append(
                    finalized_df.where(F.col("outcome") != ORPHAN), load_id
                ),
                lambda: self.quarantine.append(orphans, load_id),
                lambda: self.waiting.replace(
                    classified_df.where(~F.col("is_final")).drop("is_final"), load_id
                ),
            )


def _profile_arrival_bounds(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("customer_id").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
