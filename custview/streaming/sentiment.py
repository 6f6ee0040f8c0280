"""Assign sentiment labels to feedback as it arrives."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custview.feeds import FEEDBACK
from custview.functions.measures import percent
from custview.functions.times import DAY, period_start, utc_date
from custview.operators.skew import deduplicate_within_batches
from custview.operators.validation import filter_valid_records
from custview.sentiment.labels import Scorer
from custview.sinks.tables import Table
from custview.streaming.running import EVENT_TIME, StreamSettings, with_event_time
from custview.workspace import cached


class LiveSentiment:
    """Stores labelled feedback, plus daily counts per micro-batch so dashboards can avoid a full scan."""

    def __init__(self, spark: SparkSession, root: str):
        self.labelled = Table(spark, f"{root}/labelled")
        self.counts = Table(
            spark, f"{root}/counts", "arrival_day date, sentiment string, count bigint"
        )

    def start(
        self,
        feedback: DataFrame,
        scorer: Scorer,
        settings: StreamSettings,
        *,
        lateness: timedelta | None = None,
    ) -> StreamingQuery:
        """Label feedback deduplicated by customer, text and UTC day. State expires ``lateness`` after each day ends."""
        keyed_df = filter_valid_records(feedback, FEEDBACK).select(
            "customer_id",
            "feedback",
            "rating",
            period_start(F.col("arrived_at"), DAY).alias("day"),
            # Deduplicate on a hash to keep the state small regardless of text length.
            F.unhex(F.sha2("feedback", 256)).alias("digest"),
        )
        batch_deduped_df = deduplicate_within_batches(
            keyed_df, ["customer_id", "digest", "day"], "day"
        )
        watermark_delay = None if lateness is None else lateness + timedelta(days=1)
        deduped_df = (
            with_event_time(batch_deduped_df, "day", watermark_delay)
            .dropDuplicates(["customer_id", "digest", EVENT_TIME])
            .select(
                "customer_id",
                "feedback",
                "rating",
                utc_date(F.col("day")).alias("arrival_day"),
            )
        )

        def label_batch(batch_df: DataFrame, load_id: str) -> None:
            with cached(batch_df):
                labelled_df = self.labelled.append(scorer(batch_df), load_id)
            self.counts.append(
                labelled_df.groupBy("arrival_day", "sentiment").count(), load_id
            )

        return settings.for_each_batch(deduped_df, label_batch)

    def distribution(self) -> DataFrame:
        """Return each label's count and percentage per arrival day, as of the last completed micro-batch."""
        daily_counts = (
            self.counts.read()
            .groupBy("arrival_day", "sentiment")
            .agg(F.sum("count").alias("feedback_count"))
        )
        daily_total = F.sum("feedback_count").over(Window.partitionBy("arrival_day"))
        return daily_counts.withColumn(
            "share_pct", percent(F.col("feedback_count"), daily_total)
        )
