"""Streaming failure alarms and run status tracking."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custview.functions.measures import zero_if_null
from custview.functions.times import to_micros, micros_between, period_start
from custview.operators.alarms import (
    FAILURE_THRESHOLD,
    FAILURE_WINDOW_SECONDS,
    filter_failure_metrics,
)
from custview.operators.runs import is_failed, latest_value
from custview.sinks.tables import InsertOnlyTable, KeyedTable
from custview.streaming.running import (
    EVENT_TIME,
    StreamSettings,
    window_start,
    with_event_time,
)
from custview.workspace import cached, run_concurrently

FAILURE_WINDOW_KEYS = ["metric_namespace", "metric_name", "window_start"]

_NOTIFICATION_COLUMNS = [
    "write_id",
    "job_id",
    "job_name",
    "failed_stage",
    "error_message",
    "received_at",
]
# Maps each status field to the column holding the ``write_id`` of the event that set it.
_WRITE_ID_COLUMN_BY_FIELD = {
    "job_name": "last_write_id",
    "status": "last_write_id",
    "start_time": "start_write_id",
    "end_time": "end_write_id",
}


def monitor_failures(
    metric_points: DataFrame,
    windows_table: KeyedTable,
    settings: StreamSettings,
    *,
    grace_period: timedelta = timedelta(minutes=10),
    threshold: float = FAILURE_THRESHOLD,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Aggregate failure metrics into five-minute windows and upsert the totals and alarm flags.

    Points received more than ``grace_period`` after their window ends don't count toward the alarm.
    They are summed separately to detect missed alarms. ``lateness`` is the watermark delay, which
    sets how long a window accepts these late points.
    """
    delay_micros = micros_between(
        period_start(F.col("measured_at"), FAILURE_WINDOW_SECONDS), F.col("received_at")
    )
    is_late = delay_micros > to_micros(
        timedelta(seconds=FAILURE_WINDOW_SECONDS) + grace_period
    )
    on_time_total = F.col("on_time_total")
    late_total = F.col("late_total")
    totals = (
        with_event_time(filter_failure_metrics(metric_points), "measured_at", lateness)
        .withColumn("is_late", is_late)
        .groupBy(
            "metric_namespace",
            "metric_name",
            F.window(EVENT_TIME, f"{FAILURE_WINDOW_SECONDS} seconds"),
        )
        .agg(
            window_start().alias("window_start"),
            zero_if_null(F.sum(F.when(~F.col("is_late"), F.col("metric_value")))).alias(
                "on_time_total"
            ),
            zero_if_null(F.sum(F.when(F.col("is_late"), F.col("metric_value")))).alias(
                "late_total"
            ),
            F.count_if("is_late").alias("late_points"),
        )
        .drop("window")
        .withColumn("in_alarm", on_time_total > threshold)
        .withColumn(
            "missed_alarm",
            ~F.col("in_alarm") & (on_time_total + late_total > threshold),
        )
    )
    return settings.for_each_batch(
        totals, lambda batch_df, _load_id: windows_table.upsert(batch_df), "update"
    )


class RunStatusBoard:
    """Tracks the current status of each run and stores one notification per failure event.

    Status rows record the ``write_id`` that set each field, so late or duplicate events can be
    merged without reading the run's history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.status = KeyedTable(spark, f"{root}/status", ["job_id"], bucketed=True)
        self.outbox = InsertOnlyTable(spark, f"{root}/outbox", ["write_id"])

    def start(self, events: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start consuming a stream of run log events."""
        return settings.for_each_batch(
            events.drop("input_paths"),
            lambda batch_df, _load_id: self.take_in(batch_df),
        )

    def take_in(self, events: DataFrame) -> None:
        """Upsert the status of the affected runs and add failure notifications to the outbox. Idempotent."""
        notifications = (
            events.where(is_failed()).select(_NOTIFICATION_COLUMNS).distinct()
        )
        with cached(events):
            run_concurrently(
                self.spark,
                lambda: self._update_status(events),
                lambda: self.outbox.insert_new(notifications),
            )

    def read(self) -> DataFrame:
        """Return each run's status, start and end times, and failure notification count."""
        runs = self.status.read().select(
            "job_id", "job_name", "status", "last_write_id", "start_time", "end_time"
        )
        failure_counts = self.outbox.read().groupBy("job_id").count()
        return runs.join(failure_counts, "job_id", "left").select(
            *runs.columns, zero_if_null("count").alias("failure_notices")
        )

    def _update_status(self, events: DataFrame) -> None:
        write_id_columns = {
            id_column: F.when(F.col(field).isNotNull(), F.col("write_id"))
            for field, id_column in _WRITE_ID_COLUMN_BY_FIELD.items()
        }
        status_df = events.withColumns(write_id_columns).select(
            "job_id", *_WRITE_ID_COLUMN_BY_FIELD, *write_id_columns
        )
        if self.status.exists():
            affected_job_ids = events.select("job_id").distinct()
            status_df = status_df.unionByName(
                self.status.read_near(events).join(
                    affected_job_ids, "job_id", "left_semi"
                )
            )
        merged_df = status_df.groupBy("job_id").agg(
            *[
                latest_value(field, id_column)
                for field, id_column in _WRITE_ID_COLUMN_BY_FIELD.items()
            ],
            *[F.max(id_column).alias(id_column) for id_column in write_id_columns],
        )
        self.status.upsert(merged_df)
