"""Run history, alarms and alerts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custview.frames import stacked
from custview.jobs.arrivals import handle_notices
from custview.jobs.lake import Lake
from custview.jobs.run_log import TrackingTable
from custview.operators import alarms, notices, runs
from custview.sinks.tables import InsertOnlyTable, Table
from custview.sources.tables import read_table
from custview.workspace import new_folder

FIRST_LOAD_UNTIL = datetime(2024, 7, 1, tzinfo=UTC)


def upsert_run_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_until: datetime = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Initialize the tracking table from run events before the cutoff, upsert the rest, and return it.

    Each field of a run takes its value from the latest event that set it, regardless of
    arrival order.
    """
    events = read_table(spark, data_dir, "run_events")
    table = TrackingTable(spark, out_dir or new_folder(spark, "tracking"))
    table.merge(events.where(F.col("received_at") < first_load_until))
    table.merge(events.where(F.col("received_at") >= first_load_until))
    return table.entries.read()


def run_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run outcomes, durations and data quality by job and day."""
    return runs.daily_summary(_read_run_entries(spark, data_dir))


def alert_failed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed run with its consecutive failure count and the time the job recovered."""
    return runs.failure_streaks(_read_run_entries(spark, data_dir))


def alert_publish_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which writes to the published table failed, and how stale its data was."""
    return runs.publish_failure_hours(_read_run_entries(spark, data_dir))


def alert_low_quality_runs(
    spark: SparkSession, data_dir: str, max_failure_pct: float = runs.MAX_FAILURE_PCT
) -> DataFrame:
    """Return runs with a high percentage of invalid records, alongside the historical baseline."""
    return runs.low_quality_runs(_read_run_entries(spark, data_dir), max_failure_pct)


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs stuck in RUNNING for over two hours as of the latest event, and flag those needing a restart."""
    as_of = read_table(spark, data_dir, "run_events").agg(F.max("received_at")).scalar()
    return runs.stuck_runs(_read_run_entries(spark, data_dir), as_of)


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs of the same job, and flag those that overwrote a newer result."""
    return runs.overlapping_runs(_read_run_entries(spark, data_dir))


def alert_validation_failures(
    spark: SparkSession, data_dir: str, threshold: float = alarms.FAILURE_THRESHOLD
) -> DataFrame:
    """Return the five-minute windows in which validation failures or errors exceed ``threshold``."""
    return alarms.failure_alerts(
        read_table(spark, data_dir, "metric_points"), threshold
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every alarm rule over the metric history and return when each fired and cleared.

    Rules are evaluated per namespace. An episode is a sequence of consecutive periods above the
    threshold; a period without data points ends it.
    """
    points = read_table(spark, data_dir, "metric_points")
    rules = read_table(spark, data_dir, "alarm_rules")
    return alarms.alarm_episodes(points, rules).drop("raised_at")


def monitoring_alert_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write alerts for metric alarms, failed runs and low-quality runs to one outbox; reruns are idempotent."""
    points = read_table(spark, data_dir, "metric_points")
    rules = read_table(spark, data_dir, "alarm_rules")
    outbox = InsertOnlyTable(
        spark, out_dir or new_folder(spark, "outbox"), alarms.NOTIFICATION_COLUMNS
    )
    outbox.insert_new(
        alarms.build_notifications(points, rules, _read_run_entries(spark, data_dir))
    )
    return outbox.read()


def monitor_job_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store validator and batch job metrics, and evaluate the alarm rules against them.

    The validator emits a failure metric per failed notification entry, and an error metric if the entry
    has no key or its file is malformed. Each run emits its percentage of invalid records, and a metric if
    it failed to publish. The result includes every period with a data point, regardless of alarm state.
    """
    base_dir = out_dir or new_folder(spark, "activity")
    events = read_table(spark, data_dir, "arrival_events")
    uploads = read_table(spark, data_dir, "landing_files")
    validator_metrics = notices.notification_metrics(
        handle_notices(events, uploads, Lake(spark, f"{base_dir}/lake"))
    )
    run_metrics = alarms.build_run_metrics(
        _read_run_entries(spark, data_dir), runs.ended_at()
    )
    stored_metrics = Table(spark, f"{base_dir}/metrics").replace(
        stacked([validator_metrics, run_metrics])
    )
    return alarms.alarm_states(
        stored_metrics, read_table(spark, data_dir, "alarm_rules")
    )


def _read_run_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.merge_run_events(read_table(spark, data_dir, "run_events"))
