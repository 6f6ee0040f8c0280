"""Merge run log events into one record per run, and build audits and alerts from those records.

The log can be heavily skewed by job name, so calculations over a job's history use
``partition_by_range`` rather than a window partitioned by job name or a self-join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.functions.measures import is_finite
from custview.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    to_micros,
    micros_between,
    period_start,
    utc_date,
)
from custview.operators.ordered import (
    partition_by_range,
    running_count,
    running_max,
    running_min,
    running_streak,
    with_trailing_mean,
)

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Pipeline stages, as recorded in a failed run's failed_stage column.
READ_STAGE = "read"
TRANSFORM_STAGE = "transform"
SENTIMENT_STAGE = "sentiment"
PUBLISH_STAGE = "publish"

# A run or an hour is flagged as low quality when its percentage of invalid records exceeds this threshold.
MAX_FAILURE_PCT = 10.0


def latest_value(column: str, write_id: str = "write_id") -> Column:
    """Aggregate a column to its latest non-null value, ordered by ``write_id``."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col(write_id))).alias(
        column
    )


def merge_run_events(
    events: DataFrame, *, may_have_duplicates: bool = True
) -> DataFrame:
    """Merge events into one record per job id, regardless of arrival order.

    If the events are known to be unique, set ``may_have_duplicates`` to False to save a shuffle.
    """
    value_columns = [
        name
        for name in events.columns
        if name not in ("write_id", "job_id", "received_at")
    ]
    return events.groupBy("job_id").agg(
        *map(latest_value, value_columns),
        (F.count_distinct if may_have_duplicates else F.count)("write_id").alias(
            "write_count"
        ),
        F.max("received_at").alias("updated_at"),
    )


def started_at() -> Column:
    """Return a run's start time, falling back to its last update time if no start was logged."""
    return F.coalesce("start_time", "updated_at")


def ended_at() -> Column:
    """Return a run's end time, falling back to its last update time if no end was logged."""
    return F.coalesce("end_time", "updated_at")


def is_successful() -> Column:
    """True for a run or event with status SUCCESS."""
    return F.col("status") == SUCCESS


def is_failed() -> Column:
    """True for a run or event with status FAILED."""
    return F.col("status") == FAILED


def is_publish_failure() -> Column:
    """True for a run that failed in the publish stage."""
    return is_failed() & (F.col("failed_stage") == PUBLISH_STAGE)


def daily_summary(runs: DataFrame) -> DataFrame:
    """Summarize outcomes, durations and data quality per job and day, ignoring negative durations."""
    duration_micros = micros_between(F.col("start_time"), F.col("end_time"))
    duration_seconds = F.when(duration_micros >= 0, duration_micros / MICROS_PER_SECOND)
    return runs.groupBy("job_name", utc_date(started_at()).alias("run_day")).agg(
        F.count("*").alias("runs"),
        F.count_if(is_successful()).alias("succeeded"),
        F.count_if(is_failed()).alias("failed"),
        F.count_if(~is_successful() & ~is_failed()).alias("unfinished"),
        F.avg(duration_seconds).alias("avg_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
        F.avg(F.when(is_finite(F.col("dq_score")), F.col("dq_score"))).alias(
            "avg_dq_score"
        ),
        F.max("record_count").alias("max_record_count"),
    )


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Return each failed run with its consecutive failure count so far and the time of the job's next success."""
    finished_runs = runs.where(is_successful() | is_failed()).select(
        "job_id",
        "job_name",
        "status",
        ended_at().alias("ended_at"),
        "failed_stage",
        "error_message",
    )
    history = (
        partition_by_range(
            finished_runs, by=["job_name"], order=["ended_at", "job_id"], numbered=True
        )
        .looking_both_ways(
            back={"streak": running_streak(is_failed())},
            ahead={
                "recovered_at": running_min(F.when(is_successful(), F.col("ended_at")))
            },
        )
        .rows()
    )
    failed_at = F.col("ended_at").alias("failed_at")
    return history.where(is_failed()).select(
        "job_id",
        "job_name",
        failed_at,
        "failed_stage",
        "error_message",
        "streak",
        "recovered_at",
    )


def publish_failure_hours(runs: DataFrame) -> DataFrame:
    """Count publish failures per job and hour, with the job's last success before that hour's first failure."""
    finished_runs = runs.where(is_successful() | is_publish_failure()).select(
        "job_id", "job_name", "status", ended_at().alias("ended_at")
    )
    # On a timestamp tie, the success sorts after the failure so it doesn't count as an earlier success.
    history = (
        partition_by_range(
            finished_runs,
            by=["job_name"],
            order=["ended_at", is_successful(), "job_id"],
        )
        .looking_back(
            last_success_at=running_max(F.when(is_successful(), F.col("ended_at")))
        )
        .rows()
    )
    return (
        history.where(is_failed())
        .groupBy("job_name", period_start(F.col("ended_at"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("failures"),
            F.min("ended_at").alias("first_failed_at"),
            F.min_by("last_success_at", "ended_at").alias("last_success_at"),
        )
    )


def low_quality_runs(
    runs: DataFrame, max_failure_pct: float = MAX_FAILURE_PCT, window_size: int = 10
) -> DataFrame:
    """Return runs whose invalid record rate exceeds the threshold, with the trailing mean of the preceding runs."""
    scored_runs = runs.where(is_finite(F.col("dq_score"))).select(
        "job_id",
        "job_name",
        "status",
        "error_count",
        "dq_score",
        started_at().alias("started_at"),
    )
    numbered = (
        partition_by_range(scored_runs, by=["job_name"], order=["started_at", "job_id"])
        .looking_back(run_no=running_count(F.lit(True)))
        .rows()
        .withColumn("failure_pct", 100 - F.col("dq_score"))
    )
    with_baseline = with_trailing_mean(
        numbered,
        by=["job_name"],
        position="run_no",
        value="failure_pct",
        length=window_size,
        name="usual_failure_pct",
    )
    return with_baseline.where(F.col("dq_score") < 100 - max_failure_pct).select(
        "job_id",
        "job_name",
        "status",
        "error_count",
        "failure_pct",
        "usual_failure_pct",
    )


def stuck_runs(
    runs: DataFrame, now: Column, timeout: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return runs still RUNNING after ``timeout``, with any later successful run that makes a restart unnecessary."""
    is_running = F.col("status") == RUNNING
    running_or_successful = runs.where(is_running | is_successful()).select(
        "job_id", "job_name", "status", started_at().alias("started_at")
    )
    # On a start time tie, the successful run sorts first so it doesn't supersede the stuck run.
    history = (
        partition_by_range(
            running_or_successful,
            by=["job_name"],
            order=["started_at", is_running, "job_id"],
        )
        .looking_ahead(
            next_success=running_min(
                F.when(is_successful(), F.struct("started_at", "job_id"))
            )
        )
        .rows()
    )
    elapsed_micros = micros_between(F.col("started_at"), now)
    return history.where(is_running & (elapsed_micros > to_micros(timeout))).select(
        "job_id",
        "job_name",
        "started_at",
        floor_div(elapsed_micros, MINUTE * MICROS_PER_SECOND).alias("stuck_minutes"),
        F.col("next_success.job_id").alias("superseded_by"),
        F.col("next_success").isNull().alias("needs_restart"),
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return runs that overlapped other runs of the same job, flagging those that overwrote a newer result.

    A sweep line over start and end events avoids pairwise comparisons: a run overlaps every run that
    started before it ended, except itself and those that had already ended when it started.
    """
    run_columns = ["job_id", "job_name", "start_time", "end_time"]
    is_start = F.col("is_start")
    endpoints = F.create_map(F.lit(True), "start_time", F.lit(False), "end_time")
    events = runs.where(F.col("start_time") < F.col("end_time")).select(
        *run_columns, "status", F.explode(endpoints).alias("is_start", "moment")
    )
    # On ties, ends sort before starts. Runs that end together sort by start time, so none counts as overwriting another.
    running_totals = (
        partition_by_range(
            events,
            by=["job_name"],
            order=["moment", "is_start", "start_time", "job_id"],
        )
        .looking_back(
            begun=running_count(is_start),
            over=running_count(~is_start),
            newest_published=running_max(
                F.when(~is_start & is_successful(), F.col("start_time"))
            ),
        )
        .rows()
    )
    started_by_end = F.max(F.when(~is_start, F.col("begun")))
    ended_by_start = F.max(F.when(is_start, F.col("over")))
    overwrote_newer = (
        ~is_start & is_successful() & (F.col("newest_published") > F.col("start_time"))
    )
    return (
        running_totals.groupBy(run_columns)
        .agg(
            (started_by_end - ended_by_start - 1).alias("overlap_count"),
            (F.count_if(overwrote_newer) > 0).alias("overwrote_newer"),
        )
        .where(F.col("overlap_count") > 0)
    )
