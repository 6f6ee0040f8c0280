"""Build metric data points, evaluate alarms, and generate notifications for alarms and job runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.functions.measures import is_finite
from custview.functions.times import MINUTE, period_number, period_start
from custview.operators import runs
from custview.operators.ordered import partition_by_range, running_count
from custview.operators.skew import skew_aware_join

# Metrics emitted by the validator for rejected input and unhandled errors.
FAILURE_METRIC = "LambdaValidationFailures"
ERROR_METRIC = "Errors"
NAMESPACE = "Intake"
# Metrics emitted by each batch job in its own namespace.
WRITE_FAILURE_METRIC = "WriteFailures"
QUALITY_METRIC = "QualityFailurePercent"

FAILURE_WINDOW_SECONDS = 5 * MINUTE
FAILURE_THRESHOLD = 5.0

POINT_SCHEMA = "measured_at timestamp, metric_namespace string, metric_name string, metric_value double, unit string"
NOTIFICATION_COLUMNS = ["source", "rule_name", "subject", "raised_at"]

_STATISTICS = {"Sum": F.sum, "Average": F.avg, "Maximum": F.max}


def metric_point(
    measured_at: Column,
    name: str = FAILURE_METRIC,
    value: Column | float = 1.0,
    unit: str = "Count",
    namespace: Column | str = NAMESPACE,
) -> list[Column]:
    """Build the columns of a metric point. Defaults to a single validation failure."""
    return [
        measured_at.alias("measured_at"),
        F.lit(namespace).alias("metric_namespace"),
        F.lit(name).alias("metric_name"),
        F.lit(value).cast("double").alias("metric_value"),
        F.lit(unit).alias("unit"),
    ]


def generate_metric_points(*cases: tuple[Column, list[Column]]) -> Column:
    """Explode each row into the metric points whose condition is true."""
    return F.inline(
        F.array_compact(
            F.array(
                *[F.when(condition, F.struct(*point)) for condition, point in cases]
            )
        )
    )


def build_run_metrics(run_log: DataFrame, measured_at: Column) -> DataFrame:
    """Build metric points by ``job_id`` for each run's publish failure, if any, and percentage of invalid records."""
    dq_score = F.col("dq_score")
    job_name = F.col("job_name")
    points = generate_metric_points(
        (
            runs.is_publish_failure(),
            metric_point(measured_at, WRITE_FAILURE_METRIC, namespace=job_name),
        ),
        (
            is_finite(dq_score),
            metric_point(
                measured_at, QUALITY_METRIC, 100 - dq_score, "Percent", job_name
            ),
        ),
    )
    return run_log.select("job_id", points)


def filter_failure_metrics(points: DataFrame) -> DataFrame:
    """Return the validation failure and error points that have a finite value."""
    return points.where(
        F.col("metric_name").isin(FAILURE_METRIC, ERROR_METRIC)
        & is_finite(F.col("metric_value"))
    )


def failure_alerts(
    points: DataFrame, threshold: float = FAILURE_THRESHOLD
) -> DataFrame:
    """Return the five-minute windows in which a namespace's total for a failure metric exceeds the threshold."""
    window_start = period_start(F.col("measured_at"), FAILURE_WINDOW_SECONDS)
    return (
        filter_failure_metrics(points)
        .groupBy("metric_namespace", "metric_name", window_start.alias("window_start"))
        .agg(F.sum("metric_value").alias("total_value"), F.count("*").alias("points"))
        .where(F.col("total_value") > threshold)
    )


def evaluate_alarm_periods(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each rule's statistic per namespace and non-empty period, and flag values above the threshold."""
    valid_rules = rules.where(
        F.col("statistic").isin(*_STATISTICS)
        & ~F.isnan("threshold")
        & (F.col("period_seconds") >= 1)
    )
    value = F.coalesce(
        *[
            F.when(F.col("statistic") == name, agg_fn("metric_value"))
            for name, agg_fn in _STATISTICS.items()
        ]
    )
    return (
        skew_aware_join(
            points.where(is_finite(F.col("metric_value"))),
            valid_rules,
            ["metric_name"],
            has_copies=True,
        )
        .withColumn(
            "period", period_number(F.col("measured_at"), F.col("period_seconds"))
        )
        .groupBy(
            "alarm_name",
            "statistic",
            "period_seconds",
            "threshold",
            "metric_namespace",
            "period",
        )
        .agg(F.count("*").alias("points"), value.alias("value"))
        .withColumn("in_alarm", F.col("value") > F.col("threshold"))
    )


def alarm_states(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Format the output of ``evaluate_alarm_periods`` for dashboards."""
    return evaluate_alarm_periods(points, rules).select(
        "alarm_name",
        "metric_namespace",
        F.timestamp_seconds(F.col("period") * F.col("period_seconds")).alias(
            "period_start"
        ),
        "points",
        F.col("value").alias("statistic_value"),
        "in_alarm",
    )


def alarm_episodes(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Group consecutive breaching periods into episodes. ``raised_at`` is the end of the first period.

    Uses gaps and islands: the period number minus the running breach count is constant within an episode.
    """
    alarm_keys = ["alarm_name", "metric_namespace"]
    breaches = (
        evaluate_alarm_periods(points, rules)
        .where("in_alarm")
        .select(*alarm_keys, "period_seconds", "period", "value")
    )
    numbered = (
        partition_by_range(breaches, by=alarm_keys, order=["period"])
        .looking_back(breach_no=running_count(F.lit(True)))
        .rows()
    )

    def to_start_time(period: Column) -> Column:
        return F.timestamp_seconds(period * F.col("period_seconds"))

    return (
        numbered.groupBy(
            *alarm_keys,
            "period_seconds",
            (F.col("period") - F.col("breach_no")).alias("episode"),
        )
        .agg(
            to_start_time(F.min("period")).alias("started_at"),
            to_start_time(F.min("period") + 1).alias("raised_at"),
            to_start_time(F.max("period") + 1).alias("ended_at"),
            F.count("*").alias("periods"),
            F.max("value").alias("peak_value"),
        )
        .drop("period_seconds", "episode")
    )


def build_notifications(
    points: DataFrame,
    rules: DataFrame,
    run_log: DataFrame,
    max_failure_pct: float = runs.MAX_FAILURE_PCT,
) -> DataFrame:
    """Build one notification per alarm episode and one per failed check of a job run."""
    episodes = alarm_episodes(points, rules)
    metric_notifications = episodes.select(
        F.lit("metric"), "alarm_name", "metric_namespace", "raised_at"
    )
    failed_checks = F.array(
        F.when(runs.is_failed(), "job_failed"),
        F.when(runs.is_publish_failure(), "publish_failed"),
        F.when(F.col("dq_score") < 100 - max_failure_pct, "low_quality"),
    )
    run_notifications = run_log.select(
        F.lit("run"),
        F.explode(F.array_compact(failed_checks)),
        "job_id",
        runs.ended_at(),
    )
    return metric_notifications.union(run_notifications).toDF(*NOTIFICATION_COLUMNS)
