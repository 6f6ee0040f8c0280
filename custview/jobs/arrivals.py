"""Validator entry point: process file-arrival notifications, load the zones and emit failure metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from custview.jobs.lake import Lake
from custview.jobs.metrics import emit_metrics
from custview.operators import notices
from custview.workspace import stage


def handle_notices(
    events_df: DataFrame, uploads_df: DataFrame, lake: Lake
) -> DataFrame:
    """Load the files referenced by notifications into the lake, emit metrics and return a response per entry.

    Processing is idempotent: each file is loaded once and each entry's metrics are stored once, even
    with duplicate notifications. Notifications can therefore arrive out of order, and batches can be replayed.
    """
    responses_df = stage(
        notices.process_notifications(events_df, uploads_df, lake.validate)
    )
    emit_metrics(
        notices.notification_metrics(responses_df), lake.notice_metrics.insert_new
    )
    return responses_df
