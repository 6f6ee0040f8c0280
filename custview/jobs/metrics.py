"""Sending metric points."""

from __future__ import annotations

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


def emit_metrics(points: DataFrame, write: Callable[[DataFrame], object]) -> None:
    """Write metric points. Monitoring must not take the monitored job down, so a failure is only logged."""
    try:
        write(points)
    except (Py4JJavaError, PySparkException):
        logger.exception("metric points could not be written")
