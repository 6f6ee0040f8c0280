"""Spark session setup. The default settings only tune performance and don't affect results."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext, cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job runs hundreds of stages, but the codegen cache holds only 100 entries by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("custview").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def once_per_context(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expression builder per SparkContext. Expressions live in the JVM, so a restart needs new ones."""

    @lru_cache
    def build_for_context(_context: SparkContext, *args: Hashable) -> T:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return build_for_context(SparkContext.getOrCreate(), *args)

    return wrapper


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
