"""Registry of the predefined queries by name, for the command line and Spark SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from custview.plans import (
    customers,
    estimates,
    intake,
    monitoring,
    publishing,
    quality,
    reports,
    sentiment,
    streams,
)
from custview.sources.tables import SCHEMAS, read_table

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in (
        intake,
        quality,
        customers,
        publishing,
        sentiment,
        reports,
        monitoring,
        streams,
        estimates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_description(name: str) -> str:
    """Return the summary line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def persists_tables(name: str) -> bool:
    """Return whether the query takes an ``out_dir`` in which it persists tables between runs."""
    return "out_dir" in inspect.signature(QUERIES[name]).parameters


def register_views(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Register input tables and query results as temporary views of the same names, for use in ``spark.sql``."""
    for name in names:
        df = (
            read_table(spark, data_dir, name)
            if name in SCHEMAS
            else QUERIES[name](spark, data_dir)
        )
        df.createOrReplaceTempView(name)
