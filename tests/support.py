"""Helpers for building and comparing rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from custview.plans.sql import statement
from custview.sources.tables import SCHEMAS, table_path


def timestamp_at(hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` hours after 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
            )
        return pa.table(conn.sql(statement(name)))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point values only."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(data) if isinstance(data, DataFrame | pa.Table) else data,
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> list[str]:
    return [
        (
            f"{value:.9g}"
            if isinstance(value, float)
            else str(value) + "?" * (value is None)
        )
        for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
