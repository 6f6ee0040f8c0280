"""General DataFrame helpers: literal DataFrames, unions by name and single evaluation of column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def as_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_single_row_df(
    spark: SparkSession, schema: StructType | str, **values: object
) -> DataFrame:
    """Create a single-row DataFrame of literals; columns without a value are null."""
    columns = [
        F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in as_struct_type(schema)
    ]
    return spark.range(1, numPartitions=1).select(columns)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_struct = F.lit(None).cast(as_struct_type(schema))
    return spark.range(1).select(null_struct.alias("row")).select("row.*").limit(0)


def create_grid_df(spark: SparkSession, **dimensions: Sequence[object]) -> DataFrame:
    """Create the Cartesian product of small lists of dimension values, so reports can include empty groups."""
    df = spark.range(1, numPartitions=1).select()
    for name, values in dimensions.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df


def stacked(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns that are evaluated once per row, regardless of how they are used downstream.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection.
    Filters on generator output are not pushed down, so the columns are emitted by a single-row generator.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(values)))
