"""Metric expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact decimal sum of amounts or subtotals, or 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double") * 100, denominator.cast("double"))


def quality_score(valid_count: Column, invalid_count: Column) -> Column:
    """Return the percentage of valid records, or 0 if there are no records."""
    return zero_if_null(percent(valid_count, valid_count + invalid_count))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")
