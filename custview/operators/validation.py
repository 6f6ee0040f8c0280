"""Record validation rules for each feed, applied as column expressions.

Validation keeps every row and adds ``reasons`` (comma-separated error codes) and ``is_valid``. Each
parsed field keeps its original string in a ``raw_`` column; the typed value is null if and only if
that field is invalid. Other columns pass through. All functions also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.feeds import CUSTOMERS, FEEDBACK, PURCHASES, Feed
from custview.frames import with_columns_evaluated_once
from custview.functions.parsing import (
    parse_amount,
    parse_date,
    parse_id,
    parse_padded_id,
    parse_rating,
)
from custview.functions.text import has_text
from custview.session import once_per_context

RAW_COLUMNS = {
    "customer_id": "raw_id",
    "amount": "raw_amount",
    "purchase_date": "raw_date",
    "rating": "raw_rating",
}


@dataclass(frozen=True)
class ValidationRule:
    """Requires a column to parse successfully with ``parse``, or to be non-blank if no parser is given."""

    fault: str
    column: str
    parse: Callable[[Column], Column] | None = None

    def holds(self) -> Column:
        """True for parsed records that satisfy the rule; never null."""
        value = F.col(self.column)
        return value.isNotNull() if self.parse else has_text(value)


RULES = {
    CUSTOMERS: (
        ValidationRule("bad_id", "customer_id", parse_padded_id),
        ValidationRule("bad_name", "customer_name"),
        ValidationRule("bad_city", "city"),
    ),
    PURCHASES: (
        ValidationRule("bad_id", "customer_id", parse_id),
        ValidationRule("bad_amount", "amount", parse_amount),
        ValidationRule("bad_product", "product"),
        ValidationRule("bad_date", "purchase_date", parse_date),
    ),
    FEEDBACK: (
        ValidationRule("bad_id", "customer_id", parse_id),
        ValidationRule("bad_rating", "rating", parse_rating),
        ValidationRule("bad_feedback", "feedback"),
    ),
}


def validate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed's records into typed columns and add the validation result and failure reasons."""
    typed = records.withColumnsRenamed(RAW_COLUMNS).withColumns(_typed_values(feed))
    return typed.withColumns(
        {"is_valid": _is_valid(feed), "reasons": _failure_reasons(feed)}
    )


def validate_mixed_records(records: DataFrame) -> DataFrame:
    """Validate records from all feeds in one pass, selecting each record's rules by its ``feed`` column."""
    typed = with_columns_evaluated_once(
        records.withColumnsRenamed(RAW_COLUMNS), _mixed_typed_values()
    )
    reasons = F.coalesce(
        *[F.when(F.col("feed") == feed.name, _failure_reasons(feed)) for feed in RULES]
    )
    return typed.withColumn("reasons", reasons).withColumn(
        "is_valid", F.col("reasons") == ""
    )


def filter_valid_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the parsed records that pass every validation rule."""
    return with_columns_evaluated_once(
        records.withColumnsRenamed(RAW_COLUMNS), _typed_values(feed)
    ).where(_is_valid(feed))


# Building an expression takes hundreds of JVM calls, so the helpers below cache their results.
@once_per_context
def _typed_values(feed: Feed) -> dict[str, Column]:
    return {
        rule.column: rule.parse(F.col(RAW_COLUMNS[rule.column]))
        for rule in RULES[feed]
        if rule.parse
    }


@once_per_context
def _mixed_typed_values() -> dict[str, Column]:
    """Build the parsing expression for each column across all feeds.

    Rules shared by several feeds are deduplicated to keep the generated code small enough to compile efficiently.
    """
    branches_by_column: dict[str, list[Column]] = {}
    for rule in dict.fromkeys(
        rule for rules in RULES.values() for rule in rules if rule.parse
    ):
        applies = F.col("feed").isin(
            [feed.name for feed, rules in RULES.items() if rule in rules]
        )
        branches_by_column.setdefault(rule.column, []).append(
            F.when(applies, rule.parse(F.col(RAW_COLUMNS[rule.column])))
        )
    return {
        column: F.coalesce(*branches) for column, branches in branches_by_column.items()
    }


@once_per_context
def _is_valid(feed: Feed) -> Column:
    return reduce(and_, (rule.holds() for rule in RULES[feed]))


@once_per_context
def _failure_reasons(feed: Feed) -> Column:
    return F.concat_ws(
        ",", *[F.when(~rule.holds(), rule.fault) for rule in RULES[feed]]
    )
