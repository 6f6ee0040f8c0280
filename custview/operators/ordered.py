"""Skew-resistant running aggregates over ordered rows.

A plain window sorts each group in a single task, which stalls when one job name or object key has
a large share of the rows. This module first partitions the rows into *ranges* of about equal size
by group and sort key. Windows run within each range, and groups that span several ranges then
merge in the partial aggregates of their other ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from custview.functions.measures import zero_if_null
from custview.workspace import stage

_RANGE = "_range"
_POSITION = "_place"
_RANGE_SUMMARY = "_piece"
_CARRY_IN = "_carried"
_BLOCK = "_block"

# Evaluates an aggregate over either a whole range or a window frame.
WindowApplier = Callable[[Column], Column]
# F.asc or F.desc.
SortDirection = Callable[[Column | str], Column]


class RunningAggregate(NamedTuple):
    """A running aggregate that can be computed from per-range partial aggregates.

    Attributes:
        summarise: Computes the partial aggregate of consecutive rows within one range.
        carry: Computes the carry-in value from the partial aggregates in a window of whole ranges.
        combine: Merges the carry-in value, if any, with a row's running partial aggregate within its range.
    """

    summarise: Callable[[WindowApplier], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def of(
        cls,
        value: Column,
        agg_func: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> RunningAggregate:
        """Build a running aggregate from a function that can also merge its own partial results, such as sum or max."""
        return cls(
            lambda over: over(agg_func(value)),
            lambda partials, window: agg_func(partials).over(window),
            combine,
        )


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum that is 0 when there are no values."""
    return RunningAggregate.of(
        value,
        F.sum,
        lambda carry_in, partial: zero_if_null(carry_in) + zero_if_null(partial),
    )


def running_count(condition: Column) -> RunningAggregate:
    """Return a running count of the rows that meet the condition."""
    return running_sum(condition.cast("bigint"))


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum that ignores nulls."""
    return RunningAggregate.of(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum that ignores nulls."""
    return RunningAggregate.of(value, F.min, F.least)


def running_streak(condition: Column) -> RunningAggregate:
    """Return a running count of the rows since the last one that didn't meet the condition.

    Only supports looking back, and requires rows partitioned with ``numbered=True``.
    """

    def summarise(over: WindowApplier) -> Column:
        last_break = over(F.max(F.when(~condition.eqNullSafe(True), F.col(_POSITION))))
        return F.struct(
            over(F.count("*")).alias("rows"),
            (over(F.max(_POSITION)) - last_break).alias("since_break"),
        )

    def carry(partial: Column, window: WindowSpec) -> Column:
        row_offset = zero_if_null(F.sum(partial["rows"]).over(window))
        return row_offset - zero_if_null(
            F.max(row_offset + partial["rows"] - partial["since_break"]).over(window)
        )

    return RunningAggregate(
        summarise,
        carry,
        lambda carry_in, partial: F.coalesce(
            partial.since_break, zero_if_null(carry_in) + partial.rows
        ),
    )


def partition_by_range(
    df: DataFrame,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    numbered: bool = False,
) -> OrderedRows:
    """Range-partition rows for running aggregates, grouped on ``by`` and sorted ascending on ``order``.

    Rows that tie on ``order`` cannot be split across ranges, so it should end in a unique column.
    The result is staged because Spark would otherwise resample the boundaries on each evaluation.
    Streaks require ``numbered=True``, which numbers the rows within each range at the cost of a sort.
    """
    partitioned = df.repartitionByRange(*by, *order)
    if numbered:
        partitioned = partitioned.sortWithinPartitions(*by, *order).withColumn(
            _POSITION, F.monotonically_increasing_id()
        )
    partitioned = stage(partitioned.withColumn(_RANGE, F.spark_partition_id()))
    return OrderedRows(partitioned, by, order, ranges=len(partitioned.inputFiles()))


@dataclass(frozen=True)
class OrderedRows:
    """Range-partitioned rows from ``partition_by_range``, with any running aggregates added so far."""

    ranged: DataFrame
    by: Sequence[str]
    order: Sequence[Column | str]
    ranges: int

    def looking_back(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add a column per aggregate, computed over the group's rows up to and including the current row."""
        return self.looking_both_ways(back=aggregates, ahead={})

    def looking_ahead(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add a column per aggregate, computed over the current row and the group's following rows."""
        return self.looking_both_ways(back={}, ahead=aggregates)

    def looking_both_ways(
        self,
        *,
        back: Mapping[str, RunningAggregate],
        ahead: Mapping[str, RunningAggregate],
    ) -> OrderedRows:
        """Add aggregates in both directions using one shuffle of the rows and one table of carry-in values."""
        aggregates = [(*item, F.asc) for item in back.items()] + [
            (*item, F.desc) for item in ahead.items()
        ]
        partial_columns = {
            name: agg.summarise(self._within_range(direction))
            for name, agg, direction in aggregates
        }
        final_columns = {
            name: agg.combine(F.col(_CARRY_IN)[name], F.col(name))
            for name, agg, _ in aggregates
        }
        # The window's default hash partitioning would assign several ranges to some tasks.
        one_range_per_task = (
            self.ranged.repartitionById(self.ranges, _RANGE)
            if self.ranges > 1
            else self.ranged
        )
        with_aggregates = (
            one_range_per_task.withColumns(
                {**partial_columns, _RANGE_SUMMARY: self._piece()}
            )
            .join(F.broadcast(self._carried(aggregates)), _RANGE_SUMMARY, "left")
            .withColumns(final_columns)
            .drop(_RANGE_SUMMARY, _CARRY_IN)
        )
        return replace(self, ranged=with_aggregates)

    def rows(self) -> DataFrame:
        """Return the original rows with the aggregates added so far."""
        return self.ranged.drop(_RANGE, _POSITION)

    def _within_range(self, direction: SortDirection) -> WindowApplier:
        window = Window.partitionBy(*self.by, _RANGE).orderBy(
            *map(direction, self.order)
        )
        return lambda expr: expr.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def _carried(
        self, aggregates: Sequence[tuple[str, RunningAggregate, SortDirection]]
    ) -> DataFrame:
        """Compute the carry-in values for each group and range from the group's other ranges.

        Only one group can cross each boundary, so there are at most two rows per shuffle partition.
        """
        group_window = Window.partitionBy(*self.by)
        preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_ins = [
            agg.carry(F.col(name), preceding.orderBy(direction(_RANGE))).alias(name)
            for name, agg, direction in aggregates
        ]
        spans_ranges = F.count("*").over(group_window) > 1
        return (
            self.ranged.groupBy(*self.by, _RANGE)
            .agg(
                *[
                    agg.summarise(lambda expr: expr).alias(name)
                    for name, agg, _ in aggregates
                ]
            )
            .select(
                self._piece().alias(_RANGE_SUMMARY),
                F.struct(*carry_ins).alias(_CARRY_IN),
                spans_ranges.alias("is_cut"),
            )
            .where("is_cut")
            .drop("is_cut")
        )

    def _piece(self) -> Column:
        """Return the join key for a group's rows within one range. Using a struct makes the join null-safe."""
        return F.struct(*self.by, _RANGE)


def with_trailing_mean(
    df: DataFrame,
    *,
    by: Sequence[str],
    position: str,
    value: str,
    length: int,
    name: str,
    block_rows: int = 1_000,
) -> DataFrame:
    """Add the mean of ``value`` over up to ``length`` preceding rows; null for a group's first row.

    ``position`` must number each group's rows without gaps. Rows are processed in overlapping
    blocks, each of which includes a copy of the last rows of the previous block.
    """
    block_rows = max(block_rows, length)
    primary_block = F.floor(F.col(position) / block_rows)
    last_dependent_block = F.floor((F.col(position) + length) / block_rows)
    trailing_window = (
        Window.partitionBy(*by, _BLOCK).orderBy(position).rowsBetween(-length, -1)
    )
    return (
        df.withColumn(
            _BLOCK, F.explode(F.sequence(primary_block, last_dependent_block))
        )
        .withColumn(name, F.avg(value).over(trailing_window))
        .where(F.col(_BLOCK) == primary_block)
        .drop(_BLOCK)
    )
