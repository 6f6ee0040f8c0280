"""Column expressions for finding regex matches with their offsets and context, and for redacting spans.

Spark's functions return matches without their offsets, and indexing into a string takes time linear in the index.
Offsets are therefore computed from the lengths of the matches and the gaps between them, which stays efficient for
long texts with many matches.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from custview.llm.documents import evaluate_once

CONTEXT_CHARS = 40

_BLOCK_SIZE = 256


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex, which must never match the empty string.

    Each match has ``start`` and ``end`` (0-based code point offsets, end exclusive), its ``value``, and up to
    ``CONTEXT_CHARS`` characters of context ``before`` and ``after`` it, truncated at the adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            _running_totals(segment_lengths, add),
            lambda end, index: F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = evaluate_once(
            F.split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty
    )


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span with its ``kind`` in brackets, merging overlaps. Spans must be sorted by ``start``."""

    def replace_spans(
        sorted_spans: Column, max_ends: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def redact_if_needed(sorted_spans: Column) -> Column:
        inputs = F.struct(
            _running_totals(sorted_spans["end"], F.greatest).alias("reach"),
            F.split(text, "").alias("characters"),
        )
        redacted_text = evaluate_once(
            inputs,
            lambda fields: replace_spans(
                sorted_spans, fields["reach"], fields["characters"]
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted_text).otherwise(text)

    return evaluate_once(spans, redact_if_needed)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    items = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(items, ",")


def _running_totals(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan over a non-empty array of counts. Runs in blocks because each append copies the array."""

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(items: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(items), F.lit(_BLOCK_SIZE)),
            lambda start: F.slice(items, start, _BLOCK_SIZE),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        prefix_totals = F.slice(scan(block_totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                prefix_totals,
                lambda block, initial: F.slice(scan(block, initial), 2, _BLOCK_SIZE),
            )
        )

    return evaluate_once(evaluate_once(values, split_into_blocks), scan_blocks)
