"""Parse the hosted model's call log, match replies to input texts, and validate their alignment.

Each call has ``call_id``, ``called_at``, the input rows in ``batch_rows`` and the raw ``response_body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.frames import with_columns_evaluated_once
from custview.functions.measures import zero_if_null
from custview.functions.parsing import parse_id
from custview.functions.payloads import json_member, json_string
from custview.functions.text import has_text, trimmed
from custview.sentiment.labels import DEFINITE_LABELS, UNKNOWN, normalize_label


def with_reply_lines(calls_df: DataFrame) -> DataFrame:
    """Add ``lines``: the reply split on newlines, or null if the response body has no usable text."""
    reply = F.col("reply")
    parsed_df = calls_df.withColumn(
        "reply", json_member(F.col("response_body"), "text")
    )
    parsed_df = parsed_df.withColumn("reply", json_string(reply))
    return with_columns_evaluated_once(
        parsed_df, {"lines": F.when(has_text(reply), F.split(trimmed(reply), "\n"))}
    ).drop("reply")


def pair_texts_with_replies(calls_df: DataFrame) -> DataFrame:
    """Explode ``batch_rows`` into ``row``, adding the reply line at the same position and its label."""
    return (
        calls_df.select("*", F.posexplode("batch_rows").alias("place", "row"))
        .withColumns(
            {"line_no": F.col("place") + 1, "reply_line": F.get("lines", "place")}
        )
        .withColumn("sentiment", normalize_label(F.col("reply_line")))
    )


def parse_replies(calls_df: DataFrame) -> DataFrame:
    """Return every input text of each distinct call with its label, or Unknown if its reply line is missing."""
    paired_df = pair_texts_with_replies(with_reply_lines(_deduplicate_calls(calls_df)))
    return paired_df.select("call_id", "line_no", "row.*", "reply_line", "sentiment")


def audit_replies(calls_df: DataFrame) -> DataFrame:
    """Report for each call whether the reply has exactly one line per input text."""
    sent_count = _array_size_or_zero("batch_rows")
    received_count = _array_size_or_zero("lines")
    unknown_rows = F.filter(
        "batch_rows",
        lambda _row, index: normalize_label(F.get("lines", index)) == UNKNOWN,
    )
    outcome = (
        F.when(sent_count == 0, "no_request")
        .when(received_count == 0, "no_reply")
        .when(received_count < sent_count, "short")
        .when(received_count > sent_count, "long")
        .otherwise("aligned")
    )
    return with_reply_lines(_deduplicate_calls(calls_df)).select(
        "call_id",
        "called_at",
        sent_count.alias("sent_rows"),
        received_count.alias("reply_lines"),
        _array_size_or_zero(unknown_rows).alias("unknown_rows"),
        outcome.alias("outcome"),
    )


def aligned_answers(calls_df: DataFrame) -> DataFrame:
    """Return texts and labels from calls with one reply line per text. Other replies may be misaligned."""
    aligned_df = with_reply_lines(calls_df).where(
        _array_size_or_zero("batch_rows") == _array_size_or_zero("lines")
    )
    return pair_texts_with_replies(aligned_df).select(
        "call_id", "called_at", "line_no", "row.*", "sentiment"
    )


def trusted_answers(calls_df: DataFrame) -> DataFrame:
    """Return the definite labels for non-null feedback from deduplicated, aligned calls."""
    answers_df = aligned_answers(_deduplicate_calls(calls_df))
    return answers_df.where(
        (F.col("sentiment") != UNKNOWN) & F.col("feedback").isNotNull()
    )


def attach_latest_labels(feedback_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Left join curated feedback to its latest trusted label on customer ID and exact feedback text."""
    latest_labels_df = (
        trusted_answers(calls_df)
        .groupBy(parse_id(F.col("customer_id")).alias("customer_id"), "feedback")
        .agg(
            F.max(F.struct("called_at", "call_id", "line_no", "sentiment")).alias(
                "answer"
            )
        )
    )
    return feedback_df.join(
        latest_labels_df, ["customer_id", "feedback"], "left"
    ).select(
        "customer_id",
        "feedback",
        F.coalesce("answer.sentiment", F.lit(UNKNOWN)).alias("sentiment"),
        "answer.call_id",
        F.col("answer").isNull().alias("needs_scoring"),
    )


def unstable_labels(calls_df: DataFrame) -> DataFrame:
    """Return texts with conflicting trusted labels, along with the most frequent label and its share."""
    count_cols = {label: f"{label.lower()}_count" for label in DEFINITE_LABELS}
    grouped = trusted_answers(calls_df).groupBy("feedback")
    counts_df = grouped.agg(
        *[
            F.count_if(F.col("sentiment") == label).alias(name)
            for label, name in count_cols.items()
        ]
    )
    max_count = F.greatest(*count_cols.values())
    total = sum(map(F.col, count_cols.values()))
    majority = F.coalesce(
        *[F.when(F.col(name) == max_count, label) for label, name in count_cols.items()]
    )
    return counts_df.where(max_count < total).withColumns(
        {"majority": majority, "agreement": max_count / total}
    )


def _deduplicate_calls(calls_df: DataFrame) -> DataFrame:
    """Keep one row per ``call_id``. Duplicates are identical, so it doesn't matter which is kept."""
    return calls_df.dropDuplicates(["call_id"])


def _array_size_or_zero(array_col: Column | str) -> Column:
    return zero_if_null(F.array_size(array_col))
