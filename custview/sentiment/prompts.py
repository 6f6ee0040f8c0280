"""Batch feedback into prompts of bounded size for a hosted language model."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custview.sentiment.batch import BATCH_SIZE

# Prompt instruction and generation parameters for the hosted model.
INSTRUCTION = "Classify sentiment (Positive / Negative / Neutral) for each line:"
MAX_TOKENS = 200
TEMPERATURE = 0.3

# Only the last batch in each bucket can be partial.
_BATCHES_PER_BUCKET = 20


def prompt_line(text: Column) -> Column:
    """Format text as a single-line list item. An embedded line break would misalign all later answers."""
    return F.concat(F.lit("- "), F.regexp_replace(text, r"[\r\n]", " "))


def build_prompt_batches(
    feedback_df: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return one row per batch with ``batch_id``, ``batch_rows`` (in prompt order) and ``prompt``.

    ``feedback_df`` must have distinct rows. It is counted first, so it should be materialized. Rows are
    hashed into small buckets and numbered within each, which avoids a global sort and makes the
    batches deterministic.
    """
    num_buckets = max(
        1, math.ceil(feedback_df.count() / (batch_size * _BATCHES_PER_BUCKET))
    )
    row_index = F.row_number().over(Window.partitionBy("bucket").orderBy("row")) - 1
    lines = F.transform(
        "batch_rows.feedback", lambda text: F.concat(prompt_line(text), F.lit("\n"))
    )
    prompt = F.concat(F.lit(f"{INSTRUCTION}\n\n"), F.array_join(lines, "", "- \n"))
    return (
        feedback_df.select(
            F.struct("*").alias("row"),
            F.pmod(F.xxhash64("*"), F.lit(num_buckets)).alias("bucket"),
        )
        .withColumn(
            "batch_id",
            F.floor(row_index / batch_size) * num_buckets + F.col("bucket") + 1,
        )
        .groupBy("bucket", "batch_id")
        .agg(F.sort_array(F.collect_list("row")).alias("batch_rows"))
        .select("batch_id", "batch_rows", prompt.alias("prompt"))
    )


def request_fields() -> list[Column]:
    """Return the fields of the JSON request body for a batch."""
    return [
        F.col("prompt").alias("message"),
        F.lit(MAX_TOKENS).alias("max_tokens"),
        F.lit(TEMPERATURE).alias("temperature"),
    ]


def explode_batch_lines(batches_df: DataFrame) -> DataFrame:
    """Return one row per feedback with its batch and line number. ``prompt`` is set on the first line only."""
    return batches_df.select(
        "*", F.posexplode("batch_rows").alias("place", "row")
    ).select(
        "row.*",
        prompt_line(F.col("row.feedback")).alias("prompt_line"),
        "batch_id",
        (F.col("place") + 1).alias("line_no"),
        F.when(F.col("place") == 0, F.col("prompt")).alias("prompt"),
    )
