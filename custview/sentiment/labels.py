"""Sentiment labels, the scorer interface, and scorer evaluation against ground truth labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custview.frames import create_grid_df
from custview.functions.text import has_text

POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"
UNKNOWN = "Unknown"
# In order of precedence.
DEFINITE_LABELS = (POSITIVE, NEGATIVE, NEUTRAL)
LABELS = (*DEFINITE_LABELS, UNKNOWN)

# A scorer preserves every row and adds a ``sentiment`` column (one of LABELS) derived from ``feedback``.
Scorer = Callable[[DataFrame], DataFrame]


def normalize_label(answer: Column) -> Column:
    """Return the highest-precedence label found in a free-form answer (case-insensitive), or Unknown."""
    lowered = F.lower(answer)
    label_matches = [
        F.when(lowered.contains(label.lower()), label) for label in DEFINITE_LABELS
    ]
    return F.coalesce(*label_matches, F.lit(UNKNOWN))


def filter_usable_labels(ground_truth_df: DataFrame) -> DataFrame:
    """Keep rows with feedback text and a definite label, and rename ``sentiment`` to ``actual``."""
    usable_df = ground_truth_df.where(
        F.col("sentiment").isin(*DEFINITE_LABELS) & has_text(F.col("feedback"))
    )
    return usable_df.withColumnRenamed("sentiment", "actual")


def build_confusion_matrix(ground_truth_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Count each (actual, predicted) label pair. On the diagonal, the share columns are recall and precision."""
    all_pairs_df = create_grid_df(
        ground_truth_df.sparkSession, actual=DEFINITE_LABELS, predicted=LABELS
    )
    scored_df = scorer(filter_usable_labels(ground_truth_df))
    observed_pairs_df = scored_df.select(
        "actual", F.col("sentiment").alias("predicted"), F.lit(1).alias("seen")
    )
    counts_df = (
        observed_pairs_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .groupBy("actual", "predicted")
        .agg(F.count("seen").alias("texts"))
    )
    return counts_df.withColumns(
        {
            f"share_of_{label_col}": F.try_divide(
                "texts", F.sum("texts").over(Window.partitionBy(label_col))
            )
            for label_col in ("actual", "predicted")
        }
    )
