"""Wrap any Python function that maps texts to labels as a scorer."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from custview.sentiment.labels import Scorer, normalize_label

BATCH_SIZE = 50

LabelTexts = Callable[[list[str]], Sequence[str | None] | None]


def batch_scorer(label_texts: LabelTexts, batch_size: int = BATCH_SIZE) -> Scorer:
    """Return a scorer that calls ``label_texts`` on the executors, with 1 to ``batch_size`` texts per call.

    Labels are matched to texts by position and may be free-form. A text without a label is Unknown
    and extra labels are ignored, so the row count is preserved.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["feedback"].to_pylist()
            labels: list[str | None] = []
            for start in range(0, len(texts), batch_size):
                chunk_size = min(batch_size, len(texts) - start)
                chunk_labels = label_texts(texts[start : start + chunk_size])
                labels += [
                    *(() if chunk_labels is None else chunk_labels),
                    *[None] * chunk_size,
                ][:chunk_size]
            yield batch.append_column("sentiment", pa.array(labels, pa.string()))

    def score(df: DataFrame) -> DataFrame:
        schema = StructType([*df.schema, StructField("sentiment", StringType())])
        return df.mapInArrow(label_batches, schema).withColumn(
            "sentiment", normalize_label(F.col("sentiment"))
        )

    return score
