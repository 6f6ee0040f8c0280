"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_dicts, create_df

SYLLABLES = "ka lo mi ne ru sa ti vo ben dal for gus hem pir zun".split()
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "\x00", "é😀 漢字", "a" * 5_000, "ab" * 900]
# Names of the intermediate and output columns used by the operators.
CONFLICTING_COLUMN_NAMES = """
    anchor bitmap block bucket candidates class_id copy count cut data decoded digest draw epochs fingerprint group host
    id is_target keep_id kept n_bytes path paths payload rank rows score seed size source_key spans start target
    token_ids weight _lane _range
""".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate synthetic text. Texts from different seeds share many words but no word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and sources assigned round-robin."""
    rows = [
        (
            doc_id,
            text,
            sources[doc_id % len(sources)],
            None if text is None else len(text),
        )
        for doc_id, text in enumerate(texts)
    ]
    return create_df(
        spark, "doc_id bigint, text string, source string, n_chars bigint", rows
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return df.withColumns({name: F.lit("clutter") for name in CONFLICTING_COLUMN_NAMES})


def with_duplicate_and_null_ids(docs: DataFrame) -> DataFrame:
    """Append two copies of the first document: one with the same ID and one with a null ID."""
    first_doc = docs.where(F.col("doc_id") == 0)
    return docs.union(first_doc).union(
        first_doc.withColumn("doc_id", F.lit(None).cast("bigint"))
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, dict]:
    return {row[id_col]: row for row in collect_dicts(df)}


def load_document_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}
