"""Sample the sources of a corpus to match target weights, with exact word counts.

Each source gets a word budget and is repeated for as many full epochs as fit in it. To fill the remainder, its
documents are range-partitioned and sorted by a hash of their id, and selected until their cumulative size reaches the
remainder. This cutoff may fall inside a document. Each source is spread over as many tasks as its size requires, and
even the list of sources is never processed in a single task.

A null source is treated as a separate source, and null text has zero words. Rows are deduplicated by id, and rows with
a null id are dropped. The result is deterministic for a given seed, regardless of input partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.frames import unique_column_name
from custview.llm.documents import (
    WHITE_SPACE,
    select_docs_with_id,
    deduplicate_by_id,
    text_or_empty,
)
from custview.operators.ordered import partition_by_range, running_count, running_sum
from custview.operators.skew import skew_aware_join
from custview.workspace import stage

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD = f"[^{WHITE_SPACE}]+"
_WORD_END = f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources. A weight of 0 excludes a source."""
    _validate_weights([*weights.values(), default])

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(float(default)))
        )

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = partition_by_range(
            sources, by=[], order=[F.isnull("source"), "source"]
        )
        ranked = ordered.looking_back(place=running_count(F.lit(True))).rows()
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        ).drop("place")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan produced by ``plan_mix``."""

    docs: DataFrame
    sized: DataFrame
    budgets: DataFrame

    def amounts(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        sampled_words = F.col("epochs") * F.col("size") + _words_in_last_epoch()
        return self._with_budgets().select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with the input columns and one row per sampled copy of a document.

        At most one row per source is truncated, after the word that fills the budget; its ``n_chars`` is recomputed if
        that column exists. Documents with no words are dropped. Sampling depends only on a row's id and its source's
        cutoff, so no text is shuffled as long as the list of sources is small enough to broadcast.
        """
        is_cutoff_doc = (F.col("words_before") <= F.col("remainder")) & (
            F.col("remainder") < F.col("words_so_far")
        )
        cutoff_col = unique_column_name(self.docs, "cut")
        copy_col = unique_column_name(self.docs, "copy")
        key_col = unique_column_name(self.docs, "source_key")
        cutoff_struct = F.struct(
            "epochs",
            "seed",
            "draw",
            "doc_id",
            _words_in_last_epoch().cast("int").alias("words"),
        )
        cutoffs = stage(
            self._with_budgets()
            .where(is_cutoff_doc)
            .select(F.col("source_key").alias(key_col), cutoff_struct.alias(cutoff_col))
        )

        cutoff = F.col(cutoff_col)
        doc_id = F.col("doc_id").cast("bigint")
        precedes_cutoff = F.array(
            _sampling_hash(doc_id, cutoff["seed"]), doc_id
        ) < F.array(cutoff["draw"], cutoff["doc_id"])
        has_partial_copy = (doc_id == cutoff["doc_id"]) & (cutoff["words"] > 0)
        n_copies = (
            cutoff["epochs"] + (precedes_cutoff | has_partial_copy).cast("int")
        ).cast("int")
        is_partial = has_partial_copy & (F.col(copy_col) > cutoff["epochs"])
        truncated_text = F.array_join(
            F.slice(F.split("text", _WORD_END), 1, cutoff["words"]), ""
        )

        non_empty_docs = deduplicate_by_id(self.docs).where(
            doc_id.isNotNull() & F.col("text").rlike(_WORD)
        )
        mixed = (
            skew_aware_join(
                non_empty_docs.withColumn(key_col, _source_key()),
                cutoffs,
                [key_col],
                spread_by=["doc_id"],
            )
            .withColumn(
                copy_col,
                F.explode(F.when(n_copies > 0, F.sequence(F.lit(1), n_copies))),
            )
            .withColumn(
                "text", F.when(is_partial, truncated_text).otherwise(F.col("text"))
            )
        )
        if "n_chars" in self.docs.columns:
            text_length = F.length("text").cast(self.docs.schema["n_chars"].dataType)
            mixed = mixed.withColumn(
                "n_chars", F.when(is_partial, text_length).otherwise(F.col("n_chars"))
            )
        return mixed.drop(key_col, cutoff_col, copy_col)

    def _with_budgets(self) -> DataFrame:
        return skew_aware_join(
            self.sized, self.budgets, ["source_key"], spread_by=["doc_id"]
        )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Compute how many words to sample from each document.

    Args:
        docs: Documents with a ``source`` column. Words are delimited by ASCII whitespace and counted over the full text.
        weighting: Function that assigns a weight to each source.
        share: Target size of the mix, as a multiple of the corpus word count.
        max_epochs: Caps each source's target at this multiple of its size. The excess is redistributed to the other
            sources by weight; if all sources reach their cap, the mix is smaller than requested.
        seed: Seed for sampling the documents of the final, partial epoch.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs can't be negative")
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("bigint")
    doc_sizes = stage(
        select_docs_with_id(
            docs, source=F.col("source").cast("string"), size=word_count
        ).distinct()
    )
    sources = stage(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    budgets = _compute_source_budgets(stage(weighting(sources)), share, max_epochs)

    hashed = doc_sizes.withColumns(
        {"seed": F.lit(seed), "draw": _sampling_hash(F.col("doc_id"), F.lit(seed))}
    )
    ordered = partition_by_range(hashed, by=["source"], order=["draw", "doc_id"])
    cumulative = ordered.looking_back(words_so_far=running_sum(F.col("size"))).rows()
    doc_offsets = cumulative.withColumns(
        {
            "words_before": F.col("words_so_far") - F.col("size"),
            "source_key": _source_key(),
        }
    )
    return MixPlan(docs, doc_offsets, stage(budgets))


def _compute_source_budgets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target by water-filling, and split it into full epochs and a remainder in words.

    A target is the minimum of the source's cap and its weight times a common scale factor. Sources reach their caps in
    order of cap / weight. Each source gives a candidate scale, assuming that only the sources before it are capped. No
    candidate exceeds the true scale and one equals it, so the true scale is their maximum.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    source_size = F.col("source_size")
    total_words, total_weight = sources.agg(F.sum(source_size), F.sum(weight)).first()
    scale = 0.0
    if total_words and total_weight:
        ordered = partition_by_range(
            sources.where(weight > 0), by=[], order=[cap / weight, "source"]
        )
        cumulative = ordered.looking_back(
            limits=running_sum(cap), weights=running_sum(weight)
        ).rows()
        candidate_scale = F.try_divide(
            share * total_words - (F.col("limits") - cap),
            total_weight - (F.col("weights") - weight),
        )
        scale = cumulative.agg(F.max(candidate_scale)).first()[0]
    target = F.least(cap, weight * scale)
    budget = F.least(F.round(target).cast("bigint"), F.floor(cap))
    divisor = F.greatest(source_size, F.lit(1))
    return sources.select(
        _source_key().alias("source_key"),
        source_size,
        target.alias("target"),
        F.call_function("div", budget, divisor).alias("epochs"),
        (budget % divisor).alias("remainder"),
    )


def _source_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _sampling_hash(doc_id: Column, seed: Column) -> Column:
    return F.xxhash64(seed, doc_id)


def _words_in_last_epoch() -> Column:
    return F.greatest(
        F.lit(0), F.least(F.col("size"), F.col("remainder") - F.col("words_before"))
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("there has to be a weight, and none can be negative")
