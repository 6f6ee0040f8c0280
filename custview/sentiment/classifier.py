"""A sentiment classifier trained on manual labels, as an alternative to the hosted model.

It uses multinomial naive Bayes with feature hashing, which bounds the model size without limiting
the vocabulary. Training takes two aggregations over the labelled data rather than many iterations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custview.frames import create_grid_df
from custview.sentiment.labels import DEFINITE_LABELS, UNKNOWN, Scorer
from custview.sinks.tables import VersionedFolder

NUM_HASH_FEATURES = 2**17

# Matches a word or an emoji/symbol. A negation forms one token with the next word, so "not bad" differs from "bad".
_TOKEN_PATTERN = r"(?:(?:not|no|never|neither|nor|hardly)\s+)?\p{L}+|\p{So}"


def train(labelled_df: DataFrame) -> PipelineModel | None:
    """Train a model to predict ``actual`` from ``feedback``; return None if the input is empty."""
    if labelled_df.isEmpty():
        return None
    # Add each label's name as a training example, so every class is present even if the data lacks one.
    seed_examples = create_grid_df(
        labelled_df.sparkSession, actual=DEFINITE_LABELS
    ).withColumn("feedback", F.col("actual"))
    examples = _with_tokens(
        labelled_df.select("feedback", "actual").unionByName(seed_examples)
    )
    label_index = F.array_position(F.lit(list(DEFINITE_LABELS)), F.col("actual")) - 1
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="buckets",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    # Drop empty hash buckets, since smoothing over all of them would outweigh a small training set.
    selector = VarianceThresholdSelector(featuresCol="buckets", outputCol="features")
    pipeline = Pipeline(stages=[hashing_tf, selector, NaiveBayes()])
    return pipeline.fit(
        examples.select("tokens", label_index.cast("double").alias("label"))
    )


def save(model: PipelineModel | None, store: VersionedFolder) -> None:
    """Save the model as the store's latest version. Do nothing if ``model`` is None."""
    if model is not None:
        with store.new_version(full=True) as path:
            model.save(path)


def load(store: VersionedFolder) -> PipelineModel | None:
    """Load the latest model from the store; return None if no model has been saved."""
    versions = store.versions()
    return PipelineModel.load(versions[-1].path) if versions else None


def classify(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``sentiment`` and its probability as ``confidence``; these are Unknown and null if ``model`` is None."""
    if model is None:
        return df.withColumns(
            {"sentiment": F.lit(UNKNOWN), "confidence": F.lit(None).cast("double")}
        )
    return model.transform(_with_tokens(df)).select(
        *df.columns,
        F.get(F.lit(list(DEFINITE_LABELS)), F.col("prediction").cast("int")).alias(
            "sentiment"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def model_scorer(model: PipelineModel | None) -> Scorer:
    """Return a scorer that labels feedback with the given model."""
    return lambda df: classify(df, model).drop("confidence")


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the prediction count and the fraction where ``predicted`` equals ``actual``."""
    is_correct = F.col("predicted") == F.col("actual")
    return predictions.agg(
        F.count("*").alias("tested"), F.avg(is_correct.cast("double")).alias("accuracy")
    )


def _with_tokens(df: DataFrame) -> DataFrame:
    text = F.lower(F.coalesce("feedback", F.lit("")))
    return df.withColumn("tokens", F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0))
