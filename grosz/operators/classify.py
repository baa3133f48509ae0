"""Naive Bayes over the distinct words of descriptions, with Spark's own features and classifier.

Training is one aggregate over the labelled rows.  The model is a table of
labels by hashed tokens, at most ``FEATURES`` numbers for each label, so rows
are scored where they lie.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grosz.functions.text import words

FEATURES = 1 << 16
SMOOTHING = 0.01  # most words occur with few labels, so unseen pairs get little weight


def feature_tokens(description: Column, type_id: Column, amount: Column) -> Column:
    """Distinct description words plus a token for the type and one for the amount's sign and size."""
    magnitude = F.when(amount.isNull(), F.lit("none")).otherwise(
        F.concat(
            F.when(amount < 0, F.lit("-")).otherwise(F.lit("+")),
            F.floor(F.log10(F.abs(amount.cast("double")) + F.lit(1.0))).cast("string"),
        )
    )
    extra = F.array(
        F.concat(F.lit("\u0001type:"), F.coalesce(type_id.cast("string"), F.lit("none"))),
        F.concat(F.lit("\u0001amount:"), magnitude),
    )
    return F.array_distinct(F.concat(F.coalesce(words(description), F.array().cast("array<string>")), extra))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit on rows of ``label`` (a string) and ``tokens``."""
    stages = [
        StringIndexer(inputCol="label", outputCol="_index"),
        HashingTF(inputCol="tokens", outputCol="_features", numFeatures=FEATURES, binary=True),
        NaiveBayes(
            smoothing=SMOOTHING,
            featuresCol="_features",
            labelCol="_index",
            probabilityCol="_probability",
            predictionCol="_best",
        ),
    ]
    return Pipeline(stages=stages).fit(labelled)


def predict(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted``, the likeliest label of the row's ``tokens``, and its probability ``confidence``."""
    labels = F.array(*map(F.lit, model.stages[0].labels))
    scored = model.transform(rows)
    return scored.select(
        *rows.columns,
        F.get(labels, F.col("_best").cast("int")).alias("predicted"),
        F.array_max(vector_to_array("_probability")).alias("confidence"),
    )
