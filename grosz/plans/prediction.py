"""Filling in missing subcategories from descriptions, type and amount.

Facts with a real subcategory and a description that has a word train a
naive Bayes model; facts whose subcategory is NULL or the unknown sentinel
get a predicted subcategory and a confidence.  Facts whose id ends in 0 are
held out of training and scored, and the accuracy on them is stored next to
the predictions.  The ledger itself is never changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grosz.operators import classify
from grosz.schema import FACT, UNKNOWN_KEY
from grosz.sources.storage import fresh_dir, write_parquet

FEATURES = ("transaction_description", "id_trans_type", "transaction_value")


def _has_word(c: str) -> F.Column:
    """True when the text has at least one letter or digit."""
    return F.coalesce(F.col(c).rlike(r"[\p{L}\p{N}]"), F.lit(False))


def _with_tokens(facts: DataFrame) -> DataFrame:
    return facts.withColumn("tokens", classify.feature_tokens(*map(F.col, FEATURES)))


def predict_missing_subcategory(ledger, out_dir: str | None = None) -> DataFrame:
    """Write predictions for facts lacking a subcategory and the held-out accuracy; return predictions."""
    spark = ledger.spark
    out_dir = out_dir or fresh_dir(spark, "subcategory_predictions")
    facts = ledger[FACT].select("id_transaction", "transaction_date", "id_trans_subcat", *FEATURES)
    real = ledger["transaction_subcategory"].select("id_trans_subcat").where(F.col("id_trans_subcat") != UNKNOWN_KEY)
    with_word = facts.where(_has_word("transaction_description"))
    labelled = _with_tokens(with_word.join(real.distinct(), "id_trans_subcat", "left_semi"))
    labelled = labelled.withColumn("label", F.col("id_trans_subcat").cast("string"))
    held_out = F.col("id_transaction") % 10 == 0
    model = classify.train(labelled.where(~held_out).select("label", "tokens"))

    test = classify.predict(labelled.where(held_out).select("label", "tokens"), model)
    accuracy = test.agg(
        F.count(F.lit(1)).alias("held_out"), F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy")
    )
    write_parquet(accuracy, os.path.join(out_dir, "accuracy"))

    targets = with_word.where(F.col("id_trans_subcat").isNull() | (F.col("id_trans_subcat") == UNKNOWN_KEY))
    predictions = classify.predict(_with_tokens(targets), model).select(
        "id_transaction", "transaction_date", F.col("predicted").cast("bigint").alias("predicted_subcat"), "confidence"
    )
    write_parquet(predictions, os.path.join(out_dir, "predictions"))
    return spark.read.parquet(os.path.join(out_dir, "predictions"))


def held_out_accuracy(spark, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "accuracy"))
