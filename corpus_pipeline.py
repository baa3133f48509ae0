"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, decides on all of it, and hands
on the documents in their own columns; the last one places them in training
sequences.  Stages are written as Parquet and read again, so each starts from
files, and a lost executor costs part of one stage at most.  When a stage begins,
the result of the one before it is stored, and what that one kept for its own work
is removed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from grosz.llm import decontaminate, line_dedup, near_duplicates, packing, quality
from grosz.llm.common import drop_tables, noted_tables, stored, table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_over: list[str] = []  # tables of the stage before


def _stage(work: Stage) -> Stage:
    """Let a stage begin by removing what the one before it left over."""

    @wraps(work)
    def stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        drop_tables(spark, _left_over)
        with noted_tables(_left_over):
            return work(spark, docs, sf_dir)

    return stage


@_stage
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents of low quality, by models trained on the labelled ones."""
    labels = table(spark, sf_dir, "labels")
    return quality.keep_good(docs, quality.co_train(*quality.training_rows(docs, labels)))


@_stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each longer line that repeats, exactly or nearly."""
    return line_dedup.drop_repeated_lines(docs)


@_stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


@_stage
def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out benchmark passages, and drop documents that are mostly made of them."""
    return decontaminate.decontaminate(docs, table(spark, sf_dir, "benchmark"))


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.pack(packing.with_token_counts(docs))


STAGES = [
    ("quality classifier", keep_good),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
