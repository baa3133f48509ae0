"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.sources.storage import discard, fresh_dir

ROWS_PER_BATCH = 1000
MAX_BROADCAST_KEYS = 1_000_000  # of eight bytes each

# By byte: A-Z become lower case, letters, digits and the bytes of non-ASCII characters stay, the rest is a space.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def folded_words(text: str | None) -> list[bytes]:
    """The text's words as UTF-8: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base``.

    Texts and pages are long, so the session sends them to Python in batches of fewer rows than usual.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark.read.parquet(f"{base}/{name}.parquet")


_noted: list[list[str]] = []  # where to note the tables that are being stored, the innermost last


@contextmanager
def noted_tables(paths: list[str]) -> Iterator[None]:
    """Add the folder of every table that :func:`stored` writes meanwhile to ``paths``."""
    _noted.append(paths)
    try:
        yield
    finally:
        _noted.pop()


def drop_tables(spark: SparkSession, paths: list[str]) -> None:
    """Remove tables noted by :func:`noted_tables`, once nothing reads them any more."""
    while paths:
        discard(spark, paths.pop())


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it as read from there.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read, and Spark knows the table's true size when it
    chooses joins.
    """
    path = fresh_dir(df.sparkSession, label)
    if _noted:
        _noted[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only(rows: DataFrame, keys: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """The rows whose key is among the distinct, stored ``keys``, which go to every task if they are few enough.

    With ``how="left_anti"``, the other rows.
    """
    few = keys.count() <= MAX_BROADCAST_KEYS
    return rows.join(F.broadcast(keys) if few else keys, on, how)


def best_cut(scores: np.ndarray, wanted: np.ndarray) -> float:
    """The middle of the gap at which cutting the scores gives the best F1."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(wanted[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + wanted.sum())
    f1[:-1][np.diff(scores[order]) == 0] = 0  # equal scores cannot be parted
    k = int(f1.argmax())
    below = scores[order[k + 1]] if k + 1 < len(order) else scores[order[k]] - 2
    return float((scores[order[k]] + below) / 2)


def best_counted_cut(scores: pd.DataFrame) -> float:
    """Like :func:`best_cut`, over counts: ``n`` rows have a ``score``, ``toxic`` of them are wanted."""
    by_score = scores.groupby("score")[["n", "toxic"]].sum().sort_index(ascending=False)
    values, hits = by_score.index.to_numpy(), by_score["toxic"].cumsum().to_numpy()
    k = int((2 * hits / (by_score["n"].cumsum().to_numpy() + hits[-1])).argmax())
    return float((values[k] + (values[k + 1] if k + 1 < len(values) else values[k] - 2)) / 2)
