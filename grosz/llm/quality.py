"""Document quality by co-training two views.

One classifier sees the content of a text: its words, their shapes and how
they repeat.  The other sees what is known of the page without reading it:
source, language, size, line layout and the mix of characters.  Each is
trained on few labelled documents.  In every round, each labels the unlabelled
documents that it is surest of, and these join the training rows of the other.
In the end both are calibrated on labelled rows held back from training, and
their calibrated outputs combined.

The models are fitted in numpy on the driver, over samples of bounded size;
every document is then scored where it lies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.llm.common import best_cut, table

MAX_LABELLED, MAX_UNLABELLED = 2_500, 5_000  # labelled: of each label
ROUNDS, SHARE_PER_ROUND = 4, 0.1
KEPT_FROM = 0.5
WORD_BUCKETS, SHAPE_BUCKETS, NAME_BUCKETS = 512, 128, 32

_SCORES = "content double, metadata double, quality double"
# By byte: small letter, capital, digit, white space, part of a non-ASCII character, or the sign itself.
_SHAPES = bytes(
    ord("a") if chr(b).islower() else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b
    for b in range(128)
) + bytes([ord("a")] * 128)
_KINDS = np.array([0 if b == 97 else 1 if b == 65 else 2 if b == 48 else 3 if b in b" \t\r\n" else 4 for b in _SHAPES])


class _Tokens(dict):
    """Each token's word bucket and shape bucket, as one number."""

    KEPT = 200_000

    def __missing__(self, token: bytes) -> int:
        shape = token.translate(_SHAPES)
        shape = bytes(b for k, b in enumerate(shape) if not k or shape[k - 1] != b)
        word = zlib.crc32(token.lower()) % WORD_BUCKETS
        self[token] = number = word * SHAPE_BUCKETS + zlib.crc32(shape) % SHAPE_BUCKETS
        return number


def content_features(text: str | None, tokens: _Tokens) -> np.ndarray:
    if len(tokens) > tokens.KEPT:
        tokens.clear()
    words = text.encode("utf-8", "replace").split() if text else []
    n = max(len(words), 1)
    numbers = np.fromiter(map(tokens.__getitem__, words), np.int64, len(words))
    distinct = len(np.unique(numbers)) / n
    again = (numbers[1:] == numbers[:-1]).sum() / n
    return np.concatenate(
        [
            np.sqrt(np.bincount(numbers // SHAPE_BUCKETS, minlength=WORD_BUCKETS) / n),
            np.sqrt(np.bincount(numbers % SHAPE_BUCKETS, minlength=SHAPE_BUCKETS) / n),
            [np.log1p(len(words)), distinct, distinct * np.log1p(n), again],
        ]
    ).astype(np.float32)


def metadata_features(text: str | None, source: str | None, lang: str | None) -> np.ndarray:
    names = np.zeros(2 * NAME_BUCKETS)
    for k, name in enumerate((source, lang)):
        names[k * NAME_BUCKETS + (zlib.crc32(name.encode("utf-8", "replace")) % NAME_BUCKETS if name else 0)] = 1
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(data, minlength=256)
    share = counts[counts > 0] / max(len(data), 1)
    lines = counts[10] + 1
    layout = [np.log1p(len(data)), np.log(lines), np.log1p(len(data) / lines), -(share * np.log(share)).sum()]
    return np.concatenate([names, layout, np.bincount(_KINDS, counts, 5) / max(len(data), 1)]).astype(np.float32)


@dataclass
class Logistic:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> Logistic:
        """Classes weigh the same, however many rows each has."""
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-2
        z = (x - mean) / scale
        weight = (0.5 / np.maximum(np.bincount(y, minlength=2), 1))[y].astype(np.float32)
        values, speed, size = np.zeros((3, z.shape[1] + 1), np.float32)
        for step in range(1, steps + 1):
            error = weight * (1 / (1 + np.exp(-(z @ values[:-1] + values[-1]))) - y)
            gradient = np.append(z.T @ error + penalty * values[:-1], error.sum())
            speed = 0.9 * speed + 0.1 * gradient
            size = 0.99 * size + 0.01 * gradient**2
            values = values - 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        return cls(mean, scale, values[:-1], float(values[-1]))

    def logits(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights + self.bias


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


@dataclass
class QualityModel:
    views: tuple[Logistic, Logistic]
    calibrations: tuple[Logistic, Logistic]
    combined: Logistic
    shift: float

    def score(self, features: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The calibrated probability of each view, and the combined one."""
        logits = [c.logits(v.logits(x)[:, None]) for v, c, x in zip(self.views, self.calibrations, features, strict=True)]
        both = self.combined.logits(np.column_stack(logits)) + self.shift
        return _probability(np.column_stack([*logits, both]))


def _features(rows: pd.DataFrame, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
    content = [content_features(t, tokens) for t in rows.text]
    metadata = [metadata_features(*r) for r in zip(rows.text, rows.source, rows.lang, strict=True)]
    return np.stack(content), np.stack(metadata)


def co_train(labelled: pd.DataFrame, unlabelled: pd.DataFrame) -> QualityModel | None:
    """Fit both views on rows of ``text``, ``source`` and ``lang``; the labelled ones have ``quality``, 0 or 1.

    Every fourth labelled row is held back for calibration.  Without rows of
    both labels on either side there is nothing to learn, and no model.
    """
    y = labelled["quality"].to_numpy(np.int64)
    held = np.arange(len(y)) % 4 == 3
    if min(len(set(y[held])), len(set(y[~held]))) < 2:
        return None
    tokens = _Tokens()
    known = _features(labelled, tokens)
    pool = _features(unlabelled, tokens) if len(unlabelled) else tuple(x[:0] for x in known)
    good = y[~held].mean()

    taught = [{}, {}]  # for each view, the pool rows that the other has labelled
    for turn in range(ROUNDS + 1):
        views = []
        for x, extra, lessons in zip(known, pool, taught, strict=True):
            rows = np.array(list(lessons), np.int64)
            views.append(
                Logistic.fit(
                    np.concatenate([x[~held], extra[rows]]),
                    np.concatenate([y[~held], np.array(list(lessons.values()), np.int64)]),
                )
            )
        if turn == ROUNDS:
            break
        for k, view in enumerate(views):
            logits = view.logits(pool[k])
            order = [i for i in np.argsort(logits) if i not in taught[1 - k]]
            n = int(SHARE_PER_ROUND * len(logits))
            bad, fine = int(n * (1 - good)), int(n * good)
            taught[1 - k] |= {i: 0 for i in order[:bad] if logits[i] < 0}
            taught[1 - k] |= {i: 1 for i in order[len(order) - fine :] if logits[i] > 0}

    calibrations, outputs = [], []
    for view, x in zip(views, known, strict=True):
        logits = view.logits(x[held])[:, None]
        calibrations.append(Logistic.fit(logits, y[held]))
        outputs.append(calibrations[-1].logits(logits))
    combined = Logistic.fit(np.column_stack(outputs), y[held])
    # Rejecting is the rarer decision, so the cut is the one that finds the bad documents best.
    cut = -best_cut(-combined.logits(np.column_stack(outputs)), 1 - y[held])
    return QualityModel(tuple(views), tuple(calibrations), combined, -cut)


def training_rows(documents: DataFrame, labels: DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Samples of labelled and of unlabelled documents, picked by a hash of their ids."""
    first = lambda ids, n: ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    labels = labels.where("doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    unlabelled = documents.select("doc_id").join(labels, "doc_id", "left_anti").distinct()
    picked = [first(labels.where(F.col("quality") == y), MAX_LABELLED) for y in (0, 1)]
    picked.append(first(unlabelled, MAX_UNLABELLED).withColumn("quality", F.lit(None).cast("int")))
    few = F.broadcast(picked[0].unionByName(picked[1]).unionByName(picked[2]))
    rows = documents.select("doc_id", "text", "source", "lang").join(few, "doc_id")
    rows = rows.orderBy(F.xxhash64("doc_id", "text")).toPandas()
    known = rows.quality.notna()
    return rows[known].reset_index(drop=True), rows[~known].reset_index(drop=True)


def _quality(model: QualityModel | None, text: str, source: str, lang: str) -> Column:
    """The scores of both views and the combined one.

    A NULL or blank text has no quality: 0.  Without a model, any other text has 1.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf(_SCORES)
    def scored(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tokens = _Tokens()
        for texts, sources, langs in batches:
            rows = pd.DataFrame({"text": texts, "source": sources, "lang": langs})
            scores = np.ones((len(rows), 3))
            for at in range(0, len(rows) if shared.value else 0, 1000):
                scores[at : at + 1000] = shared.value.score(_features(rows[at : at + 1000], tokens))
            scores[[not t or t.isspace() for t in texts]] = 0
            yield pd.DataFrame(scores, columns=["content", "metadata", "quality"])

    return scored(text, source, lang)


def score(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, the scores ``content``, ``metadata`` and ``quality`` (0 to 1), and whether the document is ``kept``."""
    scored = documents.select("doc_id", _quality(model, "text", "source", "lang").alias("q")).select("doc_id", "q.*")
    return scored.withColumn("kept", F.col("quality") >= KEPT_FROM)


def keep_good(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents whose quality suffices, in the same columns."""
    scored = documents.withColumn("_quality", _quality(model, "text", "source", "lang"))
    return scored.where(F.col("_quality.quality") >= KEPT_FROM).select(*documents.columns)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, by models trained on the labelled ones."""
    documents = table(spark, base, "documents")
    return score(documents, co_train(*training_rows(documents, table(spark, base, "labels"))))
