"""Toxicity scores from a small convolutional text classifier.

A word's vector is the sum of the embeddings of the word and of its
beginnings, all found by hash, so that unseen inflections of known words are
understood.  Filters of several widths slide over the words, each filter's
largest response in the whole text is kept, and a logistic layer turns these
into a score.  The model is trained on all labelled texts, in parts side by side
whose changes are averaged; every document is then scored where it lies.

The score depends on the text alone.  Thresholds for flagging are calibrated
for each language on labelled rows that were held back from training.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grosz.llm.common import MAX_BROADCAST_KEYS, best_counted_cut, best_cut, folded_words, stored, table

BUCKETS = 1 << 16
WIDTH, FILTERS, SPANS = 12, 12, (1, 2, 3)
PREFIX_BYTES = (4, 5, 6, 7, 8)
PART_ROWS = 8_000  # texts that one task trains on
THRESHOLD = 0.7
EPOCHS, BATCH, RATE = 8, 64, 0.1
WORDS_AT_ONCE = 50_000
OVERLAP = max(SPANS) - 1  # words that a window reaches back


def _features(word: bytes) -> list[int]:
    """Embedding rows of a word: its own and those of its beginnings; row 0 is empty."""
    rows = [zlib.crc32(word, 1) % (BUCKETS - 1) + 1]
    for n in PREFIX_BYTES:
        rows.append(zlib.crc32(word[:n], 2) % (BUCKETS - 1) + 1 if len(word) >= n else 0)
    return rows


def _words(text: str | None) -> list[bytes]:
    return folded_words(text.lower()) if text else []


class _Vocabulary(dict):
    """Numbers of the words met, with the embedding rows of each."""

    KEPT = 150_000

    def __init__(self):
        self.rows: list[list[int]] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.rows)
        self.rows.append(_features(word))
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def _windows(vectors: np.ndarray, span: int) -> np.ndarray:
    """Each position's vector beside those of the ``span - 1`` words before it."""
    padded = np.concatenate([np.zeros((span - 1, vectors.shape[1]), np.float32), vectors])
    return np.concatenate([padded[k : k + len(vectors)] for k in range(span)], axis=1)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The largest response of each filter between every two of ``bounds``."""
        outs = (_windows(vectors, s) @ f for s, f in zip(SPANS, self.filters, strict=True))
        largest = np.concatenate([np.maximum.reduceat(out, bounds)[::2] for out in outs], axis=1)
        return np.maximum(largest + self.biases, 0)

    def packed(self) -> np.ndarray:
        """All numbers that training changes, in rows of ``WIDTH``."""
        rest = np.concatenate([*(f.ravel() for f in self.filters), self.biases, self.weights, [self.bias]])
        rest = np.pad(rest, (0, -len(rest) % WIDTH)).reshape(-1, WIDTH)
        return np.concatenate([self.embeddings, rest]).astype(np.float32)

    def unpack(self, packed: np.ndarray) -> None:
        """Take over numbers in the order of :meth:`packed`."""
        self.embeddings, rest = packed[:BUCKETS].copy(), packed[BUCKETS:].ravel()
        sizes = [*(f.size for f in self.filters), self.biases.size, self.weights.size]
        *filters, self.biases, self.weights, last = np.split(rest, np.cumsum(sizes))
        self.filters = [new.reshape(f.shape) for new, f in zip(filters, self.filters, strict=True)]
        self.bias = float(last[0])

    def logits(self, responses: np.ndarray) -> np.ndarray:
        return responses @ self.weights + self.bias + self.shift


def _blank() -> ToxicityModel:
    n = FILTERS * len(SPANS)
    filters = [np.zeros((s * WIDTH, FILTERS), np.float32) for s in SPANS]
    zeros = np.zeros(n, np.float32)
    return ToxicityModel(np.zeros((BUCKETS, WIDTH), np.float32), filters, zeros, zeros.copy(), -3.0)


def _initial(texts: list[np.ndarray], features: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """A model that starts from how much oftener each feature occurs in toxic texts than in others."""
    seen = np.zeros((2, BUCKETS), np.float32)
    for words, y in zip(texts, toxic, strict=True):
        seen[y, np.unique(features[np.unique(words)])] += 1
    return _started(seen, np.bincount(toxic, minlength=2))


def _started(seen: np.ndarray, texts: np.ndarray) -> ToxicityModel:
    """The model to start from, by the number of other and toxic ``texts`` and of those in which a feature was ``seen``."""
    share = (seen + 0.5) / (texts[:, None] + 1)
    rng = np.random.default_rng(11)
    embeddings = rng.normal(0, 0.05, (BUCKETS, WIDTH)).astype(np.float32)
    # A feature of few texts says little, however uneven it is.
    embeddings[:, 0] = np.log(share[1] / share[0]) * (seen.sum(0) / (seen.sum(0) + 5)) / 4
    embeddings[0] = 0
    filters = [rng.normal(0, 0.2, (s * WIDTH, FILTERS)).astype(np.float32) for s in SPANS]
    for f in filters:
        f[-WIDTH, :] = np.abs(f[-WIDTH, :]) + 0.3
    n = FILTERS * len(SPANS)
    return ToxicityModel(embeddings, filters, np.zeros(n, np.float32), np.full(n, 0.1, np.float32), -1.0)


def _laid_out(texts: list[np.ndarray], empty: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' word numbers end to end, and where each starts.

    Empty words follow each text, so that no window reaches from one into the next.
    """
    gap = np.full(OVERLAP, empty, np.int32)
    lengths = np.array([len(t) + len(gap) for t in texts])
    return np.concatenate([x for t in texts for x in (t, gap)]), np.concatenate([[0], np.cumsum(lengths)[:-1]])


class _Adagrad:
    def __init__(self, values: np.ndarray):
        self.values, self.squares = values, np.full_like(values, 1e-3)

    def step(self, gradient: np.ndarray, rows=slice(None)) -> None:
        self.squares[rows] += gradient**2
        self.values[rows] -= RATE * gradient / np.sqrt(self.squares[rows])


def _train(model: ToxicityModel, texts: list[np.ndarray], features: np.ndarray, toxic: np.ndarray) -> None:
    """Gradient descent on the logistic loss; only the windows with the largest responses carry gradients."""
    features = np.concatenate([features, np.zeros((1, features.shape[1]), np.int64)])
    empty = len(features) - 1
    balance = len(toxic) / 2 / np.maximum(np.bincount(toxic, minlength=2), 1)
    rng = np.random.default_rng(13)
    embeddings, biases, weights = map(_Adagrad, (model.embeddings, model.biases, model.weights))
    filters, bias = [_Adagrad(f) for f in model.filters], _Adagrad(np.array([model.bias]))
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            words, starts = _laid_out([texts[k] for k in batch], empty)
            ends = np.append(starts[1:], len(words))
            used, place = np.unique(words, return_inverse=True)
            vectors = model.embeddings[features[used]].sum(axis=1)[place]
            best, inputs, pooled = [], [], []
            for s, f in zip(SPANS, model.filters, strict=True):
                windows = _windows(vectors, s)
                out = windows @ f
                top = np.array([a + out[a:b].argmax(axis=0) for a, b in zip(starts, ends, strict=True)])
                best.append(top)
                inputs.append(windows[top])
                pooled.append(np.take_along_axis(out, top, axis=0))
            responses = np.maximum(np.concatenate(pooled, axis=1) + model.biases, 0)
            score = 1 / (1 + np.exp(-(responses @ model.weights + bias.values[0])))
            error = ((score - toxic[batch]) * balance[toxic[batch]] / len(batch)).astype(np.float32)
            back = error[:, None] * model.weights * (responses > 0)
            weights.step(responses.T @ error + 1e-5 * model.weights)
            bias.step(np.array([error.sum()]))
            biases.step(back.sum(axis=0))
            moved, change = [], []
            for k, (s, top, x) in enumerate(zip(SPANS, best, inputs, strict=True)):
                own = back[:, k * FILTERS : (k + 1) * FILTERS]
                to_words = np.einsum("df,wf->dfw", own, model.filters[k]).reshape(-1, s, WIDTH)
                position = top.reshape(-1)
                for j in range(s):
                    source = position - (s - 1 - j)
                    inside = source >= 0
                    moved.append(features[words[source[inside]]])
                    change.append(to_words[inside, j])
                filters[k].step(np.einsum("dfw,df->wf", x, own))
            rows = np.concatenate(moved)
            touched, index = np.unique(rows, return_inverse=True)
            total = np.zeros((len(touched), WIDTH), np.float32)
            np.add.at(total, index.reshape(rows.shape), np.concatenate(change)[:, None, :])
            embeddings.step(total, touched)
            model.embeddings[0] = 0
    model.bias = float(bias.values[0])


class _Scorer:
    """Scores whole texts.  The vectors of the words met are kept for the next texts."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.vocabulary = _Vocabulary()
        self.vectors = np.zeros((1, WIDTH), np.float32)  # the last one is the empty word's

    def _responses(self, parts: list[tuple[np.ndarray, int, bool]]) -> np.ndarray:
        """Responses of parts of texts: word numbers, how many of them the part before had, and if the text ends."""
        if new := self.vocabulary.rows[len(self.vectors) - 1 :]:
            added = self.model.embeddings[np.array(new)].sum(axis=1)
            self.vectors = np.concatenate([self.vectors[:-1], added, self.vectors[-1:]])
        gap = np.full(OVERLAP, len(self.vectors) - 1, np.int32)
        words, bounds, end = [], [], 0
        for numbers, shared, last in parts:
            bounds.append(end + shared)
            words += [numbers, gap] if last else [numbers]
            end += len(numbers) + last * OVERLAP
            bounds.append(end)
        return self.model.responses(self.vectors[np.concatenate([*words, gap])], np.array(bounds))

    def logits(self, texts: Iterable[str | None]) -> np.ndarray:
        """Long texts are scored in parts, of which the largest responses count."""
        found, parts, owners, waiting = [], [], [], 0
        for k, text in enumerate(texts):
            numbers = self.vocabulary.numbers(_words(text))
            for at in range(0, max(len(numbers), 1), WORDS_AT_ONCE):
                shared = min(at, OVERLAP)
                part = numbers[at - shared : at + WORDS_AT_ONCE]
                parts.append((part, shared, at + WORDS_AT_ONCE >= len(numbers)))
                owners.append(k)
                waiting += len(part)
                if waiting >= WORDS_AT_ONCE:
                    found.append(self._responses(parts))
                    parts, waiting = [], 0
            if not parts and len(self.vocabulary) > self.vocabulary.KEPT:
                self._forget()
        if parts:
            found.append(self._responses(parts))
        if not found:
            return np.empty(0)
        return self.model.logits(np.maximum.reduceat(np.concatenate(found), np.flatnonzero(np.diff([-1, *owners]))))


def fit(labelled: pd.DataFrame) -> ToxicityModel:
    """Train on rows of ``text``, ``toxic`` (0 or 1) and ``lang``.

    Every fifth row is held back to calibrate: scores are shifted so that the
    best cut over all languages falls on 0.7, and each language with at least
    ten toxic rows gets a threshold of its own.  Without toxic and other texts
    to learn from, every text gets the same low score.
    """
    labelled = labelled.reset_index(drop=True)
    toxic = labelled["toxic"].to_numpy(np.int64)
    held = np.arange(len(labelled)) % 5 == 4
    vocabulary = _Vocabulary()
    texts = [vocabulary.numbers(_words(t)) for t in labelled["text"]]
    features = np.array(vocabulary.rows or [[0] * (len(PREFIX_BYTES) + 1)])
    used = [k for k in np.flatnonzero(~held) if len(texts[k])]
    if len(set(toxic[used])) < 2:
        return _blank()
    model = _initial([texts[k] for k in used], features, toxic[used])
    _train(model, [texts[k] for k in used], features, toxic[used])

    scores, wanted = _Scorer(model).logits(labelled["text"][held]), toxic[held]
    if 0 < wanted.sum() < len(wanted):
        cut = np.log(THRESHOLD / (1 - THRESHOLD))
        model.shift = cut - best_cut(scores, wanted)
        scores += model.shift
        for lang, rows in labelled[held].reset_index(drop=True).groupby("lang").groups.items():
            if wanted[rows].sum() >= 10:
                model.thresholds[lang] = 1 / (1 + float(np.exp(-best_cut(scores[rows], wanted[rows]))))
    return model


def _labelled(documents: DataFrame, labels: DataFrame, n: int) -> DataFrame:
    """The documents that have one of the ``n`` labels.  Up to a million labels go to the texts, which then stay where they lie."""
    return documents.join(F.broadcast(labels) if n <= MAX_BROADCAST_KEYS else labels, "doc_id")


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All labelled texts, dealt out to parts of about ``PART_ROWS``.

    Columns: ``text``, ``lang``, ``toxic``, ``part``, ``order`` (a hash) and
    ``held``, for every fifth text of a part, which is held back to calibrate.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int")).distinct()
    n = labels.count()
    parts = max(1, round(n / PART_ROWS))
    rows = _labelled(documents, labels, n).select("text", "lang", "toxic", F.xxhash64("doc_id", "text").alias("order"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("order"), F.lit(parts)))
    place = F.row_number().over(Window.partitionBy("part").orderBy("order", "toxic"))
    return stored(rows.withColumn("held", place % 5 == 0), "toxicity")


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts without and with the label each feature occurs; row -1 counts the texts."""
    seen, texts, vocabulary = np.zeros((2, BUCKETS), np.int64), np.zeros(2, np.int64), _Vocabulary()
    for batch in batches:
        for text, y in zip(batch["text"], batch["toxic"], strict=True):
            if words := set(_words(text)):
                seen[y, np.unique([vocabulary.rows[vocabulary[w]] for w in words])] += 1
                texts[y] += 1
        if len(vocabulary) > vocabulary.KEPT:
            vocabulary = _Vocabulary()
    rows = np.flatnonzero(seen.sum(axis=0))
    yield pd.DataFrame({"row": np.append(rows, -1), "no": np.append(seen[0, rows], texts[0]), "yes": np.append(seen[1, rows], texts[1])})


def _trained_part(model: ToxicityModel, part: pd.DataFrame) -> pd.DataFrame:
    """What training on one part of the texts changes in the model, as rows of ``WIDTH`` numbers that did change."""
    part = part.sort_values(["order", "toxic"])
    vocabulary, toxic = _Vocabulary(), part["toxic"].to_numpy(np.int64)
    texts = [vocabulary.numbers(_words(t)) for t in part["text"]]
    used = [k for k, words in enumerate(texts) if len(words)]
    before = model.packed()
    if len(set(toxic[used])) == 2:
        _train(model, [texts[k] for k in used], np.array(vocabulary.rows), toxic[used])
    change = model.packed() - before
    rows = np.flatnonzero(change.any(axis=1))
    return pd.DataFrame({"row": rows} | {f"v{k}": change[rows, k].astype(np.float64) for k in range(WIDTH)})


def fit_all(rows: DataFrame) -> ToxicityModel:
    """Train on all of :func:`training_rows`, of any number.

    The model starts from counts over all texts.  The parts are then
    trained on side by side, and each number of the model moves by the mean change of the parts that changed it.  All texts that
    were held back calibrate the scores, as in :func:`fit`.
    """
    learnt = rows.where("NOT held")
    counts = learnt.select("text", "toxic").mapInPandas(_counts, "row long, no long, yes long")
    counts = counts.groupBy("row").agg(F.sum("no").alias("no"), F.sum("yes").alias("yes")).toPandas().set_index("row")
    if counts.empty or not counts.loc[-1].all():
        return _blank()
    texts, counts = counts.loc[-1].to_numpy(), counts.drop(index=-1)
    seen = np.zeros((2, BUCKETS), np.float32)
    seen[:, counts.index] = counts.to_numpy().T
    model = _started(seen, texts)

    shared = rows.sparkSession.sparkContext.broadcast(model)
    numbers = ", ".join(f"v{k} double" for k in range(WIDTH))
    # Parts are small but slow to train on.  Ranges narrower than a part give each a task of its own; hashes would not.
    ranges = 4 * (learnt.agg(F.max("part")).first()[0] + 1)
    changes = learnt.repartitionByRange(ranges, "part").groupBy("part").applyInPandas(
        lambda part: _trained_part(deepcopy(shared.value), part), f"row long, {numbers}"
    )
    moved = changes.groupBy("row").agg(*[F.avg(f"v{k}").alias(f"v{k}") for k in range(WIDTH)]).toPandas()
    packed = model.packed()
    packed[moved["row"]] += moved.drop(columns="row").to_numpy(np.float32)
    model.unpack(packed)
    return _calibrated(model, rows.where("held"))


def _calibrated(model: ToxicityModel, held: DataFrame) -> ToxicityModel:
    """Shift the scores and set each language's threshold by all held-back texts, counted by score in steps of 1/256."""
    shared = held.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def logit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _Scorer(shared.value)
        for texts in batches:
            yield pd.Series(np.round(np.clip(scorer.logits(texts).astype(np.float64), -50, 50) * 256) / 256)

    scores = held.select("lang", "toxic", logit("text").alias("score")).groupBy("lang", "score")
    scores = scores.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toPandas()
    if not 0 < scores["toxic"].sum() < scores["n"].sum():
        return model
    model.shift = float(np.log(THRESHOLD / (1 - THRESHOLD))) - best_counted_cut(scores)
    for lang, of_lang in scores.groupby("lang"):
        if of_lang["toxic"].sum() >= 10:
            model.thresholds[lang] = 1 / (1 + float(np.exp(-best_counted_cut(of_lang) - model.shift)))
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every document's ``doc_id`` with its toxicity.

    ``score`` runs from 0 to 1 and comes from the whole text, ``predicted`` is 1 from 0.7 on, and ``flagged`` applies
    the threshold of the document's language.  A NULL or empty text gets the score of a text without words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _Scorer(shared.value)
        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-np.clip(scorer.logits(texts).astype(np.float64), -500, 500))))

    threshold = F.lit(THRESHOLD)
    for lang, value in model.thresholds.items():
        threshold = F.when(F.col("lang") == lang, value).otherwise(threshold)
    return documents.select("doc_id", "lang", scored("text").alias("score")).select(
        "doc_id",
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        (F.col("score") >= threshold).alias("flagged"),
    )


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training, for measuring: a third of all, by checksum of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled documents that are not held out."""
    documents = table(spark, base, "documents")
    model = fit_all(training_rows(documents, table(spark, base, "labels").where(~held_out())))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "flagged")
