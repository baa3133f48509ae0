"""Benchmark decontamination with a generalised suffix automaton.

The test items are read as sequences of words and put into one automaton.  A
document's words are streamed through it, which yields at every word the
length of the longest item passage ending there.  Wherever that length reaches
the window (or a whole item that is shorter than the window), the passage's
words are hit.

The automaton is shipped to every task, so its size is bounded: a benchmark of
more than ``BLOCK_CHARS`` characters is dealt to several automata, each of
which sees every document.  The documents are only mapped, never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grosz.llm.common import folded_words, table

WINDOW = 10
BLOCK_CHARS = 4_000_000
MAX_COVERAGE = 0.5

_MATCH = "n_words long, hit array<int>, items array<string>"
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


class ItemAutomaton:
    """Suffix automaton of all items' word sequences.

    ``least`` is the shortest passage that counts.  ``windows[state]`` holds
    the items with the window that ends in a match at ``state``;
    ``shorts[state]`` the (length, item) pairs of whole short items that end
    there.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        sequences = []
        for name, text in items:
            if found := folded_words(text):
                sequences.append((name, [self.words.setdefault(w, len(self.words)) for w in found]))
        for _, sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)
        self.least = min([window, *(len(s) for _, s in sequences)])
        self._name_items(sequences)

    def _new_state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state``'s passages plus ``word``, cut off from longer ones if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new_state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new_state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _name_items(self, sequences) -> None:
        own_windows: dict[int, set] = {}
        own_shorts: dict[int, set] = {}
        for name, sequence in sequences:
            state = 0
            for k, word in enumerate(sequence, 1):
                state = self.next[state][word]
                if k >= self.window:
                    at = state
                    while self.length[self.link[at]] >= self.window:
                        at = self.link[at]
                    own_windows.setdefault(at, set()).add(name)
            if len(sequence) < self.window:
                own_shorts.setdefault(state, set()).add((len(sequence), name))
        self.windows: dict[int, frozenset] = {}
        self.shorts: dict[int, frozenset] = {}
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            above = self.link[state]
            if found := own_windows.get(state) or self.windows.get(above):
                self.windows[state] = frozenset(found)
            if found := own_shorts.get(state, set()) | self.shorts.get(above, frozenset()):
                self.shorts[state] = frozenset(found)

    def match(self, words: list[bytes]) -> tuple[list[int], set]:
        """Positions of the hit words, and the items found."""
        known = np.fromiter(map(self.words.get, words, repeat(-1)), np.int32, len(words))
        # No passage crosses a word that no item has, so only long enough runs between such words are streamed.
        gaps = np.concatenate(([-1], np.flatnonzero(known < 0), [len(words)]))
        hit: set[int] = set()
        items: set = set()
        for k in np.flatnonzero(np.diff(gaps) > self.least):
            self._stream(known[gaps[k] + 1 : gaps[k + 1]].tolist(), int(gaps[k]) + 1, hit, items)
        return sorted(hit), items

    def _stream(self, run: list[int], offset: int, hit: set[int], items: set) -> None:
        state = matched = 0
        following, link, length = self.next, self.link, self.length
        for k, word in enumerate(run, 1):
            while word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state][word]
            matched += 1
            if matched < self.least:
                continue
            reach = 0
            if matched >= self.window:
                reach = self.window
                items.update(self.windows[state])
            for size, name in self.shorts.get(state, ()):
                if size <= matched:
                    reach = max(reach, size)
                    items.add(name)
            if reach:
                hit.update(range(offset + k - reach, offset + k))


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_chars: int) -> Iterator[list[tuple]]:
    """The items, dealt to lists of about ``block_chars`` characters at most."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("words"))
    total = items.agg(F.coalesce(F.sum(F.length("words")), F.lit(0))).first()[0]
    blocks = math.ceil(total / block_chars) or 1
    for k in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == k).collect()]


def matches(
    spark: SparkSession,
    text: str,
    benchmark: DataFrame,
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_chars: int = BLOCK_CHARS,
) -> list[Column]:
    """One column for each block of the benchmark: the words, hit positions and items of the column ``text``."""

    def matcher(automaton):
        @F.pandas_udf(_MATCH)
        def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            found = automaton.value
            for texts in batches:
                rows = []
                for t in texts:
                    words = folded_words(t)
                    hit, items = found.match(words)
                    rows.append((len(words), hit, sorted(i for i in items if i is not None)))
                yield pd.DataFrame(rows, columns=["n_words", "hit", "items"])

        return match

    return [
        matcher(spark.sparkContext.broadcast(ItemAutomaton(items, window)))(F.col(text))
        for items in _blocks(benchmark, item_id, item_text, block_chars)
    ]


def _with_matches(documents: DataFrame, columns: list[str], text: str, benchmark: DataFrame, **options) -> DataFrame:
    """``columns`` of the documents, and ``_n_words``, ``_hit`` (positions) and ``_items`` over all blocks."""
    found = matches(documents.sparkSession, text, benchmark, **options)
    names = [f"_match{k}" for k in range(len(found))]
    matched = documents.select(*columns, *[c.alias(n) for c, n in zip(found, names, strict=True)])

    def union(field: str) -> Column:
        merged = F.col(f"{names[0]}.{field}")
        for n in names[1:]:
            merged = F.array_union(merged, F.col(f"{n}.{field}"))
        return merged

    return matched.select(
        *columns,
        F.col(f"{names[0]}.n_words").alias("_n_words"),
        union("hit").alias("_hit"),
        F.array_sort(union("items")).alias("_items"),
    )


def contamination(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and which items they come from.

    A NULL or empty text has no words and is clean.  Items without words match
    nothing; an item repeated under one id counts once; an item whose id is
    NULL marks words but is not listed.  Columns: ``doc_id``, ``n_words``,
    ``n_hit``, ``n_items``, ``items_sha256`` (of the sorted ids, joined by
    commas) and ``contaminated``.
    """
    found = _with_matches(documents, ["doc_id"], "text", benchmark, **options)
    return found.select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        F.size("_hit").cast("long").alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        (F.size("_hit") > 0).alias("contaminated"),
    )


@F.pandas_udf(T.StringType())
def _cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
    """The texts without the words at the hit positions and what stands between neighbouring hits; NULL stays NULL."""

    def cut(text, hit):
        if text is None:
            return None
        spans = [m.span() for m in _WORD.finditer(text)]
        kept, end, last = [], 0, None
        for k in hit:
            if last is None or k != last + 1:
                kept.append(text[end : spans[k][0]])
            end, last = spans[k][1], k
        return "".join([*kept, text[end:]])

    return pd.Series([cut(t, h) for t, h in zip(texts, hits, strict=True)], dtype=object)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, max_coverage: float = MAX_COVERAGE, **options
) -> DataFrame:
    """The documents without their benchmark passages, in the same columns.

    Hit passages are cut out of the text; a document of which more than
    ``max_coverage`` is hit goes altogether.  Clean documents, empty and NULL
    texts included, stay as they are.  ``n_chars``, where there is one,
    follows the text.
    """
    kept = _with_matches(documents, documents.columns, "text", benchmark, **options)
    kept = kept.where(F.size("_hit") <= max_coverage * F.col("_n_words"))
    dirty = F.size("_hit") > 0
    # Clean texts go to the cutting function as NULLs, so that only the others are sent.
    kept = kept.withColumn("_cut", _cut(F.when(dirty, F.col("text")), F.array_sort("_hit")))
    kept = kept.withColumn("text", F.when(dirty, F.col("_cut")).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        n_chars = F.length("text").cast(documents.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(dirty, n_chars).otherwise(F.col("n_chars")))
    return kept.select(*documents.columns)


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document comes from the benchmark."""
    return contamination(table(spark, base, "documents"), table(spark, base, "benchmark"))
