"""Near-duplicate documents by MinHash.

Documents are alike when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  Each set gets 504 minima under universal hash
functions, in 72 bands of 7: two sets at exactly 0.75 miss each other in every
band with a probability of 3 in 100,000, more similar ones far less often.

No bucket is ever turned into all of its pairs:

- documents with equal sets are one class from the start;
- each member of a bucket is first compared with one hub of the bucket, and
  what is found linked is joined into components;
- only members of different components are then compared with each other:
  those that have a rare shingle in common, and those that could be alike by
  their other shingles alone.  Heavily edited copies of one text are neither.

Before two sets are compared in full, 256 one-bit minima have to agree well
enough; that is tested inside the joins.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grosz.llm.common import only, stored, table
from grosz.llm.components import star_components

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, ROWS = 72, 7
# Of 256 one-bit minima, sets at 0.75 differ in 32 on average, with a deviation of 5.3; five deviations are allowed.
BIT_WORDS, MAX_BITS_APART = 4, 58
RARE_NODES = 16

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SKETCH = "n_shingles long, digest binary, bits array<long>, bands array<long>"


class _WordHashes(dict):
    """64-bit hashes by word, kept for words that recur."""

    KEPT = 200_000

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.KEPT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _folded(values: list[np.ndarray]) -> np.ndarray:
    """One hash for each position over several arrays of hashes, in order."""
    folded = np.zeros_like(values[0])
    for v in values:
        folded = _mixed(folded * _MIX + v)
    return folded


def shingles(text: str | None, hashes: _WordHashes) -> np.ndarray:
    """The sorted hashes of the text's distinct shingles.

    Words are separated by ASCII white space, with A-Z in lower case.  A text
    with fewer words than a shingle is one shingle; without words, it has none.
    """
    words = hashes.of(text.encode("utf-8", "replace").lower().split()) if text else np.empty(0, np.uint64)
    size = min(len(words), SHINGLE_WORDS)
    if not size:
        return words
    return np.unique(_folded([words[k : len(words) - size + 1 + k] for k in range(size)]) + np.uint64(size))


class _Minima:
    """Minima of a set under multiply-add hash functions modulo 2^32."""

    def __init__(self):
        rng = np.random.default_rng(7)
        n = BANDS * ROWS
        self.a = rng.integers(0, 2**31, (n, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.b = rng.integers(0, 2**32, (n, 1), np.uint32)
        self.band = np.arange(BANDS, dtype=np.uint64)
        self.function = np.arange(64 * BIT_WORDS, dtype=np.uint64) << np.uint64(32)

    def of(self, members: np.ndarray) -> np.ndarray:
        members = (members >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.a), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(members), 1024):  # small enough for the processor's cache
            part = members[at : at + 1024]
            for k in range(0, len(least), 63):
                values = self.a[k : k + 63] * part
                values += self.b[k : k + 63]
                np.minimum(least[k : k + 63], values.min(axis=1), out=least[k : k + 63])
        return least

    def sketch(self, members: np.ndarray) -> tuple:
        least = self.of(members)
        # The lowest bit of a minimum follows from that of its shingle alone; mixed with its function, it is independent.
        mixed = _mixed(_mixed(least[: 64 * BIT_WORDS] + self.function))
        bits = np.packbits((mixed & np.uint64(1)).astype(np.uint8)).view(np.int64)
        bands = _folded([self.band, *least.reshape(BANDS, ROWS).T.astype(np.uint64)]).view(np.int64)
        return len(members), xxhash.xxh3_128_digest(members.tobytes()), bits, bands


def _sketches(text: Column) -> Column:
    @F.pandas_udf(_SKETCH)
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes, minima = _WordHashes(), _Minima()
        for texts in batches:
            rows = [
                minima.sketch(found) if len(found := shingles(t, hashes)) else (0, None, None, None) for t in texts
            ]
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "bits", "bands"])

    return sketch(text)


def _shingle_sets(text: Column) -> Column:
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _WordHashes()
        for texts in batches:
            yield pd.Series([shingles(t, hashes).view(np.int64) for t in texts], dtype=object)

    return sets(text)


def _alike(one: str, other: str) -> Column:
    """Whether the one-bit minima of two sides of a join agree well enough for a link."""
    apart = [F.bit_count(F.col(f"{one}.bits")[k].bitwiseXOR(F.col(f"{other}.bits")[k])) for k in range(BIT_WORDS)]
    return sum(apart[1:], apart[0]) <= MAX_BITS_APART


def _sets(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """The full shingle sets (``node``, ``shingles``) of the given nodes."""
    nodes = stored(nodes.distinct(), "near_duplicates")
    found = only(documents.withColumnRenamed("doc_id", "node"), nodes, "node")
    return stored(found.select("node", _shingle_sets(F.col("text")).alias("shingles")), "near_duplicates")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"s{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(_similar(shared, F.size("sa"), F.size("sb"))).select("a", "b")


def _similar(shared: Column, one: Column, other: Column) -> Column:
    return 100 * shared >= MIN_PERCENT * (one + other - shared)


def _rare(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which shingles cannot make two of the nodes alike, as hardly any node has them.

    Returns each node's number of shingles (``n``) and of those that more than
    ``RARE_NODES`` nodes have (``common``), and the other shingles of at least
    two nodes as rows (``shingle``, ``node``).
    """
    spelled = sets.select("node", F.explode("shingles").alias("shingle"))
    having = spelled.groupBy("shingle").agg(F.count("*").alias("nodes")).where(F.col("nodes") <= RARE_NODES)
    rare = stored(spelled.join(stored(having, "near_duplicates"), "shingle"), "near_duplicates")
    own = stored(rare.groupBy("node").agg(F.count("*").alias("rare")), "near_duplicates")
    counted = sets.select("node", F.size("shingles").alias("n")).join(own, "node", "left")
    counted = counted.withColumn("common", F.col("n") - F.coalesce("rare", F.lit(0)))
    counted = counted.groupBy("node").agg(F.min("n").alias("n"), F.max("common").alias("common"))
    return stored(counted, "near_duplicates"), rare.where("nodes > 1").select("shingle", "node")


def _links(classes: DataFrame, documents: DataFrame) -> DataFrame:
    members = classes.select("node", "bits", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key")
    members = stored(members.join(stored(shared, "near_duplicates"), "key"), "near_duplicates")
    sets = _sets(members.select("node"), documents)

    def links(met: DataFrame) -> DataFrame:
        pair = [F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")]
        met = met.where(_alike("x", "y")).select(*pair)
        return stored(_confirmed(stored(met.distinct(), "near_duplicates"), sets), "near_duplicates")

    # The hub is the member with the smallest share of rare shingles: the others are likely to be edited copies of it.
    counted, _ = _rare(sets)
    typical = F.struct(F.col("common") / F.col("n"), "node")
    hubs = members.join(counted, "node").groupBy("key").agg(F.max_by(F.struct("node", "bits"), typical).alias("hub"))
    hubs = stored(hubs.select("key", "hub.*"), "near_duplicates")
    found = links(members.alias("x").join(hubs.alias("y"), "key").where("x.node != y.node"))

    parts = stored(star_components(found), "near_duplicates")
    placed = members.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stored(placed, "near_duplicates")
    # Buckets that still hold several components: their members meet across components only.
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = stored(mixed.where("low != high").select("key"), "near_duplicates")
    rest = stored(placed.join(mixed, "key", "left_semi"), "near_duplicates")
    nodes = stored(rest.select("node", "bits", "component").distinct(), "near_duplicates")
    counted, rare = _rare(stored(sets.join(nodes, "node", "left_semi"), "near_duplicates"))
    rest = stored(rest.join(counted, "node"), "near_duplicates")
    rare = stored(rare.join(nodes, "node"), "near_duplicates")

    def across(rows: DataFrame, on: str) -> DataFrame:
        return rows.alias("x").join(rows.alias("y"), on).where("x.node < y.node AND x.component != y.component")

    # Two members have a rare shingle in common, or only others, of which they must then have enough.
    enough = _similar(F.least("x.common", "y.common"), F.col("x.n"), F.col("y.n"))
    return found.unionByName(links(across(rest, "key").where(enough))).unionByName(links(across(rare, "shingle")))


def _same_id(linked: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the classes of rows that have one id but different shingle sets."""
    several = linked.groupBy("doc_id").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    several = stored(several.where("low != high").select("doc_id"), "near_duplicates")
    rows = stored(linked.join(several, "doc_id", "left_semi").select("doc_id", "digest"), "near_duplicates")
    return rows.join(classes, "digest").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Each document (``doc_id``, ``text``) with its group of near-duplicates.

    Columns: ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id``
    (the smallest id that can be reached over links) and ``kept`` (whether
    that is the document itself).  Documents without words, and those without
    an id, are linked with nothing.  Rows that repeat an id count as one
    document with the links of all of them.
    """
    documents = documents.select("doc_id", "text")
    sketched = stored(
        documents.select("doc_id", _sketches(F.col("text")).alias("s")).select("doc_id", "s.*"), "near_duplicates"
    )
    linked = sketched.where("doc_id IS NOT NULL AND n_shingles > 0")
    first = F.min(F.struct("doc_id", "bits", "bands")).alias("first")
    classes = linked.groupBy("digest").agg(first).select("digest", F.col("first.doc_id").alias("node"), "first.*")
    classes = stored(classes.drop("doc_id"), "near_duplicates")

    links = _links(classes, documents).unionByName(_same_id(linked, classes))
    parts = stored(star_components(links), "near_duplicates")
    groups = classes.select("digest", "node").join(parts, "node", "left")
    groups = stored(groups.select("digest", F.coalesce("component", "node").alias("component_id")), "near_duplicates")
    found = sketched.join(groups, "digest", "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    )
    return found.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, in the same columns.

    Of rows that repeat an id, one stays.  Documents without an id all stay.
    """
    dropped = near_duplicates(documents).where("NOT kept").select("doc_id").distinct()
    kept = only(documents, stored(dropped, "near_duplicates"), "doc_id", "left_anti")
    ids = documents.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"))
    repeated = stored(ids.where("n > 1").select("doc_id"), "near_duplicates")
    one_each = only(kept, repeated, "doc_id").dropDuplicates(["doc_id"])
    return only(kept, repeated, "doc_id", "left_anti").unionByName(one_each).select(*documents.columns)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, base, "documents"))
