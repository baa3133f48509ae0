"""Phrases whose words belong together, ranked by language.

Every phrase count comes from one kind of row: the longest window at each word,
its next words side by side, padded where a piece of text ends.  Windows are
counted, and a ``ROLLUP`` over their words sums them for each shorter beginning,
so no phrase length is counted by itself.

Most long windows of a corpus are rare, and would still be shuffled.  Two passes
before that count phrases by hash into a bitmap of fixed size.  A window is then
cut after its longest beginning that may be frequent.  The bitmap never misses a
frequent phrase, so the counts of these stay exact; a phrase that only shares its
bucket with others is dropped by its true count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from grosz.llm.common import stored, table
from grosz.operators.joins import bounded_broadcast

LONGEST = 5
SPAN_BYTES = 1 << 22
BUCKET_BITS = 28  # a bitmap of 32 MB; it filters well up to some ten thousand million words
PART_BITS = 16
FILTER_ORDERS = ((1, 2), (3, 4, 5))  # phrase lengths counted in each pass
TOP_GROUPS = 64

_WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
# By byte: A-Z become lower case, a tab a space, and every character that ends a piece a full stop.
_FOLDED = bytes({9: 32}.get(b, 46 if b in b".,;:!?\n\x0b\x0c\r" else b) for b in bytes(range(256)).lower())
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The folded texts of each language, joined and cut again between pieces into parts of bounded size."""
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
            texts[lang].append(text.translate(_FOLDED))
        for lang, folded in texts.items():
            data, start = b".".join(folded), 0
            while start < len(data):
                end = data.find(b".", start + SPAN_BYTES)
                end = len(data) if end < 0 else end
                yield lang, data[start:end]
                start = end


def _encoded(data: bytes) -> tuple[np.ndarray, pa.Array]:
    """The words of a span as numbers, and the distinct words they stand for; a full stop parts two pieces."""
    words = pa.array(data.replace(b".", b" . ").split(), pa.binary()).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary


def _phrases(
    lang: str, codes: np.ndarray, words: pa.Array, filters: dict[int, np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the bucket of the phrase at each word, and whether that phrase may be frequent."""
    distinct = np.array([*words.to_pylist(), lang.encode()], object)
    hashes = pd.util.hash_array(distinct, categorize=False)
    hashes = (hashes[:-1] ^ hashes[-1])[codes]
    may = np.array([w != b"." for w in words.to_pylist()], bool)[codes]
    phrase = hashes
    for order in range(1, LONGEST + 1):
        if order > 1:
            phrase = phrase[:-1] * _MULTIPLIER + hashes[order - 1 :]
            may = may[:-1] & may[1:]
        mixed = (phrase ^ (phrase >> np.uint64(31))) * _MULTIPLIER + np.uint64(order)
        bucket = (mixed * _MULTIPLIER) >> np.uint64(64 - BUCKET_BITS)
        if order in filters:
            at = np.flatnonzero(may)
            bits = filters[order][bucket[at] >> np.uint64(3)] >> (bucket[at] & np.uint64(7)).astype(np.uint8)
            may[at] = (bits & 1).astype(bool)
        yield order, bucket, may


def _bucket_lists(batches, orders, filters, min_count) -> Iterator[pa.RecordBatch]:
    """The buckets of all phrases, packed by part of the bitmap; of one bucket, ``min_count`` entries a span suffice."""
    bits = {order: shared.value for order, shared in filters.items()}
    for lang, data in _spans(batches):
        codes, words = _encoded(data)
        found = [bucket[may] for order, bucket, may in _phrases(lang, codes, words, bits) if order in orders]
        buckets, counts = np.unique(np.concatenate(found), return_counts=True)
        buckets = np.repeat(buckets, np.minimum(counts, min_count))
        parts, starts = np.unique(buckets >> np.uint64(PART_BITS), return_index=True)
        lists = np.split(buckets.astype(np.uint16), starts[1:]) if len(parts) else []
        columns = [pa.array(parts.astype(np.int32)), pa.array([b.tobytes() for b in lists], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "buckets"])


def _full_buckets(batches, min_count) -> Iterator[pa.RecordBatch]:
    """One part of the bitmap after the other, from bucket lists sorted by part."""
    rows = ((p, b) for x in batches for p, b in zip(x["part"].to_pylist(), x["buckets"].to_pylist(), strict=True))
    for part, lists in groupby(rows, key=lambda r: r[0]):
        counts = np.zeros(1 << PART_BITS, np.int64)
        for _, some in groupby(enumerate(lists), key=lambda r: r[0] >> 10):
            joined = b"".join(b for _, (_, b) in some)
            counts += np.bincount(np.frombuffer(joined, np.uint16), minlength=len(counts))
        full = counts >= min_count
        if full.any():
            bits = np.packbits(full, bitorder="little").tobytes()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": [bits]})


def _bitmap(texts: DataFrame, orders: tuple[int, ...], filters: dict, min_count: int) -> np.ndarray:
    """One bit for each bucket that holds ``min_count`` phrases of the given lengths or more."""
    lists = texts.mapInArrow(
        partial(_bucket_lists, orders=orders, filters=filters, min_count=min_count), "part int, buckets binary"
    )
    by_part = lists.repartition("part").sortWithinPartitions("part")
    bits = np.zeros((1 << (BUCKET_BITS - PART_BITS), (1 << PART_BITS) // 8), np.uint8)
    for row in by_part.mapInArrow(partial(_full_buckets, min_count=min_count), "part int, bits binary").collect():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _windows(batches, filters) -> Iterator[pa.RecordBatch]:
    """The counted windows of each span, cut where they cannot be frequent, in columns padded with empty words."""
    bits = {order: shared.value for order, shared in filters.items()}
    for lang, data in _spans(batches):
        codes, words = _encoded(data)
        reach = np.zeros(len(codes), np.int8)
        for _, _, may in _phrases(lang, codes, words, bits):
            reach[: len(may)] += may
        padding = len(words)
        names = pa.concat_arrays([words, pa.array([b""], pa.binary())])
        starts = np.flatnonzero(np.array([w != b"." for w in words.to_pylist()], bool)[codes])
        padded = np.append(codes, np.full(LONGEST, padding, codes.dtype))
        columns = [np.where(reach[starts] > k, padded[starts + k], padding) for k in range(LONGEST)]
        counted = pa.table(columns, _WORDS).group_by(_WORDS).aggregate([([], "count_all")]).combine_chunks()
        for some in counted.to_batches():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some), pa.string())]
                + [names.take(some[w]).view(pa.string()) for w in _WORDS]
                + [some["count_all"]],
                ["lang", *_WORDS, "n"],
            )


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """All phrases of one to five words that occur ``min_count`` times in their language: ``lang``, ``words``, ``n``.

    A row without words holds the number of all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    filters = {}
    for orders in FILTER_ORDERS:
        shared = docs.sparkSession.sparkContext.broadcast(_bitmap(texts, orders, filters, min_count))
        filters |= dict.fromkeys(orders, shared)
    schema = ", ".join(["lang string", *[f"{w} string" for w in _WORDS], "n long"])
    windows = texts.mapInArrow(partial(_windows, filters=filters), schema)
    sums = windows.rollup("lang", *_WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    words = F.filter(F.array(*_WORDS), lambda w: w != "")
    whole = F.size("words") == LONGEST - F.bit_count("summed")  # else the sum of windows that end before
    kept = sums.where("lang IS NOT NULL").withColumn("words", words).where(whole)
    return kept.where((F.size("words") == 0) | (F.col("n") >= min_count)).select("lang", "words", "n")


def collocations(docs: DataFrame, min_count: int = 100, covered: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language, by how much more often their parts meet than chance would have it.

    ``docs`` has ``lang`` and ``text``; other columns are ignored.  Words are runs without spaces and tabs, with
    A-Z in lower case; marks such as commas and line ends part pieces, which no phrase crosses.  A phrase of two to
    five words with ``min_count`` occurrences scores by its weakest cut in two: 1,000 times its count ``a`` times the
    language's words ``n``, over the counts ``l`` and ``r`` of both parts, rounded down.  Phrases inside a longer one
    that has ``covered`` % of their occurrences are left out.  Ties go to the more frequent, then to the first in
    byte order.

    A NULL language is ``und``; NULL and empty texts have no words; repeated rows count again.  An empty table gives
    an empty result.
    """
    counts = stored(phrase_counts(docs, min_count), "phrases")
    joined = lambda words: F.array_join(words, " ")
    known = counts.where("size(words) > 0").select("lang", joined("words").alias("part"), "n")
    total = counts.where("size(words) = 0").select("lang", "n")
    phrases = counts.where("size(words) > 1").select("lang", "words", joined("words").alias("phrase"), F.col("n").alias("a"))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "cut",
        joined(F.slice("words", F.lit(1), F.col("cut"))).alias("first"),
        joined(F.slice("words", F.col("cut") + 1, F.size("words"))).alias("rest"),
    )
    parts = cuts.join(known.selectExpr("lang", "part AS first", "n AS l"), ["lang", "first"])
    parts = parts.join(known.selectExpr("lang", "part AS rest", "n AS r"), ["lang", "rest"]).join(bounded_broadcast(total), "lang")
    exact = "(1000 * CAST(a AS DECIMAL(38, 0)) * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)"
    weakest = parts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase").agg(
        F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "cut")).alias("cut")
    )

    longer = phrases.where("size(words) > 2").select(
        "lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")
    )
    inside = longer.select(
        "lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at")
    ).groupBy("lang", joined(F.slice("words", F.col("at"), F.col("size"))).alias("phrase")).agg(F.max("a").alias("longer"))
    free = weakest.join(inside, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered * F.col("cut.a"), F.lit(True))
    )

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.hash("phrase"), F.lit(TOP_GROUPS))  # so that no task sorts all phrases of a language
    in_group = F.row_number().over(W.partitionBy("lang", group).orderBy(*order))
    first = free.select("lang", "phrase", "cut.*").withColumn("rank", in_group).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(table(spark, base, "documents"))
