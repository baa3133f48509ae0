"""Repeated lines across documents, found by an edit-distance join in SQL expressions.

Two lines are alike when at most two edits (inserted, deleted or replaced
characters) turn one into the other.  Every line is cut into three segments:
two edits leave one of them intact, near its old place.  An index holds the
segments by line length; each line looks up the substrings that could be a
segment of a line as long as itself or up to two characters shorter.  Segments
of short lines would be shared by lines that have nothing else in common; short
lines meet instead where leaving out up to two characters of each gives the same
text.  Lines that meet are verified by a banded, bit-parallel edit distance.

Equal lines are one class from the start, and only classes are joined.  Texts
are not shuffled before the verification, only hashes of segments.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.llm.common import only, stored, table
from grosz.llm.components import star_components

MAX_EDITS = 2
MIN_SEGMENT = 5  # characters; shorter ones are shared by lines that have nothing else in common
MIN_CUT_CHARS = 25
MAX_USUAL_CHARS = 2000


def _segment(size: Column, k: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of the ``k``-th of ``edits + 1`` even segments of a line with ``size`` characters."""
    n = edits + 1
    short, spare = F.floor(size / n), size % n  # the last ``spare`` segments are a character longer
    start = k * short + F.greatest(F.lit(0), k - (n - spare))
    return start.cast("int"), (short + (k >= n - spare).cast("int")).cast("int")


def _with_keys(lines: DataFrame, edits: int) -> DataFrame:
    """Adds ``indexed``, hashes of the line's segments, and ``probed``.

    The latter are hashes of those substrings that may be a segment of a line
    as long as this one or up to ``edits`` characters shorter.  Both are empty
    where segments would be shorter than ``MIN_SEGMENT``.  ``brief`` is the line
    itself if it may be close to one of those, for :func:`_brief_keys`.
    """
    lines = lines.withColumn("_size", F.length("line"))
    indexed, probed = [], []
    for fewer in range(edits + 1):
        size = F.col("_size") - fewer
        for k in range(edits + 1):
            lines = lines.withColumns(dict(zip((f"_at{fewer}{k}", f"_long{fewer}{k}"), _segment(size, k, edits), strict=True)))
            # Of the edits, k at most can precede the first intact segment, and the rest follow it.
            low, high = max(-k, fewer - (edits - k)), min(k, fewer + edits - k)
            for shift in range(low, high + 1):
                part = F.substring(F.col("line"), F.col(f"_at{fewer}{k}") + (shift + 1), F.col(f"_long{fewer}{k}"))
                probed.append(F.xxhash64(size, F.lit(k), part))
                if fewer == shift == 0:
                    indexed.append(probed[-1])
    lines = lines.withColumns({"indexed": F.array(*indexed), "probed": F.array(*probed)})
    short, none = F.col("_size") < MIN_SEGMENT * (edits + 1), F.array().cast("array<bigint>")
    lines = lines.withColumns({name: F.when(short, none).otherwise(F.col(name)) for name in ("indexed", "probed")})
    return lines.withColumn("brief", F.when(F.col("_size") < MIN_SEGMENT * (edits + 1) + edits, F.col("line")))


def _brief_keys(edits: int) -> Column:
    """Hashes of what is left of ``brief`` without any 0 to ``edits`` of its characters; none where it is NULL.

    Two lines within the edits have one of these in common.
    """

    def one_less(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))

    left = [F.array("brief")]
    for _ in range(edits):
        left.append(F.array_distinct(F.flatten(F.transform(left[-1], one_less))))
    keys = F.transform(F.array_distinct(F.concat(*left)), lambda text: F.xxhash64(text))
    return F.when(F.col("brief").isNotNull(), keys).otherwise(F.array().cast("array<bigint>"))


def within_edits(a: str, b: str, edits: int = MAX_EDITS) -> Column:
    """Whether at most ``edits`` edits turn the string column ``a`` into ``b``.

    The band of the distance matrix around its diagonal has ``2 * edits + 1``
    diagonals.  One number holds them all as bits, in a lane for each number
    of errors so far: a bit is set when the prefixes that meet on the diagonal
    are that close.  Each character of ``b`` moves all diagonals at once.
    """
    width = 2 * edits + 2  # a lane has a spare bit, into which diagonals leave the band
    band = (1 << (width - 1)) - 1
    lanes = [band << (width * e) for e in range(edits + 1)]
    whole = reduce(int.__or__, lanes)
    first = sum(((1 << (e + 1)) - 1) << edits << (width * e) for e in range(edits + 1))

    def equal(chars: Column, x: Column, j: Column) -> Column:
        """The diagonals on which the ``j``-th character ``x`` of ``b`` equals that of ``a``, in every lane."""
        in_lanes = [sum((1 << k) << (width * e) for e in range(edits + 1)) for k in range(2 * edits + 1)]
        same = [F.get(chars, j + (k - edits)) == x for k in range(2 * edits + 1)]
        return reduce(Column.bitwiseOR, [F.when(s, bits).otherwise(0) for s, bits in zip(same, in_lanes, strict=True)])

    def step(state: Column, matching: Column) -> Column:
        # A match keeps the errors; a replaced or inserted character moves on to the next lane.
        moved = state.bitwiseOR(F.shiftright(state, 1).bitwiseAND(F.lit(whole)))
        state = state.bitwiseAND(matching).bitwiseOR(F.shiftleft(moved, width))
        for lane in lanes[:-1]:  # a character of ``a`` left out: the next diagonal, one more error
            state = state.bitwiseOR(F.shiftleft(state.bitwiseAND(F.lit(lane)), width + 1))
        return state.bitwiseAND(F.lit(whole))

    # An array of one element binds the characters of ``a``, which would else be split off again at every step.
    matches = F.transform(F.array(F.split(a, "")), lambda chars: F.transform(F.split(b, ""), partial(equal, chars)))[0]
    end = F.aggregate(F.when(F.length(b) > 0, matches).otherwise(F.array().cast("array<int>")), F.lit(first), step)
    apart = F.length(a) - F.length(b)
    goal = reduce(
        lambda other, d: F.when(apart == d, F.lit(1 << (edits + d) << (width * edits))).otherwise(other),
        range(-edits, edits + 1),
        F.lit(0),
    )
    return end.bitwiseAND(goal) != 0


def _lines(documents: DataFrame) -> DataFrame:
    """The lines that are not empty: ``row`` (the document's id and text as a hash), ``doc_id``, ``at``, ``line_id``."""
    rows = documents.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    lines = rows.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).where("line != ''")
    return lines.withColumn("line_id", F.xxhash64("line"))


def _parities(line: str) -> Column:
    """Five times 64 bits, each the parity of the number of words, in the last 64 of characters, with one hash.

    An edit changes at most three words and two characters, and so no more bits of each 64.
    """

    def parity(items: Column, part: int) -> Column:
        place = lambda item: F.shiftright(F.xxhash64(item), 6 * part).bitwiseAND(F.lit(63)).cast("int")
        bit = lambda item: F.call_function("shiftleft", F.lit(1).cast("long"), place(item))
        return F.aggregate(items, F.lit(0).cast("long"), lambda bits, item: bits.bitwiseXOR(bit(item)))

    return F.array(*[parity(F.split(line, " "), k) for k in range(4)], parity(F.split(line, ""), 0))


def _alike(one: str, other: str, edits: int) -> Column:
    apart = [F.bit_count(F.col(one)[k].bitwiseXOR(F.col(other)[k])) for k in range(5)]
    return (F.greatest(*apart[:4]) <= 3 * edits) & (apart[4] <= 2 * edits)


def _links(classes: DataFrame, documents: DataFrame, edits: int) -> DataFrame:
    """All pairs of different lines (``a``, ``b``) within the edits, and which of them comes ``later``."""
    # Lines that are in the index by their segments need only look up the shorter ones that are not.
    by_segment = F.size("indexed") > 0
    indexed = F.when(by_segment, F.col("indexed")).otherwise(_brief_keys(edits))
    index = classes.select("line_id", F.explode(indexed).alias("key"))
    probes = classes.select(F.col("line_id").alias("x"), F.explode(F.concat("probed", _brief_keys(edits))).alias("key"))
    buckets = index.groupBy("key").agg(F.min("line_id").alias("y"), F.count("*").alias("n"))
    met = stored(probes.join(buckets, "key").where("x != y OR n > 1"), "line_dedup")

    wanted = stored(met.select(F.explode(F.array("x", "y")).alias("line_id")).distinct(), "line_dedup")
    texts = only(_lines(documents), wanted, "line_id").select("line_id", "line").distinct()
    texts = texts.join(classes.select("line_id", "first"), "line_id").withColumn("parities", _parities("line"))
    texts = stored(texts, "line_dedup")

    known = texts.select("line_id", "parities", F.length("line").alias("size"))
    keys = stored(met.select("key").distinct(), "line_dedup")
    lookups = stored(met.select("key", F.col("x").alias("line_id")).join(known, "line_id"), "line_dedup")
    entries = stored(only(index, keys, "key").join(known, "line_id"), "line_dedup")
    # Lines of one length look each other up; one of the two directions is enough.
    one_way = "x.size > y.size OR x.size = y.size AND x.line_id < y.line_id"
    pairs = lookups.alias("x").join(entries.alias("y"), "key").where(one_way)
    pairs = pairs.where(_alike("x.parities", "y.parities", edits))
    pairs = stored(pairs.select(F.col("x.line_id").alias("a"), F.col("y.line_id").alias("b")).distinct(), "line_dedup")

    side = lambda name: texts.select(F.col("line_id").alias(name), F.struct("line", "first").alias(f"_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").repartition("a", "b")
    later = F.when(F.col("_a.first") > F.col("_b.first"), F.col("a")).otherwise(F.col("b"))
    # Spark's own distance is faster on usual lines, but its time grows with the square of their length.
    usual = F.length("_a.line") <= MAX_USUAL_CHARS
    close = F.when(usual, F.levenshtein("_a.line", "_b.line", edits) >= 0)
    both = both.where(close.otherwise(within_edits("_a.line", "_b.line", edits)))
    return stored(both.select("a", "b", later.alias("later")), "line_dedup")


def repeated_lines(documents: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Every line that is not empty, with its exact copies and the lines close to it.

    Lines are ordered by document id, then by place.  Columns: ``row`` (hash of
    the document's id and text), ``doc_id``, ``at`` (the line's place, from 0),
    ``n_chars``, ``line_id`` (equal for equal lines), ``first_doc_id`` (the
    first document with exactly this line), ``links`` (how many different lines
    are within ``edits`` edits), ``component_id`` (the smallest ``line_id`` that
    can be reached over links) and ``repeated`` (an equal line, or one within
    the edits, came before).  Rows that are equal in id and text count as one
    document.
    """
    lines = _lines(documents)
    place = F.struct("doc_id", "row", "at")
    first = F.min(F.struct(place.alias("first"), "indexed", "probed", "brief")).alias("a")
    classes = stored(_with_keys(lines, edits).groupBy("line_id").agg(first).select("line_id", "a.*"), "line_dedup")

    links = _links(classes, documents, edits)
    ends = links.select(F.explode(F.array("a", "b")).alias("line_id"), "later")
    near = ends.groupBy("line_id").agg(F.count("*").alias("links"), F.expr("bool_or(later = line_id)").alias("near"))
    parts = star_components(links).withColumnRenamed("node", "line_id")
    known = classes.select("line_id", "first").join(near.join(parts, "line_id"), "line_id", "left")
    found = lines.select("line_id", "row", "doc_id", "at", F.length("line").alias("n_chars"))
    return found.join(stored(known, "line_dedup"), "line_id").select(
        "row",
        "doc_id",
        "at",
        "n_chars",
        "line_id",
        F.col("first.doc_id").alias("first_doc_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("component", "line_id").alias("component_id"),
        (F.coalesce("near", F.lit(False)) | (place != F.col("first"))).alias("repeated"),
    )


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CUT_CHARS) -> DataFrame:
    """The documents without their repeated lines, in the same columns; a document of which nothing is left goes.

    Lines of fewer than ``min_chars`` characters often repeat by chance and
    stay.  ``n_chars``, where there is one, follows the text.  Documents without
    repeated lines stay as they are, those without text included.
    """
    repeated = repeated_lines(documents).where(F.col("repeated") & (F.col("n_chars") >= min_chars))
    repeated = repeated.select("row", "at").distinct()
    drops = stored(repeated.groupBy("row").agg(F.collect_list("at").alias("_drop")), "line_dedup")
    rows = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
    rows = rows.join(drops.withColumnRenamed("row", "_row"), "_row", "left")
    dropped = F.col("_drop").isNotNull()
    left = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("_drop", at))
    rows = rows.withColumn("text", F.when(dropped, F.array_join(left, "\n")).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        n_chars = F.length("text").cast(documents.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(dropped, n_chars).otherwise(F.col("n_chars")))
    return rows.where(~dropped | (F.trim("text") != "")).select(*documents.columns)


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines of every document, their links, and which of them repeat earlier ones."""
    return repeated_lines(table(spark, base, "documents")).drop("row")
