"""Packing documents into training sequences of several permitted lengths.

Documents are placed by best fit, largest first.  When no open sequence has
room, the length is opened that costs least for each token it is expected to
hold, given the documents still to be placed.  In the end every sequence
shrinks to the shortest permitted length that holds its contents.

Only token counts travel.  They are dealt by hash to groups of bounded size,
each of which is packed in one task; at most a few sequences of each group
stay partly empty.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.llm.common import table

LENGTHS = (512, 1024, 2048, 4096, 8192)
GROUP_DOCUMENTS = 50_000
# A sequence costs its length, more for long ones as attention is quadratic, and a fixed share of a training step.
ATTENTION_LENGTH, STEP_TOKENS = 32_768, 64

_PLACED = "doc_id long, piece int, from_token long, n_tokens long, sequence string, length int, offset int"


def cost(length: int) -> float:
    return length * (1 + length / ATTENTION_LENGTH) + STEP_TOKENS


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Place pieces of the given sizes, none longer than the longest sequence.

    Returns each piece's sequence and its offset there, and the sequences' lengths.
    """
    sequence_of, offset_of = [0] * len(sizes), [0] * len(sizes)
    opened: list[int] = []
    used: list[int] = []
    rooms: list[int] = []  # the different amounts of room left, sorted
    with_room: dict[int, list[int]] = defaultdict(list)
    waiting = sum(sizes)
    for piece in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        size = sizes[piece]
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms.pop(at)
        else:
            fitting = [n for n in lengths if n >= size]
            room = min(fitting, key=lambda n: (cost(n) / min(n, waiting), n))
            sequence = len(opened)
            opened.append(room)
            used.append(0)
        waiting -= size
        sequence_of[piece], offset_of[piece] = sequence, used[sequence]
        used[sequence] += size
        if left := room - size:
            if not with_room[left]:
                insort(rooms, left)
            with_room[left].append(sequence)
    return sequence_of, offset_of, [lengths[bisect_left(lengths, n)] for n in used]


def pack(counted: DataFrame, lengths: tuple[int, ...] = LENGTHS, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Place documents (``doc_id``, ``n_tokens``) in sequences of the permitted lengths.

    A document longer than the longest sequence is cut into pieces of that
    length and a rest.  One without tokens (0 or NULL) has a single row without a
    sequence.  Columns: ``doc_id``, ``piece`` (from 0), ``from_token``,
    ``n_tokens``, ``sequence``, ``length`` of the sequence, ``offset`` in it.
    """
    lengths = tuple(sorted(lengths))
    longest = lengths[-1]
    counted = counted.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("all"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("all") - 1, F.lit(0)), F.lit(longest).cast("long"))
    pieces = counted.select("doc_id", "all", F.posexplode(starts).alias("piece", "from_token"))
    pieces = pieces.withColumn("n_tokens", F.least(F.col("all") - F.col("from_token"), F.lit(longest))).drop("all")
    groups = math.ceil(pieces.count() / group_documents) or 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        part = rows.part.iat[0]
        rows = rows.drop(columns="part").sort_values(["doc_id", "piece", "n_tokens"], ignore_index=True)
        filled = rows.n_tokens.to_numpy() > 0
        sequence, offset, capacity = best_fit(rows.n_tokens[filled].tolist(), lengths)
        rows["sequence"], rows["length"], rows["offset"] = None, pd.NA, pd.NA
        rows.loc[filled, "sequence"] = [f"{part}-{s}" for s in sequence]
        rows.loc[filled, "length"] = np.array(capacity, np.int64)[sequence] if sequence else []
        rows.loc[filled, "offset"] = offset
        return rows.astype({"doc_id": "Int64", "length": "Int64", "offset": "Int64"})

    return pieces.groupBy("part").applyInPandas(place, _PLACED)


def with_token_counts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_tokens``: the words and single punctuation marks of the text; 0 for NULL."""
    tokens = F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"))
    return documents.select("doc_id", F.coalesce(tokens, F.lit(0)).alias("n_tokens"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The training sequence of every document."""
    return pack(with_token_counts(table(spark, base, "documents")))
