"""Token counts of documents under a unigram vocabulary.

A pre-token (a word with the space before it, a number, a run of punctuation)
is cut into the vocabulary's tokens so that their scores add up to the most.
That takes one forward pass over its bytes, and pre-tokens that begin alike
share the first part of it: all are inserted in a trie whose nodes keep the
best score and token count up to there.  Each different pre-token is thus
scored once, and only where it leaves the paths known before.

Documents are counted where they lie, without a shuffle.  A task's trie starts
anew when it has reached a bounded size.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.llm.common import table

RANKS_FILE = "byte_bpe_50k.tiktoken"
MAX_NODES = 400_000
LONGEST_IN_TRIE = 256

PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def read_scores(path: str) -> dict[bytes, float]:
    """Scores by token from a file of ranks: log-frequencies, taken to fall in proportion to the rank."""
    with open(path, "rb") as file:
        ranks = (line.split() for line in file if line.strip())
        return {base64.b64decode(token): -math.log(int(rank) + 1) for token, rank in ranks}


class ForwardTrie:
    """Token counts of pre-tokens.  ``scores`` needs every single byte, so that all texts can be cut."""

    def __init__(self, scores: dict[bytes, float]):
        self.scores = scores
        self.longest = max(map(len, scores))
        self._clear()

    def _clear(self) -> None:
        self.children: dict[int, int] = {}
        self.states: list[tuple[float, int]] = [(0.0, 0)]  # by node: best score, and minus its number of tokens
        self.terminal: dict[str, int] = {}

    def _forward(self, word: bytes, end: int, states: list[tuple[float, int]]) -> tuple[float, int]:
        """The best way to cut ``word[:end]``, given those for all shorter beginnings; ties go to fewer tokens."""
        best = (-math.inf, 0)
        for start in range(max(end - self.longest, 0), end):
            score = self.scores.get(word[start:end])
            if score is not None:
                best = max(best, (states[start][0] + score, states[start][1] - 1))
        return best

    def count(self, pre_token: str) -> int:
        known = self.terminal.get(pre_token)
        if known is not None:
            return known
        word, states, node = pre_token.encode("utf-8", "replace"), [self.states[0]], 0
        if len(word) > LONGEST_IN_TRIE:
            for end in range(1, len(word) + 1):
                states.append(self._forward(word, end, states))
            return -states[-1][1]
        if len(self.states) > MAX_NODES:
            self._clear()
        for end, byte in enumerate(word, 1):
            step = node << 8 | byte
            node = self.children.get(step, 0)
            if not node:
                self.children[step] = node = len(self.states)
                self.states.append(self._forward(word, end, states))
            states.append(self.states[node])
        self.terminal[pre_token] = -states[-1][1]
        return -states[-1][1]


def count_tokens(documents: DataFrame, scores: dict[bytes, float]) -> DataFrame:
    """``doc_id``, ``n_pre_tokens`` and ``n_tokens`` of each whole text; both are 0 for NULL and empty texts."""
    shared = documents.sparkSession.sparkContext.broadcast(scores)

    @F.pandas_udf("n_pre_tokens long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = ForwardTrie(shared.value)
        for texts in batches:
            found = (PRE_TOKENS.findall(t) if t else [] for t in texts)
            rows = [(len(words), sum(map(trie.count, words))) for words in found]
            yield pd.DataFrame(rows, columns=["n_pre_tokens", "n_tokens"])

    return documents.select("doc_id", counted("text").alias("c")).select("doc_id", "c.*")


def document_tokens(spark: SparkSession, base: str, ranks: str | None = None) -> DataFrame:
    """Token counts of every document, under the vocabulary file ``ranks`` or the one in ``TOKENIZER_DIR``."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return count_tokens(table(spark, base, "documents"), read_scores(path))
