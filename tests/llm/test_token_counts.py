import os
import random

from grosz.llm import token_counts
from grosz.llm.token_counts import ForwardTrie, count_tokens, read_scores


def all_cuts(word, scores):
    """Every way to cut the word into tokens, as (score, minus the number of tokens)."""
    if not word:
        return [(0.0, 0)]
    heads = [k for k in range(1, len(word) + 1) if word[:k] in scores]
    return [(scores[word[:k]] + s, n - 1) for k in heads for s, n in all_cuts(word[k:], scores)]


def test_counts_are_those_of_the_best_cut(monkeypatch):
    rng = random.Random(6)
    tokens = {bytes(rng.choices(b"abc", k=rng.randint(2, 4))) for _ in range(25)} | {b"a", b"b", b"c"}
    scores = {t: -rng.choice([0.5, 1.0, 1.5, 2.25]) for t in sorted(tokens)}
    monkeypatch.setattr(token_counts, "MAX_NODES", 300)
    trie = ForwardTrie(scores)
    for _ in range(600):
        word = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        assert trie.count(word) == -max(all_cuts(word.encode(), scores))[1]
    assert trie.count("abc" * 200) == trie.count("abc" * 200) > 100


def test_whole_documents(spark):
    scores = read_scores(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS_FILE))
    rows = [(1, " the the"), (2, None), (3, ""), (4, "x" * 50_000), (5, "\U0001f600 \n\n")]
    got = {r[0]: tuple(r)[1:] for r in count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), scores).collect()}
    assert got[1] == (2, 2) and got[2] == got[3] == (0, 0)
    assert got[4][0] == 1 and got[4][1] > 1000 and got[5][0] == 2
