import random

from grosz.llm.packing import LENGTHS, best_fit, pack, with_token_counts


def test_every_token_has_one_place(spark):
    rng = random.Random(4)
    docs = [(k, int(rng.lognormvariate(6, 1.5))) for k in range(3000)]
    docs += [(9001, 0), (9002, None), (9003, 8192), (9004, 8193), (9005, 100_000), (None, 5), (7, 30), (7, 30)]
    rows = pack(spark.createDataFrame(docs, "doc_id long, n_tokens long"), group_documents=800).collect()
    assert sum(r["n_tokens"] for r in rows) == sum(n or 0 for _, n in docs)
    assert {r["doc_id"] for r in rows if r["sequence"] is None} == {9001, 9002}
    cut = sorted((r["piece"], r["from_token"], r["n_tokens"]) for r in rows if r["doc_id"] == 9005)
    assert cut == [(k, 8192 * k, min(8192, 100_000 - 8192 * k)) for k in range(13)]
    sequences = {}
    for r in rows:
        if r["sequence"]:
            sequences.setdefault((r["sequence"], r["length"]), []).append((r["offset"], r["n_tokens"]))
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, length), parts in sequences.items():
        ends = [0]
        for offset, n in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + n)
        assert length == min(x for x in LENGTHS if x >= ends[-1])
    assert sum(n or 0 for _, n in docs) / sum(length for _, length in sequences) > 0.97


def test_the_cheapest_length_is_opened_and_shrinks():
    assert best_fit([], (4, 8)) == ([], [], [])
    assert best_fit([100], LENGTHS)[2] == [512]
    _, _, lengths = best_fit([100] * 1000, LENGTHS)
    assert max(lengths) < 8192 and sum(lengths) < 1.05 * 100_000


def test_token_counts(spark):
    rows = [(1, "Äh, it's 25.5!"), (2, None), (3, ""), (4, " \n")]
    counted = with_token_counts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, counted.collect())) == [(1, 9), (2, 0), (3, 0), (4, 0)]
    assert pack(counted.where("false")).count() == 0
