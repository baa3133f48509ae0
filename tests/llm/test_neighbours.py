import numpy as np
import pytest

from grosz.llm import neighbours
from grosz.llm.neighbours import SortedLines, nearest

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors, queries, k):
    ids = np.array(sorted(vectors))
    all_vectors = np.array([vectors[i] for i in ids], np.float64)
    found = {}
    for q in queries:
        others = ids != q
        scores = (all_vectors[others] * np.array(vectors[q], np.float64)).sum(axis=1)
        best = np.lexsort((ids[others], -scores))[:k]
        found[q] = list(zip(ids[others][best].tolist(), scores[best].tolist(), strict=True))
    return found


def test_recall_and_order(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(2000, 24)) * rng.uniform(0.5, 2, (2000, 1))).astype(np.float32)
    data[50:60] = data[0]  # copies tie
    vectors = {k: v.tolist() for k, v in enumerate(data)}
    frame = spark.createDataFrame(list(vectors.items()), SCHEMA)
    rows = nearest(frame, frame.where("vec_id % 20 = 0"), 20).collect()
    expected = brute_force(vectors, range(0, 2000, 20), 20)
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert {q: len(f) for q, f in got.items()} == dict.fromkeys(expected, 20)
    hits = sum(len({v for v, _ in got[q]} & {v for v, _ in expected[q]}) for q in expected)
    assert hits / 2000 > 0.95
    for q, found in got.items():
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
        assert all(s == (data[v].astype(np.float64) * data[q].astype(np.float64)).sum() for v, s in found)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, -3.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
        (7, [None, 1.0]), (8, []), (20, [1.0, 2.0, 3.0]), (40, None), (None, [1.0, 1.0]), (60, [-1.0, 0.0]),
    ]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS size", "2 AS rank")
    got = sorted(map(tuple, nearest(frame, frame.where("vec_id % 20 = 0"), 3).collect()))
    assert got == [
        (0, 1, 1, 0.5), (0, 2, 2, 0.5), (0, 3, 60, -1.0), (60, 1, 1, -0.5), (60, 2, 2, -0.5), (60, 3, 0, -1.0),
    ]
    assert nearest(frame.where("false"), frame.where("false")).count() == 0


@pytest.mark.parametrize(("size", "rank_bytes"), [(1, 1), (255, 1), (256, 2), (3000, 2)])
def test_collisions_are_counted_in_small_numbers(size, rank_bytes):
    rng = np.random.default_rng(3)
    lines = SortedLines(np.arange(size), rng.normal(size=(size, 5)))
    assert lines.ranks.dtype.itemsize == rank_bytes
    places = np.take_along_axis(lines.places, lines.ranks.astype(int), axis=1)  # by line and vector
    queries, radius = rng.normal(size=(70, neighbours.LINES)) * lines.length, rng.uniform(0, 4, 70) * lines.length
    expected = [(np.abs(places - q[:, None]) <= r).sum(axis=0) for q, r in zip(queries, radius, strict=True)]
    assert np.array_equal(list(lines._collisions(queries, radius)), expected)


def test_ties_for_the_last_place_go_to_the_smallest_ids():
    ids = np.arange(40)[::-1]
    lines = SortedLines(ids, np.tile([[1.0, 2.0]], (40, 1)))
    found, scores = lines.search(np.array([1]), np.array([[1.0, 2.0]]), 3)[0]
    assert found.tolist() == [0, 2, 3] and scores.tolist() == [5.0] * 3
