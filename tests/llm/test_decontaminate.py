import hashlib
import random
import re

from grosz.llm.decontaminate import contamination, decontaminate

SCHEMA = "doc_id long, text string"
ITEMS = "item_id long, text string"


def words(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(doc, items, window=10):
    mine, hit, found = words(doc), set(), set()
    for name, text in items:
        theirs = words(text)
        size = min(window, len(theirs))
        passages = {tuple(theirs[k : k + size]) for k in range(len(theirs) - size + 1)} if size else set()
        for k in range(len(mine) - size + 1):
            if tuple(mine[k : k + size]) in passages:
                hit |= set(range(k, k + size))
                found.add(str(name))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(mine), len(hit), len(found), digest, bool(hit)


def test_matches_equal_a_scan_of_all_windows(spark):
    rng = random.Random(5)
    # Few different words, so that passages overlap, repeat and share endings.
    text = lambda n: " ".join(rng.choice(["a", "B", "ż", "7"]) for _ in range(n))
    items = [(k, text(rng.choice([0, 1, 4, 9, 10, 11, 25]))) for k in range(3, 25)]
    items = [i for i in items if len(words(i[1])) not in (1,)] + [(1, None), (2, "?!"), (40, items[0][1])]
    docs = [(k, text(rng.randrange(60))) for k in range(60)] + [(97, None), (98, ""), (99, "..."), (100, "q " * 50_000)]
    docs += [(200 + k, f"x, {i[1]} - y") for k, i in enumerate(items)]
    expected = {k: brute_force(t, items) for k, t in docs}
    documents, benchmark = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, ITEMS)
    for options in ({}, {"block_chars": 100}):
        got = {r[0]: tuple(r)[1:] for r in contamination(documents, benchmark, **options).collect()}
        assert got == expected


def test_cutting_keeps_clean_text_and_columns(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [
        (1, "Before, it said: " + passage.upper() + "; and then it went on for a good while after that.", 0, "x"),
        (2, passage, 0, None),
        (3, "one two three", 13, "items"),
        (4, None, None, None),
        (5, "", 0, None),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, items string")
    kept = decontaminate(documents, spark.createDataFrame([(7, passage)], ITEMS))
    assert kept.columns == documents.columns
    text = "Before, it said: ; and then it went on for a good while after that."
    assert sorted(map(tuple, kept.collect())) == [(1, text, len(text), "x"), *rows[2:]]


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b")], SCHEMA)
    benchmark = spark.createDataFrame([], ITEMS)
    assert contamination(none, benchmark).count() == 0
    assert contamination(some, benchmark).first()["contaminated"] is False
