import random

from grosz.llm.components import star_components
from grosz.llm.near_duplicates import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string"


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    size = min(5, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if size else set()


def groups(vertices, links):
    group = {v: v for v in vertices}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def brute_force(docs):
    sets = {k: shingles(t) for k, t in docs}
    alike = lambda x, y: x and y and 100 * len(x & y) >= 75 * len(x | y)
    group = groups(sets, [(a, b) for a in sets for b in sets if a < b and alike(sets[a], sets[b])])
    return {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)] + ["Ähre", "x,"]
    docs, passage = {}, rng.choices(vocabulary, k=60)
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([30, 80, 200])) + passage * (base % 2)
        for _ in range(rng.choice([1, 4, 12])):  # a family that drifts apart, copy by copy
            docs[len(docs) * 7 % 1009] = " ".join(words)
            for _ in range(rng.choice([0, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    short = ["one two", "ONE\ttwo", "two one", "", " \n", None, "a b c d e", "a b c d e ", " ", "a " * 30_000, "a " * 9]
    docs |= {2000 + k: t for k, t in enumerate(short)}
    got = {r[0]: tuple(r)[1:] for r in near_duplicates(spark.createDataFrame(list(docs.items()), SCHEMA)).collect()}
    assert got == brute_force(list(docs.items()))


def test_short_documents_at_the_limit_are_linked(spark):
    docs = []
    for k in range(400):
        size = (3, 6, 9, 12)[k % 4]  # shingles, of which the other document has a third more
        words = [f"w{k}x{n}" for n in range(size + 4 + size // 3)]
        docs += [(2 * k, " ".join(words[: size + 4])), (2 * k + 1, " ".join(words))]
    got = near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()
    assert [r["doc_id"] for r in got if r["component_id"] != r["doc_id"] // 2 * 2] == []


def test_repeated_and_missing_ids(spark):
    rows = [(5, "a b c d e f"), (5, "p q r s t u"), (3, "p q r s t u"), (9, "a b c d e f"), (None, "a b c d e f"), (5, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, True), (3, 3, True), (5, 3, False), (5, 3, False), (5, 5, True), (9, 3, False),
    ]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    documents = spark.createDataFrame([*rows, (8, "x y z"), (8, "x y z")], SCHEMA).selectExpr("1 AS bits", "*", "2 AS node")
    left = drop_near_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted((r["doc_id"] or 0) for r in left.collect()) == [0, 3, 8]


def test_components_of_random_links(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(k, k + 1) for k in range(400, 460)]
    links += [(500, 501 + k) for k in range(50)] + [(7, 7)]
    expected = groups({v for link in links for v in link}, links)
    got = dict(map(tuple, star_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {v: c for v, c in expected.items() if any(v in x and x[0] != x[1] for x in links)}
