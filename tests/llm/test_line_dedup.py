import random

from pyspark.sql import functions as F

from grosz.llm.line_dedup import drop_repeated_lines, repeated_lines, within_edits

SCHEMA = "doc_id long, text string"


def edited(rng, text, edits, letters="abż "):
    chars = list(text)
    for _ in range(edits):
        at, kind = rng.randint(0, len(chars)), rng.choice("idr")
        if kind == "i":
            chars.insert(at, rng.choice(letters))
        elif at < len(chars):
            chars[at : at + 1] = [] if kind == "d" else [rng.choice(letters)]
    return "".join(chars)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_distance_equals_the_full_one(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abż ", k=rng.randint(0, 12))) for _ in range(1500)]
    pairs = spark.createDataFrame([(t, edited(rng, t, rng.randint(0, 4))) for t in texts], "a string, b string")
    for edits in (1, 2, 3):
        assert pairs.where(within_edits("a", "b", edits) != (F.levenshtein("a", "b") <= edits)).count() == 0


def test_repeats_equal_a_comparison_of_all_lines(spark):
    rng = random.Random(2)
    bases = [" ".join("".join(rng.choices("abż", k=rng.randint(1, 4))) for _ in range(8)) for _ in range(6)]
    docs = [(k, "\n".join(edited(rng, rng.choice(bases), rng.choice([0, 1, 2, 3])) for _ in range(2))) for k in range(80)]
    docs += [(900, None), (901, ""), (902, "a b\n\na b"), (903, "x" * 30_000 + " y" * 6), (904, "y" + "x" * 29_999 + " y" * 6)]
    lines = [(k, at, line) for k, t in docs for at, line in enumerate((t or "").split("\n")) if line]
    expected = {}
    for n, (k, at, line) in enumerate(lines):
        near = (abs(len(line) - len(x)) <= 2 and (x == line or len(x) < 99 and distance(x, line) <= 2) for *_, x in lines[:n])
        expected[k, at] = any(near)
    expected[904, 0] = True
    got = repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {(r["doc_id"], r["at"]): r["repeated"] for r in got} == expected


def test_short_lines_and_lines_without_spaces_are_found(spark):
    chinese = "本作品采用知识共享署名许可协议进行许可转载请注明出处和作者姓名谢谢"
    docs = [(1, f"MIT\n{chinese}"), (2, f"{chinese}\n\nMIT"), (3, f"a\tb\n{chinese}!")]
    got = repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["at"], r["first_doc_id"], r["repeated"]) for r in got) == [
        (1, 0, 1, False), (1, 1, 1, False), (2, 0, 1, True), (2, 2, 1, True), (3, 0, 3, False), (3, 1, 3, True),
    ]
    kept = drop_repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted(map(tuple, kept)) == [docs[0], (2, "\nMIT"), (3, "a\tb")]


def test_all_links_of_a_family_are_counted(spark):
    base = "the quick brown fox jumps over the lazy dog"
    family = [base, base + "!", base + "!?", base + "!?..", "A" + base[1:], base]
    docs = [*enumerate(family), (9, "a line that is like no other line")]
    got = {r["doc_id"]: r for r in repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()}
    near = {k: len({x for x in family if x != t and distance(x, t) <= 2}) for k, t in docs}
    assert {k: r["links"] for k, r in got.items()} == near
    assert len({got[k]["component_id"] for k in range(6)}) == 1
    assert got[9]["component_id"] == got[9]["line_id"] != got[0]["component_id"]


def test_short_lines_are_linked(spark):
    rng = random.Random(7)
    texts = {"".join(rng.choices("abż ", k=rng.randint(1, 18))) for _ in range(150)}
    texts |= {edited(rng, t, rng.randint(1, 3)) for t in texts}
    docs = [(k, t) for k, t in enumerate(sorted(texts)) if t]
    got = {r["doc_id"]: r["links"] for r in repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == {k: sum(0 < distance(t, x) <= 2 for _, x in docs) for k, t in docs}


def test_dropping_lines(spark):
    line, other = "one two three four five six", "and now for something else"
    rows = [
        (1, f"{line}\nshort", 0, "x"), (2, f"short\n{line}!\n{other}", 0, None), (3, line, 0, "y"), (4, None, None, None),
        (5, "", 0, "z"), (6, f"{other}\n{other}\nend", 0, "row"), (1, f"{line}\nshort", 0, "x"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, class string")
    kept = drop_repeated_lines(documents)
    left = f"short\n{other}"
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [
        rows[0], rows[0], (2, left, len(left), None), rows[3], rows[4], (6, "end", 3, "row"),
    ]
    assert drop_repeated_lines(documents.where("false")).count() == 0
