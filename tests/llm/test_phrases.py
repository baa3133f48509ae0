import random
import re
from collections import Counter, defaultdict

from grosz.llm import phrases
from grosz.llm.phrases import collocations

SCHEMA = "doc_id long, lang string, text string"


def brute_force(docs, min_count, covered, best):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text in docs:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= covered * a and inside(q) for q, b in frequent.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1):
            rows.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def found(spark, docs, *args):
    return sorted(map(tuple, collocations(spark.createDataFrame(docs, SCHEMA), *args).collect()))


def test_equals_counting_every_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SPAN_BYTES", 200)
    rng = random.Random(3)
    # Made-up words; some phrases repeat whole, so that they cover their parts.
    words = ["the", "The", "of", "żółw", "a b", "x", "y", "\x00", "née", "wOrd"] + [f"rare{k}" for k in range(300)]
    fixed = ["new york city", "as soon as possible now", "a a a a a a a", "to be or not to be"]
    docs = []
    for k in range(120):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words[: rng.choice([6, 310])]) for _ in range(80)]
        marks = [rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".", "!"]) for _ in parts]
        docs.append((k, rng.choice(["en", "en", "pl", None]), "".join(a + b for a, b in zip(parts, marks))))
    docs += docs[:5] + [(900, "en", None), (901, "en", ""), (902, None, " \t.,"), (None, "de", "one two")]
    for args in [(10, 100, 2000), (4, 60, 7)]:
        expected = brute_force(docs, *args)
        assert len(expected) > 10
        assert found(spark, docs, *args) == expected


def test_long_text_and_empty_table(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SPAN_BYTES", 1000)
    docs = [(1, "en", "left right " * 20_000 + ". " + "no stop here " * 10)]
    assert found(spark, docs, 100, 100, 5) == brute_force(docs, 100, 100, 5)
    assert found(spark, []) == []
