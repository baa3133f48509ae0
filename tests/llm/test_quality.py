import random

import pandas as pd

from grosz.llm import quality

SCHEMA = "doc_id long, text string, source string, lang string"


def rows(n, seed):
    """Made-up prose (quality 1) and made-up junk (0)."""
    rng = random.Random(seed)
    made = []
    for k in range(n):
        words = ["".join(rng.choices("abcdeo", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 300))]
        good = int(rng.random() < 0.75)
        if not good:
            words = [w.upper() + "!!" for w in words] if rng.random() < 0.5 else words[:3] * 40
        made.append((k, " ".join(words), f"site{rng.choice([1, 2]) if good else 3}", rng.choice(["en", None]), good))
    return pd.DataFrame(made, columns=["doc_id", "text", "source", "lang", "quality"])


def test_both_views_learn_from_each_other(spark):
    model = quality.co_train(rows(120, 1), rows(500, 2).drop(columns="quality"))
    unseen = rows(300, 3)
    odd = [(900, None, None, None), (901, "", "site1", "en"), (902, " \n", "x", "y"), (903, "word " * 200_000, None, "en")]
    frame = unseen.drop(columns="quality").itertuples(index=False, name=None)
    documents = spark.createDataFrame([*frame, *odd], SCHEMA).withColumn("kept", quality.F.lit("x"))
    got = quality.score(documents, model).toPandas().set_index("doc_id")
    for view in ("content", "metadata", "quality"):
        assert ((got.loc[unseen.doc_id, view] >= 0.5).to_numpy() == (unseen.quality == 1)).mean() > 0.95
    assert (got.loc[[900, 901, 902], "quality"] == 0).all() and not got.loc[903, "kept"]
    good = quality.keep_good(documents, model)
    assert good.columns == documents.columns and good.count() == got.kept.sum()


def test_nothing_to_learn_from(spark):
    assert quality.co_train(rows(0, 1), rows(9, 1)) is None
    documents = spark.createDataFrame([(1, "Some text.", None, None), (2, None, None, None)], SCHEMA)
    assert [r["doc_id"] for r in quality.keep_good(documents, None).collect()] == [1]
    assert quality.score(documents.where("false"), None).count() == 0
