import os
import random

import numpy as np
import pandas as pd

from grosz.llm import toxicity
from grosz.llm.common import table

STEMS = {"en": ["blarg", "snorf"], "de": ["zwurk"]}  # made-up insults


def texts(n, seed):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        lang = rng.choice(["en", "de"])
        words = ["".join(rng.choices("abcdeo", k=rng.randint(2, 8))) for _ in range(rng.randint(3, 300))]
        toxic = int(k % 5 == 0)
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(STEMS[lang]) + "".join(rng.choices("abcdeo", k=2)) + "!"
        rows.append((k, " ".join(words), lang, toxic))
    return pd.DataFrame(rows, columns=["doc_id", "text", "lang", "toxic"])


def test_unseen_inflections_are_found(spark):
    model = toxicity.fit(texts(600, 1))
    unseen = texts(200, 2)
    odd = [(900, None, None), (901, "", "en"), (902, "a " * 120_000 + "snorfab", "xx"), (903, "?!", None)]
    documents = spark.createDataFrame([*unseen[["doc_id", "text", "lang"]].itertuples(index=False, name=None), *odd],
                                      "doc_id long, text string, lang string")
    got = toxicity.score(documents.withColumn("score", documents.text), model).toPandas().set_index("doc_id")
    right = got.loc[unseen.doc_id, "predicted"].to_numpy() == unseen.toxic.to_numpy()
    assert right.mean() > 0.95
    assert got.score.between(0, 1).all()
    assert (got.loc[[900, 901, 903], "predicted"] == 0).all() and got.loc[900, "score"] == got.loc[901, "score"]
    assert got.loc[902, "score"] > got.loc[901, "score"]


def test_parts_of_a_text_are_scored_as_a_whole(monkeypatch):
    model = toxicity.fit(texts(100, 3))
    sample = texts(30, 4).text
    whole = toxicity._Scorer(model).logits(sample)
    monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", 7)
    assert np.allclose(whole, toxicity._Scorer(model).logits(sample), atol=1e-4)


def test_nothing_to_learn_from(spark):
    model = toxicity.fit(texts(0, 1))
    scored = toxicity.score(spark.createDataFrame([(1, "blarg", "en")], "doc_id long, text string, lang string"), model)
    assert scored.first()["predicted"] == 0
    assert toxicity.score(scored.selectExpr("doc_id", "'' text", "'' lang").where("false"), model).count() == 0


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    scored = toxicity.document_toxicity(spark, base)
    known = scored.where("held_out").join(table(spark, base, "labels"), "doc_id").toPandas()
    hits = ((known.predicted == 1) & (known.toxic == 1)).sum()
    assert hits / known.predicted.sum() > 0.85 and hits / known.toxic.sum() > 0.8


def test_all_labelled_texts_are_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PART_ROWS", 200)
    rows = texts(1000, 5)
    # A made-up insult that only a few of the labelled texts have.
    rare = [(2000 + k, f"abc bed grumpf{'abcde'[k % 5]} cab doe", "en", 1) for k in range(12)]
    known = spark.createDataFrame([*rows.itertuples(index=False, name=None), *rare], "doc_id long, text string, lang string, toxic int")
    learnt = toxicity.training_rows(known.drop("toxic"), known.select("doc_id", "toxic"))
    assert learnt.count() == 1012
    model = toxicity.fit_all(learnt)
    unseen = texts(200, 6)
    asked = spark.createDataFrame(unseen[["doc_id", "text", "lang"]])
    got = toxicity.score(asked, model).toPandas().set_index("doc_id").loc[unseen.doc_id, "predicted"]
    assert (got.to_numpy() == unseen.toxic.to_numpy()).mean() > 0.95


def test_texts_are_not_shuffled_to_meet_few_labels(spark, monkeypatch):
    documents = spark.range(50).selectExpr("id doc_id", "'some text' text", "'en' lang")
    labels = spark.range(20).selectExpr("id doc_id", "1 toxic")
    joins = lambda df: df._jdf.queryExecution().executedPlan().toString()
    known = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the labels' files were large
    try:
        few = toxicity._labelled(documents, labels, 20)
        assert "BroadcastHashJoin" in joins(few) and few.count() == 20
        monkeypatch.setattr(toxicity, "MAX_BROADCAST_KEYS", 10)
        many = toxicity._labelled(documents, labels, 20)
        assert "SortMergeJoin" in joins(many) and many.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", known)
