import os

import corpus_pipeline
from grosz.llm.common import noted_tables


def test_all_stages_on_a_small_corpus(spark, small, monkeypatch):
    kept, left_over = {}, []

    def counted(name, stage):
        def run(session, docs, base):
            kept[name] = docs.count()
            result = stage(session, docs, base)
            left_over.append(list(corpus_pipeline._left_over))
            return result

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s) for s in corpus_pipeline.STAGES])
    placed = corpus_pipeline.run(spark, small)
    sizes = list(kept.values())
    assert sizes[0] == spark.read.parquet(f"{small}/documents.parquet").count()
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2
    assert placed.select("doc_id").distinct().count() == sizes[-1]
    assert left_over[1] and left_over[2]
    assert not any(os.path.exists(path.removeprefix("file:")) for paths in left_over[:-1] for path in paths)


def test_only_the_innermost_list_notes_tables(spark):
    from grosz.llm.common import stored

    outer, inner = [], []
    with noted_tables(outer):
        stored(spark.range(1), "a")
        with noted_tables(inner):
            stored(spark.range(1), "b")
    stored(spark.range(1), "c")
    assert len(outer) == len(inner) == 1 and outer != inner
