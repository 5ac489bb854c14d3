"""The stages of the corpus pipeline on small documents made up here."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_columns_of_any_name(spark):
    pick = random.Random(3)

    def text():
        return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 8))) for _ in range(120))

    texts = [text() for _ in range(30)]
    texts += texts[:3] + ["too short", None]
    rows = [(i, t, "en", "web", len(t or ""), 7000 + i, 8000 + i, f"c{i}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int, n_words int, component_id string")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.kept(stage(spark, docs, ""), "test-stage")
        assert docs.columns == columns, name
    found = docs.collect()
    assert all((r.size, r.n_words, r.component_id) == (7000 + r.doc_id, 8000 + r.doc_id, f"c{r.doc_id}") for r in found)
    assert {r.doc_id for r in found} == set(range(30))
