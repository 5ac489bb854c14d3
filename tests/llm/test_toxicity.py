"""Toxicity scores on texts made up here, whose insults are invented words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.toxicity import fit_weights, score_toxicity

SCHEMA = "doc_id long, text string, toxicity string"


def learnable():
    return F.col("doc_id") % 4 != 2


@pytest.fixture(scope="module")
def corpus():
    """Every sixth document holds an insult: one of two invented words or a stem with changing endings."""
    pick = random.Random(4)

    def word():
        return "".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 6)))

    docs = []
    for i in range(1600):
        words = [word() for _ in range(pick.randint(5, 80))]
        if i % 6 == 0:
            words.insert(pick.randrange(len(words)), pick.choice(("Zorkan!", "quimpel", "vrestu" + word())))
        docs.append((i, " ".join(words), None))
    return docs


def test_held_out_documents_are_told_apart(spark, corpus):
    labels = [(i, int(i % 6 == 0)) for i in range(0, 1600) if i % 3 == 0] + [(5000, 1), (None, 1), (7, None)]
    odd = [(3000, None, None), (3001, "", None), (None, "Zorkan", None), corpus[0], (3002, "calm words " * 50_000 + "quimpel", None)]
    docs = spark.createDataFrame(corpus + odd, SCHEMA)
    got = score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), learnable(), share=1 / 6).collect()
    assert len(got) == len(corpus) + len(odd) and all(0 <= r.toxicity <= 1 for r in got)
    held_out = [(r.doc_id % 6 == 0, r.toxicity >= 0.3) for r in got if r.doc_id is not None and r.doc_id < 1600 and r.doc_id % 4 == 2]
    assert np.mean([says for toxic, says in held_out if toxic]) > 0.95
    assert np.mean([says for toxic, says in held_out if not toxic]) < 0.02
    score = {r.doc_id: r.toxicity for r in got}
    assert score[3000] == score[3001] < 0.3 and score[None] > 0.3 and score[3002] > 0.3


def test_labels_of_held_out_documents_do_not_matter(spark, corpus):
    docs = spark.createDataFrame(corpus[:400], SCHEMA)
    labels = [(i, int(i % 6 == 0)) for i in range(400)]
    turned = [(i, 1 - t if i % 4 == 2 else t) for i, t in labels]
    a, b = ({r.doc_id: r.toxicity for r in score_toxicity(docs, spark.createDataFrame(x, "doc_id long, toxic int"), learnable()).collect()}
            for x in (labels, turned))
    assert a == b


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "some text", None)], SCHEMA)
    assert [round(r.toxicity, 6) for r in score_toxicity(docs, none, learnable()).collect()] == [0]
    assert score_toxicity(docs.limit(0), none, learnable()).collect() == []


def test_risk_is_corrected_for_toxic_documents_among_the_unlabelled():
    """One feature marks all toxic documents; a fifth of the unlabelled ones have it too."""
    has, lacks = np.array([0], np.int32), np.array([], np.int32)
    weights, bias = fit_weights([has] * 50, [has] * 20 + [lacks] * 80, 1, share=0.2)
    assert weights[0] + bias > 2 and bias < -2
