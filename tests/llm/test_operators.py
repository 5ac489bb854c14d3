"""Each operator against a plain computation, on small documents made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from marquee.llm import context_trees, jaccard, licenses, mixing, neighbours, packing, pages, quality, sharding, substrings

WORDS = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, mark string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words, copies, edited copies, shared passages, and odd rows."""
    pick = random.Random(3)
    def word():
        return "".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 5)))

    texts = [" ".join(word() for _ in range(pick.randint(1, 400))) for _ in range(40)]
    passage = " ".join(word() for _ in range(70))
    texts += texts[:5] + [t.replace(" ", "\n", 3) + " end" for t in texts[5:10]]
    texts += [f"{word()} {passage} {word()}" for _ in range(6)] + [None, "", " \t\n", "One", "one", "a b a b a b a b", "x" * 5000]
    out = [(i, t, pick.choice(("en", None)), pick.choice(("s1", "s2", None)), "kept") for i, t in enumerate(texts)]
    return out + [out[0], (None, texts[1], None, None, None), (3, "another text under the same id", "en", "s1", "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return WORDS.findall(text or "")


def test_word_statistics(docs, rows):
    got = Counter((r.doc_id, r.n_words, r.n_repeat_words, r.n_dup_lines) for r in quality.judge_documents(docs).collect())
    want = Counter()
    for doc, text, *_ in rows:
        w = words(text)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        twice, seen, lines = Counter(windows), set(), 0
        covered = {i + k for i, x in enumerate(windows) if twice[x] > 1 for k in range(3)}
        for line in (text or "").split("\n"):
            lines += bool(words(line)) and line in seen
            seen.add(line)
        want[doc, len(w), len(covered), lines] += 1
    assert got == want


def test_junk_in_a_rare_source_is_rejected(spark):
    """Made-up texts: one source of plain words, and sources with a single document, plain or full of symbols."""
    pick = random.Random(8)

    def text(symbols):
        return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 8))) + "#$|" * symbols for _ in range(200))

    texts = [(i, text(False), "en", "large") for i in range(120)] + [(200, text(True), "en", "one"), (201, text(False), "en", "two"), (202, text(True), "en", "large")]
    judged = quality.judge_documents(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.filter("not kept").collect()} == {200, 202}


def test_one_more_document_does_not_change_the_verdict_on_others(spark):
    """Made-up texts: a source in which a third of the documents is full of symbols, with 49, 50 and 51 documents."""
    pick = random.Random(9)

    def text(symbols):
        return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 8))) + "#$|" * symbols for _ in range(200))

    large = [(i, text(False), "en", "large") for i in range(150)]
    small = [(1000 + i, text(i % 3 == 0), "en", "small") for i in range(51)]
    for n in (49, 50, 51):
        judged = quality.judge_documents(spark.createDataFrame(large + small[:n], "doc_id long, text string, lang string, source string"))
        assert {r.doc_id for r in judged.filter("not kept").collect()} == set(range(1000, 1000 + n, 3))


def test_shards_hold_equal_bytes(docs, rows):
    placed = sharding.shard_by_bytes(docs, 3, row_bytes=16).collect()
    assert len(placed) == len(rows)
    sizes = Counter()
    for r in placed:
        sizes[r.shard] += len((r.text or "").encode()) + 16
    assert max(sizes.values()) - min(sizes.values()) <= 5016
    for shard in sizes:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))


def test_mix_meets_targets(spark, docs):
    targets = spark.createDataFrame([("s1", 2000.0), ("s2", 900.0), (None, 300.0)], "source string, target double")
    mixed = mixing.mix_sources(docs, targets)
    taken = {r.source: r.taken for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    # With a dozen documents per source, whole copies can miss by half of the largest (400 words).
    assert taken == {"s1": pytest.approx(2000, abs=200), "s2": pytest.approx(900, abs=200), None: pytest.approx(300, abs=200)}
    assert mixed.agg(F.max("copies")).first()[0] <= 2


def test_groups_of_near_copies(docs, rows):
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs, size=3, percent=90).collect())
    order = [2**63 if r[0] is None else r[0] for r in rows]
    sets = []
    for _, text, *_ in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    label = list(order)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and label[i] != label[j] and 100 * len(a & b) >= 90 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    assert got == Counter((r[0], len(s), None if c == 2**63 else c) for r, s, c in zip(rows, sets, label))


def test_repeated_passages_are_cut(docs, rows):
    got = Counter((r.doc_id, r.n_words, " ".join(words(r.kept_text)), r.mark) for r in substrings.remove_repeated_passages(docs).collect())
    order, first = [2**63 if r[0] is None else r[0] for r in rows], {}
    for doc, (_, text, *_) in zip(order, rows):
        w = words(text)
        for i in range(len(w) - 49):
            first[tuple(w[i:i + 50])] = min(doc, first.get(tuple(w[i:i + 50]), doc))
    want = Counter()
    for doc, (own, text, _, _, mark) in zip(order, rows):
        w = words(text)
        gone = {i + k for i in range(len(w) - 49) if first[tuple(w[i:i + 50])] < doc for k in range(50)}
        want[own, len(w), " ".join(x for i, x in enumerate(w) if i not in gone), mark] += 1
    assert got == want


def test_byte_model_is_a_distribution_and_prefers_its_language(spark):
    text, depth = b"the cat sat on the mat and the dog sat on the log", context_trees.DEPTH
    counts = Counter()
    padded = b"\n" * depth + text + b"\n"
    for i in range(depth, len(padded)):
        counts[int.from_bytes(padded[i - depth:i + 1], "big")] += 20
    contexts = {code >> 8 for code in counts} | {int.from_bytes(b"zebras", "big")}
    grams = [(c << 8 | b, counts[c << 8 | b]) for c in contexts for b in range(256)]
    scored = {r.code: r.log10 for r in context_trees.score_grams(spark.createDataFrame(grams, "code long, n long")).collect()}
    for c in contexts:
        assert sum(10.0 ** scored[c << 8 | b] for b in range(256)) == pytest.approx(1, abs=1e-9)
    assert all(scored[code] > np.log10(0.3) for code in counts)


@pytest.mark.parametrize("held", [1 << 20, 50])
def test_rare_contexts_count_in_scores(spark, monkeypatch, held):
    """A word that is a tiny part of a long made-up corpus is still known, whether tasks hold it or not."""
    monkeypatch.setattr(context_trees, "HELD_GRAMS", held)
    pick = random.Random(5)
    filler = [" ".join("".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(4000)) for _ in range(8)]
    word = "zyxwvutsrqponm"
    texts = [*filler, word, word, word, word, "mzoxqvsynwrupt"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in context_trees.score_texts(rows, F.col("doc_id") < 11).collect()}
    assert scores[11] == pytest.approx(scores[10])
    assert scores[11] > -1.0 * len(word) and scores[12] < -1.0 * len(word)


def test_counts_leave_tasks_packed_and_are_exact():
    """Tasks send a few thousand rows of counts for a made-up text, not one for each of its n-grams."""
    pick = random.Random(6)
    texts = [" ".join("".join(pick.choice("abcdeF") for _ in range(6)) for _ in range(3000)), "ab  Ab\tcd", None]
    batch = pa.record_batch([pa.array([True, True, False]), pa.array([t and t.encode() for t in texts], pa.binary())], names=["trained", "text"])
    sent = pa.Table.from_batches(context_trees._count(iter([batch])))
    want = Counter()
    for trained, text in zip((1, 1, 0), texts):
        data = b"\n" * context_trees.DEPTH + " ".join((text or "").lower().split()).encode() + b"\n"
        for i in range(len(data) - context_trees.DEPTH):
            want[int.from_bytes(data[i:i + context_trees.DEPTH + 1], "big")] += trained
    assert sent.num_rows <= 2 << context_trees.PART_BITS < len(want)
    sums = pa.concat_tables([context_trees._sum_part(sent.filter(pc.equal(sent["part"], part))) for part in set(sent["part"].to_pylist())]).to_pylist()
    assert {r["code"]: r["n"] for r in sums if r["kind"] == 1} == want
    assert sorted(r["n"] for r in sums if r["kind"] == 0) == sorted(Counter([w for t in texts[:2] for w in [*t.lower().split(), ""]]).values())


def test_word_frequencies_and_scores_do_not_depend_on_pieces(spark, monkeypatch):
    pick = random.Random(7)
    texts = [" ".join(pick.choice(["the", "The", "cat", "dog", "sat", "ran", "zebra"]) for _ in range(pick.randrange(40))) for _ in range(60)] + ["", None, "unseen cat"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    training = F.col("doc_id") % 5 != 2
    whole = {r.doc_id: r for r in context_trees.score_texts(rows, training).collect()}
    monkeypatch.setattr(context_trees, "PIECE", 13)
    pieces = {r.doc_id: r for r in context_trees.score_texts(rows, training).collect()}
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    known = Counter(w for i, t in enumerate(tokens) if i % 5 != 2 for w in t)
    total = sum(known.values())
    for i, t in enumerate(tokens):
        base = sum(np.log10((known[w] + 1) / (total + len(known) + 1)) for w in t)
        for r in (whole[i], pieces[i]):
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in known for w in t), total)
            assert r.base_score == pytest.approx(base)
        assert pieces[i].score == pytest.approx(whole[i].score)


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_license_notices_are_found(spark):
    texts = [(1, "Some words. Released under the MIT License. More words."), (2, "No notice in this text at all."), (3, None), (4, "")]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.start) for r in found] == [(1, "MIT", 2)]


@pytest.mark.parametrize("text, name", [
    ("It is released under the MIT License, see LICENSE", "MIT"), ("(licensed under CC BY 4.0, see below)", "CC-BY-4.0"),
    ("/*\n * Licensed under\n * the Apache License,\n * Version 2.0; see\n */", "Apache-2.0")])
def test_license_notices_with_other_punctuation(text, name):
    assert [m[0] for m in licenses.Templates(licenses.NOTICES).find(text.encode(), 0.8)] == [name]


GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
       "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
       "are met:\n\n* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
       "\n\n* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
       "documentation and/or other materials provided with the distribution.\n\n{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS")


@pytest.mark.parametrize("text, name", [
    (GNU.format("General", "2"), "GPL-2.0-or-later"), (GNU.format("General", "3"), "GPL-3.0-or-later"),
    (GNU.format("Affero General", "3"), "AGPL-3.0-or-later"), (GNU.format("Lesser General", "2.1"), "LGPL-2.1-or-later"),
    (BSD.format(""), "BSD-2-Clause"), (BSD.format("* Neither the name of the holder may be used. "), "BSD-3-Clause"),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n", "GPL-2.0-only"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense")])
def test_license_versions_and_variants(text, name):
    assert [m[0] for m in licenses.Templates(licenses.NOTICES).find(f"Some words. {text} More words.".encode(), 0.8)] == [name]


def test_nearest_vectors_recall(spark):
    pick = np.random.RandomState(1)
    vectors = pick.normal(size=(400, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for query in range(0, 400, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(-scores)[:10].tolist()))
    assert len(found) == 200 and hits >= 180


def test_nearest_vectors_of_unequal_length_are_all_found(spark):
    pick = np.random.RandomState(2)
    vectors = pick.normal(size=(600, 32)) * np.exp(pick.normal(size=(600, 1)) * 0.5)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).collect()
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == np.argsort(-scores)[:10].tolist()


def test_text_after_elements_without_end_tags():
    model = pages.TreeModel().fit(pages.labelled_pages())
    article = "<article><h1>Title</h1><p>Some text.</p></article>"
    assert model.main_text('<svg class="i"/>' + article) == "Title\n\nSome text."
    assert model.main_text("<html><head><meta charset=utf-8><title>Unseen</title>" + article) == "Title\n\nSome text."
    assert model.main_text('<svg class="i"><text>Unseen</text></svg>' + article) == "Title\n\nSome text."


def test_page_model_on_pages_it_has_not_seen():
    model = pages.TreeModel().fit(pages.labelled_pages())
    right = total = 0
    for page, labels in pages.labelled_pages(100, seed=99):
        chance, _ = model.marginals(page.parents, page.features())
        right += sum((p > 0.5) == bool(y) for p, y in zip(chance, labels))
        total += len(labels)
    assert right / total > 0.97
    text = model.main_text("<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>Some  text.<p>More</article><footer>Legal</footer>")
    assert text == "A & B\n\nSome text.\n\nMore"


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert sharding.shard_by_bytes(empty, 3).count() == 0
    assert substrings.remove_repeated_passages(empty).count() == 0
    assert jaccard.similar_documents(empty).count() == 0
    assert quality.judge_documents(empty).count() == 0
    targets = spark.createDataFrame([("s1", 10.0)], "source string, target double")
    assert mixing.mix_sources(empty, targets).count() == 0


def test_repeated_rows_do_not_hide_links(spark):
    """Made-up texts that differ in a few words; every row occurs three times."""
    pick = random.Random(11)
    base = ["".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(200)]
    texts = []
    for i in range(8):
        edited = list(base)
        for place in pick.sample(range(200), 2):
            edited[place] = f"new{i}{place}"
        texts.append((i, " ".join(edited)))
    once = jaccard.similar_documents(spark.createDataFrame(texts, "doc_id long, text string"), size=3, percent=90)
    thrice = jaccard.similar_documents(spark.createDataFrame(texts * 3, "doc_id long, text string"), size=3, percent=90)
    grams = [{tuple(w[i:i + 3]) for i in range(198)} for w in (t.split() for _, t in texts)]
    parent = list(range(8))
    for _ in parent:
        for a in range(8):
            for b in range(8):
                if 100 * len(grams[a] & grams[b]) >= 90 * len(grams[a] | grams[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    want = dict(enumerate(parent))
    assert len(set(parent)) < 8
    assert {r.doc_id: r.component_id for r in once.collect()} == {r.doc_id: r.component_id for r in thrice.collect()} == want


def test_prefix_tree_finds_exactly_the_similar_sets():
    """Made-up sets of every size, many of them edited copies near the limit."""
    pick = np.random.RandomState(4)
    base = pick.randint(0, 2**63, 60).astype(np.uint64) * np.uint64(2)
    sets = [np.unique(np.append(base[pick.rand(60) < 0.97], pick.randint(0, 2**63, pick.randint(0, 4)).astype(np.uint64))) for _ in range(120)]
    sets += [base[:1], base[1:2], base[:10], np.sort(base)[:9], np.arange(5, dtype=np.uint64)]
    sets = [np.unique(s) for s in sets]
    sets = [np.array(s, np.uint64) for s in sorted({tuple(s.tolist()) for s in sets})]
    for percent in (80, 90):
        tree = jaccard.PrefixTree(sets, percent)
        found = {frozenset((int(tree.order[i]), int(tree.order[j]))) for i in range(len(sets)) for j in tree.similar(i)}
        want = {frozenset((i, j)) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
                if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))}
        assert found == want and 0 < len(want) < len(sets) ** 2 / 2
