"""Fill-in-the-middle texts against a plain cut with a pattern, on texts made up here."""

from __future__ import annotations

import hashlib
import random
import re

from marquee.llm.fill_in_middle import fill_in_middle, restored

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_cut(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_equals_the_plain_cut_and_restores_the_text(spark):
    pick = random.Random(2)
    texts = ["".join(pick.choice("ab é\n\t漢🙂<>  ") for _ in range(pick.randint(0, 60))) for _ in range(400)]
    texts += [None, "", " ", "\n\n", "word", " word", "word ", "<P", "a <S> b", "long " * 30_000, "x" * 200_000]
    rows = [(i, t, "kept", "replaced", 7) for i, t in enumerate(texts)]
    rows += [rows[3], (None, "no id at all", "", "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, output string, __one int").coalesce(1)
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "source", "form", "n", "prefix_chars", "middle_chars", "output"]
    got = made.select("doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output", restored(made.output, made.form).alias("back")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[2:7] == plain_cut(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
