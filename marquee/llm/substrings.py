"""Removal of long passages that an earlier document already has.

The corpus is read as a de Bruijn graph of words: a k-mer that any 50-word
window would pick as its smallest by hash is an edge, and equal passages pick
equal edges.  Edges seen in one document only are dropped.  Where every
occurrence of an edge has the same surroundings the path does not branch, and
the edge stands for all windows around it.  Only around branching edges are
windows compared one by one, by their whole word sequence and their coordinates
in the source texts.  Edges and windows meet in grouped minima, so a passage
that millions of documents share costs one small row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.llm.tables import columns_of, in_tasks, kept, row_mark, without
from marquee.llm.words import Windows, signed, word_edges, word_hashes

#: Words of an edge of the graph.
EDGE = 12
#: The order of a document without an id: after all others.
LAST = 2**63 - 1
_RESULTS = [StructField("kept_text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]


def _window_edges(words: Windows, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All k-mer hashes, and for every window the position of the k-mer it picks."""
    kmers = words.runs(EDGE)
    if words.n < window:
        return kmers, np.empty(0, np.int64)
    choices = np.lib.stride_tricks.sliding_window_view(kmers, window - EDGE + 1)
    return kmers, choices.argmin(axis=1) + np.arange(len(choices))


def _describe(window: int):
    """Per document: a hash of all its words, and its edges with their surroundings."""
    schema = pa.schema([("mark", pa.int64()), ("doc", pa.int64()), ("n_words", pa.int64()), ("whole", pa.int64()),
                        ("edges", pa.list_(pa.struct([("edge", pa.int64()), ("around", pa.int64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, docs, texts = columns_of(batch)
            counts, wholes, edges, around, ends = [], [], [], [], [0]
            for text in texts:
                words = Windows(word_hashes(text))
                counts.append(words.n)
                wholes.append(int(signed(words.runs(words.n))[0]) if words.n else 0)
                kmers, picked = _window_edges(words, window)
                at = np.unique(picked)
                first, last = np.maximum(at - (window - EDGE), 0), np.minimum(at + window, words.n)
                context = words.spans(first, last) + (at - first).astype(np.uint64)
                pairs = np.unique(np.stack([kmers[at], context], axis=1), axis=0) if len(at) > 1 else np.stack([kmers[at], context], axis=1)
                edges.append(pairs[:, 0])
                around.append(pairs[:, 1])
                ends.append(ends[-1] + len(pairs))
            rows = pa.StructArray.from_arrays(
                [pa.array(signed(np.ascontiguousarray(np.concatenate(x)))) for x in (edges, around)], ["edge", "around"])
            yield pa.record_batch([pa.array(marks, pa.int64()), pa.array(docs, pa.int64()), pa.array(counts, pa.int64()),
                                   pa.array(wholes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)], schema=schema)

    return run, "mark long, doc long, n_words long, whole long, edges array<struct<edge: long, around: long>>"


def _branching_windows(window: int):
    """The hash and the start of every window that picks one of the given edges."""
    schema = pa.schema([("mark", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("window", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mark, doc, text, edges in zip(*columns_of(batch)):
                words = Windows(word_hashes(text))
                kmers, picked = _window_edges(words, window)
                starts = np.flatnonzero(np.isin(signed(kmers)[picked], np.array(edges, np.int64)))
                hashes = signed(words.runs(window))[starts]
                yield pa.record_batch([pa.array(np.full(len(starts), mark)), pa.array(np.full(len(starts), doc)),
                                       pa.array(starts.astype(np.int32)), pa.array(hashes)], schema=schema)

    return run, "mark long, doc long, start int, window long"


def _cut(window: int, schema: pa.Schema):
    """Cut the words of repeated windows out of the text; what stays keeps its white space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            given = [batch[c].to_pylist() for c in ("__text", "__copy", "__straight", "__starts")]
            for text, copy, edges, starts in zip(*given):
                first, end = word_edges(text or b"")
                hits = [np.array(starts or [], np.int64)]
                if edges:
                    kmers, picked = _window_edges(Windows(word_hashes(text)), window)
                    hits.append(np.flatnonzero(np.isin(signed(kmers)[picked], np.array(edges, np.int64))))
                at = np.unique(np.concatenate(hits))
                if copy:
                    at = np.arange(len(first) - window + 1)
                steps = np.zeros(len(first) + 1, np.int64)
                steps[at] += 1
                steps[at + window] -= 1
                stays = np.cumsum(steps[:-1]) == 0
                if len(at):
                    turns = np.flatnonzero(np.diff(stays, prepend=False, append=False))
                    text = b"\n".join(text[first[a]:end[b - 1]] for a, b in zip(turns[::2], turns[1::2]))
                texts.append(text)
                counts.append(len(first))
                removed.append(len(first) - int(stays.sum()))
            carried = batch.select([n for n in batch.schema.names if n in schema.names]).columns
            new = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.record_batch([*carried, *new], names=schema.names)

    return run


def remove_repeated_passages(docs: DataFrame, *, window: int = 50) -> DataFrame:
    """All documents with n_words, n_removed and kept_text.

    A word is removed if any run of `window` consecutive words that covers it
    also occurs in a document with a smaller doc_id; runs are judged on the
    input.  Text before, between and after removed passages stays as it is, in
    pieces joined by a line break.  A null text has no words and kept_text null;
    a null doc_id comes after all others.  Rows that share an id do not remove
    each other's text.  Needs doc_id (an integer) and text; input columns named
    like the results are replaced.
    """
    docs = without(docs, "n_words", "n_removed", "kept_text")
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    texts = docs.filter("text is not null").select(row_mark(docs).alias("mark"), order.alias("doc"), F.col("text").cast("binary").alias("text"))
    described = kept(in_tasks(texts, *_describe(window)), "passages-edges")

    # Of documents with the same words, the first stands for all; later ones go wholly.
    long = described.filter(F.col("n_words") >= window)
    classes = long.groupBy("whole").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    copies = kept(long.select("mark", "doc", "whole").join(classes, "whole").filter("doc > first").select("mark").distinct(), "passages-copies")
    edges = long.join(copies, "mark", "left_anti").select("mark", "doc", F.explode("edges").alias("e")).select("mark", "doc", "e.*")
    repeated = edges.groupBy("edge").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"),
        (F.min("around") != F.max("around")).alias("branches")).filter("first < last")
    found = kept(
        edges.select("mark", "doc", "edge").join(repeated, "edge").filter("branches or doc > first")
        .groupBy("mark").agg(F.collect_set(F.when(F.col("branches"), F.col("edge"))).alias("branching"),
                             F.collect_set(F.when(~F.col("branches"), F.col("edge"))).alias("straight")), "passages-found")

    branching = found.filter(F.size("branching") > 0).select("mark", "branching")
    windows = kept(in_tasks(texts.join(branching, "mark"), *_branching_windows(window)), "passages-windows")
    firsts = windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    starts = windows.join(firsts, "window").filter("doc > first").groupBy("mark").agg(F.collect_set("start").alias("__starts"))

    cuts = (
        starts.unionByName(found.filter(F.size("straight") > 0).select("mark", F.col("straight").alias("__straight")), True)
        .unionByName(copies.withColumn("__copy", F.lit(True)), True)
        .groupBy(F.col("mark").alias("__mark")).agg(*[F.first(c, True).alias(c) for c in ("__copy", "__straight", "__starts")]))
    marked = docs.withColumns({"__text": F.col("text").cast("binary"), "__mark": row_mark(docs)})
    schema = StructType([*docs.schema.fields, *_RESULTS])
    return in_tasks(marked.join(cuts, "__mark", "left"), _cut(window, to_arrow_schema(schema)), schema)
