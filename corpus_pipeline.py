"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left, and its decisions
take effect: rejected documents and near copies go, repeated passages are cut
out, and the mix leaves out or repeats documents.  Columns beyond those that the
stages work on keep their values, whatever their names.
"""

from __future__ import annotations

import os
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import jaccard, mixing, packing, quality, substrings
from marquee.llm.tables import kept, read_table, row_mark, word_count


WORKED_ON = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_columns(stage):
    """A stage that sees further columns under names of their own, so none of its results can take their place."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aside = {c: f"__column_{i}" for i, c in enumerate(docs.columns) if c not in WORKED_ON}
        done = stage(spark, docs.withColumnsRenamed(aside), sf_dir)
        return done.withColumnsRenamed({name: c for c, name in aside.items()})

    return run_stage


@keeping_columns
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    marked = docs.withColumn("__mark", row_mark(docs))
    judged = quality.judge_documents(marked, carry=("__mark", "lang", "source"))
    rejected = judged.filter("not kept").select("__mark")
    return marked.join(rejected, "__mark", "left_anti").select(*docs.columns)


@keeping_columns
def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return jaccard.one_of_each(docs)


@keeping_columns
def documents_without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go."""
    cut = substrings.remove_repeated_passages(docs).filter(F.col("n_removed") < F.greatest("n_words", F.lit(1)))
    return cut.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}).select(*docs.columns)


@keeping_columns
def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    sources = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    targets = kept(mixing.capped_targets(mixing.repeating_weights(sources)), "mix-targets")
    mixed = mixing.mix_sources(docs, targets)
    return mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens, by the tokenizer in the folder that TOKENIZER_DIR names."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return packing.pack_documents(docs, tokenizer)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("repeated passages", documents_without_repeats),
    ("source mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
