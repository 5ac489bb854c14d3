"""Each operator over the tables of a data folder, with its production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    centroids,
    context_trees,
    fill_in_middle,
    jaccard,
    licenses,
    mixing,
    neighbours,
    packing,
    pages,
    quality,
    sharding,
    substrings,
    toxicity,
)
from marquee.llm.tables import SPACES, kept, read_table, word_count


def text_crc32(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    judged = quality.judge_documents(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance", "lang", "source")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes (16 bytes of overhead per document)."""
    placed = sharding.shard_by_bytes(read_table(spark, folder, "documents"), 40, row_bytes=16)
    return placed.select(
        "doc_id", (sharding.text_bytes(F.col("text")) + 16).alias("size"), text_crc32(F.col("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of every document."""
    docs = kept(read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("words"), F.xxhash64("doc_id", "text").alias("hash")), "mix-sizes")
    sources = docs.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = kept(mixing.capped_targets(mixing.repeating_weights(sources)), "mix-targets")
    mixed = mixing.mix_sources(docs, targets, size=F.col("words"), mark=F.col("hash")).withColumnRenamed("source", "__source").drop("target")
    return mixed.join(targets, F.col("source").eqNullSafe(F.col("__source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after passages of 50 words that an earlier document has are removed."""
    cut = substrings.remove_repeated_passages(read_table(spark, folder, "documents"))
    words = F.regexp_replace(F.btrim(F.coalesce("kept_text", F.lit("")), F.lit(SPACES)), "[ \\x09-\\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: three-word n-grams, similarity of 0.9 or more."""
    grouped = jaccard.similar_documents(read_table(spark, folder, "documents").select("doc_id", "text"), size=3, percent=90)
    return grouped.select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens.

    `tokenizer` is the path of a tokenizer definition; by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), path.read_text(encoding="utf-8"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every vec_id that is divisible by 20."""
    return neighbours.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def id_fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster among eight, after ten rounds."""
    found = centroids.cluster_vectors(read_table(spark, folder, "embeddings"), k=8, rounds=10, dimensions=64, scale=1024, seed=3)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the three quarters of the documents that are not held out."""
    held_out = id_fold(4) == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, read_table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text, and the text restored from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability, by models of the six sevenths of the documents that are not held out."""
    scores = context_trees.score_texts(read_table(spark, folder, "documents"), id_fold(7) != 2)
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
