"""Quality rules: robust multivariate outliers among documents of one language and source.

Each document is described by a few rates (word length, symbols, capitals,
punctuation, repeated lines and words).  A minimum-covariance-determinant
estimate gives the centre and spread of the bulk of each (language, source)
group: concentration steps refit mean and covariance on the share of documents
nearest to the current centre.  Documents far from the centre by Mahalanobis
distance are rejected.  All of it is column expressions and grouped sums.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import SPACES, kept

GAPS = "[ \\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = "!?;:=_~^+@/{}()"
#: Runs of characters that are none of these.
SIGNS = "[^#*$%&|<>A-Z!?;:=_~^+@/{}()]+"

#: Each statistic's least standard deviation per square root of a word, so that
#: a statistic that is the same in most documents still has a scale.
FLOORS = {"length": 1.0, "symbols": 0.3, "capitals": 0.6, "marks": 0.4, "lines": 0.6, "repeats": 1.2}
#: Words beyond which a longer text makes its rates hardly more certain.
CERTAIN_WORDS = 300.0
#: Share of a group's documents on which the estimate rests.
BULK = 0.75
STEPS = 4
#: Weight, in documents, of the language's figures in each of its groups': centre, bulk and spread.
POOLED = 50.0
#: Squared distance beyond which a document is rejected.
CUTOFF = 100.0


def _characters(text: Column, characters: str) -> Column:
    """How many of a text's code points are among the characters."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeated_windows(documents: DataFrame) -> DataFrame:
    """Replace `words` by n_repeat_words: words in three-word windows that occur twice or more in the text."""
    windows = F.transform("words", lambda word, i: F.struct(
        F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")))
    whole = F.when(F.size("words") > 3, F.slice(windows, F.lit(1), F.size("words") - 2))
    ordered = documents.withColumn("__windows", F.sort_array(whole)).drop("words")

    def twice(w: Column, i: Column) -> Column:
        return (w["hash"] == F.get("__windows", i - 1)["hash"]) | (w["hash"] == F.get("__windows", i + 1)["hash"])

    starts = F.sort_array(F.transform(F.filter("__windows", lambda w, i: F.coalesce(twice(w, i), F.lit(False))), lambda w: w["at"]))
    marked = ordered.withColumn("__starts", starts).drop("__windows")
    # A window adds its three words, less those that the window before it has added.
    covered = F.aggregate(
        F.transform("__starts", lambda s, i: F.least(F.lit(3), s - F.coalesce(F.get("__starts", i - 1), F.lit(-3)))),
        F.lit(0).cast("long"), lambda total, words: total + words)
    return marked.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("__starts")


def text_statistics(docs: DataFrame, carry: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """Counts of words, characters, symbols, repeated lines and repeated words of every whole text."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    signs = F.regexp_replace(text, SIGNS, "")
    split = docs.select(
        *[F.col(c) for c in carry],
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAPS)).alias("words"),
        signs.alias("signs"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
    )
    counted = split.select(
        *[F.col(c) for c in carry], "words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _characters(F.col("signs"), SYMBOLS).alias("n_symbols"),
        _characters(F.col("signs"), CAPITALS).alias("n_capitals"),
        _characters(F.col("signs"), MARKS).alias("n_marks"),
        "n_dup_lines", "n_lines",
    )
    return _repeated_windows(counted.withColumn("n_words", F.size("words").cast("long")))


def _vector(counts: DataFrame) -> DataFrame:
    """The statistics whose spread hardly depends on a document's length.

    A rate over n words varies by 1/sqrt(n); rates are taken from their group's
    median, drawn towards the language's, and multiplied by the square root of
    the words, up to CERTAIN_WORDS.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    rates = {
        "length": F.col("word_chars") / words,
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "capitals": F.col("n_capitals") / words,
        "marks": F.sqrt(F.col("n_marks") / words),
        "lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeats": F.col("n_repeat_words") / words,
    }
    rated = counts.withColumns({f"r_{k}": v for k, v in rates.items()})
    medians = [F.percentile_approx(f"r_{k}", 0.5, 2000).alias(f"m_{k}") for k in rates]
    of_groups = rated.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"), *medians)
    of_languages = rated.groupBy("lang").agg(*medians)
    medians = _with_language(of_groups, of_languages).select("lang", "source", *[
        _drawn(F.col(f"m_{k}"), F.col(f"lang_m_{k}")).alias(f"m_{k}") for k in rates])
    certain = F.sqrt(words * CERTAIN_WORDS / (words + CERTAIN_WORDS))
    return _beside(rated, medians).select(
        *counts.columns, *[((F.col(f"r_{k}") - F.col(f"m_{k}")) * certain).alias(f"x_{k}") for k in rates])


def _beside(rows: DataFrame, groups: DataFrame) -> DataFrame:
    groups = groups.withColumnsRenamed({"lang": "__lang", "source": "__source"})
    same = F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))
    return rows.join(groups, same, "left").drop("__lang", "__source")


def _with_language(groups: DataFrame, languages: DataFrame) -> DataFrame:
    """Beside each group's columns those of its language, named lang_..."""
    named = languages.select(*[F.col(c).alias(f"lang_{c}") for c in languages.columns])
    return groups.join(named, F.col("lang").eqNullSafe(F.col("lang_lang"))).drop("lang_lang")


def _drawn(own: Column, language: Column) -> Column:
    """A group's figure and its language's, weighted as by the group's `n` documents and POOLED others."""
    return (F.col("n") * own + POOLED * language) / (F.col("n") + POOLED)


def _bulk(ranked: DataFrame) -> DataFrame:
    """Mark as `inside` the documents on which the next estimate rests: the BULK nearest of each group.

    A few documents cannot tell which of them is the outlier, so where the
    language's limit is tighter, a group's limit is drawn towards it, the more
    the smaller the group is.
    """
    limit = F.percentile_approx("distance", BULK, 2000).alias("limit")
    of_groups = ranked.groupBy("lang", "source").agg(F.count("*").alias("n"), limit)
    limits = _with_language(of_groups, ranked.groupBy("lang").agg(limit)).select(
        "lang", "source", _drawn(F.col("limit"), F.least("limit", "lang_limit")).alias("limit"))
    return _beside(ranked, limits).withColumn("inside", F.col("distance") <= F.col("limit"))


def _moments(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's rows `inside`, drawn towards the language's."""
    names = list(FLOORS)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]
    values = {f"s_{a}": F.col(f"x_{a}") for a in names} | {f"q_{a}_{b}": F.col(f"x_{a}") * F.col(f"x_{b}") for a, b in pairs}
    sums = {k: F.sum(F.when(F.col("inside"), v).otherwise(0.0)) for k, v in values.items()}
    by_group = kept(rows.groupBy("lang", "source").agg(F.count_if("inside").alias("n"), *[v.alias(k) for k, v in sums.items()]), "quality-sums")
    pooled = by_group.groupBy(F.col("lang").alias("__lang")).agg(
        F.sum("n").alias("p_n"), *[F.sum(k).alias(f"p_{k}") for k in sums])
    both = by_group.join(pooled, F.col("lang").eqNullSafe(F.col("__lang"))).drop("__lang")

    def mean(k: str) -> Column:
        return (F.col(k) + POOLED * F.col(f"p_{k}") / F.col("p_n")) / (F.col("n") + POOLED)

    out = both.select("lang", "source", *[mean(k).alias(k) for k in sums])
    for i, a in enumerate(names):
        factors = {}
        for j, b in enumerate(names[:i + 1]):
            value = F.col(f"q_{a}_{b}") - F.col(f"s_{a}") * F.col(f"s_{b}")
            rest = reduce(lambda v, k: v - factors[k] * (factors[k] if a == b else F.col(f"l_{b}_{k}")), names[:j], value)
            factors[b] = F.sqrt(F.greatest(rest, F.lit(0.0)) + FLOORS[a] ** 2) if a == b else rest / F.col(f"l_{b}_{b}")
            out = out.withColumn(f"l_{a}_{b}", factors[b])
            factors[b] = F.col(f"l_{a}_{b}")
    return kept(out.select("lang", "source", *[f"s_{a}" for a in names], *[f"l_{a}_{b}" for a, b in pairs]), "quality-estimates")


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance by forward substitution through the Cholesky factor."""
    names, out = list(FLOORS), _beside(rows, estimates)
    for i, a in enumerate(names):
        rest = reduce(lambda v, b: v - F.col(f"l_{a}_{b}") * F.col(f"z_{b}"), names[:i], F.col(f"x_{a}") - F.col(f"s_{a}"))
        out = out.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    return out.select(*rows.columns, reduce(add, [F.col(f"z_{a}") * F.col(f"z_{a}") for a in names]).alias("distance"))


def judge_documents(docs: DataFrame, *, carry: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """Counts, verdict and robust distance of every document.

    Returns the `carry` columns (lang and source among them), the counts of
    text_statistics, base_failed (under 50 words, or over half of the words
    repeated), distance (squared) and kept.  Estimates rest on documents that
    pass the base rules; null languages and sources are groups of their own.  A
    document without words fails.  Repeated rows each get a row.
    """
    counts = text_statistics(docs, carry).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    rows = kept(_vector(kept(counts, "quality-counts")), "quality-vectors")
    fit = rows.filter("not base_failed")
    squares = reduce(add, [F.pow(F.col(f"x_{a}") / s, 2) for a, s in FLOORS.items()])
    ranked = fit.withColumn("distance", squares)
    for _ in range(STEPS):
        estimates = _moments(_bulk(ranked))
        ranked = _distance(fit, estimates)
    judged = _distance(rows, estimates)
    near = F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    return judged.select(*counts.columns, "distance", (~F.col("base_failed") & near).alias("kept"))
