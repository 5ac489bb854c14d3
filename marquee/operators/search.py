"""Full-text search over films: word counts to store, and films ranked by relevance.

Words are runs of letters and decimal digits, in lower case.  A film is
relevant for words that it uses often for its length and that few films use
(the BM25 measure).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXTS = ["title", "tagline", "overview"]
#: How soon repeats of a word in one film stop adding to its score, and how much its length counts.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """All words of a text in order, repeats included; none for null."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.transform(found, F.lower)


def film_words(movies: DataFrame) -> DataFrame:
    """One row per film (``movie_id, title, words``), from the smallest of each text among its rows."""
    films = movies.groupBy(F.col("id").alias("movie_id")).agg(*[F.min(c).alias(c) for c in TEXTS])
    return films.select("movie_id", "title", words_of(F.concat_ws("\n", *TEXTS)).alias("words"))


def postings(films: DataFrame) -> DataFrame:
    """How often each film uses each of its words: ``word, movie_id, times, length``."""
    used = films.select("movie_id", F.size("words").alias("length"), F.explode("words").alias("word"))
    return used.groupBy("movie_id", "length", "word").agg(F.count(F.lit(1)).alias("times")).select("word", "movie_id", "times", "length")


def relevance(found: DataFrame, films: int, mean_length: float) -> DataFrame:
    """Score every film among the postings of the searched words: ``movie_id, score``.

    ``found`` holds the searched words only, so the table of how many films use
    each is as short as the search and is broadcast.  A film's parts are added
    in the order of the words, so a repeated search gives the same score.
    """
    used_by = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (films - F.col("n") + 0.5) / (F.col("n") + 0.5))
    norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean_length)
    part = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + norm)
    parts = found.join(F.broadcast(used_by), "word").groupBy("movie_id").agg(
        F.array_sort(F.collect_list(F.struct("word", part.alias("part")))).alias("parts"))
    return parts.select("movie_id", F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["part"]).alias("score"))
