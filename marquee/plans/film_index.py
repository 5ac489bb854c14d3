"""A stored word index of the film catalogue, and searches answered from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import search
from marquee.operators.ranking import with_global_position
from marquee.plans.versions import append_log, new_folder, read_log
from marquee.session import job_folder
from marquee.sources import tables

SEARCH_TEXT = "silent harbor lantern"

FILM_SEARCH_SQL = f"""
WITH f AS (SELECT id AS movie_id, min(title) AS title, min(tagline) AS tagline, min(overview) AS overview FROM movies GROUP BY id),
w AS (SELECT movie_id, title, list_transform(regexp_extract_all(concat_ws(chr(10), title, tagline, overview),
                                                                '[\\p{{L}}\\p{{Nd}}]+'), lambda x: lower(x)) AS words FROM f),
a AS (SELECT count(*) AS films, avg(len(words)) AS mean_length FROM w),
p AS (SELECT movie_id, word, len(words) AS length, count(*) AS times
      FROM (SELECT movie_id, words, unnest(words) AS word FROM w) u
      WHERE word IN ({", ".join(f"'{word}'" for word in SEARCH_TEXT.split())}) GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM p GROUP BY word),
s AS (SELECT movie_id, sum(ln(1 + (films - n + 0.5) / (n + 0.5)) * 2.2 * times
                           / (times + 1.2 * (0.25 + 0.75 * length / mean_length)) ORDER BY word) AS score
      FROM p JOIN n USING (word), a GROUP BY movie_id)
SELECT row_number() OVER (ORDER BY score DESC, movie_id) AS rank, movie_id, title, score FROM s JOIN w USING (movie_id)
"""


@dataclass
class FilmIndex:
    """Word counts, titles and totals of all films, under one folder.

    Every build writes a new version, which searches use from the moment that
    the folder's log names it.  Word counts lie sorted by word, so a search
    reads only the parts of files that can hold its words.
    """

    spark: SparkSession
    root: str

    def build(self, movies: DataFrame) -> None:
        """Index all films anew; a film's rows count once."""
        films = search.film_words(movies).checkpoint()
        folder = new_folder(self.root)
        # The film in the order spreads a word that most films use over several files.
        search.postings(films).repartitionByRange("word", "movie_id").sortWithinPartitions("word", "movie_id").write.parquet(f"{folder}/words")
        films.select("movie_id", "title").write.parquet(f"{folder}/titles")
        films.agg(F.count(F.lit(1)).alias("films"), F.avg(F.size("words")).alias("mean_length")).write.parquet(f"{folder}/totals")
        place = 1 + max((e.place for e in read_log(self.spark, self.root)), default=0)
        append_log(self.spark, self.root, [(place, "films", None, folder)])

    def search(self, text: str) -> DataFrame:
        """Films that use a word of ``text``, most relevant first: ``rank, movie_id, title, score``.

        Case, order and repeats of the searched words don't matter.  A text
        without words finds nothing.
        """
        log = read_log(self.spark, self.root)
        if not log:
            raise ValueError(f"no film index under {self.root}")
        folder, read = log[-1].folder, self.spark.read.parquet
        words = self.spark.range(1).select(F.array_distinct(search.words_of(F.lit(text)))).first()[0]
        totals = read(f"{folder}/totals").first()
        found = read(f"{folder}/words").where(F.col("word").isin(words))
        scores = search.relevance(found, totals.films, totals.mean_length or 1.0).join(read(f"{folder}/titles"), "movie_id")
        ranked = with_global_position(scores, [F.col("score").desc(), F.col("movie_id")], "rank")
        return ranked.select(F.col("rank").cast("bigint").alias("rank"), "movie_id", "title", "score")


def film_search(spark: SparkSession, folder: str, text: str = SEARCH_TEXT) -> DataFrame:
    """Index the films' titles, taglines and overviews, then find films by words."""
    index = FilmIndex(spark, job_folder(spark, "film-index"))
    index.build(tables.movies(spark, folder))
    return index.search(text)
