"""Ratings queries over a data folder, and the SQL that states each result.

Every job takes ``(spark, folder)``: the folder holds the input tables (see
:mod:`marquee.sources.tables`).  Jobs that the ratings service runs as stored
state (the aggregate table, the published view) write under the session's
checkpoint folder through :class:`~marquee.plans.catalog.RatingsCatalog`.

The ``*_SQL`` constants state the same results in plain SQL over the input
tables (DuckDB dialect, one view per table name); the test suite compares
the Spark jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ratings as R
from marquee.operators.latest import latest_vote_rows as _latest_rows
from marquee.operators.latest import latest_votes
from marquee.operators.votes import counting_votes, days_up_to, select_days, with_null_rating_or_ts_dropped
from marquee.plans.catalog import RatingsCatalog
from marquee.session import job_folder
from marquee.sources import tables
from marquee.sources.lookup import prefixed
from marquee.sources.export import to_json_objects

# ------------------------------------------------- SQL statements of the results
BLANKS_SQL = "(' ' || chr(9))"



def counting_votes_sql(source: str = "votes", extra: str = "") -> str:
    """SQL for the counting rows of a vote table, ids trimmed."""
    return f"""
SELECT day, src_file, trim(user_id, {BLANKS_SQL}) AS user_id,
       trim(movie_id, {BLANKS_SQL}) AS movie_id, rating, ts
FROM {source}
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND ts IS NOT NULL AND NOT isnan(rating) {extra}
"""


def latest_vote_sql(counting: str) -> str:
    """SQL for the latest vote per (movie_id, user_id) of counting rows."""
    return f"""
SELECT movie_id, user_id, rating, ts FROM (
  SELECT movie_id, user_id, rating, ts,
         row_number() OVER (PARTITION BY movie_id, user_id ORDER BY ts DESC, rating DESC) AS rn
  FROM ({counting}) c) ranked
WHERE rn = 1
"""


def movie_averages_sql(counting: str) -> str:
    """SQL for per-movie mean and count over the latest votes of counting rows."""
    return f"""
SELECT movie_id, avg(rating) AS avg_movie_rating, count(*) AS number_of_votes
FROM ({latest_vote_sql(counting)}) l GROUP BY movie_id
"""


COUNTING_VOTES_SQL = counting_votes_sql()

LATEST_VOTE_SQL = latest_vote_sql(COUNTING_VOTES_SQL)

LATEST_VOTE_ROWS_SQL = f"""
SELECT day, src_file, user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id, user_id
                               ORDER BY ts DESC, rating DESC, day DESC, src_file DESC) AS rn
  FROM ({COUNTING_VOTES_SQL}) c) ranked
WHERE rn = 1
"""

MOVIE_AVERAGES_SQL = movie_averages_sql(COUNTING_VOTES_SQL)

RATINGS_VIEW_SQL = f"""
SELECT a.movie_id, l.title AS movie_title, l.runtime AS movie_runtime,
       a.avg_movie_rating, a.number_of_votes
FROM ({MOVIE_AVERAGES_SQL}) a LEFT JOIN lookup l ON a.movie_id = trim(l.id, {BLANKS_SQL})
"""

RATINGS_SEARCH_SQL = f"""
SELECT * FROM ({RATINGS_VIEW_SQL}) v
WHERE avg_movie_rating >= 3.5 AND number_of_votes >= 3 AND lower(movie_title) LIKE 's%'
"""

RATINGS_QUERY_SQL = f"""
SELECT * FROM ({RATINGS_VIEW_SQL}) v
WHERE coalesce(avg_movie_rating >= 3.5 AND number_of_votes >= 5 AND lower(movie_title) LIKE 's%', false)
"""

BEST_RATED_MOVIES_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_movie_rating DESC, movie_id ASC, movie_title ASC NULLS FIRST)
         AS position, *
FROM ({RATINGS_VIEW_SQL}) v
"""

MOST_VOTED_MOVIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY number_of_votes DESC, avg_movie_rating DESC,
                                 movie_id ASC, movie_title ASC NULLS FIRST) AS INTEGER) AS position, *
  FROM ({RATINGS_VIEW_SQL}) v) t
WHERE position <= 20
"""

UNLISTED_MOVIES_SQL = f"""
SELECT * FROM ({MOVIE_AVERAGES_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM lookup l WHERE trim(l.id, {BLANKS_SQL}) = a.movie_id)
"""

RATINGS_AS_OF_DAY_SQL = movie_averages_sql(counting_votes_sql(extra="AND day <= '20240229'"))

VOTE_NULL_FILTER_SQL = """
SELECT day, src_file, user_id, movie_id, rating, ts FROM votes
WHERE rating IS NOT NULL AND ts IS NOT NULL
"""

DAY_SELECTION_SQL = """
SELECT day, src_file, user_id, movie_id, rating, ts FROM votes
WHERE regexp_full_match(day, '.*[12]')
"""

PREFIXED_LOOKUP_SQL = """
SELECT id AS movie_id, title AS movie_title, runtime AS movie_runtime FROM lookup
"""

TITLE_PREFIX_SEARCH_SQL = """
SELECT id, title, runtime FROM lookup WHERE lower(title) LIKE 's%'
"""

LOOKUP_PASSTHROUGH_VIEW_SQL = RATINGS_VIEW_SQL

RATINGS_TREND_BY_DAY_SQL = f"""
WITH c AS ({COUNTING_VOTES_SQL}),
d AS (SELECT DISTINCT day AS as_of FROM c),
upto AS (SELECT d.as_of, c.* FROM d JOIN c ON c.day <= d.as_of),
latest AS (
  SELECT as_of, movie_id, rating FROM (
    SELECT as_of, movie_id, rating,
           row_number() OVER (PARTITION BY as_of, movie_id, user_id ORDER BY ts DESC, rating DESC) AS rn
    FROM upto) r WHERE rn = 1)
SELECT movie_id, as_of AS day, avg(rating) AS avg_movie_rating, count(*) AS number_of_votes
FROM latest GROUP BY movie_id, as_of
"""


# ------------------------------------------------------------------------- jobs
def latest_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest counting vote per movie (greatest ts, then rating)."""
    return latest_votes(tables.votes(spark, folder))


def latest_vote_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The whole stored row of each latest vote, with its day and file."""
    return _latest_rows(tables.votes(spark, folder))


def _averages(spark: SparkSession, folder: str) -> DataFrame:
    return R.movie_averages(latest_votes(tables.votes(spark, folder)))


def _catalog_with_averages(spark: SparkSession, folder: str, lookup_name: str = "lookup") -> RatingsCatalog:
    cat = RatingsCatalog.open(spark, job_folder(spark, "ratings"))
    cat.store_averages(_averages(spark, folder))
    cat.store_lookup(tables.lookup(spark, folder, lookup_name))
    cat.publish_view()
    return cat


def movie_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie mean and count over latest votes, stored as a table and read back."""
    cat = RatingsCatalog.open(spark, job_folder(spark, "ratings"))
    cat.store_averages(_averages(spark, folder))
    return cat.averages()


def ratings_view(spark: SparkSession, folder: str) -> DataFrame:
    """The published ratings view: averages joined to the current lookup."""
    return _catalog_with_averages(spark, folder).view()


def ratings_search(spark: SparkSession, folder: str) -> DataFrame:
    """Average >= 3.5, at least 3 votes, title starting with s in either case."""
    return R.search(_catalog_with_averages(spark, folder).view())


def ratings_query(spark: SparkSession, folder: str, where: str | None = None) -> DataFrame:
    """A caller's filter over the published view, best rated first."""
    where = where or "avg_movie_rating >= 3.5 AND number_of_votes >= 5 AND lower(movie_title) LIKE 's%'"
    return R.query(_catalog_with_averages(spark, folder).view(), where)


def export_ratings_json(spark: SparkSession, folder: str) -> DataFrame:
    """The view as newline-delimited JSON objects (nulls omitted), written and read back."""
    view = _catalog_with_averages(spark, folder).view()
    out = job_folder(spark, "ratings_json")
    to_json_objects(view).write.text(out)
    return spark.read.text(out).withColumnRenamed("value", "json")


def best_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Every view row with its position by average (best first), id, title."""
    return R.best_rated(_catalog_with_averages(spark, folder).view())


def most_voted_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most-voted view rows with positions."""
    return R.most_voted(_catalog_with_averages(spark, folder).view(), 20)


def ratings_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Five rows of the view."""
    return R.preview(_catalog_with_averages(spark, folder).view(), 5)


def lookup_passthrough_view(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings view carrying every lookup column, prefixed."""
    return R.passthrough_view(_averages(spark, folder), tables.lookup(spark, folder))


def unlisted_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movies that the lookup does not list."""
    return R.unlisted(_averages(spark, folder), tables.lookup(spark, folder))


def ratings_as_of_day(spark: SparkSession, folder: str, day: str = "20240229") -> DataFrame:
    """Per-movie averages from the days up to ``day`` (the day folder decides)."""
    return R.movie_averages(latest_votes(days_up_to(tables.votes(spark, folder), day)))


def ratings_trend_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie and history day: average and count over latest votes as of that day."""
    return R.averages_by_day(counting_votes(tables.votes(spark, folder)))


def vote_null_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Vote rows with both rating and ts present."""
    return with_null_rating_or_ts_dropped(tables.votes(spark, folder))


def day_selection(spark: SparkSession, folder: str, pattern: str = ".*[12]") -> DataFrame:
    """Vote rows whose day matches ``pattern`` in full."""
    votes = tables.votes(spark, folder)
    # The day names come first (one row per day), so that the scan gets them as a pushed filter.
    days = [r.day for r in select_days(votes.select("day").distinct(), pattern).collect()]
    return votes.where(F.col("day").isin(days))


def prefixed_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup with every column prefixed ``movie_``."""
    return prefixed(tables.lookup(spark, folder))


def title_prefix_search(spark: SparkSession, folder: str, pattern: str = "s%") -> DataFrame:
    """Lookup rows whose lower-cased title matches the LIKE pattern."""
    lk = tables.lookup(spark, folder)
    return lk.where(F.lower("title").like(pattern)).select("id", "title", "runtime")
