"""Jobs that join films with their audience, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import trim_blanks
from marquee.operators import charts, films, similar
from marquee.operators import ratings as R
from marquee.operators.latest import latest_votes
from marquee.plans.ratings_jobs import BLANKS_SQL, LATEST_VOTE_SQL, MOVIE_AVERAGES_SQL, latest_vote_sql
from marquee.plans.store_jobs import CURRENT_VOTES_SQL, history_store
from marquee.plans.versions import fixed_name
from marquee.session import job_folder
from marquee.sources import tables


def _objects_sql(column: str, fields: str) -> str:
    return (f"unnest(CASE WHEN json_valid({column}) AND json_type({column}) = 'ARRAY' "
            f"THEN from_json({column}, '[{{{fields}}}]') END)")


_GENRES = f"""
SELECT DISTINCT movie_id, e.name AS genre
FROM (SELECT id AS movie_id, {_objects_sql("genres", '"name": "VARCHAR"')} AS e FROM movies) g WHERE e.name IS NOT NULL
"""


def _amount_sql(column: str) -> str:
    text = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    value = (f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
             f"THEN TRY_CAST({text} AS DOUBLE) END")
    return f"max({value}) FILTER (WHERE {value} > 999)"


FILM_CATALOGUE_SQL = f"""
WITH f AS (SELECT id AS movie_id, min(title) AS title, min(release_date) AS release_date, {_amount_sql("budget")} AS budget
           FROM movies GROUP BY id),
g AS (SELECT movie_id, list(genre ORDER BY genre) AS genres FROM ({_GENRES}) GROUP BY movie_id),
d AS (SELECT movie_id, list(DISTINCT e.name ORDER BY e.name) AS directors
      FROM (SELECT movie_id, {_objects_sql("crew", '"name": "VARCHAR", "job": "VARCHAR"')} AS e FROM credits) c
      WHERE e.job = 'Director' AND e.name IS NOT NULL GROUP BY movie_id),
b AS (SELECT movie_id, e.id AS id, min(e."order") AS place, min(e.name) AS name
      FROM (SELECT movie_id, {_objects_sql('"cast"', '"id": "INTEGER", "order": "INTEGER", "name": "VARCHAR"')} AS e FROM credits) c
      WHERE e.id IS NOT NULL GROUP BY movie_id, e.id),
a AS (SELECT movie_id, list(name ORDER BY place, id) AS actors FROM b WHERE place < 5 AND name IS NOT NULL GROUP BY movie_id)
SELECT f.movie_id, title, release_date, budget, coalesce(genres, []) AS genres, coalesce(directors, []) AS directors,
       coalesce(actors, []) AS actors, r.avg_movie_rating, coalesce(r.number_of_votes, 0) AS number_of_votes
FROM f LEFT JOIN g USING (movie_id) LEFT JOIN d USING (movie_id) LEFT JOIN a USING (movie_id)
LEFT JOIN ({MOVIE_AVERAGES_SQL}) r USING (movie_id)
"""

BOX_OFFICE_SQL = f"""
WITH f AS (SELECT id AS movie_id, {_amount_sql("budget")} AS budget, {_amount_sql("revenue")} AS revenue,
                  min(release_date)[1:4] AS year FROM movies GROUP BY id),
u AS (SELECT movie_id, budget, revenue,
             CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN CAST(year AS INTEGER) // 10 * 10 END AS decade
      FROM f WHERE budget IS NOT NULL AND revenue IS NOT NULL),
g AS (SELECT u.*, genre FROM u JOIN ({_GENRES}) USING (movie_id)),
r AS (SELECT genre, decade, movie_id, budget, revenue FROM g WHERE decade IS NOT NULL
      UNION ALL SELECT genre, NULL, movie_id, budget, revenue FROM g
      UNION ALL SELECT NULL, decade, movie_id, budget, revenue FROM u WHERE decade IS NOT NULL
      UNION ALL SELECT NULL, NULL, movie_id, budget, revenue FROM u)
SELECT genre, decade, count(*) AS films, sum(budget) AS total_budget, sum(revenue) AS total_revenue,
       count(*) FILTER (WHERE revenue >= budget) AS earned_back
FROM r GROUP BY genre, decade
"""

TASTE_PROFILES_SQL = f"""
SELECT user_id, genre, count(*) AS number_of_votes, avg(rating) AS user_rating, avg(avg_movie_rating) AS crowd_rating
FROM ({LATEST_VOTE_SQL}) l JOIN ({_GENRES}) g USING (movie_id) JOIN ({MOVIE_AVERAGES_SQL}) a USING (movie_id)
GROUP BY user_id, genre
"""

SIMILAR_MOVIES_SQL = f"""
WITH l AS (SELECT movie_id, user_id FROM ({LATEST_VOTE_SQL}) v WHERE rating >= 3.5),
n AS (SELECT movie_id, count(*) AS likers FROM l GROUP BY movie_id),
p AS (SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS common_users
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 3),
s AS (SELECT p.*, common_users / (x.likers + y.likers - common_users) AS similarity
      FROM p JOIN n x ON x.movie_id = p.movie_id JOIN n y ON y.movie_id = similar_movie_id)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS rank,
       similar_movie_id, common_users, similarity
FROM s QUALIFY rank <= 10
"""

WEEKLY_CHART_SQL = f"""
WITH v AS (SELECT ts - ((ts - 345600) % 604800 + 604800) % 604800 AS week_start, movie_id, rating
           FROM ({latest_vote_sql(f"SELECT * FROM ({CURRENT_VOTES_SQL}) s")}) l),
m AS (SELECT week_start, movie_id, count(*) AS number_of_votes, avg(rating) AS avg_movie_rating FROM v GROUP BY ALL),
c AS (SELECT *, row_number() OVER (PARTITION BY week_start
                                   ORDER BY number_of_votes DESC, avg_movie_rating DESC, movie_id) AS rank FROM m QUALIFY rank <= 10),
t AS (SELECT trim(id, {BLANKS_SQL}) AS movie_id, min(title) AS movie_title FROM lookup GROUP BY 1)
SELECT c.week_start, c.rank, c.movie_id, t.movie_title, c.number_of_votes, c.avg_movie_rating, p.rank AS previous_rank,
       row_number() OVER (PARTITION BY c.movie_id ORDER BY c.week_start) AS weeks_charted
FROM c LEFT JOIN c p ON p.movie_id = c.movie_id AND p.week_start = c.week_start - 604800 LEFT JOIN t ON t.movie_id = c.movie_id
"""


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result as a catalogue table of its own folder, and read it back."""
    folder = job_folder(df.sparkSession, name)
    table = fixed_name(name, folder)
    df.write.option("path", folder).saveAsTable(table)
    return df.sparkSession.table(table)


def _averages(spark: SparkSession, folder: str) -> DataFrame:
    return R.movie_averages(latest_votes(tables.votes(spark, folder)))


def film_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """One row per film: genres, directors, leading actors, budget and audience rating."""
    movies, credits = tables.movies(spark, folder), tables.credits(spark, folder)
    return stored(films.catalogue(movies, credits, _averages(spark, folder)), "film_catalogue")


def box_office_report(spark: SparkSession, folder: str) -> DataFrame:
    """What films of each genre and decade cost and earned, with subtotals."""
    return films.box_office(tables.movies(spark, folder))


def taste_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """How each user, and how everybody, rates the films of each genre that the user rated."""
    latest = latest_votes(tables.votes(spark, folder)).checkpoint()
    return stored(films.taste_profiles(latest, R.movie_averages(latest), tables.movies(spark, folder)), "taste_profiles")


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For each movie, the ten movies most often liked by the same users."""
    return similar.similar_movies(latest_votes(tables.votes(spark, folder)))


def weekly_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's ten most-voted movies after every received file is loaded."""
    store = history_store(spark, folder, "chart")
    store.ingest(tables.vote_lines(spark, folder), delivery="received files")
    titles = tables.lookup(spark, folder).groupBy(trim_blanks("id").alias("movie_id")).agg(F.min("title").alias("movie_title"))
    return stored(charts.weekly_chart(store.latest(), titles), "weekly_chart")
