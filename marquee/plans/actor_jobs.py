"""Actor-ranking jobs over a data folder, with their SQL statements.

Inputs: ``credits`` (film id, title, cast JSON text) and ``movies`` (all
text, of which ``id`` and ``budget`` are used), both as read from header CSV
files.  The ``*_SQL`` constants state each result in plain SQL (DuckDB
dialect) for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import actors as A
from marquee.operators import ratings as R
from marquee.operators.latest import latest_votes
from marquee.operators.joins import broadcast_if_small
from marquee.plans.ratings_jobs import MOVIE_AVERAGES_SQL
from marquee.sources import tables

# ------------------------------------------------- SQL statements of the results
CAST_TYPE_SQL = ('\'[{"order":"INTEGER","cast_id":"INTEGER","id":"INTEGER","gender":"INTEGER",'
                 '"name":"VARCHAR","character":"VARCHAR","credit_id":"VARCHAR"}]\'')

CAST_DECODE_SQL = f"""
SELECT movie_id, title,
       CASE WHEN json_valid("cast") AND json_type("cast") = 'ARRAY'
            THEN from_json("cast", {CAST_TYPE_SQL}) END AS cast_list
FROM credits
"""

CAST_ENTRIES_SQL = f"""
SELECT movie_id, title, e."order" AS "order", e.cast_id AS cast_id, e.id AS id, e.gender AS gender,
       e.name AS name, e."character" AS "character", e.credit_id AS credit_id
FROM (SELECT movie_id, title, unnest(cast_list) AS e FROM ({CAST_DECODE_SQL}) d) x
"""

CAST_WITH_BUDGET_SQL = f"""
SELECT c.movie_id, c.title, m.budget, c."order", c.cast_id, c.id, c.gender, c.name,
       c."character", c.credit_id
FROM ({CAST_ENTRIES_SQL}) c LEFT JOIN movies m ON m.id = c.movie_id
"""

_BUDGET_VALUE = ("CASE WHEN regexp_matches(regexp_replace(budget, '^\\s+|\\s+$', '', 'g'), "
                 "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
                 "THEN TRY_CAST(regexp_replace(budget, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")

BUDGET_PARSE_SQL = f"SELECT id, budget, {_BUDGET_VALUE} AS budget_value FROM movies"

BEST_BILLED_CREDIT_SQL = f"""
SELECT id, movie_id, title, budget, budget_value, "order", cast_id, gender, name, "character", credit_id
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY id, movie_id
           ORDER BY "order" ASC NULLS LAST, credit_id ASC NULLS LAST, budget_value DESC NULLS LAST,
                    title NULLS FIRST, cast_id NULLS FIRST, gender NULLS FIRST, name NULLS FIRST,
                    "character" NULLS FIRST, budget NULLS FIRST) AS rn
  FROM (SELECT *, {_BUDGET_VALUE} AS budget_value FROM ({CAST_WITH_BUDGET_SQL}) cb
        WHERE id IS NOT NULL) b) r
WHERE rn = 1
"""

QUALIFYING_CREDITS_SQL = f"""
SELECT id, movie_id, title, budget_value, "order", gender, name
FROM ({BEST_BILLED_CREDIT_SQL}) b WHERE budget_value > 999 AND "order" < 5
"""

ACTOR_STATS_SQL = f"""
SELECT id, min(name) AS a_name, avg(budget_value) AS avg_budget, count(*) AS movie_count,
       max(gender) AS max_gender
FROM ({QUALIFYING_CREDITS_SQL}) q GROUP BY id
"""

QUALIFYING_ACTORS_SQL = f"SELECT * FROM ({ACTOR_STATS_SQL}) s WHERE movie_count >= 5"

ACTORS_BY_BUDGET_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_budget DESC, id ASC) AS INTEGER) AS rank, *
FROM ({QUALIFYING_ACTORS_SQL}) a
"""

ACTORS_OF_GENDER_SQL = f"SELECT * FROM ({QUALIFYING_ACTORS_SQL}) a WHERE max_gender = 1"

ACTOR_FILMS_SQL = f"""
SELECT q.id, q.movie_id, q.title, q.budget_value, q."order", a.a_name, a.avg_budget,
       a.movie_count, a.max_gender
FROM ({QUALIFYING_CREDITS_SQL}) q JOIN ({QUALIFYING_ACTORS_SQL}) a ON a.id = q.id
"""

ACTOR_TRIMMED_GEOMEAN_SQL = f"""
SELECT id, any_value(a_name) AS a_name, count(*) AS trimmed_count,
       exp(avg(ln(budget_value))) AS geo_mean_budget, any_value(max_gender) AS max_gender
FROM (
  SELECT f.*, row_number() OVER (PARTITION BY id ORDER BY budget_value, movie_id) AS lo,
              row_number() OVER (PARTITION BY id ORDER BY budget_value DESC, movie_id DESC) AS hi
  FROM ({ACTOR_FILMS_SQL}) f) r
WHERE lo > 1 AND hi > 1
GROUP BY id
"""

TOP_ACTORS_BY_GENDER_SQL = f"""
SELECT max_gender, rank, id, a_name, avg_budget, movie_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY max_gender ORDER BY avg_budget DESC, id) AS INTEGER)
         AS rank
  FROM ({QUALIFYING_ACTORS_SQL}) a WHERE max_gender IN (0, 1, 2)) r
WHERE rank <= 10
"""

TOP_ACTOR_FILM_RATINGS_SQL = f"""
SELECT t.max_gender, t.rank, t.id, t.a_name, count(m.movie_id) AS rated_films,
       avg(m.avg_movie_rating) AS mean_film_rating
FROM ({TOP_ACTORS_BY_GENDER_SQL}) t
JOIN ({QUALIFYING_CREDITS_SQL}) q ON q.id = t.id
LEFT JOIN ({MOVIE_AVERAGES_SQL}) m ON m.movie_id = q.movie_id
GROUP BY t.max_gender, t.rank, t.id, t.a_name
"""


# ------------------------------------------------------------------------- jobs
def _credits(spark: SparkSession, folder: str) -> DataFrame:
    return tables.credits(spark, folder)


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "movies", ["id", "budget"])


def _qualifying(spark: SparkSession, folder: str) -> DataFrame:
    with_budget = A.cast_with_budget(_credits(spark, folder), _movies(spark, folder))
    return A.qualifying(A.best_billed(with_budget))


def _qualifying_actors(spark: SparkSession, folder: str) -> DataFrame:
    return A.qualifying_actors(A.actor_stats(_qualifying(spark, folder)))


def cast_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each film's cast JSON text decoded into a typed list."""
    return A.decoded_cast(_credits(spark, folder))


def cast_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cast entry beside the film id and title."""
    return A.cast_entries(_credits(spark, folder))


def cast_with_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Cast entries with their film's budget text (null when the film has no row)."""
    return A.cast_with_budget(_credits(spark, folder), _movies(spark, folder))


def budget_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each movies row's budget read as a number."""
    return A.parsed_budgets(_movies(spark, folder))


def best_billed_credit(spark: SparkSession, folder: str) -> DataFrame:
    """One credit per actor and film, the best billed."""
    return A.best_billed(A.cast_with_budget(_credits(spark, folder), _movies(spark, folder)))


def qualifying_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Best-billed credits of real-budget films in the top five billing."""
    return _qualifying(spark, folder)


def actor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per actor: name, mean budget, film count, highest gender code."""
    return A.actor_stats(_qualifying(spark, folder))


def qualifying_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Actors with at least five qualifying films."""
    return _qualifying_actors(spark, folder)


def actors_by_budget(spark: SparkSession, folder: str) -> DataFrame:
    """All qualifying actors ranked by mean budget."""
    return A.ranked_actors(_qualifying_actors(spark, folder))


def actors_of_gender(spark: SparkSession, folder: str, gender: int = 1) -> DataFrame:
    """Qualifying actors of one gender code."""
    return A.of_gender(_qualifying_actors(spark, folder), gender)


def actor_films(spark: SparkSession, folder: str) -> DataFrame:
    """Each qualifying actor's qualifying films beside the actor's statistics."""
    q = _qualifying(spark, folder)
    return A.films_of_actors(q, A.qualifying_actors(A.actor_stats(q)))


def actor_trimmed_geomean(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """Geometric mean budget per qualifying actor without the k extremes at each end."""
    q = _qualifying(spark, folder)
    return A.trimmed_geomean(q, A.qualifying_actors(A.actor_stats(q)), k)


def top_actors_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: the top 10 actors of each gender code by mean film budget."""
    return A.top_per_gender(_qualifying_actors(spark, folder), 10)


def top_actor_film_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Audience ratings of the films of each top-ranked actor."""
    q = _qualifying(spark, folder)
    top = A.top_per_gender(A.qualifying_actors(A.actor_stats(q)), 10)
    averages = R.movie_averages(latest_votes(tables.votes(spark, folder)))
    # At most ten actors per gender code: a bounded side, broadcast as is.
    films = q.select("id", "movie_id").join(F.broadcast(top.select("id")), "id")
    rated = films.join(broadcast_if_small(averages, 2_000_000), "movie_id", "left")
    per_actor = rated.groupBy("id").agg(
        F.count("avg_movie_rating").alias("rated_films"),
        F.avg("avg_movie_rating").alias("mean_film_rating"))
    return (top.join(per_actor, "id", "left")
            .select("max_gender", "rank", "id", "a_name",
                    F.coalesce("rated_films", F.lit(0)).alias("rated_films"), "mean_film_rating"))


def costar_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of actors linked by top-five billing in the same film."""
    from marquee.operators.graph import connected_components

    best = A.best_billed(A.cast_entries(_credits(spark, folder)), with_budget=False)
    members = best.where(F.col("order") < A.BILLING_LIMIT).select("id", "movie_id")
    return connected_components(members, "id", "movie_id")
