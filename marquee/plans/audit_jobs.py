"""Audit jobs over a data folder, with their SQL statements (DuckDB dialect)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import actors as A
from marquee.operators import audit as Q
from marquee.operators import ratings as R
from marquee.operators.latest import latest_votes
from marquee.operators.votes import counting_votes
from marquee.plans.actor_jobs import CAST_DECODE_SQL, CAST_ENTRIES_SQL, _BUDGET_VALUE
from marquee.plans.ratings_jobs import (
    BLANKS_SQL,
    COUNTING_VOTES_SQL,
    LATEST_VOTE_SQL,
    RATINGS_VIEW_SQL,
)
from marquee.sources import tables

# ------------------------------------------------- SQL statements of the results
HALF_STARS_SQL = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

TIED_VOTES_SQL = f"""
WITH c AS ({COUNTING_VOTES_SQL}),
g AS (SELECT movie_id, user_id, ts, count(DISTINCT rating) AS distinct_ratings,
             max(rating) AS max_rating FROM c GROUP BY movie_id, user_id, ts),
m AS (SELECT movie_id, user_id, max(ts) AS max_ts FROM c GROUP BY movie_id, user_id)
SELECT g.movie_id, g.user_id, g.ts, g.distinct_ratings, g.max_rating, g.ts = m.max_ts AS decides_winner
FROM g JOIN m ON g.movie_id = m.movie_id AND g.user_id = m.user_id
WHERE g.distinct_ratings > 1
"""

CREDIT_PARSE_FAILURES_SQL = f"""
SELECT movie_id, title, problem FROM (
  SELECT d.movie_id, d.title,
         CASE WHEN c."cast" IS NULL THEN 'null'
              WHEN d.cast_list IS NULL THEN 'broken'
              WHEN len(d.cast_list) = 0 THEN 'empty' END AS problem
  FROM (SELECT *, row_number() OVER () AS rid FROM credits) c
  JOIN (SELECT *, row_number() OVER () AS rid FROM ({CAST_DECODE_SQL}) x) d ON c.rid = d.rid) p
WHERE problem IS NOT NULL
"""

BUDGET_QUALITY_SQL = f"""
SELECT budget_class, count(*) AS rows FROM (
  SELECT CASE WHEN budget IS NULL THEN 'null'
              WHEN v IS NULL THEN 'not_a_number'
              WHEN v < 0 THEN 'negative'
              WHEN v = 0 THEN 'zero'
              WHEN v <= 999 THEN 'placeholder'
              ELSE 'valid' END AS budget_class
  FROM (SELECT budget, {_BUDGET_VALUE} AS v FROM movies) m) c
GROUP BY budget_class
"""

DUPLICATE_MOVIE_ROWS_SQL = """
SELECT a.id, a.rows, a.distinct_budgets, a.rows - d.distinct_rows AS exact_copies
FROM (SELECT id, count(*) AS rows, count(DISTINCT budget) AS distinct_budgets FROM movies GROUP BY id) a
JOIN (SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM movies) x GROUP BY id) d
  ON a.id = d.id
WHERE a.rows > 1
"""

ACTOR_GENDER_CONFLICTS_SQL = f"""
SELECT id, list_sort(list_distinct(list(gender))) AS genders, count(*) AS entries
FROM ({CAST_ENTRIES_SQL}) e WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT gender) > 1
"""

ACTOR_NAME_VARIANTS_SQL = f"""
SELECT id, names, names[1] AS chosen FROM (
  SELECT id, list_sort(list_distinct(list(name))) AS names
  FROM ({CAST_ENTRIES_SQL}) e WHERE id IS NOT NULL GROUP BY id
  HAVING count(DISTINCT name) > 1) n
"""

MOVIE_RATING_HISTOGRAM_SQL = f"""
SELECT movie_id, rating, count(*) AS votes FROM ({LATEST_VOTE_SQL}) l GROUP BY movie_id, rating
"""

TOP_VOTERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY movies_rated DESC, user_id) AS INTEGER) AS position,
         user_id, movies_rated, avg_rating
  FROM (SELECT user_id, count(*) AS movies_rated, avg(rating) AS avg_rating
        FROM ({LATEST_VOTE_SQL}) l GROUP BY user_id) u) r
WHERE position <= 10
"""

USER_VOTE_HISTORY_SQL = f"""
SELECT 'raw' AS stage, movie_id, rating, ts, day FROM ({COUNTING_VOTES_SQL}) c WHERE user_id = '100042'
UNION ALL
SELECT 'latest' AS stage, movie_id, rating, ts, CAST(NULL AS VARCHAR) AS day
FROM ({LATEST_VOTE_SQL}) l WHERE user_id = '100042'
"""

DUPLICATE_PAIR_AUDIT_SQL = f"""
SELECT movie_id, user_id, count(*) AS votes FROM ({COUNTING_VOTES_SQL}) c
GROUP BY movie_id, user_id ORDER BY votes DESC, movie_id, user_id LIMIT 5
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'raw' AS stage, count(*) AS rows FROM votes
UNION ALL SELECT 'counting', count(*) FROM ({COUNTING_VOTES_SQL}) c
UNION ALL SELECT 'latest', count(*) FROM ({LATEST_VOTE_SQL}) l
UNION ALL SELECT 'joined', count(*) FROM ({RATINGS_VIEW_SQL}) v
"""

DISTINCT_RATED_MOVIES_SQL = f"""
SELECT (SELECT count(DISTINCT movie_id) FROM ({COUNTING_VOTES_SQL}) c) AS distinct_movies,
       (SELECT count(*) FROM ({RATINGS_VIEW_SQL}) v) AS view_rows
"""

VOTE_QUALITY_BY_DAY_SQL = f"""
SELECT a.day, a.rows, a.null_user, a.null_movie, a.null_rating, a.nan_rating, a.null_ts,
       a.odd_rating, a.padded_ids, a.rows - d.distinct_rows AS repeated_rows
FROM (
  SELECT day, count(*) AS rows,
         count(*) FILTER (WHERE user_id IS NULL) AS null_user,
         count(*) FILTER (WHERE movie_id IS NULL) AS null_movie,
         count(*) FILTER (WHERE rating IS NULL) AS null_rating,
         count(*) FILTER (WHERE isnan(rating)) AS nan_rating,
         count(*) FILTER (WHERE ts IS NULL) AS null_ts,
         count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)
                          AND rating NOT IN {HALF_STARS_SQL}) AS odd_rating,
         count(*) FILTER (WHERE user_id <> trim(user_id, {BLANKS_SQL})
                          OR movie_id <> trim(movie_id, {BLANKS_SQL})) AS padded_ids
  FROM votes GROUP BY day) a
JOIN (SELECT day, count(*) AS distinct_rows
      FROM (SELECT DISTINCT day, src_file, user_id, movie_id, rating, ts FROM votes) x GROUP BY day) d
  ON a.day = d.day
"""

OUT_OF_RANGE_VOTES_SQL = f"""
SELECT day, src_file, user_id, movie_id, rating, ts FROM ({COUNTING_VOTES_SQL}) c
WHERE rating NOT IN {HALF_STARS_SQL}
"""

LATE_VOTES_SQL = f"""
SELECT day, src_file, user_id, movie_id, rating, ts,
       CASE WHEN ts < s THEN 'before' ELSE 'after' END AS kind,
       CAST(CASE WHEN ts < s THEN floor((s - ts) / 86400) ELSE floor((ts - s - 86400) / 86400) END
            AS BIGINT) AS days_off
FROM (SELECT *, CAST((strptime(day, '%Y%m%d')::DATE - DATE '1970-01-01') AS BIGINT) * 86400 AS s
      FROM ({COUNTING_VOTES_SQL}) c) x
WHERE ts < s OR ts >= s + 86400
"""

SUPERSEDED_VOTES_SQL = f"""
SELECT c.day, c.src_file, c.user_id, c.movie_id, c.rating, c.ts,
       l.rating AS winner_rating, l.ts AS winner_ts
FROM ({COUNTING_VOTES_SQL}) c JOIN ({LATEST_VOTE_SQL}) l
  ON c.movie_id = l.movie_id AND c.user_id = l.user_id
WHERE c.ts <> l.ts OR c.rating <> l.rating
"""

LOOKUP_DUPLICATE_IDS_SQL = f"""
SELECT trim(id, {BLANKS_SQL}) AS id, count(*) AS rows, count(DISTINCT title) AS distinct_titles
FROM lookup GROUP BY 1 HAVING count(*) > 1
"""

METADATA_DIFF_SQL = f"""
WITH o AS (SELECT DISTINCT trim(id, {BLANKS_SQL}) AS id, title, runtime FROM lookup),
     n AS (SELECT DISTINCT trim(id, {BLANKS_SQL}) AS id, title, runtime FROM lookup_refresh),
     diff AS (
       SELECT DISTINCT coalesce(o.id, n.id) AS id
       FROM o FULL OUTER JOIN n
         ON o.id = n.id AND o.title IS NOT DISTINCT FROM n.title
        AND o.runtime IS NOT DISTINCT FROM n.runtime
       WHERE o.id IS NULL OR n.id IS NULL),
     oc AS (SELECT trim(id, {BLANKS_SQL}) AS id, count(*) AS c FROM lookup GROUP BY 1),
     nc AS (SELECT trim(id, {BLANKS_SQL}) AS id, count(*) AS c FROM lookup_refresh GROUP BY 1)
SELECT d.id,
       CASE WHEN oc.c IS NULL THEN 'added' WHEN nc.c IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(oc.c, 0) AS old_rows, coalesce(nc.c, 0) AS new_rows
FROM diff d LEFT JOIN oc ON oc.id = d.id LEFT JOIN nc ON nc.id = d.id
"""


# ------------------------------------------------------------------------- jobs
def _votes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.votes(spark, folder)


def tied_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Same-second votes of one user on one movie with different ratings."""
    return Q.tied_votes(_votes(spark, folder))


def credit_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Films whose cast text gives no entries, and why."""
    return Q.credit_parse_failures(tables.credits(spark, folder))


def budget_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per budget class of the movie metadata."""
    return Q.budget_classes(tables.read_table(spark, folder, "movies", ["id", "budget"]))


def duplicate_movie_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Film ids listed more than once in the movie metadata."""
    return Q.duplicate_movie_rows(tables.movies(spark, folder))


def actor_gender_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Actors coded with more than one gender."""
    return Q.gender_conflicts(A.cast_entries(tables.credits(spark, folder)))


def actor_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Actors whose name is spelled in more than one way."""
    return Q.name_variants(A.cast_entries(tables.credits(spark, folder)))


def movie_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Latest votes per movie and rating value."""
    return Q.rating_histogram(latest_votes(_votes(spark, folder)))


def top_voters(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Users with the most movies rated."""
    return Q.top_voters(latest_votes(_votes(spark, folder)), n)


def user_vote_history(spark: SparkSession, folder: str, user: str = "100042") -> DataFrame:
    """One user's votes before and after keeping the latest per movie."""
    return Q.user_history(_votes(spark, folder), user)


def duplicate_pair_audit(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The (movie, user) pairs with most votes before deduplication."""
    return Q.duplicate_pairs(_votes(spark, folder), n)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each stage of the ratings job: raw, counting, latest, joined."""
    votes = _votes(spark, folder)
    latest = latest_votes(votes)
    view = R.ratings_view(R.movie_averages(latest), tables.lookup(spark, folder))

    def count(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")

    return (count("raw", votes).unionByName(count("counting", counting_votes(votes)))
            .unionByName(count("latest", latest)).unionByName(count("joined", view)))


def distinct_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rated movies beside the row count of the joined view."""
    votes = _votes(spark, folder)
    distinct = counting_votes(votes).agg(F.count_distinct("movie_id").alias("distinct_movies"))
    view = R.ratings_view(R.movie_averages(latest_votes(votes)), tables.lookup(spark, folder))
    rows = view.agg(F.count(F.lit(1)).alias("view_rows"))
    # Two one-row aggregates side by side, matched on a constant key.
    one = F.lit(1).alias("_one")
    return distinct.select(one, "*").join(rows.select(one, "*"), "_one").drop("_one")


def vote_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts per history day."""
    return Q.quality_by_day(_votes(spark, folder))


def out_of_range_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Counting votes off the half-star scale."""
    return Q.off_scale_votes(_votes(spark, folder))


def late_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Counting votes whose ts lies outside their file's day."""
    return Q.late_votes(_votes(spark, folder))


def superseded_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Votes beaten by a later vote of the same user on the same movie."""
    return Q.superseded(_votes(spark, folder))


def lookup_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata ids listed more than once."""
    return Q.lookup_duplicates(tables.lookup(spark, folder))


def metadata_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Films added, removed or changed between two metadata deliveries."""
    return Q.metadata_diff(tables.lookup(spark, folder), tables.lookup(spark, folder, "lookup_refresh"))
