"""Ingest and maintenance jobs over a data folder, with their SQL statements.

The folder's ``votes`` table is the history already received (typed rows,
as a lenient scan read them); ``vote_lines`` holds the raw lines of daily
files received since: new days and redeliveries of loaded days.  Each job
loads the history into a fresh vote store (:class:`VoteStore`) under the
session's checkpoint folder and applies the deliveries the way the ratings
service does: a delivered day replaces that day wholly.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ratings as R
from marquee.operators.latest import latest_votes
from marquee.plans.catalog import RatingsCatalog
from marquee.plans.line_sql import clean_lines_sql, rejected_lines_sql
from marquee.plans.ratings_jobs import (
    BLANKS_SQL,
    MOVIE_AVERAGES_SQL,
    counting_votes_sql,
    movie_averages_sql,
)
from marquee.plans.store import VoteStore
from marquee.plans.stored_ratings import StoredRatings
from marquee.session import job_folder
from marquee.sources import tables
from marquee.sources.vote_lines import clean_votes, permissive_votes

# ------------------------------------------------- SQL statements of the results
CLEAN_DAILY_SCAN_SQL = clean_lines_sql("WHERE day = '20240401'")
INGEST_DAILY_VOTES_SQL = clean_lines_sql()
TAB_DELIMITED_SCAN_SQL = clean_lines_sql(sep="\t")
QUARANTINE_VOTE_LINES_SQL = rejected_lines_sql()

_HISTORY_ROWS = f"""
SELECT day, src_file, CAST(NULL AS INTEGER) AS line_no, user_id, movie_id, rating, ts
FROM ({counting_votes_sql()}) c
"""


def _store_rows_sql(replaced_days: str, added_lines: str) -> str:
    return f"""
SELECT * FROM ({_HISTORY_ROWS}) h WHERE day NOT IN ({replaced_days})
UNION ALL
SELECT day, src_file, line_no, user_id, movie_id, rating, ts
FROM ({clean_lines_sql(added_lines)}) n
"""


CURRENT_VOTES_SQL = _store_rows_sql("SELECT DISTINCT day FROM vote_lines", "")

ADD_DAYS_SQL = movie_averages_sql(f"""
SELECT * FROM ({_store_rows_sql("SELECT NULL WHERE false",
                                "WHERE day NOT IN (SELECT DISTINCT day FROM votes)")}) s""")

REPROCESS_DAYS_SQL = movie_averages_sql(f"""
SELECT * FROM ({_store_rows_sql(
    "SELECT DISTINCT day FROM vote_lines WHERE day IN (SELECT day FROM votes)",
    "WHERE day IN (SELECT DISTINCT day FROM votes)")}) s""")

CURRENT_MOVIE_AVERAGES_SQL = movie_averages_sql(f"SELECT * FROM ({CURRENT_VOTES_SQL}) s")

MOVIE_RATINGS_JOB_SQL = f"""
SELECT a.movie_id, l.title AS movie_title, l.runtime AS movie_runtime,
       a.avg_movie_rating, a.number_of_votes
FROM ({CURRENT_MOVIE_AVERAGES_SQL}) a LEFT JOIN lookup l ON a.movie_id = trim(l.id, {BLANKS_SQL})
WHERE a.avg_movie_rating >= 3.5 AND a.number_of_votes >= 3 AND lower(l.title) LIKE 's%'
"""

REFRESH_METADATA_SQL = f"""
SELECT a.movie_id, l.title AS movie_title, l.runtime AS movie_runtime,
       a.avg_movie_rating, a.number_of_votes
FROM ({MOVIE_AVERAGES_SQL}) a LEFT JOIN lookup_refresh l ON a.movie_id = trim(l.id, {BLANKS_SQL})
"""

DAILY_VOTE_COUNTS_SQL = f"""
SELECT day, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM ({CURRENT_VOTES_SQL}) s GROUP BY day
"""

INGEST_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT day FROM vote_lines),
v AS (SELECT day, count(*) AS n FROM ({clean_lines_sql()}) c GROUP BY day),
r AS (SELECT day, count(*) AS n,
             count(*) FILTER (WHERE reason = 'blank') AS blank,
             count(*) FILTER (WHERE reason = 'field_count') AS field_count,
             count(*) FILTER (WHERE reason = 'empty_field') AS empty_field,
             count(*) FILTER (WHERE reason = 'bad_rating') AS bad_rating,
             count(*) FILTER (WHERE reason = 'bad_ts') AS bad_ts
      FROM ({rejected_lines_sql()}) q GROUP BY day)
SELECT d.day, coalesce(v.n, 0) AS valid_rows, coalesce(r.n, 0) AS rejected_rows,
       coalesce(r.blank, 0) AS blank, coalesce(r.field_count, 0) AS field_count,
       coalesce(r.empty_field, 0) AS empty_field, coalesce(r.bad_rating, 0) AS bad_rating,
       coalesce(r.bad_ts, 0) AS bad_ts
FROM d LEFT JOIN v ON v.day = d.day LEFT JOIN r ON r.day = d.day
"""

COMPACT_VOTE_STORE_SQL = f"""
SELECT day, src_file, user_id, movie_id, rating, ts FROM ({counting_votes_sql()}) c
"""

REPROCESS_IMPACT_SQL = f"""
SELECT coalesce(b.movie_id, a.movie_id) AS movie_id,
       b.avg_movie_rating AS avg_before, b.number_of_votes AS votes_before,
       a.avg_movie_rating AS avg_after, a.number_of_votes AS votes_after
FROM ({MOVIE_AVERAGES_SQL}) b FULL OUTER JOIN ({REPROCESS_DAYS_SQL}) a ON a.movie_id = b.movie_id
WHERE b.movie_id IS NULL OR a.movie_id IS NULL OR a.number_of_votes <> b.number_of_votes
   OR abs(a.avg_movie_rating - b.avg_movie_rating)
      > 1e-9 * greatest(abs(a.avg_movie_rating), abs(b.avg_movie_rating))
"""


# ------------------------------------------------------------------- helpers
def bucket_count(rows: int, least: int = 1, rows_per_bucket: int = 4_000_000) -> int:
    """Buckets for a vote store of about ``rows`` rows.

    Every bucket of every day is read by the same task when votes are
    deduplicated, so the count sizes those tasks (a few million rows each);
    ``least`` keeps at least that many tasks busy on a small store.
    """
    return max(least, math.ceil(rows / rows_per_bucket))


def history_store(spark: SparkSession, folder: str, name: str = "store") -> VoteStore:
    """A fresh store under the checkpoint folder, loaded with the folder's history."""
    history = tables.votes(spark, folder)
    store = VoteStore.open(spark, job_folder(spark, name), bucket_count(history.count(), 1))
    store.load_history(history)
    return store


def _delivery(folder: str) -> str:
    """The raw lines of a data folder, taken as one delivery into a fresh store."""
    return f"{folder.rstrip('/')}/vote_lines"


def _delivered_days(lines: DataFrame) -> list[str]:
    return sorted(r.day for r in lines.select("day").distinct().collect())


def _store_averages(spark: SparkSession, store: VoteStore) -> RatingsCatalog:
    cat = RatingsCatalog.open(spark, f"{store.root}/serving")
    cat.store_averages(R.movie_averages(store.latest()))
    return cat


STORE_OUTPUT = ["day", "src_file", "line_no", "user_id", "movie_id", "rating", "ts"]


# ---------------------------------------------------------------------- jobs
def clean_daily_scan(spark: SparkSession, folder: str, day: str = "20240401") -> DataFrame:
    """One day's valid lines, typed and trimmed; malformed lines dropped."""
    lines = tables.vote_lines(spark, folder).where(F.col("day") == day)
    return clean_votes(lines)


def permissive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank raw line, unreadable fields as nulls."""
    return permissive_votes(tables.vote_lines(spark, folder))


def tab_delimited_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of tab-separated files (comma lines are one field, so invalid)."""
    return clean_votes(tables.vote_lines(spark, folder), sep="\t")


def quarantine_vote_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw lines with their reason, written to the store's quarantine table."""
    lines = tables.vote_lines(spark, folder)
    store = VoteStore.open(spark, job_folder(spark, "ingest"), bucket_count(lines.count()))
    store.ingest(lines, delivery=_delivery(folder))
    return store.quarantine()


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """After ingesting every received file: per delivered day, valid lines
    stored and rejected lines by reason, read back from the store."""
    lines = tables.vote_lines(spark, folder)
    store = VoteStore.open(spark, job_folder(spark, "ingest"), bucket_count(lines.count()))
    store.ingest(lines, delivery=_delivery(folder))
    return store.report()


def ingest_daily_votes(spark: SparkSession, folder: str) -> DataFrame:
    """All received raw files parsed into the day-partitioned store."""
    lines = tables.vote_lines(spark, folder)
    cores = spark.sparkContext.defaultParallelism
    store = VoteStore.open(spark, job_folder(spark, "ingest"), bucket_count(lines.count(), cores))
    store.ingest(lines, delivery=_delivery(folder))
    return store.votes()


def current_votes(spark: SparkSession, folder: str) -> DataFrame:
    """The store after history and every delivery: delivered days replaced wholly."""
    store = history_store(spark, folder)
    store.ingest(tables.vote_lines(spark, folder), delivery=_delivery(folder))
    return store.votes().select(*STORE_OUTPUT)


def _history_days(spark: SparkSession, folder: str) -> set[str]:
    # Days the history holds any row for, counting or not (one row per day).
    return {r.day for r in tables.votes(spark, folder).select("day").distinct().collect()}


def add_days(spark: SparkSession, folder: str) -> DataFrame:
    """Add the never-loaded days and refresh the stored per-movie aggregate."""
    store = history_store(spark, folder)
    lines = tables.vote_lines(spark, folder)
    loaded = _history_days(spark, folder)
    new_days = [d for d in _delivered_days(lines) if d not in loaded]
    store.ingest(lines, days=new_days, delivery=_delivery(folder))
    return _store_averages(spark, store).averages()


def reprocess_days(spark: SparkSession, folder: str) -> DataFrame:
    """Replace redelivered (already loaded) days wholly and refresh the aggregate."""
    store = history_store(spark, folder)
    lines = tables.vote_lines(spark, folder)
    loaded = _history_days(spark, folder)
    redelivered = [d for d in _delivered_days(lines) if d in loaded]
    store.ingest(lines, days=redelivered, delivery=_delivery(folder))
    return _store_averages(spark, store).averages()


def current_movie_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stored aggregate from the whole current store, swapped in atomically."""
    store = history_store(spark, folder)
    store.ingest(tables.vote_lines(spark, folder), delivery=_delivery(folder))
    return _store_averages(spark, store).averages()


def refresh_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Swap in the new metadata delivery; the view shows it without re-aggregating."""
    cat = RatingsCatalog.open(spark, job_folder(spark, "ratings"))
    cat.store_averages(R.movie_averages(latest_votes(tables.votes(spark, folder))))
    cat.store_lookup(tables.lookup(spark, folder, "lookup"))
    cat.publish_view()
    cat.store_lookup(tables.lookup(spark, folder, "lookup_refresh"))
    return cat.view()


def compact_vote_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite every day of the store as one key-sorted file per bucket."""
    store = history_store(spark, folder)
    store.compact()
    return store.votes().select("day", "src_file", "user_id", "movie_id", "rating", "ts")


def movie_ratings_job(spark: SparkSession, folder: str,
                      where: str = R.DEFAULT_FILTER) -> DataFrame:
    """End to end: store, replace delivered days, aggregate, publish, filter.

    History and every received daily file go into the day-partitioned store
    (delivered days replaced wholly); latest votes are averaged per movie into
    the stored aggregate; the view joins the current metadata; the answer is
    the caller's filter over the view, best rated first.
    """
    store = history_store(spark, folder)
    store.ingest(tables.vote_lines(spark, folder), delivery=_delivery(folder))
    cat = _store_averages(spark, store)
    cat.store_lookup(tables.lookup(spark, folder))
    cat.publish_view()
    return R.query(cat.view(), where)


def daily_vote_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct users and distinct movies per day of the current store."""
    store = history_store(spark, folder)
    store.ingest(tables.vote_lines(spark, folder), delivery=_delivery(folder))
    return (store.votes().groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_distinct("movie_id").alias("movies")))


def reprocess_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Movies whose average or count changes when redelivered days replace loaded ones."""
    before = R.movie_averages(latest_votes(tables.votes(spark, folder)))
    after = reprocess_days(spark, folder)
    b = before.select("movie_id", F.col("avg_movie_rating").alias("avg_before"),
                      F.col("number_of_votes").alias("votes_before"))
    a = after.select("movie_id", F.col("avg_movie_rating").alias("avg_after"),
                     F.col("number_of_votes").alias("votes_after"))
    j = b.join(a, "movie_id", "full")
    rel = F.abs(F.col("avg_after") - F.col("avg_before")) > 1e-9 * F.greatest(
        F.abs("avg_after"), F.abs("avg_before"))
    changed = (F.col("avg_before").isNull() | F.col("avg_after").isNull()
               | (F.col("votes_before") != F.col("votes_after")) | rel)
    return j.where(changed).select("movie_id", "avg_before", "votes_before", "avg_after", "votes_after")


def load_day_files(spark: SparkSession, root: str, patterns: tuple[str, ...]) -> DataFrame:
    """Averages after each of several loads of daily files into one store.

    Each load takes the day folders under ``root`` whose whole name matches its
    pattern and replaces those days; ``load`` numbers them from 1.
    """
    store = VoteStore.open(spark, job_folder(spark, "files"))
    ratings = StoredRatings.open(store)
    loads = []
    for number, pattern in enumerate(patterns, 1):
        store.ingest_files(root, pattern)
        ratings.refresh()
        # Kept as a table: the next load moves the stored averages on.
        loads.append(ratings.averages().select(F.lit(number).alias("load"), "*").checkpoint())
    return reduce(DataFrame.unionByName, loads)
