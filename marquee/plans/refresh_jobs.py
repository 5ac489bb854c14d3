"""Recurring jobs over stored votes: take in deliveries, take them back, forget a user.

Each job loads the history of a data folder into a store, as an earlier run
would have left it, and then does its own work on that store.  Averages follow
from the latest votes that changed, not from another pass over the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.catalog import RatingsCatalog
from marquee.plans.ratings_jobs import BLANKS_SQL, LATEST_VOTE_SQL, counting_votes_sql, latest_vote_sql, movie_averages_sql
from marquee.plans.store import VoteStore
from marquee.plans.store_jobs import CURRENT_MOVIE_AVERAGES_SQL, CURRENT_VOTES_SQL, history_store
from marquee.plans.stored_ratings import StoredRatings
from marquee.sources import tables

REFRESH_LATEST_VOTES_SQL = f"""
SELECT coalesce(b.movie_id, a.movie_id) AS movie_id, coalesce(b.user_id, a.user_id) AS user_id,
       CASE WHEN b.ts IS NULL THEN 'added' WHEN a.ts IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.rating AS rating_before, b.ts AS ts_before, a.rating AS rating_after, a.ts AS ts_after
FROM ({LATEST_VOTE_SQL}) b
FULL OUTER JOIN ({latest_vote_sql(f"SELECT * FROM ({CURRENT_VOTES_SQL}) s")}) a
  ON a.movie_id = b.movie_id AND a.user_id = b.user_id
WHERE a.ts IS DISTINCT FROM b.ts OR a.rating IS DISTINCT FROM b.rating
"""

NIGHTLY_REFRESH_SQL = f"""
SELECT a.movie_id, l.title AS movie_title, l.runtime AS movie_runtime, a.avg_movie_rating, a.number_of_votes
FROM ({CURRENT_MOVIE_AVERAGES_SQL}) a LEFT JOIN lookup_refresh l ON a.movie_id = trim(l.id, {BLANKS_SQL})
"""

ERASE_USER_SQL = movie_averages_sql(f"SELECT * FROM ({CURRENT_VOTES_SQL}) s WHERE user_id <> '100042'")

_TAKEN_BACK = "('20240210', '20240331', '20240401')"
UNDO_DELIVERY_SQL = movie_averages_sql(f"""
SELECT day, user_id, movie_id, rating, ts FROM ({CURRENT_VOTES_SQL}) s WHERE day NOT IN {_TAKEN_BACK}
UNION ALL SELECT day, user_id, movie_id, rating, ts FROM ({counting_votes_sql()}) h WHERE day IN {_TAKEN_BACK}""")

DELIVERY = "received files"


def _history(spark: SparkSession, folder: str, name: str) -> tuple[VoteStore, StoredRatings]:
    """A store with the folder's history, its latest votes and averages."""
    store = history_store(spark, folder, name)
    ratings = StoredRatings.open(store)
    ratings.refresh()
    return store, ratings


def refresh_latest_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's vote on a movie that appears, changes or vanishes when the received files are taken in."""
    store, ratings = _history(spark, folder, "latest")
    store.ingest(tables.vote_lines(spark, folder), delivery=DELIVERY)
    return ratings.refresh()


def publish(ratings: StoredRatings, catalog: RatingsCatalog, lookup: DataFrame) -> DataFrame:
    """Store averages and metadata and publish the view that joins them."""
    catalog.store_averages(ratings.averages())
    catalog.store_lookup(lookup)
    catalog.publish_view()
    return catalog.view()


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The published view after a night's run on what the run before it stored.

    The second run finds votes, latest votes, averages, metadata and view by
    the store's folder alone, as a new session does.
    """
    store, ratings = _history(spark, folder, "nightly")
    publish(ratings, RatingsCatalog.open(spark, f"{store.root}/serving"), tables.lookup(spark, folder, "lookup"))
    return nightly_run(spark, store.root, tables.vote_lines(spark, folder), tables.lookup(spark, folder, "lookup_refresh"))


def nightly_run(spark: SparkSession, root: str, lines: DataFrame, lookup: DataFrame, delivery: str | None = None) -> DataFrame:
    """Reopen the store under ``root``, take in new lines and new metadata, and publish again."""
    store = VoteStore.open(spark, root)
    store.ingest(lines, delivery=delivery)
    ratings = StoredRatings.open(store)
    ratings.refresh()
    return publish(ratings, RatingsCatalog.open(spark, f"{store.root}/serving"), lookup)


def erase_user(spark: SparkSession, folder: str, user: str = "100042") -> DataFrame:
    """Averages after one user's votes are erased from everything stored."""
    store, ratings = _history(spark, folder, "erase")
    store.ingest(tables.vote_lines(spark, folder), delivery=DELIVERY)
    ratings.erase_user(user)
    return ratings.averages()


def undo_delivery(spark: SparkSession, folder: str, days: tuple[str, ...] = ("20240210", "20240331", "20240401")) -> DataFrame:
    """Averages after some days of a delivery are taken back."""
    store, ratings = _history(spark, folder, "undo")
    store.ingest(tables.vote_lines(spark, folder), delivery=DELIVERY)
    store.take_back(list(days), DELIVERY)
    ratings.refresh()
    return ratings.averages()
