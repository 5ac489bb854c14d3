"""Approximate monitoring jobs and the vote sample over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import sketches as S
from marquee.operators.latest import latest_votes
from marquee.operators.votes import counting_votes
from marquee.sources import tables


def approx_distinct_voters(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct voters per movie over counting votes."""
    c = counting_votes(tables.votes(spark, folder))
    return S.approx_distinct(c, "movie_id", "user_id", "approx_voters")


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of each movie's latest ratings."""
    return S.approx_quantiles(latest_votes(tables.votes(spark, folder)))


def approx_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and approximate distinct users per history day."""
    return S.daily_users(tables.votes(spark, folder))


def approx_heavy_movies(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Movies drawing at least 1% of all counting votes."""
    return S.heavy_hitters(counting_votes(tables.votes(spark, folder)), share)


def vote_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% Bernoulli sample of latest votes."""
    return S.bernoulli_sample(latest_votes(tables.votes(spark, folder)),
                              ["movie_id", "user_id"], fraction, seed)
