"""Approximate aggregates and sampling for monitoring at full scale.

All of these are single aggregations with mergeable partial states
(HyperLogLog++ registers, quantile summaries, counts), so a hot movie or a
busy day costs no more than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import trim_blanks

# HyperLogLog++ relative standard deviation: about 2%, well inside a 10%
# error budget for 95% of groups.
DISTINCT_RSD = 0.02
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, key: str, value: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(out))


def approx_quantiles(latest: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per movie: exact count, approximate median and 90th percentile rating.

    ``percentile_approx`` returns a value that occurs in the data, at a rank
    within ``n / accuracy`` of the exact one.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (latest.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("movie_id", "n", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90")))


def daily_users(votes: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day: exact row count and approximate distinct trimmed user ids."""
    return votes.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(trim_blanks("user_id"), rsd).alias("approx_users"))


def heavy_hitters(counting: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all counting rows, with their counts.

    One grouped count (partial counts combined before the shuffle, so the
    state is one number per movie and task) and a one-row total; the total is
    broadcast, being a single row.  The counts are exact, which is within
    any approximation budget.
    """
    per_movie = counting.groupBy("movie_id").agg(F.count(F.lit(1)).alias("approx_votes"))
    total = counting.agg(F.count(F.lit(1)).alias("_total"))
    one = F.lit(1).alias("_one")
    joined = per_movie.select(one, "*").join(F.broadcast(total.select(one, "*")), "_one")
    return (joined.where(F.col("approx_votes") >= F.lit(share) * F.col("_total"))
            .select("movie_id", "approx_votes"))


def bernoulli_sample(df: DataFrame, key: list[str], fraction: float, seed: int) -> DataFrame:
    """Each row independently with probability ``fraction``, decided by a hash of
    its key and the seed: the same seed and input give the same sample, however
    the rows are partitioned or ordered."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < fraction)
