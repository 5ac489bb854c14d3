"""Latest vote per user and movie, and other per-key selections.

"Latest" is decided by the vote's own timestamp, never by the day or file it
came in: per (movie_id, user_id) the vote with the greatest ``ts`` wins and,
among votes with that ts, the greatest rating.  The selection is two hash
aggregates keyed by a superset of (movie_id, user_id), so it costs one
exchange on that key (none on a store bucketed by it), and the key includes
the user, which spreads a popular movie over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.votes import counting_votes

KEY = ["movie_id", "user_id"]

#: Votes whose latest ones a task keeps in memory at a time.
VOTES_PER_TASK = 2_000_000


def by_key(counting: DataFrame) -> DataFrame:
    """Votes with those of a (movie, user) pair together, in as many partitions as their number needs."""
    tasks = counting.count() // VOTES_PER_TASK
    if tasks > int(counting.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return counting.repartition(tasks, *KEY)
    return counting.repartition(*KEY)


def latest_of_counting(counting: DataFrame, clustered: bool = False) -> DataFrame:
    """Latest vote per (movie_id, user_id) of rows that already count.

    Two hash aggregates with fixed-width buffers: the greatest rating per
    (movie, user, ts), then per (movie, user) the rating at the greatest ts
    (``max_by``, which is exact because ts is unique after the first step).
    Both group by a superset of (movie_id, user_id), so one hash exchange on
    that key serves both; with ``clustered`` input (a table bucketed by the
    key) there is no exchange at all.
    """
    df = counting if clustered else by_key(counting)
    per_ts = df.groupBy(*KEY, "ts").agg(F.max("rating").alias("rating"))
    return (per_ts.groupBy(*KEY)
            .agg(F.max_by("rating", "ts").alias("rating"), F.max("ts").alias("ts"))
            .select(*KEY, "rating", "ts"))


def latest_votes(votes: DataFrame) -> DataFrame:
    """Each user's latest counting vote per movie: ``movie_id, user_id, rating, ts``."""
    return latest_of_counting(counting_votes(votes).select("movie_id", "user_id", "rating", "ts"))


def latest_vote_rows(votes: DataFrame) -> DataFrame:
    """The whole stored row of each latest vote.

    Same winner as :func:`latest_votes`; rows that tie on ts and rating
    (copies, or one vote delivered in two files) go to the greatest day, then
    the greatest ``src_file``.  The struct max carries the row along, so this
    is still one partially aggregated shuffle, with no sort of whole groups.
    """
    c = counting_votes(votes)
    best = F.max(F.struct("ts", "rating", "day", "src_file")).alias("best")
    return (c.groupBy(*KEY).agg(best)
            .select(F.col("best.day").alias("day"), F.col("best.src_file").alias("src_file"),
                    "user_id", "movie_id",
                    F.col("best.rating").alias("rating"), F.col("best.ts").alias("ts")))


def first_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key group: the first by ``order`` (a total order).

    Spark plans ``row_number() = 1`` over a window with a group limit, so each
    task keeps only the leading row per group while sorting.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per group by ``order``, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))
