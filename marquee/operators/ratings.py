"""Per-movie averages, the ratings view and the queries over it.

The aggregate is one row per rated movie; the view joins it to the movie
metadata (the lookup) at query time, so a new metadata file shows at once and
never forces the ratings to be recomputed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import trim_blanks
from marquee.operators.joins import broadcast_if_small
from marquee.operators.ranking import top_n, with_global_position

VIEW_COLUMNS = ["movie_id", "movie_title", "movie_runtime", "avg_movie_rating", "number_of_votes"]
AVERAGE_COLUMNS = ["movie_id", "avg_movie_rating", "number_of_votes"]

# The filter the ratings job answers by default: well rated, often voted,
# title starting with "s" in either case.
DEFAULT_FILTER = "avg_movie_rating >= 3.5 AND number_of_votes >= 3 AND lower(movie_title) LIKE 's%'"


def movie_averages(latest: DataFrame) -> DataFrame:
    """Unrounded mean rating and vote count per movie over latest votes.

    ``avg`` keeps (sum, count) partial buffers, so Spark combines on the map
    side and the shuffle moves one small row per movie and task, however
    skewed the votes are.
    """
    return latest.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_movie_rating"),
        F.count(F.lit(1)).alias("number_of_votes"))


def unprefixed(lookup: DataFrame, prefix: str = "movie_") -> DataFrame:
    """The lookup with ``prefix`` removed from column names that carry it, so a
    metadata file works whether or not its header is already prefixed."""
    return lookup.toDF(*[c[len(prefix):] if c.startswith(prefix) else c for c in lookup.columns])


def lookup_side(lookup: DataFrame) -> DataFrame:
    """Lookup rows keyed by trimmed id, with title and runtime as stored."""
    lk = unprefixed(lookup)
    return lk.select(trim_blanks("id").alias("_lookup_id"),
                     F.col("title").alias("movie_title"),
                     F.col("runtime").alias("movie_runtime"))


def ratings_view(averages: DataFrame, lookup: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Each rated movie with every lookup row of its id, or null metadata.

    Left join from the aggregate; a lookup id listed twice yields two rows.
    The lookup is a catalogue table: it is broadcast only after its row count
    is checked against ``max_broadcast_rows``, else Spark plans a shuffle join.
    """
    side = broadcast_if_small(lookup_side(lookup), max_broadcast_rows)
    joined = averages.join(side, averages["movie_id"] == side["_lookup_id"], "left")
    return joined.select(*VIEW_COLUMNS)


def passthrough_view(averages: DataFrame, lookup: DataFrame, prefix: str = "movie_",
                     max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Ratings view carrying every lookup column (other than the id), prefixed.

    Columns: ``movie_id``, the lookup's other columns in file order (each with
    ``prefix`` unless it has it), then ``avg_movie_rating, number_of_votes``.
    """
    id_col = next(c for c in lookup.columns if c in ("id", prefix + "id"))
    others = [c for c in lookup.columns if c != id_col]
    named = [(c, c if c.startswith(prefix) else prefix + c) for c in others]
    side = lookup.select(trim_blanks(id_col).alias("_lookup_id"),
                         *[F.col(f"`{c}`").alias(n) for c, n in named])
    side = broadcast_if_small(side, max_broadcast_rows)
    joined = averages.join(side, averages["movie_id"] == side["_lookup_id"], "left")
    return joined.select("movie_id", *[n for _, n in named], "avg_movie_rating", "number_of_votes")


def search(view: DataFrame, min_avg: float = 3.5, min_votes: int = 3, title_like: str = "s%") -> DataFrame:
    """Rows with average >= ``min_avg``, votes >= ``min_votes`` and a title
    whose lower-case form matches the LIKE pattern ``title_like``."""
    return view.where((F.col("avg_movie_rating") >= min_avg)
                      & (F.col("number_of_votes") >= min_votes)
                      & F.lower(F.col("movie_title")).like(title_like))


_REFUSED = re.compile(
    r"\b(select|union|intersect|except|insert|update|delete|drop|create|alter|"
    r"reflect|java_method|try_reflect)\b|;", re.IGNORECASE)


def filter_expression(text: str) -> Column:
    """Turn caller text into one boolean column expression.

    Statements, unions, subqueries and reflection calls are refused; the text
    must still come from a trusted caller, since it runs as Spark SQL.
    """
    unquoted = re.sub(r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*\"""", "''", text)
    if _REFUSED.search(unquoted):
        raise ValueError("the filter must be a single boolean expression")
    return F.expr(text)


def query(view: DataFrame, where: str | Column = DEFAULT_FILTER) -> DataFrame:
    """Rows of the view for which ``where`` is true, best rated first.

    A null result counts as false (``where`` keeps only true rows), and the
    condition stays a plain conjunction so Spark can push its parts on the
    aggregate's columns below the metadata join.  Ties go to movie_id, then
    movie_title.
    """
    cond = filter_expression(where) if isinstance(where, str) else where
    return (view.where(cond)
            .orderBy(F.desc("avg_movie_rating"), "movie_id", F.asc_nulls_first("movie_title")))


def best_rated(view: DataFrame) -> DataFrame:
    """Every view row with ``position`` by average descending, then id, then title."""
    order = [F.desc("avg_movie_rating"), F.asc("movie_id"), F.asc_nulls_first("movie_title")]
    ranked = with_global_position(view, order)
    return ranked.select("position", *VIEW_COLUMNS)


def most_voted(view: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most-voted view rows, ties by average, id (as text), title."""
    order = [F.desc("number_of_votes"), F.desc("avg_movie_rating"), F.asc("movie_id"),
             F.asc_nulls_first("movie_title")]
    return top_n(view, order, n).select("position", *VIEW_COLUMNS)


def preview(view: DataFrame, n: int = 5) -> DataFrame:
    """A few rows of the view for inspection."""
    return view.limit(n)


def unlisted(averages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rated movies whose id equals no trimmed lookup id."""
    ids = lookup.select(trim_blanks("id").alias("movie_id"))
    return averages.join(ids, "movie_id", "left_anti")


def averages_by_day(counting: DataFrame) -> DataFrame:
    """Per movie and day: mean and count over latest votes as of that day's files.

    Incremental form of :func:`movie_averages` over the days in order: each
    (movie, user) pair's winner can only change on days that bring it a vote,
    so per pair the running best ``(ts, rating)`` over its own days gives the
    winner changes; each change adds its rating (and, for a first vote, one
    to the count) and removes the rating it replaces.  Summing those deltas
    per (movie, day) and accumulating over the movie's days gives the series.
    Windows are per pair (a pair's days) and per movie (its days), never
    over all votes of a movie.
    """
    from pyspark.sql import Window

    key = ["movie_id", "user_id"]
    per_day = (counting.groupBy(*key, "day")
               .agg(F.max(F.struct("ts", "rating")).alias("best")))
    w = Window.partitionBy(*key).orderBy("day")
    running = per_day.withColumn("win", F.max("best").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    prev = running.withColumn("prev", F.lag("win").over(w))
    changes = prev.where(F.col("prev").isNull() | (F.col("win") != F.col("prev")))
    deltas = changes.select(
        "movie_id", "day",
        (F.col("win.rating") - F.coalesce(F.col("prev.rating"), F.lit(0.0))).alias("d_sum"),
        F.when(F.col("prev").isNull(), 1).otherwise(0).alias("d_count"))
    per_movie_day = deltas.groupBy("movie_id", "day").agg(F.sum("d_sum").alias("d_sum"),
                                                          F.sum("d_count").alias("d_count"))
    # The day folders, numbered in order: one row per day, a small bounded table.
    days = (counting.select("day").distinct()
            .withColumn("_i", F.row_number().over(Window.orderBy("day"))).checkpoint())
    last = days.count()
    first = per_movie_day.join(F.broadcast(days), "day").groupBy("movie_id").agg(F.min("_i").alias("_from"))
    # Every day from the movie's first vote on, so days without its votes carry the level.
    grid = (first.select("movie_id", F.explode(F.sequence("_from", F.lit(last))).alias("_i"))
            .join(F.broadcast(days), "_i").drop("_i"))
    filled = grid.join(per_movie_day, ["movie_id", "day"], "left")
    m = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = filled.select("movie_id", "day",
                          F.sum(F.coalesce("d_sum", F.lit(0.0))).over(m).alias("_sum"),
                          F.sum(F.coalesce("d_count", F.lit(0))).over(m).alias("number_of_votes"))
    return total.select("movie_id", "day", (F.col("_sum") / F.col("number_of_votes")).alias("avg_movie_rating"),
                        F.col("number_of_votes").cast("bigint").alias("number_of_votes"))
