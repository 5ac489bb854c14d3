"""Vote-row filters shared by every ratings computation.

A vote *counts* when user_id, movie_id, rating and ts are all present and the
rating is a number (not NaN).  Ids are compared after trimming spaces and
tabs; other white space and case are part of the id.  Ratings off the star
scale still count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import trim_blanks

VOTE_FIELDS = ["user_id", "movie_id", "rating", "ts"]

# The half-star scale of the rating files: 0.5, 1.0, ..., 5.0.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def counts(rating: str = "rating") -> Column:
    """Predicate: all four vote fields present and the rating not NaN."""
    present = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    present = present & F.col(rating).isNotNull() & F.col("ts").isNotNull()
    return present & ~F.isnan(F.col(rating))


def counting_votes(votes: DataFrame) -> DataFrame:
    """Counting rows of a vote table, ids trimmed, other columns unchanged."""
    return (votes.where(counts())
            .withColumn("user_id", trim_blanks("user_id"))
            .withColumn("movie_id", trim_blanks("movie_id")))


def with_null_rating_or_ts_dropped(votes: DataFrame) -> DataFrame:
    """Rows whose rating and ts are both present; NaN ratings and null ids stay."""
    return votes.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())


def on_half_star_scale(rating: Column | str = "rating") -> Column:
    c = F.col(rating) if isinstance(rating, str) else rating
    return c.isin(HALF_STARS)


def select_days(votes: DataFrame, pattern: str, day: str = "day") -> DataFrame:
    """Rows whose day folder name matches ``pattern`` as a whole.

    The pattern is anchored at both ends and may contain groups.  On a table
    partitioned by ``day`` the predicate only touches the partition column,
    so Spark prunes the non-matching day folders before reading any file.
    """
    return votes.where(F.col(day).rlike(f"^(?:{pattern})$"))


def days_up_to(votes: DataFrame, last_day: str, day: str = "day") -> DataFrame:
    """Rows of the days up to and including ``last_day`` (``yyyyMMdd`` text)."""
    return votes.where(F.col(day) <= F.lit(last_day))
