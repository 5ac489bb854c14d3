"""Weekly charts of the most-voted movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.latest import top_n_per_group

WEEK = 7 * 24 * 3600
#: Monday 1970-01-05, 00:00 UTC.
FIRST_MONDAY = 4 * 24 * 3600


def weekly_chart(latest: DataFrame, lookup_titles: DataFrame, places: int = 10) -> DataFrame:
    """Each week's most-voted movies with last week's rank and the weeks charted so far.

    ``lookup_titles`` has one ``movie_title`` per ``movie_id``.  Votes are
    summed per week and movie before the weeks are ranked; what follows works
    on charts alone, a few rows a week.
    """
    week = (F.col("ts") - F.pmod(F.col("ts") - FIRST_MONDAY, F.lit(WEEK))).alias("week_start")
    counted = latest.groupBy(week, "movie_id").agg(F.count(F.lit(1)).alias("number_of_votes"), F.avg("rating").alias("avg_movie_rating"))
    order = [F.desc("number_of_votes"), F.desc("avg_movie_rating"), F.asc("movie_id")]
    chart = top_n_per_group(counted, ["week_start"], order, places)
    own_weeks = Window.partitionBy("movie_id").orderBy("week_start")
    last = F.lag(F.struct("week_start", "rank")).over(own_weeks)
    chart = chart.select("*", last.alias("last"), F.row_number().over(own_weeks).cast("bigint").alias("weeks_charted"))
    return chart.join(lookup_titles, "movie_id", "left").select(
        "week_start", "rank", "movie_id", "movie_title", "number_of_votes", "avg_movie_rating",
        F.when(F.col("last.week_start") == F.col("week_start") - WEEK, F.col("last.rank")).alias("previous_rank"), "weeks_charted")
