"""One row per film from repeated metadata rows and their nested JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.cast_json import CAST_ENTRY, CREW_ENTRY, NAMED_ENTRY, decode_objects
from marquee.operators.actors import budget_value
from marquee.operators.joins import broadcast_if_small

#: Amounts up to this many dollars are placeholders.
PLACEHOLDER = 999


def _amount(text: str) -> Column:
    """The greatest usable amount among a film's rows."""
    value = budget_value(F.col(text))
    return F.max(F.when(value > PLACEHOLDER, value))


def film_genres(movies: DataFrame) -> DataFrame:
    """Each genre of each film once: ``movie_id, genre``."""
    entries = movies.select(F.col("id").alias("movie_id"), F.explode(decode_objects(F.col("genres"), NAMED_ENTRY)).alias("e"))
    return entries.where("e.name IS NOT NULL").select("movie_id", F.col("e.name").alias("genre")).distinct()


def _sorted_lists(rows: DataFrame, value: str, name: str) -> DataFrame:
    return rows.groupBy("movie_id").agg(F.array_sort(F.collect_set(value)).alias(name))


def catalogue(movies: DataFrame, credits: DataFrame, averages: DataFrame) -> DataFrame:
    """Every film with its genres, directors, leading actors, budget and audience rating.

    Repeated rows of a film count once: texts are the smallest of its rows,
    the budget the greatest.  Actors are the first five billed, by their best
    billing.  Every list is built by film from partial sets, so a film's rows
    never meet in one place before they are reduced.
    """
    films = movies.groupBy(F.col("id").alias("movie_id")).agg(
        F.min("title").alias("title"), F.min("release_date").alias("release_date"), _amount("budget").alias("budget"))
    genres = _sorted_lists(film_genres(movies), "genre", "genres")
    crew = credits.select("movie_id", F.explode(decode_objects(F.col("crew"), CREW_ENTRY)).alias("e"))
    directors = _sorted_lists(crew.where("e.job = 'Director'").select("movie_id", F.col("e.name").alias("name")), "name", "directors")
    cast = credits.select("movie_id", F.explode(decode_objects(F.col("cast"), CAST_ENTRY)).alias("e"))
    billed = (cast.where("e.id IS NOT NULL").groupBy("movie_id", F.col("e.id").alias("id"))
              .agg(F.min("e.order").alias("order"), F.min("e.name").alias("name")).where("order < 5 AND name IS NOT NULL"))
    actors = billed.groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct("order", "id", "name")))["name"].alias("actors"))
    out = films
    for part in (genres, directors, actors, averages):
        out = out.join(part, "movie_id", "left")
    lists = [F.coalesce(n, F.array().cast("array<string>")).alias(n) for n in ("genres", "directors", "actors")]
    return out.select("movie_id", "title", "release_date", "budget", *lists, "avg_movie_rating",
                      F.coalesce("number_of_votes", F.lit(0)).cast("bigint").alias("number_of_votes"))


def box_office(movies: DataFrame) -> DataFrame:
    """What films cost and earned by genre and decade, with subtotals (null) and a grand total.

    Films are reduced to one row per genre and decade, and all totals are
    sums of those few rows.  A film of several genres counts in each, but once
    in rows without a genre.
    """
    year = F.substring(F.min("release_date"), 1, 4)
    films = movies.groupBy(F.col("id").alias("movie_id")).agg(
        _amount("budget").alias("budget"), _amount("revenue").alias("revenue"),
        F.when(year.rlike("^[0-9]{4}$"), year.try_cast("int")).alias("year"))
    films = films.where("budget IS NOT NULL AND revenue IS NOT NULL").withColumn("decade", F.expr("year div 10 * 10").cast("int"))
    counts = [F.count(F.lit(1)).alias("films"), F.sum("budget").alias("total_budget"), F.sum("revenue").alias("total_revenue"),
              F.sum((F.col("revenue") >= F.col("budget")).cast("bigint")).alias("earned_back")]
    again = [F.sum(c).alias(c) for c in ("films", "total_budget", "total_revenue", "earned_back")]
    by_both = films.join(film_genres(movies), "movie_id").groupBy("genre", "decade").agg(*counts)
    by_decade = films.groupBy("decade").agg(*counts).withColumn("genre", F.lit(None).cast("string"))
    no_decade, no_genre = F.lit(None).cast("int").alias("decade"), F.lit(None).cast("string").alias("genre")
    parts = [by_both.where("decade IS NOT NULL"), by_both.groupBy("genre").agg(*again).select("*", no_decade),
             by_decade.where("decade IS NOT NULL"), by_decade.agg(*again).where("films > 0").select("*", no_genre, no_decade)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("genre", "decade", "films", "total_budget", "total_revenue", "earned_back")


def taste_profiles(latest: DataFrame, averages: DataFrame, movies: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Per user and genre: votes, the user's mean rating, and the mean of all viewers' ratings of the same films.

    Film genres and averages are catalogue-sized and broadcast under a bound,
    so the votes move once, already summed per user and genre.
    """
    films = film_genres(movies).groupBy("movie_id").agg(F.collect_list("genre").alias("genres")).join(averages, "movie_id")
    films = broadcast_if_small(films.select("movie_id", "genres", "avg_movie_rating"), max_broadcast_rows)
    votes = latest.join(films, "movie_id").select("user_id", "rating", "avg_movie_rating", F.explode("genres").alias("genre"))
    return votes.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("number_of_votes"), F.avg("rating").alias("user_rating"), F.avg("avg_movie_rating").alias("crowd_rating"))
