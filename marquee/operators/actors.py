"""Actor ranking by film budget: cast decoding, budgets, best billing, statistics.

Pipeline: credits -> decoded cast list -> one row per cast entry -> film
budget attached -> one best-billed credit per (actor, film) -> credits of
real-budget films in the top five billing -> per-actor statistics -> rankings.

Scale notes
    * Cast entries are credits-sized, not vote-sized.  The movie metadata
      side of the budget join is broadcast only under a checked row bound,
      else the join shuffles on the film id.
    * One actor may hold a large share of all credits.  Everything grouped by
      actor is an aggregate with map-side partial results (``min``/``max``/
      ``avg``/``count``), never a window over all of an actor's credits; the
      trimmed geometric mean finds each actor's extreme budgets with a salted
      two-step top-k, so no task holds all credits of one actor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.cast_json import CAST_FIELDS, decode_cast
from marquee.functions.numbers import parse_decimal
from marquee.operators.joins import broadcast_if_small
from marquee.operators.latest import top_n_per_group
from marquee.operators.ranking import with_global_position

# Billing and budget rules of the ranking: a budget must exceed the
# placeholder values (up to 999) and a credit must be billed in the top five.
MIN_BUDGET = 999
BILLING_LIMIT = 5
MIN_FILMS = 5
GENDER_CODES = [0, 1, 2]  # 0 unknown or non-binary, 1 female, 2 male


def decoded_cast(credits: DataFrame) -> DataFrame:
    """``movie_id, title, cast_list`` with the cast JSON decoded (null if broken)."""
    return credits.select("movie_id", "title", decode_cast(F.col("cast")).alias("cast_list"))


def cast_entries(credits: DataFrame) -> DataFrame:
    """One row per cast entry, its seven fields beside ``movie_id`` and ``title``.

    ``inline`` (not ``inline_outer``) gives no row for a null or empty list.
    """
    return decoded_cast(credits).select("movie_id", "title", F.inline("cast_list"))


def budget_value(budget: F.Column) -> F.Column:
    """Budget text, trimmed of white space, as a number; null when not a number."""
    trimmed = F.regexp_replace(budget, r"^\s+|\s+$", "")
    return parse_decimal(trimmed)


def parsed_budgets(movies: DataFrame) -> DataFrame:
    return movies.select("id", "budget", budget_value(F.col("budget")).alias("budget_value"))


def cast_with_budget(credits: DataFrame, movies: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Cast entries paired with every movies row of their film (or a null budget)."""
    entries = cast_entries(credits)
    budgets = movies.select(F.col("id").alias("_film"), "budget")
    budgets = broadcast_if_small(budgets, max_broadcast_rows)
    joined = entries.join(budgets, entries["movie_id"] == budgets["_film"], "left")
    return joined.select("movie_id", "title", "budget", *CAST_FIELDS)


def best_billed(entries: DataFrame, with_budget: bool = True) -> DataFrame:
    """One credit per (actor id, film): smallest order (nulls last), then
    smallest credit_id (nulls last), then greatest budget (nulls last).

    Expressed as ``min`` over a struct that encodes that order, so Spark
    combines partially before the shuffle; the remaining fields only make the
    choice among full ties deterministic.
    """
    df = entries.where(F.col("id").isNotNull())
    if with_budget:
        df = df.withColumn("budget_value", budget_value(F.col("budget")))
        budget_key = [F.col("budget_value").isNull().alias("k5"), (-F.col("budget_value")).alias("k6")]
        carry = ["budget", "budget_value"]
    else:
        budget_key, carry = [], []
    key = F.struct(
        F.col("order").isNull().alias("k1"), F.col("order").alias("k2"),
        F.col("credit_id").isNull().alias("k3"), F.col("credit_id").alias("k4"),
        *budget_key,
        *[F.col(c).alias(f"v_{c}") for c in ["title", "cast_id", "gender", "name", "character"] + carry],
    )
    best = df.groupBy("id", "movie_id").agg(F.min(key).alias("b"))
    cols = [F.col("id"), F.col("movie_id"), F.col("b.v_title").alias("title")]
    if with_budget:
        cols += [F.col("b.v_budget").alias("budget"), F.col("b.v_budget_value").alias("budget_value")]
    cols += [F.col("b.k2").alias("order"), F.col("b.v_cast_id").alias("cast_id"),
             F.col("b.v_gender").alias("gender"), F.col("b.v_name").alias("name"),
             F.col("b.v_character").alias("character"), F.col("b.k4").alias("credit_id")]
    return best.select(*cols)


def qualifying(best: DataFrame, min_budget: float = MIN_BUDGET, billing_limit: int = BILLING_LIMIT) -> DataFrame:
    """Best-billed credits with budget above ``min_budget`` and order below ``billing_limit``."""
    return (best.where((F.col("budget_value") > min_budget) & (F.col("order") < billing_limit))
            .select("id", "movie_id", "title", "budget_value", "order", "gender", "name"))


def actor_stats(qualifying_credits: DataFrame) -> DataFrame:
    """Per actor: smallest name, mean budget, film count, highest gender code."""
    return qualifying_credits.groupBy("id").agg(
        F.min("name").alias("a_name"),
        F.avg("budget_value").alias("avg_budget"),
        F.count(F.lit(1)).alias("movie_count"),
        F.max("gender").alias("max_gender"))


def qualifying_actors(stats: DataFrame, min_films: int = MIN_FILMS) -> DataFrame:
    return stats.where(F.col("movie_count") >= min_films)


def ranked_actors(actors: DataFrame) -> DataFrame:
    """Every actor with ``rank`` by mean budget (highest first), ties to smaller id."""
    ranked = with_global_position(actors, [F.desc("avg_budget"), F.asc("id")], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"),
                         "id", "a_name", "avg_budget", "movie_count", "max_gender")


def of_gender(actors: DataFrame, gender: int) -> DataFrame:
    return actors.where(F.col("max_gender") == gender)


def top_per_gender(actors: DataFrame, n: int = 10, genders: list[int] = GENDER_CODES) -> DataFrame:
    """The ``n`` actors with the highest mean budget per gender code, ranked 1..n.

    ``row_number() <= n`` over the gender is planned with a group limit, so
    each task keeps at most ``n`` rows per gender before the shuffle.
    """
    pool = actors.where(F.col("max_gender").isin(genders))
    top = top_n_per_group(pool, ["max_gender"], [F.desc("avg_budget"), F.asc("id")], n)
    return top.select("max_gender", F.col("rank").cast("int").alias("rank"),
                      "id", "a_name", "avg_budget", "movie_count")


def films_of_actors(qualifying_credits: DataFrame, actors: DataFrame,
                    max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Each qualifying credit beside its actor's statistics (actors side checked
    before broadcasting; above the bound the join shuffles and adaptive
    execution splits a hot actor's partition)."""
    stats = broadcast_if_small(actors, max_broadcast_rows)
    return (qualifying_credits.join(stats, "id", "inner")
            .select("id", "movie_id", "title", "budget_value", "order",
                    "a_name", "avg_budget", "movie_count", "max_gender"))


def extremes_per_group(df: DataFrame, key: str, value: str, tiebreak: str, k: int,
                       salts: int = 64) -> DataFrame:
    """The ``k`` smallest and ``k`` largest rows by ``value`` per ``key``.

    Rows are ordered by ``(value, tiebreak)`` so equal values count one by
    one.  Step one ranks inside ``(key, salt)`` groups (salt from the
    tiebreak's hash) and keeps ``k`` candidates of each end per group; step
    two ranks the at most ``2 * k * salts`` candidates per key.  No task ever
    sorts all rows of one key.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(salts)))
    out = []
    for side, order in (("low", [F.asc(value), F.asc(tiebreak)]),
                        ("high", [F.desc(value), F.desc(tiebreak)])):
        local = top_n_per_group(salted, [key, "_salt"], order, k, "_r1").drop("_r1", "_salt")
        final = top_n_per_group(local, [key], order, k, "_r2").drop("_r2")
        out.append(final.withColumn("_end", F.lit(side)))
    return out[0].unionByName(out[1])


def trimmed_geomean(qualifying_credits: DataFrame, actors: DataFrame, k: int = 1) -> DataFrame:
    """Geometric mean of each actor's budgets without the ``k`` smallest and
    ``k`` largest (one by one for equal values); actors left with no budget
    are absent."""
    credits = qualifying_credits.join(actors.select("id"), "id", "left_semi")
    if k > 0:
        drop = extremes_per_group(credits.select("id", "movie_id", "budget_value"),
                                  "id", "budget_value", "movie_id", k).select("id", "movie_id")
        kept = credits.join(drop, ["id", "movie_id"], "left_anti")
    else:
        kept = credits
    g = kept.groupBy("id").agg(F.count(F.lit(1)).alias("trimmed_count"),
                               F.exp(F.avg(F.ln("budget_value"))).alias("geo_mean_budget"))
    return (g.join(actors.select("id", "a_name", "max_gender"), "id")
            .select("id", "a_name", "trimmed_count", "geo_mean_budget", "max_gender"))
