"""Data-quality audits of votes, metadata and credits.

Each audit is a grouped aggregate or a join of aggregates, so it runs with
partial aggregation and never gathers a group's rows in one place; lists
(distinct genders or name spellings of an actor) are sets of distinct values,
which stay small whatever the number of credits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.cast_json import decode_cast
from marquee.functions.text import trim_blanks
from marquee.operators.actors import budget_value
from marquee.operators.latest import KEY, latest_of_counting
from marquee.operators.ranking import top_n
from marquee.operators.votes import HALF_STARS, counting_votes

SECONDS_PER_DAY = 86_400


def tied_votes(votes: DataFrame) -> DataFrame:
    """Same user, movie and second with different ratings; whether the tie decides
    the latest vote (its ts is the pair's greatest)."""
    c = counting_votes(votes).select(*KEY, "rating", "ts")
    groups = (c.groupBy(*KEY, "ts")
              .agg(F.count_distinct("rating").alias("distinct_ratings"),
                   F.max("rating").alias("max_rating"))
              .where(F.col("distinct_ratings") > 1))
    newest = c.groupBy(*KEY).agg(F.max("ts").alias("_max_ts"))
    return (groups.join(newest, KEY)
            .select(*KEY, "ts", "distinct_ratings", "max_rating",
                    (F.col("ts") == F.col("_max_ts")).alias("decides_winner")))


def credit_parse_failures(credits: DataFrame) -> DataFrame:
    """Credits rows whose cast yields no entry: 'null', 'empty' or 'broken'."""
    d = credits.select("movie_id", "title", F.col("cast").alias("_cast"),
                       decode_cast(F.col("cast")).alias("cast_list"))
    problem = (F.when(F.col("_cast").isNull(), "null")
               .when(F.col("cast_list").isNull(), "broken")
               .when(F.size("cast_list") == 0, "empty"))
    return (d.select("movie_id", "title", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def budget_classes(movies: DataFrame) -> DataFrame:
    """Row count per budget class: null, not_a_number, negative, zero, placeholder, valid."""
    v = budget_value(F.col("budget"))
    cls = (F.when(F.col("budget").isNull(), "null")
           .when(v.isNull(), "not_a_number")
           .when(v < 0, "negative")
           .when(v == 0, "zero")
           .when(v <= 999, "placeholder")
           .otherwise("valid"))
    return movies.groupBy(cls.alias("budget_class")).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_movie_rows(movies: DataFrame) -> DataFrame:
    """Film ids with more than one movies row; distinct budgets; exact copies."""
    cols = movies.columns
    per_row = movies.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("id")
            .agg(F.sum("_n").alias("rows"),
                 F.count_distinct("budget").alias("distinct_budgets"),
                 (F.sum("_n") - F.count(F.lit(1))).alias("exact_copies"))
            .where(F.col("rows") > 1)
            .select("id", F.col("rows").cast("bigint").alias("rows"), "distinct_budgets",
                    F.col("exact_copies").cast("bigint").alias("exact_copies")))


def gender_conflicts(entries: DataFrame) -> DataFrame:
    """Actors coded with more than one gender: sorted codes and entry count."""
    return (entries.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.array_sort(F.collect_set("gender")).alias("genders"),
                 F.count(F.lit(1)).alias("entries"))
            .where(F.size("genders") > 1))


def name_variants(entries: DataFrame) -> DataFrame:
    """Actors whose entries spell the name in several ways: sorted names, first one."""
    return (entries.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.array_sort(F.collect_set("name")).alias("names"))
            .where(F.size("names") > 1)
            .select("id", "names", F.col("names")[0].alias("chosen")))


def rating_histogram(latest: DataFrame) -> DataFrame:
    return latest.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("votes"))


def top_voters(latest: DataFrame, n: int = 10) -> DataFrame:
    """Users with the most movies rated (latest vote per movie), ties to smaller id."""
    per_user = latest.groupBy("user_id").agg(F.count(F.lit(1)).alias("movies_rated"),
                                             F.avg("rating").alias("avg_rating"))
    ranked = top_n(per_user, [F.desc("movies_rated"), F.asc("user_id")], n)
    return ranked.select(F.col("position").cast("int").alias("position"),
                         "user_id", "movies_rated", "avg_rating")


def user_history(votes: DataFrame, user: str) -> DataFrame:
    """One user's counting votes ('raw') and latest votes ('latest'), by movie then ts."""
    # A trimmed id equal to ``user`` contains it: that weaker test reaches the
    # Parquet scan as a pushed filter; the exact one runs after trimming.
    mine = counting_votes(votes.where(F.col("user_id").contains(user))).where(F.col("user_id") == user)
    raw = mine.select(F.lit("raw").alias("stage"), "movie_id", "rating", "ts", "day")
    latest = latest_of_counting(mine.select(*KEY, "rating", "ts")).select(
        F.lit("latest").alias("stage"), "movie_id", "rating", "ts", F.lit(None).cast("string").alias("day"))
    return raw.unionByName(latest).orderBy("movie_id", "ts", "stage")


def duplicate_pairs(votes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` (movie, user) pairs with most counting rows, ties by ids as text."""
    counts = counting_votes(votes).groupBy(*KEY).agg(F.count(F.lit(1)).alias("votes"))
    return top_n(counts, [F.desc("votes"), F.asc("movie_id"), F.asc("user_id")], n).select(*KEY, "votes")


def quality_by_day(votes: DataFrame) -> DataFrame:
    """Per day: rows, nulls per field, NaN and off-scale ratings, padded ids, repeated rows."""
    r = F.col("rating")
    padded = ((F.col("user_id") != trim_blanks("user_id")) | (F.col("movie_id") != trim_blanks("movie_id")))

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    counts = votes.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("user_id").isNull()).alias("null_user"),
        n(F.col("movie_id").isNull()).alias("null_movie"),
        n(r.isNull()).alias("null_rating"),
        n(F.isnan(r)).alias("nan_rating"),
        n(F.col("ts").isNull()).alias("null_ts"),
        n(r.isNotNull() & ~F.isnan(r) & ~r.isin(HALF_STARS)).alias("odd_rating"),
        n(F.coalesce(padded, F.lit(False))).alias("padded_ids"))
    six = ["day", "src_file", "user_id", "movie_id", "rating", "ts"]
    repeats = (votes.groupBy(*six).agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("day").agg(F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows")))
    return counts.join(repeats, "day")


def off_scale_votes(votes: DataFrame) -> DataFrame:
    """Counting votes whose rating is not on the half-star scale (ids trimmed)."""
    return (counting_votes(votes).where(~F.col("rating").isin(HALF_STARS))
            .select("day", "src_file", "user_id", "movie_id", "rating", "ts"))


def late_votes(votes: DataFrame) -> DataFrame:
    """Counting votes whose ts lies outside the UTC day of their file."""
    start = F.datediff(F.to_date(F.col("day"), "yyyyMMdd"), F.lit("1970-01-01").cast("date")).cast("bigint") \
        * SECONDS_PER_DAY
    c = counting_votes(votes).withColumn("_start", start)
    before = F.col("ts") < F.col("_start")
    after = F.col("ts") >= F.col("_start") + SECONDS_PER_DAY
    off = F.when(before, F.floor((F.col("_start") - F.col("ts")) / SECONDS_PER_DAY)) \
        .otherwise(F.floor((F.col("ts") - F.col("_start") - SECONDS_PER_DAY) / SECONDS_PER_DAY))
    return (c.where(before | after)
            .select("day", "src_file", "user_id", "movie_id", "rating", "ts",
                    F.when(before, "before").otherwise("after").alias("kind"),
                    off.cast("bigint").alias("days_off")))


def superseded(votes: DataFrame) -> DataFrame:
    """Counting votes that lose to their pair's latest vote, beside the winner."""
    c = counting_votes(votes)
    win = latest_of_counting(c.select(*KEY, "rating", "ts")).select(
        *KEY, F.col("rating").alias("winner_rating"), F.col("ts").alias("winner_ts"))
    j = c.join(win, KEY)
    return (j.where((F.col("ts") != F.col("winner_ts")) | (F.col("rating") != F.col("winner_rating")))
            .select("day", "src_file", "user_id", "movie_id", "rating", "ts", "winner_rating", "winner_ts"))


def lookup_duplicates(lookup: DataFrame) -> DataFrame:
    """Trimmed lookup ids listed more than once, with distinct non-null titles."""
    return (lookup.groupBy(trim_blanks("id").alias("id"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("title").alias("distinct_titles"))
            .where(F.col("rows") > 1))


def metadata_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids added, removed or changed between two metadata deliveries.

    An id changed when its sets of distinct (title, runtime) pairs differ
    (null equal to null).  The comparison is a null-safe full outer join of
    the distinct pairs, so no id's rows are ever gathered in one list.
    """
    def pairs(df: DataFrame, flag: str) -> DataFrame:
        return (df.select(trim_blanks("id").alias("id"), "title", "runtime").distinct()
                .withColumn(flag, F.lit(1)))

    o, n = pairs(old, "_o").alias("o"), pairs(new, "_n").alias("n")
    cond = ((F.col("o.id") == F.col("n.id")) & F.col("o.title").eqNullSafe(F.col("n.title"))
            & F.col("o.runtime").eqNullSafe(F.col("n.runtime")))
    unmatched = (o.join(n, cond, "full")
                 .where(F.col("_o").isNull() | F.col("_n").isNull())
                 .select(F.coalesce(F.col("o.id"), F.col("n.id")).alias("id")).distinct())
    old_rows = old.groupBy(trim_blanks("id").alias("id")).agg(F.count(F.lit(1)).alias("old_rows"))
    new_rows = new.groupBy(trim_blanks("id").alias("id")).agg(F.count(F.lit(1)).alias("new_rows"))
    counts = old_rows.join(new_rows, "id", "full").join(unmatched, "id", "left_semi")
    o_n = F.coalesce(F.col("old_rows"), F.lit(0))
    n_n = F.coalesce(F.col("new_rows"), F.lit(0))
    change = F.when(o_n == 0, "added").when(n_n == 0, "removed").otherwise("changed")
    return counts.select("id", change.alias("change"), o_n.alias("old_rows"), n_n.alias("new_rows"))
