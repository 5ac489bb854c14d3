"""Movies that the same users like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_if_small
from marquee.operators.latest import top_n_per_group
from marquee.operators.ranking import with_global_position

#: Movies of a user's list that one row pairs with the rest of the list.
BLOCK = 256
#: Pairs that one task counts, about.
PAIRS_PER_TASK = 5_000_000


def similar_movies(latest: DataFrame, liked_from: float = 3.5, least_common: int = 3, n: int = 10,
                   max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """For each movie, the ``n`` others whose likers overlap most with its own (Jaccard similarity).

    Every user counts in full.  A user's liked movies are a list no longer than
    the catalogue; long lists are dealt in blocks over many tasks.  Each movie of
    a list then goes, with the more popular ones after it, to the task that counts
    all its pairs: a popular movie has few others after it, so no task gets many.
    Movies with too few likers for any pair are left out before.
    """
    spark = latest.sparkSession
    liked = latest.where(F.col("rating") >= liked_from).select("user_id", "movie_id")
    # Short numbers instead of ids, the least liked movie first.
    likers = liked.groupBy("movie_id").agg(F.count(F.lit(1)).alias("likers")).where(F.col("likers") >= least_common)
    movies = with_global_position(likers, [F.asc("likers"), F.asc("movie_id")], "item").withColumn("item", F.col("item").cast("int")).checkpoint()
    items = broadcast_if_small(movies.select("movie_id", "item"), max_broadcast_rows)
    lists = (liked.join(items, "movie_id").groupBy("user_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
             .where(F.size("items") > 1).checkpoint())
    least = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    size = F.size("items").cast("bigint")
    total = lists.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    blocks = (lists.select("user_id", "items", F.explode(F.sequence(F.lit(1), F.size("items"), F.lit(BLOCK))).alias("first"))
              .repartition(least, "user_id", "first"))
    firsts = blocks.select("items", "first", F.posexplode(F.slice("items", F.col("first"), F.lit(BLOCK))).alias("i", "a"))
    after = (firsts.select("a", F.slice("items", F.col("first") + F.col("i") + 1, F.size("items")).alias("after"))
             .where(F.size("after") > 0).repartition(max(least, int(total // PAIRS_PER_TASK)), "a"))
    common = (after.select("a", F.explode("after").alias("b")).groupBy("a", "b")
              .agg(F.count(F.lit(1)).alias("common_users")).where(F.col("common_users") >= least_common))

    def side(name: str) -> DataFrame:
        return broadcast_if_small(movies.select(F.col("item").alias(name), F.col("movie_id").alias(f"{name}_id"),
                                                F.col("likers").alias(f"{name}_likers")), max_broadcast_rows)

    scored = common.join(side("a"), "a").join(side("b"), "b").withColumn(
        "similarity", F.col("common_users") / (F.col("a_likers") + F.col("b_likers") - F.col("common_users")))
    ways = F.array(*[F.struct(F.col(x).alias("movie_id"), F.col(y).alias("similar_movie_id")) for x, y in (("a_id", "b_id"), ("b_id", "a_id"))])
    both = scored.select(F.explode(ways).alias("way"), "common_users", "similarity").select("way.*", "common_users", "similarity")
    top = top_n_per_group(both, ["movie_id"], [F.desc("similarity"), F.asc("similar_movie_id")], n)
    return top.select("movie_id", "rank", "similar_movie_id", "common_users", "similarity")
