"""Nearest vectors by largest inner product, through a permutation index.

A vector is represented by its nearest pivots in order.  Every block of vectors
has an inverted file: for each pivot, the vectors that list it, with its rank.
A query reads the files of its own nearest pivots, ranks what it finds by the
footrule distance between the two orders, and compares the nearest part exactly.
An inner product is at most the product of both lengths, so every other vector
long enough to reach the worst score found is compared as well: none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.tables import kept, ship_code

#: Pivots, taken from as many vectors; pivots listed by a vector and read by a query.
PIVOTS, LISTED, READ = 128, 24, 24
#: Share of a block, nearest by footrule, that is compared exactly.
COMPARED = 0.7
#: Vectors and queries of one task.
BLOCK = 4096


def usable(vector: str, size: int) -> Column:
    """Whether a vector has `size` finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _orders(vectors: np.ndarray, norms: float, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every pivot for every vector, `depth` for those beyond the nearest `depth`.

    One more component makes all vectors as long as the longest, so that the
    nearest pivot is also the one of largest inner product.
    """
    rest = np.sqrt(np.maximum(norms**2 - (vectors**2).sum(axis=1), 0))
    nearness = np.column_stack([vectors, rest]) @ pivots.T
    order = np.argsort(-nearness, axis=1, kind="stable")[:, :depth]
    ranks = np.full(nearness.shape, depth, np.int16)
    np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=np.int16)[None, :], axis=1)
    return ranks


def _search(pivots: np.ndarray, longest: float, k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return ids[order], flat.reshape(len(ids), -1)[order]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        ids, vectors = matrix(left)
        queries, wanted = matrix(right)
        # Of equal vectors only those with the k + 1 smallest ids can be among the nearest k.
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        same = same.ravel()
        by_value = np.argsort(same, kind="stable")
        first = np.searchsorted(same[by_value], same[by_value])
        keep = np.sort(by_value[np.arange(len(same)) - first <= k])
        ids, vectors = ids[keep], vectors[keep]
        lengths = np.sqrt((vectors**2).sum(axis=1))
        longest_first = np.argsort(-lengths, kind="stable")
        ids, vectors, lengths = ids[longest_first], vectors[longest_first], lengths[longest_first]

        listed = np.ascontiguousarray(_orders(vectors, longest, pivots, LISTED).T)
        own = _orders(wanted, float(np.sqrt((wanted**2).sum(axis=1).max())), pivots, READ)
        found: list[tuple] = []
        for query, vector, ranks in zip(queries, wanted, own):
            read = np.flatnonzero(ranks < READ)
            files = listed[read]
            at = np.flatnonzero((files < LISTED).any(axis=0))
            # Unlisted pivots count as the next rank after those read.
            apart = np.abs(np.where(files < LISTED, files, READ) - ranks[read][:, None]).sum(axis=0)[at]
            most = int(COMPARED * len(ids)) + k
            if len(at) > most:
                at = at[apart <= np.partition(apart, most)[most]]
            at = at[ids[at] != query]
            reach = len(ids)
            if len(at) >= k:
                rough = vectors[at] @ vector
                least = np.partition(rough, len(at) - k)[len(at) - k]
                reach = np.searchsorted(-lengths * np.sqrt(vector @ vector), 1e-9 * (1 + abs(least)) - least, "right")
            rough = vectors[:reach] @ vector
            rough[ids[:reach] == query] = -np.inf
            at = np.flatnonzero(ids[:reach] != query)
            if len(at) > k:
                least = np.partition(rough, reach - k)[reach - k]
                at = np.flatnonzero(rough >= least - 1e-9 * (1 + abs(least)))
            scores = (vectors[at] * vector).sum(axis=1)  # the same sum for equal vectors
            best = np.lexsort((ids[at], -scores))[:k]
            found.append((np.full(len(best), query), ids[at][best], scores[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=schema)

    return run, "query_id long, vec_id long, score double"


def nearest_vectors(vectors: DataFrame, is_query: Column, *, k: int = 20, vector: str = "embedding") -> DataFrame:
    """For every row with `is_query`, its k nearest other rows by inner product.

    Returns query_id, rank (from 1), vec_id and score, nearest first, ties to the
    smaller vec_id; fewer rows where there are fewer vectors.  Null vectors and
    ids, vectors of zeros, with null or non-finite components, or of another
    length than most take no part.  Rows that repeat an id count once.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks")).filter("vec_id is not null")
    common = rows.filter("size(vector) > 0").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = kept(rows.filter(usable("vector", common.n if common else 0)).dropDuplicates(["vec_id"]), "neighbours-vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    longest, count = rows.agg(F.max(norm), F.count("*")).first()
    sample = rows.dropDuplicates(["vector"]).orderBy(F.xxhash64("vec_id")).limit(PIVOTS).select("vector").collect()
    pivots = np.array([r.vector for r in sample] or [[0.0]])
    pivots = np.column_stack([pivots, np.sqrt(np.maximum((longest or 0.0)**2 - (pivots**2).sum(axis=1), 0))])

    asking = rows.filter("asks")
    blocks, sides = -(-count // BLOCK) or 1, -(-asking.count() // BLOCK) or 1
    block, side = (F.pmod(F.xxhash64("vec_id", F.lit(s)), F.lit(n)).cast("int") for s, n in ((1, blocks), (2, sides)))
    all_blocks, all_sides = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, sides))
    files = rows.select("vec_id", "vector", block.alias("block"), all_sides.alias("side"))
    asked = asking.select("vec_id", "vector", side.alias("side"), all_blocks.alias("block"))
    ship_code()
    run, schema = _search(pivots, longest or 0.0, k)
    found = files.groupBy("block", "side").cogroup(asked.groupBy("block", "side")).applyInArrow(run, schema)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
