"""Cluster vectors around centroids, with Spark's own functions and whole numbers alone.

Components become integers, so distances and sums are exact: runs agree to the
last digit, however Spark spreads the rows.  The centroids are literals of the
plan.  ``zip_with`` and ``aggregate`` measure each vector against them, the
smallest (distance, number) pair names its cluster, and plain column sums by
cluster give the next centroids: a few rows, however many vectors there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import kept

#: Largest integer of a component: squared distances of up to 64 components then fit a long.
LARGEST = 2**27


def literal(numbers: list[int]) -> Column:
    """An array of longs as one literal."""
    return F.expr(f"array({','.join(f'{n}L' for n in numbers)})")


def whole_vectors(vectors: DataFrame, id: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``v``: each component x as floor(scale * x); other vectors are left out (see cluster_vectors)."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), c * scale))))
    return vectors.filter((F.size(x) == dimensions) & finite).select(F.col(id).alias("id"), whole.alias("v"))


def first_centroids(points: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The k vectors whose seeded ids have the smallest sha256; equal ids in order of their components."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    return [r.v for r in points.orderBy(F.sha2(name, 256), "v").limit(k).select("v").collect()]


def nearest(v: Column, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid; equal distances go to the smaller number."""
    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with(v, literal(centroid), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, s: total + s)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids)]))


def moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    sums = [F.expr(f"sum(v[{i}])") for i in range(len(centroids[0]))]
    rows = (points.select("v", nearest(F.col("v"), centroids)["cluster"].alias("cluster"))
            .groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect())
    out = list(centroids)
    for r in rows:
        out[r.cluster] = [s // r.n for s in r[2:]]
    return out


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: int = 0, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector's cluster after ``rounds`` rounds of assigning vectors and moving centroids.

    Returns ``id`` (under its own name), ``cluster``, squared ``distance``,
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all vectors; null beyond a long) and ``centroid``, all in the
    vectors' integer scale.

    Vectors of another length, null ones and those with null or non-finite
    components are left out.  Integers beyond ``LARGEST`` count as that bound.
    Repeated rows count, and are returned, as often as they occur; a null id
    is an id like any other.  With fewer than k vectors each starts a cluster.
    An empty table gives an empty result.  Other columns are not read.
    """
    points = kept(whole_vectors(vectors, id, vector, dimensions, scale), "whole-vectors")
    centroids = first_centroids(points, k, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(points, centroids)
    columns = [F.col("id").alias(id), "cluster", "distance"]
    if not centroids:
        return points.select(F.col("id").alias(id), *[F.lit(None).cast(t).alias(n) for n, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid", "array<long>"))])
    assigned = kept(points.select("id", nearest(F.col("v"), centroids).alias("near")).select("id", "near.*"), "clusters")
    by_cluster = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.try_sum("distance").alias("total")).collect()}
    total = assigned.agg(F.try_sum("distance")).first()[0]
    totals = F.array(*[F.lit(by_cluster.get(i)).cast("long") for i in range(len(centroids))])
    places = F.array(*map(literal, centroids))
    return assigned.select(*columns, totals[F.col("cluster")].alias("cluster_inertia"), F.lit(total).cast("long").alias("inertia"),
                           places[F.col("cluster")].alias("centroid"))
