"""Stored per-movie aggregate, stored lookup and the published ratings view.

The aggregate and the lookup are catalogue tables whose data lives in
versioned folders under the catalogue root.  Replacing either writes a new
folder completely, names it in a log and then repoints the table at it, so
readers see the old version or the new one, never a half-written table, and a
rerun after a stop simply writes another version.  A later session opens the
same folder and finds the tables under the same names.

The view is defined in SQL over the two table names and joins at query time:
a refreshed lookup shows at once and the aggregate is not recomputed.  Spark
plans that join from the tables' sizes, broadcasting the lookup while it is
under ``spark.sql.autoBroadcastJoinThreshold`` and using a shuffle join above.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ratings import unprefixed
from marquee.plans.versions import append_log, fixed_name, new_folder, read_log

AVERAGES_SCHEMA = "movie_id string, avg_movie_rating double, number_of_votes bigint"


@dataclass
class RatingsCatalog:
    spark: SparkSession
    root: str
    averages_table: str
    lookup_table: str
    view_name: str

    @classmethod
    def open(cls, spark: SparkSession, root: str, view_name: str | None = None) -> "RatingsCatalog":
        root = root.rstrip("/")
        cat = cls(spark, root, fixed_name("movie_averages", root), fixed_name("movie_lookup", root), view_name or "ratings")
        for kind, folder in {e.part: e.folder for e in read_log(spark, root)}.items():
            cat._show(kind, folder)
        return cat

    def _swap(self, df: DataFrame, kind: str) -> None:
        folder = new_folder(f"{self.root}/{kind}")
        df.write.parquet(folder)
        place = 1 + max((e.place for e in read_log(self.spark, self.root)), default=0)
        append_log(self.spark, self.root, [(place, kind, None, folder)])
        self._show(kind, folder)

    def _show(self, kind: str, folder: str) -> None:
        """Let the catalogue's table of this kind read a folder."""
        table = {"averages": self.averages_table, "lookup": self.lookup_table}[kind]
        exists = self.spark.catalog.tableExists(table)
        if exists and self.spark.table(table).schema != self.spark.read.parquet(folder).schema:
            self.spark.sql(f"DROP TABLE {table}")  # an external table: its files stay
            exists = False
        if exists:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            self.spark.sql(f"REFRESH TABLE {table}")
        else:
            self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")

    def store_averages(self, averages: DataFrame) -> None:
        """Replace the stored aggregate as a whole (``movie_id, avg_movie_rating, number_of_votes``)."""
        self._swap(averages.select("movie_id", "avg_movie_rating", "number_of_votes"), "averages")

    def store_lookup(self, lookup: DataFrame) -> None:
        """Replace the stored metadata file (``id, title, runtime`` and any other
        columns; a ``movie_`` prefix on the header is accepted and dropped)."""
        self._swap(unprefixed(lookup), "lookup")

    def averages(self) -> DataFrame:
        return self.spark.table(self.averages_table)

    def publish_view(self, global_view: bool = False) -> str:
        """(Re)define the ratings view over the stored tables; returns its SQL name."""
        kind = "GLOBAL TEMPORARY VIEW" if global_view else "TEMPORARY VIEW"
        self.spark.sql(f"""
            CREATE OR REPLACE {kind} {self.view_name} AS
            SELECT a.movie_id,
                   l.title   AS movie_title,
                   l.runtime AS movie_runtime,
                   a.avg_movie_rating,
                   a.number_of_votes
            FROM {self.averages_table} a
            LEFT JOIN {self.lookup_table} l
              ON a.movie_id = trim(BOTH concat(' ', char(9)) FROM l.id)
        """)
        return f"global_temp.{self.view_name}" if global_view else self.view_name

    def view(self) -> DataFrame:
        return self.spark.table(self.view_name)


def empty_averages(spark: SparkSession) -> DataFrame:
    """A typed, empty aggregate: what averaging no loaded votes gives."""
    return spark.createDataFrame([], AVERAGES_SCHEMA)


def same_averages(a: DataFrame, b: DataFrame) -> DataFrame:
    """Movies whose average or count differs between two aggregates (full outer join)."""
    x = a.select("movie_id", F.col("avg_movie_rating").alias("avg_before"),
                 F.col("number_of_votes").alias("votes_before"))
    y = b.select("movie_id", F.col("avg_movie_rating").alias("avg_after"),
                 F.col("number_of_votes").alias("votes_after"))
    return x.join(y, "movie_id", "full")
