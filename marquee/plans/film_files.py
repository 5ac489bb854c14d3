"""Load delivered metadata files into stored tables, with every text as delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.versions import fixed_name
from marquee.sources.lookup import read_metadata_csv


def load_file(spark: SparkSession, path: str, name: str, root: str) -> DataFrame:
    """Store a header CSV file, or a folder of them, as a table with the header's column names.

    The table lies in ``<root>/<name>``, which must be new.  Quoted fields may
    span lines, so one file is read by one task: large deliveries should come
    as several files.
    """
    folder = f"{root.rstrip('/')}/{name}"
    table = fixed_name(name, folder)
    read_metadata_csv(spark, path, multi_line=True).write.option("path", folder).saveAsTable(table)
    return spark.table(table)


def load_film_files(spark: SparkSession, files: dict[str, str], root: str) -> DataFrame:
    """Store each named file, and return all their records as ``file, id, fields``.

    ``id`` is the value under the header ``id`` or ``movie_id``; ``fields``
    holds the record's values in header order.  Empty text is null.
    """
    def records(name: str, path: str) -> DataFrame:
        table = load_file(spark, path, name, root)
        key = next(c for c in table.columns if c in ("id", "movie_id"))
        return table.select(F.lit(name).alias("file"), F.col(key).alias("id"), F.array(*[F.col(f"`{c}`") for c in table.columns]).alias("fields"))

    return reduce(DataFrame.unionByName, [records(name, path) for name, path in files.items()])
