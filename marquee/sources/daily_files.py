"""Readers for daily vote files as delivered: ``<root>/<day>/<part>/<file>.csv[.gz]``.

Each daily file is headerless text with ``user_id, movie_id, rating, ts``.
Lines are read as text (plain or gzip) and parsed by
:mod:`marquee.sources.vote_lines`, as everywhere else:

* :func:`read_clean` gives the valid votes, trimmed and typed;
* :func:`read_permissive` keeps every non-blank line, unreadable fields as nulls.

The day is the name of the folder two levels above the file, and the file
path is kept as ``src_file``.  Reading only some days means passing only
those day folders, so no other file is ever opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.vote_lines import clean_votes, permissive_votes

DAY_FROM_PATH = r"/([^/]+)/[^/]+/[^/]+$"


def day_paths(root: str, days: list[str] | None) -> list[str]:
    """File globs for the given day folders (all days when ``days`` is None)."""
    root = root.rstrip("/")
    if days is None:
        return [f"{root}/*/*/*"]
    return [f"{root}/{d}/*/*" for d in days]


def matching_days(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Day folders under ``root`` whose whole name matches ``pattern``.

    The folders are listed with Spark's file listing (the ``binaryFile``
    source with only the path selected, so no file content is read); the
    pattern is anchored at both ends and may contain groups.
    """
    listing = (spark.read.format("binaryFile").load(f"{root.rstrip('/')}/*/*/*")
               .select(F.regexp_extract("path", DAY_FROM_PATH, 1).alias("day")).distinct()
               .where(F.col("day").rlike(f"^(?:{pattern})$")))
    # One row per day folder: a list bounded by the number of days.
    return sorted(r.day for r in listing.collect())


def raw_lines(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """The lines of the given days as written: ``day, src_file, line_no, line``.

    Files are split among tasks, so a line's number is not known: ``line_no``
    is null.
    """
    path = F.col("_metadata.file_path")
    return spark.read.text(day_paths(root, days)).select(
        F.regexp_extract(path, DAY_FROM_PATH, 1).alias("day"), path.alias("src_file"),
        F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))


def read_clean(spark: SparkSession, root: str, days: list[str] | None = None, sep: str = ",") -> DataFrame:
    """Valid votes of the given days: trimmed, typed, malformed lines dropped."""
    return clean_votes(raw_lines(spark, root, days), sep).drop("line_no")


def read_permissive(spark: SparkSession, root: str, days: list[str] | None = None, sep: str = ",") -> DataFrame:
    """Every non-blank line of the given days; bad fields become nulls, nothing is trimmed."""
    return permissive_votes(raw_lines(spark, root, days), sep).drop("line_no")
