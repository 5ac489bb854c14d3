"""Movie metadata (the lookup file): header CSV reader and column prefixing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_metadata_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a header CSV as all-text columns (plain or gzip).

    Fields may be double-quoted with doubled quotes inside, so titles and JSON
    columns can hold commas and quotes.  No schema inference: every column is
    a string, as delivered.  ``multi_line`` lets quoted fields span lines, and
    keeps their line breaks as they are, whichever way the records end.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    if not multi_line:
        return reader.csv(path)
    # A reader that looks for the line ending itself would also change it inside fields.
    rows = reader.option("multiLine", True).option("lineSep", "\n").csv(path)
    *names, last = rows.columns
    if not last.endswith("\r"):
        return rows
    value = F.regexp_replace(F.col(f"`{last}`"), "\\r\\z", "")
    return rows.select(*[f"`{c}`" for c in names], F.when(value != "", value).alias(last[:-1]))


def prefixed(lookup: DataFrame, prefix: str = "movie_") -> DataFrame:
    """Every column named with ``prefix``, unless it already starts with it."""
    return lookup.toDF(*[c if c.startswith(prefix) else prefix + c for c in lookup.columns])
