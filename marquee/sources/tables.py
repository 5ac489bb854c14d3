"""Read the input tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``votes`` (typed vote history), ``vote_lines`` (raw lines of received daily
files), ``lookup`` and ``lookup_refresh`` (movie metadata deliveries),
``movies`` and ``credits`` (film catalogue, all text).  Reading names the
columns a job needs, so only those reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VOTES = ["day", "src_file", "user_id", "movie_id", "rating", "ts"]
VOTE_LINES = ["day", "src_file", "line_no", "line"]
LOOKUP = ["id", "title", "runtime"]
CREDITS = ["movie_id", "title", "cast", "crew"]


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def votes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "votes", VOTES)


def vote_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vote_lines", VOTE_LINES)


def lookup(spark: SparkSession, folder: str, name: str = "lookup") -> DataFrame:
    return read_table(spark, folder, name)


def movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def credits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "credits", CREDITS)
