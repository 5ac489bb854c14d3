"""Reading inputs and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.session import job_folder

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    Later steps then read finished files: nothing upstream runs twice, and a
    lost executor costs only the tasks that it was running.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null or white space alone."""
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.size(F.split(trimmed, "[ \\x09-\\x0D]+"))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, 0).otherwise(words).cast("long")


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop input columns whose names an operator is about to use for its output."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def ship_code() -> None:
    """Let functions of this package travel to the tasks by value."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def in_tasks(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
             schema: str | StructType) -> DataFrame:
    """Run a function of Arrow batches in Spark's tasks.

    Python workers need numpy and pyarrow, but not this package on their path.
    """
    ship_code()
    return df.mapInArrow(function, schema)


def row_mark(docs: DataFrame) -> Column:
    """A document's identity when tables are joined again: id and text, so rows that share one of them stay apart."""
    return F.xxhash64(F.col("doc_id"), F.col("text"), F.length("text"))


def columns_of(batch: pa.RecordBatch) -> list[list]:
    return [c.to_pylist() for c in batch.columns]
