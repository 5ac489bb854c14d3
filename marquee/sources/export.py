"""JSON export of result tables: one object per row, null fields omitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_json_objects(df: DataFrame, column: str = "json") -> DataFrame:
    """One JSON object per row in a single text column.

    ``to_json`` leaves out null fields by default, numbers stay numbers and
    text is escaped.  Nothing is gathered on the driver.
    """
    return df.select(F.to_json(F.struct(*df.columns)).alias(column))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write the rows as newline-delimited JSON files under ``path``."""
    df.write.mode("errorifexists").json(path)
