"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The count is one small aggregate over a catalogue-sized table.  Above the
    bound Spark plans a shuffle (sort-merge) join instead, and adaptive
    execution may still switch to a broadcast at run time from the measured
    shuffle size.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
