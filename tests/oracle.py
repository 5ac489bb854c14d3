"""Compare a Spark result with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["votes", "vote_lines", "lookup", "lookup_refresh", "movies", "credits"]


def connect(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    cur = connect(folder).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.9g}")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return (4, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return (5, str(v))
    if isinstance(v, (int,)) or (hasattr(v, "dtype") and "int" in str(v.dtype)):
        return (2, f"{float(v):.9g}")
    return (6, str(v))


def rows_of(records, idx: list[int]) -> list[tuple]:
    out = [tuple(_norm(rec[i]) for i in idx) for rec in records]
    out.sort()
    return out


def assert_same_rows(spark_df, sql: str, folder: str, columns: list[str] | None = None) -> None:
    """Same column names and the same multiset of rows (floats to 9 digits)."""
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    want_cols, want = run_sql(sql, folder)
    assert got_cols == want_cols, (got_cols, want_cols)
    cols = columns or want_cols
    g = rows_of(got, [got_cols.index(c) for c in cols])
    w = rows_of(want, [want_cols.index(c) for c in cols])
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {str(bad[:2])[:1500]}"
