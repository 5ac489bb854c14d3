"""Co-star components against a union-find over the same memberships."""

from __future__ import annotations

import pytest

from marquee.operators.graph import connected_components
from marquee.plans import actor_jobs as J
from marquee.plans.actor_jobs import CAST_ENTRIES_SQL
from oracle import run_sql


def _union_find(members):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for node, group in members:
        find(node)
        if group in first:
            a, b = find(node), find(first[group])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[group] = node
    roots = {n: find(n) for n in parent}
    smallest = {}
    for n, r in roots.items():
        smallest[r] = min(smallest.get(r, n), n)
    return {n: smallest[r] for n, r in roots.items()}


def test_chain_and_isolated(spark):
    # A long chain (1-2-...-40 through shared groups), a triangle, a loner.
    rows = [(i, f"g{i}") for i in range(1, 41)] + [(i + 1, f"g{i}") for i in range(1, 40)]
    rows += [(100, "t"), (101, "t"), (102, "t"), (7, "x")] + [(500, "solo")]
    df = spark.createDataFrame(rows, "id int, movie_id string")
    got = {r.id: r.component for r in connected_components(df, "id", "movie_id").collect()}
    assert got == _union_find(rows)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_costar_components(spark, which):
    from marquee_data import data_folder
    folder = data_folder(which)
    sql = f"""
    SELECT id, movie_id FROM (
      SELECT id, movie_id, "order", row_number() OVER (
          PARTITION BY id, movie_id ORDER BY "order" NULLS LAST, credit_id NULLS LAST) AS rn
      FROM ({CAST_ENTRIES_SQL}) e WHERE id IS NOT NULL) b
    WHERE rn = 1 AND "order" < 5"""
    members = run_sql(sql, folder)[1]
    want = _union_find(members)
    got = {r.id: r.component for r in J.costar_components(spark, folder).collect()}
    assert got == want
