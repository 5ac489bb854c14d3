"""Approximate queries stay inside their error budgets against exact counts."""

from __future__ import annotations

import math

import pytest

from marquee.plans import sketch_jobs as J
from marquee.plans.ratings_jobs import COUNTING_VOTES_SQL, LATEST_VOTE_SQL
from oracle import run_sql


def _within(pairs, loose=0.1, hard=0.25):
    ok = [abs(e - c) <= loose * c + 1 for e, c in pairs]
    assert all(abs(e - c) <= hard * c + 1 for e, c in pairs)
    assert sum(ok) >= 0.95 * len(ok)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_voters(spark, which):
    from marquee_data import data_folder
    folder = data_folder(which)
    got = {r.movie_id: r.approx_voters for r in J.approx_distinct_voters(spark, folder).collect()}
    _, rows = run_sql(f"SELECT movie_id, count(DISTINCT user_id) FROM ({COUNTING_VOTES_SQL}) c GROUP BY 1",
                      folder)
    want = dict(rows)
    assert set(got) == set(want)
    _within([(got[m], want[m]) for m in want])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_users(spark, which):
    from marquee_data import data_folder
    folder = data_folder(which)
    got = {r.day: (r.rows, r.approx_users) for r in J.approx_daily_users(spark, folder).collect()}
    _, rows = run_sql("SELECT day, count(*), count(DISTINCT trim(user_id, ' ' || chr(9))) "
                      "FROM votes GROUP BY day", folder)
    assert set(got) == {r[0] for r in rows}
    for day, n, users in rows:
        assert got[day][0] == n
    _within([(got[d][1], u) for d, _, u in rows])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_rating_quantiles(spark, which):
    from marquee_data import data_folder
    folder = data_folder(which)
    got = {r.movie_id: r for r in J.approx_rating_quantiles(spark, folder).collect()}
    _, rows = run_sql(f"SELECT movie_id, list(rating ORDER BY rating) FROM ({LATEST_VOTE_SQL}) l GROUP BY 1",
                      folder)
    assert set(got) == {m for m, _ in rows}
    for movie, ratings in rows:
        n = len(ratings)
        g = got[movie]
        assert g.n == n
        for value, p in ((g.median, 0.5), (g.p90, 0.9)):
            target = math.ceil(p * n)
            slack = 0.01 * n + 1
            positions = [i + 1 for i, v in enumerate(ratings) if v == value]
            assert positions and any(abs(pos - target) <= slack for pos in positions), (movie, value)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_heavy_movies(spark, which):
    from marquee_data import data_folder
    folder = data_folder(which)
    got = {r.movie_id: r.approx_votes for r in J.approx_heavy_movies(spark, folder).collect()}
    _, rows = run_sql(f"SELECT movie_id, count(*) FROM ({COUNTING_VOTES_SQL}) c GROUP BY 1", folder)
    total = sum(c for _, c in rows)
    counts = dict(rows)
    for m, c in counts.items():
        if c >= 0.01 * total:
            assert m in got
        if c < 0.005 * total:
            assert m not in got
    for m, e in got.items():
        assert abs(e - counts[m]) <= 0.001 * total


def test_vote_sample(spark, sf001):
    got = J.vote_sample(spark, sf001).collect()
    again = J.vote_sample(spark, sf001).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    _, latest = run_sql(LATEST_VOTE_SQL, sf001)
    everything = {tuple(r) for r in latest}
    assert all(tuple(r) in everything for r in got)
    assert len({(r.movie_id, r.user_id) for r in got}) == len(got)
    n, f = len(latest), 0.01
    assert abs(len(got) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
