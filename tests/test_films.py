"""Film jobs against their SQL, and lists in JSON text that only look complete."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from marquee.functions.cast_json import NAMED_ENTRY, decode_cast, decode_objects
from marquee.operators.similar import similar_movies
from marquee.plans import film_jobs as J
from oracle import assert_same_rows

JOBS = {
    J.film_catalogue: J.FILM_CATALOGUE_SQL,
    J.box_office_report: J.BOX_OFFICE_SQL,
    J.taste_profiles: J.TASTE_PROFILES_SQL,
    J.similar_movies: J.SIMILAR_MOVIES_SQL,
    J.weekly_chart: J.WEEKLY_CHART_SQL,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_equals_sql(spark, odd, job):
    assert_same_rows(job(spark, odd), JOBS[job], odd)


def test_text_after_the_array_makes_it_incomplete(spark):
    texts = ['[{"id":1}] [{"id":2}]', '[{"id":1}]]', '[{"id":1}],[{"id":2}]', '[{"id":1}],"b":[1]', '[{"id":1}]],"b":[[1]', '[{"id":1}', None, "[]", ' [{"id":1}] ']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, c string").orderBy("i")
    got = [r.n for r in rows.select(F.size(decode_cast(F.col("c"))).alias("n")).collect()]
    assert [n if n is not None and n >= 0 else None for n in got] == [None] * 7 + [0, 1]
    names = spark.createDataFrame([('[{"name":"A"},{"name":5},{"nom":"B"}]',)], "c string").select(decode_objects(F.col("c"), NAMED_ENTRY).alias("e"))
    assert [e.name for e in names.first().e] == ["A", None, None]


def test_long_lists_are_paired_across_blocks(spark, monkeypatch):
    """Made-up users who like overlapping runs of movies, with blocks far shorter than their lists."""
    monkeypatch.setattr("marquee.operators.similar.BLOCK", 3)
    likes = [(f"u{u}", f"m{m:02}", 5.0) for u in range(8) for m in range(u, u + 11)]
    got = similar_movies(spark.createDataFrame(likes, "user_id string, movie_id string, rating double"), n=100)
    fans = {}
    for user, movie, _ in likes:
        fans.setdefault(movie, set()).add(user)
    want = {(a, b): (len(fans[a] & fans[b]), len(fans[a] & fans[b]) / len(fans[a] | fans[b]))
            for a in fans for b in fans if a != b and len(fans[a] & fans[b]) >= 3}
    assert {(r.movie_id, r.similar_movie_id): (r.common_users, r.similarity) for r in got.collect()} == want


def test_pairs_are_counted_where_their_first_movie_is(spark):
    """Made-up likes: pairs are not shuffled one by one."""
    likes = spark.createDataFrame([(f"u{u}", f"m{m}", 5.0) for u in range(4) for m in range(6)], "user_id string, movie_id string, rating double")
    got = similar_movies(likes)
    assert got.count() == 30
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(a#\d+\w*, b#", plan)
