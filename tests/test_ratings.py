"""Ratings queries against their SQL statements, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from marquee.operators.latest import latest_of_counting
from marquee.plans import ratings_jobs as J
from oracle import assert_same_rows

CASES = [
    ("latest_vote", J.latest_vote, J.LATEST_VOTE_SQL),
    ("latest_vote_rows", J.latest_vote_rows, J.LATEST_VOTE_ROWS_SQL),
    ("movie_averages", J.movie_averages, J.MOVIE_AVERAGES_SQL),
    ("ratings_view", J.ratings_view, J.RATINGS_VIEW_SQL),
    ("ratings_search", J.ratings_search, J.RATINGS_SEARCH_SQL),
    ("ratings_query", J.ratings_query, J.RATINGS_QUERY_SQL),
    ("best_rated_movies", J.best_rated_movies, J.BEST_RATED_MOVIES_SQL),
    ("unlisted_movies", J.unlisted_movies, J.UNLISTED_MOVIES_SQL),
    ("ratings_as_of_day", J.ratings_as_of_day, J.RATINGS_AS_OF_DAY_SQL),
    ("vote_null_filter", J.vote_null_filter, J.VOTE_NULL_FILTER_SQL),
    ("day_selection", J.day_selection, J.DAY_SELECTION_SQL),
    ("prefixed_lookup", J.prefixed_lookup, J.PREFIXED_LOOKUP_SQL),
    ("title_prefix_search", J.title_prefix_search, J.TITLE_PREFIX_SEARCH_SQL),
    ("lookup_passthrough_view", J.lookup_passthrough_view, J.LOOKUP_PASSTHROUGH_VIEW_SQL),
    ("ratings_trend_by_day", J.ratings_trend_by_day, J.RATINGS_TREND_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, which, name, job, sql):
    from marquee_data import data_folder
    folder = data_folder(which)
    assert_same_rows(job(spark, folder), sql, folder)


def test_more_votes_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("marquee.operators.latest.VOTES_PER_TASK", 2)
    votes = spark.createDataFrame([(f"m{i}", f"u{i % 3}", 3.0, i) for i in range(60)], "movie_id string, user_id string, rating double, ts long")
    latest = latest_of_counting(votes)
    assert latest.rdd.getNumPartitions() == 30 and latest.count() == 60
