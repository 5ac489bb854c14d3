"""Audit queries against their SQL statements."""

from __future__ import annotations

import pytest

from marquee.plans import audit_jobs as J
from oracle import assert_same_rows

NAMES = ["tied_votes", "credit_parse_failures", "budget_quality", "duplicate_movie_rows",
         "actor_gender_conflicts", "actor_name_variants", "movie_rating_histogram", "top_voters",
         "user_vote_history", "duplicate_pair_audit", "stage_row_counts", "distinct_rated_movies",
         "vote_quality_by_day", "out_of_range_votes", "late_votes", "superseded_votes",
         "lookup_duplicate_ids", "metadata_diff"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, which, name):
    from marquee_data import data_folder
    folder = data_folder(which)
    job = getattr(J, name)
    sql = getattr(J, name.upper() + "_SQL")
    assert_same_rows(job(spark, folder), sql, folder)
