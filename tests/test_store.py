"""Ingest, day replacement and store maintenance against their SQL statements."""

from __future__ import annotations

import pytest

from marquee.plans import line_sql
from marquee.plans import store_jobs as J
from oracle import assert_same_rows

CASES = [
    ("clean_daily_scan", J.clean_daily_scan, J.CLEAN_DAILY_SCAN_SQL),
    ("permissive_scan", J.permissive_scan, line_sql.PERMISSIVE_SCAN_SQL),
    ("tab_delimited_scan", J.tab_delimited_scan, J.TAB_DELIMITED_SCAN_SQL),
    ("quarantine_vote_lines", J.quarantine_vote_lines, J.QUARANTINE_VOTE_LINES_SQL),
    ("ingest_daily_votes", J.ingest_daily_votes, J.INGEST_DAILY_VOTES_SQL),
    ("current_votes", J.current_votes, J.CURRENT_VOTES_SQL),
    ("add_days", J.add_days, J.ADD_DAYS_SQL),
    ("reprocess_days", J.reprocess_days, J.REPROCESS_DAYS_SQL),
    ("current_movie_averages", J.current_movie_averages, J.CURRENT_MOVIE_AVERAGES_SQL),
    ("refresh_metadata", J.refresh_metadata, J.REFRESH_METADATA_SQL),
    ("compact_vote_store", J.compact_vote_store, J.COMPACT_VOTE_STORE_SQL),
    ("movie_ratings_job", J.movie_ratings_job, J.MOVIE_RATINGS_JOB_SQL),
    ("daily_vote_counts", J.daily_vote_counts, J.DAILY_VOTE_COUNTS_SQL),
    ("reprocess_impact", J.reprocess_impact, J.REPROCESS_IMPACT_SQL),
    ("ingest_report", J.ingest_report, J.INGEST_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, which, name, job, sql):
    from marquee_data import data_folder
    folder = data_folder(which)
    assert_same_rows(job(spark, folder), sql, folder)
