"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import tempfile

from marquee.operators import ratings as R
from marquee.operators.latest import latest_votes
from marquee.operators.votes import select_days
from marquee.plans.catalog import RatingsCatalog
from marquee.plans.store import VoteStore
from marquee.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_broadcasts_the_lookup_and_pushes_filters(spark, tiny):
    cat = RatingsCatalog.open(spark, tempfile.mkdtemp(prefix="serving-"))
    cat.store_averages(R.movie_averages(latest_votes(tables.votes(spark, tiny))))
    cat.store_lookup(tables.lookup(spark, tiny))
    cat.publish_view()
    plan = _plan(R.query(cat.view(), "avg_movie_rating >= 3.5 AND lower(movie_title) LIKE 's%'"))
    assert "BroadcastHashJoin" in plan
    assert "avg_movie_rating" in plan.split("PushedFilters")[1].split("]")[0] or \
        "GreaterThanOrEqual(avg_movie_rating" in plan


def test_store_day_filter_prunes_partitions(spark, tiny):
    store = VoteStore.open(spark, tempfile.mkdtemp(prefix="store-"), buckets=2)
    store.ingest(tables.vote_lines(spark, tiny))
    plan = _plan(select_days(store.votes(), ".*0[12]"))
    assert "PartitionFilters: [isnotnull(day" in plan and "RLIKE" in plan.upper()


def test_core_ratings_plans_stay_in_the_jvm(spark, tiny):
    store = VoteStore.open(spark, tempfile.mkdtemp(prefix="store-"), buckets=2)
    store.ingest(tables.vote_lines(spark, tiny))
    for df in (store.latest(), R.movie_averages(store.latest()), latest_votes(tables.votes(spark, tiny))):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Exchange" not in _plan(store.latest())


def test_line_parsing_spreads_only_small_inputs(spark):
    from marquee.sources.vote_lines import clean_votes

    cores = spark.sparkContext.defaultParallelism
    rows = [("20240101", "f", i, f"u{i},m1,4.0,{i}") for i in range(200)]
    lines = spark.createDataFrame(rows, "day string, src_file string, line_no int, line string")
    many = lines.repartition(cores * 2)
    one = lines.coalesce(1)
    def spreads(df):
        return _plan(df).count("RoundRobinPartitioning")

    assert spreads(clean_votes(many)) <= spreads(many)
    assert spreads(clean_votes(one)) > spreads(one)
    assert clean_votes(many).count() == clean_votes(one).count() == 200
