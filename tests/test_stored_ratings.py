"""Replaced, taken-back and erased days, and what a later process finds, on invented votes."""

from __future__ import annotations

import glob
import os
import random
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq
import pytest

from marquee.operators import ratings as R
from marquee.plans.catalog import RatingsCatalog
from marquee.plans.store import VoteStore
from marquee.plans.stored_ratings import MOST_SETS, StoredRatings

SCHEMA = "day string, src_file string, line_no int, line string"


def lines(spark, **days):
    """Made-up vote lines by day, each as (user, movie, rating, ts)."""
    return spark.createDataFrame([(day[1:], f"{day[1:]}.csv", i, ",".join(map(str, vote)))
                                  for day, votes in days.items() for i, vote in enumerate(votes)], SCHEMA)


def new_store(spark, buckets=2):
    return VoteStore.open(spark, tempfile.mkdtemp(prefix="store-"), buckets)


def votes(store):
    return sorted((r.day, r.user_id, r.movie_id, r.rating, r.ts) for r in store.votes().collect())


def averages(df):
    return {r.movie_id: (round(r.avg_movie_rating, 9), r.number_of_votes) for r in df.collect()}


def test_changes_lead_from_the_old_latest_votes_to_the_new(spark):
    """Random deliveries, replaced, emptied and taken back, against a full computation each time."""
    pick = random.Random(6)
    store = new_store(spark)
    ratings, held = StoredRatings.open(store), {}
    for step in range(7):
        days = pick.sample(["d1", "d2", "d3"], pick.randint(1, 2))
        delivery = {d: [(f"u{pick.randrange(5)}", f"m{pick.randrange(4)}", pick.randrange(1, 10) / 2, pick.randrange(6))
                        for _ in range(pick.randrange(1, 12))] for d in days}
        if step == 3:
            delivery = {d: [("not", "a", "vote")] for d in days}
        store.ingest(lines(spark, **delivery), delivery=f"step {step}")
        if step == 5:
            store.take_back([d[1:] for d in days], f"step {step}")
        for r in ratings.refresh().collect():
            before, after = (r.ts_before, r.rating_before), (r.ts_after, r.rating_after)
            assert held.pop((r.movie_id, r.user_id), (None, None)) == before != after
            assert r.change == ("added" if r.ts_before is None else "removed" if r.ts_after is None else "changed")
            if r.ts_after is not None:
                held[r.movie_id, r.user_id] = after
        full = {(r.movie_id, r.user_id): (r.ts, r.rating) for r in store.latest().collect()}
        assert held == full == {(r.movie_id, r.user_id): (r.ts, r.rating) for r in ratings.latest().collect()}
        assert averages(ratings.averages()) == averages(R.movie_averages(store.latest()))
        assert ratings.refresh().count() == 0
    ratings.merge_sets(ratings.latest_table)
    assert len(ratings.latest_table.current()) == 1 < MOST_SETS
    assert held == {(r.movie_id, r.user_id): (r.ts, r.rating) for r in ratings.latest().collect()}


def test_only_affected_movies_averages_are_written(spark):
    store = new_store(spark)
    ratings = StoredRatings.open(store)
    store.ingest(lines(spark, d1=[("u1", "m1", 4, 1), ("u1", "m2", 3, 1)]))
    ratings.refresh()
    before = set(ratings.average_table.current().values())
    store.ingest(lines(spark, d2=[("u2", "m2", 5, 1)]))
    ratings.refresh()
    added = set(ratings.average_table.current().values()) - before
    assert before < set(ratings.average_table.current().values())
    assert [r.movie_id for r in ratings.average_table.read(list(added)).collect()] == ["m2"]


def test_a_stop_before_the_commit_leaves_the_old_day(spark, monkeypatch):
    store = new_store(spark)
    store.ingest(lines(spark, d1=[("u1", "m1", 4, 1)], d2=[("u1", "m2", 3, 1)]))
    before = votes(store)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store.vote_table, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            store.ingest(lines(spark, d1=[("u9", "m9", 1, 9)]))
    assert votes(store) == votes(VoteStore.open(spark, store.root)) == before
    assert store.ingest(lines(spark, d1=[("u9", "m9", 1, 9)])) == ["1"]
    assert votes(store) == [("1", "u9", "m9", 1.0, 9), ("2", "u1", "m2", 3.0, 1)]


def test_days_are_taken_back_once(spark):
    store = new_store(spark)
    store.ingest(lines(spark, d1=[("u1", "m1", 4, 1)], d2=[("u1", "m2", 3, 1)]), delivery="first")
    before = votes(store)
    store.ingest(lines(spark, d1=[("u1", "m1", 1, 2)], d3=[("u3", "m3", 3, 1), ("bad",)]), delivery="second")
    assert store.take_back(["1", "2", "3", "4"], "second") == ["1", "3"]
    assert votes(store) == before and store.quarantine().count() == 0
    assert store.take_back(["1", "2", "3", "4"], "second") == []
    assert votes(store) == before
    # The delivery was taken back, so it can be applied again.
    assert store.ingest(lines(spark, d1=[("u1", "m1", 1, 2)]), delivery="second") == ["1"]


def test_an_erased_user_is_in_no_file(spark):
    store = new_store(spark)
    ratings = StoredRatings.open(store)
    store.ingest(lines(spark, d1=[("gone", "m1", 4, 1), ("u1", "m1", 2, 1), ("gone", "m2", 5, 1)], d2=[(" gone", "x"), ("gone2", "m1", 3, 1)]))
    ratings.refresh()
    store.ingest(lines(spark, d1=[("gone", "m1", 1, 7), ("u1", "m1", 2, 1)]))
    assert ratings.erase_user("nobody") == []
    assert ratings.erase_user("gone") == []
    assert averages(ratings.averages()) == {"m1": (2.5, 2)} == averages(R.movie_averages(store.latest()))
    files = [f for f in glob.glob(f"{store.root}/**/*.parquet", recursive=True)]
    words = {str(v).strip().split(",")[0] for f in files for row in pq.ParquetFile(f).read().to_pylist() for v in row.values()}
    assert "gone" not in words and "gone2" in words
    assert store.take_back(["1"], next(iter(d for day, d in store.completed() if day == "1"))) == []
    assert ratings.erase_user("gone") == []


def test_row_groups_without_the_user_are_skipped(spark):
    store = new_store(spark, buckets=1)
    many = {f"d{day}": [(f"u{day}-{i}", "m", 3, 1) for i in range(50)] + [("u0", "m", 3, 1), ("u99", "m", 3, 1)] for day in range(1, 5)}
    many["d2"].append(("u5", "m", 4, 1))
    store.ingest(lines(spark, **many))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = store.votes_of("u5")
        assert [r.day for r in found.collect()] == ["2"]
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() == len(many["d2"])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


ANOTHER_PROCESS = """
import sys
from pyspark.sql import SparkSession
from marquee.plans.catalog import RatingsCatalog
from marquee.plans.refresh_jobs import nightly_run
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.sql.warehouse.dir", sys.argv[2]).getOrCreate())
spark.sparkContext.setCheckpointDir(sys.argv[2])
cat = RatingsCatalog.open(spark, sys.argv[1] + "/serving")
cat.publish_view()
print(sorted(map(tuple, cat.view().collect())))
lines = spark.createDataFrame([("2", "f", 1, "u2,m1,1.0,5")], "day string, src_file string, line_no int, line string")
names = spark.createDataFrame([("m1", "New", "9")], "id string, title string, runtime string")
for _ in range(2):
    print(sorted(map(tuple, nightly_run(spark, sys.argv[1], lines, names).collect())))
"""


def test_a_later_process_finds_everything_by_name(spark):
    store = new_store(spark)
    store.ingest(lines(spark, d1=[("u1", "m1", 4, 1)], d2=[("u2", "m1", 2, 1)]))
    ratings = StoredRatings.open(store)
    ratings.refresh()
    cat = RatingsCatalog.open(spark, f"{store.root}/serving")
    cat.store_averages(ratings.averages())
    cat.store_lookup(spark.createDataFrame([("m1", "Old", "8")], "id string, title string, runtime string"))
    root = os.path.dirname(os.path.dirname(os.path.abspath(sys.modules["marquee"].__file__)))
    run = subprocess.run([sys.executable, "-c", ANOTHER_PROCESS, store.root, tempfile.mkdtemp(prefix="other-")],
                         env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, timeout=300)
    assert run.stdout.splitlines()[-3:] == [
        "[('m1', 'Old', '8', 3.0, 2)]", "[('m1', 'New', '9', 2.5, 2)]", "[('m1', 'New', '9', 2.5, 2)]"], run.stderr[-2000:]


def test_reopening_adds_no_tables(spark):
    store = new_store(spark)
    store.ingest(lines(spark, d1=[("u1", "m1", 4, 1)]))
    StoredRatings.open(store).refresh()
    tables = len(spark.catalog.listTables())
    for _ in range(10):
        again = VoteStore.open(spark, store.root)
        StoredRatings.open(again)
    assert len(spark.catalog.listTables()) == tables
    assert votes(again) == votes(store)


def test_erasing_compares_no_other_users(spark, monkeypatch):
    store = new_store(spark)
    ratings = StoredRatings.open(store)
    store.ingest(lines(spark, d1=[("gone", "m1", 4, 1), ("u1", "m1", 2, 1), ("gone", "m2", 5, 1)]))
    ratings.refresh()
    monkeypatch.setattr(StoredRatings, "_changes", None)
    assert ratings.erase_user("gone") == []
    assert averages(ratings.averages()) == {"m1": (2.0, 1)}
