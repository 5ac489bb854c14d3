"""Day replacement, idempotence and incremental maintenance on invented votes."""

from __future__ import annotations

import gzip
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.operators import ratings as R
from marquee.plans.catalog import RatingsCatalog
from marquee.plans.store import VoteStore

# Invented votes: superseded, tied, off-scale, late, and a movie with no metadata.
DAY1 = [("u1", "m1", 2.0, 100), ("u2", "m1", 3.0, 200), ("u2", "m1", 4.0, 200), ("u3", "m2", 0.5, 500)]
DAY2 = [("u1", "m1", 5.0, 300), ("u3", "m2", 5.0, 400), ("u4", "m3", 3.0, 600)]


def _lines(spark, day, votes):
    rows = [(day, f"ratings/{day}/partition1/r.csv", i + 1, f"{u},{m},{r},{t}")
            for i, (u, m, r, t) in enumerate(votes)]
    return spark.createDataFrame(rows, "day string, src_file string, line_no int, line string")


def _averages(store):
    return {r.movie_id: (r.avg_movie_rating, r.number_of_votes)
            for r in R.movie_averages(store.latest()).collect()}


def _store(spark):
    return VoteStore.open(spark, tempfile.mkdtemp(prefix="store-"), buckets=2)


def test_days_replace_and_revert(spark):
    store = _store(spark)
    store.ingest(_lines(spark, "20240101", DAY1))
    assert _averages(store) == {"m1": (3.0, 2), "m2": (0.5, 1)}
    store.ingest(_lines(spark, "20240102", DAY2))
    both = {"m1": (4.5, 2), "m2": (0.5, 1), "m3": (3.0, 1)}
    assert _averages(store) == both
    # Loading the same delivery again changes nothing, whether it is skipped
    # as already done or applied once more.
    assert store.ingest(_lines(spark, "20240102", DAY2)) == []
    store.ingest(_lines(spark, "20240102", DAY2), resume=False)
    assert _averages(store) == both
    assert store.votes().count() == len(DAY1) + len(DAY2)
    # A redelivery with no valid line empties the day; older votes come back.
    assert store.ingest(_lines(spark, "20240102", [("u1", "m1", "abc", 300)])) == ["20240102"]
    assert _averages(store) == {"m1": (3.0, 2), "m2": (0.5, 1)}
    assert store.votes().where(F.col("day") == "20240102").count() == 0
    assert {r.reason for r in store.quarantine().collect()} == {"bad_rating"}


def test_resume_skips_finished_days_and_redoes_the_rest(spark):
    lines = _lines(spark, "20240101", DAY1).unionByName(_lines(spark, "20240102", DAY2))
    store = _store(spark)
    written = store.ingest(lines, days_per_job=1, stop_after_jobs=1)
    assert written == ["20240101"]
    # Half of the next day written without being recorded, as a crash would leave it.
    from marquee.sources.vote_lines import clean_votes
    store.replace_days(clean_votes(lines.where("day = '20240102' AND line_no = 1")), ["20240102"])
    assert store.ingest(lines) == ["20240102"]
    assert store.ingest(lines) == []
    full = _store(spark)
    full.ingest(lines)
    key = ["day", "src_file", "line_no", "user_id", "movie_id", "rating", "ts"]
    assert sorted(map(tuple, store.votes().select(*key).collect())) == \
        sorted(map(tuple, full.votes().select(*key).collect()))


def test_store_is_bucketed_for_deduplication(spark):
    store = _store(spark)
    store.ingest(_lines(spark, "20240101", DAY1))
    plan = store.latest()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan


def test_refresh_metadata_shows_at_once_without_recomputing(spark):
    store = _store(spark)
    store.ingest(_lines(spark, "20240101", DAY1).unionByName(_lines(spark, "20240102", DAY2)))
    cat = RatingsCatalog.open(spark, tempfile.mkdtemp(prefix="serving-"))
    cat.store_averages(R.movie_averages(store.latest()))
    # Made-up metadata deliveries.
    cat.store_lookup(spark.createDataFrame([("m1", "Salt", "90"), ("m2", "Storm", "100"), ("m9", "X", "1")],
                                           "id string, title string, runtime string"))
    name = cat.publish_view()
    before = spark.table(cat.averages_table).inputFiles()
    assert {r.movie_id: r.movie_title for r in spark.table(name).collect()} == \
        {"m1": "Salt", "m2": "Storm", "m3": None}
    cat.store_lookup(spark.createDataFrame([(" m1", "Sand", "91"), ("m1", "Sand II", "95")],
                                           "id string, title string, runtime string"))
    rows = sorted((r.movie_id, r.movie_title) for r in spark.sql(f"SELECT * FROM {name}").collect())
    assert rows == [("m1", "Sand"), ("m1", "Sand II"), ("m2", None), ("m3", None)]
    assert spark.table(cat.averages_table).inputFiles() == before


def test_prefixed_metadata_and_global_view(spark):
    store = _store(spark)
    store.ingest(_lines(spark, "20240101", DAY1))
    cat = RatingsCatalog.open(spark, tempfile.mkdtemp(prefix="serving-"))
    cat.store_averages(R.movie_averages(store.latest()))
    # Made-up metadata whose header is already prefixed.
    cat.store_lookup(spark.createDataFrame([("m1", "Salt", "90")],
                                           "movie_id string, movie_title string, movie_runtime string"))
    name = cat.publish_view(global_view=True)
    assert name.startswith("global_temp.")
    rows = sorted(tuple(r) for r in spark.sql(f"SELECT movie_id, movie_title FROM {name}").collect())
    assert rows == [("m1", "Salt"), ("m2", None)]
    view = R.ratings_view(R.movie_averages(store.latest()),
                          spark.createDataFrame([("m2", "Storm", "100")],
                                                "movie_id string, movie_title string, movie_runtime string"))
    assert sorted((r.movie_id, r.movie_title) for r in view.collect()) == [("m1", None), ("m2", "Storm")]


def test_compaction_gives_one_sorted_file_per_bucket(spark, tiny):
    import os

    import pyarrow.parquet as pq

    from marquee.sources import tables

    store = VoteStore.open(spark, tempfile.mkdtemp(prefix="store-"), buckets=3)
    lines = tables.vote_lines(spark, tiny)
    # Two deliveries of the same days leave several files per bucket.
    store.ingest(lines, days_per_job=2)
    store.ingest(lines, resume=False)
    before = sorted(map(tuple, store.votes().collect()))
    store.compact()
    assert sorted(map(tuple, store.votes().collect())) == before
    folders = store.vote_table.current().values()
    assert folders
    for day_dir in folders:
        files = [f for f in os.listdir(day_dir) if f.endswith(".parquet")]
        buckets = [f.split("_")[-1].split(".")[0] for f in files]
        assert len(buckets) == len(set(buckets)) <= 3
        for f in files:
            t = pq.read_table(os.path.join(day_dir, f), columns=["movie_id", "user_id", "ts"]).to_pylist()
            keys = [(r["movie_id"], r["user_id"], r["ts"]) for r in t]
            assert keys == sorted(keys)


def test_reprocessing_leaves_other_days_files_untouched(spark):
    import glob
    import os

    store = _store(spark)
    store.ingest(_lines(spark, "20240101", DAY1).unionByName(_lines(spark, "20240102", DAY2)))

    def files(day):
        return sorted(glob.glob(os.path.join(store.vote_table.current()[day], "*.parquet")))

    kept = {f: os.stat(f).st_mtime_ns for f in files("20240101")}
    replaced = files("20240102")
    store.ingest(_lines(spark, "20240102", DAY2[:1]))
    assert {f: os.stat(f).st_mtime_ns for f in files("20240101")} == kept
    assert set(files("20240102")).isdisjoint(replaced)
    assert store.votes().where("day = '20240102'").count() == 1


def test_other_days_stay_when_days_are_compacted_or_loaded(spark):
    def history(*days):
        return spark.createDataFrame([(d, "f", f"u{i}", "m1", 3.0, i) for d in days for i in range(3)],
                                     "day string, src_file string, user_id string, movie_id string, rating double, ts long")

    root = tempfile.mkdtemp(prefix="store-")
    store = VoteStore.open(spark, root, buckets=3)
    store.load_history(history("20240101", "20240102", "20240103"))
    store.compact(days=["20240101"])
    store.load_history(history("20240103", "20240104"))
    counts = {r.day: r["count"] for r in store.votes().groupBy("day").count().collect()}
    assert counts == {"20240101": 3, "20240102": 3, "20240103": 3, "20240104": 3}

    # The bucket count is the store's, whatever the session's settings say.
    again = VoteStore.open(spark, root)
    assert again.buckets == 3
    again.load_history(history("20240105"))
    assert again.latest().count() == 3
    with pytest.raises(ValueError):
        VoteStore.open(spark, root, buckets=4)


def test_daily_files_load_by_day_pattern(spark, tmp_path):
    # Made-up daily files, one of them compressed, with ratings that are not decimal numbers.
    files = {"20240101": "u1,m1,2.0,100\nu2,m1,Infinity,200\n", "20240102": "u1,m1,4.0,300\n\nu3,m1,4.0d,5\n",
             "20240103": "u2,m1,1.0,50\n"}
    for day, text in files.items():
        folder = tmp_path / day / "partition1"
        folder.mkdir(parents=True)
        if day == "20240102":
            (folder / "r.csv.gz").write_bytes(gzip.compress(text.encode()))
        else:
            (folder / "r.csv").write_text(text)

    store = _store(spark)
    assert store.ingest_files(str(tmp_path), ".*[12]") == ["20240101", "20240102"]
    assert _averages(store) == {"m1": (4.0, 1)}
    assert sorted(r.reason for r in store.quarantine().collect()) == ["bad_rating", "bad_rating", "blank"]
    assert store.ingest_files(str(tmp_path), ".*[23]") == ["20240103"]
    assert _averages(store) == {"m1": (2.5, 2)}
    assert store.ingest_files(str(tmp_path), "2023.*") == []


def test_an_earlier_delivery_can_be_restored(spark):
    def lines(rating):
        return spark.createDataFrame([("20240101", "f", 1, f"u1,m1,{rating},10")], "day string, src_file string, line_no int, line string")

    store = VoteStore.open(spark, tempfile.mkdtemp(prefix="store-"), buckets=1)
    for rating in (1.0, 2.0, 1.0):
        assert store.ingest(lines(rating)) == ["20240101"]
        assert [r.rating for r in store.votes().collect()] == [rating]
    assert store.ingest(lines(1.0)) == []


def test_compaction_keeps_votes_in_their_buckets(spark, monkeypatch):
    """Made-up votes are rewritten without a shuffle, still one file per day and bucket."""
    import os

    votes = [(d, "f", f"u{i}", f"m{i % 9}", 3.0, i) for d in ("20240101", "20240102") for i in range(60)]
    store = VoteStore.open(spark, tempfile.mkdtemp(prefix="store-"), buckets=3)
    store.load_history(spark.createDataFrame(votes, "day string, src_file string, user_id string, movie_id string, rating double, ts long"))
    monkeypatch.setattr(type(store.votes()), "repartition", None)
    store.compact()
    assert store.votes().count() == 120
    for folder in store.vote_table.current().values():
        assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 3
