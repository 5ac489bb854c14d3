"""Stored latest votes and movie averages, brought up to date by what changed.

When days of the vote store are added, replaced or taken back, only the (movie,
user) pairs with votes in those days can have another latest vote.  Their old
and new rows decide it; the rest of the history is read only for pairs that lost
their latest vote.  The differences are stored as a change set: they are the
news for readers, and movies without one keep their averages as they are.

Both tables are a first full set and later change sets.  The newest row of a key
counts, and the sets are merged into one when there are many.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.latest import KEY, latest_of_counting
from marquee.plans.store import VoteStore
from marquee.plans.versions import VersionedTable

LATEST_COLUMNS = "movie_id string, user_id string, rating double, ts bigint, rating_before double, ts_before bigint"
AVERAGE_COLUMNS = "movie_id string, rating_sum double, number_of_votes bigint"
#: Change sets that are read together before they are merged into one.
MOST_SETS = 16


def _best(name: str) -> Column:
    """A vote as a struct that is greater for the later vote; null without a vote."""
    return F.when(F.col(f"{name}.ts").isNotNull(), F.struct(F.col(f"{name}.ts").alias("ts"), F.col(f"{name}.rating").alias("rating")))


@dataclass
class StoredRatings:
    """Latest votes and averages of one vote store, kept beside it."""

    store: VoteStore
    latest_table: VersionedTable
    average_table: VersionedTable

    @classmethod
    def open(cls, store: VoteStore) -> "StoredRatings":
        spark: SparkSession = store.spark
        latest = VersionedTable(spark, f"{store.root}/latest", "latest_votes", LATEST_COLUMNS, "change_set", store.buckets, KEY, KEY)
        return cls(store, latest, VersionedTable(spark, f"{store.root}/averages", "vote_sums", AVERAGE_COLUMNS, "change_set"))

    # ------------------------------------------------------------------ reads
    def latest(self) -> DataFrame:
        """Each user's latest vote per movie, read from the stored sets without a shuffle."""
        newest = F.max_by(F.struct("rating", "ts"), "change_set").alias("vote")
        return self.latest_table.rows().groupBy(*KEY).agg(newest).where("vote.ts IS NOT NULL").select(*KEY, "vote.rating", "vote.ts")

    def _sums(self) -> DataFrame:
        newest = F.max_by(F.struct("rating_sum", "number_of_votes"), "change_set").alias("sums")
        return self.average_table.rows().groupBy("movie_id").agg(newest).where("sums.number_of_votes > 0").select("movie_id", "sums.*")

    def averages(self) -> DataFrame:
        """``movie_id, avg_movie_rating, number_of_votes`` of every movie that has a vote."""
        return self._sums().select("movie_id", (F.col("rating_sum") / F.col("number_of_votes")).alias("avg_movie_rating"), "number_of_votes")

    # ----------------------------------------------------------------- writes
    def refresh(self) -> DataFrame:
        """Take in what changed in the vote store since the last refresh, and return the changes.

        One row per pair whose latest vote appeared (``added``), vanished
        (``removed``) or differs (``changed``), with the vote before and after.
        A second refresh gives no rows.
        """
        seen, now = self._seen(self.latest_table), max((e.place for e in self.store.vote_table.log()), default=0)
        folder = None
        if now > seen:
            # The first set comes straight from the store's buckets.
            folder = self._add_set(now, self._changes(seen), in_buckets=not self.store.vote_table.current(before=seen + 1))
        self._refresh_averages()
        for table in (self.latest_table, self.average_table):
            if len(table.current()) > MOST_SETS:
                self.merge_sets(table)
        news = self.latest_table.read([folder] if folder else [])
        change = F.when(F.col("ts_before").isNull(), "added").when(F.col("ts").isNull(), "removed").otherwise("changed")
        return news.select(*KEY, change.alias("change"), "rating_before", "ts_before",
                           F.col("rating").alias("rating_after"), F.col("ts").alias("ts_after"))

    def _add_set(self, place: int, changes: DataFrame, in_buckets: bool) -> str | None:
        name = _set_name(place)
        folder = self.latest_table.write(changes.withColumn("change_set", F.lit(name)), in_buckets).get(name)
        self.latest_table.commit({name: folder})
        return folder

    def _seen(self, table: VersionedTable) -> int:
        return max((int(e.part) for e in table.log()), default=0)

    def _changes(self, seen: int) -> DataFrame:
        votes = self.store.vote_table
        before, after = votes.current(before=seen + 1), votes.current()
        days = [d for d in before.keys() | after.keys() if before.get(d) != after.get(d)]
        if not before:  # nothing was stored, so every latest vote is new
            nothing = [F.lit(None).cast(t).alias(c) for c, t in (("rating_before", "double"), ("ts_before", "bigint"))]
            return self.store.latest().select(*KEY, "rating", "ts", *nothing)
        old = latest_of_counting(votes.read([before[d] for d in days if d in before])).alias("old")
        new = latest_of_counting(votes.read([after[d] for d in days if d in after])).alias("new")
        touched = old.join(new, KEY, "full").select(*KEY, _best("old").alias("old"), _best("new").alias("new"))
        held = self.latest().alias("held")
        touched = touched.join(held, KEY, "left").select(*KEY, "old", "new", _best("held").alias("held"))
        # A pair lost its vote if the replaced rows held it and the new ones have none as late.
        lost = F.coalesce((F.col("held") == F.col("old")) & (F.col("new").isNull() | (F.col("new") < F.col("held"))), F.lit(False))
        touched = touched.withColumn("lost", lost).checkpoint()
        again = self.store.vote_table.rows().select(*KEY, "rating", "ts").join(touched.where("lost").select(*KEY), KEY, "left_semi")
        again = latest_of_counting(again, clustered=True).alias("again")
        decided = touched.join(again, KEY, "left").withColumn(
            "now", F.when(F.col("lost"), _best("again")).otherwise(F.greatest("held", "new")))
        return decided.where(~F.col("now").eqNullSafe(F.col("held"))).select(
            *KEY, "now.rating", "now.ts", F.col("held.rating").alias("rating_before"), F.col("held.ts").alias("ts_before"))

    def _refresh_averages(self) -> None:
        """Move the sums of movies with changed votes; others are not written."""
        seen, now = _set_name(self._seen(self.average_table)), _set_name(self._seen(self.latest_table))
        if seen >= now:
            return
        news = self.latest_table.rows().where(F.col("change_set") > seen)
        moved = news.groupBy("movie_id").agg(
            F.sum(F.coalesce("rating", F.lit(0.0)) - F.coalesce("rating_before", F.lit(0.0))).alias("by_sum"),
            F.sum(F.col("ts").isNotNull().cast("int") - F.col("ts_before").isNotNull().cast("int")).alias("by_votes"))
        rows = moved.join(self._sums(), "movie_id", "left").select(
            "movie_id", (F.coalesce("rating_sum", F.lit(0.0)) + F.col("by_sum")).alias("rating_sum"),
            (F.coalesce("number_of_votes", F.lit(0)) + F.col("by_votes")).alias("number_of_votes"), F.lit(now).alias("change_set"))
        self.average_table.commit({now: self.average_table.write(rows).get(now)})

    def merge_sets(self, table: VersionedTable) -> None:
        """Rewrite a table's sets as one that holds the newest row of every key."""
        name = _set_name(self._seen(table))
        if table is self.latest_table:
            nothing = [F.lit(None).cast("double").alias("rating_before"), F.lit(None).cast("bigint").alias("ts_before")]
            rows = self.latest().select("*", *nothing)
        else:
            rows = self._sums()
        written = table.write(rows.withColumn("change_set", F.lit(name)), in_buckets=True)
        table.commit({part: None for part in table.current()} | {name: written.get(name)})

    def erase_user(self, user: str) -> list[str]:
        """Erase a user's votes and rejected lines from everything stored, and bring the averages up to date.

        Earlier versions of all tables go too, so nothing can bring the votes
        back.  Folders that an earlier process wrote are not removed here but
        returned, for the caller to remove.
        """
        self.refresh()
        if not self.store.remove_user(user):
            return []
        now = max((e.place for e in self.store.vote_table.log()), default=0)
        if now > self._seen(self.latest_table):
            # Only the user's own pairs lost their latest vote; nothing else has to be compared.
            nothing = [F.lit(None).cast(t).alias(c) for c, t in (("rating", "double"), ("ts", "bigint"))]
            own = self.latest().where(F.col("user_id") == user)
            self._add_set(now, own.select(*KEY, *nothing, F.col("rating").alias("rating_before"), F.col("ts").alias("ts_before")), in_buckets=True)
            self._refresh_averages()
        self.merge_sets(self.latest_table)
        tables = (self.store.vote_table, self.store.quarantine_table, self.latest_table, self.average_table)
        return [folder for table in tables for folder in table.forget_old_versions()]


def _set_name(place: int) -> str:
    return f"{place:012d}"
