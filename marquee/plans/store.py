"""The vote store: a day-partitioned, key-bucketed table of clean votes.

``<root>/votes`` holds the votes, ``<root>/quarantine`` the rejected lines with
their reason, both by day and as :class:`~marquee.plans.versions.VersionedTable`:
a delivered day is written aside and then replaces the day in one step.  Other
days' files are never touched, and a day can be given back what it held before.

Votes are bucketed by ``(movie_id, user_id)`` and sorted within a bucket, so the
latest-vote aggregate reads matching buckets of all days in one task and
shuffles nothing.  The user in the key spreads a hot movie over all buckets.
Files carry Bloom filters on ``user_id``, so finding one user skips most of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.latest import latest_of_counting
from marquee.operators.votes import counting_votes
from marquee.plans.versions import VersionedTable, new_folder, remove_written
from marquee.sources.daily_files import matching_days, raw_lines
from marquee.sources.vote_lines import REASONS, judged_lines

VOTE_COLUMNS = "src_file string, line_no int, user_id string, movie_id string, rating double, ts bigint"
QUARANTINE_COLUMNS = "src_file string, line_no int, line string, reason string"
LAYOUT_SCHEMA = "buckets int"


def _stored_buckets(spark: SparkSession, root: str) -> int | None:
    """The bucket count with which the store was written; None for a new store."""
    try:
        return spark.read.schema(LAYOUT_SCHEMA).parquet(f"{root}/layout").first().buckets
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass
class VoteStore:
    """Handle on one vote store: its folder, bucket count and tables."""

    spark: SparkSession
    root: str
    buckets: int
    vote_table: VersionedTable
    quarantine_table: VersionedTable

    @classmethod
    def open(cls, spark: SparkSession, root: str, buckets: int | None = None) -> "VoteStore":
        """The store under ``root``, created if needed, as its last commit left it.

        The bucket count is stored with the data; another value is refused.
        """
        root = root.rstrip("/")
        stored = _stored_buckets(spark, root)
        if stored and buckets and buckets != stored:
            raise ValueError(f"the store at {root} has {stored} buckets, not {buckets}")
        buckets = stored or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not stored:
            spark.createDataFrame([(buckets,)], LAYOUT_SCHEMA).write.parquet(f"{root}/layout")
        votes = VersionedTable(spark, f"{root}/votes", "votes", VOTE_COLUMNS, "day", buckets,
                               ["movie_id", "user_id"], ["movie_id", "user_id", "ts"],
                               {"parquet.bloom.filter.enabled#user_id": "true"})
        return cls(spark, root, buckets, votes, VersionedTable(spark, f"{root}/quarantine", "quarantine", QUARANTINE_COLUMNS, "day"))

    # ----------------------------------------------------------------- reads
    def votes(self) -> DataFrame:
        """All stored votes (``day, src_file, line_no, user_id, movie_id, rating, ts``)."""
        return self.vote_table.rows().select("day", "src_file", "line_no", "user_id", "movie_id", "rating", "ts")

    def latest(self) -> DataFrame:
        """Latest vote per (movie_id, user_id) over all stored days.

        Stored rows already count and have trimmed ids, and the table is
        bucketed by the key, so this reads each bucket of every day in one
        task and shuffles nothing.
        """
        return latest_of_counting(self.vote_table.rows().select("movie_id", "user_id", "rating", "ts"), clustered=True)

    def votes_of(self, user: str) -> DataFrame:
        """One user's votes; row groups whose Bloom filter lacks the id are not read."""
        return self.votes().where(F.col("user_id") == user)

    def quarantine(self) -> DataFrame:
        return self.quarantine_table.rows().select("day", "src_file", "line_no", "line", "reason")

    def report(self, days: list[str] | None = None) -> DataFrame:
        """Per delivered day: valid rows stored and rejected lines by reason."""
        delivered = sorted({d for d, _ in self.completed()} if days is None else {d for d, _ in self.completed()} & set(days))
        delivered = self.spark.createDataFrame([(d,) for d in delivered], "day string")
        valid = (self.votes().join(delivered, "day", "left_semi").groupBy("day")
                 .agg(F.count(F.lit(1)).alias("valid_rows")))
        q = self.quarantine().join(delivered, "day", "left_semi")
        rejected = q.groupBy("day").agg(
            F.count(F.lit(1)).alias("rejected_rows"),
            *[F.count(F.when(F.col("reason") == r, F.lit(1))).alias(r) for r in REASONS])
        out = delivered.join(valid, "day", "left").join(rejected, "day", "left")
        return out.select("day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ["valid_rows", "rejected_rows", *REASONS]])

    def completed(self) -> set[tuple[str, str]]:
        """Each day that a delivery replaced last, with that delivery."""
        last = {e.part: e.delivery for e in self.vote_table.log()}
        return {(day, delivery) for day, delivery in last.items() if delivery}

    def stored_days(self) -> set[str]:
        return set(self.vote_table.current())

    # ---------------------------------------------------------------- writes
    def replace_days(self, rows: DataFrame, days: list[str], delivery: dict[str, str] | None = None, in_buckets: bool = False) -> None:
        """Make ``days`` hold exactly the given rows; other days are untouched.

        A day with no row in ``rows`` ends up empty.  ``in_buckets``: the rows
        were read from this store and not shuffled since.
        """
        written = self.vote_table.write(rows.where(F.col("day").isin(days)), in_buckets)
        self.vote_table.commit({_day_name(day): written.get(day) for day in days}, delivery)

    def load_history(self, history: DataFrame) -> None:
        """Load typed history rows (``votes`` table shape): counting rows, ids trimmed.

        Every day with a counting row in ``history`` is replaced wholly; other
        days stay.
        """
        self.vote_table.commit(self.vote_table.write(counting_votes(history).withColumn("line_no", F.lit(None).cast("int"))))

    def ingest(self, lines: DataFrame, days: list[str] | None = None, resume: bool = True,
               delivery: str | None = None, days_per_job: int | None = None,
               stop_after_jobs: int | None = None) -> list[str]:
        """Ingest raw lines of delivered days, replacing each day wholly.

        ``lines`` has ``day, src_file, line_no, line``.  They are read and
        parsed once, into a staging table.  Each delivered day is then replaced
        by its valid lines (even when it has none) and its rejected lines go
        to the quarantine.  ``delivery`` names this delivery; when omitted, each
        day's delivery is identified by a fingerprint of its lines (line
        count and a sum of row hashes).  With ``resume``, a day is skipped if
        this delivery was the last to replace it, so a restart redoes only
        unfinished days, while a corrected or restored delivery of a day is
        applied.  ``stop_after_jobs`` ends the run early after that many day
        batches (an operator's bounded run).  Returns the days written by this
        run.
        """
        done = self.completed() if resume else set()
        if delivery is not None:
            finished = [d for d, name in done if name == delivery]
            lines = lines.where(~F.col("day").isin(finished)) if finished else lines
        if days is not None:
            lines = lines.where(F.col("day").isin(days))
        staging = new_folder(f"{self.root}/staging")
        judged = judged_lines(lines)
        judged.write.parquet(staging)
        staged = self.spark.read.schema(judged.schema).parquet(staging)
        prints = fingerprints(staged)
        for day in days or []:
            prints.setdefault(day, "0:None")
        if delivery is not None:
            prints = {day: delivery for day in prints}
        todo = sorted(day for day in prints if (day, prints[day]) not in done)
        step = days_per_job or max(1, len(todo))
        batches = [todo[i:i + step] for i in range(0, len(todo), step)][:stop_after_jobs]
        for batch in batches:
            part = staged.where(F.col("day").isin(batch))
            rejected = self.quarantine_table.write(part.where("reason IS NOT NULL"))
            self.quarantine_table.commit({_day_name(day): rejected.get(day) for day in batch}, prints)
            self.replace_days(part.where("reason IS NULL"), batch, prints)
        remove_written(self.spark, staging)
        return [day for batch in batches for day in batch]

    def ingest_files(self, root: str, pattern: str = ".*", **options) -> list[str]:
        """Ingest the daily files of all day folders under ``root`` whose whole name matches ``pattern``.

        Only files of matching days are opened.  ``options`` are those of
        :meth:`ingest`.  Returns the days written.
        """
        days = matching_days(self.spark, root, pattern)
        return self.ingest(raw_lines(self.spark, root, days), days=days, **options) if days else []

    def take_back(self, days: list[str], delivery: str) -> list[str]:
        """Give days back the rows they held before a delivery; returns the days changed.

        No file is written but the log: the earlier version is named again.  A
        day that held none becomes empty.  Days that ``delivery`` did not
        replace last are left alone, so taking back twice changes nothing, and
        so are days whose earlier version was removed for good.
        """
        back: dict[str, str | None] = {}
        for table in (self.quarantine_table, self.vote_table):
            earlier = table.before_delivery(days, delivery)
            back = {day: entry.folder if entry else None for day, entry in earlier.items()}
            table.commit(back, {day: entry.delivery for day, entry in earlier.items() if entry})
        return sorted(back)

    def compact(self, days: list[str] | None = None) -> None:
        """Rewrite days so each (day, bucket) is one file sorted by key and ts."""
        days = sorted(days or self.stored_days())
        self.replace_days(self.votes().where(F.col("day").isin(days)), days, dict(self.completed()), in_buckets=True)

    def remove_user(self, user: str) -> list[str]:
        """Rewrite the days that hold votes or rejected lines of one user without them; returns those days."""
        changed = set()
        trimmed = F.regexp_extract("line", r'^[\s"]*([^\s",;|]*)[\s"]*(?:[,;|\t]|$)', 1)
        for table, own in ((self.quarantine_table, trimmed == user), (self.vote_table, F.col("user_id") == user)):
            rows = table.rows()
            days = [r.day for r in rows.where(own).select("day").distinct().collect()]
            if days:
                written = table.write(rows.where(F.col("day").isin(days) & ~F.coalesce(own, F.lit(False))), in_buckets=True)
                last = {e.part: e.delivery for e in table.log()}
                table.commit({day: written.get(day) for day in days}, last)
            changed |= set(days)
        return sorted(changed)


def fingerprints(staged: DataFrame) -> dict[str, str]:
    """Per delivered day, an identity of its lines: count and sum of row hashes.

    One grouped aggregate; the result has one row per day.
    """
    rows = (staged.groupBy("day")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("line_hash").cast("decimal(20,0)")).alias("s"))
            .collect())
    return {r.day: f"{r.n}:{r.s}" for r in rows}


def _day_name(day: str) -> str:
    if not day.replace("-", "").isalnum():
        raise ValueError(f"not a day folder name: {day!r}")
    return day
