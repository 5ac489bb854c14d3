"""Partitioned Parquet tables whose partitions are replaced in one step.

Every write goes to a new folder.  A partition's new rows count from the
moment that one small log file names their folder, so readers see its old rows
or its new ones, a stop before that moment changes nothing, and an earlier
version can be named again.  The log is all that a later session needs: opening
the table registers it in the catalogue, under a name derived from its place.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from zlib import crc32

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import table_name

LOG_SCHEMA = "place bigint, part string, delivery string, folder string"

BY_SIZE = "spark.sql.sources.bucketing.autoBucketedScan.enabled"

#: Folders that this process has written; only these may be removed by it.
_written_here: set[str] = set()


def read_log(spark: SparkSession, root: str) -> list:
    """All log entries in order: a few per partition value, so a short list."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log").orderBy("place", "part").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def append_log(spark: SparkSession, root: str, entries: list[tuple]) -> None:
    """Add entries as one file, which appears whole or not at all."""
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")


def new_folder(root: str) -> str:
    folder = f"{root}/v-{uuid.uuid4().hex[:12]}"
    _written_here.add(folder)
    return folder


def remove_written(spark: SparkSession, folder: str) -> bool:
    """Remove a folder that this process wrote; others are left to the caller."""
    if not any(folder == made or folder.startswith(made + "/") for made in _written_here):
        return False
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return True


def fixed_name(kind: str, root: str) -> str:
    """A catalogue name that the same folder has in every session."""
    return f"{kind}_{crc32(root.encode()):08x}"


@dataclass
class VersionedTable:
    """``columns`` (DDL) and the partition column ``part``; bucketed and sorted if ``buckets`` is given."""

    spark: SparkSession
    root: str
    kind: str
    columns: str
    part: str
    buckets: int | None = None
    keys: list[str] = field(default_factory=list)
    sort: list[str] = field(default_factory=list)
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        self.name = fixed_name(self.kind, self.root)
        layout = (f"CLUSTERED BY ({', '.join(self.keys)}) SORTED BY ({', '.join(self.sort)}) INTO {self.buckets} BUCKETS"
                  if self.buckets else "")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({self.columns}, {self.part} string) USING parquet "
                       f"PARTITIONED BY ({self.part}) {layout} LOCATION '{self.root}/current'")
        self._show()

    # ------------------------------------------------------------------ reads
    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def log(self) -> list:
        return [e for e in read_log(self.spark, self.root) if e.part]

    def current(self, before: int | None = None) -> dict[str, str]:
        """The folder of every partition that has rows, as of now or before a place in the log."""
        folders = {e.part: e.folder for e in self.log() if before is None or e.place < before}
        return {part: folder for part, folder in folders.items() if folder}

    def before_delivery(self, parts: list[str], delivery: str) -> dict:
        """For each partition that ``delivery`` replaced last, the entry before it (None: it had no rows)."""
        found = {}
        removed = max((e.place for e in read_log(self.spark, self.root) if not e.part), default=0)
        for part in parts:
            own = [e for e in self.log() if e.part == part]
            if own and own[-1].delivery == delivery:
                others = [e for e in own if e.delivery != delivery]
                first = next(e for e in own if not others or e.place > others[-1].place)
                if first.place > removed:
                    found[part] = others[-1] if others else None
        return found

    def read(self, folders: list[str]) -> DataFrame:
        """Rows of single partition folders, without the partition column."""
        if not folders:
            return self.spark.createDataFrame([], self.columns)
        return self.spark.read.schema(self.columns).parquet(*folders)

    # ----------------------------------------------------------------- writes
    def write(self, rows: DataFrame, in_buckets: bool = False) -> dict[str, str]:
        """Write rows to a new folder that does not count yet: the folder of each partition value.

        ``in_buckets`` says that the rows come from a table with the same
        buckets and were not shuffled since.  Each task then reads one bucket
        and writes it again, without a shuffle.
        """
        folder, name = new_folder(self.root), table_name(self.kind)
        names = self.spark.table(self.name).columns
        rows = rows.select(*names)
        if self.buckets and not in_buckets:
            # One file for every partition and bucket; `hash` is the function that also assigns the buckets.
            rows = rows.repartition(self.part, F.expr(f"pmod(hash({', '.join(self.keys)}), {self.buckets})"))
        writer = rows.write.bucketBy(self.buckets, *self.keys).sortBy(*self.sort) if self.buckets else rows.write
        # Spark reads a plain scan by file size unless told to keep to the buckets.
        before = self.spark.conf.get(BY_SIZE)
        self.spark.conf.set(BY_SIZE, str(not in_buckets and before == "true").lower())
        try:
            writer.partitionBy(self.part).options(**self.options).option("path", folder).saveAsTable(name)
        finally:
            self.spark.conf.set(BY_SIZE, before)
        found = [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()]
        self.spark.sql(f"DROP TABLE {name}")  # its files stay
        return {p.split("=", 1)[1]: f"{folder}/{p}" for p in found}

    def commit(self, folders: dict[str, str | None], delivery: str | dict[str, str] | None = None) -> None:
        """Let these folders count from now on; None empties a partition."""
        if folders:
            place = self._next_place()
            of = delivery.get if isinstance(delivery, dict) else lambda part: delivery
            append_log(self.spark, self.root, [(place, part, of(part), folder) for part, folder in folders.items()])
        self._show()

    def _next_place(self) -> int:
        return 1 + max((e.place for e in read_log(self.spark, self.root)), default=0)

    def _show(self) -> None:
        """Bring the catalogue's partitions up to the log; each one changes in a single statement."""
        sql = self.spark.sql
        shown = sql(f"SHOW TBLPROPERTIES {self.name}").filter("key = 'place'").first()
        since = int(shown.value) if shown else 0
        log = self.log()
        if not log or log[-1].place == since:
            return
        known = {r[0].split("=", 1)[1] for r in sql(f"SHOW PARTITIONS {self.name}").collect()}
        latest = {e.part: e.folder for e in log if e.place > since}
        added = []
        for part, folder in latest.items():
            spec = f"PARTITION ({self.part} = '{part}')"
            if folder and part in known:
                sql(f"ALTER TABLE {self.name} {spec} SET LOCATION '{folder}'")
            elif folder:
                added.append(f"{spec} LOCATION '{folder}'")
            elif part in known:
                sql(f"ALTER TABLE {self.name} DROP {spec}")
        if added:
            sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(added)}")
        sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('place' = '{log[-1].place}')")
        sql(f"REFRESH TABLE {self.name}")

    def forget_old_versions(self) -> list[str]:
        """Remove the folders that no longer count, so nothing in them can come back.

        Only folders written by this process are removed.  The others are
        returned: the caller removes them with the storage's own tools.
        """
        counting = set(self.current().values())
        old = sorted({e.folder for e in self.log() if e.folder} - counting)
        # An entry without a partition marks that nothing before it can be named again.
        append_log(self.spark, self.root, [(self._next_place(), "", None, None)])
        return [folder for folder in old if not remove_written(self.spark, folder)]
