"""Stored tables with numbered versions, partitioned by day.

Every write goes to a folder of its own, ``load=<name>/<day column>=<day>``,
and changes nothing that is stored already.  What the table holds is said by
its newest version: a small record under ``_versions`` that lists the live day
folders and the progress marks that belong to them.  A version counts once its
record is complete, so a change takes effect as a whole or not at all, and
earlier versions can still be read.

Nothing here deletes files.  ``unused_folders`` names those that only old
versions refer to, for the storage's own clean-up.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlake.session import configure, list_dirs, path_exists

# A filter of about 20 bits a value, sized by what a row group holds; one in 10,000 lookups reads a row group in vain.
BLOOM_OPTIONS = {"parquet.bloom.filter.adaptive.enabled": "true", "parquet.bloom.filter.max.bytes": str(16 << 20)}

RECORD = "folders array<struct<load: string, day: date, files: bigint, bytes: bigint>>, marks map<string, string>, added map<string, string>"
TARGET_BYTES = 128 << 20
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Folder:
    """The files that one write left for one day."""

    load: str
    day: dt.date | None
    files: int
    bytes: int

    @property
    def rewritten(self) -> bool:
        return self.load.startswith("rewritten-")


@dataclass(frozen=True)
class Version:
    number: int = -1
    folders: tuple[Folder, ...] = ()
    marks: dict[str, str] = field(default_factory=dict)
    #: Columns added since the table was made, with their types.
    added: dict[str, str] = field(default_factory=dict)


class VersionedTable:
    """One table at ``path``; ``day`` names the date column that its folders are split by.

    The files carry a Bloom filter of the ``key`` column, so a search for a few
    keys reads only row groups that may hold one.

    One writer at a time is expected; a second one that would record the same
    version fails instead of replacing it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, day: str, key: str | None = None):
        self.spark, self.path, self.schema, self.day = configure(spark), path.rstrip("/"), schema, day
        self.options = {**BLOOM_OPTIONS, f"parquet.bloom.filter.enabled#{key}": "true", f"parquet.bloom.filter.fpp#{key}": "0.0001"} if key else {}

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        names = list_dirs(self.spark, f"{self.path}/_versions")
        return [int(n) for n in names if path_exists(self.spark, f"{self.path}/_versions/{n}/_SUCCESS")]

    def version(self, number: int | None = None) -> Version:
        """The given version, by default the newest; an empty one for a table never written."""
        if number is None:
            names = reversed(list_dirs(self.spark, f"{self.path}/_versions"))
            number = next((int(n) for n in names if path_exists(self.spark, f"{self.path}/_versions/{n}/_SUCCESS")), None)
            if number is None:
                return Version()
        row = self.spark.read.schema(RECORD).parquet(f"{self.path}/_versions/{number:010d}").first()
        return Version(number, tuple(Folder(*f) for f in row.folders), dict(row.marks), dict(row.added or {}))

    def read(self, number: int | None = None, added: bool = False) -> DataFrame:
        """The rows of a version, by default of the newest; with ``added``, also the columns added later."""
        version = self.version(number)
        return self.rows_in(version.folders, version.added).select(*self.schema.names, *(version.added if added else ()))

    def add_columns(self, **columns: str) -> None:
        """Let later writes store more columns, given as ``name="type"``.

        No file is touched: rows stored before have NULL there.  Readers that
        don't ask for added columns see the table as it was.
        """
        if columns.items() - self.version().added.items():
            self._commit((), (), added=columns)

    def rows_in(self, folders: Iterable[Folder], added: dict[str, str]) -> DataFrame:
        """The rows of some stored folders with all columns, and the ``load`` each lies in."""
        paths = [f"{self.path}/load={f.load}/{self.day}={f.day or NO_DAY}" for f in folders]
        more = [T.StructType.fromDDL(f"`{name}` {kind}")[0] for name, kind in added.items()]
        whole = T.StructType([*self.schema.fields, *more, T.StructField("load", T.StringType())])
        if not paths:
            return self.spark.createDataFrame([], whole)
        return self.spark.read.schema(whole).option("basePath", self.path).parquet(*paths)

    def _write(self, rows: DataFrame, kind: str) -> list[Folder]:
        load = f"{kind}-{uuid.uuid4().hex[:16]}"
        target = f"{self.path}/load={load}"
        more = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in self.version().added.items()]
        rows.select(*self.schema.names, *more).write.options(**self.options).partitionBy(self.day).parquet(target)
        if not list_dirs(self.spark, target):
            return []
        files = self.spark.read.format("binaryFile").load(target).withColumn(self.day, F.col(self.day).cast("date"))
        sizes = files.groupBy(self.day).agg(F.count(F.lit(1)), F.sum("length")).collect()
        return [Folder(load, *row) for row in sizes]

    def _commit(self, drop: Iterable[Folder], add: Iterable[Folder], marks: dict[str, str] | None = None, all_marks: bool = False, added: dict[str, str] | None = None) -> Version:
        """Record the newest version with some folders exchanged, and with new marks or columns."""
        last = self.version()
        gone = set(drop)
        missing = gone - set(last.folders)
        if missing:
            raise RuntimeError(f"another writer has replaced {len(missing)} folders of {self.path}")
        folders = [f for f in last.folders if f not in gone] + list(add)
        kept = {} if all_marks else last.marks
        # A record left incomplete by a stopped run keeps its number.
        names = list_dirs(self.spark, f"{self.path}/_versions")
        new = Version(int(names[-1]) + 1 if names else 0, tuple(folders), {**kept, **(marks or {})}, {**last.added, **(added or {})})
        record = self.spark.createDataFrame([([(f.load, f.day, f.files, f.bytes) for f in new.folders], new.marks, new.added)], RECORD)
        record.coalesce(1).write.parquet(f"{self.path}/_versions/{new.number:010d}")
        return new

    def _by_day(self, rows: DataFrame) -> DataFrame:
        # Rebalancing on the day keeps few files per day; adaptive execution splits a heavy day over several writers.
        return rows.hint("rebalance", self.day)

    def append(self, rows: DataFrame, marks: dict[str, str] | None = None) -> Version:
        """Add rows, and save marks in the same step."""
        return self._commit((), self._write(self._by_day(rows), "added"), marks)

    def overwrite(self, rows: DataFrame, marks: dict[str, str] | None = None) -> Version:
        """Replace all rows."""
        old = self.version().folders
        return self._commit(old, self._write(self._by_day(rows), "added"), marks)

    def replace_days(self, rows: DataFrame) -> Version:
        """Replace the days that occur in ``rows``; other days stay as stored."""
        old, new = self.version().folders, self._write(self._by_day(rows), "rewritten")
        days = {f.day for f in new}
        return self._commit([f for f in old if f.day in days], new)

    def expire(self, first: dt.date) -> list[dt.date]:
        """Let go of all days before ``first``; rows without a day stay.  Returns the days that left."""
        old = [f for f in self.version().folders if f.day is not None and f.day < first]
        if old:
            self._commit(old, ())
        return sorted({f.day for f in old})

    def restore(self, number: int) -> Version:
        """Make an earlier version's rows and marks the newest again, without writing rows."""
        last, wanted = self.version(), self.version(number)
        kept = set(wanted.folders)
        return self._commit([f for f in last.folders if f not in kept], kept - set(last.folders), wanted.marks, all_marks=True)

    def compact(self, target_bytes: int = TARGET_BYTES) -> list[dt.date | None]:
        """Pack each day into as few files as its size needs; returns the days that were rewritten.

        A day is left alone if it has no more files than that, or if an earlier
        run packed it and nothing was added since.
        """
        days: dict = {}
        live = self.version()
        for folder in live.folders:
            days.setdefault(folder.day, []).append(folder)
        needed = {day: math.ceil(sum(f.bytes for f in own) / target_bytes) or 1 for day, own in days.items()}
        loose = {day for day, own in days.items() if sum(f.files for f in own) > needed[day] and not (len(own) == 1 and own[0].rewritten)}
        if loose:
            old = [f for day in loose for f in days[day]]
            self._commit(old, self._write(self._packed(self.rows_in(old, live.added), {day: needed[day] for day in loose}), "rewritten"))
        return sorted(loose, key=lambda day: day or dt.date.min)

    def _packed(self, rows: DataFrame, files: dict[dt.date | None, int]) -> DataFrame:
        """Rows dealt so that each day is written as its number of files at most."""
        sizes = self.spark.createDataFrame(list(files.items()), "of_day date, of_files bigint")
        # One row per rewritten day.
        dealt = rows.join(F.broadcast(sizes), F.col(self.day).eqNullSafe(F.col("of_day")))
        part = F.pmod(F.xxhash64(*self.schema.names), F.col("of_files"))
        return dealt.repartition(min(sum(files.values()), 10_000), self.day, part)

    def erase(self, matches: Column) -> DataFrame:
        """Remove the rows for which ``matches`` is true, wherever they are stored.

        Only folders that hold such a row are written anew.  Returns
        ``<day column>, rows_removed, rows_kept`` for every stored day.
        """
        hit = F.coalesce(matches, F.lit(False))
        version = self.version()
        live = version.folders
        # One row per folder.
        found = self.rows_in(live, version.added).groupBy("load", self.day).agg(F.count_if(hit).alias("removed"), F.count_if(~hit).alias("kept")).collect()
        touched = {(r.load, r[self.day]) for r in found if r.removed}
        old = [f for f in live if (f.load, f.day) in touched]
        if old:
            self._commit(old, self._write(self._by_day(self.rows_in(old, version.added).filter(~hit)), "rewritten"))
        counts: dict = {}
        for row in found:
            removed, kept = counts.get(row[self.day], (0, 0))
            counts[row[self.day]] = removed + row.removed, kept + row.kept
        rows = [(day, *both) for day, both in counts.items()]
        return self.spark.createDataFrame(rows, f"{self.day} date, rows_removed bigint, rows_kept bigint")

    def unused_folders(self, keep: int = 1) -> list[str]:
        """Stored loads that none of the last ``keep`` versions refers to.

        Among them can be the folder of a write that is still going on.
        """
        used = {f.load for number in self.versions()[-keep:] for f in self.version(number).folders}
        names = list_dirs(self.spark, self.path)
        return [f"{self.path}/{n}" for n in names if n.startswith("load=") and n.removeprefix("load=") not in used]
