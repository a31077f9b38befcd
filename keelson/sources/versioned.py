"""Replace a file table atomically without a transaction log format.

Each new state of the table is written to fresh folders; only then is a
one-row commit record added under ``<root>/_commits``.  A state is a base
folder plus appended folders that earlier commits wrote and this one keeps
(rows that never change again are written once).  Readers open the folders
named by the newest record, so they see the old state or the new one, never
a half-written folder, and a job that dies mid-write leaves unreferenced
folders and the table unchanged.  Appended folders are written anew as one when
there are many, so a stream of small appends keeps a short list of them.  Each record also carries a label (run
date, phase, stream batch) so a restarted job can tell what it already did.
One writer per table is assumed.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.sources.files import dense, note_buckets, write_bucketed
from keelson.sources.fs import exists as path_exists
from keelson.sources.fs import names, read_text, write_new_file

DROPPED = "dropped"

# So many appended folders are written anew as one.
MAX_APPENDED = 32

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("base", T.ArrayType(T.StringType())),
        T.StructField("appended", T.ArrayType(T.StringType())),
        T.StructField("appended_dates", T.ArrayType(T.DateType())),
        T.StructField("run_date", T.DateType()),
        T.StructField("phase", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("stream", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Commit:
    seq: int
    base: tuple[str, ...]
    run_date: _dt.date | None
    phase: str | None
    batch_id: int | None
    appended: tuple[str, ...] = ()
    appended_dates: tuple[_dt.date | None, ...] = ()

    @property
    def parts(self) -> list[tuple[str, _dt.date | None]]:
        """Appended folders with the run date of the commit that wrote each."""
        dates = list(self.appended_dates) + [None] * (len(self.appended) - len(self.appended_dates))
        return list(zip(self.appended, dates))

    @property
    def locations(self) -> list[str]:
        """Every folder holding rows of this state."""
        return [*self.base, *self.appended]


class VersionedTable:
    """A table at ``root`` whose states live in their own folders."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", name: str | None = None, stream: str | None = None):
        self.spark = spark
        self.stream = stream
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.name = name
        self._head: Commit | None = None

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def log(self) -> DataFrame | None:
        """All commit records, or None before the first commit."""
        if not path_exists(self.spark, self._commits):
            return None
        return self.spark.read.schema(COMMIT_SCHEMA).json(self._commits)

    def head(self) -> Commit | None:
        """The newest commit record.

        An instance that has committed keeps its own last record (one writer
        per table); any other reads the newest one, so it sees later commits.
        """
        if self._head is not None:
            return self._head
        records = [n for n in names(self.spark, self._commits) if n.endswith(".json") and n[0].isdigit()]
        if not records:
            return None
        r = json.loads(read_text(self.spark, f"{self._commits}/{records[-1]}"))
        day = lambda d: None if d is None else _dt.date.fromisoformat(d)
        return Commit(
            r["seq"], tuple(r["base"]), day(r["run_date"]), r["phase"], r["batch_id"], tuple(r["appended"]), tuple(map(day, r["appended_dates"]))
        )

    def last_batch_id(self) -> int | None:
        """Largest batch id that a commit of this instance's stream recorded."""
        log = self.log()
        if log is None:
            return None
        return log.where(log.stream.eqNullSafe(F.lit(self.stream))).agg({"batch_id": "max"}).first()[0]

    def exists(self) -> bool:
        head = self.head()
        return head is not None and head.phase != DROPPED

    def read(self) -> DataFrame:
        """The current state; raises if the table has no commit yet or was dropped."""
        head = self.head()
        if head is None or head.phase == DROPPED:
            raise FileNotFoundError(f"no table committed at {self.root}")
        return self.read_parts(head.locations)

    def _record(self, base: tuple[str, ...], run_date=None, phase=None, batch_id=None, parts=()) -> Commit:
        head = self.head()
        seq = 0 if head is None else head.seq + 1
        appended, appended_dates = tuple(p for p, _ in parts), tuple(d for _, d in parts)
        record = {
            "seq": seq,
            "base": list(base),
            "run_date": None if run_date is None else run_date.isoformat(),
            "phase": phase,
            "batch_id": batch_id,
            "stream": self.stream,
            "appended": list(appended),
            "appended_dates": [None if d is None else d.isoformat() for d in appended_dates],
            "committed_at": _dt.datetime.now().isoformat(),
        }
        # One file per commit, created only if absent: a second writer racing
        # for the same sequence number fails instead of overwriting.
        write_new_file(self.spark, f"{self._commits}/{seq:020d}.json", json.dumps(record) + "\n")
        if self.name and phase != DROPPED:
            self._point_catalog([*base, *appended])
        self._head = Commit(seq, base, run_date, phase, batch_id, appended, appended_dates)
        return self._head

    def _fresh(self) -> str:
        return f"{self.root}/state-{uuid.uuid4().hex[:16]}"

    def _write(self, df: DataFrame, partition_by=()) -> str:
        location = self._fresh()
        writer = df.write.format(self.fmt).options(**dense(self.fmt)).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(location)
        return location

    def commit(self, df: DataFrame, run_date=None, phase=None, batch_id=None, partition_by=()) -> Commit:
        """Write ``df`` as the next state and make it current."""
        return self._record((self._write(df, partition_by),), run_date, phase, batch_id)

    def write_split(self, df: DataFrame, column: str, first: str, bucket_by=()) -> str:
        """Write ``df`` in one pass to a folder per value of ``column``, without
        making it current; the folder of value ``first`` exists even if empty.
        Returns the folder that holds them.  With ``bucket_by`` it can be read by
        :func:`bucketed`, unless the first folder is empty."""
        location = self._fresh() if bucket_by else self._write(df, [column])
        buckets = write_bucketed(df, location, bucket_by, self.fmt, [column]) if bucket_by else None
        if path_exists(self.spark, f"{location}/{column}={first}"):
            if buckets:
                note_buckets(self.spark, location, buckets)
        else:
            empty = self.spark.createDataFrame([], df.drop(column).schema)
            empty.write.format(self.fmt).save(f"{location}/{column}={first}")
        return location

    def commit_folders(
        self, location: str, base: list[str], added: list[str], keep: list[tuple[str, _dt.date | None]], run_date=None, phase=None
    ) -> Commit:
        """Make folders of one :meth:`write_split` current: those in ``base`` as
        the base, those in ``added`` as appended ones of ``run_date`` after the
        parts in ``keep``.  Values without rows have no folder and are left out.
        """
        there = set(names(self.spark, location))
        parts = [*keep, *((f"{location}/{n}", run_date) for n in added if n in there)]
        return self._record(tuple(f"{location}/{n}" for n in base if n in there), run_date, phase, None, parts)

    def read_parts(self, folders: list[str]) -> DataFrame:
        """Rows of the given folders of this table, with the table's schema."""
        for folder in folders:
            self.spark.catalog.refreshByPath(folder)
        reader = self.spark.read.format(self.fmt)
        return reader.schema(reader.load(self.head().base[0]).schema).load(folders)

    def read_base(self) -> DataFrame:
        """Only the base folders of the current state."""
        head = self.head()
        if head is None or head.phase == DROPPED:
            raise FileNotFoundError(f"no table committed at {self.root}")
        return self.read_parts(list(head.base))

    def append(self, df: DataFrame, run_date=None, phase=None, batch_id=None) -> Commit:
        """Add ``df``'s rows in a new folder; the next state is the current one plus it.

        Costs a write of the new rows only.  Creates the table when absent.
        """
        head = self.head()
        location = self._write(df)
        if head is None or head.phase == DROPPED:
            return self._record((location,), run_date, phase, batch_id)
        return self._record(head.base, run_date, phase, batch_id, self._folded([*head.parts, (location, run_date)]))

    def _folded(self, parts: list[tuple[str, _dt.date | None]]) -> list[tuple[str, _dt.date | None]]:
        """``parts``, or all their rows in one new folder once there are too many to list."""
        if len(parts) < MAX_APPENDED:
            return parts
        dates = [d for _, d in parts if d is not None]
        return [(self._write(self.read_parts([p for p, _ in parts])), max(dates, default=None))]

    def rewrite(self, df: DataFrame, keep: list[tuple[str, _dt.date | None]], phase=None, batch_id=None) -> Commit:
        """Replace some folders: ``df`` becomes the base folder, ``keep`` stays as written."""
        head = self.head()
        run_date = None if head is None else head.run_date
        return self._record((self._write(df),), run_date, phase, batch_id, keep)

    def mark(self, phase=None, batch_id=None) -> Commit:
        """Record a commit that keeps the current state, e.g. to note a processed batch."""
        head = self.head()
        return self._record(head.base, head.run_date, phase, batch_id, head.parts)

    def drop(self) -> None:
        """Forget the table: readers find nothing; the state folders stay."""
        if self.exists():
            self._record((), None, DROPPED)

    def _point_catalog(self, folders: list[str]) -> None:
        """Publish the state under ``self.name`` as a view over all its folders."""
        parts = ".".join(f"`{p}`" for p in self.name.split("."))
        if "." in self.name:
            db = self.name.rsplit(".", 1)[0]
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {'.'.join(f'`{p}`' for p in db.split('.'))}")
        selects = " UNION ALL ".join(f"SELECT * FROM {self.fmt}.`{loc}`" for loc in folders)
        self.spark.sql(f"CREATE OR REPLACE VIEW {parts} AS {selects}")
