"""The SCD2 job: apply raw snapshot files to a history table, run by run.

The history is stored as folders of live versions, rewritten by every run,
plus folders of closed versions, each written once by the run that closed
them and never rewritten: a run costs the live rows and the changes, not the
whole history.  Live versions and the stage are stored in buckets of their key,
so joining them needs no shuffle.

One run on date ``d``:

1. read the raw JSON records of ``d`` (all subfolders, late files included);
2. set aside records without a key and unreadable lines in the quarantine table
   (``run_date=d``);
3. clean the snapshot and replace the stage table with it and its fingerprint,
   keeping columns the stage had before;
4. join the live versions with the stage once and write what becomes of them,
   in a folder for each outcome;
5. commit the history with the departed keys closed and flagged deleted;
6. commit the history with changed keys closed and new versions opened.

A key may be absent because its record was damaged or the delivery was cut
short, not because its owner left.  So a run that found unreadable lines deletes
nobody, and with ``max_missing`` a run that lacks more than this share of the
live keys is refused: nothing is committed and later runs go on.  The share is
first estimated from two sketches, of the live keys and of the snapshot's, so a
grossly incomplete delivery never reaches the join; the exact counts are taken
while the versions are written.

Steps 5 and 6 only record which folders make up the history, so a reader may
see a run's deletes before its upserts.  Each commit is labelled with the run
date and phase, so a job started again after a stop only adds the record that
is missing and skips the runs already applied.  A run date before
the last applied one is refused; the same date again is a no-op.
"""

from __future__ import annotations

import base64
import datetime as _dt
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.changes import DELETE, capture_changes, live_rows
from keelson.operators.checks import key_sketch, missing_share_bound
from keelson.operators.columns import EMPLOYEE_RECORD_SCHEMA, EMPLOYEES, HistoryLayout
from keelson.operators.history import BEFORE, CHANGED, GONE, OPENED, SAME
from keelson.operators.history import dealt_by_key, latest_run_date, open_versions, rollback, run_versions
from keelson.operators.repair import mended_versions, repair_report
from keelson.operators.snapshot import TIED, damaged_by_date, prepare_snapshot
from keelson.sources.files import bucketed, dense, overwrite_merging_schema, read_json_records, read_table
from keelson.sources.fs import exists as path_exists
from keelson.sources.fs import read_text, write_new_file
from keelson.sources.locations import new_location
from keelson.sources.versioned import Commit, VersionedTable

SOFT_DELETE, UPSERT = "soft_delete", "upsert"
PHASES = (SOFT_DELETE, UPSERT)
COMPLETE, FIRST_LOAD, ADOPTED, ROLLED_BACK = "complete", "first_load", "adopted", "rolled_back"
REFUSED, REPAIRED = "refused", "repaired"

# Columns of an unreadable line: its text and the file it stands in.
DAMAGED_TEXT, DAMAGED_FILE = "damaged_text", "damaged_file"

# Next to the versions of a state: a sketch of its live keys.
_LIVE_KEYS = "_live_keys"

REPORT_SCHEMA = (
    "run_date date, status string, damaged_lines bigint, tied_keys bigint, live_keys bigint, missing_keys bigint, "
    "missing_share double"
)


@dataclass(frozen=True)
class RunResult:
    """What a run did.  ``missing_share`` is the share of live keys that the
    snapshot lacks, an estimate if ``missing_keys`` is None."""

    run_date: _dt.date
    status: str
    history_location: str | None
    damaged_lines: int = 0
    tied_keys: int = 0
    live_keys: int | None = None
    missing_keys: int | None = None
    missing_share: float | None = None


@dataclass(frozen=True)
class Staged:
    """A staged snapshot and what was found on the way."""

    snapshot: DataFrame
    damaged_lines: int
    tied_keys: int
    keys: bytes


def _as_date(d) -> _dt.date:
    if isinstance(d, _dt.datetime):
        return d.date()
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


@dataclass
class SnapshotJob:
    """Locations and settings of one SCD2 pipeline.

    ``raw_path`` is a folder of JSON lines files, or a callable giving the
    folder for a run date (so a run reads only its own dated folder).
    Records come from ``records`` instead when it is given.  With
    ``landing_path``, a job making several runs parses the raw files once
    into a landing table there.  ``fmt`` is the file format of the history,
    stage, quarantine and change tables.

    ``on_tie``: a key whose latest records differ fails the run (``fail``) or
    counts as present and is left as it is (``keep``).  ``max_missing`` refuses
    runs that lack more than this share of the live keys.  With
    ``delete_despite_damage`` a run closes missing keys even if it found
    unreadable lines.  ``report_path`` keeps a row per run.
    """

    spark: SparkSession
    raw_path: str | Callable[[_dt.date], str] | None
    stage_path: str
    history_path: str
    quarantine_path: str | None = None
    changes_path: str | None = None
    layout: HistoryLayout = EMPLOYEES
    record_schema: str | None = EMPLOYEE_RECORD_SCHEMA
    table_name: str | None = None
    allow_empty: bool = False
    records: DataFrame | None = None
    landing_path: str | None = None
    fmt: str = "parquet"
    on_tie: str = "fail"
    max_missing: float | None = None
    delete_despite_damage: bool = False
    report_path: str | None = None

    def __post_init__(self):
        self._damaged: DataFrame | None = None
        self.history = VersionedTable(self.spark, self.history_path, self.fmt, name=self.table_name)

    def _parsed(self, path) -> DataFrame:
        """Raw records; unreadable lines are rows with their text and file."""
        parsed = read_json_records(self.spark, path, self.record_schema, damaged=DAMAGED_TEXT)
        return parsed.withColumn(DAMAGED_FILE, F.col("_metadata.file_path"))

    def _sound(self, parsed: DataFrame) -> DataFrame:
        return parsed.where(F.col(DAMAGED_TEXT).isNull()).drop(DAMAGED_TEXT, DAMAGED_FILE)

    def _intake(self, d: _dt.date) -> tuple[DataFrame, DataFrame | None]:
        """The sound records of snapshot ``d`` and the unreadable lines that may belong to it."""
        day = F.col(self.layout.snapshot_date)
        if self.records is not None:
            recs, damaged = self.records, self._damaged
        else:
            parsed = self._parsed(self.raw_path(d) if callable(self.raw_path) else self.raw_path)
            recs, damaged = self._sound(parsed), damaged_by_date(parsed, DAMAGED_TEXT, DAMAGED_FILE, self.layout.snapshot_date)
        if damaged is not None:
            damaged = damaged.where(day.isNull() | (day == F.lit(d)))
        return recs.where(day == F.lit(d)), damaged

    def _quarantine(self, recs: DataFrame, damaged: DataFrame | None, d: _dt.date) -> int:
        """Set aside what cannot be used; returns the number of unreadable lines."""
        if not self.quarantine_path:
            return 0 if damaged is None else damaged.count()
        no_key = F.lit(False)
        for k in self.layout.keys:
            no_key = no_key | F.col(k).isNull()
        bad = recs.where(no_key).withColumn("reason", F.lit("no_key"))
        damaged = damaged if damaged is not None else self.spark.createDataFrame([], f"{DAMAGED_TEXT} string, {DAMAGED_FILE} string")
        lines = damaged.select(DAMAGED_TEXT, DAMAGED_FILE, F.lit("unreadable").alias("reason"))
        seen = Observation(f"quarantine-{d.isoformat()}")
        bad = bad.unionByName(lines, allowMissingColumns=True).observe(seen, F.count(DAMAGED_TEXT).alias("lines"))
        bad.write.format(self.fmt).mode("overwrite").save(f"{self.quarantine_path}/run_date={d.isoformat()}")
        return seen.get["lines"]

    def _quarantine_tied(self, recs: DataFrame, stage: DataFrame, d: _dt.date) -> None:
        tied = recs.join(stage.where(TIED), list(self.layout.keys), "left_semi").select(*recs.columns, F.lit("tied").alias("reason"))
        tied.write.format(self.fmt).mode("append").save(f"{self.quarantine_path}/run_date={d.isoformat()}")

    def stage(self, d: _dt.date) -> Staged:
        """Steps 1-3: quarantine, clean and stage snapshot ``d``."""
        recs, damaged = self._intake(d)
        mark = TIED if self.on_tie == "keep" else None
        # The quarantine and the stage are independent writes; Spark runs the
        # two jobs side by side.
        with ThreadPoolExecutor(max_workers=1) as pool:
            quarantined = pool.submit(self._quarantine, recs, damaged, d)
            # Rows are counted while the stage is written, not by another job.
            seen = Observation(f"stage-{d.isoformat()}")
            clean = prepare_snapshot(recs, d, self.layout, mark).observe(
                seen,
                F.count(F.lit(1)).alias("rows"),
                F.count_if(TIED if mark else F.lit(False)).alias("tied"),
                key_sketch(self.layout).alias("keys"),
            )
            overwrite_merging_schema(clean, self.stage_path, self.fmt, bucket_by=self.layout.keys)
            lines = quarantined.result()
        if not self.allow_empty and seen.get["rows"] == 0:
            raise ValueError(f"snapshot {d} has no records; pass allow_empty=True to delete every key")
        stored = read_table(self.spark, self.stage_path, self.fmt)
        with bucketed(self.spark, self.stage_path, self.layout.keys, stored.schema, self.fmt) as rows:
            stage = (stored if rows is None else rows).where(F.col(self.layout.snapshot_date) == F.lit(d))
        if seen.get["tied"] and self.quarantine_path:
            self._quarantine_tied(recs, stage, d)
        return Staged(stage, lines, seen.get["tied"], bytes(seen.get["keys"]))

    def _live(self) -> Column:
        cur = F.coalesce(F.col(self.layout.is_current), F.lit(False))
        deleted = F.coalesce(F.col(self.layout.delete_flag), F.lit(True))
        return cur & ~deleted

    def commit_history(self, history: DataFrame, d, phase: str, keep: Sequence = ()):
        """Make ``history`` and the closed folders in ``keep`` the new state; live
        and closed versions are written apart."""
        part = F.when(self._live(), SAME).otherwise(GONE)
        folder = self._write_state(history.select(*self.layout.history, part.alias("part")))
        return self.history.commit_folders(folder, [f"part={SAME}"], [f"part={GONE}"], list(keep), d, phase)

    def rolled_back(self, first: _dt.date) -> tuple[DataFrame, list]:
        """The history as before the run of ``first``, reading only what that can change.

        A closed folder written by a run before ``first`` holds versions closed
        before it, which a rollback leaves alone; those folders are returned
        to be kept as they are.  The live folder and later folders are read
        and rolled back.
        """
        head = self.history.head()
        stable = [(p, d) for p, d in head.parts if d is not None and d < first]
        touched = [*head.base] + [p for p, d in head.parts if not (d is not None and d < first)]
        return rollback(self.history.read_parts(touched), first, self.layout), stable

    def adopt(self, location: str, as_of=None, fmt: str = "parquet") -> None:
        """Start from an existing history folder; its latest date is the last run.

        The folder is read once and split into live and closed versions, written
        in this job's own format; it stays as it is.
        """
        df = self.spark.read.format(fmt).load(location)
        if as_of is None:
            as_of = latest_run_date(df, self.layout).first()[0]
        self.commit_history(df, _as_date(as_of), ADOPTED)

    def repair(self) -> DataFrame:
        """Replace a damaged history by a sound one that later runs go on from.

        Returns the stored rows that were changed or left out.  A run that stopped
        after its deletes is completed first.
        """
        head = self.history.head()
        if head.phase == SOFT_DELETE:
            head = self._finish(head.run_date)
        stored, at = self.history.read(), new_location(self.spark, "mended")
        mended_versions(stored, self.layout).write.parquet(at)
        mended = self.spark.read.parquet(at)
        self.commit_history(mended.where("kept"), head.run_date, REPAIRED)
        return repair_report(stored, mended, self.layout)

    def run(self, run_date, phases: Iterable[str] = PHASES, skip_applied: bool = False) -> RunResult:
        """Apply snapshot ``run_date``; ``phases`` may stop after the soft deletes."""
        d = _as_date(run_date)
        phases = tuple(phases)
        table = self.history
        head = table.head()
        if head is not None and head.run_date is not None and d < head.run_date:
            if skip_applied:
                return RunResult(d, "skipped", head.base[0])
            raise ValueError(f"run {d} is before the last applied run {head.run_date}")
        if head is not None and head.run_date == d and head.phase == SOFT_DELETE:
            # All that the run writes is there; only its last record is missing.
            return RunResult(d, "resumed", self._finish(d).base[0]) if UPSERT in phases else RunResult(d, SOFT_DELETE, head.base[0])
        staged = self.stage(d)
        stage, found = staged.snapshot, {"damaged_lines": staged.damaged_lines, "tied_keys": staged.tied_keys}
        if head is None:
            first = stage.where(~F.col(TIED)) if self.on_tie == "keep" else stage
            c = self.commit_history(open_versions(first, d, self.layout), d, FIRST_LOAD)
            self._changes(None, stage, d)
            return self._report(RunResult(d, FIRST_LOAD, c.base[0], **found))
        share = self._surely_missing(head, staged.keys)
        if self.max_missing is not None and share > self.max_missing:
            return self._report(RunResult(d, REFUSED, head.base[0], **found, missing_share=share))
        keep_missing = staged.damaged_lines > 0 and not self.delete_despite_damage
        seen = Observation(f"run-{d.isoformat()}")
        with self._live_by_key(head) as before:
            versions = run_versions(before, stage, d, self.layout, keep_missing=keep_missing, seen=seen)
            folder = self._write_state(versions, self.layout.keys)
            found |= seen.get
            found["missing_share"] = share = found["missing_keys"] / max(1, found["live_keys"])
            if self.max_missing is not None and share > self.max_missing:
                return self._report(RunResult(d, REFUSED, head.base[0], **found))
            if head.run_date != d:
                self._changes(before, stage, d, keep_missing)
        head = table.commit_folders(folder, [f"part={SAME}", f"part={BEFORE}"], [f"part={GONE}"], head.parts, d, SOFT_DELETE)
        if UPSERT not in phases:
            return self._report(RunResult(d, SOFT_DELETE, head.base[0], **found))
        return self._report(RunResult(d, COMPLETE, self._finish(d).base[0], **found))

    @contextmanager
    def _live_by_key(self, head: Commit) -> Iterator[DataFrame]:
        """The live versions, dealt by key: a run leaves them so, others are shuffled."""
        # The base folders hold exactly the live versions; closed folders stay.
        stored = self.history.read_base()
        folder, parts = head.base[0].rsplit("/", 1)[0], [b.rsplit("part=", 1)[-1] for b in head.base]
        schema = T.StructType([*stored.schema, T.StructField("part", T.StringType())])
        with bucketed(self.spark, folder, self.layout.keys, schema, self.fmt, ["part"]) as rows:
            if rows is None:
                yield dealt_by_key(stored, self.layout)
            else:
                yield rows.where(F.col("part").isin(parts)).drop("part")

    def _write_state(self, versions: DataFrame, bucket_by: Sequence[str] = ()) -> str:
        """Write labelled versions and, beside them, a sketch of the keys that stay live."""
        seen = Observation()
        live = F.col("part").isin(SAME, OPENED)
        folder = self.history.write_split(versions.observe(seen, key_sketch(self.layout, live).alias("keys")), "part", SAME, bucket_by)
        write_new_file(self.spark, f"{folder}/{_LIVE_KEYS}", base64.b64encode(bytes(seen.get["keys"])).decode())
        return folder

    def _surely_missing(self, head: Commit, present: bytes) -> float:
        """A share of the live keys that the snapshot lacks at the least, from sketches alone."""
        kept = f"{head.base[0].rsplit('/', 1)[0]}/{_LIVE_KEYS}"
        if self.max_missing is None or not path_exists(self.spark, kept):
            return 0.0
        return missing_share_bound(self.spark, base64.b64decode(read_text(self.spark, kept)), present)

    def _report(self, result: RunResult) -> RunResult:
        if self.report_path:
            row = tuple(getattr(result, f) for f in T.StructType.fromDDL(REPORT_SCHEMA).fieldNames())
            self.spark.createDataFrame([row], REPORT_SCHEMA).write.format(self.fmt).mode("append").save(self.report_path)
        return result

    def _finish(self, d: _dt.date):
        """Record the state after the upserts of the run whose deletes are committed."""
        head = self.history.head()
        folder = head.base[0].rsplit("/", 1)[0]
        return self.history.commit_folders(folder, [f"part={SAME}", f"part={OPENED}"], [f"part={CHANGED}"], head.parts, d, COMPLETE)

    def _changes(self, history: DataFrame | None, stage: DataFrame, d: _dt.date, keep_missing: bool = False) -> None:
        """Write the run's change set as partition ``run_date=d``, replacing an earlier one."""
        if not self.changes_path:
            return
        if history is None:
            live = self.spark.createDataFrame([], stage.select(*self.layout.values, self.layout.row_hash).schema)
            live = live.withColumn(self.layout.start_date, F.lit(None).cast("date"))
        else:
            live = live_rows(history, self.layout)
        changes = capture_changes(live, stage, self.layout)
        if keep_missing:
            changes = changes.where(F.col("change_type") != DELETE)
        changes.write.format(self.fmt).mode("overwrite").save(f"{self.changes_path}/run_date={d.isoformat()}")

    def run_all(self, run_dates: Sequence | None = None) -> list[RunResult]:
        """Apply every run date in order, skipping those already applied.

        With several runs to make from raw files, the records are parsed once
        into a landing table partitioned by snapshot date, so each run reads
        only its own partition instead of parsing every file again.
        """
        landed = self.records is None and not callable(self.raw_path) and self.landing_path
        landed = landed and (run_dates is None or len(run_dates) > 1)
        if landed:
            self.land()
        try:
            if run_dates is None:
                run_dates = self.snapshot_dates()
            dates = sorted(_as_date(d) for d in run_dates)
            return [self.run(d, skip_applied=True) for d in dates]
        finally:
            if landed:
                # Files that arrive later are not in the landing table.
                self.records = self._damaged = None

    def land(self) -> None:
        """Parse the raw files once into a fresh landing folder and read records from it."""
        parsed = self._parsed(self.raw_path)
        folder = f"{self.landing_path}/parse-{uuid.uuid4().hex[:12]}"
        # A raw file holds few dates, so records are written where they are read:
        # that gives at most a file for each date of each raw file, and no shuffle.
        day = self.layout.snapshot_date
        parsed.write.partitionBy(day).options(**dense("parquet")).parquet(folder)
        landed = self.spark.read.parquet(folder).select(*parsed.columns)
        self.records = self._sound(landed)
        damaged_by_date(landed, DAMAGED_TEXT, DAMAGED_FILE, day).write.parquet(f"{folder}-damaged")
        self._damaged = self.spark.read.parquet(f"{folder}-damaged")

    def snapshot_dates(self) -> list[_dt.date]:
        """Distinct snapshot dates of the raw records (one small row per date)."""
        if self.records is not None:
            recs = self.records
        elif callable(self.raw_path):
            raise ValueError("raw folders are chosen per run date; pass the run dates explicitly")
        else:
            recs = self._sound(self._parsed(self.raw_path))
        rows = recs.select(self.layout.snapshot_date).distinct().collect()
        return sorted(r[0] for r in rows if r[0] is not None)

    def restate(self, arrived: DataFrame, run_dates: Sequence | None = None) -> list[RunResult]:
        """Redo the runs touched by newly arrived records.

        The earliest snapshot date among ``arrived`` is the first affected
        run; the history is rolled back to before it (versions opened since
        dropped, versions closed since reopened) and every run from that date
        on is applied again.
        """
        first = arrived.agg(F.min(self.layout.snapshot_date)).first()[0]
        if first is None:
            return []
        first = _as_date(first)
        table = self.history
        head = table.head()
        if head is not None and head.run_date is not None and first <= head.run_date:
            log = table.log()
            prev = log.where(F.col("run_date") < F.lit(first)).agg(F.max("run_date")).first()[0]
            rolled, stable = self.rolled_back(first)
            self.commit_history(rolled, prev, ROLLED_BACK, stable)
        dates = run_dates if run_dates is not None else self.snapshot_dates()
        return self.run_all([d for d in dates if _as_date(d) >= first])
