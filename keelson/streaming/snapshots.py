"""Keep the SCD2 history, and its change feed, current as snapshot records stream in.

Records arrive in extraction order.  Each micro-batch is landed in a table
partitioned by snapshot date, and its records without a key go to the
quarantine.  A snapshot date is complete once a record extracted on a later
day has arrived; complete dates are applied in order with the batch SCD2
job.  Records that arrive for a date already applied mark the history as
stale from that date; before the next date is applied (or when the input
ends) the history is rolled back to before the earliest stale date and
every applied run from there on is made again in one pass
(``replay_history``), committed once, and those runs' change sets are
rewritten from ``replay_changes``.  Late records trickling in over many
batches thus cost one restatement per completed date, not one per batch.
The stale date is saved with each batch's progress, so a restart keeps it.
When the stream has delivered everything, ``finish`` applies the dates
still open.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.operators.replay import replay_changes, replay_history
from keelson.operators.snapshot import prepare_snapshot
from keelson.plans.scd2 import _as_date, COMPLETE, FIRST_LOAD, SnapshotJob, SOFT_DELETE
from keelson.sources.fs import exists as path_exists
from keelson.sources.fs import write_new_file


# Phases of a commit whose run date has been applied, at least in part.
APPLIED = (COMPLETE, SOFT_DELETE, FIRST_LOAD)

_PROGRESS = "batch_id long, watermark timestamp_ntz, stale_from date"


class SnapshotStream:
    """Streaming driver of a :class:`SnapshotJob` whose records come from a stream."""

    def __init__(self, job: SnapshotJob, root: str):
        self.job = job
        self.spark: SparkSession = job.spark
        self.root = root.rstrip("/")
        self.landing = f"{self.root}/landing"
        self.quarantine = job.quarantine_path
        # Keyless records are quarantined as they land, once per batch.
        self.job.quarantine_path = None
        self.job.records = None
        self._watermark: _dt.datetime | None = None
        self._stale_from: _dt.date | None = None
        self._loaded = False
        self._schema: StructType | None = None

    # -- progress -----------------------------------------------------------

    def _progress_dir(self) -> str:
        return f"{self.root}/_progress"

    def _load_progress(self) -> None:
        if self._loaded:
            return
        self._loaded = True
        if path_exists(self.spark, self._progress_dir()):
            rows = self.spark.read.schema(_PROGRESS).json(self._progress_dir())
            last = rows.orderBy(F.col("batch_id").desc()).limit(1).collect()
            if last:
                self._watermark, self._stale_from = last[0].watermark, last[0].stale_from

    def _save_progress(self, batch_id: int) -> None:
        rec = {
            "batch_id": batch_id,
            "watermark": None if self._watermark is None else self._watermark.isoformat(),
            "stale_from": None if self._stale_from is None else self._stale_from.isoformat(),
        }
        path = f"{self._progress_dir()}/{batch_id:020d}.json"
        try:
            write_new_file(self.spark, path, json.dumps(rec) + "\n")
        except Exception as e:
            # A replayed batch already recorded its progress.
            if "FileAlreadyExists" not in str(e) and "already exists" not in str(e):
                raise

    # -- batches ------------------------------------------------------------

    def _records(self) -> DataFrame:
        # Batches without records leave folders without files, which tell no schema.
        reader = self.spark.read if self._schema is None else self.spark.read.schema(self._schema)
        return reader.parquet(self.landing).drop("batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch, restate if needed, apply newly complete dates."""
        self._load_progress()
        self._schema = batch.schema
        layout = self.job.layout
        batch.write.mode("overwrite").partitionBy(layout.snapshot_date).parquet(f"{self.landing}/batch_id={batch_id}")
        if self.quarantine:
            no_key = F.lit(False)
            for k in layout.keys:
                no_key = no_key | F.col(k).isNull()
            batch.where(no_key).write.mode("overwrite").parquet(f"{self.quarantine}/batch_id={batch_id}")
        stats = batch.agg(F.max(layout.order_by).alias("w"), F.min(layout.snapshot_date).alias("first")).first()
        if stats.w is not None and (self._watermark is None or stats.w > self._watermark):
            self._watermark = stats.w
        self.job.records = self._records()
        head = self.job.history.head()
        applied = head.run_date if head is not None and head.phase in APPLIED else None
        if stats.first is not None and applied is not None and _as_date(stats.first) <= applied:
            late = batch.where(F.col(layout.snapshot_date) <= F.lit(applied))
            first_late = late.agg(F.min(layout.snapshot_date)).first()[0]
            if first_late is not None:
                first_late = _as_date(first_late)
                self._stale_from = first_late if self._stale_from is None else min(self._stale_from, first_late)
        self._apply_complete(final=False)
        self._save_progress(batch_id)

    def _restate_if_stale(self) -> None:
        if self._stale_from is None:
            return
        head = self.job.history.head()
        applied = head.run_date if head is not None and head.phase in APPLIED else None
        if applied is not None and self._stale_from <= applied:
            self._restate(self._stale_from, applied)
        self._stale_from = None

    def _restate(self, first: _dt.date, applied: _dt.date) -> None:
        layout = self.job.layout
        rolled, stable = self.job.rolled_back(first)
        dates = [d for d in self._dates() if first <= d <= applied]
        recs = self.job.records.where(F.col(layout.snapshot_date).isin(dates))
        snaps = prepare_snapshot(recs, None, layout)
        if self.job.changes_path:
            # Change sets are computed from the state before the restatement
            # is committed, then each restated run's partition is replaced.
            staged = f"{self.root}/restated-{first.isoformat()}-{applied.isoformat()}-{uuid.uuid4().hex[:8]}"
            replay_changes(rolled, snaps, dates, layout).write.partitionBy("run_date").parquet(staged)
            for d in dates:
                part = self.spark.read.parquet(staged).where(F.col("run_date") == F.lit(d)).drop("run_date")
                part.write.mode("overwrite").parquet(f"{self.job.changes_path}/run_date={d.isoformat()}")
        self.job.commit_history(replay_history(rolled, snaps, dates, layout), applied, COMPLETE, stable)

    def _dates(self) -> list[_dt.date]:
        rows = self.job.records.select(self.job.layout.snapshot_date).distinct().collect()
        return sorted(_as_date(r[0]) for r in rows if r[0] is not None)

    def _apply_complete(self, final: bool) -> None:
        if self.job.records is None:
            return
        head = self.job.history.head()
        done = head.run_date if head is not None else None
        for d in self._dates():
            if done is not None and d < done:
                continue
            if done is not None and d == done and head.phase in (COMPLETE, FIRST_LOAD):
                continue
            over = self._watermark is not None and self._watermark >= _dt.datetime.combine(d + _dt.timedelta(days=1), _dt.time())
            if over or final:
                self._restate_if_stale()
                self.job.run(d, skip_applied=True)
                head = self.job.history.head()

    def finish(self) -> None:
        """Apply every landed date not applied yet (the stream has ended)."""
        self._load_progress()
        if not path_exists(self.spark, self.landing):
            return
        self.job.records = self._records()
        self._apply_complete(final=True)
        self._restate_if_stale()

    def run(self, source: DataFrame, checkpoint: str, ended: bool = True) -> None:
        """Process everything ``source`` (a streaming DataFrame) has, then finish
        unless the stream has not ``ended`` and a later call takes what arrives next."""
        self._schema = source.schema
        q = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        if ended:
            self.finish()
