"""Type 2 history: initial load, one incremental run, rollback and lookups.

A run on date ``d`` compares the clean snapshot with the live versions:

* a live key absent from the snapshot is closed on ``d`` and flagged deleted;
* a live key whose content changed is closed on ``d`` and reopened;
* a key without a live version opens one on ``d``;
* rows that are not live never change.

``apply_snapshot`` does all of that with one full outer join of the live rows
and the snapshot; closed rows are passed through by a narrow filter and never
shuffled.  Validity is the half-open range ``[start_date, end_date)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keelson.functions.fingerprint import fingerprint
from keelson.operators.changes import live_rows, pair
from keelson.operators.columns import EMPLOYEES, HistoryLayout


def _day(d) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def open_versions(snapshot: DataFrame, run_date, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """Every snapshot row as an open version starting on ``run_date``.

    The fingerprint is recomputed from the content if the snapshot lacks it.
    """
    rh = F.col(layout.row_hash) if layout.row_hash in snapshot.columns else fingerprint(layout.fingerprinted)
    return snapshot.select(
        *layout.values,
        rh.alias(layout.row_hash),
        _day(run_date).alias(layout.start_date),
        F.lit(None).cast("date").alias(layout.end_date),
        F.lit(True).alias(layout.is_current),
        F.lit(False).alias(layout.delete_flag),
    )


def _not_live(history: DataFrame, layout: HistoryLayout) -> DataFrame:
    cur = F.coalesce(F.col(layout.is_current), F.lit(False))
    deleted = F.coalesce(F.col(layout.delete_flag), F.lit(True))
    return history.where(~(cur & ~deleted))


def dealt_by_key(rows: DataFrame, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """The same rows, shuffled by key for the joins and windows that follow.

    A fingerprint hardly compresses and is most of a row, so one that its row's own
    values give is left behind and computed again afterwards.
    """
    own, stored = fingerprint(layout.fingerprinted), F.col(layout.row_hash)
    other = F.when(~stored.eqNullSafe(own), F.struct(stored.alias("text")))
    dealt = rows.withColumn(layout.row_hash, other).repartition(*layout.keys)
    return dealt.withColumn(layout.row_hash, F.when(stored.isNull(), own).otherwise(stored["text"]))


# What one run does to a version: it stays; it is closed for a change (and how it
# stood before); it is closed because its key left; it is new.
SAME, BEFORE, CHANGED, GONE, OPENED = "same", "before", "changed", "gone", "opened"


def run_versions(
    live: DataFrame,
    snapshot: DataFrame,
    run_date,
    layout: HistoryLayout = EMPLOYEES,
    part: str = "part",
    keep_missing: bool = False,
    seen: Observation | None = None,
) -> DataFrame:
    """The live versions and new ones after one run, labelled in ``part``.

    One join gives both states that a run passes through: the versions after its
    deletes are ``same``, ``before`` and ``gone``, those after the whole run
    ``same``, ``changed``, ``gone`` and ``opened``.  With ``keep_missing`` a key
    absent from the snapshot stays as it is.  ``seen`` counts the ``live_keys`` and
    the ``missing_keys`` among them while the versions are written.
    """
    d = _day(run_date)
    missing = F.col("_h") & ~F.col("_s")
    gone = F.lit(False) if keep_missing else missing
    pairs = pair(live, snapshot, layout)
    if seen is not None:
        one = F.coalesce("_first", F.lit(False))
        pairs = pairs.observe(seen, F.count_if(one).alias("live_keys"), F.count_if(one & missing).alias("missing_keys"))

    def version(side: str, start: Column, label: str, end: Column | None = None, deleted: bool = False) -> Column:
        return F.struct(
            *[F.col(f"{side}_{c}").alias(c) for c in (*layout.tracked, layout.row_hash)],
            start.alias(layout.start_date),
            (F.lit(None).cast("date") if end is None else end).alias(layout.end_date),
            F.lit(end is None).alias(layout.is_current),
            F.lit(deleted).alias(layout.delete_flag),
            F.lit(label).alias(part),
        )

    since = F.col(f"h_{layout.start_date}")
    versions = F.array(
        F.when(F.col("_h") & ~gone & ~F.col("_changed"), version("h", since, SAME)),
        F.when(F.col("_changed"), version("h", since, BEFORE)),
        F.when(F.col("_changed"), version("h", since, CHANGED, d)),
        F.when(gone, version("h", since, GONE, d, deleted=True)),
        F.when(F.col("_new"), version("s", d, OPENED)),
    )
    return pairs.select(*layout.keys, F.inline(F.array_compact(versions))).select(*layout.history, part)


def apply_snapshot(history: DataFrame, snapshot: DataFrame, run_date, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """The history after one run."""
    versions = run_versions(live_rows(history, layout), snapshot, run_date, layout, "_part")
    after = versions.where(F.col("_part") != BEFORE).drop("_part")
    return _not_live(history, layout).select(*layout.history).unionByName(after)


def rollback(history: DataFrame, from_date, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """The history as it stood before the run of ``from_date``.

    Versions opened on or after ``from_date`` are dropped and versions closed
    on or after it are reopened; a history records its runs in its dates, so
    no log is needed.  Rows from before ``from_date`` stay as they are.
    """
    d = _day(from_date)
    kept = history.where(F.col(layout.start_date) < d)
    reopen = F.col(layout.end_date).isNotNull() & (F.col(layout.end_date) >= d)
    return kept.select(
        *[
            F.when(reopen, F.lit(None).cast("date")).otherwise(F.col(c)).alias(c)
            if c == layout.end_date
            else F.when(reopen, F.lit(True)).otherwise(F.col(c)).alias(c)
            if c == layout.is_current
            else F.when(reopen, F.lit(False)).otherwise(F.col(c)).alias(c)
            if c == layout.delete_flag
            else F.col(c)
            for c in history.columns
        ]
    )


def current_rows(history: DataFrame, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """Live versions: current and not deleted, rows kept as stored."""
    return history.where(F.col(layout.is_current) & ~F.col(layout.delete_flag))


def as_of(history: DataFrame, day, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """Versions valid on ``day``: ``start_date <= day < end_date`` (open end)."""
    d = _day(day)
    valid = (F.col(layout.start_date) <= d) & (F.col(layout.end_date).isNull() | (d < F.col(layout.end_date)))
    return history.where(valid)


def latest_run_date(history: DataFrame, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """One row: the latest run date recorded in the history's dates."""
    return history.agg(F.greatest(F.max(layout.start_date), F.max(layout.end_date)).alias("run_date"))


def value_changes(history: DataFrame, layout: HistoryLayout = EMPLOYEES, at: str = "changed_on") -> DataFrame:
    """Each tracked value that differs between a version and the one it gave way to.

    A version closed on a day, but not as deleted, gave way to the versions of its
    key that start on that day.  Values are given as text, NULL as NULL.
    """
    content = F.struct(*[F.col(c).cast("string").alias(c) for c in layout.tracked])
    old = history.where(~F.col(layout.delete_flag)).select(*layout.keys, F.col(layout.end_date).alias(at), content.alias("_old"))
    new = history.select(*layout.keys, F.col(layout.start_date).alias(at), content.alias("_new"))
    values = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(f"_old.{c}").alias("old_value"), F.col(f"_new.{c}").alias("new_value")) for c in layout.tracked])
    pairs = old.join(new, [*layout.keys, at]).select(*layout.keys, at, F.inline(values))
    return pairs.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def overlapping(left: DataFrame, right: DataFrame, on: list[str], layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """Pairs of versions of two histories, equal in ``on``, that share a day.

    ``valid_from`` and ``valid_to`` bound the shared period; the columns of both
    sides follow, without their own bookkeeping columns.
    """
    s, e = layout.start_date, layout.end_date
    own = (s, e, layout.row_hash, layout.is_current, layout.delete_flag)
    side = lambda df, k: df.select(*[c for c in df.columns if c not in own], F.col(s).alias(f"_from{k}"), F.col(e).alias(f"_to{k}"))
    pairs = side(left, 1).join(side(right, 2), on)
    start, end = F.greatest("_from1", "_from2"), F.least("_to1", "_to2")
    return pairs.where(end.isNull() | (start < end)).withColumns({"valid_from": start, "valid_to": end}).drop("_from1", "_to1", "_from2", "_to2")
