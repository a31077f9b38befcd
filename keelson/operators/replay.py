"""Apply many snapshot runs at once.

Running ``apply_snapshot`` once per date rewrites the history per run.  For a
backfill, a restatement or a change log over many dates, every run can be
derived in one pass instead: after each snapshot is cleaned (one map-side
combined aggregation), a key holds at most one record per run date, and the
outcome of each run for that key depends only on the key's own sequence of
records.  One shuffle on the key and windows over that bounded sequence find
where versions open and end; the history, the change set and the change counts
of every run all follow from the versions.

Run dates are numbered 1..N; the live rows of an existing history enter as
records of run 0.  A key may have several of those, and each ends on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.changes import DELETE, NEW, OLD, live_rows
from keelson.operators.columns import EMPLOYEES, HistoryLayout


def _dates_array(run_dates: Sequence[date]) -> Column:
    return F.array(*[F.lit(d).cast("date") for d in run_dates])


def _index(run_dates: Sequence[date], c: Column) -> Column:
    return F.array_position(_dates_array(run_dates), c).cast("int")


def _records(
    history: DataFrame | None,
    snapshots: DataFrame,
    run_dates: Sequence[date],
    layout: HistoryLayout,
) -> DataFrame:
    cols = [*layout.values, layout.row_hash]
    snap = snapshots.where(F.col(layout.snapshot_date).isin(list(run_dates))).select(
        *cols,
        _index(run_dates, F.col(layout.snapshot_date)).alias("_idx"),
        F.col(layout.snapshot_date).alias(layout.start_date),
    )
    if history is None:
        return snap
    live = live_rows(history, layout).select(*cols, F.lit(0).alias("_idx"), F.col(layout.start_date))
    return live.unionByName(snap)


def _walk(records: DataFrame, n_runs: int | Column, layout: HistoryLayout) -> DataFrame:
    """Records with what happens to them in ``n_runs`` runs.

    ``_open``: the record opens a version (every live row of run 0 is one).
    ``_known``: the key was there on the run before.  ``_end``: the run that ends
    the version, if any, and ``_gone``: it does so because the key left.
    """
    compared = [layout.row_hash] if layout.compare == "hash" else list(layout.tracked)
    content = F.struct(*compared)
    w = Window.partitionBy(*layout.keys).orderBy("_idx")
    before, after = w.rangeBetween(-1, -1), w.rangeBetween(1, 1)
    repeated = F.lag("_idx").over(w).eqNullSafe(F.col("_idx"))
    several = F.raise_error(F.lit("several records for one key and run"))
    unchanged = F.min(content).over(before).eqNullSafe(content) & F.max(content).over(before).eqNullSafe(content)
    steps = records.select(
        "*",
        repeated.alias("_again"),
        (F.count(F.lit(1)).over(before) > 0).alias("_known"),
        ((F.col("_idx") == 0) | ~unchanged).alias("_open"),
        F.when(F.count(F.lit(1)).over(after) == 0, "gone").when(~F.min(content).over(after).eqNullSafe(content), "changed").alias("_stop"),
    ).where(F.when(F.col("_again") & (F.col("_idx") > 0), several).otherwise(F.lit(True)))
    # A version that its own record does not end lasts as long as the next ones of the same content.
    later = w.rangeBetween(1, Window.unboundedFollowing)
    own = F.when(F.col("_stop").isNotNull(), F.struct(F.col("_idx").alias("i"), F.col("_stop").alias("why")))
    ended = steps.withColumn("_last", F.coalesce(own, F.first(own, ignorenulls=True).over(later)))
    ends = F.col("_last.i") < n_runs
    return ended.select(
        "*", F.when(ends, F.col("_last.i") + 1).alias("_end"), (ends & (F.col("_last.why") == "gone")).alias("_gone")
    )


def replay_history(
    history: DataFrame | None,
    snapshots: DataFrame,
    run_dates: Sequence[date],
    layout: HistoryLayout = EMPLOYEES,
) -> DataFrame:
    """The history after applying every run date in order.

    ``snapshots`` holds clean snapshots (one row per snapshot date and key,
    with the fingerprint), e.g. from ``prepare_snapshot(records)``.  With no
    history, the first run date is the initial load.
    """
    run_dates = sorted(run_dates)
    n = len(run_dates)
    steps = _walk(_records(history, snapshots, run_dates, layout), n, layout)
    end = F.when(F.col("_end").isNotNull(), F.element_at(_dates_array(run_dates), F.col("_end")))
    versions = steps.where("_open").select(
        *layout.values,
        layout.row_hash,
        layout.start_date,
        end.alias(layout.end_date),
        end.isNull().alias(layout.is_current),
        F.col("_gone").alias(layout.delete_flag),
    )
    if history is None:
        return versions.select(*layout.history)
    cur = F.coalesce(F.col(layout.is_current), F.lit(False))
    deleted = F.coalesce(F.col(layout.delete_flag), F.lit(True))
    rest = history.where(~(cur & ~deleted)).select(*layout.history)
    return rest.unionByName(versions.select(*layout.history))


def replay_changes(
    history: DataFrame | None,
    snapshots: DataFrame,
    run_dates: Sequence[date],
    layout: HistoryLayout = EMPLOYEES,
    run_date: str = "run_date",
    change_type: str = "change_type",
) -> DataFrame:
    """The change set of every run, labelled with its run date and change type."""
    run_dates = sorted(run_dates)
    n = len(run_dates)
    steps = _walk(_records(history, snapshots, run_dates, layout), n, layout)
    fields = [*layout.tracked, layout.row_hash]

    def image(flag: bool, kind: str, run: str) -> Column:
        at = F.element_at(_dates_array(run_dates), F.col(run))
        return F.struct(*fields, F.lit(flag).alias(layout.delete_flag), F.lit(kind).alias(change_type), at.alias(run_date))

    new = F.when(F.col("_idx") >= 1, image(False, NEW, "_idx"))
    old = F.when(F.col("_end").isNotNull() & ~F.col("_gone"), image(False, OLD, "_end"))
    gone = F.when(F.col("_gone"), image(True, DELETE, "_end"))
    rows = steps.where("_open").select(*layout.keys, F.inline(F.array_compact(F.array(new, old, gone))))
    return rows.select(*layout.image, change_type, run_date)


def replay_counts(
    history: DataFrame | None,
    snapshots: DataFrame,
    run_dates: Sequence[date],
    layout: HistoryLayout = EMPLOYEES,
) -> DataFrame:
    """Inserted, updated, deleted and unchanged keys of every run."""
    run_dates = sorted(run_dates)
    n = len(run_dates)
    steps = _walk(_records(history, snapshots, run_dates, layout), n, layout)
    is_run = F.col("_idx") >= 1
    event = lambda run, kind: F.struct(run.alias("i"), F.lit(kind).alias("k"))
    leaves = (F.col("_stop") == "gone") & (F.col("_idx") < n) & ~F.col("_again")
    events = steps.select(
        F.explode(
            F.array_compact(
                F.array(
                    F.when(is_run & F.col("_open") & ~F.col("_known"), event(F.col("_idx"), "inserted")),
                    F.when(is_run & F.col("_open") & F.col("_known"), event(F.col("_idx"), "updated")),
                    F.when(is_run & ~F.col("_open"), event(F.col("_idx"), "unchanged")),
                    F.when(leaves, event(F.col("_idx") + 1, "deleted")),
                )
            )
        ).alias("e")
    )
    counts = events.groupBy(F.col("e.i").alias("i")).agg(
        *[F.count_if(F.col("e.k") == k).alias(k) for k in ("inserted", "updated", "deleted", "unchanged")]
    )
    spark = snapshots.sparkSession
    runs = spark.createDataFrame([(i + 1, d) for i, d in enumerate(run_dates)], "i int, run_date date")
    return (
        runs.join(counts, "i", "left")
        .select(
            "run_date",
            *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("inserted", "updated", "deleted", "unchanged")],
        )
    )
