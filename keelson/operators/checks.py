"""Data checks that guard history runs and monitor snapshots.

Each check is a distributed DataFrame job: aggregations that Spark combines
on the map side, and windows only over per-key sequences bounded by the
number of run dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.fingerprint import fingerprint
from keelson.operators.columns import EMPLOYEES, HistoryLayout
from keelson.operators.replay import _index


def quarantine_keys(records: DataFrame, layout: HistoryLayout = EMPLOYEES, reason: str = "reason") -> DataFrame:
    """Records that would corrupt a run, with the reason.

    ``null_key``: a key column is NULL.  ``conflict``: another record has the
    same snapshot date and key but differs in some column (NULLs equal); every
    record of such a key is flagged, repeats included.
    """
    keys = [layout.snapshot_date, *layout.keys]
    has_null = F.lit(False)
    for k in layout.keys:
        has_null = has_null | F.col(k).isNull()
    row = F.struct(*records.columns)
    keyed = records.where(~has_null)
    conflicts = (
        keyed.groupBy(*keys)
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(*keys)
    )
    flagged = keyed.join(conflicts, keys, "left_semi").withColumn(reason, F.lit("conflict"))
    nulls = records.where(has_null).withColumn(reason, F.lit("null_key"))
    return nulls.unionByName(flagged.select(*records.columns, reason))


def drop_resends(records: DataFrame) -> DataFrame:
    """One row per distinct record: rows equal in every column count once."""
    return records.dropDuplicates()


def late_records(
    records: DataFrame,
    layout: HistoryLayout = EMPLOYEES,
    days_late: str = "days_late",
) -> DataFrame:
    """Records extracted on or after the day after their snapshot date."""
    midnight = F.col(layout.snapshot_date).cast("timestamp_ntz")
    late = records.where(F.col(layout.order_by) >= midnight + F.expr("INTERVAL 1 DAY"))
    return late.withColumn(days_late, F.timestamp_diff("DAY", midnight, F.col(layout.order_by)).cast("int"))


def history_violations(history: DataFrame, layout: HistoryLayout = EMPLOYEES, rule: str = "rule") -> DataFrame:
    """One row per (key, rule) broken by a history.

    ``multiple_live``, ``overlap`` (intersecting non-empty ranges; two copies
    of one row overlap), ``end_before_start``, ``current_with_end``,
    ``current_deleted`` and ``bad_hash`` (stored fingerprint differs from the
    content's).  Exact duplicate rows are first counted by an aggregation
    combined on the map side, so the per-key window sees each distinct
    version once however often it is repeated.
    """
    versions = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_copies"))
    s, e = F.col(layout.start_date), F.col(layout.end_date)
    cur, dl = F.col(layout.is_current), F.col(layout.delete_flag)
    w = Window.partitionBy(*layout.keys)
    ordered = w.orderBy(s, F.col(layout.end_date).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    nonempty = e.isNull() | (e > s)
    # Open ends compare as the largest date.
    end_or_max = F.coalesce(e, F.lit(date(9999, 12, 31)))
    prev_end = F.max(F.when(nonempty, end_or_max)).over(ordered)
    live = F.coalesce(cur, F.lit(False)) & ~F.coalesce(dl, F.lit(True))
    n_live = F.sum(F.when(live, F.col("_copies")).otherwise(0)).over(w)
    checks = [
        ("multiple_live", n_live > 1),
        ("overlap", nonempty & ((s < prev_end) | (F.col("_copies") > 1))),
        ("end_before_start", e < s),
        ("current_with_end", (cur & e.isNotNull()) | (~cur & e.isNull())),
        ("current_deleted", cur & dl),
        ("bad_hash", ~F.col(layout.row_hash).eqNullSafe(fingerprint(layout.fingerprinted))),
    ]
    flags = versions.select(
        *layout.keys,
        F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks])).alias("_r"),
    )
    return flags.select(*layout.keys, F.explode("_r").alias(rule)).distinct()


def snapshot_key_estimates(
    records: DataFrame,
    layout: HistoryLayout = EMPLOYEES,
    rsd: float = 0.005,
    name: str = "estimated_keys",
) -> DataFrame:
    """Approximate distinct keys per snapshot date (HyperLogLog++, relative error ``rsd``).

    Memory per date is fixed by ``rsd``, independent of the number of keys.
    """
    key = F.col(layout.keys[0]) if len(layout.keys) == 1 else F.struct(*layout.keys)
    return records.groupBy(layout.snapshot_date).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias(name)
    )


# Nominal entries of a key sketch, as a power of two.  A sketch takes up to 32 KB,
# of which the driver receives one per task.
SKETCH_BITS = 12


def key_sketch(layout: HistoryLayout = EMPLOYEES, where: Column | None = None) -> Column:
    """Aggregate: a theta sketch of the distinct keys (of rows with ``where``), fixed in size."""
    key = F.xxhash64(*layout.keys)
    return F.theta_sketch_agg(key if where is None else F.when(where, key), SKETCH_BITS)


def missing_share_bound(spark: SparkSession, live: bytes, present: bytes) -> float:
    """The least share of the keys in sketch ``live`` that sketch ``present``
    lacks, allowing for four standard errors of the estimate."""
    sides = spark.range(1).select(F.lit(live).alias("l"), F.lit(present).alias("p"))
    n, gone = sides.select(F.theta_sketch_estimate("l"), F.theta_sketch_estimate(F.theta_difference("l", "p"))).first()
    exact = n < 1 << SKETCH_BITS
    return gone / max(1, n) - (0 if exact else 4 / (1 << SKETCH_BITS) ** 0.5)


def missing_key_shares(
    records: DataFrame,
    run_dates: Sequence[date],
    layout: HistoryLayout = EMPLOYEES,
    threshold: float = 0.2,
) -> DataFrame:
    """Share of the previous snapshot's keys missing from each snapshot.

    ``blocked`` is true when the share exceeds ``threshold`` or the snapshot
    has no keys at all.  Exact: one distinct aggregation and one window over
    each key's run dates.
    """
    run_dates = sorted(run_dates)
    n = len(run_dates)
    keyed = records.where(F.col(layout.keys[0]).isNotNull())
    for k in layout.keys[1:]:
        keyed = keyed.where(F.col(k).isNotNull())
    present = keyed.select(*layout.keys, _index(run_dates, F.col(layout.snapshot_date)).alias("_idx")).distinct()
    w = Window.partitionBy(*layout.keys).orderBy("_idx")
    nxt = F.lead("_idx").over(w)
    marks = present.select(
        "_idx",
        (F.col("_idx") < n) & F.coalesce(nxt != F.col("_idx") + 1, F.lit(True)),
    ).toDF("_idx", "_missing_next")
    per_run = marks.groupBy("_idx").agg(
        F.count(F.lit(1)).alias("_keys"), F.count_if("_missing_next").alias("_lost")
    )
    spark = records.sparkSession
    runs = spark.createDataFrame([(i + 1, d) for i, d in enumerate(run_dates)], "_idx int, run_date date")
    prev = per_run.select((F.col("_idx") + 1).alias("_idx"), "_keys", "_lost")
    cur = per_run.select("_idx", F.col("_keys").alias("_now"))
    out = runs.where(F.col("_idx") > 1).join(prev, "_idx", "left").join(cur, "_idx", "left")
    keys_p = F.coalesce(F.col("_keys"), F.lit(0))
    share = F.when(keys_p > 0, F.coalesce(F.col("_lost"), F.lit(0)) / keys_p)
    empty = F.coalesce(F.col("_now"), F.lit(0)) == 0
    return out.select(
        "run_date",
        share.cast("double").alias("missing_share"),
        (empty | F.coalesce(share > threshold, F.lit(False))).alias("blocked"),
    )


def fingerprint_blind_spots(
    snapshots: DataFrame,
    run_dates: Sequence[date],
    layout: HistoryLayout = EMPLOYEES,
    run_date: str = "run_date",
) -> DataFrame:
    """Keys whose content changed between consecutive snapshots with an equal fingerprint."""
    run_dates = sorted(run_dates)
    idx = _index(run_dates, F.col(layout.snapshot_date))
    w = Window.partitionBy(*layout.keys).orderBy("_idx")
    recs = snapshots.select(*layout.values, layout.row_hash, layout.snapshot_date, idx.alias("_idx"))
    same_cols = F.lit(True)
    for c in layout.tracked:
        same_cols = same_cols & F.lag(c).over(w).eqNullSafe(F.col(c))
    marked = recs.select(
        *layout.keys,
        layout.row_hash,
        F.col(layout.snapshot_date).alias(run_date),
        (F.lag("_idx").over(w) == F.col("_idx") - 1).alias("_consec"),
        F.lag(layout.row_hash).over(w).eqNullSafe(F.col(layout.row_hash)).alias("_same_hash"),
        same_cols.alias("_same_cols"),
    )
    return marked.where(F.col("_consec") & F.col("_same_hash") & ~F.col("_same_cols")).select(
        run_date, *layout.keys, layout.row_hash
    )


def returned_after_delete(
    history: DataFrame,
    layout: HistoryLayout = EMPLOYEES,
    deleted_on: str = "deleted_on",
    returned_on: str = "returned_on",
) -> DataFrame:
    """Deleted, closed versions paired with the key's next non-deleted version."""
    w = (
        Window.partitionBy(*layout.keys)
        .orderBy(F.unix_date(layout.start_date))
        .rangeBetween(1, Window.unboundedFollowing)
    )
    nxt = F.min(F.when(~F.col(layout.delete_flag), F.col(layout.start_date))).over(w)
    # Repeated rows change no answer; dropping them bounds each key's window.
    marked = history.dropDuplicates().select(
        *layout.keys,
        F.col(layout.end_date).alias(deleted_on),
        nxt.alias(returned_on),
        (F.col(layout.delete_flag) & ~F.col(layout.is_current)).alias("_d"),
    )
    return marked.where(F.col("_d") & F.col(returned_on).isNotNull()).select(*layout.keys, deleted_on, returned_on)


def deletions_since(
    history: DataFrame,
    since,
    layout: HistoryLayout = EMPLOYEES,
    columns: Sequence[str] = ("address",),
    run_date: str = "run_date",
) -> DataFrame:
    """Versions closed because their key left on or after ``since``, with ``columns``."""
    d = F.lit(since).cast("date")
    rows = history.where(F.col(layout.delete_flag) & (F.col(layout.end_date) >= d))
    return rows.select(F.col(layout.end_date).alias(run_date), *layout.keys, *columns, layout.start_date)


def department_movements(
    records: DataFrame,
    run_dates: Sequence[date],
    layout: HistoryLayout = EMPLOYEES,
    department: str = "dept_code",
    run_date: str = "run_date",
) -> DataFrame:
    """Joiners, leavers and transfers per department between consecutive snapshots.

    For each run date after the first: ``joined`` keys present now but not in
    the previous snapshot (counted in their new department), ``left`` keys
    present before but not now (in their old department), ``moved_in`` and
    ``moved_out`` keys present in both whose department changed (NULL is a
    department of its own).  The clean snapshots give one record per key and
    date; a window over each key's run dates finds the movements, and the
    counts are a map-side combined aggregation, so a department holding a
    large share of the staff costs no more than any other.
    """
    run_dates = sorted(run_dates)
    n = len(run_dates)
    arr = F.array(*[F.lit(d).cast("date") for d in run_dates])
    idx = F.array_position(arr, F.col(layout.snapshot_date)).cast("int")
    recs = records.select(*layout.keys, F.col(department).alias("_dept"), idx.alias("_idx"))
    w = Window.partitionBy(*layout.keys).orderBy("_idx")
    steps = recs.select(
        "_idx",
        "_dept",
        F.lag("_idx").over(w).alias("_prev_idx"),
        F.lead("_idx").over(w).alias("_next_idx"),
        F.lag("_dept").over(w).alias("_prev_dept"),
    )

    def at(i):
        return F.element_at(arr, i)

    consec = F.coalesce(F.col("_prev_idx") == F.col("_idx") - 1, F.lit(False))
    leaves = (F.col("_idx") < n) & F.coalesce(F.col("_next_idx") != F.col("_idx") + 1, F.lit(True))
    moved = consec & ~F.col("_prev_dept").eqNullSafe(F.col("_dept"))

    def ev(cond, when, dept, kind):
        return F.when(cond, F.struct(when.alias("d"), dept.alias("dept"), F.lit(kind).alias("k")))

    events = steps.select(
        F.explode(
            F.array_compact(
                F.array(
                    ev((F.col("_idx") > 1) & ~consec, at(F.col("_idx")), F.col("_dept"), "joined"),
                    ev(leaves, at(F.col("_idx") + 1), F.col("_dept"), "left"),
                    ev(moved, at(F.col("_idx")), F.col("_dept"), "moved_in"),
                    ev(moved, at(F.col("_idx")), F.col("_prev_dept"), "moved_out"),
                )
            )
        ).alias("e")
    )
    kinds = ("joined", "left", "moved_in", "moved_out")
    return events.groupBy(F.col("e.d").alias(run_date), F.col("e.dept").alias(department)).agg(
        *[F.count_if(F.col("e.k") == k).cast("bigint").alias(k) for k in kinds]
    )
