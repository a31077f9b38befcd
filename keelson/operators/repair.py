"""Mend a history that holds overlapping, contradictory or wrongly hashed versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.fingerprint import fingerprint
from keelson.operators.columns import EMPLOYEES, HistoryLayout


def mended_versions(history: DataFrame, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """One row per key and start date: the mended version, with the ``stored`` row it
    comes from and whether it is ``kept``.

    A row flagged deleted without an end opens no version: it says that its key had left
    by its start date.  Of several rows with one key and start date the one that ends
    last counts, then the smallest.  A version ends where the next one starts or its
    key left, if that is before its own end; one that then covers no day is not kept.

    Rows are reduced to one per key and day before the window, so a key whose rows
    were repeated without end costs no more there than any other.
    """
    start, end = layout.start_date, layout.end_date
    left = F.coalesce(F.col(layout.delete_flag), F.lit(False)) & F.col(end).isNull()
    # NULL sorts first: an open version ends last of all.
    choice = F.struct((-F.unix_date(end)).alias("ends"), F.struct(*layout.history).alias("stored"))
    days = history.groupBy(*layout.keys, start).agg(F.min(F.when(~left, choice))["stored"].alias("stored"), F.max(left).alias("_left"))
    later = Window.partitionBy(*layout.keys).orderBy(F.desc(start)).rowsBetween(Window.unboundedPreceding, -1)
    following = lambda there: F.last(F.when(there, F.col(start)), ignorenulls=True).over(later)
    bounded = days.withColumns({"_next": following(F.col("stored").isNotNull()), "_gone": following(F.col("_left"))}).where("stored IS NOT NULL")
    own = F.col("stored")[end]
    ended = bounded.withColumn("_end", F.least(own, "_next", "_gone"))
    deleted = (F.col("_end") == F.col("_gone")) | ((F.col("_end") == own) & F.col("stored")[layout.delete_flag])
    return ended.select(
        *layout.keys,
        *[F.col("stored")[c].alias(c) for c in layout.tracked],
        fingerprint([F.col("stored")[c] for c in layout.fingerprinted]).alias(layout.row_hash),
        start,
        F.col("_end").alias(end),
        F.col("_end").isNull().alias(layout.is_current),
        F.coalesce(deleted, F.lit(False)).alias(layout.delete_flag),
        "stored",
        (F.col("_end").isNull() | (F.col("_end") > F.col(start))).alias("kept"),
    )


def repair_report(history: DataFrame, mended: DataFrame, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """The distinct rows of ``history`` that the mended one does not hold as they were:
    how many copies were ``changed`` (at most one) and how many were ``left_out``."""
    row = F.struct(*layout.history)
    had = history.select(row.alias("r"), F.lit(1).alias("had"), F.lit(0).alias("used"), F.lit(0).alias("changed"))
    changed = F.when(row.eqNullSafe(F.col("stored")), 0).otherwise(1)
    used = mended.where("kept").select(F.col("stored").alias("r"), F.lit(0).alias("had"), F.lit(1).alias("used"), changed.alias("changed"))
    rows = had.unionByName(used).select("r.*", "had", "used", "changed")
    found = rows.groupBy(*layout.history).agg(F.sum("changed").alias("changed"), (F.sum("had") - F.sum("used")).alias("left_out"))
    return found.where("changed > 0 OR left_out > 0")
