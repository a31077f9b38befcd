"""Turn raw snapshot records into one clean row per key.

A raw snapshot may hold exact resends, late records and several differing
records for a key.  The clean snapshot keeps one record per key: identical
records count once and, among differing ones, the latest by the ordering
column wins.  Two differing records with the same latest ordering value make
the key ambiguous: that fails the run or, if asked for, only marks the key.

Everything here is one aggregation on the key, by sorting, which Spark combines
on the map side before shuffling, so a key repeated millions of times (a resend
storm) costs no more than a handful of rows in the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.fingerprint import fingerprint
from keelson.operators.columns import EMPLOYEES, HistoryLayout

# Set on a clean record that stands for differing records of equal rank.
TIED = "tied"

_EPOCH_NTZ = _dt.datetime(1970, 1, 1)


def _order_value(df: DataFrame, name: str) -> Column:
    """A numeric image of an ordering column, so it can be negated."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), c)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long")
    if isinstance(dtype, T.NumericType):
        return c
    raise TypeError(f"cannot order records by {name} of type {dtype.simpleString()}")


def snapshot_records(records: DataFrame, run_date, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """Records of one snapshot date with every key column set."""
    day = F.lit(run_date).cast("date") if not isinstance(run_date, Column) else run_date
    cond = F.col(layout.snapshot_date) == day
    for k in layout.keys:
        cond = cond & F.col(k).isNotNull()
    return records.where(cond)


def latest_per_key(
    records: DataFrame,
    keys: Sequence[str],
    order_by: str,
    message: str = "conflicting records share the latest ordering value",
    mark: str | None = None,
) -> DataFrame:
    """One row per key: the record with the greatest ``order_by``.

    Identical records collapse.  If two differing records share the greatest
    ``order_by`` the result raises when evaluated, naming the key; with ``mark``,
    one of them is kept and a boolean column of that name tells.
    """
    others = [c for c in records.columns if c not in keys]
    row = F.struct(*others)
    o = _order_value(records, order_by)
    # The greatest (order, row) and the least row at the greatest order; a
    # NULL order value ranks below every other value on both sides.
    hi = F.max(F.struct(o.isNotNull().alias("n"), o.alias("o"), row.alias("r"))).alias("_hi")
    lo = F.min(F.struct(o.isNull().alias("n"), (-o).alias("o"), row.alias("r"))).alias("_lo")
    agg = records.groupBy(*keys).agg(hi, lo)
    tie = ~F.col("_hi.r").eqNullSafe(F.col("_lo.r"))
    key_text = F.concat_ws(", ", *[F.col(k).cast("string") for k in keys])
    # A filter that raises on a tie: it is never pruned away, and unlike a
    # rewritten key column it keeps the aggregation's partitioning on the
    # key, so a following join or window on the key needs no new shuffle.
    guard = F.when(tie, F.raise_error(F.concat(F.lit(message + ": key "), key_text))).otherwise(F.lit(True))
    out = [F.col(k) for k in keys] + [F.col(f"_hi.r.{c}").alias(c) for c in others]
    if mark:
        return agg.select(*out, tie.alias(mark)).select(*records.columns, mark)
    return agg.where(guard).select(*out).select(*records.columns)


def prepare_snapshot(
    records: DataFrame,
    run_date=None,
    layout: HistoryLayout = EMPLOYEES,
    mark: str | None = None,
) -> DataFrame:
    """Clean snapshot with its fingerprint as ``layout.row_hash``.

    With ``run_date`` the records of that date are taken; without it every
    date is cleaned at once, keyed by snapshot date and business key.  With
    ``mark`` an ambiguous key is marked in that column instead of failing.
    """
    if run_date is not None:
        recs = snapshot_records(records, run_date, layout)
        keys = list(layout.keys)
    else:
        cond = F.lit(True)
        for k in layout.keys:
            cond = cond & F.col(k).isNotNull()
        recs = records.where(cond)
        keys = [layout.snapshot_date, *layout.keys]
    clean = latest_per_key(recs, keys, layout.order_by, mark=mark)
    return clean.withColumn(layout.row_hash, fingerprint(layout.fingerprinted))


def damaged_by_date(records: DataFrame, text: str, file: str, day: str) -> DataFrame:
    """``(day, file, text)``: the unreadable lines of each snapshot date.

    ``text`` holds the line of an unreadable record and is NULL for sound ones.
    A line belongs to the date it still shows, else to every date that sound
    lines of its file have; in a file without any, ``day`` is NULL, and the line
    may belong to any snapshot.
    """
    shown = F.regexp_extract(text, f'"{day}"\\s*:\\s*"(\\d{{4}}-\\d\\d-\\d\\d)', 1).try_cast("date")
    lines = records.where(F.col(text).isNotNull()).select(F.coalesce(F.col(day), shown).alias(day), file, text)
    dates = records.where(F.col(text).isNull() & F.col(day).isNotNull()).select(file, day).distinct()
    undated = lines.where(F.col(day).isNull()).drop(day).join(dates, file, "left")
    return lines.where(F.col(day).isNotNull()).unionByName(undated)
