"""Change capture: compare a clean snapshot with the live rows of a history.

All change outputs come from one full outer join of the live rows and the
snapshot on the business key.  Each side is shuffled once; every image is a
projection of the joined row, and ``inline`` emits the zero, one or two
images a key produces without a second join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.columns import EMPLOYEES, HistoryLayout
from keelson.operators.snapshot import TIED

OLD, NEW, DELETE = "old", "new", "delete"


def live_rows(history: DataFrame, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """Versions that are current and not deleted; NULL flags count as neither."""
    return history.where(F.col(layout.is_current) & ~F.col(layout.delete_flag))


def changed(layout: HistoryLayout, old: str = "h_", new: str = "s_") -> Column:
    """True when the new side differs from the old one under ``layout.compare``.

    ``hash`` compares the stored fingerprint with the new one; ``columns``
    compares each tracked column, NULL equal only to NULL, so values moving
    between NULL positions count as a change.
    """
    if layout.compare == "hash":
        return ~F.col(f"{old}{layout.row_hash}").eqNullSafe(F.col(f"{new}{layout.row_hash}"))
    if layout.compare == "columns":
        same = F.lit(True)
        for c in layout.tracked:
            same = same & F.col(f"{old}{c}").eqNullSafe(F.col(f"{new}{c}"))
        return ~same
    raise ValueError(f"unknown compare mode {layout.compare!r}")


def _number_live(live: DataFrame, layout: HistoryLayout) -> DataFrame:
    """Live rows with what a key's rows have in common: ``_first`` marks one of
    them, ``_least`` and ``_most`` are its extreme rows by compared content."""
    compared = [layout.row_hash] if layout.compare == "hash" else list(layout.tracked)
    rest = [c for c in [*layout.tracked, layout.row_hash] if c not in compared]
    row = F.struct(*compared, *rest)
    # One sort by key serves both windows and the join that follows.
    ordered = Window.partitionBy(*layout.keys).orderBy(row)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return live.withColumns(
        {
            "_first": F.row_number().over(ordered) == 1,
            "_least": F.first(row).over(whole),
            "_most": F.last(row).over(whole),
        }
    )


def pair(live: DataFrame, snapshot: DataFrame, layout: HistoryLayout = EMPLOYEES, how: str = "full_outer") -> DataFrame:
    """Join live rows (prefix ``h_``) and snapshot rows (prefix ``s_``) on the key.

    Adds ``_h`` and ``_s`` (the side is present), ``_changed`` (this live row
    differs) and ``_new``, true on exactly one row of every snapshot key that
    has no live row or a changed one.  ``_old`` holds a changed live row of the
    key there.  A key may have several live rows; each counts on its own.  A
    snapshot row marked as tied says only that its key is present.
    """
    cols = [*layout.tracked, layout.row_hash]
    h = _number_live(live, layout).select(
        *layout.keys,
        *[F.col(c).alias(f"h_{c}") for c in cols],
        *[F.col(c).alias(f"h_{c}") for c in (layout.start_date,) if c in live.columns],
        F.lit(True).alias("_h"),
        "_first",
        "_least",
        "_most",
    )
    clear = ~F.coalesce(F.col(TIED), F.lit(False)) if TIED in snapshot.columns else F.lit(True)
    s = snapshot.select(*layout.keys, *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_s"), clear.alias("_clear"))
    j = s.join(h, list(layout.keys), how)
    j = j.withColumn("_h", F.coalesce("_h", F.lit(False))).withColumn("_s", F.coalesce("_s", F.lit(False)))
    low, high = changed(layout, "_least."), changed(layout, "_most.")
    return j.withColumns(
        {
            "_changed": F.col("_h") & F.col("_s") & F.col("_clear") & changed(layout),
            "_new": F.col("_s") & F.col("_clear") & (~F.col("_h") | (F.col("_first") & (low | high))),
            "_old": F.when(F.col("_h") & low, F.col("_least")).when(F.col("_h"), F.col("_most")),
        }
    )


def _image(side: str, layout: HistoryLayout, delete_flag: bool) -> list[Column]:
    return [
        *[F.col(k) for k in layout.keys],
        *[F.col(f"{side}_{c}").alias(c) for c in layout.tracked],
        F.col(f"{side}_{layout.row_hash}").alias(layout.row_hash),
        F.lit(delete_flag).alias(layout.delete_flag),
    ]


def detect_new_or_changed(live: DataFrame, snapshot: DataFrame, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """Snapshot keys with no live row or a different fingerprint, both sides' values."""
    j = pair(live, snapshot, layout, how="left").where("_new")
    cols = [*layout.tracked, layout.row_hash]
    return j.select(
        *layout.keys,
        *[F.col(f"s_{c}").alias(f"new_{c}") for c in cols],
        *[F.col(f"_old.{c}").alias(f"old_{c}") for c in cols],
    )


def change_post_images(live: DataFrame, snapshot: DataFrame, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """New images: snapshot values of new and changed keys, ``delete_flag`` false."""
    j = pair(live, snapshot, layout, how="left").where("_new")
    return j.select(*_image("s", layout, False))


def change_pre_images(live: DataFrame, snapshot: DataFrame, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """Old images: live values of changed keys, ``delete_flag`` false."""
    j = pair(live, snapshot, layout, how="inner").where(F.col("_changed"))
    return j.select(*_image("h", layout, False))


def detect_deleted(live: DataFrame, snapshot: DataFrame, layout: HistoryLayout = EMPLOYEES) -> DataFrame:
    """Delete markers: live rows whose key is absent from the snapshot."""
    gone = live.join(snapshot.select(*layout.keys), list(layout.keys), "left_anti")
    return gone.select(*layout.values, layout.row_hash, F.lit(True).alias(layout.delete_flag))


def union_change_images(*parts: DataFrame) -> DataFrame:
    """Stack change images, matching columns by name whatever their order."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def capture_changes(
    live: DataFrame,
    snapshot: DataFrame,
    layout: HistoryLayout = EMPLOYEES,
    change_type: str | None = "change_type",
) -> DataFrame:
    """The whole change set from a single join.

    Changed keys give an ``old`` and a ``new`` image, new keys a ``new``
    image and vanished keys a ``delete`` marker; unchanged keys give nothing.
    Without ``change_type`` the images are told apart only by their values.
    """
    j = pair(live, snapshot, layout)
    fields = [*layout.tracked, layout.row_hash]

    def img(side: str, flag: bool, kind: str) -> Column:
        parts = [F.col(f"{side}_{c}").alias(c) for c in fields]
        parts.append(F.lit(flag).alias(layout.delete_flag))
        parts.append(F.lit(kind).alias("_kind"))
        return F.struct(*parts)

    old = F.when(F.col("_changed"), img("h", False, OLD))
    new = F.when(F.col("_new"), img("s", False, NEW))
    gone = F.when(F.col("_h") & ~F.col("_s"), img("h", True, DELETE))
    rows = j.select(*layout.keys, F.inline(F.array_compact(F.array(old, new, gone))))
    cols = [F.col(c) for c in layout.image]
    if change_type:
        cols.append(F.col("_kind").alias(change_type))
    return rows.select(*cols)
