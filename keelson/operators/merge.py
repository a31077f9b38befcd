"""MERGE for tables without a transaction log: compute the next table state.

``merge`` follows SQL ``MERGE`` semantics on an equi-join: matched target rows
may be updated, unmatched source rows may be inserted, and the merge fails if two
source rows would update the same target row.  It is one full outer join, so both
sides are read and shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    *,
    target_match: Column | None = None,
    source_match: Column | None = None,
    update_source: Column | None = None,
    update_target: Column | None = None,
    update: Mapping[str, Column] | None = None,
    insert: Mapping[str, Column] | None = None,
    insert_source: Column | None = None,
) -> DataFrame:
    """Return the target after the merge.

    ``on``: equi-join columns present on both sides.
    ``target_match``/``source_match``: extra predicates on the columns of one
    side that a row must satisfy to match at all (part of the ON clause).
    ``update_source``/``update_target``: the WHEN MATCHED condition, split
    into its source-side and target-side parts.
    ``update``: column -> expression over target columns and literals.
    ``insert``: column -> expression over source columns for unmatched
    source rows (satisfying ``insert_source``); None inserts nothing.
    """
    on, update = list(on), update or {}
    given = lambda c: F.coalesce(F.lit(True) if c is None else c, F.lit(False))
    typed = lambda values: F.struct(*[v.cast(target.schema[c].dataType).alias(c) for c, v in values.items()])
    added = {c: (insert or {}).get(c, F.lit(None)) for c in target.columns}
    # Rows that may match carry 0 on both sides, the others a number of their own:
    # one more join column, which keeps them apart and spreads them like any rows.
    t = target.select(
        *on,
        F.when(given(target_match), 0).otherwise(1).alias("_role"),
        F.struct(*target.columns).alias("_t"),
        (typed(update) if update else F.lit(None)).alias("_u"),
        given(update_target).alias("_t_upd"),
    )
    s = source.select(
        *on,
        F.when(given(source_match), 0).otherwise(2).alias("_role"),
        typed(added).alias("_i"),
        (F.lit(bool(update)) & given(update_source)).alias("_s_upd"),
        (F.lit(insert is not None) & given(insert_source)).alias("_new"),
    )
    # Several source rows of a key each meet the target row; the first stands for
    # them, and the second tells whether the row would be updated twice.
    key = Window.partitionBy(*on, "_role").orderBy(F.col("_s_upd").desc())
    s = s.withColumns({"_nth": F.row_number().over(key), "_again": F.coalesce(F.lead("_s_upd").over(key), F.lit(False))})
    rows = t.join(s, [*on, "_role"], "full_outer").where(
        F.when(F.col("_t").isNull(), F.col("_new")).otherwise(F.coalesce(F.col("_nth") == 1, F.lit(True)))
    )
    hit = F.coalesce(F.col("_t_upd") & F.col("_s_upd"), F.lit(False))
    key_text = F.concat_ws(", ", *[F.col(k).cast("string") for k in on])
    fail = F.raise_error(F.concat(F.lit("merge: several source rows update one target row, key "), key_text))
    rows = rows.where(F.when(hit & F.col("_again"), fail).otherwise(F.lit(True)))

    def value(c: str) -> Column:
        after = F.when(F.col("_t").isNull(), F.col("_i")[c])
        return (after.when(hit, F.col("_u")[c]) if c in update else after).otherwise(F.col("_t")[c]).alias(c)

    return rows.select(*[value(c) for c in target.columns])
