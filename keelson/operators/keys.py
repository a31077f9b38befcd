"""Keyed deletes: typed delete keys, matching rows and the table without them.

Deletes are joins, never ``NOT IN``: one NULL key in a ``NOT IN`` list makes
the predicate unknown for every row and empties the result.  A semi join
returns each matching target row once however often its key is listed, and
an anti join keeps every other row, NULL keys included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.parse import parse_integer


def typed_keys(
    lines: DataFrame,
    column: str = "id",
    to: T.DataType = T.LongType(),
    out: str | None = None,
) -> DataFrame:
    """Adds ``out`` (default: ``column``) holding the key as ``to``, NULL when invalid.

    A valid key is, after trimming surrounding white space, an optional sign
    and digits inside the range of ``to``.
    """
    return lines.withColumn(out or column, parse_integer(F.col(column), to))


def normalize_keys(lines: DataFrame, column: str = "id", to: T.DataType = T.LongType(), count: str = "lines") -> tuple[DataFrame, DataFrame]:
    """(one row per distinct valid key with the number of lines giving it, invalid lines)."""
    typed = lines.withColumn("_key", parse_integer(F.col(column), to))
    keys = (
        typed.where(F.col("_key").isNotNull())
        .groupBy(F.col("_key").alias(column))
        .agg(F.count(F.lit(1)).alias(count))
    )
    bad = typed.where(F.col("_key").isNull()).drop("_key")
    return keys, bad


def matching_rows(target: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Target rows whose key appears in ``keys``; each once, NULL never matches.

    Keys are deduplicated first (combined on the map side), so a key listed
    millions of times is one row on the join's build side.
    """
    return target.join(keys.select(*on).distinct(), list(on), "left_semi").select(*target.columns)


def delete_keys(target: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Target rows whose key does not appear in ``keys``; NULL keys stay."""
    k = keys.select(*on)
    for c in on:
        k = k.where(F.col(c).isNotNull())
    return target.join(k.distinct(), list(on), "left_anti").select(*target.columns)
