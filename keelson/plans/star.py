"""Load a star schema: a dimension with a key per version, and facts that point to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.columns import EMPLOYEES, HistoryLayout
from keelson.sources.locations import new_location
from keelson.sources.warehouse import Warehouse


def _replace(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    # The new rows are read from the table that they replace.
    spark, at = rows.sparkSession, new_location(rows.sparkSession, table)
    rows.write.parquet(at)
    warehouse.replace(table, spark.read.parquet(at))


def load_dimension(versions: DataFrame, warehouse: Warehouse, table: str, key: str, layout: HistoryLayout = EMPLOYEES) -> None:
    """Replace the dimension by ``versions``, each with a number of its own in ``key``.

    A version is known by its key, start date and fingerprint, which never change while
    its end may be set later; of several equal ones each has its own number.  A version
    loaded before keeps its number, new ones get numbers above all in use.  Numbers are
    given out in each task without counting rows first, so they have gaps.
    """
    same = [*layout.keys, layout.start_date, layout.row_hash]
    twins = Window.partitionBy(*same).orderBy(F.col(layout.end_date).asc_nulls_last(), *layout.tracked)
    rows = versions.select(*layout.history).withColumn("copy", F.row_number().over(twins))
    fresh = F.monotonically_increasing_id()
    if warehouse.exists(table):
        stored = warehouse.read(table)
        known = stored.select(*[F.col(c).alias(f"_{c}") for c in (*same, "copy")], key)
        top = stored.agg(F.max(key)).first()[0]
        equal = F.lit(True)
        for c in (*same, "copy"):
            equal = equal & F.col(c).eqNullSafe(F.col(f"_{c}"))
        rows = rows.join(known, equal, "left").drop(*[f"_{c}" for c in (*same, "copy")])
        numbered = rows.withColumn(key, F.coalesce(F.col(key), fresh + F.lit(0 if top is None else top + 1)))
    else:
        numbered = rows.withColumn(key, fresh)
    _replace(warehouse, table, numbered.select(key, *layout.history, "copy"))


def load_facts(
    facts: DataFrame, day: str, people: Mapping[str, str], warehouse: Warehouse, table: str, dimension: str, key: str, layout: HistoryLayout = EMPLOYEES
) -> None:
    """Replace the fact table by ``facts``, with the dimension key valid on ``day`` for
    each column of ids in ``people``, under the name given there; NULL if none is valid.

    If several versions are valid, the one that started last counts, then the smallest
    fingerprint.  Each id is looked up once for each day, not for each fact, so an id
    that stands in a third of the facts is as cheap to look up as any other.
    """
    (who,) = layout.keys
    asked = None
    for c in people:
        ids = facts.select(F.col(c).alias("_id"), F.col(day).alias("_day")).dropna().distinct()
        asked = ids if asked is None else asked.union(ids)
    versions = warehouse.read(dimension).select(who, layout.start_date, layout.end_date, layout.row_hash, key)
    valid = (F.col(who) == F.col("_id")) & (F.col(layout.start_date) <= F.col("_day")) & (
        F.col(layout.end_date).isNull() | (F.col(layout.end_date) > F.col("_day"))
    )
    best = F.min(F.struct((-F.unix_date(layout.start_date)).alias("since"), layout.row_hash, key))[key]
    found = asked.distinct().join(versions, valid).groupBy("_id", "_day").agg(best.alias("_key"))
    at = new_location(facts.sparkSession, "versions_by_day")
    found.write.parquet(at)
    keyed = facts
    for c, name in people.items():
        lookup = facts.sparkSession.read.parquet(at).toDF("_id", "_day", name)
        keyed = keyed.join(lookup, (F.col(c) == F.col("_id")) & (F.col(day) == F.col("_day")), "left").drop("_id", "_day")
    _replace(warehouse, table, keyed)


def facts_with_people(warehouse: Warehouse, table: str, dimension: str, key: str, people: Mapping[str, str], columns: list[str]) -> DataFrame:
    """The facts, with ``columns`` of the version behind each key, prefixed as ``people`` maps
    the key columns."""
    rows = warehouse.read(table)
    for c, prefix in people.items():
        version = warehouse.read(dimension).select(F.col(key).alias("_key"), *[F.col(v).alias(f"{prefix}_{v}") for v in columns])
        rows = rows.join(version, F.col(c) == F.col("_key"), "left").drop("_key")
    return rows
