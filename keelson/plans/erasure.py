"""Erase people from every table that names them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "table_name string, rows_removed bigint, references_cleared bigint, new_location string"


def without_others(rows: DataFrame, staying: DataFrame, person: str, references: Sequence[str] = ()) -> DataFrame:
    """``rows`` marked with ``_erased``, and with references to erased people cleared.

    ``staying`` lists the ids that may remain, once each, in its only column; so no row
    is ever multiplied, however often an id occurs.  Rows without a person stay.
    """
    (known,) = staying.columns
    found, columns = rows, list(rows.columns)
    for i, c in enumerate([person, *references]):
        ids = staying.select(F.col(known).alias(f"_id{i}"))
        found = found.join(ids, F.col(c) == F.col(f"_id{i}"), "left")
    cleared = [F.col(c).isNotNull() & F.col(f"_id{i}").isNull() for i, c in enumerate(references, 1)]
    values = {c: F.col(f"_id{i}") for i, c in enumerate(references, 1)}
    return found.select(
        *[values.get(c, F.col(c)).alias(c) for c in columns],
        (F.col(person).isNotNull() & F.col("_id0").isNull()).alias("_erased"),
        sum((c.cast("long") for c in cleared), F.lit(0)).alias("_cleared"),
    )


def erase_people(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    staying: DataFrame,
    root: str,
    person: str = "emp_id",
    references: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Write each table anew under ``root`` without the people not in ``staying``.

    ``references`` names, for each table, further columns that hold ids; an erased id
    there becomes NULL.  Returns a report with a row for each table.

    Every file under ``root/<table>`` is written by this run, so no earlier version of
    a table lies there.  The job deletes nothing: once readers have moved to the new
    location, the owner of the old one removes it with all its versions.
    """
    report = []
    for name, rows in tables.items():
        seen, at = Observation(), f"{root.rstrip('/')}/{name}"
        marked = without_others(rows, staying, person, (references or {}).get(name, ())).observe(
            seen, F.count_if("_erased").alias("removed"), F.sum(F.when(~F.col("_erased"), F.col("_cleared"))).alias("cleared")
        )
        marked.where("NOT _erased").drop("_erased", "_cleared").write.parquet(at)
        report.append((name, seen.get["removed"], seen.get["cleared"] or 0, at))
    return spark.createDataFrame(report, REPORT_SCHEMA)
