"""Two time axes, headcounts, proposed types and file layouts against plain readings.  All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from keelson.operators.columns import EMPLOYEES
from keelson.operators.replay import replay_history
from keelson.operators.snapshot import prepare_snapshot
from keelson.operators.specs import propose_columns
from keelson.plans import estate
from keelson.sources.files import write_tiled
from keelson.sources.locations import new_location
from tests.conftest import diff, rows_of, same_rows, sf_dir

DAY = dt.timedelta(days=1)


def as_known(spark, found, k):
    rows = found.where((F.col("known_from") <= F.lit(k)) & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(k))))
    return rows_of(rows.select(*EMPLOYEES.values, "delete_flag", "valid_from", "valid_to"))


def test_every_earlier_report_can_be_repeated(spark):
    recs = estate.table(spark, sf_dir("sf0.001"), "emp_snapshots")
    found = estate.history_two_time_axes(spark, sf_dir("sf0.001")).cache()
    days = sorted(r[0] for r in recs.select(F.to_date("extracted_at")).distinct().collect())
    for k in [days[0] - DAY, days[0], *days[3::25], days[-1] + 400 * DAY]:
        by_then = recs.where(F.to_date("extracted_at") <= F.lit(k))
        dates = estate.run_dates(by_then)
        want = replay_history(None, prepare_snapshot(by_then), dates) if dates else None
        want = rows_of(want.select(*EMPLOYEES.values, "delete_flag", "start_date", "end_date")) if dates else []
        got = as_known(spark, found, k)
        assert same_rows(got, want), (k, diff(got, want))
    assert found.groupBy("emp_id", "valid_from", "known_from").count().where("count > 1").isEmpty()


def test_narrowest_types_of_text_columns(spark):
    rows = [(str(i), str(i + 2**40), f" {i}.5 ", f"2024-01-{i % 28 + 1:02d}T03:00", "x" if i < 2 else str(i), None, "" if i < 3 else "7", "NaN") for i in range(20)]
    table = spark.createDataFrame(rows, "a string, `b.c` string, d string, e string, f string, g string, h string, i string")
    got = [tuple(r) for r in propose_columns(table).collect()]
    kinds = [("a", "int", 1.0), ("b.c", "bigint", 1.0), ("d", "double", 1.0), ("e", "date", 1.0), ("f", "int", 0.9), ("g", "string", None), ("h", "string", 1.0), ("i", "double", 1.0)]
    assert got == [(k + 1, *c) for k, c in enumerate(kinds)]
    spec = {r.column_name: r.column_type for r in estate.table_spec_from_feed(spark, sf_dir()).collect()}
    assert spec["name"] == "string" and list(spec) == ["name", "id", "age", "salary", "hire_date", "region_code"]


@pytest.mark.parametrize("source", ["staff", "sorted", "few"])
def test_either_filter_needs_few_files(spark, source):
    if source == "staff":
        table = estate.table(spark, sf_dir("sf0.1"), "staff_table")
    else:
        table = spark.range(5000 if source == "sorted" else 100).selectExpr("nullif(id div 2, 7) AS id", "date_add(DATE '2000-01-01', cast(id div 20 AS int)) AS hire_date")
    at = new_location(spark, "tiles")
    write_tiled(table, at, "id", "hire_date")
    stored = spark.read.parquet(at)
    assert same_rows(rows_of(stored.groupBy(*table.columns).count()), rows_of(table.groupBy(*table.columns).count()))
    total = table.count()
    files = stored.groupBy(F.col("_metadata.file_name")).agg(
        F.count("*").alias("n"), F.min("id").alias("a"), F.max("id").alias("b"), F.min("hire_date").alias("c"), F.max("hire_date").alias("d")
    ).collect()
    assert len(files) <= 100 and max(f.n for f in files) <= max(1, 0.05 * total)
    for column, low, high in (("id", "a", "b"), ("hire_date", "c", "d")):
        rare = table.where(F.col(column).isNotNull()).groupBy(column).count().where((F.col("count") <= 0.01 * total) | (F.col("count") == 1))
        for r in rare.collect():
            assert sum(f[low] is not None and f[low] <= r[0] <= f[high] for f in files) <= 0.25 * len(files)
