"""Merges with repeated and returning rows, and specs that the catalog refuses.  All rows are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from keelson.operators.changes import capture_changes, live_rows
from keelson.operators.columns import EMPLOYEE_HISTORY_SCHEMA, EMPLOYEE_RECORD_SCHEMA
from keelson.operators.history import apply_snapshot
from keelson.operators.merge import merge
from keelson.operators.snapshot import prepare_snapshot
from keelson.plans.estate import soft_delete, upsert_versions
from keelson.plans.tables import register_specs, spec_drift, table_exists
from keelson.functions.fingerprint import fingerprint
from keelson.sources.locations import new_location
from tests.conftest import rows_of, same_rows

OLD, NOW = dt.date(2023, 5, 1), dt.date(2024, 1, 1)


def history(spark, rows):
    """``rows``: (id, phone, end_date, is_current, delete_flag)."""
    full = [(k, "n", None, None, p, None, None, OLD, end, cur, gone) for k, p, end, cur, gone in rows]
    return spark.createDataFrame(full, EMPLOYEE_HISTORY_SCHEMA).withColumn(
        "row_hash", fingerprint(["emp_id", "first_name", "last_name", "address", "phone_number", "is_contractor"])
    )


def test_upsert_equals_a_run_with_repeated_and_returning_rows(spark):
    stored = history(spark, [
        (1, "a", None, True, False), (1, "a", None, True, False),
        (2, "a", None, True, True),
        (3, "a", NOW, False, True),
        (4, "a", None, True, False), (4, "b", None, True, False),
        (5, "a", None, True, False), (5, "a", None, True, False),
        (6, "a", None, True, False),
        (7, "a", None, None, None),
    ])
    recs = [(NOW, k, "n", None, None, p, None, "D", dt.datetime(2024, 1, 1, 3), "f") for k, p in ((1, "z"), (2, "a"), (3, "a"), (4, "b"), (6, "a"), (7, "a"), (8, "q"))]
    snapshot = prepare_snapshot(spark.createDataFrame(recs, EMPLOYEE_RECORD_SCHEMA), NOW)
    changes = capture_changes(live_rows(stored), snapshot)
    got = upsert_versions(soft_delete(stored, changes, NOW), changes, NOW)
    want = apply_snapshot(stored, snapshot, NOW)
    assert same_rows(rows_of(got), rows_of(want))
    assert got.where("emp_id = 2").count() == 2, "a returning key opens a version beside its deleted one"


def test_merge_reads_each_side_once(spark):
    at = [new_location(spark, n) for n in ("target", "source")]
    for a in at:
        spark.range(20).withColumn("v", F.lit("x")).write.parquet(a)
    target, source = (spark.read.parquet(a) for a in at)
    out = merge(target, source.where("id > 10"), ["id"], update={"v": F.lit("y")}, insert={"id": F.col("id")})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and plan.count("FullOuter") == 1
    assert out.where("v = 'y'").count() == 9


def test_merge_inserts_every_unmatched_row_and_updates_under_a_condition(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a")], "k int, v string")
    source = spark.createDataFrame([(1, True), (1, False), (2, False), (3, True), (3, True)], "k int, up boolean")
    out = merge(target, source, ["k"], update_source=F.col("up"), update={"v": F.lit("u")}, insert={"k": F.col("k"), "v": F.lit("new")})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "u"), (1, "u"), (2, "a"), (3, "new"), (3, "new")]


def test_a_spec_that_the_catalog_refuses_fails_alone(spark):
    column = lambda n, t="int": {"Name": n, "Type": t}
    bad = {"twice": [column("a"), column("A")], "interval": [column("a", "interval")], "unnamed": [column(None)]}
    good = {"fine": [column("a")], "later": [column("b", "string")]}
    body = lambda name, cols: json.dumps({"database_name": "alone_db", "table_name": name, "s3_location": f"lake://{name}", "columns": cols})
    specs = spark.createDataFrame([(f"{n}.json", body(n, c)) for n, c in (bad | good).items()], "spec_path string, body string")
    places = {"lake://": new_location(spark, "lake") + "/"}
    for _ in range(2):
        registered, status = register_specs(spark, specs, places)
        assert sorted(r.table_name for r in registered.collect()) == sorted(good)
        problems = {r.spec_path.removesuffix(".json"): r.problem for r in status.collect()}
        assert all(problems[n] for n in bad) and not any(problems[n] for n in good)
    assert not any(table_exists(spark, "alone_db", n) for n in bad)
    assert spec_drift(spark, specs).count() == 0
