"""Repeated live rows, values that do not convert, jobs run again, shared tables."""

import datetime as dt
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators import changes as ch
from keelson.operators.columns import HistoryLayout
from keelson.operators.history import apply_snapshot, open_versions, run_versions
from keelson.operators.replay import replay_changes, replay_history
from keelson.operators.snapshot import prepare_snapshot
from keelson.operators.specs import validate_specs
from keelson.plans.estate import STAFF_SCHEMA
from keelson.plans.scd2 import SnapshotJob
from keelson.sources.files import append
from keelson.sources.versioned import VersionedTable
from keelson.sources.warehouse import LakeWarehouse
from keelson.streaming.loads import DeleteRequestStream, FeedLoadStream
from tests.test_core_operators import FEB, JAN, MAR, employees
from tests.test_io_and_jobs import fresh, write_raw
from tests.test_stream_restarts import staff


def test_each_live_row_counts_and_a_key_opens_one_version(spark):
    # Employees made up for the test.  Key 1: one equal and two changed live rows; key 2: two equal ones; key 3 left.
    now = [(1, "Ada", "Reed", "1 Elm St", None, False), (2, "Bo", "Lane", "2 Oak St", None, True)]
    old = [(1, "Ada", "Reed", a, None, False) for a in ("0 Elm St", "9 Elm St")] + [(3, "Cy", "Hart", "x", None, True)] * 2
    snap = prepare_snapshot(employees(spark, FEB, now), FEB)
    rows = [prepare_snapshot(employees(spark, JAN, [r]), JAN) for r in [*now, now[1], *old]]
    blank = spark.sql("SELECT DATE'2024-01-01' AS start_date, CAST(NULL AS DATE) AS end_date, true AS is_current, false AS delete_flag")
    live = rows[0]
    for r in rows[1:]:
        live = live.unionByName(r)
    live = live.crossJoin(blank)
    got = ch.capture_changes(ch.live_rows(live), snap).collect()
    assert sorted((r.emp_id, r.change_type, r.address) for r in got) == [
        (1, "new", "1 Elm St"), (1, "old", "0 Elm St"), (1, "old", "9 Elm St"), (3, "delete", "x"), (3, "delete", "x")]
    assert [r.emp_id for r in ch.change_post_images(live, snap).collect()] == [1]
    (both,) = ch.detect_new_or_changed(live, snap).collect()
    assert both.new_address == "1 Elm St" and both.old_address in ("0 Elm St", "9 Elm St")
    after = apply_snapshot(live, snap, FEB).collect()
    assert sum(r.start_date == FEB for r in after) == 1
    assert sorted((r.emp_id, r.delete_flag) for r in after if r.end_date == FEB) == [(1, False), (1, False), (3, True), (3, True)]


@pytest.mark.parametrize("compare", ["hash", "columns"])
def test_one_pass_over_repeated_live_rows_equals_run_by_run(spark, compare):
    # Made-up employees: every mix of equal, changed, leaving and returning keys with up to three live rows.
    layout = HistoryLayout(compare=compare)
    rng = random.Random(3)
    person = lambda k: (k, "Ada", "Reed", rng.choice(["1 Elm St", "2 Oak St"]), None, False)
    days = [FEB, MAR, dt.date(2024, 4, 1)]
    snaps = prepare_snapshot(reduce(DataFrame.unionByName, [employees(spark, d, [person(k) for k in range(40) if rng.random() < 0.8]) for d in days]))
    live = reduce(DataFrame.unionByName, [
        open_versions(prepare_snapshot(employees(spark, JAN, [person(k) for k in range(40) if rng.random() < 0.6]), JAN), JAN - dt.timedelta(n)) for n in range(3)])
    want, log = live, []
    for d in days:
        snap = snaps.where(F.col("snapshot_date") == F.lit(d))
        log += [(d, *r) for r in ch.capture_changes(ch.live_rows(want, layout), snap, layout).collect()]
        want = spark.createDataFrame(apply_snapshot(want, snap, d, layout).collect(), want.schema)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(replay_history(live, snaps, days, layout)) == rows(want)
    got = replay_changes(live, snaps, days, layout).collect()
    assert sorted(map(str, ((r[-1], *r[:-1]) for r in got))) == sorted(map(str, log))


def test_live_row_filter_reaches_the_scan(spark):
    path = fresh() + "/h"
    spark.sql("SELECT 1L AS emp_id, true AS is_current, false AS delete_flag").write.parquet(path)
    plan = ch.live_rows(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(is_current,true)" in plan


def test_only_one_json_object_is_valid(spark):
    spec = '{"database_name":"d","table_name":"t%d","s3_location":"s","columns":%s}'
    good = '[{"Name":"a","Type":"int"}]'
    bodies = {
        spec % (0, good): "ok",
        "\n\t " + spec % (1, good) + "\r\n": "ok",
        spec % (2, good) + " trailing": "invalid_json",
        spec % (3, good) + spec % (4, good): "invalid_json",
        (spec % (5, good)).replace('"', "'"): "invalid_json",
        "[" + spec % (6, good) + "]": "invalid_json",
        spec % (7, "5"): "missing_field",
        spec % (8, "[null]"): "unknown_type",
        spec % (9, '[{"Name":"a","Type":"array<DECIMAL(5,2)>"}]'): "ok",
    }
    table = spark.createDataFrame([(f"p{i}", b) for i, b in enumerate(bodies)], "spec_path string, body string")
    got = {r.spec_path: r.status for r in validate_specs(spark, table).collect()}
    assert [got[f"p{i}"] for i in range(len(bodies))] == list(bodies.values())


def test_two_streams_share_a_warehouse_table(spark):
    wh = LakeWarehouse(spark, fresh())
    wh.replace("staff", staff(spark))
    feed = spark.createDataFrame([("n", "9", "1", "1", "2020-01-01", "core")], "name string, id string, age string, salary string, hire_date string, region_code string")
    FeedLoadStream(wh, "staff", STAFF_SCHEMA, fresh() + "/q").process(feed, 0)
    deletes = DeleteRequestStream(wh, "staff", "stage")
    deletes.process(spark.createDataFrame([("1",)], "id string"), 0)
    assert sorted(r.id for r in wh.read("staff").collect()) == [2, 3, 4, 5, 6, 9]


def test_partition_text_that_looks_like_a_number_can_be_appended_twice(spark):
    path = fresh() + "/t"
    rows = spark.createDataFrame([(1, "01"), (2, "02")], "id long, code string")
    append(rows, path, partition_by=["code"])
    append(rows, path, partition_by=["code"])
    assert spark.read.schema("id long, code string").parquet(path).where("code = '01'").count() == 2
    with pytest.raises(ValueError, match="refused"):
        append(rows.selectExpr("CAST(id AS string) AS id", "code"), path, partition_by=["code"])


def test_a_reader_sees_later_commits(spark):
    at = fresh() + "/t"
    writer, reader = VersionedTable(spark, at), VersionedTable(spark, at)
    writer.commit(spark.range(1))
    assert reader.read().count() == 1
    writer.append(spark.range(2))
    assert reader.read().count() == 3


def test_a_job_reads_months_that_arrive_later_and_keeps_its_change_sets(spark):
    # Employees made up for the test.
    raw, root = fresh(), fresh()
    write_raw(spark, raw, JAN, [(1, "a", "x"), (2, "b", "y")])
    write_raw(spark, raw, FEB, [(1, "a", "x2"), (2, "b", "y")])
    job = SnapshotJob(spark, raw, f"{root}/stage", f"{root}/history", changes_path=f"{root}/changes", landing_path=f"{root}/landing")
    job.run_all()
    changes = lambda d: spark.read.parquet(f"{root}/changes/run_date={d:%Y-%m-%d}").count()
    assert changes(FEB) == 2
    job.run(FEB)
    assert changes(FEB) == 2
    write_raw(spark, raw, MAR, [(1, "a", "x2"), (2, "b", "y2")])
    job.run(MAR)
    live = job.history.read().where("is_current").collect()
    assert sorted((r.emp_id, r.address) for r in live) == [(1, "x2"), (2, "y2")]
    assert job.history.head().run_date == dt.date(2024, 3, 1)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_a_run_joins_versions_and_snapshot_without_a_shuffle(spark, fmt):
    # Employees made up for the test.
    raw, root = fresh(), fresh() + "/it's"
    for day, address in ((JAN, "x"), (FEB, "y"), (MAR, "z")):
        write_raw(spark, raw, day, [(1, "a", "x"), (2, "b", address)])
    job = SnapshotJob(spark, raw, f"{root}/stage", f"{root}/history", fmt=fmt)
    job.run(JAN)
    job.run(FEB)
    tables = spark.catalog.listTables()
    snapshot = job.stage(MAR).snapshot
    with job._live_by_key(job.history.head()) as live:
        versions = run_versions(live, snapshot, MAR)
        assert "Exchange" not in versions._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.emp_id, r.address, r.part) for r in versions.collect()) == [
            (1, "x", "same"), (2, "y", "before"), (2, "y", "changed"), (2, "z", "opened")]
    assert spark.catalog.listTables() == tables


def test_runs_without_snapshot_rows_close_everyone(spark):
    # Employees made up for the test.
    raw, root = fresh(), fresh()
    write_raw(spark, raw, JAN, [(1, "a", "x"), (2, "b", "y")])
    write_raw(spark, raw, FEB, [(None, "n", "z")])
    write_raw(spark, raw, MAR, [(2, "b", "y")])
    job = SnapshotJob(spark, raw, f"{root}/stage", f"{root}/history", allow_empty=True)
    assert [job.run(d).missing_keys for d in (JAN, FEB, MAR)] == [None, 2, 0]
    assert sorted((r.emp_id, r.is_current, r.delete_flag) for r in job.history.read().collect()) == [
        (1, False, True), (2, False, True), (2, True, False)]
