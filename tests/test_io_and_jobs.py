"""Files, versioned tables, warehouse operations, the SCD2 job and the catalog."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.specs import validate_specs
from keelson.plans import tables as tb
from keelson.plans.scd2 import SOFT_DELETE, SnapshotJob
from keelson.plans.warehouse_jobs import delete_by_key_files, typed_load, warehouse_to_lake
from keelson.sources import files
from keelson.sources.versioned import VersionedTable
from keelson.sources.warehouse import LakeWarehouse, quote_ident
from keelson.streaming.loads import DeleteRequestStream


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


AWKWARD = ["plain", "", None, "  pad  ", "a,b", 'say "hi"', "two\nlines", "Zoë Ψ", "\\N", " "]


def test_csv_round_trip_exact_mode(spark):
    df = spark.createDataFrame(list(enumerate(AWKWARD)), "k int, v string")
    path = fresh() + "/csv"
    files.write_csv_header(df, path)
    back = files.read_csv_header(spark, path, schema="k int, v string")
    assert dict((r.k, r.v) for r in back.collect()) == dict(enumerate(AWKWARD))


def test_csv_round_trip_with_null_marker(spark):
    df = spark.createDataFrame(list(enumerate(AWKWARD)), "k int, v string")
    path = fresh() + "/csv"
    files.write_csv_header(df, path, null_value=files.CSV_NULL)
    back = dict((r.k, r.v) for r in files.read_csv_header(spark, path, schema="k int, v string", null_value=files.CSV_NULL).collect())
    want = {k: (None if v == "\\N" else v) for k, v in enumerate(AWKWARD)}
    assert back == want


def test_csv_refuses_existing_path(spark):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    path = fresh() + "/csv"
    files.write_csv_header(df, path)
    with pytest.raises(PySparkException, match="already exists|PATH_ALREADY_EXISTS"):
        files.write_csv_header(df, path)
    assert files.read_csv_header(spark, path).count() == 1


def test_partitioned_overwrite_removes_partitions_and_keeps_null(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "B")], "k int, p string")
    path = fresh() + "/t"
    files.write_partitioned(df, path, ["p"])
    files.write_partitioned(df.where("p IS NULL OR p <> 'a'"), path, ["p"])
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("p", T.StringType())])
    back = files.read_table(spark, path, schema=schema)
    assert sorted((r.k, r.p) for r in back.collect() if r.p) == [(2, "b"), (4, "B")]
    assert back.where("p IS NULL").count() == 1
    assert not os.path.exists(os.path.join(path, "p=a"))


def test_overwrite_merges_schema(spark):
    path = fresh() + "/t"
    spark.createDataFrame([(1, "v", "g")], "k int, v string, g string").write.parquet(path)
    files.overwrite_merging_schema(spark.createDataFrame([(2, "h", "x")], "k int, g string, extra string"), path)
    back = files.read_table(spark, path)
    assert back.columns == ["k", "v", "g", "extra"]
    assert [tuple(r) for r in back.collect()] == [(2, None, "h", "x")]


def test_merged_column_order_places_new_columns_after_their_predecessor():
    assert files.merged_column_order(["a", "b", "d"], ["a", "b", "c", "d"]) == ["a", "b", "c", "d"]
    assert files.merged_column_order(["k", "v"], ["x", "k"]) == ["x", "k", "v"]


def test_append_creates_then_refuses_other_schema(spark):
    path = fresh() + "/t"
    files.append(spark.createDataFrame([(1, "a")], "k bigint, v string"), path)
    files.append(spark.createDataFrame([("b", 2)], "v string, k bigint"), path)
    with pytest.raises(ValueError):
        files.append(spark.createDataFrame([(3, "c")], "k int, v string"), path)
    assert sorted(r.k for r in files.read_table(spark, path).collect()) == [1, 2]


def test_reopen_sees_later_append(spark):
    path = fresh() + "/t"
    files.append(spark.createDataFrame([(1,)], "k bigint"), path)
    first = files.read_table(spark, path).cache()
    assert first.count() == 1
    files.append(spark.createDataFrame([(2,)], "k bigint"), path)
    assert files.read_table(spark, path).count() == 2
    first.unpersist()


def test_versioned_table_commits_appends_and_drops(spark):
    t = VersionedTable(spark, fresh() + "/v")
    assert t.head() is None and not t.exists()
    t.commit(spark.createDataFrame([(1,)], "k int"), run_date=dt.date(2024, 1, 1), phase="p1")
    t.append(spark.createDataFrame([(2,)], "k int"), batch_id=7)
    assert sorted(r.k for r in t.read().collect()) == [1, 2]
    again = VersionedTable(spark, t.root)
    assert again.head().batch_id == 7 and again.head().seq == 1
    again.drop()
    assert not VersionedTable(spark, t.root).exists()


def test_failed_write_leaves_versioned_table_unchanged(spark):
    t = VersionedTable(spark, fresh() + "/v")
    t.commit(spark.createDataFrame([(1,)], "k int"))
    bad = spark.createDataFrame([(2,)], "k int").select(F.raise_error(F.lit("boom")).cast("int").alias("k"))
    with pytest.raises(Exception, match="boom"):
        t.commit(bad)
    assert [r.k for r in VersionedTable(spark, t.root).read().collect()] == [1]


from keelson.plans.estate import STAFF_SCHEMA as STAFF


def staff(spark):
    # Staff rows made up for the test.
    return spark.createDataFrame(
        [(1, "A", 30, 1.5, dt.date(2020, 1, 1), "core"), (2, "B", None, None, None, None), (3, "C", 40, 0.0, None, "r01")], STAFF
    )


def test_typed_load_quarantines_and_appends_in_table_order(spark):
    wh = LakeWarehouse(spark, fresh())
    wh.replace("staff", staff(spark))
    # Made-up feed rows, including a bad id and a name equal to the NULL marker.
    feed = spark.createDataFrame(
        [("Ann, Jr", "10", "31", "1e3", "2021-02-03", "r02"), ("\\N", "11", None, "NaN", None, None), ("Bad", "x1", "1", "1", None, None)],
        "name string, id string, age string, salary string, hire_date string, region_code string",
    )
    q = fresh() + "/q"
    typed_load(spark, feed, wh, "staff", STAFF, quarantine_path=q)
    out = {r.id: r for r in wh.read("staff").collect()}
    assert set(out) == {1, 2, 3, 10, 11}
    assert out[10].name == "Ann, Jr" and out[10].salary == 1000.0 and out[11].name == "\\N"
    assert [r.name for r in spark.read.parquet(q).collect()] == ["Bad"]


def test_failed_csv_load_leaves_table_unchanged(spark):
    wh = LakeWarehouse(spark, fresh())
    wh.replace("staff", staff(spark))
    path = fresh() + "/bad"
    spark.createDataFrame([("x", "n")], "id string, name string").write.option("header", True).csv(path)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        wh.append_csv("staff", path, STAFF)
    assert wh.read("staff").count() == 3


def test_key_file_delete_drops_staging_even_on_failure(spark):
    wh = LakeWarehouse(spark, fresh())
    wh.replace("staff", staff(spark))
    keys = spark.createDataFrame([(" 1",), ("id-3",), (None,), ("9",)], "id string")
    delete_by_key_files(spark, keys, wh, "staff", "stage")
    assert sorted(r.id for r in wh.read("staff").collect()) == [2, 3]
    assert not wh.exists("stage")
    with pytest.raises(Exception):
        delete_by_key_files(spark, keys, wh, "missing_table", "stage2")
    assert not wh.exists("stage2")


def test_warehouse_to_lake_replaces_partitions(spark):
    wh = LakeWarehouse(spark, fresh())
    wh.replace("staff", staff(spark))
    lake = fresh() + "/lake"
    files.write_partitioned(staff(spark).withColumn("region_code", F.lit("old")), lake, ["region_code"])
    out = warehouse_to_lake(spark, wh, "staff", fresh() + "/export", lake, ["region_code"])
    assert sorted((r.id, r.region_code) for r in out.collect()) == [(1, "core"), (2, None), (3, "r01")]


def test_quote_ident_doubles_quotes():
    assert quote_ident('db.my"t') == '"db"."my""t"'


def test_delete_stream_batches_are_idempotent(spark):
    wh = LakeWarehouse(spark, fresh())
    wh.replace("staff", staff(spark))
    s = DeleteRequestStream(wh, "staff", "stage")
    batch = spark.createDataFrame([("1",)], "id string")
    s.process(batch, 0)
    wh.replace("staff", wh.read("staff").unionByName(staff(spark).where("id = 1")))
    s.process(batch, 0)
    assert sorted(r.id for r in wh.read("staff").collect()) == [1, 2, 3]


REC = "snapshot_date date, emp_id bigint, first_name string, last_name string, address string, phone_number string, is_contractor boolean, dept_code string, extracted_at timestamp_ntz, source_file string"


def write_raw(spark, root, day, people):
    """JSON lines of made-up employees for one snapshot date, in a dated folder."""
    t = dt.datetime.combine(day, dt.time(3))
    df = spark.createDataFrame([(day, k, n, None, a, None, False, "D", t, "x") for k, n, a in people], REC)
    df.write.json(f"{root}/{day:%Y/%m/%d}")


def snapshot_job(spark, raw):
    root = fresh()
    return SnapshotJob(spark, raw, f"{root}/stage", f"{root}/history", quarantine_path=f"{root}/q")


def live(job):
    return sorted((r.emp_id, r.address) for r in job.history.read().where("is_current AND NOT delete_flag").collect())


def test_snapshot_job_first_load_runs_restart_and_rerun(spark):
    raw = fresh()
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    write_raw(spark, raw, d1, [(1, "a", "x"), (2, "b", "y"), (None, "n", "z")])
    write_raw(spark, raw, d2, [(1, "a", "x2"), (3, "c", "w")])
    write_raw(spark, raw, d3, [(1, "a", "x2"), (2, "b", "y"), (3, "c", "w")])
    job = snapshot_job(spark, raw)
    assert job.run(d1).status == "first_load"
    assert spark.read.parquet(job.quarantine_path).count() == 1
    job.run(d2, phases=(SOFT_DELETE,))
    assert live(job) == [(1, "x")]
    assert job.run(d2).status == "resumed"
    assert live(job) == [(1, "x2"), (3, "w")]
    before = job.history.read().count()
    job.run(d2)
    assert job.history.read().count() == before
    job.run_all()
    assert live(job) == [(1, "x2"), (2, "y"), (3, "w")]
    with pytest.raises(ValueError):
        job.run(d1)
    assert job.history.read().where("start_date > end_date").count() == 0


def test_snapshot_job_refuses_empty_snapshot(spark):
    raw = fresh()
    write_raw(spark, raw, dt.date(2024, 1, 1), [(1, "a", "x")])
    job = snapshot_job(spark, raw)
    job.run(dt.date(2024, 1, 1))
    with pytest.raises(ValueError, match="no records"):
        job.run(dt.date(2024, 2, 1))


def specs(spark, docs):
    # Table spec documents made up for the test, some deliberately broken.
    return spark.createDataFrame([(f"s{i:02d}.json", b) for i, b in enumerate(docs)], "spec_path string, body string")


def spec(db="hr", t="t", cols=(("id", "int"),), **extra):
    d = {"database_name": db, "table_name": t, "s3_location": "lake://b/x/", "columns": [{"Name": n, "Type": y} for n, y in cols]}
    d.update(extra)
    return json.dumps(d)


def test_validate_specs_first_failing_check(spark):
    docs = [
        "\ufeff" + spec(t="bom"),
        spec(t="A"),
        spec(t="a", cols=(("x", "string"),)),
        '{"database_name": "hr", "table_name": "t"',
        json.dumps({"database_name": "hr", "table_name": "m", "columns": [{"Name": "id", "Type": "int"}]}),
        spec(t="e", cols=()),
        spec(t="u", cols=(("id", "floa"),)),
        spec(t="up", cols=(("id", "INT"), ("s", "struct<a:int>"))),
        "[1, 2]",
    ]
    got = {r.spec_path: r.status for r in validate_specs(spark, specs(spark, docs)).collect()}
    assert [got[f"s{i:02d}.json"] for i in range(len(docs))] == [
        "ok", "ok", "duplicate_table", "invalid_json", "missing_field", "no_columns", "unknown_type", "ok", "invalid_json"]


def test_register_creates_once_and_keeps_description(spark):
    path = fresh() + "/files"
    staff(spark).write.parquet(path)
    cols = [(f.name, f.dataType.simpleString()) for f in STAFF.fields]
    first = tb.register(spark, "reg_db", "staff", path, cols, description="Staff files", classification="parquet")
    second = tb.register(spark, "reg_db", "staff", path, [("id", "int")])
    assert first.created and not second.created
    assert spark.table("reg_db.staff").count() == 3
    props = tb.table_properties(spark, "reg_db.staff")
    assert props["comment"] == "Staff files" and props.get("classification") == "parquet"


def test_register_specs_maps_locations_and_is_repeatable(spark):
    root = fresh()
    docs = [spec(db="Cfg_DB", t="One", cols=(("id", "INT"), ("n", "string"))), spec(db="cfg_db", t="bad", cols=(("id", "nope"),))]
    out, status = tb.register_specs(spark, specs(spark, docs), {"lake://": root + "/"})
    assert [(r.database_name, r.table_name, r.column_types) for r in out.collect()] == [("cfg_db", "one", ["int", "string"])]
    assert spark.catalog.tableExists("cfg_db.one") and not spark.catalog.tableExists("cfg_db.bad")
    again, _ = tb.register_specs(spark, specs(spark, docs), {"lake://": root + "/"})
    assert again.count() == 1


def test_discover_merges_schemas_and_recovers_new_partitions(spark):
    root = fresh() + "/crawl"
    spark.createDataFrame([(1, "01"), (2, None)], "k int, p string").write.partitionBy("p").parquet(root)
    spark.createDataFrame([(3, "x", "R03")], "k int, note string, p string").write.mode("append").partitionBy("p").parquet(root)
    tb.discover(spark, root, "crawl_db", "t")
    t = spark.table("crawl_db.t")
    assert sorted((r.k, r.p, r.note) for r in t.collect() if r.p) == [(1, "01", None), (3, "R03", "x")]
    spark.createDataFrame([(4, "r03")], "k int, p string").write.mode("append").partitionBy("p").parquet(root)
    tb.discover(spark, root, "crawl_db", "t")
    assert spark.table("crawl_db.t").count() == 4


def test_spec_documents_read_from_files(spark):
    from keelson.operators.specs import read_spec_documents

    root = fresh()
    os.makedirs(f"{root}/a/b")
    with open(f"{root}/a/b/one.json", "w", encoding="utf-8") as fh:
        fh.write("\ufeff" + spec(t="from_file"))
    docs = read_spec_documents(spark, root)
    got = validate_specs(spark, docs).collect()
    assert [(r.spec_path.endswith("a/b/one.json"), r.status) for r in got] == [(True, "ok")]


def test_history_readable_by_name_and_restated_from_a_date(spark):
    raw = fresh()
    d1, d2, d3, d4 = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
    write_raw(spark, raw, d1, [(1, "a", "x"), (2, "b", "y")])
    write_raw(spark, raw, d2, [(1, "a", "x2")])
    write_raw(spark, raw, d3, [(1, "a", "x3"), (2, "b", "y")])
    write_raw(spark, raw, d4, [(1, "a", "x3"), (2, "b", "y")])
    root = fresh()
    job = SnapshotJob(spark, raw, f"{root}/stage", f"{root}/history", table_name="hr_named.employee_history")
    job.run_all()
    assert spark.table("hr_named.employee_history").count() == job.history.read().count() == 5
    before = {p for p, _ in job.history.head().parts}
    # A late record of a made-up employee arrives for the third date.
    late = fresh()
    write_raw(spark, late, d3, [(3, "c", "z")])
    job.raw_path = [raw, late]
    job.restate(files.read_json_records(spark, late, REC))
    kept = [p for p, d in job.history.head().parts if d is not None and d < d3]
    assert kept and set(kept) <= before
    versions = sorted((r.emp_id, str(r.start_date), str(r.end_date), r.delete_flag) for r in job.history.read().collect())
    assert versions == [
        (1, "2024-01-01", "2024-02-01", False),
        (1, "2024-02-01", "2024-03-01", False),
        (1, "2024-03-01", "None", False),
        (2, "2024-01-01", "2024-02-01", True),
        (2, "2024-03-01", "None", False),
        (3, "2024-03-01", "2024-04-01", True),
    ]
    assert spark.table("hr_named.employee_history").count() == 6


def test_snapshot_without_keys_deletes_everything_when_allowed(spark):
    raw = fresh()
    write_raw(spark, raw, dt.date(2024, 1, 1), [(1, "a", "x"), (2, "b", "y")])
    write_raw(spark, raw, dt.date(2024, 2, 1), [(None, "n", "z")])
    job = snapshot_job(spark, raw)
    job.allow_empty = True
    job.run_all()
    hist = job.history.read()
    assert hist.where("is_current AND NOT delete_flag").count() == 0
    assert sorted((r.emp_id, str(r.end_date), r.delete_flag) for r in hist.collect()) == [
        (1, "2024-02-01", True), (2, "2024-02-01", True)]


def test_lake_delete_rewrites_only_folders_with_matches(spark):
    wh = LakeWarehouse(spark, fresh())
    wh.replace("staff", staff(spark))
    extra = fresh() + "/extra.csv"
    spark.createDataFrame([(7, "G", None, None, None, "r09")], STAFF).write.options(header=True).csv(extra)
    wh.append_csv("staff", extra, STAFF)
    before = wh._table("staff").head()
    wh.replace("keys", spark.createDataFrame([(7,), (99,)], "id bigint"))
    wh.delete_matching("staff", "keys", ["id"])
    after = wh._table("staff").head()
    assert before.base[0] in after.locations and len(after.locations) == 2
    assert sorted(r.id for r in wh.read("staff").collect()) == [1, 2, 3]
    wh.replace("keys", spark.createDataFrame([(99,)], "id bigint"))
    wh.delete_matching("staff", "keys", ["id"], batch_id=5)
    assert wh.last_batch("staff") == 5 and wh.read("staff").count() == 3
