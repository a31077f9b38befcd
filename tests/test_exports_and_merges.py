"""Overwrites that fail, tables of many appends, exact partition values, merges and spec drift."""

import json

import pytest
from pyspark.sql import functions as F

from keelson.plans.estate import STAFF_SCHEMA
from keelson.plans.tables import discover, register, register_specs, spec_drift
from keelson.plans.warehouse_jobs import archive_and_delete, upsert, warehouse_to_lake
from keelson.sources import files
from keelson.sources.versioned import MAX_APPENDED, VersionedTable
from keelson.sources.warehouse import LakeWarehouse
from tests.conftest import same_rows
from tests.test_io_and_jobs import fresh

STAFF = "id long, name string, age int, salary float, hire_date date, region_code string"


@pytest.mark.parametrize("write", [
    files.overwrite_merging_schema,
    lambda df, path: files.write_partitioned(df, path, ["p"]),
    lambda df, path: LakeWarehouse(df.sparkSession, fresh()).unload(df, path),
])
def test_failed_overwrite_keeps_the_old_rows(spark, write):
    path = fresh() + "/t"
    write(spark.createDataFrame([(1, "a")], "k int, p string"), path)
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(1).cast("int").alias("k"), F.lit("b").alias("p"))
    with pytest.raises(Exception, match="stop"):
        write(broken, path)
    assert [tuple(r) for r in files.read_table(spark, path).select("k", "p").collect()] == [(1, "a")]
    write(spark.createDataFrame([(2, "c")], "k int, p string"), path)
    assert [r.k for r in files.read_table(spark, path).collect()] == [2]


def test_many_appends_keep_few_folders_and_all_rows(spark):
    t = VersionedTable(spark, fresh() + "/v")
    for i in range(2 * MAX_APPENDED + 3):
        t.append(spark.range(i, i + 1))
    assert len(t.head().locations) < MAX_APPENDED
    assert sorted(r.id for r in VersionedTable(spark, t.root).read().collect()) == list(range(2 * MAX_APPENDED + 3))


def test_lake_export_restores_every_partition_text(spark):
    codes = ["", None, "\u0001", "\u0001\u0001", "01", "r03", "R03", " a/b=c ", "__HIVE_DEFAULT_PARTITION__"]
    wh = LakeWarehouse(spark, fresh())
    wh.replace("staff", spark.createDataFrame(list(enumerate(codes)), "id int, region_code string"))
    lake = fresh() + "/lake"
    back = warehouse_to_lake(spark, wh, "staff", fresh() + "/e", lake, ["region_code"])
    assert dict(back.select("id", "region_code").collect()) == dict(enumerate(codes))
    again = warehouse_to_lake(spark, wh, "staff", fresh() + "/e", lake, ["region_code"], mode="append")
    assert again.count() == 2 * len(codes)


def test_upsert_replaces_adds_and_quarantines(spark):
    # Staff made up for the test.
    table = [(1, "Ann", 30, 1.0, None, "a"), (1, "Ann again", 30, 1.0, None, "a"), (2, "Bea", 31, 2.0, None, "b"), (None, "Cy", 1, 1.0, None, None)]
    feed = [("007", "New", "5", "NaN", None, ""), (" +7", "New", "5", "NaN", None, ""), ("1", "Ann", None, None, None, None),
            ("2", "Bea", "x", None, None, None), ("3", "Di", "1", None, None, None), ("3", "Di", "2", None, None, None), (None, "No", None, None, None, None)]
    wh, q = LakeWarehouse(spark, fresh()), fresh() + "/q"
    wh.replace("staff", spark.createDataFrame(table, STAFF))
    raw = spark.createDataFrame(feed, ", ".join(f"{c} string" for c in STAFF_SCHEMA.fieldNames()))
    for _ in range(2):
        upsert(spark, raw, wh, "staff", STAFF_SCHEMA, "stage", q)
        got = [(r.id, r.name, r.age) for r in wh.read("staff").collect()]
        assert same_rows(got, [(1, "Ann", None), (2, "Bea", 31), (7, "New", 5), (None, "Cy", 1)])
        assert not wh.exists("stage")
    problems = spark.read.parquet(q).groupBy("problem").count().collect()
    assert dict(map(tuple, problems)) == {"invalid value": 2, "no key": 2, "contradictory": 4}


def test_archive_names_the_first_file_that_lists_a_row(spark):
    wh = LakeWarehouse(spark, fresh())
    wh.replace("staff", spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id long, name string"))
    lines = spark.sql("""SELECT * FROM VALUES ('late', '1', TIMESTAMP_NTZ'2024-01-03'), ('late', 'x', TIMESTAMP_NTZ'2024-01-01'),
        ('early', ' 1 ', TIMESTAMP_NTZ'2024-01-02'), ('early', '1', TIMESTAMP_NTZ'2024-01-01') AS t(file_name, id, received_at)""")
    archive_and_delete(lines, wh, "staff", "archive", "stage")
    assert same_rows([(r.id, r.name, r.file_name, r.deleted_at.day) for r in wh.read("archive").collect()], [(1, "a", "early", 2), (1, "b", "early", 2)])
    assert same_rows([tuple(r) for r in wh.read("staff").collect()], [(2, "c"), (None, "d")])


def test_spec_drift_lists_each_differing_column(spark):
    db = "drift_" + fresh().rsplit("-", 1)[-1].replace("_", "").lower()
    register(spark, db, "t", fresh() + "/t", [("id", "int"), ("Old", "string"), ("same", "date")])
    spec = lambda table, cols: json.dumps({"database_name": db, "table_name": table, "s3_location": fresh(), "columns": [{"Name": n, "Type": t} for n, t in cols]})
    specs = spark.createDataFrame(
        [("a", spec("T", [("ID", "BIGINT"), ("SAME", "date"), ("extra", "string")])), ("b", spec("fine", [("x", "int")])), ("c", "{")], "spec_path string, body string")
    register_specs(spark, specs)
    assert same_rows([tuple(r) for r in spec_drift(spark, specs).collect()], [
        ("a", "id", "type", "bigint", "int"), ("a", "old", "not_in_spec", None, "string"), ("a", "extra", "not_in_table", "string", None)])


def test_later_crawl_adds_columns_of_plain_folders(spark):
    root, db = fresh() + "/c", "crawl_" + fresh().rsplit("-", 1)[-1].replace("_", "").lower()
    spark.range(1).write.parquet(root)
    discover(spark, root, db, "t")
    spark.range(1, 2).withColumn("note", F.lit("n")).write.mode("append").parquet(root)
    discover(spark, root, db, "t")
    assert same_rows([tuple(r) for r in spark.table(f"{db}.t").collect()], [(0, None), (1, "n")])
