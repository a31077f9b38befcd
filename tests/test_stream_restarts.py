"""Streams stopped and started again over the same checkpoint."""

import datetime as dt
import tempfile

from keelson.plans.estate import STAFF_SCHEMA
from keelson.plans.scd2 import SnapshotJob
from keelson.sources.warehouse import LakeWarehouse
from keelson.streaming.loads import DeleteRequestStream, FeedLoadStream, run_available
from keelson.streaming.snapshots import SnapshotStream

REC = ("snapshot_date date, emp_id bigint, first_name string, last_name string, address string, "
       "phone_number string, is_contractor boolean, dept_code string, extracted_at timestamp_ntz, source_file string")


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def staff(spark):
    # Staff rows made up for the test.
    rows = [(i, f"n{i}", 30, 1.0, dt.date(2020, 1, 1), "core") for i in range(1, 7)]
    return spark.createDataFrame(rows, STAFF_SCHEMA)


def test_delete_stream_restart_neither_skips_nor_repeats(spark):
    wh = LakeWarehouse(spark, fresh())
    wh.replace("staff", staff(spark))
    inbox, ckpt = fresh() + "/in", fresh() + "/ckpt"
    schema = "file_name string, line_no int, id string"
    stream = DeleteRequestStream(wh, "staff", "stage")

    def arrive(ids):
        spark.createDataFrame([("f", i, v) for i, v in enumerate(ids)], schema).coalesce(1).write.mode("append").parquet(inbox)

    def run():
        run_available(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox), stream.process, ckpt)

    arrive(["1", " 2"])
    run()
    # Rows with a deleted id come back between runs; a replayed batch would delete them again.
    wh.replace("staff", wh.read("staff").unionByName(staff(spark).where("id = 1")))
    arrive(["x3", "4"])
    run()
    run()
    assert sorted(r.id for r in wh.read("staff").collect()) == [1, 3, 5, 6]


def test_feed_stream_loads_each_row_once_across_restarts(spark):
    wh = LakeWarehouse(spark, fresh())
    wh.replace("staff", staff(spark).limit(0))
    inbox, ckpt = fresh() + "/in", fresh() + "/ckpt"
    schema = "name string, id string, age string, salary string, hire_date string, region_code string"
    loader = FeedLoadStream(wh, "staff", STAFF_SCHEMA, fresh() + "/q")

    def arrive(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)

    def run():
        run_available(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox), loader.process, ckpt)

    arrive([("a", "1", "20", "1.5", "2020-01-01", "r1"), ("bad", "x", None, None, None, None)])
    run()
    arrive([("b", "2", None, None, None, None)])
    run()
    run()
    assert sorted(r.id for r in wh.read("staff").collect()) == [1, 2]


def test_snapshot_stream_restart_matches_one_pass(spark):
    days = [dt.date(2024, m, 1) for m in (1, 2, 3)]

    def recs(day, late_days, people):
        t = dt.datetime.combine(day, dt.time(3)) + dt.timedelta(days=late_days)
        return [(day, k, a, None, "addr", None, False, None, t, "f") for k, a in people]

    waves = [
        recs(days[0], 0, [(1, "a"), (2, "b")]),
        recs(days[1], 0, [(1, "a2")]),
        recs(days[1], 12, [(2, "b")]),  # late for the second date
        recs(days[2], 0, [(1, "a2"), (3, "c")]),
    ]
    root, inbox = fresh(), fresh() + "/in"

    def job():
        return SnapshotJob(spark, None, f"{root}/stage", f"{root}/history", quarantine_path=f"{root}/q")

    def run(j):
        SnapshotStream(j, root).run(spark.readStream.schema(REC).option("maxFilesPerTrigger", 1).parquet(inbox), f"{root}/ckpt")

    for wave in waves[:3]:
        spark.createDataFrame(wave, REC).coalesce(1).write.mode("append").parquet(inbox)
    run(job())
    spark.createDataFrame(waves[3], REC).coalesce(1).write.mode("append").parquet(inbox)
    again = job()
    run(again)
    got = sorted((r.emp_id, r.first_name, str(r.start_date), str(r.end_date), r.delete_flag) for r in again.history.read().collect())
    assert got == [
        (1, "a", "2024-01-01", "2024-02-01", False),
        (1, "a2", "2024-02-01", "None", False),
        (2, "b", "2024-01-01", "2024-03-01", True),
        (3, "c", "2024-03-01", "None", False),
    ]


def test_stale_date_and_watermark_survive_a_restart(spark):
    root = fresh()
    job = SnapshotJob(spark, None, f"{root}/stage", f"{root}/history")
    first = SnapshotStream(job, root)
    first._load_progress()
    first._watermark = dt.datetime(2024, 3, 2, 4)
    first._stale_from = dt.date(2024, 2, 1)
    first._save_progress(0)
    first._save_progress(0)  # a replayed batch records nothing new
    later = SnapshotStream(SnapshotJob(spark, None, f"{root}/stage", f"{root}/history"), root)
    later._load_progress()
    assert later._watermark == dt.datetime(2024, 3, 2, 4)
    assert later._stale_from == dt.date(2024, 2, 1)


def test_snapshot_stream_begins_with_a_batch_without_records(spark):
    # People made up for the test.
    day = dt.date(2024, 1, 1)
    people = [(day, k, "a", None, "addr", None, False, None, dt.datetime(2024, 1, 1, 3), "f") for k in (1, 2)]
    root, inbox = fresh(), fresh() + "/in"
    job = SnapshotJob(spark, None, f"{root}/stage", f"{root}/history", quarantine_path=f"{root}/q", changes_path=f"{root}/changes")
    stream = SnapshotStream(job, root)
    for ended, wave in ((False, []), (True, people)):
        spark.createDataFrame(wave, REC).coalesce(1).write.mode("append").parquet(inbox)
        stream.run(spark.readStream.schema(REC).parquet(inbox), f"{root}/ckpt", ended)
        assert (job.history.head() is not None) == ended
    assert sorted(r.emp_id for r in job.history.read().collect()) == [1, 2]
    assert spark.read.parquet(job.changes_path).count() == 2
