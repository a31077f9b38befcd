"""Management chains, repaired histories, erasure, star schemas and crawls.  All rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from keelson.operators import checks
from keelson.operators.columns import EMPLOYEE_HISTORY_SCHEMA, EMPLOYEE_RECORD_SCHEMA
from keelson.operators.hierarchy import all_above
from keelson.operators.linkage import _first_choice, returned_under_new_id
from keelson.plans import sql
from keelson.plans.crawl import crawl_log, crawl_new_files
from keelson.plans.erasure import erase_people
from keelson.plans.scd2 import SnapshotJob
from keelson.plans.star import load_dimension, load_facts
from keelson.sources.locations import new_location
from keelson.sources.warehouse import LakeWarehouse
from tests.conftest import diff, rows_of, same_rows


def day(month, year=2024):
    return dt.date(year, month, 1)


def test_long_chains_and_circles(spark):
    line = [("a", i, i + 1) for i in range(21)]
    circle = [("b", 1, 2), ("b", 2, 3), ("b", 3, 1), ("b", 3, 3), ("b", 1, 2), ("b", None, 1), ("b", 4, None), ("b", 4, 1)]
    links = spark.createDataFrame(line + circle, "team string, low int, high int")
    want = [("a", i, j, j - i) for i in range(21) for j in range(i + 1, 22)]
    want += [("b", 1, 2, 1), ("b", 1, 3, 2), ("b", 2, 3, 1), ("b", 2, 1, 2), ("b", 3, 1, 1), ("b", 3, 2, 2), ("b", 4, 1, 1), ("b", 4, 2, 2), ("b", 4, 3, 3)]
    assert same_rows(rows_of(all_above(links, "low", "high", ["team"])), want)
    assert all_above(links.limit(0), "low", "high", ["team"]).isEmpty()


def version(emp, name, start, end=None, current=True, deleted=False, mark="old"):
    return (emp, name, None, None, None, None, mark, start, end, current, deleted)


def test_runs_go_on_from_a_repaired_history(spark):
    rows = [
        version(1, "ann", day(1), day(6), False),
        version(1, "anna", day(3)),  # overlaps the first
        version(1, "anna", day(3)),
        version(2, "bo", day(1)),
        version(2, "bo", day(4), None, True, True),  # left in April
        version(3, "cy", day(5), day(2), False),  # covers no day
    ]
    at, root = new_location(spark, "damaged"), new_location(spark, "scd2")
    spark.createDataFrame(rows, EMPLOYEE_HISTORY_SCHEMA).write.parquet(at)
    snap = [(day(7), 1, "anna", None, None, None, None, "D", dt.datetime(2024, 7, 1), "f")]
    job = SnapshotJob(spark, None, f"{root}/stage", f"{root}/history", records=spark.createDataFrame(snap, EMPLOYEE_RECORD_SCHEMA))
    job.adopt(at)
    report = {(r.emp_id, r.first_name, r.start_date): (r.changed, r.left_out) for r in job.repair().collect()}
    assert report == {(1, "ann", day(1)): (1, 0), (1, "anna", day(3)): (1, 1), (2, "bo", day(1)): (1, 0), (2, "bo", day(4)): (0, 1), (3, "cy", day(5)): (0, 1)}
    found = job.history.read()
    assert checks.history_violations(found).isEmpty()
    periods = lambda df: {(r.emp_id, r.start_date, r.end_date, r.delete_flag) for r in df.collect()}
    assert periods(found) == {(1, day(1), day(3), False), (1, day(3), None, False), (2, day(1), day(4), True)}
    assert job.repair().isEmpty()
    job.run(day(7))
    assert periods(job.history.read()) == periods(found)


def test_nobody_erased_is_left_in_any_column(spark):
    staff = spark.createDataFrame([(1, 2, "x"), (2, 9, "y"), (9, 1, "z"), (None, 9, "n"), (1, None, "x")], "emp_id long, manager_id long, _id0x string")
    staying, root = spark.createDataFrame([(1,), (2,)], "emp_id long"), new_location(spark, "erased")
    erase = lambda rows, at: erase_people(spark, {"staff": rows}, staying, at, references={"staff": ["manager_id"]}).first()
    report = erase(staff, root)
    assert (report.rows_removed, report.references_cleared) == (1, 2)
    once = spark.read.parquet(report.new_location)
    assert same_rows(rows_of(once), [(1, 2, "x"), (2, None, "y"), (None, None, "n"), (1, None, "x")])
    again = erase(once, f"{root}/again")
    assert (again.rows_removed, again.references_cleared) == (0, 0)
    assert same_rows(rows_of(spark.read.parquet(again.new_location)), rows_of(once))


def test_versions_keep_their_keys_when_loaded_again(spark):
    warehouse = LakeWarehouse(spark, new_location(spark, "warehouse"))
    first = [version(1, "ann", day(1)), version(2, "bo", day(1)), version(2, "bo", day(1))]
    later = [version(1, "ann", day(1), day(3), False), version(1, "anna", day(3), mark="new"), *first[1:]]
    keys = []
    for rows in (first, later):
        load_dimension(spark.createDataFrame(rows, EMPLOYEE_HISTORY_SCHEMA), warehouse, "people", "person_key")
        keys.append({(r.emp_id, r.start_date, r["copy"]): r.person_key for r in warehouse.read("people").collect()})
    assert len(set(keys[1].values())) == 4 and keys[0].items() <= keys[1].items()
    facts = spark.createDataFrame([(day(2), 1), (day(2), 1), (day(3), 1), (day(3), 7), (day(3), None)], "d date, emp_id long")
    load_facts(facts, "d", {"emp_id": "key"}, warehouse, "facts", "people", "person_key")
    old, new = keys[1][1, day(1), 1], keys[1][1, day(3), 1]
    want = [(day(2), 1, old), (day(2), 1, old), (day(3), 1, new), (day(3), 7, None), (day(3), None, None)]
    assert same_rows(rows_of(warehouse.read("facts")), want)


def test_crawl_opens_new_files_and_makes_up_for_a_stop(spark):
    root, log, db = new_location(spark, "grows"), new_location(spark, "log"), "crawl_" + new_location(spark, "x")[-12:]
    crawl = lambda month, table="t": crawl_new_files(spark, root, db, table, log, day(month))
    spark.range(3).coalesce(1).write.parquet(f"{root}/a b/one")
    assert (crawl(1), crawl(2)) == (1, 0)
    spark.range(2).select("id", F.lit(None).cast("string").alias("note")).coalesce(1).write.parquet(f"{root}/two")
    assert crawl(3) == 1
    assert [(r.crawled_on, r.row_count, r.new_columns) for r in crawl_log(spark, log).orderBy("crawled_on").collect()] == [(day(1), 3, ["id"]), (day(3), 2, ["note"])]
    assert spark.table(f"{db}.t").columns == ["id", "note"] and spark.table(f"{db}.t").count() == 5
    # As if a crawl had stopped after its log: the table is not there yet.
    assert crawl(4, "late") == 0
    assert dict(spark.table(f"{db}.late").dtypes) == {"id": "bigint", "note": "string"}


def taken_in_order(people):
    """Every leaver compared with every joiner, pairs taken one after the other."""
    plain = lambda v: (v or "").strip().lower()
    days = sorted({p[1] for p in people})
    at = lambda emp, d: [p[2:] for p in people if p[:2] == (emp, d)]
    spans = {emp: (min(ds), max(ds)) for emp in {p[0] for p in people} for ds in [[p[1] for p in people if p[0] == emp]]}
    pairs = []
    for a, (_, last) in spans.items():
        for b, (first, _) in spans.items():
            if last < days[-1] and first > last:
                score = max(sum(plain(x) == plain(y) != "" for x, y in zip(r, s)) for r in at(a, last) for s in at(b, first))
                pairs.append((-score, a, b, last, first))
    out, left, came = [], set(), set()
    for score, a, b, last, first in sorted(pairs):
        if score <= -2 and a not in left and b not in came:
            out.append((a, b, last, first, -score))
            left.add(a)
            came.add(b)
    return out


def test_returned_people_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    people = []
    for emp in range(60):
        traits = [draw.choice([None, " ", "a", "A ", "b", "c"]) for _ in range(4)]
        start = draw.randrange(1, 5)
        for month in range(start, draw.randrange(start, 6) + 1):
            people.append((emp, day(month), *traits))
            if draw.random() < 0.2:
                people.append((emp, day(month), draw.choice("ab"), *traits[1:]))
    recs = spark.createDataFrame(people, "who long, d date, t1 string, t2 string, t3 string, t4 string")
    got, want = rows_of(returned_under_new_id(recs, "who", "d", ["t1", "t2", "t3", "t4"])), taken_in_order(people)
    assert len(want) > 10 and same_rows(got, want), diff(got, want)
    assert returned_under_new_id(recs.limit(0), "who", "d", ["t1", "t2"]).isEmpty()


def test_people_meet_without_passing_through_the_driver(spark):
    people = spark.range(3).selectExpr("id", "DATE'2024-01-01' + CAST(id AS int) AS day", "CAST(id AS string) AS block")
    plan = _first_choice(people, people, lambda mine, other: mine == other)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
