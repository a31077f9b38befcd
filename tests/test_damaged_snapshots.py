"""Damaged lines, incomplete deliveries and ambiguous keys never mark people as gone.

All records are made up for the tests; some lines are cut off on purpose.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from keelson.operators.checks import key_sketch, missing_share_bound
from keelson.plans.scd2 import COMPLETE, REFUSED, SnapshotJob

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def line(day, key, phone="1", at="T03:00:00"):
    return json.dumps({"snapshot_date": day.isoformat(), "emp_id": key, "first_name": f"n{key}", "phone_number": phone, "extracted_at": day.isoformat() + at})


def deliver(tmp_path, day, lines):
    folder = tmp_path / "raw" / day.isoformat()
    folder.mkdir(parents=True)
    (folder / "part.json").write_text("\n".join(lines) + "\n")


def job(spark, tmp_path, **settings):
    at = lambda name: str(tmp_path / name)
    return SnapshotJob(spark, at("raw"), at("stage"), at("history"), quarantine_path=at("q"), report_path=at("report"), **settings)


def live(j):
    return sorted(r.emp_id for r in j.history.read().where("is_current AND NOT delete_flag").collect())


@pytest.mark.parametrize("landing", [False, True])
@pytest.mark.parametrize("cut", [70, 10])
def test_a_damaged_line_is_kept_and_deletes_nobody(spark, tmp_path, landing, cut):
    deliver(tmp_path, D1, [line(D1, k) for k in range(1, 6)])
    deliver(tmp_path, D2, [line(D2, 1, phone="2"), line(D2, 2), line(D2, 3)[:cut], line(D2, 9)])
    deliver(tmp_path, D3, [line(D3, k) for k in (1, 2, 3, 9)])
    j = job(spark, tmp_path, landing_path=str(tmp_path / "landing") if landing else None)
    runs = j.run_all([D1, D2])
    assert [r.damaged_lines for r in runs] == [0, 1]
    assert live(j) == [1, 2, 3, 4, 5, 9]
    assert j.history.read().where("emp_id = 1").count() == 2, "changes are still applied"
    kept = spark.read.parquet(f"{j.quarantine_path}/run_date=2024-02-01").where("reason = 'unreadable'").collect()
    assert [r.damaged_text for r in kept] == [line(D2, 3)[:cut]]
    assert kept[0].damaged_file.endswith("2024-02-01/part.json")
    j.run(D3)
    assert live(j) == [1, 2, 3, 9], "the next sound snapshot closes who really left"


def test_damage_can_be_overruled(spark, tmp_path):
    deliver(tmp_path, D1, [line(D1, k) for k in range(1, 6)])
    deliver(tmp_path, D2, [line(D2, 1), line(D2, 2)[:60]])
    j = job(spark, tmp_path, delete_despite_damage=True)
    j.run_all([D1, D2])
    assert live(j) == [1]


@pytest.mark.parametrize("people", [10, 30_000])
def test_an_incomplete_delivery_is_refused_and_later_runs_go_on(spark, tmp_path, people):
    deliver(tmp_path, D1, [line(D1, k) for k in range(people)])
    deliver(tmp_path, D2, [line(D2, k, phone="2") for k in range(people) if k % 2])
    deliver(tmp_path, D3, [line(D3, k) for k in range(people) if k % 10])
    j = job(spark, tmp_path, max_missing=0.2)
    before = None
    for day, status in ((D1, "first_load"), (D2, REFUSED), (D3, COMPLETE)):
        got = j.run(day)
        assert got.status == status
        if day == D1:
            before = j.history.read().count(), j.history.head()
        if day == D2:
            assert (j.history.read().count(), j.history.head()) == before
            assert got.missing_share == pytest.approx(0.5, abs=0.1)
    assert got.missing_keys == people / 10 and got.live_keys == people
    assert len(live(j)) == people * 0.9
    report = {r.run_date: r.status for r in spark.read.parquet(j.report_path).collect()}
    assert report == {D1: "first_load", D2: REFUSED, D3: COMPLETE}


def test_sketches_bound_the_missing_share(spark):
    sketch = lambda df: bytes(df.select(F.col("id").alias("emp_id")).agg(key_sketch()).first()[0])
    for n in (100, 200_000):
        bound = missing_share_bound(spark, sketch(spark.range(n)), sketch(spark.range(n // 4, 2 * n)))
        assert 0.12 < bound <= 0.25


def test_a_tied_key_stays_as_it_is(spark, tmp_path):
    deliver(tmp_path, D1, [line(D1, 1), line(D1, 2), line(D1, 3, phone="a"), line(D1, 3, phone="b")])
    deliver(tmp_path, D2, [line(D2, 1, phone="x"), line(D2, 1, phone="y"), line(D2, 3)])
    strict = job(spark, tmp_path)
    with pytest.raises(Exception, match="conflicting records"):
        strict.run(D1)
    j = job(spark, tmp_path, on_tie="keep")
    assert [r.tied_keys for r in j.run_all([D1, D2])] == [1, 1]
    rows = {(r.emp_id, r.phone_number, r.is_current, r.delete_flag) for r in j.history.read().collect()}
    assert rows == {(1, "1", True, False), (2, "1", False, True), (3, "1", True, False)}
    tied = spark.read.parquet(f"{j.quarantine_path}/run_date=2024-02-01").where("reason = 'tied'")
    assert sorted(r.phone_number for r in tied.collect()) == ["x", "y"]
