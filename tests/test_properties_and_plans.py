"""Properties over random snapshot sequences, and checks of the physical plans."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.operators import changes as ch
from keelson.operators.checks import history_violations
from keelson.operators.history import apply_snapshot, dealt_by_key, open_versions
from keelson.operators.replay import replay_changes, replay_history
from keelson.operators.snapshot import prepare_snapshot

REC = ("snapshot_date date, emp_id bigint, first_name string, last_name string, address string, "
       "phone_number string, is_contractor boolean, dept_code string, extracted_at timestamp_ntz, source_file string")
DATES = [dt.date(2024, m, 1) for m in range(1, 6)]

value = st.sampled_from(["A", "B", None])
snapshot = st.dictionaries(st.integers(1, 6), st.tuples(value, value), max_size=6)
sequences = st.lists(snapshot, min_size=1, max_size=4)


def records(spark, seq):
    # Snapshot records generated for the test from small value sets.
    out = []
    for day, snap in zip(DATES, seq):
        t = dt.datetime.combine(day, dt.time(2))
        for k, (a, b) in snap.items():
            out.append((day, k, a, b, "addr", None, False, None, t, "f"))
            out.append((day, k, a, b, "addr", None, False, None, t, "f"))  # exact resend
    return spark.createDataFrame(out, REC)


def canon(df):
    cols = ["emp_id", "first_name", "last_name", "row_hash", "start_date", "end_date", "is_current", "delete_flag"]
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def sequential(spark, recs, dates):
    hist = None
    for d in dates:
        s = prepare_snapshot(recs, d)
        hist = open_versions(s, d) if hist is None else apply_snapshot(hist, s, d)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    return hist


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seq=sequences)
def test_replay_equals_run_by_run_and_keeps_scd2_rules(spark, seq):
    seq = [s for s in seq if s] or [{1: ("A", None)}]
    recs = records(spark, seq)
    dates = DATES[: len(seq)]
    one_pass = replay_history(None, prepare_snapshot(recs), dates)
    assert canon(one_pass) == canon(sequential(spark, recs, dates))
    assert history_violations(one_pass).count() == 0
    # Live rows carry the last snapshot's fingerprints; their values may be
    # older ones when a change only moved a value between NULL positions.
    live = {(r.emp_id, r.row_hash) for r in ch.live_rows(one_pass).collect()}
    last = prepare_snapshot(recs, dates[-1])
    assert live == {(r.emp_id, r.row_hash) for r in last.collect()}
    rerun = apply_snapshot(one_pass, prepare_snapshot(recs, dates[-1]), dates[-1])
    assert canon(rerun) == canon(one_pass)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seq=sequences)
def test_replayed_change_log_equals_each_runs_capture(spark, seq):
    seq = [s for s in seq if s] or [{1: ("A", None)}]
    recs = records(spark, seq)
    dates = DATES[: len(seq)]
    log = replay_changes(None, prepare_snapshot(recs), dates)
    hist, want = None, []
    for d in dates:
        s = prepare_snapshot(recs, d)
        if hist is None:
            live = open_versions(s, d).limit(0)
        else:
            live = ch.live_rows(hist)
        want += [(*r, d) for r in ch.capture_changes(live, s).collect()]
        hist = open_versions(s, d) if hist is None else apply_snapshot(hist, s, d)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    got = [tuple(r) for r in log.collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_capture_is_one_join_with_one_shuffle_per_side(spark, tmp_path):
    from tests.conftest import sf_dir
    from keelson.plans import estate

    p = plan(estate.capture_changes(spark, sf_dir()))
    assert p.count("SortMergeJoin") + p.count("BroadcastHashJoin") == 1
    assert p.count("Exchange hashpartitioning") <= 2
    assert "Cartesian" not in p and "PythonUDF" not in p and "EvalPython" not in p


def test_stacked_change_set_reads_each_table_once(spark):
    from tests.conftest import sf_dir
    from keelson.plans import estate

    assert plan(estate.union_change_images(spark, sf_dir())).count("FileScan parquet") == 2


def test_filters_reach_the_scan(spark):
    from tests.conftest import sf_dir
    from keelson.plans import estate

    p = estate.scd2_current_rows(spark, sf_dir())._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_current), IsNotNull(delete_flag), EqualTo(is_current,true)" in p


def test_replay_shuffles_twice_at_most_and_stays_in_the_jvm(spark):
    from tests.conftest import sf_dir
    from keelson.plans import estate

    p = plan(estate.scd2_history(spark, sf_dir()))
    assert p.count("Exchange hashpartitioning") <= 2
    assert "EvalPython" not in p and "Cartesian" not in p


def test_scan_prunes_columns(spark):
    from tests.conftest import sf_dir
    from keelson.plans import estate

    p = plan(estate.late_snapshot_records(spark, sf_dir()).select("emp_id", "days_late"))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "first_name" not in scan and "address" not in scan


def test_fingerprints_stay_behind_when_versions_are_shuffled(spark):
    day = DATES[0]
    sound = open_versions(prepare_snapshot(records(spark, [{k: ("A", None) for k in range(1, 5)}]), day), day)
    # Two fingerprints that do not belong to their rows, made up for the test.
    stored = sound.withColumn("row_hash", F.expr("CASE emp_id WHEN 1 THEN NULL WHEN 2 THEN '' ELSE row_hash END"))
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    dealt = dealt_by_key(stored)
    assert sorted(dealt.collect()) == sorted(stored.collect())
    above, below = dealt._jdf.queryExecution().sparkPlan().toString().split("Exchange hashpartitioning(emp_id")
    assert "sha2" in above and "<=> sha2" in below
