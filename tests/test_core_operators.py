"""Core operators on small hand-built rows, odd cases included."""

import datetime as dt
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import fingerprint, parse_date, parse_float, parse_integer
from keelson.operators import changes as ch
from keelson.operators.columns import HistoryLayout
from keelson.operators.history import apply_snapshot, as_of, open_versions, rollback
from keelson.operators.keys import delete_keys, matching_rows, normalize_keys
from keelson.operators.merge import merge
from keelson.operators.snapshot import latest_per_key, prepare_snapshot

JAN, FEB, MAR = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
SNAP = "emp_id bigint, first_name string, last_name string, address string, phone_number string, is_contractor boolean"
REC = "snapshot_date date, " + SNAP + ", dept_code string, extracted_at timestamp_ntz, source_file string"


def employees(spark, day, rows):
    """Records of one snapshot (names and addresses are made up for the test)."""
    t = dt.datetime.combine(day, dt.time(4))
    return spark.createDataFrame([(day, *r, "D", t, "f.json") for r in rows], REC)


def three_snapshots(spark):
    a = [(1, "Ada", "Reed", "1 Elm St", "555-0101", False), (2, "Bo", "Lane", "2 Oak St", "555-0102", True),
         (3, "Cy", "Hart", "3 Ash St", "555-0103", False)]
    b = [a[0], (2, "Bo", "Lane", "9 Fir St", "555-0102", True), (4, "Di", "Moss", "4 Yew St", None, True)]
    c = [a[0], a[1], a[2], (4, "Di", "Moss", "4 Yew St", None, True)]
    return [(JAN, a), (FEB, b), (MAR, c)]


def _key(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_fingerprint_matches_sha256_of_joined_text(spark):
    df = spark.createDataFrame([(1, "Ada", "Reed", "1 Elm St", "555-0101", False)], SNAP)
    got = df.select(fingerprint(HistoryLayout().fingerprinted)).first()[0]
    want = hashlib.sha256("1||Ada||Reed||1 Elm St||555-0101||false".encode()).hexdigest()
    assert got == want == "5e79fa5d3653151a7eec784ec1b53d2d844d0571e2f74521918ceb42c74d86ab"


def test_fingerprint_skips_nulls_so_shifted_values_collide(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), ("a", "", "b")], "x string, y string, z string")
    h = [r[0] for r in df.select(fingerprint(["x", "y", "z"])).collect()]
    assert h[0] == h[1] and h[0] != h[2]


def test_fingerprint_hashes_utf8(spark):
    df = spark.createDataFrame([("Zoë",)], "x string")
    assert df.select(fingerprint(["x"])).first()[0] == hashlib.sha256("Zoë".encode("utf-8")).hexdigest()


@pytest.mark.parametrize(
    "text,want",
    [("1", 1), (" 7 ", 7), ("\t+8\n", 8), ("-3", -3), ("007", 7), (None, None), ("x", None), ("1.5", None),
     ("", None), ("3000000000", None), ("1 000", None), ("1e3", None)],
)
def test_parse_integer_int_range(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_integer("s", T.IntegerType())).first()[0] == want


def test_parse_integer_bigint_range(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",)], "s string")
    assert [r[0] for r in df.select(parse_integer("s")).collect()] == [9223372036854775807, None]


@pytest.mark.parametrize(
    "text,want",
    [("1.5", 1.5), (" 2 ", 2.0), ("10e4", 100000.0), ("-.5", -0.5), ("3.4e39", None), ("70,012.80", None),
     ("forty", None), ("", None), ("Infinity", None), ("1e-3", 0.001)],
)
def test_parse_float(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_float("s")).first()[0]
    assert (got is None and want is None) or abs(got - want) < 1e-6 * max(1, abs(want))


def test_parse_float_nan(spark):
    df = spark.createDataFrame([("NaN",)], "s string")
    assert df.select(parse_float("s")).first()[0] != df.select(parse_float("s")).first()[0]


@pytest.mark.parametrize(
    "text,want",
    [("2020-01-02", dt.date(2020, 1, 2)), (" 2005-09-27", dt.date(2005, 9, 27)),
     ("2003-04-23T00:00:00", dt.date(2003, 4, 23)), ("2024-02-30", None), ("18/05/2020", None),
     ("2020-1-2", None), ("", None), ("2020-01-02 10:00", None)],
)
def test_parse_date(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_date("s")).first()[0] == want


def test_latest_per_key_collapses_resends_and_latest_wins(spark):
    t0 = dt.datetime(2024, 1, 1, 4)
    data = [(1, "a", t0)] * 5 + [(1, "b", t0 + dt.timedelta(minutes=1)), (2, None, t0), (2, None, t0)]
    df = spark.createDataFrame(data, "k int, v string, t timestamp_ntz")
    out = latest_per_key(df, ["k"], "t")
    assert rows(out, "k", "v") == [(1, "b"), (2, None)]


def test_latest_per_key_tie_of_differing_records_fails(spark):
    t0 = dt.datetime(2024, 1, 1, 4)
    df = spark.createDataFrame([(1, "a", t0), (1, "b", t0)], "k int, v string, t timestamp_ntz")
    with pytest.raises(PySparkException, match="conflicting"):
        latest_per_key(df, ["k"], "t").collect()


def test_latest_per_key_hot_key(spark):
    t0 = dt.datetime(2024, 1, 1)
    big = spark.range(200_000).select((F.col("id") % 3 == 0).cast("int").alias("k"), F.lit("x").alias("v"),
                                      F.lit(t0).cast("timestamp_ntz").alias("t"))
    assert latest_per_key(big, ["k"], "t").count() == 2


def test_prepare_snapshot_drops_null_keys_and_other_dates(spark):
    recs = employees(spark, JAN, [(1, "A", None, None, None, None), (None, "N", None, None, None, None)])
    recs = recs.unionByName(employees(spark, FEB, [(5, "B", None, None, None, None)]))
    out = prepare_snapshot(recs, JAN)
    assert rows(out, "emp_id") == [(1,)]
    assert "row_hash" in out.columns


def run_all_sequential(spark, snaps, layout=HistoryLayout()):
    hist = None
    for d, r in snaps:
        s = prepare_snapshot(employees(spark, d, r), d, layout)
        hist = open_versions(s, d, layout) if hist is None else apply_snapshot(hist, s, d, layout)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    return hist


def test_history_after_three_snapshots(spark):
    hist = run_all_sequential(spark, three_snapshots(spark))
    got = rows(hist, "emp_id", "address", "start_date", "end_date", "is_current", "delete_flag")
    assert got == sorted([
        (1, "1 Elm St", JAN, None, True, False),
        (2, "2 Oak St", JAN, FEB, False, False),
        (2, "9 Fir St", FEB, MAR, False, False),
        (2, "2 Oak St", MAR, None, True, False),
        (3, "3 Ash St", JAN, FEB, False, True),
        (3, "3 Ash St", MAR, None, True, False),
        (4, "4 Yew St", FEB, None, True, False),
    ], key=_key)


def test_change_set_of_second_snapshot(spark):
    (d1, a), (d2, b), _ = three_snapshots(spark)
    hist = open_versions(prepare_snapshot(employees(spark, d1, a), d1), d1)
    out = ch.capture_changes(ch.live_rows(hist), prepare_snapshot(employees(spark, d2, b), d2))
    assert rows(out, "emp_id", "change_type", "delete_flag") == [
        (2, "new", False), (2, "old", False), (3, "delete", True), (4, "new", False)]


def test_same_snapshot_twice_changes_nothing(spark):
    (d1, a), _, _ = three_snapshots(spark)
    once = run_all_sequential(spark, [(d1, a)])
    s = prepare_snapshot(employees(spark, d1, a), d1)
    again = apply_snapshot(once, s, d1)
    assert rows(again, "emp_id", "start_date", "end_date") == rows(once, "emp_id", "start_date", "end_date")


def test_column_order_does_not_matter(spark):
    (d1, a), (d2, b), _ = three_snapshots(spark)
    hist = open_versions(prepare_snapshot(employees(spark, d1, a), d1), d1)
    s = prepare_snapshot(employees(spark, d2, b), d2)
    shuffled = s.select(*reversed(s.columns))
    assert rows(apply_snapshot(hist, s, d2), "emp_id", "start_date") == rows(apply_snapshot(hist, shuffled, d2), "emp_id", "start_date")


def test_compare_columns_catches_null_shift(spark):
    a = [(1, "Lee", None, "x", None, None)]
    b = [(1, None, "Lee", "x", None, None)]
    by_hash = run_all_sequential(spark, [(JAN, a), (FEB, b)])
    by_cols = run_all_sequential(spark, [(JAN, a), (FEB, b)], HistoryLayout(compare="columns"))
    assert by_hash.count() == 1
    assert by_cols.count() == 2


def test_two_changes_on_one_day_leave_zero_length_version(spark):
    (d1, a), (_, b), _ = three_snapshots(spark)
    hist = run_all_sequential(spark, [(d1, a)])
    hist = apply_snapshot(hist, prepare_snapshot(employees(spark, FEB, b), FEB), FEB)
    hist = apply_snapshot(hist, prepare_snapshot(employees(spark, FEB, a), FEB), FEB)
    zero = hist.where((F.col("start_date") == F.col("end_date")))
    assert zero.count() >= 1


def test_rollback_undoes_later_runs(spark):
    snaps = three_snapshots(spark)
    after_two = run_all_sequential(spark, snaps[:2])
    after_three = run_all_sequential(spark, snaps)
    cols = ("emp_id", "start_date", "end_date", "is_current", "delete_flag")
    assert rows(rollback(after_three, MAR), *cols) == rows(after_two, *cols)


def test_as_of_is_half_open(spark):
    hist = run_all_sequential(spark, three_snapshots(spark))
    assert rows(as_of(hist, FEB).where("emp_id = 2"), "address") == [("9 Fir St",)]
    assert rows(as_of(hist, FEB - dt.timedelta(days=1)).where("emp_id = 2"), "address") == [("2 Oak St",)]


def test_merge_updates_inserts_and_rejects_double_match(spark):
    target = spark.createDataFrame([(1, "a", True), (2, "b", True), (None, "n", True)], "k int, v string, cur boolean")
    source = spark.createDataFrame([(1, "a2"), (3, "c"), (None, "z")], "k int, v string")
    out = merge(target, source, ["k"], update={"cur": F.lit(False)}, insert={"k": F.col("k"), "v": F.col("v"), "cur": F.lit(True)})
    assert rows(out, "k", "v", "cur") == sorted([(1, "a", False), (2, "b", True), (None, "n", True), (3, "c", True), (None, "z", True)],
                                                 key=_key)
    dup = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(PySparkException, match="several source rows"):
        merge(target, dup, ["k"], update={"cur": F.lit(False)}).collect()


def test_delete_keys_with_nulls_and_repeats(spark):
    target = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "id bigint")
    keys = spark.createDataFrame([("2",), ("2",), ("9",), (None,)], "id string")
    typed = keys.select(parse_integer("id").alias("id"))
    assert rows(delete_keys(target, typed, ["id"]), "id") == [(1,), (3,), (None,)]
    assert sorted(r.id for r in matching_rows(target, typed, ["id"]).collect()) == [2, 2]


def test_delete_by_two_column_key(spark):
    target = spark.createDataFrame([(1, "core"), (1, "CORE"), (2, "core"), (None, "core")], "id bigint, region string")
    keys = spark.createDataFrame([(1, "core"), (None, "core")], "id bigint, region string")
    got = sorted((r.id, r.region) for r in delete_keys(target, keys, ["id", "region"]).collect() if r.id is not None)
    assert got == [(1, "CORE"), (2, "core")]


def test_header_only_key_file_deletes_nothing(spark):
    target = spark.createDataFrame([(1,), (2,)], "id bigint")
    keys = spark.createDataFrame([], "id bigint")
    assert delete_keys(target, keys, ["id"]).count() == 2


def test_normalize_keys_counts_lines_and_sets_aside_invalid(spark):
    lines = spark.createDataFrame([(" 5",), ("5",), ("+5",), ("id-5",), ("",), (None,)], "id string")
    good, bad = normalize_keys(lines)
    assert rows(good, "id", "lines") == [(5, 3)]
    assert bad.count() == 3


def test_union_of_change_images_matches_columns_by_name(spark):
    a = spark.createDataFrame([(1, "x", True)], "emp_id bigint, row_hash string, delete_flag boolean")
    b = spark.createDataFrame([(False, "y", 2)], "delete_flag boolean, row_hash string, emp_id bigint")
    out = ch.union_change_images(a, b)
    assert out.columns == ["emp_id", "row_hash", "delete_flag"]
    assert rows(out, "emp_id", "row_hash", "delete_flag") == [(1, "x", True), (2, "y", False)]
