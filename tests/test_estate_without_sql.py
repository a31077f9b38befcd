"""Jobs whose result SQL cannot state: checked by bounds and brute force."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keelson.operators.specs import spark_type
from keelson.plans import estate
from tests.conftest import sf_dir


def test_key_count_estimate_within_two_percent(spark):
    est = {r.snapshot_date: r.estimated_keys for r in estate.snapshot_key_count_estimate(spark, sf_dir()).collect()}
    recs = estate.table(spark, sf_dir(), "emp_snapshots")
    exact = {r[0]: r[1] for r in recs.groupBy("snapshot_date").agg(F.count_distinct("emp_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def brute_force_statuses(spark, rows):
    out, passing = {}, set()
    for r in sorted(rows, key=lambda r: r.spec_path):
        body = r.body[1:] if r.body.startswith("\ufeff") else r.body
        try:
            doc = json.loads(body)
            if not isinstance(doc, dict):
                raise ValueError
        except ValueError:
            out[r.spec_path] = "invalid_json"
            continue
        if any(doc.get(k) is None for k in ("database_name", "table_name", "s3_location", "columns")):
            out[r.spec_path] = "missing_field"
        elif not doc["columns"]:
            out[r.spec_path] = "no_columns"
        elif any(spark_type(spark, c.get("Type")) is None for c in doc["columns"]):
            out[r.spec_path] = "unknown_type"
        else:
            name = (doc["database_name"].lower(), doc["table_name"].lower())
            out[r.spec_path] = "duplicate_table" if name in passing else "ok"
            passing.add(name)
    return out


def test_spec_statuses_equal_a_brute_force_reading(spark):
    got = {r.spec_path: r.status for r in estate.validate_table_specs(spark, sf_dir()).collect()}
    want = brute_force_statuses(spark, estate.table(spark, sf_dir(), "table_specs").collect())
    assert got == want
    assert len(set(got.values())) >= 2


def test_registration_reports_valid_specs_and_is_repeatable(spark):
    first = {(r.database_name, r.table_name): r for r in estate.register_table_from_config(spark, sf_dir()).collect()}
    ok = [p for p, s in ((r.spec_path, r.status) for r in estate.validate_table_specs(spark, sf_dir()).collect()) if s == "ok"]
    assert len(first) == len(ok)
    assert all(t == t.lower() for r in first.values() for t in r.column_types)
    again = {(r.database_name, r.table_name) for r in estate.register_table_from_config(spark, sf_dir()).collect()}
    assert again == set(first)
    exists = {(r.database_name, r.table_name): r.table_exists for r in estate.check_table_exists(spark, sf_dir()).collect()}
    assert all(exists[k] for k in first)
    assert not all(exists.values())


def test_strict_conform_fails_naming_a_column(spark):
    with pytest.raises(PySparkException, match="column (id|age|salary|hire_date)"):
        estate.conform_types_strict(spark, sf_dir()).collect()
