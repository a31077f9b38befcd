"""Jobs over a folder of HR tables stored as ``<tables_dir>/<name>.parquet``.

Each function takes a session and the folder and returns a DataFrame; the
ones that write (quarantines, stage tables, history commits) do so under the
session's checkpoint folder and return what they read back.  Parameters that
are dates of the estate's calendar are keyword arguments with the defaults
the monthly runs use.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.fingerprint import fingerprint
from keelson.operators import changes as ch
from keelson.operators import checks, keys
from keelson.operators.columns import EMPLOYEES, HistoryLayout
from keelson.operators.conform import conform, split_conformed
from keelson.operators.hierarchy import all_above
from keelson.operators.history import as_of, current_rows, open_versions, overlapping, value_changes
from keelson.operators.merge import merge
from keelson.operators.replay import replay_changes, replay_counts, replay_history
from keelson.operators.snapshot import prepare_snapshot
from keelson.operators.timelines import known_history, presence
from keelson.plans.erasure import erase_people
from keelson.plans.scd2 import SnapshotJob
from keelson.plans.star import facts_with_people, load_dimension, load_facts
from keelson.plans.tables import register_specs, spec_drift, tables_named_by_specs
from keelson.sources.files import write_tiled
from keelson.sources.locations import new_location
from keelson.sources.warehouse import LakeWarehouse

FIRST_2024_RUN = _dt.date(2024, 1, 1)

# Warehouse schema of the staff table, the target of loads and deletes.
STAFF_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("salary", T.FloatType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("region_code", T.StringType()),
    ]
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def run_dates(records: DataFrame, layout: HistoryLayout = EMPLOYEES) -> list[_dt.date]:
    """Distinct snapshot dates, ascending: one small row per monthly run."""
    return sorted(r[0] for r in records.select(layout.snapshot_date).distinct().collect() if r[0] is not None)


def _snap(spark, tables_dir, day, layout=EMPLOYEES):
    return prepare_snapshot(table(spark, tables_dir, "emp_snapshots"), day, layout)


def _live(spark, tables_dir, layout=EMPLOYEES):
    return ch.live_rows(table(spark, tables_dir, "emp_history"), layout)


# --- snapshots -------------------------------------------------------------


def row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot record with the fingerprint of its key and tracked columns."""
    recs = table(spark, tables_dir, "emp_snapshots")
    return recs.withColumn("row_hash", fingerprint(EMPLOYEES.fingerprinted))


def snapshot_dedupe_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot records without exact resends."""
    return checks.drop_resends(table(spark, tables_dir, "emp_snapshots"))


def snapshot_key_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records without a key or with conflicting records on one date, written to a quarantine."""
    flagged = checks.quarantine_keys(table(spark, tables_dir, "emp_snapshots"))
    path = new_location(spark, "snapshot_quarantine")
    flagged.write.parquet(path)
    return spark.read.parquet(path)


def late_snapshot_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records extracted on or after the day after their snapshot date, with days late."""
    return checks.late_records(table(spark, tables_dir, "emp_snapshots"))


def snapshot_key_count_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct employees per snapshot date."""
    return checks.snapshot_key_estimates(table(spark, tables_dir, "emp_snapshots"))


def truncated_snapshot_guard(spark: SparkSession, tables_dir: str, threshold: float = 0.2) -> DataFrame:
    """Share of the previous snapshot's keys each snapshot lacks, and whether to block it."""
    recs = table(spark, tables_dir, "emp_snapshots")
    return checks.missing_key_shares(recs, run_dates(recs), threshold=threshold)


def fingerprint_blind_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes between consecutive snapshots that the NULL-skipping fingerprint misses."""
    recs = table(spark, tables_dir, "emp_snapshots")
    return checks.fingerprint_blind_spots(prepare_snapshot(recs), run_dates(recs))


# --- one run's change set --------------------------------------------------


def capture_changes(spark: SparkSession, tables_dir: str, day=FIRST_2024_RUN) -> DataFrame:
    """Old, new and delete images of snapshot ``day`` against the live history."""
    return ch.capture_changes(_live(spark, tables_dir), _snap(spark, tables_dir, day))


def detect_new_or_changed(spark: SparkSession, tables_dir: str, day=FIRST_2024_RUN) -> DataFrame:
    """New and changed keys of snapshot ``day`` with both sides' values."""
    return ch.detect_new_or_changed(_live(spark, tables_dir), _snap(spark, tables_dir, day))


def change_post_images(spark: SparkSession, tables_dir: str, day=FIRST_2024_RUN) -> DataFrame:
    """New images of snapshot ``day``."""
    return ch.change_post_images(_live(spark, tables_dir), _snap(spark, tables_dir, day))


def change_pre_images(spark: SparkSession, tables_dir: str, day=FIRST_2024_RUN) -> DataFrame:
    """Old images of the keys snapshot ``day`` changes."""
    return ch.change_pre_images(_live(spark, tables_dir), _snap(spark, tables_dir, day))


def detect_deleted(spark: SparkSession, tables_dir: str, day=FIRST_2024_RUN) -> DataFrame:
    """Delete markers of the live keys snapshot ``day`` lacks."""
    return ch.detect_deleted(_live(spark, tables_dir), _snap(spark, tables_dir, day))


def union_change_images(spark: SparkSession, tables_dir: str, day=FIRST_2024_RUN) -> DataFrame:
    """Old images, new images and delete markers in one change set, from one join."""
    return ch.capture_changes(_live(spark, tables_dir), _snap(spark, tables_dir, day), change_type=None)


# A live version: the only kind that a run may change.
LIVE = "coalesce(is_current AND NOT delete_flag, false)"


def soft_delete(history: DataFrame, changes: DataFrame, day) -> DataFrame:
    """``history`` with the live rows matched by a delete marker closed and flagged."""
    return merge(
        history,
        changes.where(F.col("change_type") == ch.DELETE).dropDuplicates(["emp_id", "row_hash"]),
        on=["emp_id", "row_hash"],
        target_match=F.expr(LIVE),
        update={"end_date": F.lit(day), "is_current": F.lit(False), "delete_flag": F.lit(True)},
    )


def upsert_versions(history: DataFrame, changes: DataFrame, day) -> DataFrame:
    """``history`` with live rows matched by an old image closed, and a version opened for each new image.

    Old images seek the live rows they are equal to, once each however many live
    rows a key has.  New images match nothing: they are added even where an
    earlier version has the same values.
    """
    old = changes.where(F.col("change_type") == ch.OLD).dropDuplicates(["emp_id", "row_hash"])
    return merge(
        history,
        old.unionByName(changes.where(F.col("change_type") == ch.NEW)),
        on=["emp_id", "row_hash"],
        target_match=F.expr(LIVE),
        source_match=F.col("change_type") == ch.OLD,
        update={"end_date": F.lit(day), "is_current": F.lit(False)},
        insert={
            **{c: F.col(c) for c in [*EMPLOYEES.values, "row_hash"]},
            "start_date": F.lit(day),
            "is_current": F.lit(True),
            "delete_flag": F.lit(False),
        },
        insert_source=F.col("change_type") == ch.NEW,
    )


def _stored_change_set(spark, tables_dir, day) -> DataFrame:
    # The merges read the change set more than once; storing it computes it once.
    at = new_location(spark, "change_set")
    capture_changes(spark, tables_dir, day).write.parquet(at)
    return spark.read.parquet(at)


def merge_soft_delete(spark: SparkSession, tables_dir: str, day=FIRST_2024_RUN) -> DataFrame:
    """The stored history after closing and flagging rows matched by delete markers."""
    return soft_delete(table(spark, tables_dir, "emp_history"), _stored_change_set(spark, tables_dir, day), day)


def merge_upsert_versions(spark: SparkSession, tables_dir: str, day=FIRST_2024_RUN) -> DataFrame:
    """The soft-deleted history after closing old images and inserting new ones."""
    changes = _stored_change_set(spark, tables_dir, day)
    return upsert_versions(soft_delete(table(spark, tables_dir, "emp_history"), changes, day), changes, day)


# --- history ---------------------------------------------------------------


def scd2_initial_load(spark: SparkSession, tables_dir: str, day=_dt.date(2024, 3, 1)) -> DataFrame:
    """Snapshot ``day`` as open versions starting that day."""
    return open_versions(_snap(spark, tables_dir, day), day)


def scd2_current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live versions of the stored history."""
    return current_rows(table(spark, tables_dir, "emp_history"))


def scd2_as_of_lookup(spark: SparkSession, tables_dir: str, day=_dt.date(2023, 6, 15)) -> DataFrame:
    """Versions of the stored history valid on ``day``."""
    return as_of(table(spark, tables_dir, "emp_history"), day)


def history_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the stored history breaking SCD2 rules, one row per rule."""
    return checks.history_violations(table(spark, tables_dir, "emp_history"))


def _job(spark, tables_dir, **kw) -> SnapshotJob:
    # A snapshot without keys deletes every live version, as any absent key
    # would; callers that want a guard against truncated snapshots leave
    # allow_empty off or check truncated_snapshot_guard first.
    root = new_location(spark, "scd2")
    return SnapshotJob(
        spark,
        raw_path=None,
        records=table(spark, tables_dir, "emp_snapshots"),
        stage_path=f"{root}/stage",
        history_path=f"{root}/history",
        quarantine_path=f"{root}/quarantine",
        allow_empty=True,
        **kw,
    )


def scd2_first_load(spark: SparkSession, tables_dir: str, day=FIRST_2024_RUN) -> DataFrame:
    """A new history from snapshot ``day`` when no history exists."""
    job = _job(spark, tables_dir)
    job.run(day)
    return job.history.read()


def scd2_single_run(spark: SparkSession, tables_dir: str, day=FIRST_2024_RUN) -> DataFrame:
    """The stored history after the one run of ``day``."""
    job = _job(spark, tables_dir)
    job.adopt(f"{tables_dir.rstrip('/')}/emp_history.parquet")
    job.run(day)
    return job.history.read()


def scd2_rerun_same_snapshot(spark: SparkSession, tables_dir: str, day=FIRST_2024_RUN) -> DataFrame:
    """The run of ``day`` applied twice; the second changes nothing."""
    job = _job(spark, tables_dir)
    job.adopt(f"{tables_dir.rstrip('/')}/emp_history.parquet")
    job.run(day)
    job.run(day)
    return job.history.read()


def _all_snapshots(spark, tables_dir):
    recs = table(spark, tables_dir, "emp_snapshots")
    return prepare_snapshot(recs), run_dates(recs)


def scd2_full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A history backfilled from every snapshot alone, in one pass."""
    snaps, dates = _all_snapshots(spark, tables_dir)
    return replay_history(None, snaps, dates)


def scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history after every monthly run, computed in one pass."""
    return scd2_history_replayed(spark, tables_dir)


def scd2_history_replayed(spark: SparkSession, tables_dir: str, compare: str = "hash") -> DataFrame:
    """The stored history after every monthly run, computed in one pass."""
    layout = HistoryLayout(compare=compare)
    recs = table(spark, tables_dir, "emp_snapshots")
    snaps = prepare_snapshot(recs, None, layout)
    return replay_history(table(spark, tables_dir, "emp_history"), snaps, run_dates(recs), layout)


def scd2_history_compare_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monthly run applied, changes detected column by column."""
    return scd2_history_replayed(spark, tables_dir, compare="columns")


def change_log_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change set of every monthly run with run date and change type."""
    snaps, dates = _all_snapshots(spark, tables_dir)
    return replay_changes(table(spark, tables_dir, "emp_history"), snaps, dates)


def change_counts_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, updated, deleted and unchanged keys per monthly run."""
    snaps, dates = _all_snapshots(spark, tables_dir)
    return replay_counts(table(spark, tables_dir, "emp_history"), snaps, dates)


def deleted_keys_per_run(spark: SparkSession, tables_dir: str, since=FIRST_2024_RUN) -> DataFrame:
    """Employees whose live version each run closed because they left."""
    return checks.deletions_since(scd2_history_replayed(spark, tables_dir), since)


def returned_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees who came back after being deleted, with leave and return dates."""
    return checks.returned_after_delete(scd2_history_replayed(spark, tables_dir))


def employee_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of an employee's data: attribute, old and new value, and date."""
    return value_changes(scd2_history_replayed(spark, tables_dir), at="changed_on")


# Site assignments: an employee may work at several sites at once.
ASSIGNMENTS = HistoryLayout(keys=("emp_id", "site_code"), tracked=("job_title", "weekly_hours", "manager_id"))


def scd2_history_two_column_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of site assignments from all snapshots; records without a whole key go to a quarantine."""
    recs = table(spark, tables_dir, "emp_assignments")
    recs.where("emp_id IS NULL OR site_code IS NULL").write.parquet(new_location(spark, "assignment_quarantine"))
    history = replay_history(None, prepare_snapshot(recs, None, ASSIGNMENTS), run_dates(recs), ASSIGNMENTS)
    at = new_location(spark, "assignment_history")
    history.write.parquet(at)
    return spark.read.parquet(at)


def employee_site_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who worked where, as what, in which period."""
    people = scd2_history_replayed(spark, tables_dir).where("NOT coalesce(is_current AND delete_flag, false)")
    shared = overlapping(people, scd2_history_two_column_key(spark, tables_dir), ["emp_id"])
    return shared.select(
        "emp_id", "site_code", "valid_from", "valid_to", "first_name", "last_name", "is_contractor", "job_title", "weekly_hours", "manager_id"
    )


def management_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All managers above each employee in every snapshot, with the number of levels between."""
    return all_above(table(spark, tables_dir, "emp_assignments"), "emp_id", "manager_id", within=["snapshot_date"])


def repair_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history without overlaps, contradictions and wrong fingerprints."""
    job = _job(spark, tables_dir)
    job.adopt(f"{tables_dir.rstrip('/')}/emp_history.parquet")
    job.repair().write.parquet(new_location(spark, "repair_report"))
    return job.history.read()


def erase_former_employees(spark: SparkSession, tables_dir: str, since=_dt.date(2024, 5, 1)) -> DataFrame:
    """What snapshots, history and assignments hold once everyone without a snapshot
    record from ``since`` on is erased: rows per table, employee and manager."""
    names = ("emp_history", "emp_snapshots", "emp_assignments")
    tables = {n: table(spark, tables_dir, n) for n in names}
    staying = tables["emp_snapshots"].where(F.col("snapshot_date") >= F.lit(since)).select("emp_id").dropna().distinct()
    root = new_location(spark, "erased")
    erase_people(spark, tables, staying, root, references={"emp_assignments": ["manager_id"]}).write.parquet(f"{root}/report")
    manager = lambda n: F.col("manager_id") if n == "emp_assignments" else F.lit(None).cast("bigint")
    held = [spark.read.parquet(f"{root}/{n}").select(F.lit(n).alias("table_name"), "emp_id", manager(n).alias("manager_id")) for n in names]
    return reduce(DataFrame.union, held).groupBy("table_name", "emp_id", "manager_id").agg(F.count(F.lit(1)).alias("row_count"))


def star_schema_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly assignments with the versions of employee and manager valid then, loaded
    as a dimension and a fact table and read back."""
    warehouse = LakeWarehouse(spark, new_location(spark, "warehouse"))
    versions = scd2_history_replayed(spark, tables_dir).where("NOT coalesce(is_current AND delete_flag, false)")
    load_dimension(versions, warehouse, "dim_employee", "employee_key")
    facts = table(spark, tables_dir, "emp_assignments").drop("extracted_at")
    keys = {"emp_id": "employee_key", "manager_id": "manager_key"}
    load_facts(facts, "snapshot_date", keys, warehouse, "fact_assignment", "dim_employee", "employee_key")
    sides = {"employee_key": "employee", "manager_key": "manager"}
    about = ["start_date", "first_name", "last_name"]
    found = facts_with_people(warehouse, "fact_assignment", "dim_employee", "employee_key", sides, about)
    return found.select(*facts.columns, *[c for k, s in sides.items() for c in (k, *[f"{s}_{a}" for a in about])])


def site_headcount_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People, contractors and contracted hours of each site in every period."""
    at = new_location(spark, "site_timeline")
    employee_site_timeline(spark, tables_dir).write.parquet(at)
    found = presence(spark.read.parquet(at), "site_code", "emp_id", "is_contractor", "weekly_hours")
    return found.withColumnsRenamed({"heads": "headcount", "flagged": "contractors", "total": "weekly_hours"})


def history_two_time_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee versions by when they were valid and by when they were known."""
    return known_history(table(spark, tables_dir, "emp_snapshots")).select(
        *EMPLOYEES.values, "delete_flag", "valid_from", "valid_to", "known_from", "known_to"
    )


# --- conformance and deletes -----------------------------------------------


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw staff feed cast to the warehouse types, failures as NULL."""
    return conform(table(spark, tables_dir, "staff_feed"), STAFF_SCHEMA, on_error="null")


def conform_types_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw staff feed cast to the warehouse types; fails on any value that does not convert."""
    return conform(table(spark, tables_dir, "staff_feed"), STAFF_SCHEMA, on_error="raise")


def conform_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed rows that fail conversion with the failing columns, written to a quarantine."""
    _, bad = split_conformed(table(spark, tables_dir, "staff_feed"), STAFF_SCHEMA)
    path = new_location(spark, "feed_quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def delete_keys_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid delete keys with their line counts; invalid lines quarantined."""
    good, bad = keys.normalize_keys(table(spark, tables_dir, "delete_keys"), "id", T.LongType())
    bad.select("file_name", "line_no", "id").write.parquet(new_location(spark, "delete_key_quarantine"))
    return good


def _valid_keys(spark, tables_dir):
    return keys.typed_keys(table(spark, tables_dir, "delete_keys"), "id", T.LongType()).select("id")


def match_delete_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows the delete-key files ask to remove."""
    return keys.matching_rows(table(spark, tables_dir, "staff_table"), _valid_keys(spark, tables_dir), ["id"])


def delete_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff table without the rows the delete-key files list."""
    return keys.delete_keys(table(spark, tables_dir, "staff_table"), _valid_keys(spark, tables_dir), ["id"])


# --- table specs -----------------------------------------------------------


def validate_table_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spec document's status: ok or its first failing check."""
    from keelson.operators.specs import validate_specs

    return validate_specs(spark, table(spark, tables_dir, "table_specs")).select("spec_path", "status")


def table_spec_from_feed(spark: SparkSession, tables_dir: str, name: str = "staff_feed", location: str = "lake://hr/staff_feed") -> DataFrame:
    """The narrowest fitting type of each feed column, also written as a table spec
    that registration accepts."""
    from keelson.operators.specs import propose_columns, read_spec_documents, spec_document, validate_specs

    feed = table(spark, tables_dir, name).select("name", "id", "age", "salary", "hire_date", "region_code")
    found, at = propose_columns(feed), new_location(spark, "proposed_spec")
    spec_document(found, "hr", name, location).coalesce(1).write.text(at)
    refused = validate_specs(spark, read_spec_documents(spark, f"{at}/*.txt")).where("status <> 'ok'").first()
    if refused:
        raise ValueError(f"proposed spec is not valid: {refused.status}")
    return found


def lake_layout_two_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff table stored for filters on id or hire date, with the file of each row."""
    at = new_location(spark, "staff_tiles")
    write_tiled(table(spark, tables_dir, "staff_table"), at, "id", "hire_date")
    return spark.read.parquet(at).select("*", F.col("_metadata.file_name").alias("file_name"))


def register_table_from_config(spark: SparkSession, tables_dir: str, location_map=None) -> DataFrame:
    """External tables registered from the valid spec documents."""
    if location_map is None:
        location_map = {"lake://": new_location(spark, "lake") + "/"}
    registered, _ = register_specs(spark, table(spark, tables_dir, "table_specs"), location_map)
    return registered


def table_spec_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns in which spec documents differ from the tables registered under their names."""
    register_table_from_config(spark, tables_dir)
    return spec_drift(spark, table(spark, tables_dir, "table_specs"))


def check_table_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the catalog holds each table a spec names, after registration."""
    register_table_from_config(spark, tables_dir)
    return tables_named_by_specs(spark, table(spark, tables_dir, "table_specs"))


def delete_request_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delete-key file: lines, invalid lines, distinct valid keys and staff rows they match.

    Staff rows are counted per id first and key files reduced to distinct
    (file, key) pairs, both combined on the map side, so neither a hot id nor
    a key repeated across many lines multiplies rows in the join.
    """
    lines = keys.typed_keys(table(spark, tables_dir, "delete_keys"), "id", T.LongType(), out="key")
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("key").isNull()).alias("invalid_lines"),
        F.count_distinct("key").alias("valid_keys"),
        F.max("received_at").alias("received_at"),
    )
    staff_ids = table(spark, tables_dir, "staff_table").where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    pairs = lines.where(F.col("key").isNotNull()).select("file_name", "key").distinct()
    matched = pairs.join(staff_ids, pairs["key"] == staff_ids["id"]).groupBy("file_name").agg(
        F.sum("rows").alias("matched_rows")
    )
    return per_file.join(matched, "file_name", "left").select(
        "file_name",
        "received_at",
        "lines",
        "invalid_lines",
        "valid_keys",
        F.coalesce(F.col("matched_rows"), F.lit(0)).cast("bigint").alias("matched_rows"),
    )


def department_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joiners, leavers and transfers per department for each monthly run."""
    recs = table(spark, tables_dir, "emp_snapshots")
    return checks.department_movements(prepare_snapshot(recs), run_dates(recs))
