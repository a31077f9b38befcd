"""Jobs between the lake and a warehouse: typed loads, keyed deletes, exports.

Every job takes a :class:`~keelson.sources.warehouse.Warehouse`, so the same
code runs against a JDBC warehouse or lake tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.parse import parse_to
from keelson.operators.conform import split_conformed
from keelson.sources.files import from_partition_text, read_csv_header, to_partition_text, write_csv_header, write_partitioned
from keelson.sources.locations import new_location
from keelson.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadResult:
    stage_path: str
    quarantine_path: str | None


def typed_load(
    spark: SparkSession,
    rows: DataFrame,
    warehouse: Warehouse,
    table: str,
    schema: T.StructType,
    stage_path: str | None = None,
    quarantine_path: str | None = None,
    batch_id: int | None = None,
) -> LoadResult:
    """Conform ``rows`` to ``schema``, stage the valid ones as CSV and append them in one commit.

    Rows with a non-NULL value that does not convert go to the quarantine
    (with the failing columns) and are not loaded.  Valid rows are written
    in the table's column order, staged as CSV files with a header, then
    loaded skipping each header; the load commits all rows or none.
    """
    stage_path = stage_path or new_location(spark, "load_stage")
    good, bad = split_conformed(rows, schema)
    if quarantine_path:
        bad.write.mode("overwrite" if batch_id is not None else "append").parquet(
            quarantine_path if batch_id is None else f"{quarantine_path}/batch_id={batch_id}"
        )
    names = [f.name for f in schema.fields]
    staged = good.select(*[F.col(n).cast(schema[n].dataType) if n in good.columns else F.lit(None).cast(schema[n].dataType).alias(n) for n in names])
    write_csv_header(staged, stage_path)
    warehouse.append_csv(table, stage_path, schema, batch_id=batch_id)
    return LoadResult(stage_path, quarantine_path)


def delete_by_key_files(
    spark: SparkSession,
    key_files: str | Sequence[str] | DataFrame,
    warehouse: Warehouse,
    table: str,
    staging: str,
    keys: Sequence[str] = ("id",),
    batch_id: int | None = None,
) -> None:
    """Delete the rows of ``table`` listed in CSV key files, then drop the staging table.

    Keys are read as text with the header, converted to the table's key
    types (values that do not convert match nothing), deduplicated, staged,
    and deleted with one transactional statement.  The staging table is
    dropped also when the delete fails.
    """
    lines = key_files if isinstance(key_files, DataFrame) else read_csv_header(
        spark, key_files, empty_is_null=True, recursive=True
    )
    target = warehouse.read(table).schema
    typed = lines.select(*[parse_to(F.col(k), target[k].dataType).alias(k) for k in keys])
    for k in keys:
        typed = typed.where(F.col(k).isNotNull())
    try:
        warehouse.replace(staging, typed.distinct())
        warehouse.delete_matching(table, staging, keys, batch_id=batch_id)
    finally:
        warehouse.drop(staging)


def upsert(
    spark: SparkSession,
    rows: DataFrame,
    warehouse: Warehouse,
    table: str,
    schema: T.StructType,
    staging: str,
    quarantine_path: str,
    keys: Sequence[str] = ("id",),
) -> None:
    """Merge raw ``rows`` into ``table``: one row per key, replacing all rows that have it.

    Rows equal in all converted values count once.  Rows that do not convert,
    rows without a key and rows that contradict each other about a key change
    nothing and go to the quarantine, as text with the ``problem``.  Applying the
    same rows again changes nothing.  The staging table is dropped also when the
    merge fails.
    """
    good, bad = split_conformed(rows, schema)
    names = schema.fieldNames()
    good = good.select(*names)
    keyless = reduce(or_, [F.col(k).isNull() for k in keys])
    row = F.struct(*names)
    # Combined on the map side, so a key that is sent very often stays cheap.
    found = good.where(~keyless).groupBy(*keys).agg(F.min(row).alias("low"), F.max(row).alias("high"))
    unclear = found.where(~F.col("low").eqNullSafe(F.col("high"))).select(*keys)
    text = lambda df, problem: df.select(*[F.col(n).cast("string").alias(n) for n in names], F.lit(problem).alias("problem"))
    parts = [text(bad, "invalid value"), text(good.where(keyless), "no key"), text(good.join(unclear, list(keys), "left_semi"), "contradictory")]
    reduce(DataFrame.unionByName, parts).write.mode("append").parquet(quarantine_path)
    try:
        warehouse.replace(staging, found.where(F.col("low").eqNullSafe(F.col("high"))).select("high.*"))
        warehouse.replace_matching(table, staging, keys)
    finally:
        warehouse.drop(staging)


def archive_and_delete(
    lines: DataFrame, warehouse: Warehouse, table: str, archive: str, staging: str, key: str = "id"
) -> None:
    """Move the rows of ``table`` that key files list to ``archive``.

    ``lines`` has ``file_name``, ``received_at`` and the key as text.  Files count
    in the order of their latest line, then by name, and a row goes to the first
    that lists it; the archive names that file and its time.  As only the first
    file counts for a key, all files are applied at once.  Rows are archived
    before they are deleted, so a stop in between loses none.
    """
    target = warehouse.read(table)
    typed = lines.select("file_name", "received_at", parse_to(F.col(key), target.schema[key].dataType).alias(key))
    files = typed.groupBy("file_name").agg(F.max("received_at").alias("deleted_at"))
    listed = typed.where(F.col(key).isNotNull()).select("file_name", key).distinct().join(files, "file_name")
    first = listed.groupBy(key).agg(F.min(F.struct("deleted_at", "file_name")).alias("first"))
    try:
        warehouse.replace(staging, first.select(key, "first.file_name", "first.deleted_at"))
        staged = warehouse.read(staging)
        warehouse.append(archive, target.join(staged, key).select(*target.columns, "file_name", "deleted_at"))
        warehouse.delete_matching(table, staging, [key])
    finally:
        warehouse.drop(staging)


def warehouse_to_lake(
    spark: SparkSession,
    warehouse: Warehouse,
    table: str,
    export_path: str,
    lake_path: str,
    partition_by: Sequence[str],
    derived: Mapping[str, Column] | None = None,
    mode: str = "overwrite",
    fmt: str = "parquet",
    split_by: str | None = None,
) -> DataFrame:
    """Export ``table`` to Parquet, then write it to a lake table partitioned by ``partition_by``.

    The export replaces the folder's content and is complete before it is
    read.  ``derived`` columns are added to it, e.g. to partition by them.  Mode
    ``overwrite`` replaces the lake table whole, dropping partitions the export
    lacks; ``append`` adds to it.  A database is read in parallel ranges of the
    numeric column ``split_by``, without it by one task.  Returns the lake table
    as read back.
    """
    warehouse.unload(warehouse.read(table, split_by), export_path, parallel=True)
    exported = spark.read.parquet(export_path).withColumns(dict(derived or {}))
    texts = [c for c in partition_by if isinstance(exported.schema[c].dataType, T.StringType)]
    stored = exported.withColumns({c: to_partition_text(F.col(c)) for c in texts})
    write_partitioned(stored, lake_path, partition_by, mode, fmt)
    back = spark.read.format(fmt).schema(exported.schema).load(lake_path)
    return back.withColumns({c: from_partition_text(F.col(c)) for c in texts}).select(*exported.columns)


def count_differences(left: DataFrame, right: DataFrame, left_copies: str, right_copies: str) -> DataFrame:
    """Distinct rows that two tables of the same columns hold a different number of times.

    NULL equals NULL and NaN equals NaN.  Both sides are counted in one
    aggregation, combined before the shuffle.
    """
    side = lambda df, a, b: df.select(*left.columns, F.lit(a).alias(left_copies), F.lit(b).alias(right_copies))
    both = side(left, 1, 0).unionByName(side(right, 0, 1))
    counted = both.groupBy(*left.columns).agg(F.sum(left_copies).alias(left_copies), F.sum(right_copies).alias(right_copies))
    return counted.where(F.col(left_copies) != F.col(right_copies))


def publish_through_csv(
    spark: SparkSession,
    rows: DataFrame,
    warehouse: Warehouse,
    table: str,
    stage_path: str | None = None,
) -> None:
    """Replace a warehouse table with ``rows`` staged as CSV, in one commit."""
    stage_path = stage_path or new_location(spark, "publish_stage")
    write_csv_header(rows, stage_path)
    staged = read_csv_header(spark, stage_path, schema=rows.schema)
    warehouse.replace(table, staged)
