"""Make files queryable by name: external tables in Spark's catalog.

``register`` declares one external table over a folder and leaves an
existing table alone.  ``register_specs`` does that for every valid spec
document.  ``discover`` is what a crawler yields: it reads a folder tree,
merges the schemas of its files, and registers a partitioned table whose
partitions are recovered from the folder names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import islice

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.specs import type_table, validate_specs
from keelson.sources.locations import new_location


def _q(name: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def _s(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    """True if the catalog holds the table, false if not found; other errors raise."""
    if not spark.catalog.databaseExists(database):
        return False
    return spark.catalog.tableExists(table, database)


def map_location(location: str, location_map: Mapping[str, str] | None) -> str:
    """Rewrite a location's prefix (e.g. an object-store scheme) for this cluster."""
    for prefix, target in (location_map or {}).items():
        if location.startswith(prefix):
            return target + location[len(prefix):]
    return location


@dataclass(frozen=True)
class Registered:
    name: str
    created: bool
    location: str


def register(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    columns: Sequence[tuple[str, str]] | T.StructType,
    fmt: str = "parquet",
    description: str | None = None,
    classification: str | None = None,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> Registered:
    """Declare an external table unless one of that name exists.

    ``columns`` is a schema or (name, type text) pairs.  The description is
    stored as the table comment and the classification as a table property;
    ``options`` are those of Spark's reader.
    """
    if isinstance(columns, T.StructType):
        columns = [(f.name, f.dataType.simpleString()) for f in columns.fields]
    name = f"{database}.{table}"
    if table_exists(spark, database, table):
        return Registered(name, False, location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}")
    cols = ", ".join(f"{_q(n)} {t}" for n, t in columns)
    ddl = f"CREATE TABLE IF NOT EXISTS {_q(name)} ({cols}) USING {fmt}"
    if partition_by:
        ddl += f" PARTITIONED BY ({', '.join(_q(c) for c in partition_by)})"
    if options:
        ddl += " OPTIONS (" + ", ".join(f"{_s(k)} = {_s(v)}" for k, v in options.items()) + ")"
    ddl += f" LOCATION {_s(location)}"
    if description:
        ddl += f" COMMENT {_s(description)}"
    props = {"classification": classification or fmt}
    ddl += " TBLPROPERTIES (" + ", ".join(f"{_s(k)} = {_s(v)}" for k, v in props.items()) + ")"
    spark.sql(ddl)
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return Registered(name, True, location)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Comment and properties of a table as the catalog stores them."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_q(name)}").collect()
    info = {r.col_name: r.data_type for r in rows}
    props = {"comment": info.get("Comment")}
    raw = info.get("Table Properties") or ""
    for part in raw.strip("[]").split(","):
        if "=" in part:
            k, v = part.split("=", 1)
            props[k.strip()] = v.strip()
    return props


def register_specs(
    spark: SparkSession,
    specs: DataFrame,
    location_map: Mapping[str, str] | None = None,
    fmt: str = "parquet",
    description: str = "External table declared by a spec document",
    ddl_threads: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Register a table for each valid spec; returns (registered tables, every spec's status).

    Invalid specs are reported and skipped, never raised.  A valid spec may still
    declare a table that the catalog refuses, such as one with a repeated column or
    a type that ``fmt`` cannot store; ``problem`` then gives the reason beside the
    status, and the others are registered all the same.  Each registered
    table is one row: lower-case database and table names, the location as
    given, column names as given and normalised lower-case type texts.
    Registering again creates nothing and reports the same tables.
    """
    checked = validate_specs(spark, specs)
    types = type_table(spark, checked.where(F.col("status") == "ok"))
    cols = checked.where(F.col("status") == "ok").select(
        "spec_path", F.posexplode("spec.columns").alias("pos", "c")
    )
    typed = cols.join(types, cols["c.Type"] == types["type_text"]).groupBy("spec_path").agg(
        F.sort_array(F.collect_list(F.struct("pos", F.col("c.Name").alias("name"), "spark_type"))).alias("cols")
    )
    ok = checked.where(F.col("status") == "ok").join(typed, "spec_path").select(
        "spec_path",
        F.lower("spec.database_name").alias("database_name"),
        F.lower("spec.table_name").alias("table_name"),
        F.col("spec.s3_location").alias("location"),
        F.col("cols.name").alias("column_names"),
        F.col("cols.spark_type").alias("column_types"),
    )
    databases: set[str] = set()

    def create(r) -> tuple[str, str | None]:
        if None in r.column_names:
            return r.spec_path, "a column has no name"
        try:
            declare(r)
        except PySparkException as e:
            if not table_exists(spark, r.database_name, r.table_name):
                return r.spec_path, str(e).splitlines()[0]
        return r.spec_path, None

    def declare(r) -> None:
        cols_ddl = ", ".join(f"{_q(n)} {t}" for n, t in zip(r.column_names, r.column_types))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_q(r.database_name + '.' + r.table_name)} ({cols_ddl}) USING {fmt} "
            f"LOCATION {_s(map_location(r.location, location_map))} COMMENT {_s(description)} "
            f"TBLPROPERTIES ('classification' = {_s(fmt)})"
        )

    # Catalog calls are metadata work on the driver, one per valid spec.  Specs
    # are read a few at a time, and their calls overlap to hide round trips.
    at = new_location(spark, "registrations")
    outcome = "spec_path string, problem string"
    spark.createDataFrame([], outcome).write.parquet(at)
    specs_left = ok.toLocalIterator()
    with ThreadPoolExecutor(max_workers=ddl_threads) as pool:
        while some := list(islice(specs_left, 128 * ddl_threads)):
            for db in sorted({r.database_name for r in some} - databases):
                spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(db)}")
                databases.add(db)
            spark.createDataFrame(list(pool.map(create, some)), outcome).coalesce(1).write.mode("append").parquet(at)
    done = spark.read.parquet(at)
    registered = ok.join(done.where("problem IS NULL"), "spec_path", "left_semi").drop("spec_path")
    return registered, checked.select("spec_path", "status").join(done, "spec_path", "left")


def catalog_tables(spark: SparkSession, databases: Sequence[str]) -> DataFrame:
    """(database_name, table_name) of every table in ``databases``, lower-case."""
    out = []
    for db in databases:
        if not spark.catalog.databaseExists(db):
            continue
        try:
            out.extend((db.lower(), t.name.lower()) for t in spark.catalog.listTables(db))
        except AnalysisException as e:
            if e.getCondition() not in ("SCHEMA_NOT_FOUND",):
                raise
    return spark.createDataFrame(out, "database_name string, table_name string")


def tables_named_by_specs(spark: SparkSession, specs: DataFrame) -> DataFrame:
    """Each distinct lower-case (database, table) of a parseable spec naming both, with ``table_exists``."""
    from keelson.operators.specs import parse_specs

    named = (
        parse_specs(specs)
        .where(F.col("json_ok") & F.col("spec.database_name").isNotNull() & F.col("spec.table_name").isNotNull())
        .select(F.lower("spec.database_name").alias("database_name"), F.lower("spec.table_name").alias("table_name"))
        .distinct()
    )
    dbs = [r[0] for r in named.select("database_name").distinct().collect()]
    existing = catalog_tables(spark, dbs).withColumn("table_exists", F.lit(True))
    return named.join(existing, ["database_name", "table_name"], "left").select(
        "database_name", "table_name", F.coalesce("table_exists", F.lit(False)).alias("table_exists")
    )


def spec_drift(spark: SparkSession, specs: DataFrame, chunk: int = 1000, lookup_threads: int = 16) -> DataFrame:
    """Columns in which a spec differs from the table registered under its name.

    One row per spec and column that only one side has (``not_in_table``,
    ``not_in_spec``) or that has another type there (``type``).  Catalog lookups
    are metadata calls on the driver, ``lookup_threads`` at a time; what they return is
    stored in parts of ``chunk`` tables, so the driver never holds all of it.
    """
    checked = validate_specs(spark, specs).where(F.col("status").isin("ok", "duplicate_table"))
    named = checked.select("spec_path", F.lower("spec.database_name").alias("db"), F.lower("spec.table_name").alias("tb"), "spec")
    at = new_location(spark, "table_columns")
    kind = "db string, tb string, column_name string, table_type string"
    spark.createDataFrame([], kind).write.parquet(at)
    tables = named.select("db", "tb").distinct().toLocalIterator()

    def columns_of(r) -> list[tuple]:
        if not table_exists(spark, r.db, r.tb):
            return []
        fields = spark.table(_q(f"{r.db}.{r.tb}")).schema.fields
        return [(r.db, r.tb, f.name.lower(), f.dataType.simpleString().lower()) for f in fields]

    with ThreadPoolExecutor(max_workers=lookup_threads) as pool:
        while some := list(islice(tables, chunk)):
            found = [row for rows in pool.map(columns_of, some) for row in rows]
            spark.createDataFrame(found, kind).coalesce(1).write.mode("append").parquet(at)
    stored = named.join(spark.read.parquet(at), ["db", "tb"]).select(
        "spec_path", "column_name", F.lit(None).cast("string").alias("spec_type"), "table_type")
    columns = named.join(spark.read.parquet(at).select("db", "tb").distinct(), ["db", "tb"]).select("spec_path", F.posexplode("spec.columns").alias("pos", "c"))
    declared = (
        columns.join(type_table(spark, checked), F.col("c.Type") == F.col("type_text"))
        .groupBy("spec_path", F.lower("c.Name").alias("column_name"))
        .agg(F.min_by("spark_type", "pos").alias("spec_type"))
        .withColumn("table_type", F.lit(None).cast("string"))
    )
    both = stored.unionByName(declared).groupBy("spec_path", "column_name").agg(F.max("spec_type").alias("spec_type"), F.max("table_type").alias("table_type"))
    drift = F.when(F.col("table_type").isNull(), "not_in_table").when(F.col("spec_type").isNull(), "not_in_spec").when(F.col("spec_type") != F.col("table_type"), "type")
    return both.withColumn("drift", drift).where("drift IS NOT NULL").select("spec_path", "column_name", "drift", "spec_type", "table_type")


def discover(
    spark: SparkSession,
    root: str,
    database: str,
    table: str,
    fmt: str = "parquet",
    description: str | None = None,
    partition_types: Mapping[str, str] | None = None,
) -> Registered:
    """Register a folder tree as a table: merged file schemas, partitions from folder names.

    A first crawl declares the table; a later crawl adds the columns and
    partitions that appeared since.  Partition columns are read as text, so
    folder names keep their exact spelling (``r03`` and ``R03`` differ, ``01``
    stays ``01``), unless ``partition_types`` names another type.
    """
    prev = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        found = spark.read.format(fmt).option("mergeSchema", "true").load(root)
        schema = found.schema
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", prev)
    parts = _partition_columns(spark, root, fmt, schema)
    name = f"{database}.{table}"
    if table_exists(spark, database, table):
        known = {c.lower() for c in spark.table(name).columns}
        new = [f"{_q(f.name)} {f.dataType.simpleString()}" for f in schema.fields if f.name.lower() not in known]
        if new:
            spark.sql(f"ALTER TABLE {_q(name)} ADD COLUMNS ({', '.join(new)})")
        if parts:
            spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
        return Registered(name, False, root)
    data_cols = [f for f in schema.fields if f.name not in parts]
    part_cols = [f for f in schema.fields if f.name in parts]
    types = partition_types or {}
    cols = [(f.name, types.get(f.name, f.dataType.simpleString())) for f in data_cols + part_cols]
    return register(spark, database, table, root, cols, fmt=fmt, description=description, partition_by=parts)


def _partition_columns(spark: SparkSession, root: str, fmt: str, merged: T.StructType) -> list[str]:
    """Columns that come from ``name=value`` folders rather than file footers."""
    files_only = spark.read.format(fmt).option("mergeSchema", "true").option("recursiveFileLookup", "true").load(root)
    in_files = set(files_only.columns)
    return [f.name for f in merged.fields if f.name not in in_files]
