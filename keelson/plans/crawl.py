"""Crawl a growing folder of Parquet files, opening each file once.

The log of earlier crawls says which files are known, so a file that arrives late, or
keeps an old time stamp when it is moved in, is found like any other.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.tables import _q, register, table_exists
from keelson.sources.files import table_schema
from keelson.sources.fs import full_path

LOG_SCHEMA = "source_file string, crawled_on date, row_count bigint, new_columns array<string>"


def _footers(batches: Iterator) -> Iterator:
    """Rows and columns of each file, from its footer alone."""
    import pandas as pd
    from pyarrow import fs
    from pyarrow import parquet as pq

    for batch in batches:
        found = []
        for path in batch["path"]:
            scheme, _, rest = path.partition(":")
            if scheme == "file":
                store, at = fs.LocalFileSystem(), "/" + rest.lstrip("/")
            else:
                store, at = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
            footer = pq.read_metadata(at, filesystem=store)
            found.append((footer.num_rows, footer.schema.to_arrow_schema().names))
        yield pd.DataFrame({"source_file": batch["source_file"], "path": batch["path"], "row_count": [n for n, _ in found], "columns": [c for _, c in found]})


def crawl_log(spark: SparkSession, log_path: str) -> DataFrame:
    """A row for every file crawled so far; none before the first crawl."""
    if table_schema(spark, log_path) is None:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


def crawl_new_files(spark: SparkSession, root: str, database: str, table: str, log_path: str, day: _dt.date) -> int:
    """Add the files under ``root`` that no earlier crawl opened to one registered table.

    Returns their number; without any, nothing changes.  Files are listed and compared
    with the log by Spark, and each new one has its footer read in a task.  The driver
    holds one file name for each new column.

    The log is written before the table changes.  A crawl that stops in between is
    made up for by the next one, which adds every logged column that the table lacks.
    """
    base = full_path(spark, root).rstrip("/")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    named = listed.withColumn("source_file", F.col("path").substr(F.lit(len(base) + 2), F.length("path")))
    log = crawl_log(spark, log_path)
    known = {r[0] for r in log.select(F.explode("new_columns")).distinct().collect()}
    new = named.join(log.select("source_file"), "source_file", "left_anti").repartition(spark.sparkContext.defaultParallelism)
    opened = new.mapInPandas(_footers, "source_file string, path string, row_count bigint, columns array<string>")
    added = F.filter("columns", lambda c: ~c.isin(*known)) if known else F.col("columns")
    rows = opened.select("source_file", F.lit(day).alias("crawled_on"), "row_count", added.alias("new_columns"))
    before = log.count()
    if not new.isEmpty():
        rows.write.mode("append").parquet(log_path)
        log = crawl_log(spark, log_path)
    _add_columns(spark, log, root, database, table)
    return log.count() - before


def _add_columns(spark: SparkSession, log: DataFrame, root: str, database: str, table: str) -> None:
    """Give the table every logged column, with the type that a file holding it has."""
    name = f"{database}.{table}"
    there = {c.lower() for c in spark.table(name).columns} if table_exists(spark, database, table) else set()
    holders = log.select("source_file", F.posexplode("new_columns").alias("pos", "column")).groupBy("column")
    missing = [r for r in holders.agg(F.min("source_file").alias("file"), F.min("pos").alias("pos")).orderBy("pos", "column").collect() if r.column.lower() not in there]
    if missing:
        found = spark.read.option("mergeSchema", "true").parquet(*{f"{root.rstrip('/')}/{r.file}" for r in missing}).schema
        columns = [(r.column, found[r.column].dataType.simpleString()) for r in missing]
        if there:
            spark.sql(f"ALTER TABLE {_q(name)} ADD COLUMNS ({', '.join(f'{_q(c)} {t}' for c, t in columns)})")
        else:
            register(spark, database, table, root, columns, options={"recursiveFileLookup": "true"})
    if there or missing:
        spark.catalog.refreshTable(name)
