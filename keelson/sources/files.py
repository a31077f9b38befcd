"""Lake and transfer files: JSON lines, CSV with a header, Parquet, any format.

Readers are plain ``spark.read`` calls with the options that make them safe
for the data these jobs handle.  Writers refuse what would silently lose or
corrupt data: appending a different schema, overwriting a path the same plan
reads, or writing CSV that does not read back as it was written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.sources.fs import beside, full_path, switch
from keelson.sources.fs import exists as path_exists
from keelson.sources.fs import names, read_text, write_new_file
from keelson.sources.locations import new_location

# Marker some CSV consumers expect for NULL.  A real value equal to it reads
# back as NULL, which is why the default below uses no text marker at all.
CSV_NULL = "\\N"

# In the default (exact) mode NULL is an unquoted empty field and empty text a
# quoted one; on reading, unquoted empty fields are mapped through this
# character, which only a value consisting of it alone could collide with.
_UNQUOTED_EMPTY = "\u0000"


def read_json_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | str | None = None,
    recursive: bool = True,
    multiline: bool = False,
    damaged: str | None = None,
) -> DataFrame:
    """One-record-per-line JSON from folders and, with ``recursive``, all subfolders.

    Without ``schema`` names and types are inferred from the records (names
    sorted, numbers and strings mixed become strings).  A line that breaks off or
    does not fit the schema gives a row whose unreadable fields are NULL; with
    ``damaged``, a last column of that name holds the text of such lines and is
    NULL for sound ones.
    """
    paths = paths if isinstance(paths, str) else list(paths)
    reader = spark.read.option("recursiveFileLookup", recursive).option("multiLine", multiline)
    if damaged:
        reader = reader.option("columnNameOfCorruptRecord", damaged)
        schema = reader.json(paths).schema if schema is None else schema
        fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        schema = T.StructType([f for f in fields if f.name != damaged] + [T.StructField(damaged, T.StringType())])
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def _csv_common() -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def csv_write_options(null_value: str | None = None) -> dict[str, str]:
    """Writer options under which text survives a CSV round trip.

    ``null_value=None``: NULL is an unquoted empty field, empty text ``""``.
    Otherwise NULL is written as ``null_value``.
    """
    opts = _csv_common()
    if null_value is None:
        opts.update(nullValue="", emptyValue='""')
    else:
        opts.update(nullValue=null_value, emptyValue='""')
    return opts


def csv_read_options(null_value: str | None = None) -> dict[str, str]:
    """Reader options matching :func:`csv_write_options` with the same ``null_value``."""
    opts = _csv_common()
    opts["multiLine"] = "true"
    if null_value is None:
        opts.update(nullValue=_UNQUOTED_EMPTY, emptyValue="")
    else:
        opts.update(nullValue=null_value, emptyValue="")
    return opts


def read_csv_header(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | str | None = None,
    null_value: str | None = None,
    recursive: bool = False,
    mode: str = "FAILFAST",
    empty_is_null: bool = False,
) -> DataFrame:
    """CSV files with one header line each; every column text unless ``schema`` says otherwise.

    ``empty_is_null`` reads files from other tools, where any empty field,
    quoted or not, means NULL.
    """
    opts = csv_read_options(null_value)
    if empty_is_null:
        opts.update(nullValue="", emptyValue="")
    reader = spark.read.options(**opts).option("mode", mode).option("recursiveFileLookup", recursive)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path if isinstance(path, str) else list(path))


def write_csv_header(df: DataFrame, path: str, null_value: str | None = None, mode: str = "errorifexists") -> None:
    """CSV parts with a header each, quoted so text survives exactly; fails if ``path`` exists."""
    df.write.mode(mode).options(**csv_write_options(null_value)).csv(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Open a lake table by location.

    Every call lists the files again, so a reopen sees later writes; a cached
    plan over the same path is refreshed first.
    """
    spark.catalog.refreshByPath(path)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def table_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """The stored schema at ``path``, or None when nothing is stored there."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException as e:
        if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def dense(fmt: str) -> dict[str, str]:
    """Write options for tables that are large and read a few times only.

    Zstandard halves what snappy leaves of fingerprints and other hex text.
    """
    return {"compression": "zstd"} if fmt in ("parquet", "orc") else {}


# In a folder of bucketed files: how many buckets there are.
_BUCKETS = "_buckets"


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str], fmt: str = "parquet", partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` to a new folder, dealt into buckets by ``keys`` as a shuffle would deal it.

    Spark writes buckets to named tables only, so there is one while it writes.
    Returns the number of buckets, for :func:`note_buckets`.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.write.format(fmt).options(**dense(fmt)).option("path", full_path(spark, path)).bucketBy(buckets, *keys).sortBy(*keys)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")
    return buckets


def note_buckets(spark: SparkSession, path: str, buckets: int) -> None:
    """Let :func:`bucketed` read ``path``, which must hold files of :func:`write_bucketed` only."""
    write_new_file(spark, f"{path}/{_BUCKETS}", str(buckets))


@contextmanager
def bucketed(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> Iterator[DataFrame | None]:
    """The rows in ``path`` if buckets are noted there, else None.

    Joins and groupings of them by ``keys`` need no shuffle.  Partitioned ones can
    be read until the context ends.
    """
    if not path_exists(spark, f"{path}/{_BUCKETS}"):
        yield None
        return
    name, listed = f"bucketed_{uuid.uuid4().hex}", lambda cols: ", ".join(f"`{c}`" for c in cols)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    at = full_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    partitions = f"PARTITIONED BY ({listed(partition_by)})" if partition_by else ""
    buckets = f"CLUSTERED BY ({listed(keys)}) SORTED BY ({listed(keys)}) INTO {int(read_text(spark, f'{path}/{_BUCKETS}'))} BUCKETS"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} {partitions} {buckets} LOCATION '{at}'")
    try:
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {name}")
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (), bucket_by: Sequence[str] = ()) -> None:
    """Replace what ``path`` holds with ``df``, or leave it as it was.

    The rows are written to a fresh folder first, which takes the place of
    ``path`` only when it is complete.  They are partitioned or, with ``bucket_by``,
    stored so that :func:`bucketed` can read them.
    """
    fresh = beside(path, "new")
    if bucket_by:
        buckets = write_bucketed(df, fresh, bucket_by, fmt)
        if any(n.startswith("part-") for n in names(df.sparkSession, fresh)):
            note_buckets(df.sparkSession, fresh, buckets)
        else:
            # Without rows there are no buckets, and a file must tell the columns.
            df.sparkSession.createDataFrame([], df.schema).write.format(fmt).mode("append").save(fresh)
    else:
        df.write.format(fmt).options(**dense(fmt)).partitionBy(*partition_by).save(fresh)
    switch(df.sparkSession, fresh, path)


def append(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Append to the table at ``path``, creating it when absent.

    An append whose column names or types differ from the stored table is
    refused before anything is written.
    """
    spark = df.sparkSession
    stored = table_schema(spark, path, fmt)
    if stored is not None:
        # Partition values live in folder names, from which a type can only be guessed.
        kind = lambda f: None if f.name in partition_by else f.dataType
        want = [(f.name, kind(f)) for f in stored.fields]
        got = [(f.name, kind(f)) for f in df.schema.fields]
        if sorted(want, key=str) != sorted(got, key=str):
            raise ValueError(
                f"append to {path} refused: table has {stored.simpleString()}, rows have {df.schema.simpleString()}"
            )
        df = df.select(*[f.name for f in stored.fields])
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def merged_column_order(stored: Sequence[str], new: Sequence[str]) -> list[str]:
    """Stored columns in their order, each new column placed after its predecessor in ``new``."""
    order = list(stored)
    for i, c in enumerate(new):
        if c in order:
            continue
        prev = next((p for p in reversed(new[:i]) if p in order), None)
        order.insert(0 if prev is None else order.index(prev) + 1, c)
    return order


def overwrite_merging_schema(df: DataFrame, path: str, fmt: str = "parquet", bucket_by: Sequence[str] = ()) -> None:
    """Replace all rows at ``path`` and keep the union of stored and new columns.

    Stored columns the rows lack come back NULL; a new column is placed after
    the column it follows in the new rows.  Only the stored schema is read,
    never its rows.  A write that fails leaves the stored rows as they were.
    """
    stored = table_schema(df.sparkSession, path, fmt)
    out = df
    if stored is not None:
        frame = df.sparkSession.createDataFrame([], stored)
        out = frame.unionByName(df, allowMissingColumns=True)
        out = out.select(*merged_column_order(stored.fieldNames(), df.columns))
    overwrite(out, path, fmt, bucket_by=bucket_by)


# Folder names cannot tell empty text from NULL.  Such a text gets one more of
# this character in front when it names a partition.
_MARK = "\u0001"
_UNCLEAR = "(__HIVE_DEFAULT_PARTITION__)?$"


def to_partition_text(c: Column) -> Column:
    """Text as a partition value from which :func:`from_partition_text` restores it exactly."""
    return F.when(c.rlike(f"^{_MARK}*{_UNCLEAR}"), F.concat(F.lit(_MARK), c)).otherwise(c)


def from_partition_text(c: Column) -> Column:
    """The text that a partition value stands for."""
    return F.when(c.rlike(f"^{_MARK}+{_UNCLEAR}"), F.substring(c, 2, 2**31 - 1)).otherwise(c)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "overwrite",
    fmt: str = "parquet",
) -> None:
    """Write one folder per partition value.

    ``overwrite`` replaces the whole table, removing partitions the new rows
    lack; ``append`` adds files to existing partitions and creates new ones.
    A rebalance hint lets adaptive execution split a hot partition value over
    several tasks instead of funnelling it through one.  An overwrite that
    fails leaves the old table as it was.
    """
    rows = df.hint("rebalance", *partition_by)
    if mode == "overwrite":
        overwrite(rows, path, fmt, partition_by)
    else:
        rows.write.format(fmt).mode(mode).partitionBy(*partition_by).save(path)


def _placed(df: DataFrame, by: Sequence[Column | str], rank: str, partitions: int) -> DataFrame:
    """``df`` stored in order of ``by`` and read back with each row's place in it, from 0.

    Rows are sorted in ranges; the driver holds a row count per range.
    """
    spark = df.sparkSession
    at = new_location(spark, "sorted")
    ordered = df.repartitionByRange(partitions, *by).sortWithinPartitions(*by)
    ordered.select("*", F.spark_partition_id().alias("_range"), (F.monotonically_increasing_id() % F.lit(1 << 33)).alias("_place")).write.parquet(at)
    rows = spark.read.parquet(at)
    counts, before = {r[0]: r[1] for r in rows.groupBy("_range").count().collect()}, [0]
    for i in range(max(counts, default=0)):
        before.append(before[-1] + counts.get(i, 0))
    offset = F.get(F.array(*[F.lit(b).cast("long") for b in before]), F.col("_range"))
    return rows.withColumn(rank, F.col("_place") + offset).drop("_range", "_place")


def write_tiled(df: DataFrame, path: str, first: str, second: str, strips: int = 9, tiles: int = 11, fmt: str = "parquet") -> None:
    """Store a table so that a filter on either of two columns needs few of its files.

    Rows are cut by ``first`` into ``strips`` of equal size, and each strip by ``second``
    into ``tiles``, one file each.  A value of ``first`` lies in one or two strips, one
    of ``second`` in one or two files per strip; file statistics let Spark skip the rest.
    Files are equal in size whatever values repeat and however the columns depend on
    each other, which a curve through both would not give.
    """
    names, files = df.columns, strips * tiles
    mixed = F.xxhash64(*names)
    rows = _placed(df.withColumn("_mixed", mixed), [first, "_mixed"], "_rank", files)
    size = max(1, rows.count())
    rows = rows.withColumn("_strip", F.floor(F.col("_rank") * strips / F.lit(size))).drop("_rank")
    rows = _placed(rows, ["_strip", second, "_mixed"], "_rank", files)
    file = F.floor(F.col("_rank") * files / F.lit(size)).cast("int")
    rows.repartitionById(files, file).select(*names).write.format(fmt).mode("errorifexists").save(path)
