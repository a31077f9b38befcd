"""Warehouse tables: stage, bulk-load, delete by key, export.

Two implementations share one interface:

* :class:`JdbcWarehouse` talks to a SQL warehouse over JDBC.  Frames move
  with Spark's JDBC source and sink (partitioned reads, batched writes);
  the statements that must run as one transaction (``INSERT … SELECT`` from
  staging, ``DELETE … WHERE EXISTS``, ``DROP TABLE``) run on the Spark
  driver through one JDBC connection with auto-commit off.  Credentials
  travel only as connection properties, never inside SQL text, and every
  identifier is quoted.
* :class:`LakeWarehouse` keeps each table as a versioned lake table
  (:mod:`keelson.sources.versioned`): every operation computes the next state
  with Spark and commits it in one step, so a failed load or delete leaves
  the table as it was.  It serves where no warehouse is reachable and as the
  lake-side target of the same jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.keys import delete_keys
from keelson.sources.files import overwrite, read_csv_header
from keelson.sources.versioned import VersionedTable


# The table of a database warehouse that records which stream batches it holds.
BATCHES = "stream_batches"


def _norm(path: str) -> str:
    """A folder path without scheme or repeated slashes, for comparing locations."""
    p = path.split(":", 1)[1] if path.startswith("file:") else path
    while "//" in p:
        p = p.replace("//", "/")
    return p.rstrip("/")


def quote_ident(name: str, q: str = '"') -> str:
    """Quote a possibly qualified identifier: ``a.b`` -> ``"a"."b"``."""
    return ".".join(q + p.replace(q, q + q) + q for p in name.split("."))


class Warehouse:
    """Operations the load, delete and export jobs need from a warehouse."""

    spark: SparkSession

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """The table's rows; a numeric ``partition_column`` lets a database be read in parallel."""
        raise NotImplementedError

    def exists(self, table: str) -> bool:
        raise NotImplementedError

    def replace(self, table: str, df: DataFrame) -> None:
        """Make ``df`` the whole content of ``table``, creating it if needed."""
        raise NotImplementedError

    def append_csv(
        self, table: str, csv_path: str, schema: T.StructType, null_value: str | None = None, batch_id: int | None = None
    ) -> None:
        """Append CSV files with a header line each; all rows or none.

        ``batch_id`` labels the commit so a replayed stream batch can be told apart.
        """
        raise NotImplementedError

    def last_batch(self, table: str) -> int | None:
        """Latest batch id recorded by this warehouse's stream, if it records them."""
        return None

    def for_stream(self, name: str) -> Warehouse:
        """This warehouse for one stream: batch ids are recorded under its name,
        as every stream counts its batches from 0."""
        return self

    def delete_matching(self, table: str, staging: str, keys: Sequence[str], batch_id: int | None = None) -> None:
        """Delete rows of ``table`` whose key appears in ``staging``, in one transaction."""
        raise NotImplementedError

    def replace_matching(self, table: str, staging: str, keys: Sequence[str]) -> None:
        """Put the rows of ``staging`` in the place of all rows of ``table`` with the
        same key, and add those whose key is new, in one transaction."""
        raise NotImplementedError

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to ``table``, creating it if needed; all rows or none."""
        raise NotImplementedError

    def drop(self, table: str) -> None:
        raise NotImplementedError

    def unload(self, query: DataFrame | str, path: str, parallel: bool = True) -> None:
        """Export a query result to a Parquet folder, replacing what it held.

        The call returns when the export is complete.
        """
        df = self.query(query) if isinstance(query, str) else query
        if not parallel:
            df = df.coalesce(1)
        overwrite(df, path)

    def query(self, sql: str) -> DataFrame:
        raise NotImplementedError


class LakeWarehouse(Warehouse):
    """Warehouse tables kept as versioned lake tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stream: str | None = None

    def for_stream(self, name: str) -> LakeWarehouse:
        own = LakeWarehouse(self.spark, self.root)
        own.stream = name
        return own

    def _table(self, table: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{table}", stream=self.stream)

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        return self._table(table).read()

    def exists(self, table: str) -> bool:
        return self._table(table).exists()

    def replace(self, table: str, df: DataFrame) -> None:
        self._table(table).commit(df)

    def append_csv(
        self, table: str, csv_path: str, schema: T.StructType, null_value: str | None = None, batch_id: int | None = None
    ) -> None:
        t = self._table(table)
        columns = t.read().columns
        loaded = read_csv_header(self.spark, csv_path, schema=schema, null_value=null_value, mode="FAILFAST")
        # Files are matched to the table by column name, in table order; a
        # line that does not parse fails the write before anything commits.
        t.append(loaded.select(*columns), batch_id=batch_id)

    def last_batch(self, table: str) -> int | None:
        """Latest batch id that this stream recorded with a commit of the table."""
        return self._table(table).last_batch_id()

    def append(self, table: str, df: DataFrame) -> None:
        self._table(table).append(df)

    def _without(self, t: VersionedTable, wanted: DataFrame, keys: Sequence[str]) -> tuple[DataFrame | None, list]:
        """The table without ``wanted`` keys: the rows left in folders that held
        some, or None if none did, and the other folders.

        One semi join over the table's keys finds the folders with matches (a
        short list: one entry per folder, not per row).
        """
        head = t.head()
        if head is None:
            raise FileNotFoundError(f"no table at {t.root}")
        rows = t.read().select(*keys, F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "").alias("_dir"))
        hit = {_norm(r[0]) for r in rows.join(wanted, list(keys), "left_semi").select("_dir").distinct().collect()}
        parts = [*((p, head.run_date) for p in head.base), *head.parts]
        touched = [p for p, _ in parts if _norm(p) in hit]
        kept = [(p, d) for p, d in parts if _norm(p) not in hit]
        return (delete_keys(t.read_parts(touched), wanted, keys) if touched else None), kept

    def delete_matching(self, table: str, staging: str, keys: Sequence[str], batch_id: int | None = None) -> None:
        """Rewrite only the folders holding a matching row; the others stay as written."""
        t = self._table(table)
        rows, kept = self._without(t, self.read(staging).select(*keys).dropna().distinct(), keys)
        if rows is None:
            # Nothing matches; the commit still records the batch.
            t.mark("delete", batch_id)
        else:
            t.rewrite(rows, kept, "delete", batch_id)

    def replace_matching(self, table: str, staging: str, keys: Sequence[str]) -> None:
        t = self._table(table)
        new = self.read(staging)
        rows, kept = self._without(t, new.select(*keys).dropna().distinct(), keys)
        new = new.select(*t.read().columns)
        if rows is None:
            t.append(new)
        else:
            t.rewrite(rows.unionByName(new), kept, "upsert")

    def drop(self, table: str) -> None:
        # Readers stop finding the table; its folders stay, as with an external table.
        self._table(table).drop()

    def query(self, sql: str) -> DataFrame:
        raise NotImplementedError("lake tables are queried with DataFrames; pass a DataFrame to unload")


class JdbcWarehouse(Warehouse):
    """A SQL warehouse reached over JDBC."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str],
        quote: str = '"',
        batchsize: int = 10_000,
        num_partitions: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.q = quote
        self.batchsize = batchsize
        self.num_partitions = num_partitions
        self.stream = ""

    def for_stream(self, name: str) -> JdbcWarehouse:
        own = copy(self)
        own.stream = name
        return own

    def last_batch(self, table: str) -> int | None:
        if not self.exists(BATCHES):
            return None
        own = (F.col("table_name") == table) & (F.col("stream") == self.stream)
        return self.read(BATCHES).where(own).agg(F.max("batch_id")).first()[0]

    def _note(self, table: str, batch_id: int | None) -> list[str]:
        """The statement that records a stream's batch, to run with the batch's own."""
        if batch_id is None:
            return []
        if not self.exists(BATCHES):
            self.replace(BATCHES, self.spark.createDataFrame([], "table_name string, stream string, batch_id long"))
        text = lambda t: "'" + t.replace("'", "''") + "'"
        columns = ", ".join(quote_ident(c, self.q) for c in ("table_name", "stream", "batch_id"))
        return [f"INSERT INTO {quote_ident(BATCHES, self.q)} ({columns}) VALUES ({text(table)}, {text(self.stream)}, {int(batch_id)})"]

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        if partition_column:
            return self.query(f"SELECT * FROM {quote_ident(table, self.q)}", partition_column)
        return self.spark.read.jdbc(self.url, quote_ident(table, self.q), properties=self.properties)

    def query(self, sql: str, partition_column: str | None = None) -> DataFrame:
        """Rows of ``sql``; with a numeric ``partition_column``, read in parallel ranges.

        The range bounds come from one MIN/MAX query; rows outside them are
        still read (the first and last ranges are open), so bounds only
        shape the split.
        """
        if not partition_column:
            return self.spark.read.format("jdbc").options(url=self.url, query=sql, **self.properties).load()
        c = quote_ident(partition_column, self.q)
        lo, hi = self.query(f"SELECT MIN({c}) AS lo, MAX({c}) AS hi FROM ({sql}) b").first()
        if lo is None:
            return self.query(sql)
        return self.spark.read.jdbc(
            self.url,
            f"({sql}) b",
            column=partition_column,
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=self.num_partitions,
            properties=self.properties,
        )

    def unload(self, query: DataFrame | str, path: str, parallel: bool = True, partition_column: str | None = None) -> None:
        """Export a query result to Parquet, replacing the folder; parallel ranges when possible."""
        df = query if isinstance(query, DataFrame) else self.query(query, partition_column if parallel else None)
        if not parallel:
            df = df.coalesce(1)
        overwrite(df, path)

    def exists(self, table: str) -> bool:
        """Ask the database's catalog (JDBC metadata) whether the table exists."""
        schema, _, name = table.rpartition(".")
        conn = self._connect()
        try:
            meta = conn.getMetaData()
            for candidate in {name, name.upper(), name.lower()}:
                rs = meta.getTables(None, schema or None, candidate, None)
                try:
                    if rs.next():
                        return True
                finally:
                    rs.close()
            return False
        finally:
            conn.close()

    def replace(self, table: str, df: DataFrame) -> None:
        props = {**self.properties, "batchsize": str(self.batchsize), "truncate": "true"}
        df.write.jdbc(self.url, quote_ident(table, self.q), mode="overwrite", properties=props)

    def append_csv(
        self, table: str, csv_path: str, schema: T.StructType, null_value: str | None = None, batch_id: int | None = None
    ) -> None:
        loaded = read_csv_header(self.spark, csv_path, schema=schema, null_value=null_value, mode="FAILFAST")
        staging = f"{table}_load_stage"
        try:
            self.replace(staging, loaded)
            self.execute([self._insert(table, staging, schema.fieldNames()), *self._note(table, batch_id)])
        finally:
            self.drop(staging)

    def append(self, table: str, df: DataFrame) -> None:
        staging = f"{table}_append_stage"
        try:
            self.replace(staging, df)
            if not self.exists(table):
                self.replace(table, df.limit(0))
            self.execute([self._insert(table, staging, df.columns)])
        finally:
            self.drop(staging)

    def _insert(self, table: str, staging: str, columns: Sequence[str]) -> str:
        cols = ", ".join(quote_ident(c, self.q) for c in columns)
        return f"INSERT INTO {quote_ident(table, self.q)} ({cols}) SELECT {cols} FROM {quote_ident(staging, self.q)}"

    def _delete(self, table: str, staging: str, keys: Sequence[str]) -> str:
        t, s = quote_ident(table, self.q), quote_ident(staging, self.q)
        cond = " AND ".join(f"s.{quote_ident(k, self.q)} = m.{quote_ident(k, self.q)}" for k in keys)
        return f"DELETE FROM {t} m WHERE EXISTS (SELECT 1 FROM {s} s WHERE {cond})"

    def delete_matching(self, table: str, staging: str, keys: Sequence[str], batch_id: int | None = None) -> None:
        self.execute([self._delete(table, staging, keys), *self._note(table, batch_id)])

    def replace_matching(self, table: str, staging: str, keys: Sequence[str]) -> None:
        self.execute([self._delete(table, staging, keys), self._insert(table, staging, self.read(staging).columns)])

    def drop(self, table: str) -> None:
        if self.exists(table):
            self.execute([f"DROP TABLE {quote_ident(table, self.q)}"])

    def _connect(self):
        # One JDBC connection opened on the Spark driver, through its JVM.
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def execute(self, statements: Sequence[str]) -> None:
        """Run statements in one transaction on the Spark driver; roll back on error."""
        conn = self._connect()
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                for sql in statements:
                    stmt.execute(sql)
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                stmt.close()
        finally:
            conn.close()
