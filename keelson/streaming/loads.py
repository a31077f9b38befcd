"""Warehouse loads and deletes driven by streams of files.

Each micro-batch runs the batch job of :mod:`keelson.plans.warehouse_jobs`
and labels its commit with the stream's name and the batch id.  A batch that
the target already recorded for the stream is skipped, so a restart neither
repeats nor skips one.  Streams that share a table need names of their own, and
a stream that starts again from an empty checkpoint needs a new name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from keelson.plans.warehouse_jobs import delete_by_key_files, typed_load
from keelson.sources.locations import new_location
from keelson.sources.warehouse import Warehouse


def _done(warehouse: Warehouse, table: str, batch_id: int) -> bool:
    last = warehouse.last_batch(table)
    return last is not None and last >= batch_id


class DeleteRequestStream:
    """Apply each arriving batch of delete-key lines to a warehouse table."""

    def __init__(self, warehouse: Warehouse, table: str, staging: str, keys: Sequence[str] = ("id",), name: str = "deletes"):
        self.warehouse = warehouse.for_stream(name)
        self.table = table
        self.staging = staging
        self.keys = list(keys)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if _done(self.warehouse, self.table, batch_id):
            return
        delete_by_key_files(
            batch.sparkSession, batch.select(*self.keys), self.warehouse, self.table, self.staging, self.keys, batch_id=batch_id
        )


class FeedLoadStream:
    """Convert, quarantine and append each arriving batch of raw feed rows."""

    def __init__(self, warehouse: Warehouse, table: str, schema: T.StructType, quarantine_path: str, name: str = "loads"):
        self.warehouse = warehouse.for_stream(name)
        self.table = table
        self.schema = schema
        self.quarantine_path = quarantine_path

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if _done(self.warehouse, self.table, batch_id):
            return
        spark = batch.sparkSession
        typed_load(
            spark,
            batch,
            self.warehouse,
            self.table,
            self.schema,
            stage_path=new_location(spark, f"stream_stage_{batch_id}"),
            quarantine_path=self.quarantine_path,
            batch_id=batch_id,
        )


def run_available(source: DataFrame, process, checkpoint: str) -> None:
    """Run ``process`` over every batch ``source`` has now, then stop."""
    q = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
