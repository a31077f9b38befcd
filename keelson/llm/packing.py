"""Pack documents into training sequences of several permitted lengths.

Best fit with variable capacities: the longest piece goes first, into the open
sequence that it fills best; if none has room, a new one is opened at the least
costly permitted length.  When all pieces are placed, every sequence shrinks to
the least costly length that still holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Permitted sequence lengths and the cost of one: linear layers plus attention.
COSTS = {n: n * (1 + n / 65536) for n in (1024, 2048, 4096, 8192)}
BLOCK = 1 << 20


def best_fit(lengths: np.ndarray, costs: dict[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place pieces, none longer than the largest capacity.

    Returns each piece's bin and offset, and the bins' capacities.  Pieces are
    packed once for each permitted length as the smallest that may be opened,
    and the cheapest result is kept: so the outcome never costs more than
    packing into any one length alone.
    """
    order = np.argsort(-lengths, kind="stable")
    sizes = np.array(sorted(costs))
    price = np.array([costs[s] for s in sizes])
    results = (_pack(lengths, order, sizes[k:], price[k:]) for k in range(len(sizes)))
    best = None
    for place, offset, filled in results:
        fits = np.where(sizes[None, :] >= np.asarray(filled)[:, None], price[None, :], np.inf) if len(filled) else np.zeros((0, 1))
        total = fits.min(axis=1).sum()
        if best is None or total < best[0]:
            best = total, place, offset, sizes[fits.argmin(axis=1)] if len(filled) else sizes[:0]
    return best[1:]


def _pack(lengths, order, sizes, price) -> tuple[np.ndarray, np.ndarray, list[int]]:
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    room: list[int] = []
    bins: dict[int, list[int]] = {}
    opened = {}
    for i, n in zip(order.tolist(), lengths[order].tolist(), strict=True):
        k = bisect_left(room, n)
        if k < len(room):
            left = room[k]
            b = bins[left].pop()
            if not bins[left]:
                del room[k], bins[left]
        else:
            if n not in opened:
                opened[n] = int(sizes[np.where(sizes >= n, price, np.inf).argmin()])
            left, b = opened[n], len(filled)
            filled.append(0)
        place[i], offset[i] = b, filled[b]
        filled[b] += n
        left -= n
        if left:
            if left not in bins:
                insort(room, left)
                bins[left] = []
            bins[left].append(b)
    return place, offset, filled


def pack(docs: DataFrame, doc_id: str, length: Column, costs: dict[int, float] = COSTS) -> DataFrame:
    """Where each document goes: one row per piece with ``doc_id``, ``start``
    and ``length`` within the document, ``sequence_id``, its ``capacity`` and
    the piece's ``position`` in it.

    ``length`` is in the units of the permitted lengths.  A document longer than
    the largest is cut into full sequences and a rest, so nothing is dropped; a
    NULL or zero length takes no room but keeps its row.  Each task packs the
    documents it reads, a bounded block at a time, so there is no shuffle, and a
    repeated task gives the same sequences.  Rows that share an id, or have
    none, are packed one by one.
    """
    largest = max(costs)
    kind = docs.schema[doc_id].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        for block in _blocks(batches):
            ids = block.column(0)
            size = block.column(1).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            parts = np.maximum(1, -(-size // largest))
            doc = np.repeat(np.arange(len(size)), parts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * largest
            n = np.minimum(size[doc] - start, largest)
            place, offset, capacity = best_fit(n, costs)
            table = pa.table(
                [ids.take(pa.array(doc)), start, n, place + sequence, capacity[place], offset],
                names=["doc_id", "start", "length", "sequence_id", "capacity", "position"],
            )
            sequence += len(capacity)
            yield from table.to_batches(max_chunksize=10_000)

    schema = f"doc_id {kind.simpleString()}, start long, length long, sequence_id long, capacity long, position long"
    return docs.select(F.col(doc_id).alias("doc_id"), F.greatest(length, F.lit(0)).cast("long").alias("n")).mapInArrow(run, schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def byte_length(text: Column) -> Column:
    """Length for a byte-level model: UTF-8 bytes and an end mark."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + 1


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences for a byte-level model."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack(docs, "doc_id", byte_length(F.col("text")))
