"""Find documents that hold passages of benchmark items.

Each item is compared with the windows of a document that have the item's own
length in words.  A window's SimHash fingerprint is looked up in a multi-index:
fingerprints are cut into blocks, and two within the radius must differ in few
bits in at least one block, so looking up each block misses none.  Pairs found
that way are verified by the exact similarity of their word shingles, weighted
by how often each occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.words import BARE, pieces, shingle_hashes, words
from keelson.sources.locations import new_location

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 20
BLOCKS = 4
CHUNK_BYTES = 8 << 20

# Block values whose near items are remembered, for each length of item.
REMEMBERED = 4096

FOUND = "array<struct<item:bigint,first_word:bigint,words:int,similarity:double>>"


def _fingerprints(bits: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the runs of ``size`` rows of ``bits`` that start at ``first``."""
    sums = np.zeros((len(bits) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    ones = 2 * (sums[first + size] - sums[first]) > size
    return np.packbits(ones, axis=1, bitorder="little").view("<u8")[:, 0]


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes occur in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


@dataclass
class SameSize:
    """The multi-index over items of one length."""

    items: list[int]
    prints: np.ndarray
    shingles: np.ndarray
    radius: int
    near: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def candidates(self, fingerprint: int) -> np.ndarray:
        """Positions of all items within the radius of ``fingerprint``."""
        width = 64 // BLOCKS
        found = []
        for k in range(BLOCKS):
            value = fingerprint >> (k * width) & ((1 << width) - 1)
            if (k, value) not in self.near:
                if len(self.near) >= REMEMBERED:
                    self.near.clear()
                blocks = self.prints >> np.uint64(k * width) & np.uint64((1 << width) - 1)
                self.near[k, value] = np.flatnonzero(np.bitwise_count(blocks ^ np.uint64(value)) <= self.radius // BLOCKS)
            found.append(self.near[k, value])
        some = np.unique(np.concatenate(found))
        return some[np.bitwise_count(self.prints[some] ^ np.uint64(fingerprint)) <= self.radius]


class BenchmarkIndex:
    """Items by length, and the hashes of all their shingles."""

    def __init__(self, items: list[tuple[int, str]], shingle: int = SHINGLE, radius: int = RADIUS):
        self.shingles: dict[int, Counter] = {}
        by_size: dict[int, list[int]] = {}
        prints: dict[int, int] = {}
        names = [i for i, _ in items]
        w = words(pa.array([t for _, t in items], pa.string()), BARE)
        bounds = np.searchsorted(w.row, np.arange(len(items) + 1))
        keys: dict[int, list[np.ndarray]] = {}
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if a == b:
                continue
            width = min(shingle, int(b - a))
            hashes, _ = shingle_hashes(w.hash[a:b], w.row[a:b], width)
            self.shingles[k] = Counter(hashes.tolist())
            prints[k] = int(_fingerprints(_bits(hashes), np.zeros(1, int), len(hashes))[0])
            by_size.setdefault(int(b - a), []).append(k)
            keys.setdefault(width, []).append(hashes)
        self.names = names
        self.widths = {k: np.unique(np.concatenate(v)) for k, v in keys.items()}
        self.shingle = shingle
        self.sizes = {
            n: SameSize(
                ks, np.array([prints[k] for k in ks], np.uint64), np.unique(np.array([h for k in ks for h in self.shingles[k]], np.uint64)), radius
            )
            for n, ks in by_size.items()
        }

    def find(self, texts: pa.Array, similarity: float) -> list[list[dict]]:
        """For each text, the best window of every item found in it."""
        w = words(texts, BARE)
        best: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for width, known in self.widths.items():
            hashes, first = shingle_hashes(w.hash, w.row, width)
            shared = np.flatnonzero(_among(hashes, known))
            if not len(shared):
                continue
            row = w.row[first]
            for size, index in self.sizes.items():
                own = shared[_among(hashes[shared], index.shingles)]
                if min(size, self.shingle) == width and len(own):
                    self._windows(hashes, first, row, own, size - width + 1, size, index, similarity, best, w)
        return [
            [{"item": self.names[k], "first_word": int(v[1]), "words": v[2], "similarity": v[0]} for k, v in sorted(b.items())]
            for b in best
        ]

    def _windows(self, hashes, first, row, shared, count, size, index, similarity, best, w) -> None:
        """Compare all windows of ``count`` shingles that hold a shingle of an item
        of their size; no other window can have a similarity above 0."""
        starts = np.unique((shared[:, None] - np.arange(count)[None, :]).ravel())
        starts = starts[(starts >= 0) & (starts + count <= len(hashes))]
        starts = starts[row[starts] == row[starts + count - 1]]
        if not len(starts):
            return
        for part in np.split(starts, np.flatnonzero(np.diff(starts) > count) + 1):
            low, high = part[0], part[-1] + count
            prints = _fingerprints(_bits(hashes[low:high]), part - low, count)
            for start, fingerprint in zip(part.tolist(), prints.tolist(), strict=True):
                for k in index.candidates(fingerprint).tolist():
                    self._verify(index.items[k], hashes[start : start + count], start, size, similarity, best, first, row, w)

    def _verify(self, item, window, start, size, similarity, best, first, row, w) -> None:
        mine, own = self.shingles[item], Counter(window.tolist())
        both = sum(min(n, own[h]) for h, n in mine.items() if h in own)
        alike = both / (2 * len(window) - both)
        text = int(row[start])
        if alike >= similarity and alike > best[text].get(item, (0,))[0]:
            best[text][item] = (alike, first[start] - np.searchsorted(w.row, text), size)


def _chunks(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in parts of about ``size`` bytes, one at a time."""
    part, held = [], 0
    for item, text in benchmark.select(F.col(id_col).cast("long"), text_col).where(f"{text_col} IS NOT NULL").distinct().toLocalIterator():
        part.append((item, text))
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def passages(text: Column, index: BenchmarkIndex, similarity: float = SIMILARITY) -> Column:
    """The items of ``index`` found in a text column, as an array of structs."""
    shared = SparkSession.active().sparkContext.broadcast(index)

    @F.arrow_udf(FOUND)
    def compute(texts: pa.Array) -> pa.Array:
        kind = pa.list_(
            pa.struct([("item", pa.int64()), ("first_word", pa.int64()), ("words", pa.int32()), ("similarity", pa.float64())])
        )
        return pa.array([f for part in pieces(texts) for f in shared.value.find(part, similarity)], kind)

    return compute(text)


def benchmark_passages(
    text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """The benchmark items found in a text column: item, first word, length in
    words and similarity of each, from the whole text.

    Words are compared without ASCII case and trailing punctuation.  Items
    shorter than a shingle must occur whole.  NULL or empty texts and items match
    nothing.  All of the benchmark is held by the executors at once; for one that is too
    large for that use :func:`keep_clean` or :func:`find_passages`.
    """
    found = [passages(text, BenchmarkIndex(part)) for part in _chunks(benchmark, id_col, text_col, chunk_bytes)]
    return F.concat(*found) if found else F.array().cast(FOUND)


def _by_part(benchmark: DataFrame, id_col: str, text_col: str, chunk_bytes: int) -> Iterator[tuple[BenchmarkIndex, bool]]:
    """The index of each part of the benchmark, and whether another one follows."""
    parts = _chunks(benchmark, id_col, text_col, chunk_bytes)
    part = next(parts, None)
    while part:
        following = next(parts, None)
        yield BenchmarkIndex(part), following is not None
        part = following


def keep_clean(docs: DataFrame, benchmark: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The documents without any benchmark passage, unchanged.

    Each part of a large benchmark is used and released before the next: what it
    leaves of the documents is stored and read again, so memory stays the same.
    """
    spark = docs.sparkSession
    for index, more in _by_part(benchmark, "item_id", "text", chunk_bytes):
        docs = docs.where(F.size(passages(F.col("text"), index)) == 0)
        if more:
            at = new_location(spark, "clean")
            docs.write.parquet(at)
            docs = spark.read.parquet(at)
    return docs


def find_passages(docs: DataFrame, benchmark: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """A row for every benchmark item found in a document, with the columns of
    :data:`FOUND`.  The matches of each part of the benchmark are stored before the next
    part is used, so memory does not grow with it."""
    spark, at = docs.sparkSession, new_location(docs.sparkSession, "passages")
    rows = lambda found: docs.select("doc_id", F.explode(found).alias("p")).select("doc_id", "p.*")
    rows(F.array().cast(FOUND)).limit(0).write.parquet(at)
    for index, _ in _by_part(benchmark, "item_id", "text", chunk_bytes):
        rows(passages(F.col("text"), index)).write.mode("append").parquet(at)
    return spark.read.parquet(at)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark passage found in a document: where it starts and how
    similar it is.  Documents without any are not listed."""
    found = find_passages(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.withColumnRenamed("item", "item_id")
