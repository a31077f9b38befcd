"""Exact nearest vectors by inner product with the threshold algorithm.

Candidates are kept in one sorted list per dimension.  A query walks all lists
in parallel, best contributions first, and scores each vector it meets in full.
The inner product of the values at the current depth bounds every vector not met
yet; once that bound is below the k-th best score, the search stops.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_ROWS = 8192
GROWTH = 8
SPREAD = 64
BLOCK_VALUES = 1 << 22


class SortedLists:
    """A block of vectors with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(-self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but ``own``; of equal scores,
        smaller ids come first."""
        n = len(self.ids)
        met = self.ids == own
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, query.dtype)
        depth, step = 0, 64
        while depth < n:
            last = min(n, depth + step)
            new = np.zeros(n, dtype=bool)
            new[self.order[depth:last, up]] = True
            new[self.order[n - last : n - depth, down]] = True
            if last == n:
                new[:] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.vectors[new] @ query])
            if len(rows) > k:
                kept = np.lexsort((rows, -scores))[:k]
                rows, scores = rows[kept], scores[kept]
            bound = self.values[last - 1, up] @ query[up] + self.values[n - last, down] @ query[down]
            if len(rows) == k and scores.min() > bound:
                break
            depth, step = last, step * 2
        kept = np.lexsort((rows, -scores))[:k]
        return self.ids[rows[kept]], scores[kept]


def _matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Rows of whole numbers.  As doubles they are exact while every inner
    product stays below 2**53; beyond that, Python's integers are used."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = np.floor(flat * scale).reshape(len(column), -1)
    if x.size and x.shape[1] * float(np.abs(x).max()) ** 2 >= 2**53:
        return np.array([[int(v) for v in row] for row in x], dtype=object)
    return x


def _blocks(table: DataFrame, block_rows: int, spread: int) -> int:
    """Into how many blocks to deal a table.  Blocks have ``block_rows`` rows until
    there are ``spread`` of them, and then grow, so that rows are copied less often,
    up to ``GROWTH`` times as many rows or ``BLOCK_VALUES`` components."""
    rows, values = table.agg(F.count("*"), F.coalesce(F.sum(F.size("embedding")), F.lit(0))).first()
    return max(1, min(spread, -(-rows // block_rows)), -(-rows // (GROWTH * block_rows)), -(-values // BLOCK_VALUES))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best vectors of each query.

    Both tables have ``vec_id`` and ``embedding``.  Components are scaled and
    rounded down to whole numbers, so scores are exact.  A query never finds its
    own id; equal scores go to the smaller id.  Rows without an id, and vectors
    that are NULL, empty or hold a NULL or non-finite component take no part; if
    an id repeats, its smallest vector counts.  Queries meet only vectors of
    their own dimension.  Candidates and queries are both dealt into blocks of
    bounded size, each pair of blocks is searched on its own, and the best that
    the pairs find are merged.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite)
    one = lambda df: df.where(usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks, asking_blocks = _blocks(vectors, block_rows, SPREAD), _blocks(queries, block_rows, 1)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n).cast("long"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    size = F.size("embedding").alias("dims")
    candidates = one(vectors).select("vec_id", "embedding", size, dealt(blocks).alias("block")).select("*", every(asking_blocks).alias("asking"))
    asked = one(queries).select("vec_id", "embedding", size, dealt(asking_blocks).alias("asking")).select("*", every(blocks).alias("block"))

    def search(block: pa.Table, asking: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if len(block) and len(asking):
            x, q = _matrix(block["embedding"], scale), _matrix(asking["embedding"], scale)
            kind = object if object in (x.dtype, q.dtype) else np.float64
            lists = SortedLists(block["vec_id"].to_numpy(), x.astype(kind))
            for own, query in zip(asking["vec_id"].to_pylist(), q.astype(kind), strict=True):
                ids, scores = lists.best(query, own, k)
                found.append(np.stack([np.full(len(ids), own), ids, scores.astype(np.int64)]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["query_id", "vec_id", "score"])

    keys = ["dims", "block", "asking"]
    near = candidates.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 best of all embeddings for each one whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
