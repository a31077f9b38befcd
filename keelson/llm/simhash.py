"""Near-duplicate documents by SimHash fingerprints and Hamming balls.

Two fingerprints at most ``2h`` bits apart always have a common point within
``h`` bits of both.  So every fingerprint emits all variants within half the
radius, one shuffle brings equal variants together, and fingerprints that meet
are linked once their distance is verified.  No pair within the radius is
missed, and no document is compared with all others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keelson.llm.components import connected_components
from keelson.llm.words import LOWER, SEGMENT
from keelson.sources.locations import new_location

SEED = 42
SHINGLE = 3
RADIUS = 2

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The text's 64-bit SimHash: a bit is 1 if it is set in more than half of
    the hashes of its word shingles, repeats included.  A text shorter than a
    shingle is hashed as one; a text without words gives 0."""
    ones, n = np.zeros(64, dtype=np.int64), 0
    for run in _runs(text.translate(LOWER.tobytes()), shingle):
        ends = list(accumulate(len(w) + 1 for w in run))
        joined = b" ".join(run)
        cuts = zip([0, *ends], ends[min(shingle, len(run)) - 1 :], strict=False)
        hashes = np.array([xxh64_intdigest(joined[i : j - 1], SEED) for i, j in cuts], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for i in range(0, len(bits), 255):
            ones += bits[i : i + 255].sum(axis=0, dtype=np.uint8)
        n += len(bits)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _runs(text: bytes, shingle: int) -> Iterator[list[bytes]]:
    """The words in runs that overlap by a shingle less one word, so that a very
    long text is never split into words all at once."""
    kept: list[bytes] = []
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + SEGMENT) if at + SEGMENT < len(text) else None
        stop = space.end() if space else len(text)
        kept += text[at:stop].split()
        at = stop
        if kept and (len(kept) >= shingle or at == len(text)):
            yield kept
            kept = kept[len(kept) - shingle + 1 :] if at < len(text) else []
            if at < len(text) and not text[at:].strip():
                return


def fingerprint_column(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash of a text column as a long; NULL counts as empty."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = (fingerprint((t.as_py() or "").encode(), shingle) for t in texts)
        return pa.array(np.fromiter(found, dtype=np.uint64, count=len(texts)).view(np.int64))

    return compute(text)


def ball(radius: int) -> list[tuple[int, int]]:
    """Every 64-bit mask with at most ``radius`` bits set, as a signed long, and
    its number of bits."""
    masks = ((sum(1 << b for b in bits), k) for k in range(radius + 1) for bits in combinations(range(64), k))
    return [(m - (1 << 64) if m >> 63 else m, k) for m, k in masks]


def close_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` between distinct values of ``prints.fp`` that join all
    fingerprints at most ``radius`` bits apart.

    In the group of one variant, the fingerprint nearest to it is linked with
    each other one whose two distances to the variant add up to at most the
    radius.  That keeps groups linear in size and leaves the components as all
    pairs would give them.
    """
    half = (radius + 1) // 2
    masks = F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(k).cast("byte").alias("away")) for m, k in ball(half)))
    variants = (
        prints.select("fp")
        .distinct()
        .select("fp", F.explode(masks).alias("x"))
        .select("fp", F.col("fp").bitwiseXOR(F.col("x.mask")).alias("variant"), F.col("x.away").alias("away"))
    )
    nearest = Window.partitionBy("variant").orderBy("away", "fp")
    return (
        variants.withColumn("hub", F.first("fp").over(nearest))
        .where((F.col("hub") != F.col("fp")) & (F.bit_count(F.col("hub").bitwiseXOR(F.col("fp"))) <= radius))
        .select(F.col("hub").alias("a"), F.col("fp").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """One row per document: ``id``, ``text_hash``, ``fp`` and ``component``.

    ``component`` is the smallest id among all documents reachable over links of
    at most ``radius`` differing bits, the document itself included.  Equal
    fingerprints are one node of the graph, so a group of copies costs one row
    after the first aggregation however large it is.

    NULL and empty texts have fingerprint 0 and are linked like any others.  A
    NULL id never names a component unless all its ids are NULL.  Repeated rows
    stay repeated.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    at = new_location(spark, "fingerprints")
    text = F.col(text_col)
    docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), fingerprint_column(text, shingle).alias("fp")
    ).write.parquet(at)
    prints = spark.read.parquet(at)
    nodes = prints.groupBy("fp").agg(F.min("id").alias("least"))
    roots = connected_components(close_fingerprints(prints, radius), "a", "b")
    placed = nodes.join(roots, nodes.fp == roots.node, "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    names = placed.groupBy("root").agg(F.min("least").alias("component"))
    return prints.join(placed.join(names, "root").select("fp", "component"), "fp").select(
        "id", "text_hash", "fp", "component"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the
    smallest id (a NULL id only where no other exists).  The columns stay as
    they are; of exact repeats of that row, one stays."""
    groups = near_duplicates(docs, id_col, text_col)
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    kept = groups.groupBy("component").agg(F.min(first).alias("k"))
    # Without NULLs the join and the removal of repeats share one shuffle of the texts.
    name = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    row = ["__kept_id", "__unnamed", "__kept_hash"]
    kept = kept.select(name(F.col("k.id")).alias(row[0]), F.col("k.unnamed").alias(row[1]), F.col("k.text_hash").alias(row[2]))
    hashed = docs.withColumns({row[0]: name(F.col(id_col)), row[1]: F.col(id_col).isNull(), row[2]: F.xxhash64(text_col)})
    return hashed.join(kept, row, "left_semi").dropDuplicates(row).select(*docs.columns)


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
