"""Labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column, folds: int = FOLDS) -> Column:
    """True for the fold of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def _drawn(share: float, *seed: Column) -> Column:
    """True for about ``share`` of all ids, the same ones on every run."""
    positive = F.xxhash64("doc_id", *seed).bitwiseAND(F.lit(2**63 - 1))
    return F.lit(True) if share >= 1 else positive < F.lit(int(share * 2**63))


def labelled(docs: DataFrame, labels: DataFrame, label: str, limit: int, max_bytes: int | None = None) -> DataFrame:
    """``(text, label)`` of labelled documents outside the held-out fold.

    About ``limit`` rows at most: of more labels, an even sample is drawn by a
    hash of the id, the same on every run.  The bound makes the sampled labels
    safe to send to all executors.  With ``max_bytes``, so many fewer rows are drawn
    that their texts come to about as much; long texts are as likely as short ones.
    NULL ids and labels are ignored; of repeated labels for one id the largest counts.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    share = min(1.0, limit / max(1, usable.count()))
    chosen = usable.where(_drawn(share, F.lit(label))).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    if max_bytes is not None:
        size = found.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        found = found.where(_drawn(max_bytes / size, F.lit(label), F.lit("bytes")))
    return found.select("text", "label")
