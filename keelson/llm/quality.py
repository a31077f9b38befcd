"""Document quality learned from preferences between pairs of documents.

The Bradley-Terry model gives every document a strength and says that document
a is preferred to b with probability ``sigmoid(strength(a) - strength(b))``.
Here strength is a linear function of features of the text, fitted by logistic
loss on the feature differences of pairs of a good and a bad document.  A
document passes if its strength lies above a quantile of all documents' strengths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.samples import held_out, labelled
from keelson.llm.words import pieces, words

MAX_LABELLED = 20_000
PAIRS = 200_000
PASS = 0.3

# Characters counted apart: capitals, digits, sentence marks, exclamation marks, bars, other symbols, line breaks.
GROUPS = (range(65, 91), range(48, 58), b".,;:?'\"()-", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~", b"\n")


def features(texts: pa.Array) -> np.ndarray:
    """A row of features per text, from all of its bytes and words."""
    return np.concatenate([_features(part) for part in pieces(texts)]) if len(texts) else np.zeros((0, 0))


def _features(texts: pa.Array) -> np.ndarray:
    w = words(texts)
    size = np.diff(w.offsets)
    count = w.per_text()
    shares = []
    for group in GROUPS:
        table = np.zeros(256, dtype=bool)
        table[list(group)] = True
        at = np.searchsorted(np.flatnonzero(table[w.data]), w.offsets)
        shares.append(np.diff(at) / np.maximum(size, 1))
    again = (w.hash[1:] == w.hash[:-1]) & (w.row[1:] == w.row[:-1])
    shares.append(np.bincount(w.row[1:][again], minlength=len(size)) / np.maximum(count, 1))
    long = (w.end - w.start) > 30
    shares.append(np.bincount(w.row[long], minlength=len(size)) / np.maximum(count, 1))
    s = np.stack(shares, axis=1)
    length = np.log1p(count)
    mean = (size - count) / np.maximum(count, 1)
    return np.concatenate([s, np.sqrt(s), np.minimum(1, 50 * s), np.stack([length, length**2, np.minimum(mean, 50)], axis=1)], axis=1)


@dataclass
class Strengths:
    """A fitted model: feature scaling, weights and the passing strength."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -10, 10) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; ``PASS`` at the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.strength(x) - self.threshold + np.log(PASS / (1 - PASS)), -500, 500)))


def fit_pairs(x: np.ndarray, label: np.ndarray, pairs: int = PAIRS, ridge: float = 1e-3, seed: int = 0) -> Strengths:
    """Fit strengths on ``pairs`` random pairs of a label-1 and a label-0 row.

    The threshold is the strength quantile at the share of label-0 rows, so as
    many rows fail as the labels call bad.  With one label only there are no
    pairs: all weights are 0 and every document passes.
    """
    good, bad = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    if not len(good) or not len(bad):
        width = x.shape[1] if len(x) else len(features(pa.array([""]))[0])
        return Strengths(np.zeros(width), np.ones(width), np.zeros(width), -1.0)
    model = Strengths(x.mean(axis=0), x.std(axis=0) + 1e-6, np.zeros(x.shape[1]), 0.0)
    rng = np.random.default_rng(seed)
    scaled = np.clip((x - model.centre) / model.scale, -10, 10)
    d = scaled[rng.choice(good, pairs)] - scaled[rng.choice(bad, pairs)]
    for _ in range(25):
        p = 1 / (1 + np.exp(np.clip(d @ model.weights, -500, 500)))
        slope = d.T @ p / pairs - ridge * model.weights
        curve = (d * (p * (1 - p))[:, None]).T @ d / pairs + ridge * np.eye(d.shape[1])
        step = np.linalg.solve(curve, slope)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break
    model.threshold = float(np.quantile(model.strength(x), len(bad) / len(x), method="midpoint"))
    return model


def _passing(docs: DataFrame, model: Strengths) -> float:
    """A quantile of the strengths of all documents that parts good from bad.

    The model's own threshold comes from labelled documents, which may hold more or
    fewer bad ones than the rest.  Its place among all strengths gives the quantile;
    of those within a percent of it, the middle of the widest gap is taken.
    """

    @F.arrow_udf("double")
    def strength(texts: pa.Array) -> pa.Array:
        return pa.array(model.strength(features(texts)) if len(texts) else [], pa.float64())

    levels = [k / 200 for k in range(201)]
    found = np.array(docs.select(strength("text").alias("s")).agg(F.percentile_approx("s", levels, 10_000)).first()[0])
    place = int(np.clip(np.searchsorted(found, model.threshold), 2, 198))
    near = found[place - 2 : place + 3]
    widest = int(np.argmax(np.diff(near)))
    return float(near[widest] + near[widest + 1]) / 2


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = MAX_LABELLED) -> Strengths:
    """Fit on at most about ``limit`` labelled documents outside the held-out
    fold.  Features are computed on the executors; only they reach the driver.  The
    passing strength is a quantile over all of ``docs``.  Without labels of both
    kinds every document passes."""

    @F.arrow_udf("array<double>")
    def row(texts: pa.Array) -> pa.Array:
        return pa.array(list(features(texts)), pa.list_(pa.float64()))

    got = labelled(docs, labels, label, limit).select(row("text").alias("x"), "label").toPandas()
    if got["label"].nunique() < 2:
        return fit_pairs(np.zeros((0, 0)), np.zeros(0))
    x = np.array(got["x"].tolist(), dtype=float)
    order = np.lexsort((*x.T[::-1], got["label"]))
    model = fit_pairs(x[order], got["label"].to_numpy()[order])
    model.threshold = _passing(docs, model)
    return model


def score(text: Column, model: Strengths) -> Column:
    """Quality of a text column, 0 to 1; NULL and empty texts are scored as a
    text without words."""

    @F.arrow_udf("double")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(features(texts)) if len(texts) else [], pa.float64())

    return compute(text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, unchanged."""
    return docs.where(score(F.col("text"), fit(docs, labels)) >= PASS)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PASS).cast("int"))
