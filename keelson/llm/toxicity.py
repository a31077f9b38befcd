"""Toxic documents, found by a small recurrent network.

A bidirectional gated recurrent network reads a text in overlapping windows of
words.  Attention pools its states to one probability per window, and a document
is as toxic as its worst window.  Each word enters as what training documents
say about the word itself and about the character runs in it, so inflected and
misspelt forms of an insult are recognised too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.samples import held_out, labelled
from keelson.llm.words import BARE, WHITE, mix, pieces, words

MAX_LABELLED = 6_000
MAX_TRAINING_BYTES = 24_000_000

WINDOW, STRIDE = 32, 16
RUN = 5
WORD_BITS, RUN_BITS = 18, 20
INPUTS, STATES = 3, 8


@dataclass
class Evidence:
    """Log-odds of toxicity for hashed words and runs of ``RUN`` bytes."""

    word: np.ndarray
    run: np.ndarray

    def inputs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A row of inputs per word, and the number of words of each text."""
        w, word, run = _buckets(texts)
        if not len(word):
            return np.zeros((0, INPUTS), np.float32), w.per_text()
        value = np.append(self.run[run], np.float32(0))
        last = np.maximum(w.start + 1, w.end - RUN + 1)
        cuts = np.stack([w.start, np.minimum(last, len(value) - 1)], axis=1).ravel()
        long = w.end - w.start >= RUN
        most = np.where(long, np.maximum.reduceat(value, cuts)[::2], 0)
        mean = np.where(long, np.add.reduceat(value, cuts)[::2] / (last - w.start), 0)
        return np.stack([self.word[word], most, mean], axis=1).astype(np.float32), w.per_text()


def _buckets(texts: pa.Array):
    """Words, the bucket of each, and the bucket of the run at each byte."""
    w = words(texts, BARE)
    hashed = np.zeros(len(w.data), dtype=np.uint64)
    code = np.concatenate([BARE[w.data], np.zeros(RUN, np.uint64)])
    for k in range(RUN):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + code[k : k + len(hashed)]
    return w, (mix(w.hash) >> np.uint64(64 - WORD_BITS)).astype(np.int64), (mix(hashed) >> np.uint64(64 - RUN_BITS)).astype(np.int64)


def weigh(texts: pa.Array, label: np.ndarray, strength: float = 4.0) -> Evidence:
    """Evidence from the documents that hold each word or run, drawn towards 0
    as if ``strength`` average documents held it as well."""
    share = min(max(float(label.mean()) if len(label) else 0.5, 0.01), 0.99)
    seen = {"word": np.zeros((2, 1 << WORD_BITS)), "run": np.zeros((2, 1 << RUN_BITS))}
    at = 0
    for part in pieces(texts):
        w, word, run = _buckets(part)
        inside = np.flatnonzero(~WHITE[w.data])
        row = np.searchsorted(w.offsets, inside, "right") - 1
        for name, bits, rows, found in (("word", WORD_BITS, w.row, word), ("run", RUN_BITS, row, run[inside])):
            once = np.unique(rows << bits | found)
            toxic = label[at + (once >> bits)] == 1
            for k in (0, 1):
                seen[name][k] += np.bincount(once[toxic == k] & ((1 << bits) - 1), minlength=1 << bits)
        at += len(part)
    odds = lambda n: np.log((n[1] + strength * share) / (n[0] + strength * (1 - share))) - np.log(share / (1 - share))
    return Evidence(odds(seen["word"]).astype(np.float32), odds(seen["run"]).astype(np.float32))


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words of all overlapping windows, -1 where a window runs
    past its text, and the text of each window.  Every text has a window."""
    n = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(counts)), n)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    inside = nth[:, None] * STRIDE + np.arange(WINDOW)
    begin = np.cumsum(counts) - counts
    return np.where(inside < counts[text][:, None], begin[text][:, None] + inside, -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """The recurrent network.  ``p`` holds its parameters by name."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {f"{k}{d}": v for d in "fb" for k, v in (("x", draw(INPUTS, 3 * STATES)), ("h", draw(STATES, 3 * STATES)), ("c", np.zeros(3 * STATES, np.float32)))}
        self.p |= {"look": draw(2 * STATES), "out": draw(2 * STATES), "bias": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, real: np.ndarray, keep: bool = False):
        """Probability of each window.  ``x``: words by windows by inputs;
        ``real``: 1 where there is a word."""
        steps, n, _ = x.shape
        states, saved = np.zeros((steps, n, 2 * STATES), np.float32), {}
        for k, (d, order) in enumerate((("f", range(steps)), ("b", range(steps - 1, -1, -1)))):
            h = np.zeros((n, STATES), np.float32)
            for t in order:
                a, u = x[t] @ self.p[f"x{d}"] + self.p[f"c{d}"], h @ self.p[f"h{d}"]
                g = _sigmoid(a[:, : 2 * STATES] + u[:, : 2 * STATES])
                z, r = g[:, :STATES] * real[t][:, None], g[:, STATES:]
                c = 2 * _sigmoid(2 * (a[:, 2 * STATES :] + r * u[:, 2 * STATES :])) - 1
                if keep:
                    saved[d, t] = h, z, r, c, u[:, 2 * STATES :]
                h = h + z * (c - h)
                states[t, :, k * STATES : (k + 1) * STATES] = h
        e = states @ self.p["look"] + (real - 1) * 1e4
        e = np.exp(e - e.max(axis=0))
        weight = e / e.sum(axis=0)
        pooled = np.einsum("tn,tns->ns", weight, states)
        prob = _sigmoid(pooled @ self.p["out"] + self.p["bias"])
        return (prob, states, weight, pooled, saved) if keep else prob

    def gradient(self, x: np.ndarray, real: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss, backwards through time."""
        prob, states, weight, pooled, saved = self.forward(x, real, keep=True)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        d = ((prob - label) / len(label)).astype(np.float32)
        g["out"], g["bias"] = pooled.T @ d, np.array([d.sum()], np.float32)
        dpooled = d[:, None] * self.p["out"]
        de = weight * (np.einsum("tns,ns->tn", states, dpooled) - np.einsum("ns,ns->n", pooled, dpooled))
        g["look"] = np.einsum("tn,tns->s", de, states)
        dstates = weight[:, :, None] * dpooled + de[:, :, None] * self.p["look"]
        for k, (way, order) in enumerate((("f", range(len(x) - 1, -1, -1)), ("b", range(len(x))))):
            dh = np.zeros_like(saved[way, 0][0])
            for t in order:
                h, z, r, c, u = saved[way, t]
                dh = dh + dstates[t, :, k * STATES : (k + 1) * STATES]
                dc = dh * z * (1 - c * c)
                on = real[t][:, None]
                dz = dh * (c - h) * z * (on - z)
                da = np.concatenate([dz, dc * u * r * (1 - r), dc], axis=1)
                du = np.concatenate([da[:, : 2 * STATES], dc * r], axis=1)
                g[f"x{way}"] += x[t].T @ da
                g[f"c{way}"] += da.sum(axis=0)
                g[f"h{way}"] += h.T @ du
                dh = dh * (1 - z) + du @ self.p[f"h{way}"].T
        return g


def _select(inputs: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Network inputs of windows, words first."""
    real = (where.T >= 0).astype(np.float32)
    padded = np.concatenate([inputs, np.zeros((1, INPUTS), np.float32)])
    return padded[where.T], real


@dataclass
class Detector:
    """Evidence and the network that reads it."""

    evidence: Evidence
    network: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text's worst window."""
        out = [np.zeros(0, np.float32)]
        for part in pieces(texts, 1 << 18):
            inputs, counts = self.evidence.inputs(part)
            where, text = windows(counts)
            prob = np.concatenate([self.network.forward(*_select(inputs, where[i : i + 2048])) for i in range(0, len(where), 2048)])
            out.append(np.maximum.reduceat(prob, np.searchsorted(text, np.arange(len(part)))))
        return np.concatenate(out).astype(float)


def train(texts: pa.Array, label: np.ndarray, rounds: int = 3, updates: int = 200, rate: float = 0.02, seed: int = 0) -> Detector:
    """Train on texts labelled 1 (toxic) or 0.

    A label tells of a text, not of its windows: each round scores all windows
    and then learns from the worst ones of texts drawn by label; the bias is set
    back to the true share of toxic texts at the end.  The evidence that one half of
    the texts is read with comes from the other half, so the network learns how
    far to trust it on new texts; the final evidence comes from all.  Without
    texts of both labels, every text scores 0 or 1 like the label there is.
    """
    rng = np.random.default_rng(seed)
    network = Network(seed)
    label = np.asarray(label)
    if len(set(label.tolist())) < 2:
        network.p["out"][:] = 0
        network.p["bias"][:] = 10.0 if len(label) and label[0] == 1 else -10.0
        return Detector(weigh(texts, label), network)
    half = rng.permutation(len(label)) % 2
    inputs, counts, order = [], [], []
    for k in (0, 1):
        own, rest = np.flatnonzero(half == k), np.flatnonzero(half != k)
        evidence = weigh(texts.take(pa.array(rest)), label[rest])
        for part in pieces(texts.take(pa.array(own))):
            x, n = evidence.inputs(part)
            inputs.append(x)
            counts.append(n)
        order.append(own)
    x, y = np.concatenate(inputs), label[np.concatenate(order)].astype(np.float32)
    where, text = windows(np.concatenate(counts))
    first = np.searchsorted(text, np.arange(len(y)))
    padded = np.append(x.max(axis=1), np.float32(-9))
    worst = padded[where].max(axis=1)
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.p.items()}
    step = 0
    for n in range(rounds):
        if n:
            worst = np.concatenate([network.forward(*_select(x, where[i : i + 2048])) for i in range(0, len(where), 2048)])
        ranked = np.lexsort((-worst, text))[first]
        toxic, clean = ranked[y == 1], ranked[y == 0]
        for _ in range(updates):
            batch = np.concatenate([rng.choice(toxic, 48), rng.choice(clean, 80)])
            g = network.gradient(*_select(x, where[batch]), y[text[batch]])
            step += 1
            for k, (m, v) in moment.items():
                m += 0.1 * (g[k] - m)
                v += 0.01 * (g[k] ** 2 - v)
                network.p[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
        rate *= 0.6
    network.p["bias"] += np.float32(np.log(len(toxic) / len(clean)) - np.log(48 / 80))
    return Detector(weigh(texts, label), network)


def fit(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = MAX_LABELLED, max_bytes: int = MAX_TRAINING_BYTES
) -> Detector:
    """Train on at most about ``limit`` labelled documents outside the held-out
    fold, and at most about ``max_bytes`` of text, which bounds what is gathered.
    Texts of any length take part."""
    got = labelled(docs, labels, label, limit, max_bytes).select(F.coalesce("text", F.lit("")).alias("text"), "label").toArrow()
    got = got.sort_by([("text", "ascending"), ("label", "ascending")]).combine_chunks()
    texts = pa.concat_arrays([c.cast(pa.large_string()) for c in got["text"].chunks]) if len(got) else pa.array([], pa.large_string())
    return train(texts, got["label"].to_numpy())


def score(text: Column, detector: Detector) -> Column:
    """Toxicity of a text column, 0 to 1; NULL and empty texts are read as one
    window without words."""
    shared = SparkSession.active().sparkContext.broadcast(detector)

    @F.arrow_udf("double")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts), pa.float64())

    return compute(text)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    detector = fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), detector).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
