"""Probability of texts over all their segmentations into subwords.

A unigram model gives a segmentation the product of its pieces' probabilities,
and a text the sum over every way to cut it.  The forward recursion adds up all
cuts of a word in one sweep, in log space.  The pieces and their first weights
come from an existing vocabulary; how often each is used is then estimated from
the words of the corpus, where every segmentation counts as much as it is likely.
A word that the corpus holds is also a piece of its own, with its frequency.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.samples import held_out
from keelson.llm.words import CODE, LOWER, mix, pieces, words
from keelson.sources.locations import new_location

FOLDS = 10
ROUNDS = 2
PRIOR = 1000.0
HEAD = 1 << 20
LONGEST = 64

_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """Hashed pieces, sorted, with log probabilities; ``end`` closes a word.

    A piece is a string of bytes; a leading blank marks the start of a word.
    Every single byte is a piece, so every text can be cut.  What only begins a
    piece is listed too, with probability 0, so a search knows when to stop.
    """

    hashes: np.ndarray
    logp: np.ndarray
    longest: int
    end: float = 0.0

    def __post_init__(self) -> None:
        at = (self.hashes >> np.uint64(44)).astype(np.int64)
        self.slots = np.searchsorted(at, np.arange(1 << 20)).astype(np.int32)
        self.chain = int(np.bincount(at).max())
        self.padded = np.concatenate([self.hashes, np.full(self.chain, 2**64 - 1, np.uint64)])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash, -1 if it is not listed."""
        at = self.slots[hashes >> np.uint64(44)].astype(np.int64)
        out = np.where(self.padded[at] == hashes, at, -1)
        for k in range(1, self.chain):
            out = np.where(self.padded[at + k] == hashes, at + k, out)
        return out


def _hash(text: bytes) -> int:
    h = 0
    for b in text:
        h = (h * int(_STEP) + int(CODE[b])) % 2**64
    return h


def load_pieces(path: str | None = None) -> Pieces:
    """Pieces of a sentencepiece model and their scores.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.  If the model ranks its pieces
    instead of giving log probabilities, weights fall with rank as word
    frequencies do (Zipf's law).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    score: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
            text = model.id_to_piece(i).replace("▁", " ").encode().translate(LOWER.tobytes())
            score[text] = max(model.get_score(i), score.get(text, -np.inf))
    if all(s == int(s) for s in score.values()):
        score = {t: -float(np.log1p(-s)) for t, s in score.items()}
    least = min(score.values())
    score = {bytes([b]): least for b in range(256)} | score
    begun = {t[:k]: -np.inf for t in score for k in range(1, len(t))}
    found = sorted({_hash(t): s for t, s in (begun | score).items()}.items())
    logp = np.array([s for _, s in found])
    logp -= np.log(np.exp(logp).sum())
    return Pieces(np.array([h for h, _ in found], np.uint64), logp, max(map(len, score)))


def _batches(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as matrices of byte codes, a blank before each."""
    size = end - start
    order = np.argsort(size, kind="stable")
    bounds = np.flatnonzero(np.diff(size[order], prepend=-1))
    for group in np.split(order, bounds[1:]):
        n = int(size[group[0]]) if len(group) else 0
        for part in np.array_split(group, max(1, len(group) * (n + 1) // (1 << 18))):
            if len(part):
                text = data[start[part][:, None] + np.arange(n)]
                yield part, CODE[np.concatenate([np.full((len(part), 1), 32, np.uint8), text], axis=1)]


def _arcs(codes: np.ndarray, model: Pieces) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces in the words: start, end, which words, and the piece in each."""
    for i in range(codes.shape[1]):
        on, h = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for j in range(i, codes.shape[1]):
            h = h * _STEP + codes[on, j]
            found = model.find(h)
            left = found >= 0
            on, h, found = on[left], h[left], found[left]
            if not len(on):
                break
            whole = model.logp[found] > -np.inf
            yield i, j + 1, on[whole], found[whole]


def log_likelihood(data: np.ndarray, start: np.ndarray, end: np.ndarray, model: Pieces, weight: np.ndarray | None = None, used: np.ndarray | None = None) -> np.ndarray:
    """Log probability of each word, summed over its segmentations.

    With ``used``, adds the expected number of uses of each piece to it, every
    word counting ``weight`` times.
    """
    out = np.zeros(len(start))
    for part, codes in _batches(data, start, end):
        size = codes.shape[1]
        if size > LONGEST:
            out[part] = [_long(row, model, None if used is None else (used, weight[k])) for k, row in zip(part, codes, strict=True)]
            continue
        forward = np.full((size + 1, len(part)), -np.inf)
        forward[0] = 0
        arcs = list(_arcs(codes, model))
        for i, j, on, p in arcs:
            forward[j, on] = np.logaddexp(forward[j, on], forward[i, on] + model.logp[p])
        out[part] = forward[-1]
        if used is not None:
            backward = np.full((size + 1, len(part)), -np.inf)
            backward[-1] = 0
            for i, j, on, p in reversed(arcs):
                step = model.logp[p] + backward[j, on]
                backward[i, on] = np.logaddexp(backward[i, on], step)
                share = np.exp(forward[i, on] + step - forward[-1, on]) * weight[part[on]]
                used += np.bincount(p, weights=share, minlength=len(used))
    return out


def _long(codes: np.ndarray, model: Pieces, count: tuple | None) -> float:
    """The same for one very long word, keeping only arcs of piece length."""
    n = len(codes)
    reach = min(n, model.longest)
    found, h = np.full((reach, n), -1, np.int64), np.zeros(n, np.uint64)
    for k in range(reach):
        h[: n - k] = h[: n - k] * _STEP + codes[k:]
        found[k, : n - k] = model.find(h[: n - k])
    logp = np.append(model.logp, -np.inf)
    forward = np.full(n + 1, -np.inf)
    forward[0] = 0
    for j in range(1, n + 1):
        k = np.arange(min(j, reach))
        forward[j] = np.logaddexp.reduce(forward[j - 1 - k] + logp[found[k, j - 1 - k]])
    if count is not None:
        used, weight = count
        backward = np.full(n + 1, -np.inf)
        backward[n] = 0
        for i in range(n - 1, -1, -1):
            k = np.arange(min(n - i, reach))
            p = found[k, i]
            steps = logp[p] + backward[i + 1 + k]
            backward[i] = np.logaddexp.reduce(steps)
            np.add.at(used, p[p >= 0], weight * np.exp(forward[i] + steps[p >= 0] - forward[n]))
    return float(forward[n])


def count_words(docs: DataFrame) -> DataFrame:
    """``(hash, word, n)`` of all words of ``docs.text``; ``n`` counts them where
    ``docs.learn`` is true.  Words have lower-case ASCII letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            at = 0
            for part in pieces(batch.column(0), 4 << 20):
                w = words(part)
                hashes, first, which = np.unique(w.hash, return_index=True, return_inverse=True)
                n = np.bincount(which, weights=learn[at + w.row], minlength=len(hashes)).astype(np.int64)
                at += len(part)
                size = w.end[first] - w.start[first]
                offsets = np.concatenate([[0], np.cumsum(size)])
                take = np.repeat(w.start[first] - offsets[:-1], size) + np.arange(offsets[-1])
                text = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[w.data[take]])])
                for k in range(0, len(size), 50_000):
                    cut = slice(k, k + 50_000)
                    yield pa.record_batch([pa.array(hashes[cut].view(np.int64)), text[cut].cast(pa.binary()), pa.array(n[cut])], names=["hash", "word", "n"])

    return docs.select("text", "learn").mapInArrow(count, "hash long, word binary, n long").groupBy("hash", "word").agg(F.sum("n").alias("n"))


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    _, where, what = column.buffers()
    offsets = np.frombuffer(where, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(what or b"", np.uint8), offsets[:-1], offsets[1:]


def adapt(model: Pieces, counted: DataFrame, distinct: int, prior: float = PRIOR) -> Pieces:
    """Re-estimate how often each piece is used from the ``distinct`` words with
    ``n`` above 0, added to ``prior`` uses spread as the model has them.  Each
    word counts once, since its repeats are whole pieces.  One number per piece
    and task is shuffled."""
    shared = counted.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(len(shared.value.hashes))
        for batch in batches:
            log_likelihood(*_bytes(batch.column(0)), shared.value, np.ones(batch.num_rows), used)
        some = np.flatnonzero(used)
        yield pa.record_batch([pa.array(some), pa.array(used[some])], names=["piece", "used"])

    sums = counted.where("n > 0").select("word").mapInArrow(expect, "piece long, used double").groupBy("piece").agg(F.sum("used").alias("used"))
    used = prior * np.exp(model.logp)
    for row in sums.toLocalIterator():
        used[row["piece"]] += row["used"]
    total = used.sum() + distinct + 1
    with np.errstate(divide="ignore"):
        logp = np.log(used / total)
    return Pieces(model.hashes, logp, model.longest, float(np.log((distinct + 1) / total)))


def score_texts(docs: DataFrame, model: Pieces, rounds: int = ROUNDS) -> DataFrame:
    """Score the texts of ``docs`` (``id``, ``text``, ``learn``), learning from
    those where ``learn`` is true.

    Returns ``id``, ``learn``, ``n_tokens`` (words and an end), ``n_known`` (seen
    in learnt texts), ``train_tokens``, ``base_score`` (log10 probability under
    smoothed word frequencies) and ``score`` (log10 probability over all
    segmentations).  A NULL text is empty: it consists of the end alone.  Rows
    that share an id are scored apart.

    The table of word counts grows with the corpus and is never gathered.  Words
    that make up at least ``1 / HEAD`` of all tokens, of which there can be only
    ``HEAD``, are looked up where the texts are read; each text's other words
    meet their counts in a join.
    """
    spark = docs.sparkSession
    docs = docs.select("id", F.coalesce("text", F.lit("")).alias("text"), "learn")
    counted_at, scored_at = new_location(spark, "words"), new_location(spark, "word-scores")
    count_words(docs).write.parquet(counted_at)
    counted = spark.read.parquet(counted_at)
    texts = docs.where("learn").count()
    seen = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("distinct"), F.count_if(F.col("n") == 1).alias("once")).first()
    tokens, distinct = seen["tokens"] + texts, seen["distinct"] + (texts > 0)
    for _ in range(rounds):
        model = adapt(model, counted, seen["distinct"])
    shared = spark.sparkContext.broadcast(model)
    total = seen["tokens"]
    # Good and Turing: new words are as frequent as words seen once.
    new = (seen["once"] + 1) / (total + 2)
    end = (texts + 1) / (tokens + 2)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = log_likelihood(*_bytes(batch.column(1)), shared.value) + shared.value.end + np.log(new)
            with np.errstate(divide="ignore"):
                whole = np.log((1 - new) * batch.column(2).to_numpy() / max(1, total))
            logp = np.logaddexp(whole, cut) + np.log(1 - end)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(logp)], names=["hash", "n", "logp"])

    counted.select("hash", "word", "n").mapInArrow(likelihood, "hash long, n long, logp double").write.parquet(scored_at)
    known = spark.read.parquet(scored_at)
    head = known.where(F.col("n") >= F.lit(max(1, tokens / HEAD))).toArrow()
    order = np.argsort(head["hash"].to_numpy().view(np.uint64))
    frequent = spark.sparkContext.broadcast(
        (head["hash"].to_numpy().view(np.uint64)[order], np.log10(head["n"].to_numpy()[order] + 0.1), head["logp"].to_numpy()[order])
    )
    parts = docs.select("id", "text", "learn").withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _lookup(frequent), f"row long, id {docs.schema['id'].dataType.simpleString()}, learn boolean, word long, n int, tokens long, known long, base double, logp double"
    )
    rare = known.select(F.col("hash").alias("word"), F.log10(F.col("n") + 0.1).alias("c"), (F.col("n") > 0).cast("long").alias("is_known"), F.col("logp").alias("p"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    sums = (
        parts.join(rare, "word", "left")
        .groupBy("row")
        .agg(
            F.max("id").alias("id"),
            F.max("learn").alias("learn"),
            F.sum("tokens").alias("n_tokens"),
            F.sum(F.col("known") + F.col("n") * zero("is_known")).alias("n_known"),
            F.sum(F.col("base") + F.col("n") * zero("c")).alias("base"),
            F.sum(F.col("logp") + F.col("n") * zero("p")).alias("logp"),
        )
    )
    lowest = float(np.log10(tokens + 0.1 * (distinct + 1)))
    return sums.select(
        "id",
        "learn",
        (F.col("n_tokens") + 1).alias("n_tokens"),
        (F.col("n_known") + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(texts + 0.1)) - (F.col("n_tokens") + 1) * lowest).alias("base_score"),
        ((F.col("logp") + float(np.log(end))) / float(np.log(10))).alias("score"),
    )


def _lookup(frequent):
    """For each text, a row with the sums over its frequent words, and a row for
    each of its other words with how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, base, logp = frequent.value
        for batch in batches:
            at = 0
            for part in pieces(batch.column(1)):
                own = batch.slice(at, len(part))
                at += len(part)
                w = words(part)
                spot = np.minimum(np.searchsorted(hashes, w.hash), max(0, len(hashes) - 1))
                hit = hashes[spot] == w.hash if len(hashes) else np.zeros(len(w.hash), bool)
                add = lambda v: np.bincount(w.row[hit], weights=v[spot[hit]], minlength=len(part)).astype(float)
                pairs = np.stack([w.row[~hit].astype(np.uint64), w.hash[~hit]], axis=1)
                order = np.lexsort((pairs[:, 1], pairs[:, 0]))
                pairs = pairs[order]
                new = np.flatnonzero(np.any(np.diff(pairs, axis=0, prepend=np.full((1, 2), 2**64 - 1, np.uint64)) != 0, axis=1))
                row, n = pairs[new, 0].astype(np.int64), np.diff(np.append(new, len(pairs)))
                none = lambda v, kind: pa.concat_arrays([v.cast(kind), pa.nulls(len(row), kind)])
                full = lambda v: pa.array(np.concatenate([v, np.zeros(len(row), np.asarray(v).dtype)]))
                names = own.column(3).to_numpy()
                # A text's own row meets some word or none in the join; as it counts 0 times, that adds nothing.
                yield pa.record_batch(
                    [
                        pa.array(np.concatenate([names, names[row]])),
                        none(own.column(0), own.column(0).type),
                        none(own.column(2), pa.bool_()),
                        pa.array(np.concatenate([mix(names.astype(np.uint64)), pairs[new, 1]]).view(np.int64)),
                        pa.array(np.concatenate([np.zeros(len(part)), n]).astype(np.int32)),
                        full(w.per_text()),
                        full(np.bincount(w.row[hit], minlength=len(part))),
                        full(add(base)),
                        full(add(logp)),
                    ],
                    names=["row", "id", "learn", "word", "n", "tokens", "known", "base", "logp"],
                )

    return run


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    apart = held_out(F.col("doc_id"), FOLDS)
    found = score_texts(docs.select(F.col("doc_id").alias("id"), "text", (~apart).alias("learn")), load_pieces())
    return found.select(
        F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
