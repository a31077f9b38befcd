"""Where two tokenizers cut the same text alike, and which of their tokens meet.

Both tokenizers' tokens spell the same bytes, so the places where a token of each
ends cut a text into groups that hold the same bytes on both sides.  The ends of
each side are kept in a dictionary from end to index; the keys they share, sorted,
slice both id lists.  Within a group every stretch between neighbouring ends links
the two tokens that cover it.  How many documents link a pair of ids tells which
token of the one vocabulary stands for a token of the other.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.words import pieces
from keelson.sources.locations import new_location

# The split rule of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The faster of two equal encoders gives up on longer runs of white space.
MAX_BLANKS = 1 << 15

# Counts of this many id pairs, at 16 bytes each, are sent to every executor; more are joined by a shuffle.
MAX_SHARED = 8_000_000


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones stand
    for themselves, the others for the letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteVocabulary:
    """A byte-level BPE vocabulary stored as JSON.  ``spelt`` holds each token's bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        special = {t["content"] for t in stored["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in stored["model"]["vocab"].items() if t not in special}
        self.spelt = [b""] * (1 + max(ranks.values()))
        for t, i in ranks.items():
            self.spelt[i] = t
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.patient = tokenizers.Tokenizer.from_file(path)
        self.patient.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        if len(text) > MAX_BLANKS and max(map(len, re.findall(r"\s+", text)), default=0) > MAX_BLANKS:
            return self.patient.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceVocabulary:
    """A sentencepiece vocabulary, which puts a blank before each text."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.spelt = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece) if self.model.is_byte(i) else None
            self.spelt.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def group(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before each end that both sides have."""
    at_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1)))
    at_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1)))
    common = sorted(at_a.keys() & at_b.keys())
    return tuple(np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (at_a, at_b))


def links(ends_a: np.ndarray, ends_b: np.ndarray, cut_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of tokens whose byte ranges overlap: one pair for each
    stretch up to an end of the second side, or of the first alone."""
    alone = np.delete(np.arange(len(ends_a)), cut_a - 1)
    return (
        np.concatenate([np.searchsorted(ends_a, ends_b), alone]),
        np.concatenate([np.arange(len(ends_b)), np.searchsorted(ends_b, ends_a[alone])]),
    )


class Aligner:
    """Both vocabularies, with the text of every id for :meth:`spell`."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = ByteVocabulary(byte_path), PieceVocabulary(piece_path)
        self.size_a, self.size_b = (np.array([len(t) for t in v.spelt]) for v in (self.a, self.b))
        # Ids as text, one byte per column: of the first side followed by a comma or
        # bar, of the second by a comma or semicolon.
        marks = ((len(self.a.spelt), b",", b"|"), (len(self.b.spelt), b",", b";"))
        written = [b"%d%s" % (i, m) for n, *both in marks for m in both for i in range(n)]
        self.written = np.array(written, dtype="S").view(np.uint8).reshape(len(written), -1)

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of both sides for each text, or none if they do not spell a blank and the text."""
        for text, b in zip(texts, self.b.encode(texts), strict=True):
            whole = " " + text
            # Byte-level tokens spell any text; pieces may stand for other characters.
            spelt = text and b"".join(map(self.b.spelt.__getitem__, b)) == whole.encode()
            yield (self.a.encode(whole), b) if spelt else ([], [])

    def spell(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> bytes:
        """All groups as text: ``a1,a2|b1;a3|b2,b3``."""
        n_a, n_b = len(self.a.spelt), len(self.b.spelt)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[cut_a - 1] = last_b[cut_b - 1] = 1
        # A token comes after the tokens of the other side in the groups before it.
        before_a, before_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, cut_b)[before_a]] = a + last_a * n_a
        order[np.arange(len(b)) + cut_a[before_b]] = b + last_b * n_b + 2 * n_a
        letters = self.written[order]
        return letters[letters != 0].tobytes()[:-1]

    def align(self, a: list[int], b: list[int]) -> tuple:
        """``(n_a, n_b, n_groups, n_links, groups_sha256, a, b, times)``: counts, the
        hashed groups, and each distinct pair of linked ids with its occurrences."""
        if not a:
            none = np.zeros(0, np.int32)
            return 0, 0, 0, 0, "", none, none, none
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        cut_a, cut_b = group(ends_a, ends_b)
        i, j = links(ends_a, ends_b, cut_a)
        pairs, times = np.unique(a[i] << 32 | b[j], return_counts=True)
        digest = sha256(self.spell(a, b, cut_a, cut_b)).hexdigest()
        return len(a), len(b), len(cut_a), len(i), digest, pairs >> 32, pairs & 0xFFFFFFFF, times


@functools.lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """Both vocabularies, read once in each process."""
    return Aligner(byte_path, piece_path)


_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a array<int>, b array<int>, times array<int>"


def align_texts(text: Column, byte_path: str, piece_path: str) -> Column:
    """A struct of what :meth:`Aligner.align` finds in each text."""

    @F.arrow_udf(_ALIGNED)
    def compute(texts: pa.Array) -> pa.Array:
        both = aligner(byte_path, piece_path)
        found = [both.align(*ids) for part in pieces(texts.fill_null("")) for ids in both.encode(part.to_pylist())]
        names = [f.split()[0] for f in _ALIGNED.split(", ")]
        columns = list(zip(*found, strict=True)) or [()] * len(names)
        lists = []
        for parts in columns[5:]:
            offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *parts]).astype(np.int32)))
        return pa.StructArray.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.string()), *lists], names
        )

    return compute(text)


def align_documents(docs: DataFrame, id_col: str, text_col: str, byte_path: str, piece_path: str, max_shared: int = MAX_SHARED) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``.

    A pair's count is the number of rows that link it; ``count_sum`` adds it up over
    a text's links, ``n_best`` counts the links whose pair has the highest count of
    its first id.  NULL and empty texts, and texts that a tokenizer does not spell
    out as they are, have no tokens: zeros and an empty hash.  Repeated rows and
    NULL ids each give a row of their own; other columns play no part.  An empty
    table gives an empty result.

    Texts are encoded once; the distinct pairs of each are stored.  The counts go to
    all executors only if there are at most ``max_shared`` of them.
    """
    spark = docs.sparkSession
    at = new_location(spark, "alignments")
    aligned = align_texts(F.col(text_col), byte_path, piece_path)
    docs.select(F.col(id_col).alias("id"), aligned.alias("x")).select(
        F.monotonically_increasing_id().alias("row"), "id", "x.*"
    ).write.parquet(at)
    stored = spark.read.parquet(at)
    pair = F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b").cast("long")).alias("pair")
    met = stored.select("row", F.inline(F.arrays_zip("a", "b", "times"))).select("row", pair, "times")
    counts_at = new_location(spark, "pair_counts")
    met.groupBy("pair").agg(F.count("*").alias("docs")).write.parquet(counts_at)
    counts = spark.read.parquet(counts_at)
    first = F.shiftright("pair", 32)
    # At most one row per id of the first vocabulary.
    most = F.broadcast(counts.groupBy(first.alias("a")).agg(F.max("docs").alias("most")))
    ranked = counts.join(most, first == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    if counts.count() <= max_shared:
        ranked = F.broadcast(ranked)
    sums = met.join(ranked, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")
    )
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return stored.drop("a", "b", "times").join(sums, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links", whole("n_best"), whole("count_sum"), "groups_sha256"
    )


def aligned_documents(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, in whole.

    ``vocabularies`` is the folder of both files, by default ``TOKENIZER_DIR``.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = align_documents(docs, "doc_id", "text", f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return found.withColumnRenamed("id", "doc_id")
