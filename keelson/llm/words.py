"""Words of many texts at once, straight from Arrow's buffers.

Operators that must look at every word of a corpus run inside Arrow UDFs.  A
Python loop over words would dominate their cost, so the functions here find
word bounds and 64-bit word hashes with numpy over the UTF-8 bytes of a whole
batch.  A word is a maximal run of characters other than the ASCII white space
(blank, tab to carriage return); letters A-Z count as their lower-case forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 20

WHITE = np.zeros(256, dtype=bool)
WHITE[[32, *range(9, 14)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_STEP = 0x9E3779B97F4A7C15
CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))[LOWER]

# Hash codes under which a word equals itself followed by ASCII punctuation.
BARE = CODE.copy()
BARE[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = 0


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Tables:
    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up = _powers(_STEP, n)
            cls.down = _powers(pow(_STEP, -1, 2**64), n)
        return cls.up, cls.down


@dataclass
class Words:
    """Words in reading order: text number, byte bounds in ``data``, and hash."""

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def text(self, i: int) -> bytes:
        """The word's bytes as written."""
        return self.data[self.start[i] : self.end[i]].tobytes()

    def per_text(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.row, minlength=len(self.offsets) - 1)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; NULL is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, where, what = texts.buffers()
    offsets = np.frombuffer(where, dtype=kind)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, kind)
    data = np.frombuffer(what, dtype=np.uint8) if what is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def pieces(texts: pa.Array, limit: int = SEGMENT) -> Iterator[pa.Array]:
    """Slices of whole texts holding about ``limit`` bytes each, so that arrays
    built per byte or word stay small; a longer text comes alone."""
    _, offsets = buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield texts.slice(first, last - first)
        first = last


def words(texts: pa.Array, code: np.ndarray = CODE) -> Words:
    """All words of all texts, hashed by the ``code`` of each byte.

    Works through the bytes in segments cut between words, so temporary arrays
    do not grow with a very long text.
    """
    data, offsets = buffers(texts)
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        stop = min(len(data), at + SEGMENT)
        if stop < len(data):
            stop = _cut(data, offsets, at, stop)
        part = data[at:stop]
        inside = ~WHITE[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[0] = edge[-1] = True
        inner = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop, "right")]
        edge[inner - at] = True
        before = np.concatenate(([False], inside[:-1]))
        after = np.concatenate((inside[1:], [False]))
        start = np.flatnonzero(inside & (edge[:-1] | ~before))
        end = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
        up, down = _Tables.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(code[part] * up[: len(part)], out=sums[1:])
        hashes.append((sums[end] - sums[start]) * down[start])
        starts.append(start + at)
        ends.append(end + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = join(starts, np.int64)
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(data, offsets, row, start, join(ends, np.int64), join(hashes, np.uint64))


def _cut(data: np.ndarray, offsets: np.ndarray, at: int, stop: int) -> int:
    """A place near ``stop`` that splits no word: the last white space or text
    start before it, else the first one after it."""
    white = np.flatnonzero(WHITE[data[max(at, stop - 4096) : stop]])
    if len(white):
        return max(at, stop - 4096) + int(white[-1]) + 1
    bound = offsets[np.searchsorted(offsets, stop, "right") - 1]
    if bound > at:
        return int(bound)
    while stop < len(data):
        white = np.flatnonzero(WHITE[data[stop : stop + SEGMENT]])
        bound = offsets[min(np.searchsorted(offsets, stop), len(offsets) - 1)]
        if len(white):
            return min(stop + int(white[0]) + 1, int(bound))
        if bound <= stop + SEGMENT:
            return int(bound)
        stop += SEGMENT
    return len(data)


def shingle_hashes(word_hash: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the position of
    each run's first word; repeats are kept."""
    n = len(word_hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    mixed, out = mix(word_hash), np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_STEP) + mixed[k : k + n]
    first = np.flatnonzero(row[:n] == row[size - 1 :])
    return mix(out[first]), first
