"""Secrets in texts: known shapes, and values next to a credential word that are hard to guess.

Known shapes are found by patterns.  What stands next to a word like "password" may
be a secret of any shape, or the next word of a sentence.  The cost of guessing it
tells: the cheapest way to put the value together from common words, dates, repeats,
keyboard walks and single characters, found by dynamic programming over its
positions.  A value that takes too many guesses is a secret.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from bisect import bisect_right
from hashlib import sha256
from itertools import accumulate
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known shapes, found from left to right.  Too short ones are dropped afterwards.
ASSIGN = re.compile(r"""(?ia:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
ASSIGNED = 12
KINDS = ("assign", "access", "hex", "guess")

# A value that a credential word introduces: quoted, or up to the next blank.
CONTEXT = re.compile(
    r"""(?ia:\b(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|credentials?|api[_-]?key|private[_-]?key|bearer)["']?(?:\x20*(?::|=>?)\x20*|\x20+is:?\x20+)(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+)))"""
)
WORDS = ("password", "passwd", "passphrase", "passcode", "pass", "pwd", "pin", "secret", "token", "credential", "key", "bearer")

# Decimal logarithm of the guesses from which a value counts as hard to guess.
HARD = 10.0

LONGEST_WORD, LONGEST_UNIT = 20, 16
ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED = str.maketrans('~!@#$%^&*()_+{}|:"<>?', "`1234567890-=[]\\;',./")
LEET = str.maketrans("@4831!05$7", "aabeiiosst")
DATE = re.compile(
    r"(?:19|20)\d\d(?:([-/. ]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01]))?"
    r"|(?:0?[1-9]|[12]\d|3[01])([-/. ]?)(?:0?[1-9]|1[0-2])\2(?:19|20)?\d\d"
)
YEARS = 120


def _beside() -> dict[str, dict[str, tuple[int, bool]]]:
    """The keys that touch each key, with the way there: rows down, and right or left."""
    at = {k: (x + shift, y) for y, (row, shift) in enumerate(zip(ROWS, (0, 1.5, 1.75, 2.25), strict=True)) for x, k in enumerate(row)}
    touch = lambda dx, dy: abs(dx) == 1 if dy == 0 else abs(dy) == 1 and abs(dx) < 1
    return {k: {o: (v - y, u > x) for o, (u, v) in at.items() if touch(u - x, v - y)} for k, (x, y) in at.items()}


BESIDE = _beside()


def character_cost(c: str) -> float:
    """Guesses for one character of its class: digit, letter, or any other."""
    return log10(10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 100)


class Guesser:
    """Guess costs with the words of a ranked list: the more common, the cheaper."""

    def __init__(self, words: dict[str, int]):
        self.words = words
        self.cost = functools.lru_cache(maxsize=100_000)(self._cost)

    def spans(self, value: str) -> list[tuple[int, int, float]]:
        """``(start, end, cost)`` of all words, dates, repeats and keyboard walks.

        Repeats and walks run as far as they go.  A repeat's cost includes its unit,
        which is guessed character by character.
        """
        n, plain = len(value), value.lower()
        plain = plain if len(plain) == n else value
        straight = plain.translate(LEET)
        out = []
        for i in range(n):
            for j in range(i + 3, min(n, i + LONGEST_WORD) + 1):
                for text, extra in ((plain[i:j], 0), (straight[i:j], log10(2))):
                    if text in self.words:
                        upper = 0 if value[i:j] == value[i:j].lower() else log10(2) if value[i:j].istitle() or value[i:j].isupper() else log10(j - i) + 1
                        out.append((i, j, log10(1 + self.words[text]) + extra + upper))
                        break
            date = DATE.match(value, i)
            if date:
                out.append((i, date.end(), log10(YEARS if date.end() - i == 4 else 366 * YEARS)))
        single = list(accumulate(map(character_cost, value), initial=0.0))
        for unit in range(1, min(LONGEST_UNIT, n // 2) + 1):
            same = 0
            for i in range(n - unit - 1, -1, -1):
                same = same + 1 if value[i] == value[i + unit] else 0
                times = 1 + same // unit
                if times > 1 and times * unit > 2:
                    out.append((i, i + times * unit, single[i + unit] - single[i] + log10(times)))
        keys, end, turns, way = plain.translate(SHIFTED), 0, 0, None
        for i in range(n - 2, -1, -1):
            step = BESIDE.get(keys[i], {}).get(keys[i + 1])
            if step is None:
                way = None
                continue
            end, turns = (end, turns + (step != way)) if way else (i + 2, 1)
            way = step
            if end - i > 2:
                out.append((i, end, log10(len(BESIDE) * (end - i)) + turns * log10(5)))
        return out

    def _cost(self, value: str) -> float:
        """Decimal logarithm of the guesses that the cheapest segmentation takes."""
        best = [0.0] + [float("inf")] * len(value)
        starts: dict[int, list[tuple[int, float]]] = {}
        for i, j, cost in self.spans(value):
            starts.setdefault(i, []).append((j, cost))
        for i, c in enumerate(value):
            for j, cost in (*starts.get(i, ()), (i + 1, character_cost(c))):
                best[j] = min(best[j], best[i] + cost)
        return best[-1]


@functools.lru_cache(maxsize=2)
def guesser(path: str) -> Guesser:
    """A guesser whose words are the letter tokens of a ranked vocabulary file, in
    which each line holds a base64 token and its rank."""
    words: dict[str, int] = {}
    with open(path, "rb") as f:
        for token, rank in map(bytes.split, f):
            word = base64.b64decode(token).decode("utf-8", "replace").strip().lower()
            if len(word) >= 3 and word.isalpha():
                words.setdefault(word, int(rank))
    return Guesser(words)


def base_spans(text: str, low: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all known shapes, sorted; ``kind`` is a place
    in ``KINDS``, ``low`` the text in lower case."""
    found = []
    if any(w in low for w in ("password", "passwd", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def guessed_spans(
    text: str, low: str, known: list[tuple[int, int, int]], guess: Guesser, hard: float = HARD
) -> list[tuple[int, int, int]]:
    """Values next to credential words that are hard to guess and lie in no known
    shape.  Letters alone after "is" are the next word of a sentence."""
    if not any(w in low for w in WORDS):
        return []
    starts, reach = [s for s, *_ in known], list(accumulate((e for *_, e in known), max))
    found = []
    for m in CONTEXT.finditer(text):
        begin, end = m.span(m.lastindex)
        if m.lastindex == 3:
            value = m[3].rstrip(".,;:!?)")
            end = begin if value.isalpha() and text[m.start() : begin].rstrip(" :").lower().endswith("is") else begin + len(value)
        before = bisect_right(starts, end - 1)
        if end > begin and not (before and reach[before - 1] > begin) and guess.cost(text[begin:end]) >= hard:
            found.append((begin, 3, end))
    return found


def written(spans: list[tuple[int, int, int]]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


_FOUND = "n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string"


def find_secrets(text: Column, vocabulary: str, hard: float = HARD) -> Column:
    """A struct per text: spans found of each kind, a SHA-256 of the known shapes, and
    all spans as ``kind:start:end`` in code points, sorted by start and kind.

    NULL is read as an empty text, which has no spans.  Texts are searched whole.
    """

    @F.arrow_udf(_FOUND)
    def compute(texts: pa.Array) -> pa.Array:
        guess, rows = guesser(vocabulary), []
        for t in texts:
            value = t.as_py() or ""
            low = value.lower()
            known = base_spans(value, low)
            spans = sorted(known + guessed_spans(value, low, known, guess, hard))
            counts = [sum(k == kind for _, k, _ in spans) for kind in range(4)]
            rows.append((*counts, sha256(written(known).encode()).hexdigest(), written(spans)))
        names = [f.split()[0] for f in _FOUND.split(", ")]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        columns = list(zip(*rows, strict=True)) or [()] * 6
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return compute(text)


def document_secrets(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Secrets in every document.  ``vocabulary`` names a ranked word list, by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = docs.select("doc_id", find_secrets(F.col("text"), path).alias("s"))
    return found.select("doc_id", "s.n_assign", "s.n_access", "s.n_hex", "s.base_sha256", "s.spans", "s.n_guess")
