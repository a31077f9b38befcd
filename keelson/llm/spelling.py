"""Spelling variants: rare words tied to a frequent word one character away.

Two words that differ by one inserted, deleted or replaced character share one
half exactly, wherever the difference is.  An index over the suffixes of all words,
divided by delimiters, is searched by two schemes: match the first half and go on
to the right, or the second half and go on to the left, in both cases allowing one
error in the other half.  A scheme never turns, so each needs one direction of the
two-way index: the second scheme is the first one on words read backwards.

Words are dealt by the half that a scheme matches exactly, so a search meets all
words it can find in its own small index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.locations import new_location

LETTERS = "a-z\\u00C0-\\u00FF"
UPPER, LOWER = (bytes(range(a, a + 26)).decode() for a in (65, 97))
TYPO_EVERY = 199

MIN_LENGTH, MIN_COUNT, RATIO = 6, 5, 5

# Words and copies of them in one index, on average.
INDEXED = 40_000


class SuffixIndex:
    """Ranks of all suffixes of a list of distinct words, each read from its end.

    The words stand backwards in one text, each followed by a delimiter, so that a
    prefix of a word is matched from left to right by one step per character.  An
    interval of ranks holds the suffixes that begin with what was matched.
    """

    def __init__(self, words: list[str]):
        self.order = sorted(range(len(words)), key=lambda i: words[i][::-1])
        codes = np.frombuffer("".join(words[i][::-1] + "\0" for i in self.order).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.letters, code = np.unique(codes, return_inverse=True)
        self.words, n = len(words), len(code)
        # Delimiters are told apart by the order of their words, so every suffix
        # is unique and none is compared beyond its own word.
        ends = np.flatnonzero(code == 0)
        rank = code + self.words
        rank[ends] = np.arange(self.words)
        step = 1
        while True:
            after = np.append(rank[step:], np.full(min(step, n), -1)) + 1
            key = rank * (n + self.words + len(self.letters) + 2) + after[:n]
            by = np.argsort(key, kind="stable")
            new = np.cumsum(np.append(0, np.diff(key[by]) != 0))
            rank = np.empty(n, np.int64)
            rank[by] = new
            if new[-1] == n - 1:
                break
            step *= 2
        before = code[by - 1]
        self.size = n
        self.places = np.sort(before * n + np.arange(n))

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes in each interval that the letter comes before."""
        return np.searchsorted(self.places, letter * self.size + low), np.searchsorted(self.places, letter * self.size + high)

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(query, word)``: indexed words one error away from each query, with the
        error after its first ``exact`` characters.  The queries are indexed words."""
        length = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        text = np.append(np.searchsorted(self.letters, codes), 0)
        start = np.cumsum(length) - length
        # A state: query, characters used, interval of ranks, and whether the error is spent.
        query, used = np.arange(len(words)), np.zeros(len(words), np.int64)
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.words)
        spent = np.zeros(len(words), bool)
        found = []
        while len(query):
            more = used < length[query]
            whole = ~more & spent
            first, last = self.extend(0, low[whole], high[whole])
            hit = last > first
            found.append((query[whole][hit], first[hit]))
            letter = np.where(more, text[start[query] + np.minimum(used, length[query])], -1)
            nexts = []

            def follow(where, letters, steps, error):
                lo, hi = self.extend(letters, low[where], high[where])
                alive = hi > lo
                for k in steps:
                    on = alive & (more[where] | (k == 0))
                    nexts.append((query[where][on], used[where][on] + k, lo[on], hi[on], np.full(on.sum(), True) if error else spent[where][on]))

            follow(np.flatnonzero(more), letter[more], (1,), False)
            open_ = np.flatnonzero(~spent & (used >= exact[query]))
            if len(open_):
                for c in range(1, len(self.letters)):
                    # The letter is put in or takes the place of the next one.  Doubling
                    # the next letter is left to the end of its run.
                    follow(open_[letter[open_] != c], c, (0, 1), True)
                skip = open_[more[open_]]
                nexts.append((query[skip], used[skip] + 1, low[skip], high[skip], np.full(len(skip), True)))
            query, used, low, high, spent = (np.concatenate(p) for p in zip(*nexts, strict=True))
        hits = [np.concatenate(p) for p in zip(*found, strict=True)]
        return hits[0], np.array(self.order, np.int64)[hits[1]]


def spelling_counts(docs: DataFrame, id_col: str, text_col: str, typo_every: int = TYPO_EVERY) -> DataFrame:
    """``(word, n)`` of all letter runs, A-Z in lower case; of every run whose
    checksum with its document's id ``typo_every`` divides, one letter is left out."""
    run = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(f"[{LETTERS}]+"), F.lit(0))
    runs = docs.select(F.col(id_col).cast("string").alias("id"), F.explode(run).alias("run"))
    h = F.crc32(F.concat_ws(":", F.coalesce("id", F.lit("")), "run").cast("binary"))
    marked = runs.select("run", h.alias("h"))
    at = (F.col("h") % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    word = F.when(F.col("h") % typo_every == 0, shorter).otherwise(F.col("run"))
    return marked.select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n"))


_PAIRS = "word string, near string, near_n long"


def near_words(words: DataFrame, indexed: int = INDEXED) -> DataFrame:
    """Every ordered pair ``(word, near, near_n)`` of distinct words of ``words``
    (``word``, ``n``) that are one inserted, deleted or replaced character apart.

    Words need two characters or more.  A word is searched in the index of each of
    its halves; as a find it stands in the indexes of the halves that words one
    character shorter or longer have.
    """
    size = F.length("word")

    def halves(side, read, half):
        # The words that may find this one are of its length or one off it.
        lengths = F.array_distinct(F.transform(F.array(size - 1, size, size + 1), lambda n: half(n / 2).cast("int")))
        own = half(size / 2).cast("int")
        return F.transform(
            lengths,
            lambda k: F.struct(
                F.lit(side).alias("side"), read.alias("read"), F.left(read, k).alias("key"), k.alias("exact"), (k == own).alias("asks")
            ),
        )

    both = F.concat(halves(0, F.col("word"), F.floor), halves(1, F.reverse("word"), F.ceil))
    dealt = words.select("n", F.inline(both))
    parts = max(1, 4 * words.count() // indexed)
    group = F.pmod(F.xxhash64("side", "key"), F.lit(parts)).alias("part")

    def search(table: pa.Table) -> pa.Table:
        out = []
        for back in (0, 1):
            rows = table.filter(pa.compute.equal(table["side"], back))
            at = {}
            for word, n, asks, exact in zip(*(rows[c].to_pylist() for c in ("read", "n", "asks", "exact")), strict=True):
                at[word] = n, (exact if asks else at.get(word, (0, None))[1])
            if not at:
                continue
            known = list(at)
            queries = [w for w in known if at[w][1] is not None]
            if queries:
                q, k = SuffixIndex(known).near(queries, np.array([at[w][1] for w in queries]))
                turn = (lambda w: w[::-1]) if back else (lambda w: w)
                out += [(turn(queries[i]), turn(known[j]), at[known[j]][0]) for i, j in sorted(set(zip(q.tolist(), k.tolist())))]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.table({"word": pa.array(columns[0], pa.string()), "near": pa.array(columns[1], pa.string()), "near_n": pa.array(columns[2], pa.int64())})

    return dealt.select("*", group).groupBy("part").applyInArrow(search, _PAIRS).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of forms from each word of ``forms``
    (``word``, ``form``) ends.  Each round doubles the steps taken."""
    spark = forms.sparkSession
    while True:
        at = new_location(spark, "forms")
        forms.write.parquet(at)
        here = spark.read.parquet(at)
        ahead = here.select(F.col("word").alias("form"), F.col("form").alias("next"))
        further = here.join(ahead, "form", "left")
        if further.where("next IS NOT NULL").isEmpty():
            return here.select("word", F.col("form").alias("root"))
        forms = further.select("word", F.coalesce("next", "form").alias("form"))


def variants(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """One row per word: ``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root``.

    Words are the distinct letter runs of at least ``min_length`` characters that
    occur ``min_count`` times or more over all rows.  A word's form is its near word
    with the largest count (ties: the smallest), if that is at least ``ratio`` times
    its own.  ``root`` is where following forms ends, the word itself without one.

    NULL and empty texts hold no words.  Repeated rows count each time.  A NULL id
    counts as an empty one.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    at = new_location(spark, "words")
    counted = spelling_counts(docs, id_col, text_col)
    counted.where((F.length("word") >= min_length) & (F.col("n") >= min_count)).write.parquet(at)
    words = spark.read.parquet(at)
    near_at = new_location(spark, "near_words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")).write.parquet(near_at)
    near = spark.read.parquet(near_at).select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    tied = words.join(near, "word", "left")
    has = F.col("form_n") >= ratio * F.col("n")
    tied = tied.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has, F.col("form")).alias("form"), F.when(has, F.col("form_n")).alias("form_n"))
    roots = last_forms(tied.where("form IS NOT NULL").select("word", "form"))
    return tied.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """The frequent form of every rarer spelling in the documents."""
    return variants(spark.read.parquet(f"{tables}/documents.parquet")).select("word", "form", "root", "n", "n_near", "form_n")
