"""Spelling variants against brute force over all pairs.  All words are made up."""

import random
import re
import zlib
from collections import Counter

import numpy as np

from keelson.llm import spelling


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def some_words(rng, n, letters="abcé"):
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(4, 9))) for _ in range(n)}
    for w in list(words):
        i = rng.randrange(len(w))
        words |= {w[:i] + w[i + 1 :], w[:i] + "b" + w[i:]}
    return sorted(w for w in words if len(w) > 3)


def test_an_index_finds_every_word_one_error_after_the_exact_part():
    rng = random.Random(3)
    words = some_words(rng, 150) + ["a" * 300, "a" * 299]
    exact = np.array([len(w) // 2 for w in words])
    q, k = spelling.SuffixIndex(words).near(words, exact)
    got = {(words[i], words[j]) for i, j in zip(q, k, strict=True)}
    fits = lambda a, b: one_apart(a, b) and b[: len(a) // 2] == a[: len(a) // 2]
    tail = lambda a, b: one_apart(a[len(a) // 2 :], b[len(a) // 2 :])
    assert got == {(a, b) for a in words for b in words if fits(a, b) and tail(a, b)}


def test_near_words_match_all_pairs(spark):
    words = some_words(random.Random(5), 300) + ["x" * 3000, "x" * 3001]
    table = spark.createDataFrame([(w, len(w) * 7 + i) for i, w in enumerate(words)], "word string, n long")
    want = {(a, b, len(b) * 7 + j) for a in words for j, b in enumerate(words) if one_apart(a, b)}
    for indexed in (40_000, 100):
        got = [tuple(r) for r in spelling.near_words(table, indexed).collect()]
        assert len(got) == len(want) and set(got) == want


def brute_variants(rows):
    count = Counter()
    lower = {i: i + 32 for i in range(65, 91)}
    for i, t in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            run = run.translate(lower)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            count[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 199 == 0 else run] += 1
    n = {w: c for w, c in count.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    def root(w):
        return w if form[w] is None else root(form[w])
    return sorted((w, n[w], len(near[w]), form[w] or "", n.get(form[w], 0), root(w)) for w in n)


def test_variants_match_brute_force(spark):
    rng = random.Random(8)
    kinds = ["harbour", "harbor", "harbors", "harbours", "Harbur", "ÉCOLIER", "écolier", "ecolier", "straße", "strasse", "walking", "walkin", "wakling", "tokens", "tøkens"]
    weight = [900, 150, 25, 5, 5, 40, 200, 30, 60, 9, 300, 20, 6, 9, 5]
    rows = [(i if i % 9 else None, " ".join(rng.choices(kinds, weight, k=40)) + "! x1y×z") for i in range(60)]
    rows += [rows[3], (70, None), (71, ""), (72, "z" * 5000)] + [(80 + i, "q" * 3000) for i in range(6)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    got = sorted((r.word, r.n, r.n_near, r.form or "", r.form_n or 0, r.root) for r in spelling.variants(table).collect())
    assert got == brute_variants(rows)
    assert any(r[3] and r[3] != r[5] for r in got), "some chain has two steps"
    assert spelling.variants(table.limit(0)).count() == 0
