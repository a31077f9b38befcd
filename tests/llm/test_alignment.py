"""Cross-tokenizer alignment against a plain reading of its rules.  All texts are made up."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from keelson.llm import alignment

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = [
    "Plain words, twice: plain words.", "naïve café — 東京 🦀 𠮷", "", None, " two  blanks\n\n\tand tabs ", "<|endoftext|> and <s> are text",
    "a▁b", "x", "Straße", "x" * 3000 + " y", " " * 40_000 + "end", "Plain words, twice: plain words.", "don't 12345 $%&",
]


def spans(ids, spelt):
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(spelt[i])))
        at = out[-1][2]
    return out


def expected(texts):
    both = alignment.Aligner(BYTES, PIECES)
    rows, held = [], Counter()
    for t in texts:
        whole = (" " + (t or "")).encode()
        a = both.a.patient.encode(whole.decode(), add_special_tokens=False).ids if t else []
        b = both.b.encode([t])[0] if t else []
        if not t or any(b"".join(v.spelt[i] for i in ids) != whole for ids, v in ((a, both.a), (b, both.b))):
            rows.append(((0, 0, 0), "", []))
            continue
        a, b = spans(a, both.a.spelt), spans(b, both.b.spelt)
        common = sorted({e for *_, e in a} & {e for *_, e in b})
        side = lambda s, i, j: ",".join(str(x) for x, _, e in s if i < e <= j)
        text = ";".join(f"{side(a, i, j)}|{side(b, i, j)}" for i, j in zip([0, *common], common))
        near = [(x, y) for x, i, j in a for y, k, m in b if i < m and k < j]
        held.update(set(near))
        rows.append(((len(a), len(b), len(common)), hashlib.sha256(text.encode()).hexdigest(), near))
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return [(*n, len(p), sum(held[q] == most[q[0]] for q in p), sum(held[q] for q in p), h) for n, h, p in rows]


@pytest.mark.parametrize("max_shared", [10**6, 0])
def test_alignment_matches_brute_force(spark, max_shared):
    rows = [(i if i else None, t, 7, 8) for i, t in enumerate([*TEXTS, TEXTS[0]])]
    table = spark.createDataFrame(rows, "doc_id long, text string, a int, row int")
    got = alignment.align_documents(table, "doc_id", "text", BYTES, PIECES, max_shared).collect()
    want = [(r[0], *w) for r, w in zip(rows, expected([r[1] for r in rows]), strict=True)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert alignment.align_documents(table.limit(0), "doc_id", "text", BYTES, PIECES).count() == 0


def test_fast_and_patient_encoders_agree():
    v = alignment.ByteVocabulary(BYTES)
    rng = random.Random(4)
    letters = [chr(c) for c in (*range(1, 400), *range(0x300, 0x340), *range(0x2000, 0x2040), 0x3000, 0x1F600, 0x660)]
    for _ in range(2000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(1, 14)))
        assert v.fast.encode_ordinary(text) == v.patient.encode(text, add_special_tokens=False).ids
