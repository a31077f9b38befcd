"""Operators on small made-up tables with odd rows, against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from keelson.llm import archives, decontaminate, lattice, lines, packing, quality, sharding, simhash, topk, toxicity
from keelson.llm.words import words

DOCS = "doc_id long, text string, source string, fp string, host string, label int"


def made_up_text(rng, n):
    return " ".join(rng.choice(["alpha", "Beta", "gamma,", "délta", "eps", "zeta.", "eta", "theta"]) + str(rng.randrange(60)) for _ in range(n))


def docs(spark):
    """Texts of many lengths, copies, a near copy, repeated rows, NULLs; all made up."""
    rng = random.Random(5)
    texts = [made_up_text(rng, n) for n in (1, 2, 3, 4, 40, 200, 300, 900)] + ["", " \n ", None, None, "x" * 70_000 + " y"]
    texts += [texts[6]] * 5 + [texts[7] + " end"]
    rows = [(i, t, f"s{i % 2}" if i % 5 else None, "f", "h", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, texts[5], None, "f", "h", 1)], DOCS)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_words_match_a_regular_expression():
    texts = ["One  two\nTHREE\x0bfour", "", None, "é ü x", " y "]
    w = words(pa.array(texts))
    want = [(i, m.encode()) for i, t in enumerate(texts) for m in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert [(int(r), w.text(i)) for i, r in enumerate(w.row)] == want


def brute_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    runs = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    table = docs(spark)
    got = simhash.near_duplicates(table).collect()
    rows = [(r.doc_id, brute_fingerprint(r.text)) for r in table.collect()]
    assert Counter((r.id, r.fp % 2**64) for r in got) == Counter(rows)
    group = {f: {f} for _, f in rows}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2:
                joined = group[a] | group[b]
                for f in joined:
                    group[f] = joined
    least = lambda f: min(i for i, g in rows if i is not None and g in group[f])
    assert all(r.component == least(r.fp % 2**64) for r in got)
    kept = simhash.keep_one_of_each(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component for r in got})
    unnamed = spark.createDataFrame([(None, "a b c d", 1), (None, "a b c d", 1), (None, None, 2), (0, "", 3)], "doc_id long, text string, __kept_idx int")
    assert sorted(str(r.doc_id) for r in simhash.keep_one_of_each(unnamed).collect()) == ["0", "None"]
    assert simhash.near_duplicates(empty(spark)).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_balls_join_all_close_fingerprints(spark, radius):
    rng = random.Random(radius)
    base = [rng.getrandbits(64) for _ in range(4)]
    prints = {b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) for b in base for _ in range(12)}
    signed = [p - 2**64 if p >> 63 else p for p in (p % 2**64 for p in prints)]
    links = simhash.close_fingerprints(spark.createDataFrame([(s,) for s in signed], "fp long"), radius).collect()
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius
    assert all(near(r.a, r.b) for r in links)

    def parts(edges):
        group = {s: {s} for s in signed}
        for a, b in edges:
            joined = group[a] | group[b]
            for s in joined:
                group[s] = joined
        return {frozenset(g) for g in group.values()}

    assert parts((r.a, r.b) for r in links) == parts((a, b) for a in signed for b in signed if near(a, b))


def test_boilerplate_lines_are_dropped_by_site(spark):
    menu, rows = "Home | About", []
    for i in range(20):
        rows.append((i, f"{menu}\nbody {i}\n\nlast {i}", "a"))
        rows.append((100 + i, f"{menu} \nsame page" if i < 9 else f"only {i}", "b"))
    rows += [(200, menu, None), (201, None, "a"), (202, "", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(table).collect()}
    assert got[3] == "body 3\n\nlast 3"
    assert got[100] == f"{menu} \nsame page", "a page copied many times is one page"
    assert got[200] == menu and got[201] is None and got[202] == ""
    assert len(got) == len(rows)
    counted = lines.drop_boilerplate(table, counter="n")
    assert counted.where("n = 1").count() == 20
    assert not re.search("Python|Arrow", counted._jdf.queryExecution().toString())
    assert lines.drop_boilerplate(empty(spark)).count() == 0


def test_rare_boilerplate_goes_and_near_copies_stay(spark):
    """All texts are made up for the test."""
    rng = random.Random(12)
    body = lambda: [" ".join(str(rng.randrange(10**6)) for _ in range(30)) for _ in range(4)]
    pages = [body() + (["All rights reserved."] if i % 20 == 0 else []) for i in range(200)]
    article = body()
    for i in range(300):
        copy = [line.split() for line in article]
        copy[i % 4][rng.randrange(30)] = f"edit{i}"
        pages.append([" ".join(line) for line in copy])
    texts = ["\n".join(p) for p in pages]
    table = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(table).collect()}
    assert got == {i: t.removesuffix("\nAll rights reserved.") for i, t in enumerate(texts)}


def test_notices_and_long_menus_are_dropped(spark):
    """All texts are made up for the test."""
    rng = random.Random(21)
    body = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    notice = "\n".join(f"notice {i} {body(6)}" for i in range(8))
    menu = body(80)
    rows = [(i, body(60) + ("\n" + notice if i % 20 == 0 else ""), "news") for i in range(2000)]
    rows += [(5000 + i, f"{menu}\n{body(5)}", "shop") for i in range(200)]
    rows += [(6000 + i, rows[1][1], "news") for i in range(300)] + [(7000, "z" * 200_000, "news"), (7000, "z" * 200_000, "news")]
    table = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, source string, n int")
    got = lines.drop_boilerplate(table, counter="n")
    assert got.columns == ["doc_id", "text", "source", "n"] and got.count() == len(rows)
    want = {(i, t.replace("\n" + notice, "").replace(menu + "\n", "")) for i, t, _ in rows}
    assert {(r.doc_id, r.text) for r in got.collect()} == want
    assert {r.n for r in got.collect()} == {0, 1, 8}


def test_menus_of_small_sites_are_dropped(spark):
    rows = [(i, f"Home | About\nthe only page about subject{i} of topic{i} here", "a") for i in range(4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert all("Home" not in r.text for r in lines.drop_boilerplate(table).collect())


def test_shards_are_even_and_slots_gapless(spark):
    rows = spark.createDataFrame([(i % 700, "hot" if i % 3 else str(i)) for i in range(5003)], "doc_id long, text string")
    got = sharding.shard_rows(rows, rows.text, ["doc_id", "text"], 7).toPandas()
    counts = got.groupby("shard").size()
    assert len(got) == 5003 and counts.max() - counts.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    none = empty(spark)
    assert sharding.shard_rows(none, none.text, ["doc_id"], 4).count() == 0


def test_adding_a_shard_moves_few_rows():
    counts = {c: 3 for c in range(0, 1 << sharding.CELL_BITS, 2)}
    home = lambda n: {(p.cell, k): p.shard for p in sharding.place(counts, n, slack=0.25) for k in range(p.first, p.last)}
    before, after = home(16), home(17)
    moved = sum(after[k] != s for k, s in before.items()) / len(before)
    assert moved < 0.12


def test_packing_keeps_every_unit_and_never_costs_more_than_one_size(spark):
    table = docs(spark)
    got = packing.pack(table, "doc_id", packing.byte_length(table.text)).toPandas()
    want = sum(len((r.text or "").encode()) + 1 for r in table.collect())
    assert got["length"].sum() == want
    for _, seq in got.groupby("sequence_id"):
        seq = seq.sort_values("position")
        assert (seq["position"].to_numpy() == np.concatenate([[0], seq["length"].cumsum()[:-1]])).all()
        assert seq["length"].sum() <= seq["capacity"].iloc[0]
    lengths = np.random.default_rng(2).integers(1, 1025, 3000)
    cost = lambda sizes: sum(packing.COSTS[c] for c in packing.best_fit(lengths, {s: packing.COSTS[s] for s in sizes})[2].tolist())
    assert all(cost(packing.COSTS) <= cost([s]) for s in packing.COSTS)
    none = empty(spark)
    assert packing.pack(none, "doc_id", packing.byte_length(none.text)).count() == 0


def test_top_k_matches_all_inner_products(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((400, 6)).round(1)
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (None, [1.0] * 6), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = topk.top_k(table, table.where("vec_id % 20 = 0 OR vec_id > 899"), 5, block_rows=64).collect()
    n = np.floor(256 * x).astype(int)
    want = []
    for q in range(0, 400, 20):
        score = n @ n[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-score[i], i))[:5]
        want += [(q, k + 1, i, int(score[i])) for k, i in enumerate(best)]
    assert sorted(tuple(r) for r in got) == want


def test_top_k_searches_bounded_blocks_of_queries(spark, monkeypatch):
    sizes = lambda block, asking: pa.table({"query_id": [len(asking)], "vec_id": [len(block)], "score": [0]})
    run = PandasCogroupedOps.applyInArrow
    table = spark.range(4000).selectExpr("id AS vec_id", "array(double(id + 1), 1D) AS embedding")
    with monkeypatch.context() as m:
        m.setattr(PandasCogroupedOps, "applyInArrow", lambda self, search, schema: run(self, sizes, schema))
        found = topk.top_k(table, table, 10**6, block_rows=16).collect()
    assert max(r.query_id for r in found) < 200 and max(r.vec_id for r in found) < 200
    assert sum(r.query_id * r.vec_id for r in found) == 4000**2
    got = topk.top_k(table, table, 1, block_rows=16)
    assert got.count() == 4000 and got.where("vec_id <> if(query_id = 3999, 3998, 3999)").count() == 0


def test_planted_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(9)
    items = [(i, made_up_text(rng, n)) for i, n in enumerate((3, 12, 30, 55))] + [(8, None), (9, "")]
    long = items[3][1].split()
    long[0] = "changed"
    rows = [
        (1, made_up_text(rng, 50) + " " + items[2][1].replace("eta", "ETA") + "! " + made_up_text(rng, 20)),
        (2, " ".join(long)),
        (3, made_up_text(rng, 800)),
        (4, " ".join(items[2][1].split()[:15])),
        (5, "so " + items[0][1] + " it is"),
        (6, None),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = table.select("doc_id", decontaminate.benchmark_passages(table.text, benchmark, chunk_bytes=100).alias("p")).collect()
    assert {(r.doc_id, p.item) for r in found for p in r.p} == {(1, 2), (2, 3), (5, 0)}
    assert [p.first_word for r in found for p in r.p if r.doc_id == 1] == [50]
    assert {r.doc_id for r in decontaminate.keep_clean(table, benchmark).collect()} == {3, 4, 6}
    assert decontaminate.keep_clean(table, benchmark.limit(0)).count() == 6
    assert {r.doc_id for r in decontaminate.keep_clean(table, benchmark, chunk_bytes=100).collect()} == {3, 4, 6}
    for size in (100, 10**6):
        rows = decontaminate.find_passages(table, benchmark, chunk_bytes=size).collect()
        assert {(r.doc_id, r.item) for r in rows} == {(1, 2), (2, 3), (5, 0)}
    assert decontaminate.find_passages(table, benchmark.limit(0)).isEmpty()


def test_archives_round_trip(spark):
    same = "<p>copied</p>" * 20
    rows = [(i, f"http://a/{i}", same if i % 3 == 0 else f"<p>ü {i}</p>") for i in range(1, 40)]
    rows += [(50, None, None), (51, "http://b/ x\r\ny", ""), (None, "http://c", same), (52, "u", "z\r\n\r\n" * 30)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = archives.write_archives(table)
    got = {r.record_id: r for r in archives.read_archives(spark, folder).collect()}
    import hashlib

    for page, _, html in rows:
        r = got[None if page is None else str(page)]
        data = (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "3") if html == same and page != 3 else ("response", None))
    entry = archives.read_index(spark, folder).where("record_id = '7'").first()
    content = spark.read.format("binaryFile").load(entry.bundle).first().content
    frame = archives.Reader(bytes(content)).frame(entry.frame)
    assert archives.parse(frame[entry.offset : entry.offset + entry.length])[1] == "<p>ü 7</p>".encode()


def test_lattice_sums_over_all_segmentations():
    cuts = {b" ": 0.1, b"a": 0.2, b"b": 0.1, b"ab": 0.3, b" a": 0.2, b"ba": 0.1}
    begun = {t[:k]: 0.0 for t in cuts for k in range(1, len(t))}
    listed = sorted((lattice._hash(t), p) for t, p in (begun | cuts).items())
    with np.errstate(divide="ignore"):
        model = lattice.Pieces(np.array([h for h, _ in listed], np.uint64), np.log([p for _, p in listed]), 2)

    def total(text):
        return 1.0 if not text else sum(p * total(text[len(t) :]) for t, p in cuts.items() if text.startswith(t))

    texts = [b"ab", b"abba", b"a", b"ba" * 40]
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    used = np.zeros(len(listed))
    got = lattice.log_likelihood(data, ends - [len(t) for t in texts], ends, model, np.ones(4), used)
    assert np.allclose(np.exp(got[:3]), [total(b" " + t) for t in texts[:3]])
    sizes = {lattice._hash(t): len(t) for t in cuts}
    assert np.isclose(sum(u * sizes.get(h, 0) for u, (h, _) in zip(used, listed, strict=True)), sum(len(t) + 1 for t in texts))


def test_likelihood_counts_and_baseline(spark):
    table = docs(spark).selectExpr("doc_id AS id", "text", "doc_id IS NULL OR doc_id % 3 > 0 AS learn")
    got = lattice.score_texts(table, lattice.load_pieces()).collect()
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({i: i + 32 for i in range(65, 91)})) + [None]
    count = Counter(w for r in table.collect() if r.learn for w in split(r.text))
    total, kinds = sum(count.values()), len(count)
    base = lambda t: sum(np.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in split(t))
    key = lambda r: tuple(-1 if v is None else v for v in r)
    want = [(r.id, r.learn, len(split(r.text)), sum(count[w] > 0 for w in split(r.text)), total, round(base(r.text), 6)) for r in table.collect()]
    assert sorted(((r.id, r.learn, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got), key=key) == sorted(want, key=key)
    assert all(r.score < 0 for r in got)


def labelled_texts(rng, n, mark):
    """Made-up texts; every third has label 1 and holds the mark somewhere."""
    out = []
    for i in range(n):
        found = made_up_text(rng, rng.randrange(5, 120)).split()
        if i % 3 == 0:
            found.insert(rng.randrange(len(found)), mark + rng.choice("abcdef"))
        out.append((" ".join(found), int(i % 3 == 0)))
    return out


def test_toxicity_finds_inflected_words_in_new_texts():
    rng = random.Random(1)
    seen, new = labelled_texts(rng, 500, "grubol"), labelled_texts(rng, 200, "grubol")
    detector = toxicity.train(pa.array([t for t, _ in seen]), np.array([y for _, y in seen]))
    score = detector.score(pa.array([t for t, _ in new]))
    assert np.mean((score >= 0.5) == np.array([y for _, y in new])) > 0.95
    assert len(detector.score(pa.array(["", None, "x" * 3000]))) == 3
    assert toxicity.train(pa.array(["a"]), np.array([0])).score(pa.array(["b"]))[0] < 0.01


def test_quality_prefers_the_better_kind_in_new_texts():
    rng = random.Random(2)
    make = lambda n: [(" ".join(w + "$%" * (i % 4 == 0) for w in made_up_text(rng, 60).split()), int(i % 4 > 0)) for i in range(n)]
    seen, new = make(300), make(200)
    model = quality.fit_pairs(quality.features(pa.array([t for t, _ in seen])), np.array([y for _, y in seen]), pairs=5000)
    score = model.score(quality.features(pa.array([t for t, _ in new])))
    assert np.mean((score >= quality.PASS) == np.array([y for _, y in new])) > 0.98
    assert np.isfinite(model.score(quality.features(pa.array(["", None])))).all()
    none = quality.fit_pairs(np.zeros((0, 0)), np.zeros(0))
    assert none.score(quality.features(pa.array(["a"])))[0] >= quality.PASS
