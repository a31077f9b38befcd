"""Classifiers fitted over Spark tables: odd labels, empty tables, long texts.  All texts are made up."""

import random

import pytest

from keelson.llm import quality, samples, toxicity
from tests.llm.test_operators import made_up_text

DOCS, LABELS = "doc_id long, text string, label int", "doc_id long, quality int, toxic int"


def tables(spark, n=400):
    rng = random.Random(7)
    bad = lambda i: i % 4 == 0
    docs = [(i, made_up_text(rng, rng.randrange(20, 90)) + (" $%& grubola ||| $$" * 4 if bad(i) else ""), 9) for i in range(n)]
    labels = [(i, int(not bad(i)), int(bad(i))) for i in range(0, n, 2)]
    odd = [(2, None, None), (None, 1, 1), (4, 0, 0), (n + 5, 1, 1)]
    return spark.createDataFrame([*docs, docs[3], (None, None, 9), (n + 1, "", 9)], DOCS), spark.createDataFrame(labels + odd, LABELS)


def test_good_documents_pass_and_bad_ones_go(spark):
    docs, labels = tables(spark)
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.where("doc_id < 400").collect()]
    assert sorted(ids) == sorted([i for i in range(400) if i % 4] + [3])


@pytest.mark.parametrize("keep", ["docs", "labels", "neither"])
def test_empty_tables_fit_and_score(spark, keep):
    docs, labels = tables(spark, 20)
    docs, labels = (t if keep == name else t.limit(0) for name, t in (("docs", docs), ("labels", labels)))
    assert quality.keep_good(docs, labels).count() == docs.count()
    detector = toxicity.fit(docs, labels)
    assert docs.select(toxicity.score(docs.text, detector).alias("s")).where("s >= 0.5").count() == 0


def test_texts_of_any_length_are_drawn_within_the_bytes(spark):
    docs = spark.range(1, 2001).selectExpr("id AS doc_id", "repeat('ab ', cast(if(id % 50 = 0, 9000, 30) AS int)) AS text")
    labels = docs.selectExpr("doc_id", "1 AS toxic", "1 AS quality")
    got = samples.labelled(docs, labels, "toxic", 10**6, max_bytes=300_000).selectExpr("octet_length(text) AS n").collect()
    assert 150_000 < sum(r.n for r in got) < 500_000
    assert {r.n for r in got} == {90, 27_000}
    assert samples.labelled(docs, labels, "toxic", 200).count() in range(120, 290)
