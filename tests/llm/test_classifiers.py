"""Held-out accuracy of the toxicity and language models, and odd rows."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsmith.llm import langid, toxicity

from tests.conftest import data_root

#: Made up for the tests: rows that hold no or hardly any text.
ODD = [(1, None), (2, ""), (3, "12 .. !"), (4, "a"), (None, "ab cd"), (5, "word " * 20000), (5, "word")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.1", "documents.parquet"))


def test_toxic_documents_are_found(spark, docs):
    labels = spark.read.parquet(os.path.join(data_root(), "sf0.1", "labels.parquet"))
    machine = toxicity.fit(docs, labels.where("doc_id % 3 != 1"))
    found = toxicity.predict(docs, machine).join(labels, "doc_id").where("doc_id % 3 = 1")
    counts = {(r["toxic"], r["hit"]): r["count"] for r in
              found.groupBy("toxic", (F.col("score") >= 0.7).alias("hit")).count().collect()}
    assert counts[1, True] >= 0.8 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) <= 0.01 * counts[0, False]
    tricks = spark.createDataFrame([(1, "what a losser"), (2, "what a l.o.s.e.r"), (3, "what a day")], "doc_id long, text string")
    assert [r["score"] >= 0.7 for r in toxicity.predict(tricks, machine).orderBy("doc_id").collect()] == [True, True, False]
    # Insults made up for the test, with signs put in or digits in place of letters; then harmless words of that shape.
    torn = ["tr4sh", "sc.um", "l..o..s..e..r", "lo*ser", "m0ron", "id1ot", "st-upid"]
    harmless = ["well-known", "x86_64", "http://www.example.com/a1/index.html", "2nd/third", "user@mail.com"]
    rows = spark.createDataFrame([(k, f"what a {w}") for k, w in enumerate(torn + harmless)], "doc_id long, text string")
    assert {r["doc_id"] for r in toxicity.predict(rows, machine).where("score >= 0.7").collect()} == set(range(len(torn)))
    # Made-up runs of random letters, longer than any word.
    rng = np.random.default_rng(1)
    runs = [(n, bytes(rng.integers(97, 123, 1000 if n % 2 else 5000, dtype=np.uint8)).decode()) for n in range(40)]
    assert toxicity.predict(spark.createDataFrame(runs, "doc_id long, text string"), machine).where("score >= 0.7").count() == 0
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    assert all(0 <= r["score"] < 0.7 for r in toxicity.predict(odd, machine).collect())
    assert toxicity.fit(docs, labels.limit(0)) is None
    assert toxicity.predict(odd, None).agg(F.sum("score")).first()[0] == 0


def test_only_near_copies_count_once():
    # Made-up words: long documents share common ones, as unrelated texts do, and one insult.
    common = {b"common%d" % k for k in range(300)}
    clean = Counter(common)
    unrelated = [common | {b"own%d.%d" % (k, j) for j in range(200)} | {b"zonk"} for k in range(20)]
    numbers = lambda documents: toxicity.copy_numbers([toxicity.signature(words) for words in documents])
    assert toxicity.telling_words(unrelated, numbers(unrelated), clean, 20)[0] == [b"zonk"]
    copies = [common | {b"own%d" % k, b"zonk"} for k in range(20)]
    assert toxicity.telling_words(copies, numbers(copies), clean, 20)[0] == []


def test_languages_are_told_apart(spark, docs):
    model = langid.fit(docs.where("doc_id % 5 != 0"))
    found = langid.predict(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where("doc_id % 5 = 0")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = langid.predict(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert {r["doc_id"] for r in odd if r["lang_pred"] == "und"} == {1, 2, 3}
    assert all(0 <= r["score"] <= 1 for r in odd)
    assert langid.predict(docs.limit(0), langid.fit(docs.limit(0))).collect() == []


def test_code_lengths_equal_a_plain_tree():
    text, other = b" the cat; the hat \xc3\xa9 that", b" \xc3\xa9t\xc3\xa9 le th"
    model = {"languages": ["a", "b"]}
    counted = [Counter(langid.grams(np.frombuffer(t, np.uint8), np.array([0])).tolist()) for t in (text, other)]
    codes = np.array(sorted(counted[0] | counted[1]), dtype=np.uint32)
    model["trees"] = langid.learn(codes, np.array([[c[int(x)] for c in counted] for x in codes], dtype=float))

    def plain(data, context, byte):
        data = b"   " + data
        lower = plain(data[3:], context[1:], byte) if context else 1 / 256
        after = Counter(data[k] for k in range(3, len(data)) if data[k - len(context):k] == context)
        total, kinds = sum(after.values()), len(after)
        if not total or after[byte]:
            return after[byte] / (total + kinds) if total else lower
        seen = sum(plain(data[3:], context[1:], b) if context else 1 / 256 for b in after)
        return kinds / (total + kinds) * lower / (1 - seen)

    for context in (b"the", b"xth", b"qqq", b" \xc3\xa9"):
        asked = np.array([b | context[2] << 8 | context[1] << 16 | context[0] << 24 for b in range(256)], dtype=np.uint32)
        got = np.exp2(-langid.code_lengths(model, asked))
        assert np.allclose(got.sum(axis=0), 1)
        assert np.allclose(got, [[plain(t, context, b) for t in (text, other)] for b in range(256)])
