"""Measures of documents against plain Python, and verdicts that follow the host."""

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from rowsmith.llm import quality

from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated), failed)


def check(docs):
    found = quality.judge(docs).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(((r["doc_id"], *r[1:7]) for r in found), key=key) == \
        sorted(((r["doc_id"], *measures(r["text"])) for r in docs.collect()), key=key)
    assert not any(r["kept"] and r["base_failed"] for r in found)


def test_given_documents(spark):
    for folder in ("sf0.01", "odd"):
        check(spark.read.parquet(os.path.join(data_root(), folder, "documents.parquet")))


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (3, "a b c a b c a", "a"), (3, "a b c a b c a", "a"), (4, "a a a a", None),
            (None, "x\n \nx\ny z x\n", "b"), (5, "é# " * 9000, "b"), (6, "one two", "b"), (7, "#" * 70, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("kept", F.lit("clash"))
    check(docs)
    assert quality.judge(docs.limit(0)).collect() == []


def test_suspect_hosts_meet_stricter_limits(spark):
    # Made-up documents: host "bad" mostly holds text full of symbols, and both hosts a borderline one.
    good = " ".join(f"w{k}" for k in range(100))
    borderline = good + " #" * 17
    rows = [(k, good, f"good{k % 5}") for k in range(500)] + [(1000 + k, good + " ##" * 90, "bad") for k in range(90)]
    rows += [(5000, borderline, "good1"), (5001, borderline, "bad"), (5002, good, "bad")]
    kept = {r["doc_id"]: r["kept"] for r in
            quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept[5000] and not kept[5001] and kept[5002] and not kept[1000]


def test_large_hosts_are_held_against_the_others(spark):
    # Made-up documents: a host with half of all rows fails throughout; in a second table one with a third fails at 60%.
    good = " ".join(f"w{k}" for k in range(100))
    lines = "\n".join(good.replace("w", f"{k}w") for k in range(7))
    borderline = lines + 3 * ("\n" + good.replace("w", "0w"))
    whole = [(k, good, f"good{k % 5}") for k in range(300)] + [(1000 + k, "#" * 70, "bad") for k in range(300)]
    third = [(k, "short" if k % 25 < (15 if k % 3 == 0 else 4) else good, ("bad", "good1", "good2")[k % 3])
             for k in range(900)]
    for rows in (whole, third):
        rows = rows + [(5000, borderline, "good1"), (5001, borderline, "bad"), (5002, lines, "bad")]
        kept = {r["doc_id"]: r["kept"] for r in
                quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
        assert kept[5000] and not kept[5001] and kept[5002]
    alone = spark.createDataFrame([(1, borderline, "only"), (2, "short", "only")], "doc_id long, text string, source string")
    assert {r["doc_id"]: r["kept"] for r in quality.judge(alone).collect()} == {1: True, 2: False}
