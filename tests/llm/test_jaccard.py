"""The near-duplicate join against a comparison of all pairs of shingle sets."""

import os
import random
import re

import pytest

from rowsmith.llm import jaccard

from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k: k + 5]) for k in range(len(words) - 4)}


def expected(rows, percent=80):
    sets = [(doc_id, shingle_set(text)) for doc_id, text in rows if doc_id is not None]
    parent = {doc_id: doc_id for doc_id, _ in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = {}
    for k, (_, s) in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(k)
    pairs = {(i, j) for group in holders.values() for i in group for j in group if i < j}
    for i, j in pairs:
        (a, s), (b, t) = sets[i], sets[j]
        if 100 * len(s & t) >= percent * len(s | t):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return sorted((doc_id, len(s), root(doc_id)) for doc_id, s in sets)


def run(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = jaccard.near_duplicates(docs, **options)
    return sorted(tuple(r) for r in found.collect() if r["doc_id"] is not None)


def made_up_rows(seed, groups=40, words=(1, 400)):
    """Texts invented for the test: groups of copies, each with a few words changed or cut."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(3000)]
    shared = rng.choices(vocabulary, k=60)
    rows = []
    for _ in range(groups):
        base = rng.choices(vocabulary, k=rng.randint(*words)) + shared * (rng.random() < 0.4)
        for _ in range(rng.choice([1, 2, 3, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 30))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy[: len(copy) - rng.randint(0, len(copy) // 12)]).title())
    rng.shuffle(rows)
    return list(enumerate(rows, start=100))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_a_comparison_of_all_pairs(spark, seed):
    rows = made_up_rows(seed)
    assert run(spark, rows) == expected(rows)


def test_short_documents_and_another_threshold(spark):
    rows = made_up_rows(5, groups=150, words=(1, 14))
    assert run(spark, rows, percent=60) == expected(rows, percent=60)


def test_odd_rows(spark):
    rows = [(7, None), (3, ""), (4, " \t\n"), (5, "one two"), (2, "ONE\ntwo"), (2, "One two"), (None, "one two"),
            (9, "x " * 5000), (8, "X " * 90)]
    assert run(spark, rows) == expected(rows)
    assert run(spark, rows[:0]) == []


def test_given_documents(spark):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
            .select("doc_id", "text").collect()]
    assert run(spark, rows) == expected(rows)
