"""Base scores against plain counts, and what the pair model adds."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowsmith.llm import ngrams
from rowsmith.llm.bytetext import planes

from tests.conftest import data_root


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def check(scored, rows, learned):
    counts = Counter(t for doc_id, text in rows if learned(doc_id) for t in tokens(text))
    total = sum(counts.values())
    texts = dict(rows)
    for r in scored:
        words = tokens(texts[r["doc_id"]])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        assert r["score"] <= 0


def test_given_documents(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet")).select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    scored = ngrams.score(docs.repartition(4), F.col("doc_id") % 7 != 2).collect()
    assert len(scored) == len(rows)
    check(scored, rows, lambda i: i % 7 != 2)
    held_out = [r for r in scored if r["doc_id"] % 7 == 2]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    sliced = ngrams.score(docs.repartition(4), F.col("doc_id") % 7 != 2, slice_bytes=2000).collect()
    assert {r["doc_id"]: round(r["score"], 6) for r in sliced} == {r["doc_id"]: round(r["score"], 6) for r in scored}


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "A a\ta"), (4, "b " * 3000), (None, "a b")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    check(ngrams.score(df, F.lit(True)).collect(), rows, lambda i: True)
    assert ngrams.score(df.limit(0), F.lit(True)).collect() == []


def test_pairs_seen_once_count(spark):
    rows = [(1, "red fox"), (2, "red dog"), (3, "red fox")]
    scored = ngrams.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 3).collect()
    # Learned: 6 tokens of 4 kinds; each word's share after the one before it, and its own count.
    parts = [(2 / 2, 2), (1 / 2, 1), (1 / 1, 2)]
    expected = sum(math.log10(0.1 * pair + 0.9 * (count + 1) / 11) for pair, count in parts)
    assert {r["doc_id"]: r["score"] for r in scored}[3] == pytest.approx(expected, rel=1e-9)


def test_blocks_look_up_their_pairs_together(monkeypatch):
    # Made-up pairs of two buckets, asked for by forty blocks; one block has none.
    known = {b: np.arange(b * 10_000, b * 10_000 + 3000, dtype=np.uint64) for b in (0, 1)}
    times = np.arange(3000) % 9
    filters = {b: ngrams.build_filter(pairs, times).tobytes() for b, pairs in known.items()}
    rows = [(n % 2, known[n % 2][n * 70: n * 70 + 100] if n else known[0][:0]) for n in range(40)]
    asked = pa.table({"bucket": [b for b, _ in rows],
                      "pairs": [planes(np.diff(p, prepend=np.uint64(0))) for _, p in rows]}).to_batches()[0]
    lookups, read = [], ngrams.read_counts
    monkeypatch.setattr(ngrams, "read_counts", lambda pairs, bits: lookups.append(len(pairs)) or read(pairs, bits))
    levels = ngrams.pair_levels(asked, filters).to_pylist()
    assert len(lookups) == 2
    found = [(level, int(times[p - b * 10_000]).bit_length())
             for (b, pairs), row in zip(rows, levels, strict=True) for p, level in zip(pairs.tolist(), row, strict=True)]
    # A filter may give a pair too high a level by chance, never one too low.
    assert len(found) == 3900 and all(level >= true for level, true in found)
    assert sum(level > true for level, true in found) < 20
