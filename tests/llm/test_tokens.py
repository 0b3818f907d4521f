"""Encoding and packing against the tokenizers library."""

import os
import random
from collections import defaultdict
from itertools import product

import pytest
from tokenizers import Tokenizer

from rowsmith.llm import bpe, packing
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, ids binary, length int"


def _tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return bpe.read_vocabulary(path), library


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up texts of odd signs, blanks and control strings, and the given documents; two columns only clash in name.
    rnd = random.Random(6)
    bits = ["the ", "The", " don't", "  ", "\n\n", "\t", "é", "日本語", "🙂‍↔️", "<|endoftext|>", "12345", "…", "\x00", "a" * 50, "ß.", "́"]
    odd = ["".join(rnd.choice(bits) for _ in range(rnd.randrange(40))) for _ in range(300)]
    given = spark.read.parquet(os.path.join(data_root(), "odd", "documents.parquet")).select("doc_id", "text").limit(300).collect()
    texts = [None, "", "word " * 30_000, *odd, odd[0], *(r.text for r in given)]
    return [(None if n == 7 else n, t, b"clash", n) for n, t in enumerate(texts)] + [(1, "", b"", 0)]


def test_encoding_equals_the_library(spark, rows):
    vocabulary, library = _tokenizer("byte_bpe_50k.json")
    encoded = bpe.encode(spark.createDataFrame(rows, SCHEMA).repartition(3), vocabulary)
    got = bpe.decode(encoded, vocabulary).collect()
    want = []
    for n, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((n, len(ids), b"".join(i.to_bytes(4, "little") for i in ids), library.decode(ids, skip_special_tokens=False)))
    assert sorted(((r.doc_id, r.n_tokens, bytes(r.ids), r.text) for r in got), key=str) == sorted(want, key=str)
    assert bpe.encode(spark.createDataFrame([], SCHEMA), vocabulary).collect() == []


def test_automaton_equals_merging_in_order():
    # A made-up vocabulary whose merges overlap, repeat a token and compete for the same letters.
    merges = [("a", "a"), ("a", "b"), ("b", "aa"), ("aa", "ab"), ("b", "b"), ("ab", "b"), ("aa", "aa"), ("baa", "b"), ("c", "ab")]
    vocab = {t: k for k, t in enumerate([*"abc", *(a + b for a, b in merges)])}
    automaton = bpe.MergeAutomaton({"model": {"vocab": vocab, "merges": merges}, "added_tokens": []})

    def merged(word):
        parts = list(word)
        for pair in merges:
            k = 0
            while k < len(parts) - 1:
                if (parts[k], parts[k + 1]) == pair:
                    parts[k: k + 2] = ["".join(pair)]
                k += 1
        return [vocab[p] for p in parts]

    words = ["".join(w) for n in range(9) for w in product("abc", repeat=n)]
    ids, count = automaton.encode_words(words)
    ends = count.cumsum().tolist()
    assert [ids[b - n: b].tolist() for b, n in zip(ends, count.tolist())] == [merged(w) for w in words]


def test_packing_loses_no_token(spark, rows):
    vocabulary, library = _tokenizer("word_bpe_49k.json")
    rows = [r for r in rows if r[0] not in (None, 1)]
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA).repartition(3), vocabulary).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(documents) == {r[0] for r in rows}
    for n, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        parts = sorted(documents[n], key=lambda p: p.start)
        assert b"".join(p.ids for p in parts) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    sizes = []
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        sizes.append(sum(p.length for p in parts))
    assert max(sizes) <= packing.CAPACITY
    padding = sum(packing.CAPACITY - s for s in sizes if s & (s - 1))
    assert padding <= 0.02 * sum(sizes)
