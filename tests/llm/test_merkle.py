"""The dataset manifest against a plain tree built in Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rowsmith.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, root int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    doc, text, lang, source, chars = row[:5]
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, chars, text)])


def _tree(nodes):
    """The root, and for each node its siblings level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, k in zip(ways, at):
            start = k - k % 3
            way.append("".join(nodes[start:k] + nodes[k + 1:start + 3]))
        nodes, at = [_hash(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)], [k // 3 for k in at]
    return nodes[0], ways


def _expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[3], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        leaves = sorted((r[0] is not None, r[0] or 0, _leaf(r)) for r in sources[source])
        trees.append((leaves, *_tree([h for _, _, h in leaves])))
    root, above = _tree([subroot for _, subroot, _ in trees])
    return sorted((str(n if known else None), h, subroot, root, _hash(*way, *up))
                  for (leaves, subroot, ways), up in zip(trees, above) for (known, n, h), way in zip(leaves, ways))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "b": 4}, {None: 10, "": 1, "Z": 244, "a": 243, "é": 30, "z": 800}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    # Made-up documents; the columns leaf and root only clash in name.
    rnd = random.Random(3)
    rows = [(n * 7 % 997, rnd.choice([None, "", "é\nx", "word " * 40]), rnd.choice(["en", None]), source, n, "x", 1)
            for source, count in sizes.items() for n in range(count)]
    if len(rows) > 100:
        rows += [rows[5], rows[5], (None, "no id", None, "z", None, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle.verify(merkle.manifest(docs), "leaf").collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == _expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_only_changed_documents_fail(spark):
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
                                   F.lit("en").alias("lang"), (F.col("id") % 2).cast("string").alias("source"),
                                   F.lit(9).alias("n_chars"))
    changed = F.when(F.col("doc_id") % 100 == 7, F.lit("other")).otherwise(F.col("text"))
    got = merkle.verify(merkle.manifest(docs, merkle.leaf(changed).alias("found")), "found")
    assert sorted(r[0] for r in got.where(~F.col("verified")).select("doc_id").collect()) == list(range(7, 900, 100))


def test_no_documents(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
