"""Log-probabilities of texts under a word pair model held in a log-frequency Bloom filter.

Word counts are exact: each task sends the words of its texts once, with their
counts, and gets the corpus counts back in the same order.  Counts of word pairs
are rounded down to powers of two and kept in a Bloom filter, one entry for each
power, so a few membership probes read a pair's count.  The filter is broadcast
in slices of bounded size.  Each block of texts asks once for every pair that it
holds, in the slice of that pair, and the answers then meet the texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.bytetext import chunks, mix, numbers, planes, text_bytes, words
from rowsmith.session import cut_lineage, new_table_path

#: Tokens that a task works on at once.
_BLOCK_TOKENS = 500_000
#: Bytes of text whose words one bucket should count.
_BUCKET_BYTES = 8 << 20
#: Bits of a word pair's fingerprint.
_PAIR_BITS = 48
BITS_PER_ENTRY, PROBES = 16, 8
#: Largest part of the filter that is broadcast at once.
SLICE_BYTES = 48 << 20
#: Pairs that are looked up in the filter together.
_PROBED_PAIRS = 1 << 17
#: Share of the pair model in a probability; the rest is the single word's.
PAIR_WEIGHT = 0.1
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
COUNTED = "block long, bucket long, counts binary, pairs binary, filter binary, tokens long, types long"
#: Stands for a missing document id inside packed arrays.
_NO_ID = np.iinfo(np.int64).min

END, START = np.uint64(0x45D9F3B3335B369), np.uint64(0x3C6EF372FE94F82B)


def pair_prints(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A fingerprint of each token together with the one before it in its text."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[starts] = START
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) >> np.uint64(64 - _PAIR_BITS)


def _positions(pairs: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    return (mix(pairs + np.uint64((level << 56) + (probe << 50))) % np.uint64(size)).view(np.int64)


def build_filter(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The Bloom filter of all pairs, as bytes of eight bits.  A pair seen once has one entry."""
    levels = np.frexp(counts)[1]
    size = max(64, -(-int(levels.sum()) * BITS_PER_ENTRY // 8) * 8)
    bits = np.zeros(size, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        held = pairs[levels >= level]
        for probe in range(PROBES):
            bits[_positions(held, level, probe, size)] = True
    return np.packbits(bits, bitorder="little")


def read_counts(pairs: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Counts of pairs in one filter, rounded down to a power of two, 0 for pairs never seen."""
    found = np.zeros(len(pairs))
    for start in range(0, len(pairs), _PROBED_PAIRS):
        left = pairs[start: start + _PROBED_PAIRS]
        row, level = np.arange(start, start + len(left)), 1
        while len(left) and level <= 64:
            for probe in range(PROBES):
                at = _positions(left, level, probe, len(bits) * 8)
                held = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
                left, row = left[held], row[held]
            found[row] = 2.0 ** (level - 1)
            level += 1
    return found


def pair_levels(asked: pa.RecordBatch, filters: dict[int, bytes]) -> pa.Array:
    """For each row of ``asked``, the filter levels of its pairs, a byte each and 0 for pairs never seen.

    All blocks look up their pairs of one bucket together: the more blocks there
    are, the fewer pairs each has in a bucket.
    """
    buckets, levels = asked.column("bucket").to_numpy(), [b""] * len(asked)
    for bucket in np.unique(buckets).tolist():
        rows = np.flatnonzero(buckets == bucket).tolist()
        pairs = [np.cumsum(numbers(asked.column("pairs")[r].as_py(), np.uint64), dtype=np.uint64) for r in rows]
        counts = read_counts(np.concatenate(pairs), np.frombuffer(filters[bucket], dtype=np.uint8))
        ends = np.cumsum([len(p) for p in pairs])
        for r, part in zip(rows, np.split(np.frexp(counts)[1].astype(np.uint8), ends[:-1])):
            levels[r] = part.tobytes()
    return pa.array(levels, pa.binary())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Tokens of a few million words at a time, numbered by their order among the block's words."""
    held, size = [], 0
    number = TaskContext.get().partitionId() << 24

    def block() -> dict:
        ids, learn, tokens, count = (np.concatenate([h[k] for h in held]) for k in range(4))
        codes, unique = pd.factorize(tokens)
        order = np.argsort(unique)
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        return {"block": number, "ids": ids, "learn": learn, "size": count, "words": unique[order],
                "tokens": rank[codes]}

    for batch in batches:
        for part in chunks(batch, "text"):
            hashed, first = words(*text_bytes(part.column("text")))
            tokens = np.insert(hashed, first[1:], END)
            held.append((np.array([_NO_ID if x is None else x for x in part.column("doc_id").to_pylist()], dtype=np.int64),
                         part.column("learn").to_numpy(zero_copy_only=False).astype(bool), tokens, np.diff(first) + 1))
            size += len(tokens)
            if size >= _BLOCK_TOKENS:
                yield block()
                held, size, number = [], 0, number + 1
    if held:
        yield block()


def _ranges(values: np.ndarray, bits: int, buckets: int) -> list[slice]:
    edges = np.array([b * (1 << bits) // buckets for b in range(1, buckets)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(values, edges).tolist(), len(values)]
    return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]


def count_corpus(docs: DataFrame, buckets: int) -> DataFrame:
    """Corpus counts of every block's words, beside its pairs, and for each bucket its filter and totals (null ``block``)."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches):
            learned = np.repeat(b["learn"], b["size"])
            counts = np.bincount(b["tokens"][learned], minlength=len(b["words"]))
            starts = np.cumsum(b["size"]) - b["size"]
            codes, unique = pd.factorize(pair_prints(b["words"][b["tokens"]], starts))
            order = np.argsort(unique)
            pairs, times = unique[order], np.bincount(codes[learned], minlength=len(unique))[order]
            rows = [(b["block"], k, planes(b["words"][w]), planes(counts[w]),
                     planes(np.diff(pairs[p], prepend=np.uint64(0))), planes(times[p]))
                    for k, (w, p) in enumerate(zip(_ranges(b["words"], 64, buckets),
                                                   _ranges(pairs, _PAIR_BITS, buckets)))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             ["block", "bucket", "words", "counts", "pairs", "times"])

    def total(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes, unique = pd.factorize(np.concatenate(keys))
        sums = np.bincount(codes, weights=np.concatenate(counts), minlength=len(unique)).astype(np.int64)
        return codes, unique, sums

    def add(table: pa.Table) -> pa.Table:
        column = {c: [numbers(x.as_py(), np.uint64 if c in ("words", "pairs") else np.int64) for x in table.column(c)]
                  for c in ("words", "counts", "pairs", "times")}
        codes, _, sums = total(column["words"], column["counts"])
        answer, at = [], 0
        for w in column["words"]:
            answer.append(planes(sums[codes[at: at + len(w)]]))
            at += len(w)
        _, pairs, times = total([np.cumsum(p, dtype=np.uint64) for p in column["pairs"]], column["times"])
        bits = build_filter(pairs, times).tobytes()
        n = table.num_rows
        return pa.table({"block": pa.array([*table.column("block").to_pylist(), None], pa.int64()),
                         "bucket": pa.array([table.column("bucket")[0].as_py()] * (n + 1), pa.int64()),
                         "counts": pa.array([*answer, None], pa.binary()),
                         "pairs": pa.array([*table.column("pairs").to_pylist(), None], pa.binary()),
                         "filter": pa.array([None] * n + [bits], pa.binary()),
                         "tokens": pa.array([0] * n + [int(sums.sum())], pa.int64()),
                         "types": pa.array([0] * n + [int((sums > 0).sum())], pa.int64())})

    sent = docs.mapInArrow(send, "block long, bucket long, words binary, counts binary, pairs binary, times binary")
    return sent.groupBy("bucket").applyInArrow(add, COUNTED)


def score(docs: DataFrame, learn: Column, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows where ``learn`` holds.

    Tokens are words with A-Z in lower case, and one end for each text.  Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in learning),
    ``train_tokens``, ``base_score`` under single words with one added to each
    count, and ``score`` under word pairs mixed with that.  A null text is empty
    and has its end only; rows without a ``doc_id`` and repeated rows are scored
    each; an empty table gives no row.  Other columns are dropped.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(8, size // _BUCKET_BYTES)
    # Stored by bucket, so that each slice of the filter reads its own pairs only.
    path = new_table_path(docs.sparkSession, "word-counts")
    count_corpus(docs, buckets).write.partitionBy("bucket").parquet(path)
    counted = docs.sparkSession.read.schema(COUNTED).parquet(path)
    totals = counted.where("block is null").agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
                                                F.coalesce(F.sum("types"), F.lit(0)).alias("types")).first()
    n_tokens, rest = totals["tokens"], totals["tokens"] + totals["types"] + 1
    sizes = {r["bucket"]: r["size"] for r in counted.where("block is null")
             .select("bucket", F.octet_length("filter").alias("size")).collect()}
    slices, room = [[]], slice_bytes
    for bucket in range(buckets):
        if slices[-1] and sizes.get(bucket, 0) > room:
            slices.append([])
            room = slice_bytes
        slices[-1].append(bucket)
        room -= sizes.get(bucket, 0)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches):
            packed = [planes(b[c]) for c in ("ids", "size", "words", "tokens")]
            yield pa.RecordBatch.from_arrays([pa.array([b["block"]]), *(pa.array([p]) for p in packed)],
                                             ["block", "ids", "size", "words", "tokens"])

    def ask(buckets_here: list[int]) -> DataFrame:
        """The answers of one slice of the filter: for each block the level of every pair, in order."""
        filters = counted.where("block is null").where(F.col("bucket").isin(buckets_here)).select("bucket", "filter")
        # The driver keeps no copy of the slice while it is read.
        shared = docs.sparkSession.sparkContext.broadcast({r["bucket"]: r["filter"] for r in filters.collect()})

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("block", "bucket", "counts")), pair_levels(batch, shared.value)],
                    ["block", "bucket", "counts", "levels"])

        answers = cut_lineage(counted.where("block is not null").where(F.col("bucket").isin(buckets_here))
                              .select("block", "bucket", "counts", "pairs")
                              .mapInArrow(probe, "block long, bucket long, counts binary, levels binary"))
        shared.destroy()
        return answers

    def finish(payload: pa.Table, answers: pa.Table) -> pa.Table:
        ids, count, vocabulary, tokens = (
            numbers(payload.column(c)[0].as_py(), np.uint64 if c == "words" else np.int64)
            for c in ("ids", "size", "words", "tokens"))
        answers = answers.sort_by("bucket")
        known = np.concatenate([numbers(x.as_py(), np.int64) for x in answers.column("counts")])
        levels = np.frombuffer(b"".join(x.as_py() for x in answers.column("levels")), dtype=np.uint8)
        starts = np.cumsum(count) - count
        codes, unique = pd.factorize(pair_prints(vocabulary[tokens], starts))
        if len(known) != len(vocabulary) or len(levels) != len(unique):
            raise RuntimeError("the documents changed while they were being scored")
        level = np.empty_like(levels)
        level[np.argsort(unique)] = levels
        seen = known[tokens]
        single = (seen + 1) / rest
        before = np.empty_like(seen)
        before[1:] = seen[:-1]
        before[starts] = known[np.searchsorted(vocabulary, END)]
        # A pair can't be seen more often than either of its words.
        times = np.minimum(np.where(level > 0, np.exp2(level - 1.0), 0)[codes], np.minimum(before, seen))
        mixed = PAIR_WEIGHT * times / np.maximum(before, 1) + (1 - PAIR_WEIGHT) * single
        return pa.table([pa.array([None if x == _NO_ID else x for x in ids.tolist()], pa.int64()), pa.array(count),
                         pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)),
                         pa.array(np.full(len(ids), n_tokens)),
                         *(pa.array(np.add.reduceat(np.log10(x), starts)) for x in (single, mixed))],
                        [f.split()[0] for f in SCORES.split(", ")])

    # One slice at a time: its answers are stored before the next one is broadcast.
    answers = functools.reduce(DataFrame.unionByName, [ask(buckets_here) for buckets_here in slices])
    sent = docs.mapInArrow(texts, "block long, ids binary, size binary, words binary, tokens binary")
    return sent.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, SCORES)
