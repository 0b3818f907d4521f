"""Near-duplicate documents by a parity-sketch join on word shingles.

A document's shingles are hashed into segments, and the exclusive-or of each
segment is a parity sketch: shingles that two documents share cancel out, so
every segment or bit that differs stands for at least one shingle that they
don't share.  Documents as alike as asked for differ in few shingles for their
size, so they agree in at least one segment when there are more segments than
that (the pigeonhole principle).  Segment counts depend on size, so documents
are compared within bands of similar size.

Segments that several documents share give pairs to look at; the distance of
bit sketches, a lower bound of the true difference, drops most of the chance
pairs, and the shingles themselves decide about the rest.  First every document
is compared with one other of its segment.  Where that leaves documents of a
segment apart, each is compared with the closest of another group, and at last
all pairs between groups are looked at, so no link that joins two groups is
lost.  Pairs within a group, which are most of them, are never made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.bytetext import chunks, mix, numbers, planes, text_bytes, words
from rowsmith.llm.components import connected_components
from rowsmith.session import cut_lineage, new_table_path

WORDS = 5
PERCENT = 80
#: Documents of one chunk are told apart by as many upper bits of a shingle's sort key.
_DOC_BITS = 12
#: Segment keys that one task gathers before it sends them out, and that one bucket should get.
_FLUSH_KEYS = 1_000_000
_BUCKET_KEYS = 1_000_000
#: Members of a shared segment that are compared with one another in one piece.
_BLOCK = 4_096
#: Bits that tell which documents need their shingles compared.
_CANDIDATE_BITS = 26

_STEPS = mix(np.arange(11, 11 + WORDS, dtype=np.uint64)) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, as 52-bit hashes, and where each text starts.

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    hashed, first = words(data, offsets)
    size = np.diff(first)
    doc = np.repeat(np.arange(len(size)), size)
    left = first[1:][doc] - np.arange(len(hashed))
    total = np.zeros(len(hashed), dtype=np.uint64)
    for k in range(WORDS):
        part = hashed[k:] * _STEPS[k]
        total[: len(part)] += np.where(left[: len(part)] > k, part, np.uint64(0))
    whole = (left >= WORDS) | ((size[doc] < WORDS) & (left == size[doc]))
    keys = (doc[whole].astype(np.uint64) << np.uint64(64 - _DOC_BITS)) | (mix(total[whole]) >> np.uint64(_DOC_BITS))
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(len(size), dtype=np.uint64) << np.uint64(64 - _DOC_BITS))
    return keys & np.uint64((1 << (64 - _DOC_BITS)) - 1), np.append(bounds, len(keys))


def _bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First size of each band, most shingles that alike documents may differ in, and segments."""
    first = [1]
    while first[-1] < 1 << 40:
        first.append(max(first[-1] + 1, first[-1] * 100 // percent))
    lower = np.array(first, dtype=np.int64)
    differ = (lower[1:] - 1) * (100 - percent) // percent
    return lower, differ, differ + 1 + np.where(differ > 0, 2 + differ // 12, 0)


def segment_keys(values: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all segments that a document must offer, and the row of the document of each.

    A document takes part in its own band and in the smaller bands that may
    hold an alike document.  Empty segments say nothing and are left out,
    unless a document has so many that all its agreeing segments could be empty.
    """
    lower, differ, segments = _bands(percent)
    size = np.diff(bounds)
    own = np.searchsorted(lower, size, side="right") - 1
    keys, rows = [], []
    for back in range(3):
        band = own - back
        most = (lower[np.minimum(band + 1, len(lower) - 1)] - 1) * 100 // percent
        row = np.flatnonzero((size > 0) & (band >= 0) & ((back == 0) | (size <= most)))
        if not len(row):
            continue
        count = segments[band[row]]
        n = size[row]
        start = np.cumsum(n) - n
        at = np.repeat(bounds[row] - start, n) + np.arange(n.sum())
        value, member = values[at], np.repeat(np.arange(len(row)), n)
        # Shingles are in order, so those of one segment stand together.
        upper = value >> np.uint64(64 - _DOC_BITS - 32)
        segment = (upper * count[member].astype(np.uint64)) >> np.uint64(32)
        new = np.ones(len(value), dtype=bool)
        new[1:] = (segment[1:] != segment[:-1]) | (member[1:] != member[:-1])
        begin = np.flatnonzero(new)
        parity = np.bitwise_xor.reduceat(mix(value + np.uint64(1)), begin)
        place = (band[row][member[begin]].astype(np.uint64) << np.uint64(40)) + segment[begin]
        keys.append(mix(parity + mix(place)))
        rows.append(row[member[begin]])
        empty = count - np.bincount(member[begin], minlength=len(row))
        for k in np.flatnonzero(empty >= count - differ[band[row]]):
            used = segment[begin[member[begin] == k]]
            free = np.setdiff1d(np.arange(count[k], dtype=np.uint64), used)
            keys.append(mix(mix((np.uint64(band[row][k]) << np.uint64(40)) + free)))
            rows.append(np.full(len(free), row[k]))
    if not keys:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    return np.concatenate(keys), np.concatenate(rows)


def bit_sketches(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """For each text the parity of its shingles over a power of two of bits, at least twice as many as shingles."""
    size = np.diff(bounds)
    bits = np.maximum(64, 2 << np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64))
    start = np.cumsum(bits) - bits
    at = np.repeat(start, size) + (values & np.repeat(bits - 1, size).astype(np.uint64)).astype(np.int64)
    packed = np.packbits(np.bincount(at, minlength=int(bits.sum())).astype(np.uint8) & 1, bitorder="little")
    return [packed[a // 8: (a + b) // 8].tobytes() for a, b in zip(start.tolist(), bits.tolist())]


def _fold(sketch: np.ndarray, count: int) -> np.ndarray:
    """The same sketch over fewer bits."""
    while len(sketch) > count:
        half = len(sketch) // 2
        sketch = sketch[:half] ^ sketch[half:]
    return sketch


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in chunks(batch, "text"):
            for start in range(0, len(part), 1 << _DOC_BITS):
                piece = part.slice(start, 1 << _DOC_BITS)
                yield piece, *shingles(*text_bytes(piece.column("text")))


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit fingerprint of the shingle set and its bit sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values, bounds in _parts(batches):
            prints = []
            for seed in (3, 7):
                sums = np.zeros(len(values) + 1, dtype=np.uint64)
                np.cumsum(mix(values + np.uint64(seed)), out=sums[1:])
                prints.append(pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds)), *prints,
                 pa.array(bit_sketches(values, bounds), pa.binary())],
                ["doc_id", "n_shingles", "print_a", "print_b", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, print_a long, print_b long, sketch binary")


def _stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Each key once with its smallest document, and (key, smallest, other) for every other one."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    hub = np.minimum.reduceat(ids, begin) if len(keys) else ids
    every = np.repeat(hub, np.diff(np.append(begin, len(keys))))
    other = ids != every
    return keys[begin], hub, (keys[other], every[other], ids[other])


def shared_segments(docs: DataFrame, n_shingles: int, percent: int) -> DataFrame:
    """``key``, ``hub`` and ``id`` for documents that share a segment with a document of a smaller id.

    Tasks combine the documents of equal segments before they send them, so a
    segment that very many documents share arrives once from each task.
    """
    buckets = max(8, n_shingles // (2 * _BUCKET_KEYS))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def send() -> pa.RecordBatch:
            keys, ids = (np.concatenate(parts) for parts in zip(*held))
            held.clear()
            keys, ids, star = _stars(keys, ids)
            rows = []
            edges = np.array([b * (1 << 64) // buckets for b in range(1, buckets)], dtype=np.uint64)
            cuts = [np.concatenate([[0], np.searchsorted(x, edges), [len(x)]]) for x in (keys, star[0])]
            for b in range(buckets):
                one, two = slice(cuts[0][b], cuts[0][b + 1]), slice(cuts[1][b], cuts[1][b + 1])
                rows.append((b, planes(keys[one]), planes(ids[one]), *(planes(x[two]) for x in star)))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], columns)

        for part, values, bounds in _parts(batches):
            named = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            keys, row = segment_keys(values, bounds, percent)
            held.append((keys, named[row]))
            if sum(len(h[0]) for h in held) >= _FLUSH_KEYS:
                yield send()
        if held:
            yield send()

    def meet(table: pa.Table) -> pa.Table:
        keys, ids, *star = (np.concatenate([numbers(x.as_py(), kind) for x in table.column(c)])
                            for c, kind in zip(columns[1:], (np.uint64, np.int64, np.uint64, np.int64, np.int64)))
        _, _, found = _stars(keys, ids)
        return pa.table([pa.array(np.concatenate([a, b]).view(np.int64)) for a, b in zip(found, star)],
                        ["key", "hub", "id"])

    columns = ["bucket", "keys", "ids", "star_keys", "star_hubs", "star_ids"]
    sent = docs.select("doc_id", "text").mapInArrow(
        gather, "bucket long, keys binary, ids binary, star_keys binary, star_hubs binary, star_ids binary")
    return sent.groupBy("bucket").applyInArrow(meet, "key long, hub long, id long")


def _near(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs that sizes and bit sketches don't rule out, as ``a``, ``b`` and ``same`` for equal sets."""
    left = sketches.select(*(F.col(c).alias(f"a_{c}") for c in sketches.columns))
    right = sketches.select(*(F.col(c).alias(f"b_{c}") for c in sketches.columns))
    sized = pairs.join(left, F.col("a") == F.col("a_doc_id")).join(right, F.col("b") == F.col("b_doc_id")) \
        .where((100 * F.least("a_n_shingles", "b_n_shingles") >= percent * F.greatest("a_n_shingles", "b_n_shingles"))
               & (F.col("a_n_shingles") > 0)) \
        .select("a", "b", (F.col("a_n_shingles") + F.col("b_n_shingles")).alias("both"),
                ((F.col("a_print_a") == F.col("b_print_a")) & (F.col("a_print_b") == F.col("b_print_b"))).alias("same"),
                "a_sketch", "b_sketch")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [same or _distance(a, b) * (100 + percent) <= (100 - percent) * both for both, same, a, b in
                    zip(*(batch.column(c).to_pylist() for c in ("both", "same", "a_sketch", "b_sketch")))]
            yield batch.select(["a", "b", "same"]).filter(pa.array(keep, pa.bool_()))

    return sized.mapInArrow(run, "a long, b long, same boolean")


def _distance(a: bytes, b: bytes) -> int:
    x, y = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
    count = min(len(x), len(y))
    return int(np.bitwise_count(_fold(x, count) ^ _fold(y, count)).sum())


def _verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are alike enough."""
    size = 1 << _CANDIDATE_BITS
    slot = F.pmod(F.col("id"), F.lit(size))
    marks = pairs.select(F.explode(F.array("a", "b")).alias("id")) \
        .groupBy(F.floor(slot / 64).alias("word")) \
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pmod(id, {size}), 64) as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(size // 64, dtype=np.uint64)
    bitmap[marks["word"].to_numpy(dtype=np.int64)] = marks["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64) % size
            hit = (shared.value[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)
            yield batch.filter(pa.array(hit.astype(bool)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values, bounds in _parts(wanted(batches)):
            packed = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "set"])

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("a_set"), batch.column("b_set")):
                both = np.concatenate([np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y)])
                total = len(both)
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (total - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, set binary")
    return pairs.join(found.select(F.col("doc_id").alias("a"), F.col("set").alias("a_set")), "a") \
        .join(found.select(F.col("doc_id").alias("b"), F.col("set").alias("b_set")), "b") \
        .select("a", "b", "a_set", "b_set").mapInArrow(alike, "a long, b long")


def _links(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    near = cut_lineage(_near(pairs, sketches, percent))
    return cut_lineage(near.where("same").select("a", "b").unionByName(
        _verified(near.where("not same").select("a", "b"), docs, percent)))


def _pairs_between_groups(shared: DataFrame, parts: DataFrame, sketches: DataFrame, percent: int,
                          closest: bool) -> DataFrame:
    """Pairs of a segment's documents that stand in different groups and may be alike.

    With ``closest`` a document outside the segment's largest group gives only
    the pair with the least distance, without it all its pairs.
    """
    def group_of(column: str) -> DataFrame:
        return parts.select(F.col("node").alias(column), F.col("component").alias(f"{column}_group"))

    pairs = shared.select("hub", "id").distinct().join(group_of("hub"), "hub", "left").join(group_of("id"), "id", "left")
    apart = pairs.where(F.coalesce("hub_group", "hub") != F.coalesce("id_group", "id")).select("hub", "id")
    open_keys = shared.join(apart, ["hub", "id"], "left_semi").select("key").distinct()
    members = shared.join(open_keys, "key", "left_semi") \
        .select("key", F.explode(F.array("hub", "id")).alias("id")).distinct()
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    spread = members.join(blocks, "key").withColumn("block", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("key", "id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    rows = spread.join(group_of("id"), "id", "left").join(
        sketches.select(F.col("doc_id").alias("id"), "n_shingles", "sketch"), "id") \
        .select("key", "low", "high", "block", "id", F.coalesce("id_group", "id").alias("group"), "n_shingles", "sketch")
    ordered = rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")

    def compare(rows: list[tuple]) -> tuple[list[int], list[int]]:
        place, ids, groups, sizes, data = zip(*rows)
        place, ids, groups, sizes = (np.array(x, dtype=np.int64) for x in (place, ids, groups, sizes))
        count = min(map(len, data)) // 8
        bits = np.stack([_fold(np.frombuffer(d, dtype=np.uint64), count) for d in data])
        a, b = [], []
        crossed = place.min() != place.max()
        _, group = np.unique(groups, return_inverse=True)
        small = group != np.bincount(group).argmax()
        for k in np.flatnonzero(small):
            far = np.bitwise_count(bits ^ bits[k]).sum(axis=1, dtype=np.int64)
            fits = (group != group[k]) & (far * (100 + percent) <= (100 - percent) * (sizes + sizes[k]))
            if crossed:
                fits &= place != place[k]
            if closest:
                hit = ids[[np.where(fits, far, far.max() + 1).argmin()]] if fits.any() else ids[:0]
            else:
                # Two documents outside the largest group meet twice.
                fits[:k] &= ~small[:k]
                hit = ids[fits]
            a += np.minimum(hit, ids[k]).tolist()
            b += np.maximum(hit, ids[k]).tolist()
        return a, b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            out: tuple[list[int], list[int]] = ([], [])
            for key, low, high, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (key, low, high) != current:
                    if len(held) > 1:
                        for x, y in zip(out, compare(held)):
                            x.extend(y)
                    current, held = (key, low, high), []
                held.append(row)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["a", "b"])
        if len(held) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in compare(held)], ["a", "b"])

    return ordered.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when at least ``percent`` of a hundred of the
    distinct 5-word shingles of both are common to both; a component is all
    that links connect, and its id the smallest ``doc_id`` in it.  Texts
    without a word, null ones included, are linked with nothing.  Repeated rows
    are documents like others, and rows with the same ``doc_id`` share a
    component; rows with a null ``doc_id`` are returned with a null component.
    Other columns are dropped; an empty table gives no row.
    """
    spark = docs.sparkSession
    named = docs.select("doc_id", "text").where("doc_id is not null")
    path = new_table_path(spark, "sketches")
    sketch(docs).write.parquet(path)
    every = spark.read.parquet(path)
    filled = every.where("n_shingles > 0 and doc_id is not null")
    total = filled.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]

    # Equal sets need no comparison; the smallest document stands for all of them.
    equal = filled.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")) \
        .where("n > 1")
    copies = filled.join(equal, ["print_a", "print_b"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    path = new_table_path(spark, "segments")
    shared_segments(named, total, percent).write.parquet(path)
    shared = spark.read.parquet(path)
    sketches = filled.dropDuplicates(["doc_id"])
    # Copies have the same segments and stand in one group, so the first of them speaks for all between groups.
    firsts = sketches.join(copies.where("a != b"), F.col("doc_id") == F.col("a"), "left_anti")
    links = copies.unionByName(_links(
        shared.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), named, sketches, percent))
    parts = cut_lineage(connected_components(links))
    for closest in (True, False):
        more = _links(_pairs_between_groups(shared, parts, firsts, percent, closest), named, firsts, percent)
        if more.take(1):
            parts = cut_lineage(connected_components(more.unionByName(
                parts.select(F.col("node").alias("a"), F.col("component").alias("b")))))
    return every.select("doc_id", "n_shingles").join(parts, F.col("doc_id") == F.col("node"), "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
