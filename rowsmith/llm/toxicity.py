"""Toxic documents by a support vector machine over a gapped subsequence kernel.

Two words are alike in this kernel when they share three characters in the same
order, the more so the closer together these stand.  An insult with characters
added, left out or changed keeps most of its subsequences.  The kernel is
reduced to a set of landmark words (Nyström's method), on which a linear machine
is trained.  As the result is linear in the subsequences too, it becomes one
table of weights, and whole texts are scored by looking up their subsequences.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.bytetext import chunks, mix, text_bytes
from rowsmith.session import cut_lineage

#: Character classes: none, 26 letters, the commonest other bytes, the rest.
SYMBOLS = 40
#: Weight that each character skipped inside a subsequence costs, and how far one may reach.
DECAY, REACH = 0.5, 5
LANDMARKS = 300
#: Training documents of each kind.
SAMPLE_DOCS = 3_000
#: Clean words that training starts with, and the hardest ones that each later step adds.
CLEAN_WORDS, HARD_WORDS = 20_000, 5_000
ROUNDS = 3
#: A word counts as toxic by itself when chance explains its documents less often than one in e to this power.
SIGNIFICANCE = 12.0
#: The score reaches 0.7 halfway between the margins of clean and toxic words.
STEEPNESS, MIDDLE = 6.0, 0.36

#: Every byte, digits and signs that pass for a letter as that letter.
LOOKALIKES = np.arange(256, dtype=np.uint8)
LOOKALIKES[list(b"013457@$")] = list(b"oieastas")

#: Offsets of the second and third character of a subsequence, and its weight.
STEPS = [(j, k, DECAY ** (k - 2)) for k in range(2, REACH + 1) for j in range(1, k)]


def byte_symbols(common: list[int]) -> np.ndarray:
    table = np.zeros(256, dtype=np.int32)
    table[128:] = SYMBOLS - 1
    table[97:123] = table[65:91] = np.arange(1, 27)
    table[common] = np.arange(27, 27 + len(common))
    return table


def letter_words(symbols: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all letters, and where each word starts among them.

    A word ends at anything but a letter.  Single letters with one other
    character between them make one word, so that spelled-out words count.
    """
    letter = symbols > 0
    at = np.flatnonzero(letter)
    if not len(at):
        return at, at
    first = np.ones(len(at), dtype=bool)
    first[1:] = np.diff(at) > 1
    text = np.searchsorted(cuts, at, side="right")
    first[1:] |= text[1:] != text[:-1]
    start = np.flatnonzero(first)
    size = np.diff(np.append(start, len(at)))
    spelled = (size[1:] == 1) & (size[:-1] == 1) & (at[start[1:]] - at[start[1:] - 1] == 2) \
        & (text[start[1:]] == text[start[1:] - 1])
    return at, start[np.append(True, ~spelled)]


def readings(data: np.ndarray, table: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All ways to read the words of texts, each as bytes, places of the letters and starts among these.

    First as :func:`letter_words` has them.  Then words between blanks that
    other characters tear apart, once with these skipped and once with digits
    and signs taken for the letters they look like.
    """
    at, start = letter_words(table[data], cuts)
    yield data, at, start
    if not len(at):
        return
    edge = (data == 32) | ((data >= 9) & (data < 14))
    edge[cuts[cuts < len(data)]] = True
    word = np.cumsum(edge, dtype=np.int32)
    inside = word[at]
    torn, lettered, swapped = (np.zeros(word[-1] + 1, dtype=bool) for _ in range(3))
    torn[inside[1:][(np.diff(at) > 1) & (inside[1:] == inside[:-1])]] = True
    lettered[inside] = True
    swapped[word[LOOKALIKES[data] != data]] = True
    alike = LOOKALIKES[data]
    for text, places in ((data, at[torn[inside]]), (alike, np.flatnonzero((lettered & swapped)[word] & (table[alike] > 0)))):
        if len(places):
            yield text, places, np.flatnonzero(np.append(True, np.diff(word[places]) > 0))


def _lengths(start: np.ndarray, total: int) -> np.ndarray:
    return np.diff(np.append(start, total))


def _norms(size: np.ndarray) -> np.ndarray:
    """The length that a word of each size has in the kernel; 1 where it holds no subsequence."""
    squares = sum(np.maximum(size - k, 0) * (w * w) for _, k, w in STEPS)
    return np.sqrt(np.where(size > 2, squares, 1.0))


def word_scores(letters: np.ndarray, start: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted subsequences of every word, over the length that a word of its size has in the kernel."""
    size = _lengths(start, len(letters))
    left = np.repeat(start + size, size) - np.arange(len(letters))
    padded = np.concatenate([letters, np.zeros(REACH, dtype=letters.dtype)])
    n = len(letters)
    total = np.zeros((n, *weights.shape[1:]), dtype=np.float32)
    head = letters * SYMBOLS ** 2
    for j, k, weight in STEPS:
        part = weights[head + padded[j: j + n] * SYMBOLS + padded[k: k + n]]
        part[left <= k] = 0
        total += weight * part
    return np.add.reduceat(total, start, axis=0) / _norms(size).reshape(-1, *[1] * (total.ndim - 1))


def _letters_of(words: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.array([len(w) for w in words])
    return table[np.frombuffer(b"".join(words), dtype=np.uint8)], np.cumsum(size) - size


def kernel_rows(landmarks: list[bytes], table: np.ndarray) -> np.ndarray:
    """Subsequence weights of each landmark, scaled as its kernel length asks, as columns."""
    columns = np.zeros((SYMBOLS ** 3, len(landmarks)), dtype=np.float32)
    for m, word in enumerate(landmarks):
        x = table[np.frombuffer(word, dtype=np.uint8)]
        for j, k, weight in STEPS:
            if len(x) > k:
                codes = (x[:-k] * SYMBOLS + x[j: len(x) - k + j]) * SYMBOLS + x[k:]
                np.add.at(columns[:, m], codes, weight / _norms(np.array(len(x))))
    return columns


def train_machine(features: np.ndarray, sign: np.ndarray, cost: np.ndarray, steps: int = 30) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    for _ in range(steps):
        inside = sign * (x @ w) < 1
        a, c = x[inside], cost[inside]
        new = np.linalg.solve(ridge + (a * c[:, None]).T @ a, (a * c[:, None]).T @ sign[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _words_of(text: str, table: np.ndarray) -> list[bytes]:
    """All words of a text in lower case and in every reading, letters only, that hold a subsequence."""
    data, found = np.frombuffer(text.encode(), dtype=np.uint8), []
    for read, at, start in readings(data, table, np.array([len(data)])):
        low = np.where((read >= 65) & (read < 91), read + 32, read)[at].tobytes()
        ends = np.append(start[1:], len(at))
        found += [low[a:b] for a, b in zip(start.tolist(), ends.tolist()) if b - a > 2]
    return found


def signature(words: set[bytes]) -> np.ndarray:
    """The smallest of each of 64 hashes of the words; alike words have mostly equal ones."""
    seeds = np.arange(1, 65, dtype=np.uint64) << np.uint64(32)
    prints = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    return mix(prints[:, None] + seeds).min(axis=0, initial=np.iinfo(np.uint64).max)


def copy_numbers(signatures: list[np.ndarray]) -> list[int]:
    """A number for each document, the same for those that share about four fifths of their words or more."""
    every, numbers = np.array(signatures).reshape(len(signatures), -1), []
    for k, own in enumerate(every):
        alike = np.flatnonzero((every[:k] == own).mean(axis=1) >= 0.8)
        numbers.append(numbers[alike[0]] if len(alike) else k)
    return numbers


def telling_words(toxic: list[set[bytes]], numbers: list[int], clean: Counter, n_clean: int) -> tuple[list[bytes], Counter]:
    """Words that only toxic documents hold, too often for chance; and in how many documents each word stands.

    Near copies hold the same words, so documents with equal ``numbers`` count once.
    """
    holders = defaultdict(set)
    for words, number in zip(toxic, numbers):
        for word in words:
            holders[word].add(number)
    counts = Counter({w: len(marks) for w, marks in holders.items()})
    surprise = np.log1p(n_clean / max(len(toxic), 1))
    return sorted(w for w, n in counts.items() if not clean[w] and n * surprise > SIGNIFICANCE), counts


def fit(docs: DataFrame, labels: DataFrame) -> dict | None:
    """A machine trained on texts and their ``toxic`` labels (0 or 1), from a bounded sample.

    About ``SAMPLE_DOCS`` labels of each kind are drawn from all rows by a hash
    of ``doc_id``; only these are broadcast to find their texts.  Whole texts are
    read in Spark tasks, which return the distinct words of each.
    Labels are for documents, so the toxic words are found first: those that
    chance doesn't explain, then what the machine finds like them.  Without toxic
    and clean examples, or words that tell them apart, there is no machine.
    """
    rows = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("toxic") == 1, min(1.0, SAMPLE_DOCS / sizes[1])).otherwise(min(1.0, SAMPLE_DOCS / sizes[0]))
    texts = docs.where("text is not null").join(F.broadcast(rows.where(draw < share)), "doc_id").select("toxic", "text")

    def count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = np.bincount(text_bytes(batch.column("text"))[0], minlength=256)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(128, 256)), pa.array(times[128:])], ["byte", "times"])

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(*(batch.column(c).to_pylist() for c in ("toxic", "text"))):
                found = set(_words_of(text, table))
                yield pa.RecordBatch.from_pylist([{"toxic": toxic, "signature": signature(found).tobytes(),
                                                   "words": sorted(found)}], schema=schema)

    schema = pa.schema([("toxic", pa.int32()), ("signature", pa.binary()), ("words", pa.list_(pa.binary()))])
    every = texts.select("text").mapInArrow(count_bytes, "byte long, times long").groupBy("byte").agg(F.sum("times").alias("n"))
    common = [r["byte"] for r in every.where("n > 0").orderBy(F.desc("n"), "byte").limit(SYMBOLS - 28).collect()]
    table = byte_symbols(common)
    sample = cut_lineage(texts.mapInArrow(distinct_words, "toxic int, signature binary, words array<binary>")
                         .withColumn("doc", F.monotonically_increasing_id()))
    # Clean documents come to the driver as counts of words, toxic ones without the words that clean ones hold.
    said = sample.select("toxic", "doc", F.explode("words").alias("word"))
    usual = said.where("toxic = 0").groupBy("word").agg(F.count("*").alias("n"))
    table_of = usual.toPandas()
    clean = Counter(dict(zip(map(bytes, table_of["word"]), table_of["n"].tolist())))
    own = said.where("toxic = 1").join(usual, "word", "left_anti").groupBy("doc").agg(F.collect_list("word").alias("own"))
    suspects = sample.where("toxic = 1 AND size(words) > 0").select("doc", "signature").join(own, "doc", "left").collect()
    suspects.sort(key=lambda r: (bytes(r["signature"]), sorted(r["own"] or [])))
    toxic, counts = telling_words(
        [set(map(bytes, r["own"] or [])) for r in suspects],
        copy_numbers([np.frombuffer(r["signature"], dtype=np.uint64) for r in suspects]), clean, sample.where("toxic = 0").count())
    if not toxic or not clean:
        return None

    draw_from, rng = sorted(clean), np.random.default_rng(5)

    def drawn(n: int) -> list[bytes]:
        return [draw_from[k] for k in rng.permutation(len(draw_from))[:n]]

    def scores(words: list[bytes], weights: np.ndarray) -> np.ndarray:
        return np.concatenate([word_scores(*_letters_of(words[k: k + 4_000], table), weights)
                               for k in range(0, len(words), 4_000)])

    found, against, hardest = toxic, drawn(CLEAN_WORDS), []
    maybe = [w for w, n in counts.items() if n > 2 and not clean[w]]
    for _ in range(ROUNDS):
        step = -(-2 * len(found) // LANDMARKS)
        landmarks = found[::step] + hardest[: LANDMARKS // 4] + drawn(LANDMARKS // 4)
        rows_of = kernel_rows(landmarks, table)
        kernel = scores(landmarks, rows_of)
        values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
        real = values > 1e-3
        features = rows_of @ (vectors[:, real] / np.sqrt(values[real])).astype(np.float32)
        sign = np.repeat([1.0, -1.0], [len(found), len(against)])
        machine = train_machine(scores(found + against, features).astype(np.float64), sign,
                                np.concatenate([np.full(len(found), max(100.0, 30_000 / len(found))),
                                                [10.0 * clean[w] for w in against]]))
        weights, shift = features @ machine[:-1].astype(np.float32), float(machine[-1])
        hardest = [draw_from[k] for k in np.argsort(-scores(draw_from, weights), kind="stable")[:HARD_WORDS]]
        against = sorted({*against, *hardest})
        found = sorted({*toxic, *(w for w, s in zip(maybe, scores(maybe, weights) + shift) if s > 0)})
    return {"common": common, "weights": weights, "shift": shift}


def predict(docs: DataFrame, machine: dict | None) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text: how sure it is that its worst word is toxic.

    A null text counts as empty.  Texts without a word of three letters, and all
    texts when there is no machine, score 0.  Repeated rows are scored each;
    columns other than ``doc_id`` and ``text`` are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = byte_symbols(model["common"]) if model else None
        for batch in batches:
            for part in chunks(batch, "text"):
                score = np.zeros(len(part))
                data, offsets = text_bytes(part.column("text"))
                for read, at, start in readings(data, table, offsets[1:]) if model and len(data) else ():
                    long = _lengths(start, len(at)) > 2
                    if long.any():
                        margin = word_scores(table[read[at]], start, model["weights"])[long] + model["shift"]
                        doc = np.searchsorted(offsets[1:], at[start[long]], side="right")
                        first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
                        worst = np.maximum.reduceat(margin, first).astype(np.float64)
                        sure = 1 / (1 + np.exp(-STEEPNESS * (worst - MIDDLE)))
                        score[doc[first]] = np.maximum(score[doc[first]], sure)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
