"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts, up to three bytes long.  A byte's
probability comes from the longest context in which it was seen; each shorter
context is reached through an escape, with the bytes already ruled out taken
away.  The statistics stay as learned, so a text's code length under a
language is the sum over all of its bytes, and the shortest code names the
language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.bytetext import chunks, text_bytes

ORDER = 3
#: The models learn from about this many documents of each language.
SAMPLE_DOCS = 600
UNKNOWN = "und"
_BLANK = 0x20
_SMALL = np.arange(256, dtype=np.uint32)
_SMALL[65:91] += 32


def grams(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte, A-Z in lower case, with the three before it as one number; before a text stand blanks."""
    symbols = _SMALL[data]
    codes = symbols.copy()
    for k in range(1, ORDER + 1):
        before = np.full_like(symbols, _BLANK)
        before[k:] = symbols[:-k]
        for j in range(k):
            at = starts + j
            before[at[at < len(before)]] = _BLANK
        codes |= before << np.uint32(8 * k)
    return codes


def _find(sorted_codes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code stands among the sorted ones, and whether it is there."""
    at = np.minimum(np.searchsorted(sorted_codes, codes), max(len(sorted_codes) - 1, 0))
    return at, (sorted_codes[at] == codes if len(sorted_codes) else np.zeros(len(codes), dtype=bool))


def _probabilities(levels: list[tuple], codes: np.ndarray, order: int, languages: int) -> np.ndarray:
    """Probability of the last byte of each code after the ``order`` bytes before it, for every language."""
    if order < 0:
        return np.full((len(codes), languages), 1 / 256)
    lower = _probabilities(levels, codes & np.uint32((1 << 8 * order) - 1), order - 1, languages)
    seen, counts, contexts, totals, kinds, unseen = levels[order]
    at, known = _find(seen, codes)
    times = np.where(known[:, None], counts[at], 0)
    at, known = _find(contexts, codes >> np.uint32(8))
    total, kind, rest = (np.where(known[:, None], x[at], 0) for x in (totals, kinds, unseen))
    # Where every byte was seen there is nothing to escape to.
    escape = np.where(rest > 1e-12, kind, 0)
    whole = np.maximum(total + escape, 1)
    return np.where(total > 0, np.where(times > 0, times / whole, escape / whole * lower / np.maximum(rest, 1e-12)), lower)


def learn(codes: np.ndarray, counts: np.ndarray) -> list[tuple]:
    """The context trees of all languages from counts of byte groups, a row for each group and a column for each language.

    Every length of context has the groups that end in it with their counts, and
    the contexts with their totals, the kinds of bytes seen after them and what
    share the shorter context gives to the bytes not seen.
    """
    levels: list[tuple] = []
    for order in range(ORDER + 1):
        short = codes & np.uint32((1 << 8 * (order + 1)) - 1)
        seen, place = np.unique(short, return_inverse=True)
        times = np.zeros((len(seen), counts.shape[1]))
        np.add.at(times, place, counts)
        contexts, parent = np.unique(seen >> np.uint32(8), return_inverse=True)
        lower = _probabilities(levels, seen & np.uint32((1 << 8 * order) - 1), order - 1, counts.shape[1])
        sums = []
        for part in (times, times > 0, np.where(times > 0, lower, 0)):
            total = np.zeros((len(contexts), counts.shape[1]))
            np.add.at(total, parent, part)
            sums.append(total)
        levels.append((seen, times.astype(np.float32), contexts, sums[0], sums[1], 1 - sums[2]))
    return levels


def fit(docs: DataFrame) -> dict:
    """Context trees of every language in ``lang``, from whole texts of a bounded sample of the labelled rows.

    The sample is drawn by a hash of id and text from all rows, about
    ``SAMPLE_DOCS`` of each language; their byte groups are counted in Spark.
    Rows without a language or text are left out.  Without any labelled row
    there is no model, and every text is unknown.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {"languages": []}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist())
            for lang in np.unique(names):
                part = batch.filter(pa.array(names == lang))
                for texts in chunks(part, "text"):
                    data, offsets = text_bytes(texts.column("text"))
                    codes, times = np.unique(grams(data, offsets[:-1]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)),
                                                      pa.array(times)], ["lang", "gram", "times"])

    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_DOCS / n))))
    table = labelled.where(draw < share[F.col("lang")]).select("lang", "text") \
        .mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times")) \
        .toPandas()
    languages = sorted(table["lang"].unique())
    codes, row = np.unique(table["gram"].to_numpy().astype(np.uint32), return_inverse=True)
    counts = np.zeros((len(codes), len(languages)))
    counts[row, np.searchsorted(languages, table["lang"].to_numpy())] = table["times"]
    return {"languages": languages, "trees": learn(codes, counts)}


def code_lengths(model: dict, codes: np.ndarray) -> np.ndarray:
    """Bits that each language needs for the last byte of each code."""
    return -np.log2(_probabilities(model["trees"], codes, ORDER, len(model["languages"])))


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """Language of every whole text, as ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the language's share of the probability that all learned
    languages give the text.  A text that is null or has no letter is ``und``
    with a score of 0.  Of languages with equal code length the first by name
    is taken.  Columns other than ``doc_id`` and ``text`` are dropped.
    """
    languages = model["languages"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                lettered = np.array(part.column("lettered").to_pylist(), dtype=bool)
                data, offsets = text_bytes(part.column("text"))
                names = [UNKNOWN] * len(part)
                score = np.zeros(len(part))
                full = np.flatnonzero(lettered & (np.diff(offsets) > 0))
                if len(full) and languages:
                    starts = offsets[:-1][np.diff(offsets) > 0]
                    # Few of a chunk's byte groups are distinct, so only those are looked up.
                    places, distinct = pd.factorize(grams(data, starts))
                    costs = code_lengths(shared.value, distinct)
                    bits = np.stack([np.add.reduceat(costs[places, k], starts) for k in range(len(languages))], axis=1)
                    bits = bits[np.searchsorted(starts, offsets[:-1][full])]
                    best = bits.argmin(axis=1)
                    score[full] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                    for row, k in zip(full.tolist(), best.tolist()):
                        names[row] = languages[k]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(run, "doc_id long, lang_pred string, score double")
