"""Packing of tokenised documents into training sequences by harmonic classes.

A sequence holds ``capacity`` tokens.  Class k has pieces of capacity // k
tokens, and k of them fill a sequence with fewer than k tokens left over.  A
document is cut into pieces that fit a class exactly: the longest that it can
fill first, then the same with what is left.  The rest shrinks roughly to its
square over the capacity each time, so a document gives few short pieces.

Every task fills its own sequences and needs nothing from the others.  The
classes that a task leaves incomplete hold less than one sequence each; their
pieces are joined, cut at the capacity, and the end of that is cut into powers
of two, which need no padding.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.bpe import byte_symbols
from rowsmith.llm.bytetext import chunks
from rowsmith.llm.tokens import FIRST_MARK, WordStore, mark_special

CAPACITY = 2048
#: Id that ends every document.
END_ID = 1
#: Below the combining marks every text is in composed form already.
_COMPOSABLE = re.compile("[\u0300-\U0010ffff]")
#: Sequence ids of one task lie this far from those of the next.
_TASK_IDS = 1 << 36

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class WordEncoder:
    """Ids of whole texts by a lower-casing word vocabulary of the tokenizers library."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t.content: k for k, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.symbols = {b: c for c, b in byte_symbols().items()}
        self.store = WordStore(self._encode_words, leading_blank=False)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single words: the vocabulary's model takes them as one symbol for each byte."""
        marks = {chr(FIRST_MARK + k): [i] for k, i in enumerate(self.special.values())}
        tokenize, symbols = self.tokenizer.model.tokenize, self.symbols
        ids = [marks[w] if w in marks else
               [t.id for t in tokenize(w if w.isalnum() and w.isascii()
                                       else w.encode().decode("latin-1").translate(symbols))] for w in words]
        return (np.array([i for x in ids for i in x], dtype=np.int64),
                np.array([len(x) for x in ids], dtype=np.int64))

    def _normal(self, text: str) -> str:
        if text.isascii() or not _COMPOSABLE.search(text):
            return text.lower()
        parts = [""]
        for c in text:
            if FIRST_MARK <= ord(c) < FIRST_MARK + 0x800:
                parts += [c, ""]
            else:
                parts[-1] += c
        return "".join(p if k % 2 else self.tokenizer.normalizer.normalize_str(p) for k, p in enumerate(parts))

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        normal = [self._normal(mark_special(t or "", self.special)) for t in texts]
        ids, offsets = self.store("".join(normal), np.cumsum([0, *map(len, normal)]))
        return [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


_encoders: dict[int, WordEncoder] = {}


def _encoder(vocabulary: str) -> WordEncoder:
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(vocabulary)
    return _encoders[key]


def class_lengths(length: int, capacity: int) -> list[tuple[int, int]]:
    """Cuts a length into (class, piece length), each piece filling its class exactly."""
    cuts = []
    while length:
        k = -(-capacity // length) if length < capacity else 1
        while capacity // k > length:
            k += 1
        cuts.append((k, capacity // k))
        length -= capacity // k
    return cuts


class HarmonicPacker:
    """Fills the sequences of one task; at most k - 1 pieces of class k wait at any time."""

    def __init__(self, first_id: int, capacity: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.cuts: dict[int, list[tuple[int, int]]] = {}

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Takes one document and yields the pieces of the sequences that it completes."""
        total, start = len(ids), 0
        while total - start >= self.capacity:
            yield from self._close([(doc_id, start, ids[start: start + self.capacity], total)])
            start += self.capacity
        rest = total - start
        if rest not in self.cuts:
            self.cuts[rest] = class_lengths(rest, self.capacity)
        for k, length in self.cuts[rest]:
            group = self.waiting[k]
            group.append((doc_id, start, ids[start: start + length].copy(), total))
            start += length
            if len(group) == k:
                yield from self._close(self.waiting.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Joins what still waits; only sequences whose length is a power of two stay short."""
        left = [piece for k in sorted(self.waiting) for piece in self.waiting[k]]
        tokens = sum(len(piece[2]) for piece in left)
        room = self._room(tokens)
        group, used = [], 0
        for doc_id, start, ids, total in left:
            while len(ids):
                part = ids[: room - used]
                group.append((doc_id, start, part, total))
                used, start, ids = used + len(part), start + len(part), ids[len(part):]
                if used == room:
                    yield from self._close(group)
                    tokens -= room
                    group, used, room = [], 0, self._room(tokens)
        self.waiting.clear()

    def _room(self, tokens: int) -> int:
        return self.capacity if tokens >= self.capacity else 1 << max(tokens.bit_length() - 1, 0)

    def _close(self, group: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in group:
            yield doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.next_id, offset
            offset += len(ids)
        self.next_id += 1


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """All documents as pieces in sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``.  Each piece has its
    document's ``doc_id`` and ``doc_tokens``, the ``start`` and ``length`` of
    the piece, its ``ids`` (little-endian unsigned 32-bit integers), and its
    ``offset`` in the sequence ``sequence_id``.  No token is lost or repeated.

    A null text counts as empty and gives the end id alone; a row with a null
    ``doc_id`` or a repeated row is packed like any other; an empty table gives
    no piece.  Columns other than ``doc_id`` and ``text`` are dropped.
    ``vocabulary`` is the text of a tokenizer file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [field.split()[0] for field in PIECES.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        packer = HarmonicPacker(TaskContext.get().partitionId() * _TASK_IDS, capacity)
        for batch in batches:
            for part in chunks(batch, "text"):
                rows: list[tuple] = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder(part.column("text").to_pylist())):
                    rows.extend(packer.add(doc_id, np.append(ids, np.int32(end_id))))
                yield table(rows)
        yield table(list(packer.finish()))

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
