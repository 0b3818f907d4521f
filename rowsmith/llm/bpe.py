"""Byte-pair encoding with a deterministic automaton, and decoding from its arc labels.

The states of the automaton are the tokens just read, and an arc to the next
token is labelled with the bytes of the latter.  At first only the single bytes
are there, with arcs from each to all.  The merges are then built in one by one:
the merge of a and b into ab closes the arc from a to b, opens one to ab wherever
one to a is open, and lets ab go on as b does.  What remains accepts exactly one
path for every word, the one that applying the merges in order gives.

Tokens are numbered so that every merge closes one range of arcs.  The table of
these ranges is complete before the first word is read: about a million for
50,000 merges, where the open arcs would be 2.5 billion.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.bytetext import chunks
from rowsmith.llm.tokens import FIRST_MARK, WordStore, mark_special

_NONE = -1
#: Places in words that are looked at together.
_WINDOW = 1 << 18


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class ArcLabels:
    """The bytes that every id of a vocabulary stands for."""

    def __init__(self, spec: dict):
        """``spec`` is the content of a byte-level BPE tokenizer file."""
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = byte_symbols()
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        labels = [b""] * self.size
        for token, k in vocab.items():
            labels[k] = bytes(byte_of[c] for c in token)
        for token, k in self.special.items():
            labels[k] = token.encode()
        self.label_size = np.array([len(x) for x in labels], dtype=np.int64)
        self.label_first = np.cumsum(self.label_size) - self.label_size
        self.label_bytes = np.frombuffer(b"".join(labels), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The labels of the arcs that the ids name, joined."""
        size = self.label_size[ids]
        take = np.repeat(self.label_first[ids] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return self.label_bytes[take].tobytes()


class MergeAutomaton(ArcLabels):
    """Encodes words by automaton arcs and decodes ids by the arcs' labels."""

    def __init__(self, spec: dict):
        super().__init__(spec)
        vocab = spec["model"]["vocab"]
        self._build_trie(vocab.values())
        self._build_arcs([(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]])

    def _build_trie(self, ids) -> None:
        """Byte transitions that find the tokens starting at a place."""
        nodes: list[dict[int, int]] = [{}]
        token_at = [_NONE]
        for k in ids:
            node = 0
            for b in self.label_bytes[self.label_first[k]: self.label_first[k] + self.label_size[k]].tolist():
                following = nodes[node].get(b)
                if following is None:
                    following = nodes[node][b] = len(nodes)
                    nodes.append({})
                    token_at.append(_NONE)
                node = following
            token_at[node] = k
        moves = sorted((node << 8 | b, to) for node, out in enumerate(nodes) for b, to in out.items())
        self.move_keys, self.move_to = np.array([*moves, (-1, 0)], dtype=np.int64).T.copy()
        self.token_at = np.array(token_at, dtype=np.int32)

    def _build_arcs(self, merges: list[tuple[int, int, int]]) -> None:
        """Ranges of closed arcs, by building in one merge after the other.

        A token is numbered before all tokens that begin with it by a merge, and
        of these the last made comes first.  So the arcs that a merge closes, to
        b and to what is made from b later on, are neighbours.
        """
        heirs = [1] * self.size
        for a, _, ab in reversed(merges):
            heirs[a] += heirs[ab]
        made = {ab for *_, ab in merges}
        number, free = [0] * self.size, 0
        for token in range(self.size):
            if token not in made:
                number[token] = free
                free += heirs[token]
        # From here on, ``heirs`` counts a token and what is still to be made from it.
        closed, first, behind = [array("i") for _ in range(self.size)], [], []
        for step, (a, b, ab) in enumerate(merges):
            first.append(number[b])
            behind.append(number[b] + heirs[b])
            heirs[a] -= heirs[ab]
            number[ab] = number[a] + heirs[a]
            closed[ab] = closed[b][:]
            closed[a].append(step)
        steps = np.concatenate([np.frombuffer(x, dtype=np.int32) for x in closed if x] or [np.zeros(0, dtype=np.int32)])
        state = np.repeat(np.arange(self.size), [len(x) for x in closed]) * self.size
        low, high = (state + np.array(x, dtype=np.int64)[steps] for x in (first, behind))
        order = np.argsort(low)
        self.closed_from = np.append(-1, low[order])
        self.closed_to = np.maximum.accumulate(np.append(-1, high[order]))
        self.number = np.array(number, dtype=np.int64)

    def is_open(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether there is an arc from each token in ``before`` to the one in ``after``."""
        arc = before * np.int64(self.size) + self.number[after]
        return arc >= self.closed_to[np.searchsorted(self.closed_from, arc, side="right") - 1]

    def _tokens_from(self, data: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All tokens that start at the places ``at`` and stop by ``end``, with the index of their place, in its order."""
        rows, tokens = [], []
        node, row, place = np.zeros(len(at), dtype=np.int64), np.arange(len(at)), at
        while len(row):
            keys = node << 8 | data[place]
            move = np.searchsorted(self.move_keys[:-1], keys)
            known = self.move_keys[move] == keys
            node, row, place = self.move_to[move[known]], row[known], place[known] + 1
            token = self.token_at[node]
            rows.append(row[token != _NONE])
            tokens.append(token[token != _NONE])
            on = place < end[row]
            node, row, place = node[on], row[on], place[on]
        found = np.concatenate(rows)
        order = np.argsort(found, kind="stable")
        return found[order], np.concatenate(tokens)[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and the number of ids of each.

        All words advance together, a byte at a time.  Exactly one path leads
        to each place in a word, so its last token is all there is to remember,
        and no path is ever taken back.
        """
        marks = {chr(FIRST_MARK + k): i for k, i in enumerate(self.special.values())}
        coded = [b"" if w in marks else w.encode() for w in words]
        size = np.array([len(w) for w in coded], dtype=np.int64)
        data = np.frombuffer(b"".join(coded), dtype=np.uint8)
        end = np.cumsum(size)
        start = end - size
        # The token that ends with each byte on the path to it.
        last = np.full(len(data), _NONE, dtype=np.int32)
        done, row = 0, np.flatnonzero(size)
        while len(row):
            steps = np.arange(min(max(_WINDOW // len(row), 1), size[row].max() - done))[:, None]
            inside = steps < size[row] - done
            at = (start[row] + done + steps)[inside]
            place, token = self._tokens_from(data, at, np.broadcast_to(end[row], inside.shape)[inside])
            before, goal = at[place] - 1, at[place] + self.label_size[token] - 1
            bounds = np.searchsorted(place, np.append(0, np.cumsum(inside.sum(axis=1)))).tolist()
            if not done:
                last[goal[:bounds[1]]] = token[:bounds[1]]
                bounds = bounds[1:]
            for a, b in zip(bounds, bounds[1:]):
                good = self.is_open(last[before[a:b]], token[a:b])
                last[goal[a:b][good]] = token[a:b][good]
            done += len(steps)
            row = row[size[row] > done]
        on_path = np.zeros(len(data) + 1, dtype=bool)
        row = np.flatnonzero(size)
        at, first = end[row] - 1, start[row]
        while len(at):
            on_path[at] = True
            at = at - self.label_size[last[at]]
            at, first = at[at >= first], first[at >= first]
        ids = last[on_path[:-1]].astype(np.int64)
        passed = np.append(0, np.cumsum(on_path[:-1]))
        count = passed[end] - passed[start]
        for k, w in enumerate(words):
            if w in marks:
                ids = np.insert(ids, count[:k].sum(), marks[w])
                count[k] = 1
        return ids, count


_automata: dict[int, tuple[MergeAutomaton, WordStore]] = {}


def _automaton(vocabulary: str) -> tuple[MergeAutomaton, WordStore]:
    """The worker's automaton for this vocabulary, compiled once."""
    key = hash(vocabulary)
    if key not in _automata:
        _automata.clear()
        automaton = MergeAutomaton(json.loads(vocabulary))
        _automata[key] = automaton, WordStore(automaton.encode_words, leading_blank=True)
    return _automata[key]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text, as ``doc_id``, ``n_tokens`` and ``ids``.

    ``vocabulary`` is the text of a byte-level BPE tokenizer file; it goes to
    the workers as one broadcast of its own size.  ``ids`` holds little-endian
    unsigned 32-bit integers.  Special tokens in a text become their own ids.
    A null text counts as empty and gives no ids.  Repeated rows are encoded
    each; columns other than ``doc_id`` and ``text`` are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, store = _automaton(shared.value)
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = [mark_special(t or "", automaton.special) for t in part.column("text").to_pylist()]
                cuts = np.cumsum([0, *map(len, texts)])
                ids, offsets = store("".join(texts), cuts)
                packed = ids.astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(offsets)),
                    pa.array([packed[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary()),
                ], ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Texts of ``ids`` as :func:`encode` writes them, as ``doc_id``, ``n_tokens``, ``ids`` and ``text``.

    Bytes that are no valid UTF-8 become replacement characters.  Null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Decoding needs no arcs, whose tables are most of an automaton's memory.
        labels = ArcLabels(json.loads(shared.value))
        for batch in batches:
            texts = [labels.decode(np.frombuffer(x.as_py() or b"", dtype="<u4").astype(np.int64))
                     .decode("utf-8", "replace") for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "text"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, text string")


def digests(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Fingerprints of the ids and of the texts decoded from them, to compare two encoders' output."""
    return decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
