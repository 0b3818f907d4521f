"""Fast encoding of whole texts by a tokenizer that splits text into words first.

A text is cut into words by character class, equal words are encoded once and
the ids are put together with array operations.  The word encoder itself is a
parameter, so one splitter serves several vocabularies.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import regex

from rowsmith.llm.bytetext import mix, span_hashes

#: Words remembered between batches of one worker; the store starts anew beyond it.
STORE_WORDS = 1_000_000

#: Special tokens are put into a text as single code points from here on, which no valid text holds.
FIRST_MARK = 0xD800

BLANK, LETTER, NUMBER, OTHER = 0, 1, 2, 3
_APOSTROPHE = ord("'")
_classes: np.ndarray | None = None


def character_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    global _classes
    if _classes is None:
        table = np.full(0x110000, OTHER, dtype=np.uint8)
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
            for run in regex.finditer(pattern, every):
                first, last = ord(run[0][0]), ord(run[0][-1])
                if last - first == len(run[0]) - 1:
                    table[first: last + 1] = kind
                else:
                    table[[ord(c) for c in run[0]]] = kind
        _classes = table
    return _classes


def _contractions(points: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words such as 's and 're start, and their lengths; ``first`` marks where a word may start."""
    at = np.flatnonzero((points == _APOSTROPHE) & first)
    padded = np.concatenate([points, np.zeros(2, dtype=points.dtype)])
    one, two = padded[at + 1], padded[at + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(at), dtype=bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    size = np.where(short, 2, np.where(long, 3, 0))
    return at[size > 0], size[size > 0]


def split_words(points: np.ndarray, cuts: np.ndarray, leading_blank: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``points``; ``cuts`` are text starts, which no word crosses.

    With ``leading_blank`` one blank before a word belongs to it, numbers run
    together and other white space makes words of its own.  Without it, white
    space is dropped and each digit stands alone.
    """
    n = len(points)
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    kinds = character_classes()[points]
    begin = np.empty(n, dtype=bool)
    begin[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=begin[1:])
    edge = np.zeros(n + 1, dtype=bool)
    edge[cuts] = True
    edge[n] = True
    begin |= edge[:n]
    if not leading_blank:
        begin |= kinds == NUMBER
    open_at = begin
    if leading_blank:
        # An apostrophe after a blank belongs to that blank's word, so it opens no contraction.
        spaced = np.zeros(n, dtype=bool)
        spaced[1:] = (points[:-1] == 0x20) & ~edge[1:n]
        open_at = begin & ~spaced
    at, size = _contractions(points, open_at)
    if len(at):
        fits = np.ones(len(at), dtype=bool)
        for step in (1, 2):
            fits &= ~edge[np.minimum(at + step, n)] | (size <= step)
        at, size = at[fits], size[fits]
        begin[at + 1] = False
        after = at + size
        after = after[after < n]
        begin[after] = True
    if leading_blank:
        blank = kinds == BLANK
        last = np.ones(n, dtype=bool)
        last[:-1] = ~blank[1:]
        last |= edge[1:]
        # The last character of a run of white space leaves the run when a word of the same text follows.
        split = np.flatnonzero(blank & last & ~edge[1:])
        plain = points[split] == 0x20
        begin[split] = True
        begin[split[plain] + 1] = False
    starts = np.flatnonzero(begin)
    ends = np.append(starts[1:], n)
    if not leading_blank:
        keep = kinds[starts] != BLANK
        starts, ends = starts[keep], ends[keep]
    return starts, ends


class WordStore:
    """Ids of words by their hash, found by ``encode`` the first time a word appears."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], leading_blank: bool):
        self.encode, self.leading_blank = encode, leading_blank
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def __call__(self, text: str, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of joined texts, and where each text starts among the ids.

        ``cuts`` holds the start of each text in ``text`` and its end.
        """
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        marks = np.flatnonzero((points >= FIRST_MARK) & (points < FIRST_MARK + 0x800))
        edges = np.unique(np.concatenate([cuts, marks, marks + 1])) if len(marks) else cuts
        starts, ends = split_words(points, edges, self.leading_blank)
        hashes = span_hashes(mix(points.astype(np.uint64) + np.uint64(1)), starts, ends)
        codes, unique = pd.factorize(hashes)
        at = np.searchsorted(self.keys, unique)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == unique[known]
        if not known.all():
            if len(self.keys) > STORE_WORDS:
                self._clear()
                known[:] = False
            self._learn(text, unique, known, codes, starts, ends)
            at = np.searchsorted(self.keys, unique)
        count = self.count[at][codes]
        offsets = np.zeros(len(codes) + 1, dtype=np.int64)
        np.cumsum(count, out=offsets[1:])
        take = np.repeat(self.first[at][codes] - offsets[:-1], count) + np.arange(offsets[-1])
        return self.ids[take], offsets[np.searchsorted(starts, cuts)]

    def _learn(self, text, unique, known, codes, starts, ends) -> None:
        where = np.empty(len(unique), dtype=np.int64)
        where[codes[::-1]] = np.arange(len(codes))[::-1]
        new = np.flatnonzero(~known)
        spans = zip(starts[where[new]].tolist(), ends[where[new]].tolist())
        ids, count = self.encode([text[a:b] for a, b in spans])
        first = np.cumsum(count) - count + len(self.ids)
        order = np.argsort(unique[new])
        keys = unique[new][order]
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.first = np.insert(self.first, at, first[order])
        self.count = np.insert(self.count, at, count[order])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])


def mark_special(text: str, special: dict[str, int]) -> str:
    """The text with each special token replaced by its mark; the longest token wins where two fit."""
    if "<" not in text and all("<" in token for token in special):
        return text
    for k, token in enumerate(special):
        text = text.replace(token, chr(FIRST_MARK + k))
    return text
