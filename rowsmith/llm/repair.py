"""Repairing the turn structure of conversations with the fewest edits.

A repaired conversation has an optional system turn and then pairs of a user and
an assistant turn.  Every turn is kept, given another role or deleted, and empty
turns may be inserted; the cheapest edits are found by dynamic programming over
the turns in order.  Spark puts each conversation into one partition and sorts
it by turn; the programme then runs over the sorted stream, whatever batches it
comes in.  A conversation's turns and one small number per turn that leads back
to the best edits wait in a buffer, which moves to disk if it grows.
"""

from __future__ import annotations

import functools
import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDITS_OF_TURNS = (DELETE, KEEP, REROLE)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: What the output holds so far: nothing, a system turn, an open question, an answered one.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
#: The state that a turn with this initial leads to.
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): ASKED, (SYSTEM, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}
#: Two inserted turns lead from any state to any that can be reached by them.
MOST_INSERTS = 2
#: A state this much dearer than the cheapest is never part of a cheapest repair.
HOPELESS = MOST_INSERTS * INSERT_COST + DELETE_COST
#: Bytes of a conversation's turns, and of the numbers that lead back, that stay in memory.
BUFFER_BYTES = 8 << 20
#: Bytes of those numbers that are read at once.
BACK_BYTES = 1 << 16
#: Characters of finished conversations that are handed on together.
OUTPUT_CHARS = 4_000_000

SPACE = r"\x20\x09-\x0D"
EDITS = ("conv_id string, turn string, edit string, role string, text string, old_role string, fault string, "
         "cost long")
REPORT = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                   + [("audit", pa.string()), ("repaired_sha256", pa.string())])


def _wanted(state: int) -> str:
    return "a" if state == ASKED else "u"


@functools.lru_cache(maxsize=1 << 16)
def _advance(turn: str, best: tuple) -> tuple[tuple, bytes]:
    """One turn further: the new best way to each state, and where each came from.

    ``turn`` is the turn's initial, upper-case if it is truncated, or a blank if
    it must go.  ``best`` holds for each state the cost above the cheapest one
    and the rank of its edits in ASCII order.  Edits up to a turn end with the
    turn's own, so none is the beginning of another and their ranks decide.
    """
    found: dict[int, tuple] = {}
    initial, extra = turn.lower(), TRUNCATED_COST if turn.isupper() else 0
    for start, known in enumerate(best):
        if known is None:
            continue
        state, (cost, rank) = start, known
        for inserts in range(MOST_INSERTS + 1):
            ways = [(DELETE, DELETE_COST, state)]
            if initial != " ":
                ways.append((REROLE, REROLE_COST + extra, NEXT[state, _wanted(state)]))
                if (state, initial) in NEXT:
                    ways.append((KEEP, extra, NEXT[state, initial]))
            for edit, more, end in ways:
                way = (cost + inserts * INSERT_COST + more, rank, INSERT * inserts + edit, start)
                found[end] = min(found.get(end, way), way)
            state = NEXT[state, _wanted(state)]
    least = min(way[0] for way in found.values())
    kept = {end: way for end, way in found.items() if way[0] - least <= HOPELESS}
    ranks = sorted((way[1], way[2]) for way in kept.values())
    after = tuple((kept[s][0] - least, ranks.index(kept[s][1:3])) if s in kept else None for s in range(4))
    back = bytes(kept[s][3] | len(kept[s][2]) - 1 << 2 | EDITS_OF_TURNS.index(kept[s][2][-1]) << 4
                 if s in kept else 0 for s in range(4))
    return after, back


class Conversation:
    """The turns of one conversation so far and the ways to repair them."""

    def __init__(self, conv_id: str | None, buffer_bytes: int):
        self.conv_id, self.buffer_bytes = conv_id, buffer_bytes
        self.best: tuple = ((0, 0), None, None, None)
        self.back = tempfile.SpooledTemporaryFile(buffer_bytes)
        self.turns = tempfile.SpooledTemporaryFile(buffer_bytes)

    def add(self, turns: pd.DataFrame) -> None:
        columns = [turns[c].tolist() for c in ("turn", "role", "text", "fault")]
        pickle.dump(columns, self.turns)
        for role, fault in zip(columns[1], columns[3]):
            initial = role[0] if role[:1] in ("s", "u", "a") else "x"
            turn = " " if fault in ("blank", "duplicate") else initial.upper() if fault else initial
            self.best, back = _advance(turn, self.best)
            self.back.write(back)

    def _edits(self) -> tuple[tempfile.SpooledTemporaryFile, int]:
        """Each turn's inserts and own edit as one number, and the inserts after the last turn."""
        ends = []
        for start, known in enumerate(self.best):
            state = start
            for inserts in range(MOST_INSERTS + 1):
                if known and state in (EMPTY, ANSWERED):
                    ends.append((known[0] + inserts * INSERT_COST, known[1], inserts, start))
                state = NEXT[state, _wanted(state)]
        *_, last, state = min(ends)
        edits, at = tempfile.SpooledTemporaryFile(self.buffer_bytes), self.back.tell()
        while at:
            size = min(at, BACK_BYTES)
            at -= size
            self.back.seek(at)
            steps = self.back.read(size)
            chosen = bytearray(size // 4)
            for k in reversed(range(len(chosen))):
                chosen[k] = steps[4 * k + state]
                state = chosen[k] & 3
            edits.seek(at // 4)
            edits.write(chosen)
        edits.seek(0)
        return edits, last

    def repaired(self) -> Iterator[tuple]:
        """The edits in order, as rows of :data:`EDITS`."""
        edits, last = self._edits()
        end = self.turns.tell()
        self.turns.seek(0)
        state = EMPTY

        def insert(count: int) -> Iterator[tuple]:
            nonlocal state
            for _ in range(count):
                role = "assistant" if state == ASKED else "user"
                state = NEXT[state, role[0]]
                yield self.conv_id, None, INSERT, role, "", None, None, INSERT_COST

        while self.turns.tell() < end:
            columns = pickle.load(self.turns)
            for step, turn, role, text, fault in zip(edits.read(len(columns[0])), *columns):
                yield from insert(step >> 2 & 3)
                edit = EDITS_OF_TURNS[step >> 4]
                now, cost = role, DELETE_COST
                if edit != DELETE:
                    cost = TRUNCATED_COST if fault else 0
                    if edit == REROLE:
                        now, cost = "assistant" if state == ASKED else "user", cost + REROLE_COST
                    state = NEXT[state, now[0]]
                yield self.conv_id, turn, edit, now, text, role, fault, cost
        yield from insert(last)


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns, each conversation's together and in order, with the first ``fault`` of each.

    A turn without a visible character is ``blank``, one whose role and text
    came before is a ``duplicate``, one that doesn't end with a full stop or the
    like is ``truncated``.
    """
    def filled(name: str):
        return F.coalesce(name, F.lit(" ")).alias(name)

    together = turns.select("conv_id", "turn", filled("role"), filled("text")).repartition("conv_id")
    # The window needs no other partitioning; repeated turns are told apart by sorting, not by remembering them.
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    return together.withColumn("copy", F.row_number().over(seen)).withColumn("fault", fault) \
        .sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy")


def repair(turns: DataFrame, buffer_bytes: int = BUFFER_BYTES) -> DataFrame:
    """The cheapest edits of every conversation, in order, as rows of :data:`EDITS`.

    The repaired conversation is what the rows other than deletions hold in
    ``role`` and ``text``.  Among equally cheap repairs the one whose edits come
    first in ASCII order is taken.  Null roles and texts count as one blank, a
    null ``turn`` comes first, turns with equal numbers follow one another by
    role and text, and rows with a null ``conv_id`` are one conversation.
    Other columns are dropped; an empty table gives no row.
    """
    names = [field.split()[0] for field in EDITS.split(", ")]

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        current = None
        for batch in batches:
            ids = batch["conv_id"].fillna("")
            starts = [*(ids != ids.shift()).to_numpy().nonzero()[0], len(batch)]
            for start, end in zip(starts, starts[1:]):
                conv_id = ids.iloc[start] or None
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        yield from current.repaired()
                    current = Conversation(conv_id, buffer_bytes)
                current.add(batch.iloc[start:end])
        if current is not None:
            yield from current.repaired()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for edit in edits(batches):
            rows.append(edit)
            size += len(edit[4]) + 100
            if size > OUTPUT_CHARS:
                yield pd.DataFrame(rows, columns=names)
                rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)

    # Numbers travel as text: pandas would round large ones in a column with nulls.
    as_text = [F.col(c).cast("string").alias(c) for c in ("conv_id", "turn")]
    found = with_faults(turns).select(*as_text, "role", "text", "fault").mapInPandas(run, EDITS)
    return found.withColumn("conv_id", F.col("conv_id").cast("long")).withColumn("turn", F.col("turn").cast("long"))


def report(edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults, what the repair costs and the edits, and a digest of the result.

    The rows must come as :func:`repair` gives them.  ``gaps`` counts missing
    numbers between the first and the last turn, ``illegal`` neighbouring turns
    whose roles can't follow one another.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, audit, digest, before = None, [], None, None

        def finished() -> pa.RecordBatch:
            first, last, distinct = row.pop("turns")
            row["gaps"] = last - first + 1 - distinct if distinct else 0
            return pa.RecordBatch.from_pylist([row | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}],
                                              schema=REPORT)

        for batch in batches:
            for e in batch.to_pylist():
                if row is None or row["conv_id"] != e["conv_id"]:
                    if row is not None:
                        yield finished()
                    row = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0) \
                        | {"conv_id": e["conv_id"], "turns": (0, 0, 0)}
                    audit, digest, before, between = [], hashlib.sha256(), None, ""
                audit.append(e["edit"])
                row["cost"] += e["cost"]
                if e["edit"] != DELETE:
                    digest.update(f"{between}{e['role']}:{e['text']}".encode())
                    between = "\n"
                if e["edit"] == INSERT:
                    continue
                if e["fault"]:
                    row[e["fault"]] += 1
                initial = e["old_role"][:1]
                row["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                first, last, distinct = row["turns"]
                if e["turn"] is not None and (not distinct or e["turn"] != last):
                    row["turns"] = (first if distinct else e["turn"], e["turn"], distinct + 1)
        if row is not None:
            yield finished()

    return edits.mapInArrow(run, ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in REPORT))
