"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the
context and only its text is trained on.  The template marks turns with control
strings; the same strings inside a text are escaped, so that a text can never
open or close a turn, and the escape can be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
EXAMPLES = "conv_id long, example long, text string, loss_start long, loss_end long"
#: Characters of finished examples that a task holds before it hands them on.
FLUSH_CHARS = 4_000_000


def escape(text: str) -> str:
    r"""Puts a backslash into every ``<|``, also into those that have some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _turn(role: str | None, text: str | None) -> tuple[str, str]:
    name = escape(role or "").replace("\\", "\\\\").replace("\n", "\\n")
    return f"{OPEN}{name}\n", escape(text or "")


def read_turns(example: str) -> list[tuple[str, str]]:
    """Roles and texts of all turns in a formatted example."""
    turns = []
    for part in example.split(OPEN)[1:]:
        name, _, text = part.removesuffix(CLOSE).partition("\n")
        name = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
        turns.append((unescape(name), unescape(text)))
    return turns


def expand(conversations: DataFrame) -> DataFrame:
    """One formatted example for every assistant turn, in the order of the turns.

    ``loss_start`` and ``loss_end`` bound the characters of ``text`` to train
    on.  A conversation that doesn't end with an assistant turn gives one more
    row with nothing to train on, so every turn is in some row.  Null texts and
    roles count as empty, rows with a null ``conv_id`` as one conversation, and
    rows with equal ``turn`` follow one another by role and text.  Other columns
    are dropped.  The text of a conversation grows with each example; a task
    holds one conversation's text and a few finished examples.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size, current, prefix, count, open_end = 0, (), "", 0, False

        def table() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              [f.split()[0] for f in EXAMPLES.split(", ")])

        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if (conv,) != current:
                    if open_end:
                        rows.append((*current, count, prefix, 0, 0))
                    current, prefix, count = (conv,), "", 0
                head, body = _turn(role, text)
                start = len(prefix) + len(head)
                prefix += head + body + CLOSE
                open_end = role != "assistant"
                if not open_end:
                    rows.append((conv, count, prefix, start, start + len(body)))
                    count += 1
                    size += len(prefix)
                if size > FLUSH_CHARS:
                    yield table()
                    rows, size = [], 0
        if open_end:
            rows.append((*current, count, prefix, 0, 0))
        yield table()

    ordered = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id") \
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, EXAMPLES)


def read_back(examples: DataFrame) -> DataFrame:
    """One row per conversation with digests of all turns and of all text trained on.

    The rows must come as :func:`expand` gives them, each conversation's
    together and in order.  Its last row holds every turn.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, n_examples long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: tuple = ()
        last, chars, loss_chars, trained, loss = "", 0, 0, 0, hashlib.sha256()

        def finished() -> dict:
            turns = read_turns(last)
            joined = "".join(f"{role}\n{text}\n" for role, text in turns)
            return {"conv_id": current[0], "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256(joined.encode()).hexdigest(), "loss_chars": loss_chars,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": chars, "n_examples": trained}

        for batch in batches:
            done = []
            for r in batch.to_pylist():
                if (r["conv_id"],) != current:
                    if current:
                        done.append(finished())
                    current, chars, loss_chars, trained, loss = (r["conv_id"],), 0, 0, 0, hashlib.sha256()
                last = r["text"]
                chars += len(last)
                if r["loss_start"]:
                    target = unescape(last[r["loss_start"]: r["loss_end"]])
                    loss_chars, trained = loss_chars + len(target), trained + 1
                    loss.update(target.encode())
            yield pa.RecordBatch.from_pylist(done, schema=fields)
        if current:
            yield pa.RecordBatch.from_pylist([finished()], schema=fields)

    fields = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in schema.split(", ")])
    return examples.mapInArrow(run, schema)
