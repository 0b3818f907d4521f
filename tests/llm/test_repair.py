"""Conversation repair against a search through all repairs."""

import hashlib
import heapq
import random
import re

import pytest

from rowsmith.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string, cost string"
SPACE = " \t\n\v\f\r"


def _faults(turns):
    seen, out = set(), []
    for role, text in turns:
        shown = text.rstrip(SPACE)
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _cheapest(turns, faults):
    """Dijkstra over (cost, edits): the first complete repair found is the cheapest, then the first in ASCII order."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        whole = re.fullmatch("(s?(ua)+)?", roles)
        if at == len(turns) and whole:
            return cost, edits, roles
        state = (at, "" if not roles else roles if roles == "s" else roles[-1])
        if state in done:
            continue
        done.add(state)
        steps = [(5, "I", at, "u"), (5, "I", at, "a")]
        if at < len(turns):
            steps.append((2, "D", at + 1, ""))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 if faults[at] else 0
                steps += [(more, "K", at + 1, (turns[at][0] or "x")[0])] + [(more + 1, "R", at + 1, r) for r in "ua"]
        for price, edit, then, role in steps:
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(queue, (cost + price, edits + edit, then, roles + role))


def _expected(conv, rows):
    rows = sorted(((t is not None, t or 0, r or " ", x or " " if x is None else x) for t, r, x in rows))
    turns = [(r, x) for _, _, r, x in rows]
    faults = _faults(turns)
    cost, edits, roles = _cheapest(turns, faults)
    known = [t for given, t, _, _ in rows if given]
    initials = [r[0] for r, _ in turns]
    left, out, k = iter(zip(turns, faults)), [], 0
    for edit in edits:
        (role, text), _ = ("", ""), None
        if edit != "I":
            (role, text), _ = next(left)
        if edit != "D":
            role = role if edit == "K" else {"u": "user", "a": "assistant"}[roles[k]]
            out.append(f"{role}:{text}")
            k += 1
    return (conv, max(known) - min(known) + 1 - len(set(known)) if known else 0, *[faults.count(f) for f in (
        "blank", "duplicate", "truncated")], sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())


def _check(spark, conversations):
    rows = [(conv, t, r, x, "?", "?") for conv, turns in conversations.items() for t, r, x in turns]
    random.Random(1).shuffle(rows)
    got = repair.report(repair.repair(spark.createDataFrame(rows, SCHEMA))).collect()
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    want = [_expected(conv, turns) for conv, turns in conversations.items()]
    assert sorted((tuple(r[c] for c in names) for r in got), key=str) == sorted(want, key=str)


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_cheapest_repairs(spark, small_batches):
    # Made-up conversations with every kind of fault; ids beyond what a float holds, and one null id.
    rnd = random.Random(2)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t", "ok. \n", None, "é.", "a b"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    ids = [None, *range((1 << 60) + 1, (1 << 60) + 400)]
    _check(spark, {conv: [(rnd.choice([k, k, k + 3, None]), rnd.choice(roles), rnd.choice(texts) if rnd.random() < .5 else f"{k}.")
                          for k in range(rnd.randrange(1, 9))] for conv in ids})


def test_a_very_long_conversation(spark):
    # The buffers move to disk; the plain search is too slow here, so the law of roles is checked.
    turns = [(1, k, "user" if k % 3 else "assistant", f"text {k}." if k % 7 else "", "", "") for k in range(20_000)]
    edits = repair.repair(spark.createDataFrame(turns, SCHEMA), buffer_bytes=1 << 12).collect()
    assert [e.turn for e in edits if e.edit != "I"] == list(range(20_000))
    assert re.fullmatch("(ua)+", "".join(e.role[0] for e in edits if e.edit != "D"))
    assert all(e.text == f"text {e.turn}." for e in edits if e.edit in "KR")


def test_no_turns(spark):
    assert repair.report(repair.repair(spark.createDataFrame([], SCHEMA))).collect() == []
