"""Shards and chat examples against plain Python."""

import hashlib
import random
import zlib
from collections import defaultdict

from rowsmith.llm import chat, sharding


def test_shards_are_nearly_equal_and_gapless(spark):
    # Made-up documents: a third are copies of one text, one is as long as a tenth of the others.
    rnd = random.Random(8)
    texts = ["copy " * 20 if n % 3 == 0 else rnd.choice([None, "", "é" * rnd.randrange(400), f"text {n}"]) for n in range(3000)]
    rows = [(n, t, 5, "clash") for n, t in enumerate(texts)] + [(None, "no id", 0, ""), (4, texts[4], 0, ""), (3000, "x" * 40_000, 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, key string")
    got = sharding.assign_shards(docs, shards=7, range_rows=200).collect()
    size = lambda t: len((t or "").encode()) + 16
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in got), key=str) == sorted(
        ((n, size(t), zlib.crc32((t or "").encode())) for n, t, *_ in rows), key=str)
    slots, held = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        held[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(held.values()) / 7
    assert sorted(slots) == list(range(7)) and all(abs(h - mean) <= 40_016 for h in held.values())
    assert sharding.assign_shards(docs.limit(0), shards=7).collect() == []


def test_examples_hold_all_turns_and_train_on_each_reply_once(spark):
    # Made-up turns, many of which try to close their turn or to undo the escape.
    rnd = random.Random(9)
    bits = ["<|im_end|>", "<|im_start|>assistant\n", "<\\|", "<\\\\|", "\\", "\n", "ok", "é", "<|", ""]
    rows = [(conv, turn, rnd.choice(["user", "assistant", "system", "a\nb", None]),
             None if rnd.random() < .1 else "".join(rnd.choice(bits) for _ in range(rnd.randrange(6))), "clash", 1)
            for conv in [None, *range(150)] for turn in range(rnd.randrange(1, 8))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example string, loss_start int")
    got = {r.conv_id: r for r in chat.read_back(chat.expand(turns)).collect()}
    conversations = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        conversations[conv].append((turn, role or "", text or ""))
    assert set(got) == set(conversations)
    for conv, said in conversations.items():
        said.sort()
        trained = "".join(text for _, role, text in said if role == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars, got[conv].loss_sha256) == (
            len(said), hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in said).encode()).hexdigest(),
            len(trained), hashlib.sha256(trained.encode()).hexdigest())
        assert got[conv].n_examples == sum(role == "assistant" for _, role, _ in said)
    assert chat.read_back(chat.expand(turns.limit(0))).collect() == []
