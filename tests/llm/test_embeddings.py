"""Linked embeddings against cosines of all pairs."""

import numpy as np

from rowsmith.llm import embeddings


def expected(rows, threshold):
    sound = [k for k, (i, v, label) in enumerate(rows) if i is not None and label is not None and v
             and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = {k: set() for k in range(len(rows))}
    for a in sound:
        for b in sound:
            x, y = (np.array(rows[k][1], dtype=np.float32).astype(float) for k in (a, b))
            if a < b and rows[a][2] == rows[b][2] and len(x) == len(y) \
                    and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= threshold:
                links[a].add(b)
                links[b].add(a)
    out = []
    for k, (i, _, _) in enumerate(rows):
        seen, todo = {k}, [k]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        first = min((rows[j][0] for j in seen), default=i) if i is not None else None
        out.append((i, len(links[k]), first, i == first))
    return sorted(out, key=str)


def run(spark, rows, threshold):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    return sorted((tuple(r) for r in embeddings.near_duplicates(df, threshold).collect()), key=str)


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 40)
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(40):
        base = rng.normal(size=16)
        for _ in range(rng.integers(1, 8)):
            # Made-up neighbours at distances on both sides of the threshold.
            rows.append((len(rows), (base + rng.normal(size=16) * rng.uniform(0, 0.3)).tolist(), int(rng.integers(2))))
    assert run(spark, rows, 0.98) == expected(rows, 0.98)


def test_odd_vectors(spark):
    v = [1.0, 2.0]
    rows = [(5, v, 1), (3, v, 1), (3, v, 1), (9, [2.0, 4.0], 1), (1, v, None), (2, None, 1), (4, [0.0, 0.0], 1),
            (6, [1.0, None], 1), (7, [1.0, float("nan")], 1), (8, [float("inf"), 2.0], 1), (10, [1.0, 2.0, 0.0], 1),
            (11, [], 1), (12, [1e-30, 2e-30], 1), (None, v, 1)]
    assert run(spark, rows, 0.98) == expected(rows, 0.98)
    assert run(spark, rows[:0], 0.98) == []
