"""Near-duplicate embeddings by products of quantised tiles.

Vectors of one label are cut into tiles, and two tiles are multiplied as 8-bit
integers.  Each vector knows the exact length of what its quantisation left
out, which bounds the error of every product.  Only where the bound leaves it
open whether a pair reaches the threshold is the cosine worked out in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.components import connected_components
from rowsmith.session import cut_lineage

THRESHOLD = 0.98
#: Vectors in a tile; a task multiplies two tiles at a time.
TILE = 2_048
#: Single precision adds products of 8-bit integers exactly over this many dimensions.
_EXACT_DIMENSIONS = 1_024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers from -127 to 127, their scale, and the length of the rest of each unit vector."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    # The small share on top covers the rounding of these very sums.
    rest = np.linalg.norm(unit - whole * scale[:, None], axis=1) * (1 + 1e-9) + 1e-12
    return whole.astype(np.int8), scale, rest


def linked(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of rows have a cosine of at least ``threshold``."""
    # The largest component comes out first, so lengths neither overflow nor vanish.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    whole, scale, rest = quantise(unit)
    product = np.zeros((len(unit), len(unit)))
    for start in range(0, unit.shape[1], _EXACT_DIMENSIONS):
        part = whole[:, start: start + _EXACT_DIMENSIONS].astype(np.float32)
        product += part @ part.T
    product *= scale[:, None]
    product *= scale[None, :]
    bound = rest[:, None] + (1 + rest[:, None]) * rest[None, :]
    sure = product - bound >= threshold + 1e-12
    a, b = np.nonzero(np.triu((product + bound >= threshold) & ~sure, 1))
    for start in range(0, len(a), 100_000):
        x, y = a[start: start + 100_000], b[start: start + 100_000]
        exact = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
        sure[x[exact], y[exact]] = sure[y[exact], x[exact]] = True
    np.fill_diagonal(sure, False)
    return sure


def _first_reachable(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through the links of these tiles."""
    first = ids.copy()
    waiting = links.any(axis=1)
    for k in np.argsort(ids, kind="stable"):
        if waiting[k]:
            front = np.zeros(len(ids), dtype=bool)
            front[k] = True
            while front.any():
                first[front] = ids[k]
                waiting &= ~front
                front = links[front].any(axis=0) & waiting
    return first


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors (``embedding``) with the same ``label`` and length are linked
    when their cosine is at least ``threshold``.  ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest ``vec_id`` reached by
    links, and the row with that id is ``kept``.  Vectors without a label, and
    those that are null, empty, zero or hold a null or non-finite component, are
    linked with nothing.  Equal vectors are compared once and counted each;
    repeated rows count as further vectors.  Other columns are dropped.
    """
    sound = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(sound, F.col("label")).alias("label"),
                          F.when(sound, F.col("embedding")).alias("embedding"))
    distinct = cut_lineage(rows.where("label is not null").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("length", F.size("embedding")))

    tiles = distinct.groupBy("label", "length").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    spread = distinct.join(tiles, ["label", "length"]) \
        .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))) \
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    place = ["label", "length", "low", "high"]
    ordered = spread.select(*place, "tile", "id", "copies", "embedding").repartition(*place).sortWithinPartitions(*place)

    def multiply(rows: list[tuple]) -> pa.RecordBatch:
        tile, ids, copies = (np.array([r[k] for r in rows], dtype=np.int64) for k in range(3))
        links = linked(np.stack([r[3] for r in rows]).astype(np.float64), threshold)
        if tile.min() != tile.max():
            links &= tile[:, None] != tile[None, :]
        found = np.flatnonzero(links.any(axis=1))
        first = _first_reachable(links, ids)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[found]), pa.array((links[found] @ copies).astype(np.int64)), pa.array(first[found])],
            ["id", "links", "first"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            at = 0
            for label, length, low, high, *row in zip(*(batch.column(c).to_pylist()
                                                        for c in [*place, "tile", "id", "copies"])):
                if (label, length, low, high) != current:
                    if len(held) > 1:
                        yield multiply(held)
                    current, held = (label, length, low, high), []
                held.append((*row, values[at: at + length]))
                at += length
        if len(held) > 1:
            yield multiply(held)

    found = cut_lineage(ordered.mapInArrow(run, "id long, links long, first long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    groups = distinct.join(counts, "id", "left").join(parts, F.col("id") == F.col("node"), "left") \
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component"))
    return rows.join(groups, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce("component", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"))
