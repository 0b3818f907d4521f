"""Cutting a table into shards of nearly equal size by sampled splitters.

Records are ordered by a key that puts equal texts side by side.  A sample of
keys, drawn in proportion to size, gives the boundaries of many small ranges.
Ranges that still hold too many records are divided again.  Sizes and counts of
the ranges then tell every record how much lies before it, and so its shard and
its place there; no step needs a whole shard in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.session import cut_lineage

#: Records that a range should hold; one task orders a few ranges at a time.
RANGE_ROWS = 200_000
#: Sampled keys for each range.
SAMPLE_PER_RANGE = 50
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def _range_numbers(records: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Adds the number of the range that each key falls into."""
    @F.pandas_udf("long")
    def number(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for k in keys:
            yield pd.Series(np.searchsorted(splitters, k.to_numpy(), side="right"))

    return records.withColumn("range", number("key"))


def assign_shards(docs: DataFrame, shards: int, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Shard and slot of every document, with shards' bytes as equal as whole documents allow.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and a fixed share per
    record), ``text_crc32``, ``shard`` and ``slot``, which counts from 0 in each
    shard.  Equal texts lie together, in one shard unless a boundary falls
    among them.  A null text has the size and checksum of an empty one; repeated
    rows get slots of their own; an empty table gives no row.  Columns other than
    ``doc_id`` and ``text`` are dropped.
    """
    text = F.coalesce("text", F.lit(""))
    # The upper half of the key is the text's, the lower half spreads equal texts apart.
    key = F.shiftleft(F.xxhash64(text), 32).bitwiseOR(
        F.xxhash64("doc_id", F.monotonically_increasing_id()).bitwiseAND(F.lit(0xFFFFFFFF)))
    records = cut_lineage(docs.select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                                      F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key")))
    total = records.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    n_ranges = max(shards, -(-total["rows"] // range_rows))
    draw = F.pmod(F.xxhash64("key", "size"), F.lit(1 << 30)) / (1 << 30)
    step = total["bytes"] / (n_ranges * SAMPLE_PER_RANGE) or 1.0
    sample = np.sort([r["key"] for r in records.where(draw < F.col("size") / step).select("key").collect()])
    cuts = np.arange(1, n_ranges) * len(sample) // n_ranges
    splitters = np.unique(sample[cuts]) if len(sample) else np.zeros(0, dtype=np.int64)
    ranged = _range_numbers(records, splitters)

    counts = ranged.groupBy("range").count().where(F.col("count") > 2 * range_rows)
    parts = counts.select(F.col("range").alias("full"), F.ceil(F.col("count") / range_rows).alias("parts"))
    ranged = ranged.join(F.broadcast(parts), F.col("range") == F.col("full"), "left") \
        .withColumn("part", F.coalesce(F.pmod("key", "parts"), F.lit(0))).drop("full", "parts")

    sizes = ranged.groupBy("range", "part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")) \
        .orderBy("range", "part").toPandas()
    sizes["rows_before"] = sizes["rows"].cumsum() - sizes["rows"]
    sizes["bytes_before"] = sizes["bytes"].cumsum() - sizes["bytes"]
    before = docs.sparkSession.createDataFrame(
        list(sizes[["range", "part", "rows_before", "bytes_before"]].astype("int64").itertuples(index=False, name=None)),
        "range long, part long, rows_before long, bytes_before long")
    order = Window.partitionBy("range", "part").orderBy("key", "doc_id", "size")
    middle = F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) \
        - F.col("size") / 2
    placed = cut_lineage(ranged.join(F.broadcast(before), ["range", "part"]).select(
        "doc_id", "size", "text_crc32",
        F.least(F.floor(middle * shards / max(total["bytes"], 1)), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(order) - 1).alias("rank")))
    first = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))


def shard_report(assigned: DataFrame) -> DataFrame:
    """The assignment with the law that it keeps; shard counts can't grow without moving records."""
    return assigned.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))
