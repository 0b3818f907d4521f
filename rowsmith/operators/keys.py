"""Surrogate keys and sequences assigned to whole batches at once.

A database hands out keys one row at a time from a counter.  Here a batch is
numbered in a stated order with the bucketed global row number, so the keys
are dense, gap-free and independent of how the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.ordering import global_row_number, global_running_sum


def high_water_mark(existing: DataFrame, key: str, seed: int = 1, step: int = 1) -> int:
    """The last key in use, or ``seed - step`` for an empty table (so the first new key is ``seed``)."""
    top = existing.select(F.max(key)).first()[0]
    return seed - step if top is None else int(top)


def assign_keys(batch: DataFrame, order, start: int, name: str, step: int = 1) -> DataFrame:
    """Number ``batch`` in ``order``: the k-th row gets ``start + (k - 1) * step``."""
    numbered = global_row_number(batch, order, "_k")
    return numbered.withColumn(name, (F.lit(start) + (F.col("_k") - 1) * step).cast("bigint")).drop("_k")


def draw_from_sequence(batch: DataFrame, order, name: str, start: int = 1, step: int = 1,
                       maximum: int = (1 << 63) - 1) -> DataFrame:
    """Number ``batch`` in ``order`` from a sequence that doesn't cycle.

    The rows are counted first: if the last would pass ``maximum``, nothing is
    drawn and an error is raised.
    """
    last = start + (batch.count() - 1) * step
    if last > maximum:
        raise OverflowError(f"the sequence ends at {maximum}; the last row would need {last}")
    return assign_keys(batch, order, start, name, step)


def cycling(position: Column, start: int = 1, minimum: int = 1, maximum: int = 1000, step: int = 1) -> Column:
    """Value a cycling sequence gives at 1-based ``position`` (wraps from maximum back to minimum)."""
    span = (maximum - minimum) // step + 1
    first = (start - minimum) // step
    return (F.lit(minimum) + F.pmod(F.lit(first) + position - 1, F.lit(span)) * step).cast("bigint")


def allocate_ranges(batches: DataFrame, order, size: str, first_key: int) -> DataFrame:
    """Give each batch a contiguous block of ``size`` keys, blocks following one another in ``order``.

    The block ends are a running sum of sizes (bucketed, so no single task
    sees all batches): last_key = first_key - 1 + running size.
    """
    running = global_running_sum(batches, order, size, "_run")
    return (running.withColumn("last_key", (F.lit(first_key - 1) + F.col("_run")).cast("bigint"))
            .withColumn("first_key", (F.col("last_key") - F.col(size) + 1).cast("bigint")).drop("_run"))
