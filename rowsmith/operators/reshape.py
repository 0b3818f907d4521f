"""Pivot and unpivot with fixed value lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot(df: DataFrame, group: list[str], column: str, values: list, agg: Column,
          names: list[str], fill=None) -> DataFrame:
    """One output column per listed value of ``column``.

    The values are always listed, so Spark skips the extra job that would
    find them and the output schema does not depend on the data.  ``fill``
    replaces empty cells (COUNT pivots report 0 where no row exists).
    """
    out = df.groupBy(*group).pivot(column, values).agg(agg)
    cols = [F.col(f"`{v}`") for v in values]
    if fill is not None:
        cols = [F.coalesce(c, F.lit(fill)) for c in cols]
    return out.select(*group, *[c.alias(n) for c, n in zip(cols, names)])


def unpivot(df: DataFrame, keys: list[str], columns: list[str], name: str, value: str,
            labels: list[str] | None = None, keep_nulls: bool = True) -> DataFrame:
    """Turn ``columns`` into (name, value) rows, one per key row and column.

    ``keep_nulls=False`` drops rows whose value is NULL, as SQL's UNPIVOT does;
    ``True`` keeps them, as the VALUES-table formulation does.
    """
    labels = labels or columns
    pairs = F.array(*[F.struct(F.lit(l).alias(name), F.col(c).cast("string").alias(value))
                      for l, c in zip(labels, columns)])
    out = df.select(*keys, F.inline(pairs))
    return out if keep_nulls else out.where(F.col(value).isNotNull())
