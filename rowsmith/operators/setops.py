"""Multiset operators whose kept copies are numbered.

``intersectAll`` and ``exceptAll`` are built in; numbering the surviving copies
of each distinct row is done from per-row counts instead of numbering raw rows,
so a row repeated a million times is one aggregate row plus a generated series.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _counts(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def _join_counts(a: DataFrame, b: DataFrame, cols: list[str], how: str) -> DataFrame:
    rb = b.select(*[F.col(c).alias("_b_" + c) for c in cols], "_nb")
    cond = functools.reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col("_b_" + c)) for c in cols])
    return a.join(rb, cond, how).drop(*["_b_" + c for c in cols])


def numbered_intersect_all(a: DataFrame, b: DataFrame, name: str = "copy_no") -> DataFrame:
    """INTERSECT ALL with copies numbered 1..min(m, n); NULLs compare equal."""
    cols = a.columns
    j = _join_counts(_counts(a, cols, "_na"), _counts(b.toDF(*cols), cols, "_nb"), cols, "inner")
    return (j.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.least("_na", "_nb").cast("bigint")))
                     .alias(name)))


def numbered_except_all(a: DataFrame, b: DataFrame, name: str = "copy_no") -> DataFrame:
    """EXCEPT ALL with copies numbered 1..m-n; NULLs compare equal."""
    cols = a.columns
    j = _join_counts(_counts(a, cols, "_na"), _counts(b.toDF(*cols), cols, "_nb"), cols, "left")
    keep = F.col("_na") - F.coalesce(F.col("_nb"), F.lit(0))
    return (j.where(keep > 0)
            .select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), keep.cast("bigint"))).alias(name)))
