"""Subquery predicates whose NULL rules a plain join does not follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(df: DataFrame, column: str, values: DataFrame, value_column: str) -> DataFrame:
    """Rows of ``df`` where ``column NOT IN (SELECT value_column FROM values)`` is true.

    SQL's rule: one NULL among the values makes the predicate unknown for every
    row, so nothing is kept; a NULL in ``column`` is unknown against a
    non-empty set; an empty set keeps every row.  Spark's own null-aware anti
    join needs the set broadcast.  Here one small aggregate over the values
    decides the case, and the common case is an ordinary (shuffled or
    broadcast, as the optimizer chooses) left-anti join.
    """
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(value_column).isNull()).alias("nulls")).first()
    if stats["n"] == 0:
        return df
    if stats["nulls"] > 0:
        return df.limit(0)
    keys = values.select(F.col(value_column).alias("_v")).distinct()
    return (df.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_v"), "left_anti"))
