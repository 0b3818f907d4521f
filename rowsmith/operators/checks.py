"""Constraint checks as jobs that report violations.

Plain Parquet tables do not enforce NOT NULL, keys or CHECK rules, so each
declared rule is evaluated as a scan (or an aggregate / anti join) whose
output is the set of offending values.  Every rule over one table is counted
in a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each listed column, in one scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"))
                      for c in columns])
    return agg.select(F.lit(table).alias("table_name"), F.inline(pairs))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with row and distinct-row counts.

    Keys are counted first (a plain count, combined map-side); the costlier
    distinct-row count then runs only over the rows of repeated keys, which
    are normally a small fraction of the table.
    """
    others = [c for c in df.columns if c not in keys]
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    distinct_rows = (df.join(repeated.select(*keys), keys, "left_semi").distinct()
                     .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_distinct")))
    return repeated.join(distinct_rows, keys)


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL child values with no parent row, and how many child rows hold each.

    Child values are counted first (one row per distinct value, combined
    map-side), then anti-joined to the parent keys.
    """
    counts = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.join(parent.select(F.col(key).alias("key_value")), "key_value", "left_anti")


@dataclass(frozen=True)
class Rule:
    """A row rule written as a SQL condition, as in a CHECK constraint.

    A row breaks the rule only where the condition is false; NULL passes.
    """

    name: str
    condition: str

    def broken(self) -> Column:
        return F.coalesce(~F.expr(self.condition), F.lit(False))


def rule_counts(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """(table_name, rule, n_rows) for every rule, zero counts included, in one scan."""
    agg = df.agg(*[F.count_if(r.broken()).alias(r.name) for r in rules])
    pairs = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(r.name).cast("bigint").alias("n_rows"))
                      for r in rules])
    return agg.select(F.lit(table).alias("table_name"), F.inline(pairs))


def failed_rules(rules: list[Rule]) -> Column:
    """Sorted array of the names of the rules a row breaks."""
    return F.array_sort(F.filter(F.array(*[F.when(r.broken(), F.lit(r.name)) for r in rules]),
                                 lambda x: x.isNotNull()))


def too_long(df: DataFrame, table: str, key: str, lengths: dict[str, int]) -> DataFrame:
    """Values longer (in characters) than their declared length, one row per value, in one scan."""
    hits = F.array(*[F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")))
                     for c, n in lengths.items()])
    return (df.select(F.col(key).alias("row_key"), F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"))
            .select(F.lit(table).alias("table_name"), "h.column_name", "row_key", "h.length"))
