"""UPDATE, DELETE and MERGE as functions from an old table to a new one.

Plain Parquet tables cannot be changed in place, so each statement returns a
:class:`Change`: the new table and the change rows (old and new images) that
the statement would report.  Both are lazy views of one plan; a merge whose two
outputs are both written is computed once with ``once``.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.session import cut_lineage


@dataclass
class Change:
    """The result of a modification: the new table and its change rows."""

    table: DataFrame
    changes: DataFrame


def _true(p: Column) -> Column:
    return F.coalesce(p, F.lit(False))


def update(df: DataFrame, predicate: Column, assignments: dict[str, Column], key: list[str]) -> Change:
    """UPDATE df SET col = expr, ... WHERE predicate (all right-hand sides see the old row).

    New values are cast back to the column's declared type.  Change rows hold
    ``key`` plus ``old_<col>`` and ``new_<col>`` for each assigned column.
    """
    hit = _true(predicate)
    types = {f.name: f.dataType for f in df.schema.fields}
    new_vals = {c: e.cast(types[c]) for c, e in assignments.items()}
    table = df.select(*[F.when(hit, new_vals[c]).otherwise(F.col(c)).alias(c) if c in new_vals else F.col(c)
                        for c in df.columns])
    changes = df.where(hit).select(*key, *[F.col(c).alias("old_" + c) for c in new_vals],
                                   *[v.alias("new_" + c) for c, v in new_vals.items()])
    return Change(table, changes)


def delete(df: DataFrame, predicate: Column) -> Change:
    """DELETE FROM df WHERE predicate; rows where the predicate is NULL stay."""
    hit = _true(predicate)
    return Change(df.where(~hit), df.where(hit))


def delete_matching(df: DataFrame, keys: DataFrame, on: list[str]) -> Change:
    """DELETE rows whose ``on`` columns match a row of ``keys`` (DELETE ... FROM ... JOIN)."""
    keys = keys.select(*on).distinct()
    return Change(df.join(keys, on, "left_anti"), df.join(keys, on, "left_semi"))


def update_from(df: DataFrame, source: DataFrame, on: list[str], columns: list[str], key: list[str]) -> Change:
    """UPDATE df SET c = s.c ... FROM df JOIN source ON ...; NULLs in the source are copied too.

    ``source`` must hold at most one row per ``on`` value.  A match marker,
    not the nullness of source columns, decides which rows change.
    """
    src = source.select(*on, *[F.col(c).alias("_s_" + c) for c in columns]).withColumn("_m", F.lit(True))
    j = df.join(src, on, "left")
    hit = F.col("_m").isNotNull()
    types = {f.name: f.dataType for f in df.schema.fields}
    table = j.select(*[F.when(hit, F.col("_s_" + c).cast(types[c])).otherwise(F.col(c)).alias(c) if c in columns
                       else F.col(c) for c in df.columns])
    changes = j.where(hit).select(*key, *[F.col(c).alias("old_" + c) for c in columns],
                                  *[F.col("_s_" + c).cast(types[c]).alias("new_" + c) for c in columns])
    return Change(table, changes)


def differs(columns: list[str], left: str = "_t_", right: str = "_s_") -> Column:
    """True where any column differs, NULL and NULL counting as equal."""
    return functools.reduce(lambda a, b: a | b,
                            [~F.col(left + c).eqNullSafe(F.col(right + c)) for c in columns])


def changed_columns(columns: list[str], left: str = "_t_", right: str = "_s_") -> Column:
    """Sorted names of the columns whose values differ (NULL-safe)."""
    flags = [F.when(~F.col(left + c).eqNullSafe(F.col(right + c)), F.lit(c)) for c in columns]
    return F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))


def merge(target: DataFrame, source: DataFrame, key: list[str], columns: list[str], *,
          when_matched: str | None = "update", insert: bool = True, delete_not_in_source: bool = False,
          check_source: bool = True, once: bool = False) -> Change:
    """MERGE target USING source ON key.

    when_matched: "update" (every match), "changed" (only rows whose values
    differ), "delete", or None.  ``insert`` adds source-only keys;
    ``delete_not_in_source`` removes target-only keys.  ``source`` must hold
    at most one row per key.

    One full outer join on the key carries presence markers for both sides,
    so NULL-valued columns never decide whether a row matched.  The change
    rows carry ``action``, ``old_<col>`` and ``new_<col>`` and a sorted
    ``changed`` list of differing columns.

    As in SQL, a source row that would change a target row more than once
    is an error: with ``check_source`` (one aggregate over the source keys)
    a repeated source key raises; callers whose source is already reduced to
    one row per key can skip the check.  With ``once`` the join is checkpointed,
    so that the table and the change rows come from one computation.
    """
    if check_source:
        repeated = source.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
        if repeated:
            raise ValueError(f"merge source holds key {tuple(repeated[0])[:-1]} more than once")
    t = target.select(*key, *[F.col(c).alias("_t_" + c) for c in columns]).withColumn("_in_t", F.lit(True))
    s = source.select(*key, *[F.col(c).alias("_s_" + c) for c in columns]).withColumn("_in_s", F.lit(True))
    how = "full" if (insert or delete_not_in_source) else "left"
    j = t.join(s, key, how)
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    matched = in_t & in_s
    if when_matched == "update":
        on_match = F.when(matched, F.lit("UPDATE"))
    elif when_matched == "changed":
        on_match = F.when(matched & differs(columns), F.lit("UPDATE"))
    elif when_matched == "delete":
        on_match = F.when(matched, F.lit("DELETE"))
    else:
        on_match = F.lit(None).cast("string")
    action = on_match
    if insert:
        action = F.when(in_s & ~in_t, F.lit("INSERT")).otherwise(action)
    if delete_not_in_source:
        action = F.when(in_t & ~in_s, F.lit("DELETE")).otherwise(action)
    j = j.withColumn("action", action)
    if once:
        j = cut_lineage(j)
    types = {f.name: f.dataType for f in target.schema.fields}
    take_source = F.col("action").isin("UPDATE", "INSERT")
    keep = (in_t & F.coalesce(F.col("action") != "DELETE", F.lit(True))) | (F.col("action") == "INSERT")
    table = j.where(keep).select(*key, *[F.when(take_source, F.col("_s_" + c)).otherwise(F.col("_t_" + c))
                                         .cast(types[c]).alias(c) for c in columns])
    new_image = lambda c: F.when(take_source, F.col("_s_" + c)).when(F.col("action") == "DELETE",
                                                                      F.lit(None)).otherwise(F.col("_t_" + c))
    changes = j.where(F.col("action").isNotNull()).select(
        *key, "action",
        *[F.col("_t_" + c).alias("old_" + c) for c in columns],
        *[new_image(c).cast(types[c]).alias("new_" + c) for c in columns],
        F.when(F.col("action") == "INSERT", F.array(*[F.lit(c) for c in sorted(columns)]))
         .when(F.col("action") == "DELETE", F.array().cast("array<string>"))
         .otherwise(changed_columns(columns)).alias("changed"))
    return Change(table, changes)


def overlay(table: DataFrame, changed: DataFrame, key: list[str]) -> DataFrame:
    """The table as it is after an update whose changed and new rows were written apart."""
    return table.join(changed, key, "left_anti").select(*table.columns).unionByName(changed)


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (an aggregate, combined map-side)."""
    others = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(*key).agg(best.alias("_b")).select(*key, *[F.col("_b." + c).alias(c) for c in others])
