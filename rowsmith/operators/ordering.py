"""Whole-table orderings without funnelling every row through one task.

A window with ``ORDER BY`` but no ``PARTITION BY`` makes Spark move the whole
input into a single partition.  The functions here range-partition the input on
the *full* sort key instead, tie-breakers included, so that a heavily repeated
leading value is split too.  Each range is sorted by itself, every row is marked
with its range and its place there, and the result is checkpointed, which fixes
the marks.  Totals of the ranges (one small row each) are added up on the driver
and tell each row what lies before its range.

An ordering within groups needs this only for groups too large for one task;
:func:`split_by_size` sets them apart, and a plain window serves the others.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.session import cut_lineage

#: ``monotonically_increasing_id`` keeps the partition above this many bits and the row below.
PLACE_BITS = 33
#: A group is large if it has more rows than so many shuffle partitions have on average.
LARGE_GROUP = 2


@dataclass(frozen=True)
class Key:
    """One sort key: column name, direction and where NULLs go (Spark's defaults)."""

    name: str
    ascending: bool = True
    nulls_first: bool | None = None

    @property
    def nulls_go_first(self) -> bool:
        return self.ascending if self.nulls_first is None else self.nulls_first

    def sort_col(self) -> Column:
        c = F.col(self.name)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_go_first else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_go_first else c.desc_nulls_last()


def keys_of(order) -> list[Key]:
    """Accept ``"col"``, ``("col", False)`` or :class:`Key` items."""
    out = []
    for item in order:
        if isinstance(item, Key):
            out.append(item)
        elif isinstance(item, str):
            out.append(Key(item))
        else:
            out.append(Key(*item))
    return out


@dataclass
class Ranged:
    """A frame in sort order: ``_range`` numbers its ranges, ``_place`` the rows of each from 0."""

    df: DataFrame
    n_ranges: int

    def window(self) -> Window:
        return Window.partitionBy("_range").orderBy("_place")

    def before(self, totals: dict[int, object]) -> Column:
        """The sum of ``totals`` over the ranges before a row's own."""
        acc, offsets = 0, []
        for k in range(self.n_ranges):
            offsets.append(acc)
            acc = acc + (totals.get(k) or 0)
        return F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_range") + 1)

    def totals(self, *aggregates: Column) -> dict[int, tuple]:
        return {r[0]: tuple(r)[1:] for r in self.df.groupBy("_range").agg(*aggregates).collect()}


def in_order(df: DataFrame, order) -> Ranged:
    """Range-partition and sort ``df`` by ``order``; the input is computed once."""
    cols = [k.sort_col() for k in keys_of(order)]
    placed = cut_lineage(df.repartitionByRange(*cols).sortWithinPartitions(*cols)
                         .withColumn("_place", F.monotonically_increasing_id()))
    ranged = placed.withColumn("_range", F.shiftright("_place", PLACE_BITS).cast("int")) \
        .withColumn("_place", F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))
    last = ranged.agg(F.max("_range")).first()[0]
    return Ranged(ranged, 1 if last is None else last + 1)


def global_row_number(df: DataFrame, order, name: str = "rownum") -> DataFrame:
    """Number all rows 1..N in ``order`` (end ``order`` with a unique column)."""
    r = in_order(df, order)
    counts = {k: v[0] for k, v in r.totals(F.count(F.lit(1))).items()}
    return r.df.withColumn(name, (r.before(counts) + F.col("_place") + 1).cast("bigint")).drop("_range", "_place")


def global_running_sum(df: DataFrame, order, value: str, name: str) -> DataFrame:
    """Running sum of ``value`` over rows in ``order``, row by row (NULL until a value is seen)."""
    r = in_order(df, order)
    stats = r.totals(F.sum(value), F.count(value))
    frame = r.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.coalesce(F.sum(value).over(frame), F.lit(0))
    seen = r.before({k: v[1] for k, v in stats.items()}) + F.count(value).over(frame)
    total = r.before({k: v[0] for k, v in stats.items()}) + running
    return r.df.withColumn(name, F.when(seen > 0, total)).drop("_range", "_place")


def global_ranks(df: DataFrame, keys, rank: str | None = "rnk", dense: str | None = "drnk") -> DataFrame:
    """RANK and DENSE_RANK over the whole table.

    Ties are collapsed first (``groupBy`` with map-side partial counts, so one
    value repeated a billion times becomes one row), the distinct values are put
    in order, and the ranks are joined back on the key.
    """
    ks = keys_of(keys)
    names = [k.name for k in ks]
    r = in_order(df.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")), ks)
    stats = r.totals(F.count(F.lit(1)), F.sum("_n"))
    ranked = r.df
    if dense:
        ranked = ranked.withColumn(dense, (r.before({k: v[0] for k, v in stats.items()}) + F.col("_place") + 1)
                                   .cast("bigint"))
    if rank:
        smaller = F.sum("_n").over(r.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
        ranked = ranked.withColumn(rank, (r.before({k: v[1] for k, v in stats.items()}) + smaller + 1).cast("bigint"))
    return _null_safe_join(df, ranked.drop("_range", "_place", "_n"), names)


def ntile_of(rownum: Column, n_rows: int, tiles: int) -> Column:
    """NTILE(tiles) from a 1-based global row number and the row count.

    The first ``n_rows % tiles`` groups get one extra row, as SQL's NTILE does.
    """
    q, r = divmod(n_rows, tiles)
    big = r * (q + 1)
    first = (rownum - 1) / F.lit(q + 1)
    rest = F.lit(r) + (rownum - F.lit(big) - 1) / F.lit(max(q, 1))
    return (F.when(rownum <= big, F.floor(first)).otherwise(F.floor(rest)) + 1).cast("int")


def ntile_in_group(rownum: Column, n_rows: Column, tiles: int) -> Column:
    """NTILE(tiles) within a group from the row's 1-based number and the group's row count."""
    q = F.floor(n_rows / tiles)
    r = n_rows - q * tiles
    big = r * (q + 1)
    early = F.floor((rownum - 1) / (q + 1))
    late = r + F.floor((rownum - big - 1) / F.when(q > 0, q))
    return (F.when(rownum <= big, early).otherwise(late) + 1).cast("int")


def global_neighbours(df: DataFrame, key: str, prev: str, nxt: str) -> DataFrame:
    """For each row, the previous and next value of a non-NULL, unique ``key`` in sort order.

    Inside a range this is LAG/LEAD; at its edges the neighbour is the largest
    value of the nearest earlier range or the smallest of the nearest later one.
    """
    r = in_order(df, [key])
    edges = r.totals(F.min(key), F.max(key))
    prev_max, next_min, last, following = [], [None] * r.n_ranges, None, None
    for k in range(r.n_ranges):
        prev_max.append(last)
        last = edges[k][1] if k in edges else last
    for k in reversed(range(r.n_ranges)):
        next_min[k] = following
        following = edges[k][0] if k in edges else following
    dtype = df.schema[key].dataType.simpleString()

    def lookup(values: list) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast(dtype) for v in values]), F.col("_range") + 1)

    return (r.df.withColumn(prev, F.coalesce(F.lag(key).over(r.window()), lookup(prev_max)))
            .withColumn(nxt, F.coalesce(F.lead(key).over(r.window()), lookup(next_min)))
            .drop("_range", "_place"))


def top_n_per_group(df: DataFrame, group, order, n: int, name: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (ROW_NUMBER <= n).

    Spark plans this with ``WindowGroupLimit``, which discards rows past ``n``
    before the shuffle's sort finishes, so a huge group costs no more than n rows
    per partition downstream.
    """
    w = Window.partitionBy(*([group] if isinstance(group, str) else group)) \
              .orderBy(*[k.sort_col() for k in keys_of(order)])
    col = name or "_rn"
    out = df.withColumn(col, F.row_number().over(w)).where(F.col(col) <= n)
    return out if name else out.drop(col)


def page(df: DataFrame, order, offset: int, size: int, name: str = "rownum") -> DataFrame:
    """Rows ``offset+1 .. offset+size`` of ``order`` with their row numbers.

    The sort is a top-k (``TakeOrderedAndProject``): each task keeps only its
    first ``offset + size`` rows, so the cost does not grow with a global sort.
    """
    keys = keys_of(order)
    head = df.orderBy(*[k.sort_col() for k in keys]).limit(offset + size)
    numbered = head.withColumn(name, F.row_number().over(Window.orderBy(*[k.sort_col() for k in keys])).cast("bigint"))
    return numbered.where(F.col(name) > offset)


def _null_safe_join(left: DataFrame, right: DataFrame, names: list[str], how: str = "inner") -> DataFrame:
    """Join on ``names`` where NULL matches NULL; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias("_r_" + c) if c in names else F.col(c) for c in right.columns])
    cond = functools.reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col("_r_" + n)) for n in names])
    return left.join(renamed, on=cond, how=how).drop(*["_r_" + n for n in names])


def split_by_size(df: DataFrame, group: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """The rows of groups that a single task can hold, and those of large groups (None if there are none).

    ``df`` is computed once.  NULL values of ``group`` form one group.  Only the
    keys of large groups are broadcast, and there are fewer of them than shuffle
    partitions.
    """
    rows = cut_lineage(df)
    most = LARGE_GROUP * rows.count() / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = cut_lineage(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select(*group))
    if large.isEmpty():
        return rows, None
    return (_null_safe_join(rows, F.broadcast(large), group, "left_anti"),
            _null_safe_join(rows, F.broadcast(large), group, "left_semi"))


def partitioned_row_number(df: DataFrame, partition: list[str], order, name: str = "rownum") -> DataFrame:
    """ROW_NUMBER() OVER (PARTITION BY partition ORDER BY order), safe for hot keys.

    A plain partitioned window sends every row of a key to one task, so a key
    holding a third of the data makes one straggler.  Here the rows are numbered
    globally in (partition, order) order; a key's numbers are then its global
    numbers minus the key's first number.  The per-key minimum is combined before
    the shuffle and the join back is split by AQE's skew handling.  NULL
    partition values form one group.
    """
    g = global_row_number(df, [Key(p) for p in partition] + keys_of(order), "_grn")
    starts = g.groupBy(*partition).agg(F.min("_grn").alias("_start"))
    return (_null_safe_join(g, starts, partition)
            .withColumn(name, (F.col("_grn") - F.col("_start") + 1).cast("bigint"))
            .drop("_grn", "_start"))


def partitioned_shift(df: DataFrame, partition: list[str], order, columns: list[str],
                      prev_prefix: str = "prev_", next_prefix: str = "next_") -> DataFrame:
    """LAG and LEAD of ``columns`` within each partition, safe for hot keys.

    Adds ``prev_<c>`` and ``next_<c>`` (NULL at a partition's ends).  Rows in
    (partition, order) order find their neighbours inside their own range; the
    first and last row of each range are collected and serve the ranges beside it.
    """
    r = in_order(df, [Key(p) for p in partition] + keys_of(order))
    row = F.struct(*[F.col(p).alias(f"p{k}") for k, p in enumerate(partition)],
                   *[F.col(c).alias(f"v{k}") for k, c in enumerate(columns)])
    ends = r.df.groupBy("_range").agg(F.min_by(row, "_place").alias("first"), F.max_by(row, "_place").alias("last"))
    spark = df.sparkSession
    edges = ends.orderBy("_range").collect()
    kind = ends.schema["first"].dataType.simpleString()
    beside = spark.createDataFrame(
        [(e["_range"], edges[k - 1]["last"] if k else None, edges[k + 1]["first"] if k + 1 < len(edges) else None)
         for k, e in enumerate(edges)], f"_range int, _earlier {kind}, _later {kind}")
    out = r.df.withColumn("_row", row).join(F.broadcast(beside), "_range") \
        .withColumn("_prev", F.coalesce(F.lag("_row").over(r.window()), F.col("_earlier"))) \
        .withColumn("_next", F.coalesce(F.lead("_row").over(r.window()), F.col("_later")))
    for side, prefix in (("_prev", prev_prefix), ("_next", next_prefix)):
        same = functools.reduce(lambda a, b: a & b, [F.col(f"{side}.p{k}").eqNullSafe(F.col(p))
                                                     for k, p in enumerate(partition)], F.col(side).isNotNull())
        for k, c in enumerate(columns):
            out = out.withColumn(prefix + c, F.when(same, F.col(f"{side}.v{k}")))
    return out.drop("_row", "_earlier", "_later", "_prev", "_next", "_range", "_place")


def partitioned_ranks(df: DataFrame, partition: list[str], order, rank: str = "rnk",
                      dense: str = "drnk") -> DataFrame:
    """RANK and DENSE_RANK within each partition, safe for hot keys.

    A window ranks the partitions that one task can hold, with one shuffle of
    their rows; larger partitions are ranked over many tasks.
    """
    okeys = keys_of(order)
    small, large = split_by_size(df, partition)
    w = Window.partitionBy(*partition).orderBy(*[k.sort_col() for k in okeys])
    ranked = small.withColumn(rank, F.rank().over(w).cast("bigint")) \
        .withColumn(dense, F.dense_rank().over(w).cast("bigint"))
    return ranked if large is None else ranked.unionByName(_ranks_over_tasks(large, partition, okeys, rank, dense))


def _ranks_over_tasks(df: DataFrame, partition: list[str], okeys: list[Key], rank: str, dense: str) -> DataFrame:
    """Ranks within large partitions.

    Rows are first collapsed to one row per (partition, order value) with a
    count; ranks are prefix counts over those rows in order, less what lies
    before the partition's first row, joined back on the value.
    """
    names = [k.name for k in okeys]
    r = in_order(df.groupBy(*partition, *names).agg(F.count(F.lit(1)).alias("_n")), [Key(p) for p in partition] + okeys)
    stats = r.totals(F.count(F.lit(1)), F.sum("_n"))
    smaller = F.sum("_n").over(r.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    g = r.df.withColumn("_grn", r.before({k: v[0] for k, v in stats.items()}) + F.col("_place")) \
        .withColumn("_cum", r.before({k: v[1] for k, v in stats.items()}) + smaller).drop("_range", "_place", "_n")
    starts = g.groupBy(*partition).agg(F.min("_grn").alias("_g0"), F.min("_cum").alias("_c0"))
    ranked = (_null_safe_join(g, starts, partition)
              .withColumn(dense, (F.col("_grn") - F.col("_g0") + 1).cast("bigint"))
              .withColumn(rank, (F.col("_cum") - F.col("_c0") + 1).cast("bigint"))
              .select(*partition, *names, rank, dense))
    return _null_safe_join(df, ranked, partition + names)
