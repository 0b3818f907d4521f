"""The range-partitioned orderings must equal plain windows, with one range or many.

The input has a hot key (a third of the rows), NULL keys and ties.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowsmith.operators import ordering
from rowsmith.operators.ordering import (Key, global_neighbours, global_ranks, global_row_number,
                                         global_running_sum, ntile_of, partitioned_ranks,
                                         partitioned_row_number, partitioned_shift)


@pytest.fixture(scope="module")
def rows(spark):
    # 900 made-up rows: key 1 holds a third of them, some keys and values are NULL, values tie often.
    data = []
    for i in range(900):
        k = 1 if i % 3 == 0 else (None if i % 17 == 0 else i % 40)
        v = None if i % 23 == 0 else (i * 7) % 50
        data.append((i, k, v))
    return spark.createDataFrame(data, "id long, k long, v long")


@pytest.fixture(params=[1, 13])
def ranges(request, spark):
    """How many ranges an ordering gets, however small its input."""
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _collect(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_global_row_number(rows, ranges):
    want = rows.withColumn("rn", F.row_number().over(Window.orderBy(F.col("v").desc_nulls_last(), "id")).cast("long"))
    got = global_row_number(rows, [Key("v", False), "id"], "rn")
    assert _collect(got, ["id", "rn"]) == _collect(want, ["id", "rn"])


def test_global_ranks_and_ntile(rows, ranges):
    w = Window.orderBy("v")
    want = rows.select("id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"),
                       F.ntile(7).over(Window.orderBy("v", "id")).alias("t"))
    got = global_ranks(rows, ["v"], "r", "d")
    got = global_row_number(got, ["v", "id"], "rn")
    got = got.select("id", "r", "d", ntile_of(F.col("rn"), rows.count(), 7).alias("t"))
    assert _collect(got, ["id", "r", "d", "t"]) == _collect(want, ["id", "r", "d", "t"])


def test_running_sum(rows, ranges):
    w = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = rows.withColumn("s", F.sum("v").over(w))
    got = global_running_sum(rows, ["id"], "v", "s")
    assert _collect(got, ["id", "s"]) == _collect(want, ["id", "s"])


def test_neighbours(rows, ranges):
    w = Window.orderBy("id")
    gaps = rows.where(F.col("id") % 5 != 0)
    want = gaps.select("id", F.lag("id").over(w).alias("p"), F.lead("id").over(w).alias("n"))
    got = global_neighbours(gaps, "id", "p", "n")
    assert _collect(got, ["id", "p", "n"]) == _collect(want, ["id", "p", "n"])


def test_partitioned(rows, ranges):
    w = Window.partitionBy("k").orderBy("v", "id")
    wr = Window.partitionBy("k").orderBy(F.col("v").desc())
    want = rows.select("id", F.row_number().over(w).cast("long").alias("rn"),
                       F.lag("v").over(w).alias("pv"), F.lead("v").over(w).alias("nv"),
                       F.rank().over(wr).cast("long").alias("r"), F.dense_rank().over(wr).cast("long").alias("d"))
    rn = partitioned_row_number(rows, ["k"], ["v", "id"], "rn")
    sh = partitioned_shift(rows, ["k"], ["v", "id"], ["v"])
    rk = partitioned_ranks(rows, ["k"], [Key("v", False)], "r", "d")
    got = (rn.select("id", "rn").join(sh.select("id", F.col("prev_v").alias("pv"), F.col("next_v").alias("nv")), "id")
           .join(rk.select("id", "r", "d"), "id"))
    assert _collect(got, ["id", "rn", "pv", "nv", "r", "d"]) == _collect(want, ["id", "rn", "pv", "nv", "r", "d"])


@pytest.mark.parametrize("large", [0, 0.5, 2, 20])
def test_ranks_of_small_and_large_groups(rows, ranges, monkeypatch, large):
    # Key 1 has a third of the made-up rows and the missing key has some; each row comes twice.
    monkeypatch.setattr(ordering, "LARGE_GROUP", large)
    twice = rows.unionByName(rows)
    w = Window.partitionBy("k").orderBy(F.col("v").desc())
    want = twice.select("id", "k", "v", F.rank().over(w).cast("long").alias("r"),
                        F.dense_rank().over(w).cast("long").alias("d"))
    got = partitioned_ranks(twice, ["k"], [Key("v", False)], "r", "d")
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_ranks_shuffle_the_rows_of_small_groups_once(rows):
    ranked = partitioned_ranks(rows.where("k > 1"), ["k"], [Key("v", False)])
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_ntile_in_group(rows, ranges):
    from rowsmith.operators.ordering import ntile_in_group

    want = rows.select("id", F.ntile(4).over(Window.partitionBy("k").orderBy("v", "id")).alias("t"))
    rn = partitioned_row_number(rows, ["k"], ["v", "id"], "rn")
    sizes = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    got = rn.join(sizes, rn["k"].eqNullSafe(sizes["k"])).select("id", ntile_in_group(F.col("rn"), F.col("n"), 4).alias("t"))
    assert _collect(got, ["id", "t"]) == _collect(want, ["id", "t"])


def test_keys_of_every_type(spark, ranges):
    """Strings, decimals, dates and timestamps, in both directions."""
    import datetime as dt
    from decimal import Decimal

    # Made-up rows covering awkward literal values.
    data = [(i, f"name {i % 7} 'q' \\\\ x" if i % 5 else None, Decimal(i % 13) / Decimal(8),
             dt.date(2020, 1, 1) + dt.timedelta(days=i % 11), dt.datetime(2021, 1, 1, 0, 0, i % 60))
            for i in range(300)]
    df = spark.createDataFrame(data, "id long, s string, d decimal(10,4), day date, t timestamp_ntz")
    for order in (["s", "id"], [Key("d", False), "id"], ["day", Key("t", False), "id"]):
        keys = [k if isinstance(k, Key) else Key(k) for k in order]
        want = df.withColumn("rn", F.row_number().over(Window.orderBy(*[k.sort_col() for k in keys])).cast("long"))
        got = global_row_number(df, order, "rn")
        assert _collect(got, ["id", "rn"]) == _collect(want, ["id", "rn"])


def _python_ntile(n_rows: int, tiles: int) -> list[int]:
    """NTILE by its definition: the first n % tiles groups hold one extra row."""
    q, r = divmod(n_rows, tiles)
    out = []
    for g in range(tiles):
        out += [g + 1] * (q + (1 if g < r else 0))
    return out


def test_ntile_arithmetic_matches_definition(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from rowsmith.operators.ordering import ntile_in_group

    cases = []

    @settings(max_examples=40, deadline=None)
    @given(st.integers(min_value=1, max_value=60), st.integers(min_value=1, max_value=12))
    def collect(n, tiles):
        cases.append((n, tiles))

    collect()
    rows = [(n, tiles, k) for n, tiles in cases for k in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, tiles int, k long")
    got = {}
    for tiles in sorted({t for _, t in cases}):
        part = df.where(F.col("tiles") == tiles).select("n", "k", ntile_in_group(F.col("k"), F.col("n"), tiles).alias("t"))
        for r in part.collect():
            got[(r.n, tiles, r.k)] = r.t
    for n, tiles in cases:
        assert [got[(n, tiles, k)] for k in range(1, n + 1)] == _python_ntile(n, tiles)
