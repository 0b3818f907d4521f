"""Rows joined to the state in force at their own time, against a plain replay."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rowsmith.operators import ordering
from rowsmith.operators.asof import as_of_join

DAY = dt.datetime(2024, 1, 1)


@pytest.fixture
def several_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("large", [0, 2, 20])
def test_every_row_finds_the_state_in_force(spark, several_ranges, monkeypatch, large):
    monkeypatch.setattr(ordering, "LARGE_GROUP", large)
    # Made-up prices: item 1 holds most rows and most states; item 7 has rows but no state.
    rnd = random.Random(5)
    items = [1] * 6 + [2, 3, None, 7]
    states = [(rnd.choice([1, 1, 1, 2, 3, 9]), DAY + dt.timedelta(hours=rnd.randrange(2000)), seq,
               None if seq % 11 == 0 else seq) for seq in range(700)]
    rows = [(n, rnd.choice(items), None if n % 50 == 0 else DAY + dt.timedelta(hours=rnd.randrange(2100)), n)
            for n in range(3000)]
    rows += rows[:20]

    def price(item, at):
        before = [(t, seq, p) for i, t, seq, p in states if i == item and at is not None and t <= at]
        return max(before)[2] if before else None

    got = as_of_join(spark.createDataFrame(rows, "n long, item long, at timestamp_ntz, price long"),
                     spark.createDataFrame(states, "item long, since timestamp_ntz, seq long, price long"),
                     "item", "at", "since", "seq", {"found": "price"})
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((*r, price(r[1], r[2])) for r in rows), key=str)


def test_empty_sides(spark):
    rows = spark.createDataFrame([(1, DAY)], "item long, at timestamp_ntz")
    states = spark.createDataFrame([], "item long, since timestamp_ntz, seq long, price long")
    join = lambda r: as_of_join(r, states, "item", "at", "since", "seq", {"found": "price"}).collect()
    assert [tuple(r) for r in join(rows)] == [(1, DAY, None)]
    assert join(rows.where(F.lit(False))) == []


def test_rows_are_computed_once(spark):
    # Made-up rows, two for each item; the accumulator counts how often one is computed.
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(200).select(F.col("id").alias("n"), (F.col("id") % 100).alias("item"), F.lit(DAY).alias("at")) \
        .mapInArrow(count, "n long, item long, at timestamp")
    states = spark.range(100).select(F.col("id").alias("item"), F.lit(DAY).alias("since"), F.col("id").alias("seq"),
                                     (F.col("id") * 3).alias("price"))
    got = as_of_join(rows, states, "item", "at", "since", "seq", {"found": "price"}).collect()
    assert len(got) == 200 and all(r["found"] == 3 * r["item"] for r in got)
    assert seen.value == 200


def test_ranges_of_a_busy_key_stay_apart(spark, several_ranges, monkeypatch):
    # Made-up rows of a single item.
    monkeypatch.setattr(ordering, "LARGE_GROUP", 0)
    rows = spark.range(4000).select(F.col("id").alias("n"), F.lit(1).alias("item"), F.lit(DAY).alias("at"))
    states = spark.createDataFrame([(1, DAY, 1, 5)], "item int, since timestamp, seq long, price long")
    got = as_of_join(rows, states, "item", "at", "since", "seq", {"found": "price"})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got.rdd.getNumPartitions() >= 8
    assert got.where("found = 5").count() == 4000
