"""Small literal datasets with hand-derived results: reshaping, merges and versions."""

import datetime as dt

from pyspark.sql import functions as F

from rowsmith.operators import temporal
from rowsmith.operators.keys import cycling
from rowsmith.operators.modify import merge
from rowsmith.operators.reshape import pivot, unpivot

# Made-up rides of a bicycle hire: ride, day, depot, rider, kilometres.
RIDES = [
    (1, dt.date(2021, 3, 5), 7, "ana", 4), (2, dt.date(2021, 3, 5), 7, "ben", 9), (3, dt.date(2021, 11, 20), 8, "ana", 3),
    (4, dt.date(2022, 3, 5), 7, "ana", 6), (5, dt.date(2022, 3, 31), 8, "ana", 5), (6, dt.date(2022, 7, 1), 8, "cho", 8),
    (7, dt.date(2022, 7, 1), 9, "ben", 2),
]


def rides(spark):
    return spark.createDataFrame(RIDES, "ride int, day date, depot int, rider string, km int")


def test_pivot_and_unpivot(spark):
    riders = ["ana", "ben", "cho"]
    by_rider = pivot(rides(spark), ["depot"], "rider", riders, F.sum("km"), riders)
    assert sorted(tuple(r) for r in by_rider.collect()) == [(7, 10, 9, None), (8, 8, None, 8), (9, None, 2, None)]
    by_year = pivot(rides(spark).withColumn("y", F.year("day")), ["depot"], "y", [2021, 2022],
                    F.count(F.lit(1)), ["y2021", "y2022"], fill=0)
    assert sorted(tuple(r) for r in by_year.collect()) == [(7, 2, 1), (8, 1, 2), (9, 0, 1)]
    assert sorted(tuple(r) for r in unpivot(by_rider, ["depot"], riders, "rider", "km", keep_nulls=False).collect()) == [
        (7, "ana", "10"), (7, "ben", "9"), (8, "ana", "8"), (8, "cho", "8"), (9, "ben", "2")]
    assert unpivot(by_rider, ["depot"], riders, "rider", "km").count() == 9


def test_cube_rollup_grouping_sets(spark):
    df = rides(spark).withColumn("y", F.year("day"))
    cube = df.cube("depot", "rider").agg(F.sum("km").alias("km"), F.grouping_id().alias("g"))
    # Five pairs, three depots, three riders and the total.
    assert cube.count() == 12
    assert cube.where("g = 3").first()["km"] == 37
    # Five days in four months of two years, and the total.
    assert df.rollup("y", F.month("day"), F.dayofmonth("day")).count().count() == 12
    sets = df.groupingSets([["depot", "rider", "y"], ["depot", "y"], ["rider", "y"]], "depot", "rider", "y") \
        .agg(F.grouping_id("depot", "rider", "y").alias("g"))
    assert {r["g"]: r["count"] for r in sets.groupBy("g").count().collect()} == {0: 7, 2: 5, 4: 5}


def _merge_inputs(spark):
    # Made-up furniture stock and a delivery: one price changes, one row is the same, one is new.
    schema = "sku int, label string, price int, shelf string"
    stock = spark.createDataFrame([(10, "lamp", 15, "A"), (20, "desk", 80, "B"), (30, "sofa", 300, None)], schema)
    delivery = spark.createDataFrame([(50, "rug", 40, "C"), (30, "sofa", 300, None), (20, "desk", 75, "B")], schema)
    return stock, delivery


def _actions(change):
    return sorted((r["action"], r["sku"]) for r in change.changes.collect())


def test_merge_variants(spark):
    stock, delivery = _merge_inputs(spark)
    cols = ["label", "price", "shelf"]
    up = merge(stock, delivery, ["sku"], cols, once=True)
    assert sorted(tuple(r) for r in up.table.select("sku", "price").collect()) == [(10, 15), (20, 75), (30, 300), (50, 40)]
    assert _actions(up) == [("INSERT", 50), ("UPDATE", 20), ("UPDATE", 30)]
    sync = merge(stock, delivery, ["sku"], cols, delete_not_in_source=True)
    assert sorted(r[0] for r in sync.table.select("sku").collect()) == [20, 30, 50]
    assert _actions(sync) == [("DELETE", 10), ("INSERT", 50), ("UPDATE", 20), ("UPDATE", 30)]
    changed = merge(stock, delivery, ["sku"], cols, when_matched="changed")
    assert _actions(changed) == [("INSERT", 50), ("UPDATE", 20)]
    assert {r["sku"]: r["changed"] for r in changed.changes.collect()}[20] == ["price"]
    assert merge(changed.table, delivery, ["sku"], cols, when_matched="changed").changes.count() == 0


MAY2, MAY9, JUNE1 = dt.datetime(2023, 5, 2, 8), dt.datetime(2023, 5, 9, 8), dt.datetime(2023, 6, 1, 12, 30)


def sensors(spark):
    # Made-up log of three sensors: one is taken down, one changes twice, one comes late.
    log = [(1, 1, "insert", MAY2, "attic", 30), (2, 2, "insert", MAY2, "cellar", 12), (2, 3, "update", MAY9, "cellar", 15),
           (1, 4, "delete", JUNE1, None, None), (3, 5, "insert", JUNE1, "porch", 25), (2, 6, "update", JUNE1, "laundry", 15)]
    df = spark.createDataFrame(log, "sensor int, change_id int, op string, at timestamp_ntz, room string, alarm int")
    return temporal.versions_from_log(df, "sensor", ["room", "alarm"], "at", "change_id", "op")


def test_versions_and_period_reads(spark):
    v = sensors(spark)
    assert v.count() == 5
    assert sorted(r["sensor"] for r in temporal.current(v).collect()) == [2, 3]
    assert temporal.history(v).count() == 3
    assert sorted(r["alarm"] for r in temporal.as_of(v, dt.datetime(2023, 5, 5)).collect()) == [12, 30]
    assert temporal.from_to(v, MAY9, JUNE1).count() == 2
    assert temporal.between(v, MAY9, JUNE1).count() == 4
    assert temporal.contained_in(v, MAY2, JUNE1).count() == 3


def test_updates_close_and_open_versions(spark):
    v = temporal.enable(spark.createDataFrame([(2, "cellar", 12), (4, "hall", 20)], "sensor int, room string, alarm int"), MAY2)
    v = temporal.apply_updates(v, "sensor", spark.createDataFrame([(2, 15)], "sensor int, alarm int"), MAY9)
    v = temporal.apply_updates(v, "sensor", spark.createDataFrame([(2, "laundry")], "sensor int, room string"), JUNE1)
    assert sorted((r.sensor, r.valid_from, r.room, r.alarm) for r in v.collect()) == [
        (2, MAY2, "cellar", 12), (2, MAY9, "cellar", 15), (2, JUNE1, "laundry", 15), (4, MAY2, "hall", 20)]


def test_cycling_sequence(spark):
    df = spark.range(1, 8).select(cycling(F.col("id"), 1, 1, 3).alias("s"))
    assert [r.s for r in df.collect()] == [1, 2, 3, 1, 2, 3, 1]


def test_batches_of_change_rows_equal_the_log_build(spark):
    v = spark.createDataFrame([], "sensor int, room string, alarm int, valid_from timestamp_ntz, valid_to timestamp_ntz")
    for at, rows in ((MAY2, [(1, "INSERT", "attic", 30), (2, "INSERT", "cellar", 12)]), (MAY9, [(2, "UPDATE", "cellar", 15)]),
                     (JUNE1, [(3, "INSERT", "porch", 25), (2, "UPDATE", "laundry", 15), (1, "DELETE", None, None)])):
        batch = spark.createDataFrame(rows, "sensor int, action string, new_room string, new_alarm int")
        v = temporal.apply_changes(v, "sensor", batch, at)
    key = lambda r: (r.sensor, r.valid_from)
    assert sorted(v.collect(), key=key) == sorted(sensors(spark).select(*v.columns).collect(), key=key)


def test_hierarchies_may_be_deep_but_not_cyclic(spark):
    import pytest

    from rowsmith.operators.hierarchy import ancestors, levels_below, subtree_sizes

    chain = spark.range(1, 301).select("id", F.when(F.col("id") > 1, F.col("id") - 1).alias("boss"))
    assert {r["id"]: len(r["ups"]) for r in ancestors(chain, "id", "boss").collect()} == {k: k - 1 for k in range(1, 301)}
    assert {r["id"]: r["lvl"] for r in levels_below(chain, "id", "boss", 100).collect()} == {k: k - 100 for k in range(100, 301)}
    assert {r["id"]: r["total"] for r in subtree_sizes(chain, "id", "boss").collect()} == {k: 300 - k for k in range(1, 300)}
    ring = spark.createDataFrame([(1, 3), (2, 1), (3, 2), (4, 1), (5, None)], "id long, boss long")
    for walk in (ancestors, subtree_sizes, lambda *edges: levels_below(*edges, 5)):
        with pytest.raises(RuntimeError):
            walk(ring, "id", "boss")


def test_merge_rejects_a_repeated_source_key(spark):
    import pytest

    stock, delivery = _merge_inputs(spark)
    with pytest.raises(ValueError):
        merge(stock, delivery.unionAll(delivery.where("sku = 50")), ["sku"], ["label", "price", "shelf"])
