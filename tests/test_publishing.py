"""Tables built from scratch: what holds for them and what must stop them."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowsmith.operators import temporal
from rowsmith.plans import loading, publishing, versioning
from rowsmith.sources.published import declare_reference, empty_table, publish_table
from rowsmith.sources.tables import Tables


def test_every_fact_finds_one_dimension_row(spark, odd):
    facts = publishing.load_sales_star(spark, odd, "test_star_customers", "test_star_orders")
    members = spark.table("test_star_customers")
    assert facts.join(members, "customer_key").count() == facts.count() == Tables(spark, odd).sales_orders.count()
    assert facts.where("customer_key = -1").count() > 0
    assert [tuple(r) for r in members.where("customer_key = -1").collect()] == [(-1, None, "Unknown", None, None, None)]
    assert members.schema.simpleString() == f"struct<{publishing.CUSTOMER_DIMENSION.replace(' ', ':').replace(',:', ',')}>"
    # A second load replaces both tables.
    publishing.load_sales_star(spark, odd, "test_star_customers", "test_star_orders")
    assert spark.table("test_star_orders").count() == facts.count()


def test_a_repeated_key_keeps_the_old_table(spark):
    publish_table(spark.range(3), "test_keyed", "id bigint", key="id")
    with pytest.raises(ValueError, match="id 5 occurs 2 times"):
        publish_table(spark.createDataFrame([(5,), (5,), (6,)], "id long"), "test_keyed", "id bigint", key="id")
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        publish_table(spark.createDataFrame([(1 << 40,)], "id long"), "test_keyed", "id int")
    assert spark.table("test_keyed").count() == 3


def test_a_table_with_its_own_files_is_not_dropped(spark):
    spark.sql("CREATE TABLE IF NOT EXISTS test_managed (id bigint) USING parquet")
    with pytest.raises(ValueError, match="keeps its own files"):
        publish_table(spark.range(3), "test_managed", "id bigint")
    assert spark.catalog.tableExists("test_managed")


def test_the_sequence_stops_at_its_maximum(spark, small, scratch):
    n = Tables(spark, small).employees.count()
    publishing.number_employees_by_hiredate(spark, small, maximum=n, path=f"{scratch}/fits")
    with pytest.raises(OverflowError):
        publishing.number_employees_by_hiredate(spark, small, maximum=n - 1, path=f"{scratch}/passes")
    assert os.path.exists(f"{scratch}/fits") and not os.path.exists(f"{scratch}/passes")


def test_emptied_tables_keep_their_columns_and_accept_rows(spark, small):
    publishing.empty_order_tables(spark, small, "_test")
    for name in ("sales_orders", "order_details"):
        source = Tables(spark, small).read(name)
        assert spark.table(name + "_test").dtypes == source.dtypes
        source.limit(2).write.insertInto(name + "_test")
        assert spark.table(name + "_test").count() == 2
    with pytest.raises(ValueError, match="order_details_test refers to sales_orders_test"):
        empty_table(spark, "sales_orders_test")
    with pytest.raises(ValueError, match="has no row in"):
        empty_table(spark, "order_details_test")
        Tables(spark, small).order_details.where("orderid > 0").limit(1).withColumn("orderid", F.lit(-7).cast("long")) \
            .write.insertInto("order_details_test")
        declare_reference(spark, "order_details_test", "orderid", "sales_orders_test", "orderid")


def test_every_landed_line_is_accounted_for(spark, odd, scratch):
    balance = loading.order_load_balance(spark, odd, quarantine_path=f"{scratch}/q").toPandas().set_index("file_name")
    assert (balance.n_lines == balance[["skipped", "accepted", "superseded", "rejected"]].sum(axis=1)).all()
    assert balance.accepted.sum() == loading.load_order_files(spark, odd).count()
    assert balance.rejected.sum() == spark.read.parquet(f"{scratch}/q").count() == loading.reject_order_lines(spark, odd).count()
    first, lines = {}, {}
    for r in pq.read_table(os.path.join(odd, "order_loads.parquet")).to_pylist():
        lines.setdefault((r["file_name"], r["arrived_at"]), []).append(r["line"])
        first[r["file_name"]] = min(first.get(r["file_name"], r["arrived_at"]), r["arrived_at"])
    for name, at in first.items():
        texts = [re.sub(r"\r\Z", "", line) for line in lines[name, at]]
        blank = sum(not t.strip(" \t") or t == "orderid,orderdate,empid,custid" for t in texts)
        assert (balance.n_lines[name], balance.skipped[name]) == (len(texts), blank)


def test_a_second_restore_changes_nothing(spark, odd, scratch):
    before = versioning.product_versions(spark, odd)
    changes = versioning.restore_products_as_of(spark, odd, path=f"{scratch}/v")
    assert {r[0] for r in changes.select("action").distinct().collect()} == {"INSERT", "UPDATE", "DELETE"}
    t = versioning.RESTORE_TO
    restored = spark.read.parquet(f"{scratch}/v")
    assert temporal.changes_back_to(restored, "productid", t).count() == 0
    state = ["productid", *versioning.COLS]
    then, now = temporal.as_of(before, t).select(*state), temporal.current(restored).select(*state)
    assert then.exceptAll(now).count() == now.exceptAll(then).count() == 0
    # Earlier versions all stay; only the ends of open ones may have changed.
    old = [*state, "valid_from"]
    assert before.select(*old).exceptAll(restored.select(*old)).count() == 0
    assert temporal.history(before).exceptAll(restored).count() == 0


def test_a_change_of_columns_keeps_all_periods(spark, odd, scratch):
    before = versioning.product_versions(spark, odd)
    after = versioning.evolve_product_history(spark, odd, f"{scratch}/c", f"{scratch}/h")
    period = ["productid", "valid_from", "valid_to"]
    assert before.select(*period).exceptAll(after.select(*period)).count() == 0 and after.count() == before.count()
    current, history = spark.read.parquet(f"{scratch}/c"), spark.read.parquet(f"{scratch}/h")
    assert current.dtypes == history.dtypes and "launchdate" in current.columns and "discontinued" not in current.columns
    assert current.count() > 0 and history.count() > 0
