"""Maintenance jobs write their tables, which are read back here."""

import pytest
from pyspark.sql import functions as F

from rowsmith.operators.modify import overlay
from rowsmith.plans import loading, maintenance, versioning, views
from rowsmith.session import save_table
from rowsmith.sources.order_files import content_lines
from rowsmith.sources.tables import Tables


def test_merge_writes_table_and_change_rows(spark, small, scratch):
    table = maintenance.merge_customer_staging(spark, small, f"{scratch}/t", f"{scratch}/c")
    changes = spark.read.parquet(f"{scratch}/c")
    old = Tables(spark, small).read("customers").count()
    assert table.count() == old + changes.where("action = 'INSERT'").count() == spark.read.parquet(f"{scratch}/t").count()
    synced = maintenance.sync_customers_from_staging(spark, small, f"{scratch}/s", f"{scratch}/sc")
    assert synced.count() == changes.count()
    gone = spark.read.parquet(f"{scratch}/sc").where("action = 'DELETE'")
    customers = Tables(spark, small).read("customers")
    assert {r[0] for r in gone.select("custid").collect()} == {
        r[0] for r in customers.join(synced, "custid", "left_anti").select("custid").collect()} != set()


def test_a_merge_of_changed_rows_writes_only_those(spark, odd, scratch):
    touched = maintenance.merge_customers_changed_only(spark, odd, f"{scratch}/c")
    written = spark.read.parquet(f"{scratch}/c")
    stored = Tables(spark, odd).read("customers")
    assert 0 < written.count() == touched.count() < stored.count()
    now, want = overlay(stored, written, ["custid"]), maintenance.merge_customer_staging(spark, odd)
    assert now.exceptAll(want).count() == want.exceptAll(now).count() == 0


def test_deleted_and_remaining_orders_add_up(spark, small, scratch):
    gone = maintenance.archive_old_orders(spark, small, remaining_path=f"{scratch}/r", archive_path=f"{scratch}/a").count()
    total = Tables(spark, small).read("sales_orders").count()
    assert spark.read.parquet(f"{scratch}/a").count() == gone > 0
    assert spark.read.parquet(f"{scratch}/r").count() == total - gone


def test_loaded_orders_and_rejected_lines(spark, small, scratch):
    accepted = loading.load_order_files(spark, small, f"{scratch}/o", f"{scratch}/q").count()
    assert spark.read.parquet(f"{scratch}/o").where("freight = 0").count() == accepted
    assert spark.read.parquet(f"{scratch}/q").count() == loading.reject_order_lines(spark, small).count()
    both = loading.append_loaded_orders(spark, small, f"{scratch}/all")
    assert both.count() == Tables(spark, small).read("sales_orders").count() + accepted


def test_updates_and_versions_are_written(spark, small, scratch):
    changed = maintenance.update_line_discount(spark, small, table_path=f"{scratch}/d").agg(F.sum("new_discount")).first()[0]
    assert spark.read.parquet(f"{scratch}/d").where("productid = 1").agg(F.sum("discount")).first()[0] == changed
    versioning.enable_product_versioning(spark, small, path=f"{scratch}/v")
    assert "launchdate" in spark.read.parquet(f"{scratch}/v").columns
    once = views.saved_query_append(spark, small, results_path=f"{scratch}/s").count()
    assert views.saved_query_append(spark, small, results_path=f"{scratch}/s").count() == 2 * once


def test_an_existing_table_is_not_replaced(spark, scratch):
    save_table(spark.range(3), "numbers", f"{scratch}/n")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        maintenance.select_into(spark.range(5), f"{scratch}/n")
    assert spark.read.parquet(f"{scratch}/n").count() == 3


def test_only_one_carriage_return_is_dropped(spark):
    # Made-up lines: one with two carriage returns at its end.
    lines = spark.createDataFrame([("1,2020-01-01,2,3\r",), ("1,2020-01-01,2,3\r\r",)], "line string")
    assert [r["text"] for r in content_lines(lines).select("text").collect()] == ["1,2020-01-01,2,3", "1,2020-01-01,2,3\r"]
