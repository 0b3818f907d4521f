"""Laws the maintenance and history jobs must keep, on real tables and the odd copy."""

import datetime as dt
import os
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowsmith.operators.modify import merge
from rowsmith.plans import loading, maintenance, versioning
from rowsmith.sources.tables import Tables
from tests.conftest import data_root
from tests.sqlcheck import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_change_rows_rebuild_the_table(spark, folder):
    base = os.path.join(data_root(), folder)
    t = Tables(spark, base)
    result = maintenance.customer_upsert(spark, base)
    cols = ["custid", "companyname", "phone", "address"]
    old = t.read("customers", *cols)
    upd = result.changes.where("action = 'UPDATE'").select("custid", *[F.col("old_" + c).alias(c) for c in cols[1:]])
    new = result.changes.select("custid", *[F.col("new_" + c).alias(c) for c in cols[1:]])
    rebuilt = old.exceptAll(upd).unionAll(new)
    assert sorted(rows_of_spark(rebuilt), key=str) == sorted(rows_of_spark(result.table.select(*cols)), key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_changed_only_merge_is_idempotent(spark, folder):
    base = os.path.join(data_root(), folder)
    staged = maintenance.staged_customers(Tables(spark, base))
    first = maintenance.customer_upsert(spark, base, when_matched="changed")
    second = merge(first.table, staged, ["custid"], maintenance.CUSTOMER_COLS, when_matched="changed",
                   check_source=False)
    assert second.changes.where("action = 'UPDATE'").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_versions_do_not_overlap(spark, folder):
    base = os.path.join(data_root(), folder)
    v = versioning.product_versions(spark, base)
    assert v.where("valid_from >= valid_to").count() == 0
    a, b = v.alias("a"), v.alias("b")
    overlap = a.join(b, (F.col("a.productid") == F.col("b.productid")) & (F.col("a.valid_from") < F.col("b.valid_from"))
                     & (F.col("b.valid_from") < F.col("a.valid_to")))
    assert overlap.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_as_of_equals_replay(spark, folder):
    base = os.path.join(data_root(), folder)
    t = dt.datetime(2022, 6, 30, 12)
    rows = pq.read_table(os.path.join(base, "product_changes.parquet")).to_pylist()
    state = {}
    seen = set()
    for r in sorted(rows, key=lambda r: (r["changed_at"], r["change_id"])):
        if r["change_id"] in seen or r["changed_at"] > t:
            continue
        seen.add(r["change_id"])
        if r["op"] == "delete":
            state.pop(r["productid"], None)
        else:
            state[r["productid"]] = r["unitprice"]
    got = {r.productid: r.unitprice for r in versioning.product_as_of(spark, base, t).collect()}
    assert got == state


def test_local_time_matches_zoneinfo(spark):
    base = os.path.join(data_root(), "sf0.001")
    zone = ZoneInfo("America/Los_Angeles")
    for r in versioning.product_versions_local_time(spark, base).collect():
        local = r.valid_from.replace(tzinfo=dt.timezone.utc).astimezone(zone)
        assert r.valid_from_local == local.replace(tzinfo=None)
        assert r.offset_minutes == int(local.utcoffset().total_seconds() // 60)
        assert r.offset_minutes in (-480, -420)


PRICE_AUDIT_SQL = """
WITH p AS (SELECT productid, unitprice AS old, CAST(ROUND(unitprice * 1.15, 4) AS DECIMAL(19,4)) AS new
           FROM products WHERE supplierid = 1)
SELECT ROW_NUMBER() OVER (ORDER BY productid) AS lsn, TIMESTAMP '2025-03-01 10:00:00' AS ts, productid,
       'unitprice' AS colname, CAST(old AS VARCHAR) AS oldval, CAST(new AS VARCHAR) AS newval
FROM p WHERE old < 20 AND new >= 20
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_rise_audit_with_fixed_stamp(spark, folder):
    base = os.path.join(data_root(), folder)
    got = maintenance.price_rise_audit(spark, base, at=dt.datetime(2025, 3, 1, 10))
    assert_same_rows(rows_of_spark(got), rows_of_duckdb(duckdb_over(base), PRICE_AUDIT_SQL), "price audit")


def test_load_with_second_arrivals(spark):
    base = os.path.join(data_root(), "sf0.1")
    got = rows_of_spark(loading.load_order_files(spark, base))
    assert_same_rows(got, rows_of_duckdb(duckdb_over(base), loading.LOAD_ORDER_FILES_SQL), "load")
    got = rows_of_spark(loading.reject_order_lines(spark, base))
    assert_same_rows(got, rows_of_duckdb(duckdb_over(base), loading.REJECT_ORDER_LINES_SQL), "reject")
