"""Reading landed files, and changing a table in one step."""

import os

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import atomic
from rowsmith.sources import order_files
from rowsmith.sources.published import switch_table
from rowsmith.sources.tables import Tables


def test_read_landed_files_keeps_lines_and_numbers(spark, scratch):
    # Made-up landed order files: CRLF endings, a blank line, a bad record.
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write("orderid,orderdate,empid,custid\r\n1,2025-01-01,5,7\r\n\r\n2,2025-01-02,x,\n")
    with open(os.path.join(folder, "b.csv"), "w", newline="") as f:
        f.write("orderid,orderdate,empid,custid\n3,2025-01-03,6,")
    lines = order_files.read_landed_files(spark, folder)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in lines.collect())
    assert got == [("a.csv", 1, "orderid,orderdate,empid,custid\r"), ("a.csv", 2, "1,2025-01-01,5,7\r"),
                   ("a.csv", 3, "\r"), ("a.csv", 4, "2,2025-01-02,x,"),
                   ("b.csv", 1, "orderid,orderdate,empid,custid"), ("b.csv", 2, "3,2025-01-03,6,")]
    existing = spark.createDataFrame([(3,)], "orderid long")
    accepted, rejected = order_files.load(lines, existing)
    assert [(r.orderid, r.custid) for r in accepted.collect()] == [(1, 7)]
    assert sorted((r.line_no, r.reason) for r in rejected.collect()) == [(2, "exists"), (4, "empid")]


def test_a_table_and_its_audit_rows_change_together(spark, small):
    audit = atomic.atomic_update_with_audit(spark, small, "test_audited")
    products = spark.table("test_audited")
    assert products.count() == Tables(spark, small).products.count()
    assert 0 < audit.count() == products.where("audit.newval = CAST(unitprice AS STRING)").count()
    # A job that fails while writing leaves readers the old rows.
    failing = spark.range(5).select(F.raise_error(F.lit("made-up failure while writing")).alias("productid"))
    with pytest.raises(Exception, match="made-up failure"):
        switch_table(failing, "test_audited")
    assert spark.table("test_audited").count() == products.count()
    switch_table(products.where("productid < 5"), "test_audited")
    assert spark.table("test_audited").count() == 4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_not_in_follows_sql_null_rules(spark, folder):
    from rowsmith.operators.subqueries import not_in
    from rowsmith.sources.tables import Tables
    from tests.conftest import data_root
    from tests.sqlcheck import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark

    base = os.path.join(data_root(), folder)
    t = Tables(spark, base)
    con = duckdb_over(base)
    cases = [
        (t.read("customers", "custid"), t.read("sales_orders", "custid"), "custid",
         "SELECT custid FROM customers WHERE custid NOT IN (SELECT custid FROM sales_orders)"),
        (t.read("sales_orders", "orderid", "custid"), t.read("customers", "custid").where("custid > 10"), "custid",
         "SELECT orderid, custid FROM sales_orders WHERE custid NOT IN (SELECT custid FROM customers WHERE custid > 10)"),
        (t.read("sales_orders", "orderid", "custid"), t.read("customers", "custid").where("custid < 0"), "custid",
         "SELECT orderid, custid FROM sales_orders WHERE custid NOT IN (SELECT custid FROM customers WHERE custid < 0)"),
    ]
    for df, values, col, sql in cases:
        assert_same_rows(rows_of_spark(not_in(df, col, values, col)), rows_of_duckdb(con, sql), sql)
