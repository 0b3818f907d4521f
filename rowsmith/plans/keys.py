"""Key assignment jobs over orders, order files and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.dates import in_year
from rowsmith.operators.keys import allocate_ranges, assign_keys, cycling, high_water_mark
from rowsmith.operators.ordering import global_row_number
from rowsmith.plans.loading import LOADED_ORDERS_CTE, accepted_orders
from rowsmith.session import new_table_path, save_table
from rowsmith.sources import order_files
from rowsmith.sources.tables import Tables


def assign_order_keys(spark: SparkSession, base: str) -> DataFrame:
    """New order keys for accepted loaded orders, continuing after the table's highest key."""
    top = high_water_mark(Tables(spark, base).read("sales_orders", "orderid"), "orderid")
    rows = accepted_orders(spark, base).select("orderid", "orderdate")
    return assign_keys(rows, ["orderdate", "orderid"], top + 1, "new_orderid").select("orderid", "new_orderid")


ASSIGN_ORDER_KEYS_SQL = LOADED_ORDERS_CTE + """
SELECT orderid, (SELECT MAX(orderid) FROM sales_orders) + ROW_NUMBER() OVER (ORDER BY orderdate, orderid) AS new_orderid
FROM acc
"""


def allocate_key_ranges(spark: SparkSession, base: str) -> DataFrame:
    """A contiguous block of order keys per landed file, sized by its record lines."""
    t = Tables(spark, base)
    lines = order_files.content_lines(order_files.first_arrivals(t.read("order_loads")))
    files = lines.groupBy("file_name", "arrived_at").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))
    top = high_water_mark(t.read("sales_orders", "orderid"), "orderid")
    out = allocate_ranges(files, ["arrived_at", "file_name"], "n_lines", top + 1)
    return out.select("file_name", "n_lines", "first_key", "last_key")


ALLOCATE_KEY_RANGES_SQL = LOADED_ORDERS_CTE + """,
n AS (SELECT file_name, arrived_at, COUNT(*) AS n_lines FROM c GROUP BY 1, 2),
s AS (SELECT file_name, n_lines,
             (SELECT MAX(orderid) FROM sales_orders) + SUM(n_lines) OVER (ORDER BY arrived_at, file_name) AS last_key FROM n)
SELECT file_name, CAST(n_lines AS BIGINT) AS n_lines, CAST(last_key - n_lines + 1 AS BIGINT) AS first_key,
       CAST(last_key AS BIGINT) AS last_key FROM s
"""


def rekey_customers(spark: SparkSession, base: str) -> DataFrame:
    """Old-to-new customer keys: a dense sequence in ascending order of the old key."""
    custs = Tables(spark, base).read("customers", "custid")
    return assign_keys(custs, ["custid"], 1, "new_custid").select(F.col("custid").alias("old_custid"), "new_custid")


REKEY_CUSTOMERS_SQL = """
SELECT custid AS old_custid, ROW_NUMBER() OVER (ORDER BY custid) AS new_custid FROM customers
"""


def cycle_sequence_orders(spark: SparkSession, base: str, year: int = 2024, maximum: int = 1000) -> DataFrame:
    """2024 orders numbered from a sequence 1..maximum that wraps, drawn in (orderdate, orderid) order."""
    orders = Tables(spark, base).read("sales_orders", "orderid", "orderdate").where(in_year("orderdate", year))
    numbered = global_row_number(orders, ["orderdate", "orderid"], "_k")
    return numbered.select("orderid", cycling(F.col("_k"), 1, 1, maximum).alias("seq"))


CYCLE_SEQUENCE_ORDERS_SQL = """
SELECT orderid, CAST((ROW_NUMBER() OVER (ORDER BY orderdate, orderid) - 1) % 1000 + 1 AS BIGINT) AS seq
FROM sales_orders WHERE orderdate >= DATE '2024-01-01' AND orderdate < DATE '2025-01-01'
"""


def insert_with_identity_output(spark: SparkSession, base: str) -> DataFrame:
    """Last names of US, then of UK employees, inserted under identity keys; returns the inserted rows.

    Each insert's rows are stored as a table of their own and added to the
    target from there, so the returned keys are those that the target holds.
    """
    people = Tables(spark, base).read("employees", "empid", "lastname", "country")
    path, top = new_table_path(spark, "identity-target"), 0
    for country in ("USA", "UK"):
        rows = assign_keys(people.where(F.col("country") == country), ["empid", "lastname"], top + 1, "keycol")
        inserted = save_table(rows.select("keycol", F.col("lastname").alias("datacol")), "inserted-rows")
        target = save_table(inserted, "identity-target", path, append=True)
        top = high_water_mark(target, "keycol")
    return target


INSERT_WITH_IDENTITY_OUTPUT_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY country = 'UK', empid NULLS FIRST, lastname NULLS FIRST) AS keycol,
       lastname AS datacol
FROM employees WHERE country IN ('USA', 'UK')
"""
