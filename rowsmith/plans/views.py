"""Named views, saved parameterised queries and table functions.

A view is a temporary view in the session's catalog; a table function is a
Python function returning a DataFrame, so Catalyst inlines it into whatever
query uses it.  Per-parent top-n uses ROW_NUMBER, which Spark executes with
``WindowGroupLimit`` so each group keeps only n rows through the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.ordering import Key, top_n_per_group
from rowsmith.session import save_table
from rowsmith.sources.tables import Tables

YEAR_QTY_VIEW = "customer_year_qty"


def define_customer_year_qty_view(spark: SparkSession, base: str, name: str = YEAR_QTY_VIEW) -> str:
    """Register (or replace) a view of quantity per (custid, orderyear)."""
    t = Tables(spark, base)
    lines = t.read("order_details", "orderid", "qty")
    orders = t.read("sales_orders", "orderid", "custid", "orderdate")
    view = (lines.join(orders, "orderid")
            .groupBy("custid", F.year("orderdate").cast("int").alias("orderyear"))
            .agg(F.sum("qty").cast("bigint").alias("qty")))
    view.createOrReplaceTempView(name)
    return name


def customer_year_qty_view(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Quantity per customer for one year, read through the registered view."""
    name = define_customer_year_qty_view(spark, base)
    return spark.table(name).where(F.col("orderyear") == year)


CUSTOMER_YEAR_QTY_VIEW_SQL = """
SELECT o.custid, CAST(year(o.orderdate) AS INTEGER) AS orderyear, CAST(SUM(d.qty) AS BIGINT) AS qty
FROM order_details d JOIN sales_orders o ON o.orderid = d.orderid
WHERE year(o.orderdate) = 2024 GROUP BY o.custid, year(o.orderdate)
"""

# A saved query with named parameters: orders of one customer in a date range, both ends included.
CUSTOMER_ORDERS_IN_RANGE = """
SELECT orderid, custid, empid, orderdate FROM {orders}
WHERE custid = :custid AND orderdate >= :fromdate AND orderdate <= :todate
"""


def run_saved_query(spark: SparkSession, text: str, args: dict, **frames: DataFrame) -> DataFrame:
    """Run saved SQL text with named arguments bound as parameters (never pasted into the text)."""
    return spark.sql(text, args=args, **frames)


def saved_query_append(spark: SparkSession, base: str, custid: int = 1,
                       fromdate: dt.date = dt.date(2024, 1, 1), todate: dt.date = dt.date(2024, 12, 31),
                       results_path: str | None = None) -> DataFrame:
    """Run the saved order query for one customer and append it to a results table.

    The whole results table is returned.  Without ``results_path`` it is a new one.
    """
    orders = Tables(spark, base).read("sales_orders", "orderid", "custid", "empid", "orderdate")
    rows = run_saved_query(spark, CUSTOMER_ORDERS_IN_RANGE,
                           {"custid": custid, "fromdate": fromdate, "todate": todate}, orders=orders)
    return save_table(rows, "order_results", results_path, append=True)


SAVED_QUERY_APPEND_SQL = """
SELECT orderid, custid, empid, orderdate FROM sales_orders
WHERE custid = 1 AND orderdate BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""


def orders_of_customer(orders: DataFrame, custid: int) -> DataFrame:
    """Table function: the orders of one customer, usable in further joins."""
    return orders.where(F.col("custid") == custid)


def customer_orders_for(spark: SparkSession, base: str, custid: int = 1) -> DataFrame:
    """The orders of one customer through the parameterised relation."""
    orders = Tables(spark, base).read("sales_orders", "orderid", "custid", "empid", "orderdate", "requireddate",
                                       "shippeddate", "shipperid", "freight")
    return orders_of_customer(orders, custid)


CUSTOMER_ORDERS_FOR_SQL = """
SELECT orderid, custid, empid, orderdate, requireddate, shippeddate, shipperid, freight FROM sales_orders WHERE custid = 1
"""


def orders_at_max_date_per_employee(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's orders on the employee's latest order date (join to the per-key maximum)."""
    orders = Tables(spark, base).read("sales_orders", "empid", "orderdate", "orderid", "custid")
    last = orders.groupBy("empid").agg(F.max("orderdate").alias("orderdate"))
    return orders.join(last, ["empid", "orderdate"]).select("empid", "orderdate", "orderid", "custid")


ORDERS_AT_MAX_DATE_PER_EMPLOYEE_SQL = """
SELECT o.empid, o.orderdate, o.orderid, o.custid FROM sales_orders o
JOIN (SELECT empid, MAX(orderdate) AS d FROM sales_orders GROUP BY empid) m ON m.empid = o.empid AND m.d = o.orderdate
"""


def customer_top_orders(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Each customer's n most recent orders (CROSS APPLY with TOP n)."""
    t = Tables(spark, base)
    orders = t.read("sales_orders", "custid", "orderid", "orderdate").join(t.read("customers", "custid"), "custid",
                                                                           "left_semi")
    top = top_n_per_group(orders, "custid", [Key("orderdate", False), Key("orderid", False)], n, "rn")
    return top.select("custid", F.col("rn").cast("int"), "orderid", "orderdate")


CUSTOMER_TOP_ORDERS_SQL = """
SELECT custid, CAST(rn AS INTEGER) AS rn, orderid, orderdate FROM (
  SELECT o.custid, o.orderid, o.orderdate,
         ROW_NUMBER() OVER (PARTITION BY o.custid ORDER BY o.orderdate DESC, o.orderid DESC) AS rn
  FROM sales_orders o WHERE o.custid IN (SELECT custid FROM customers)) WHERE rn <= 3
"""


def top_products_of(products: DataFrame, n: int) -> DataFrame:
    """Table function applied per supplier: each supplier's n dearest products."""
    return top_n_per_group(products, "supplierid", [Key("unitprice", False), Key("productid")], n)


def supplier_top_products(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Each supplier's n most expensive products; unknown suppliers never appear."""
    t = Tables(spark, base)
    products = (t.read("products", "supplierid", "productid", "productname", "unitprice")
                .join(t.read("suppliers", "supplierid"), "supplierid", "left_semi"))
    return top_products_of(products, n).select("supplierid", "productid", "productname", "unitprice")


SUPPLIER_TOP_PRODUCTS_SQL = """
SELECT supplierid, productid, productname, unitprice FROM (
  SELECT p.*, ROW_NUMBER() OVER (PARTITION BY supplierid ORDER BY unitprice DESC, productid) AS rn
  FROM products p WHERE supplierid IN (SELECT supplierid FROM suppliers)) WHERE rn <= 2
"""
