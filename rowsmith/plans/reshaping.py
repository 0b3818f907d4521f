"""Pivots, unpivots and multi-level grouping (grouping sets, cube, rollup)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.dates import in_year
from rowsmith.functions.sqltext import div_half_up
from rowsmith.operators.reshape import pivot, unpivot
from rowsmith.plans.common import order_lines_with_orders
from rowsmith.sources.tables import Tables


def pivot_qty_by_shipper(spark: SparkSession, base: str, shippers=(1, 2, 3, 4, 5)) -> DataFrame:
    """Quantity per employee with one column per shipper (PIVOT SUM; empty cells NULL)."""
    lines = order_lines_with_orders(Tables(spark, base))
    out = pivot(lines, ["empid"], "shipperid", list(shippers), F.sum("qty").cast("bigint"),
                [f"shipper_{k}" for k in shippers])
    return out


PIVOT_QTY_BY_SHIPPER_SQL = """
SELECT o.empid,
  """ + ",\n  ".join(f"CAST(SUM(CASE WHEN o.shipperid = {k} THEN d.qty END) AS BIGINT) AS shipper_{k}" for k in range(1, 6)) + """
FROM order_details d JOIN sales_orders o ON o.orderid = d.orderid GROUP BY o.empid
"""


def pivot_orders_by_year(spark: SparkSession, base: str, years=(2019, 2020, 2021, 2022, 2023, 2024)) -> DataFrame:
    """Order counts per employee with one column per year; 0 where there are none."""
    orders = Tables(spark, base).read("sales_orders", "empid", "orderdate").withColumn("y", F.year("orderdate"))
    return pivot(orders, ["empid"], "y", list(years), F.count(F.lit(1)), [f"y{y}" for y in years], fill=0)


PIVOT_ORDERS_BY_YEAR_SQL = """
SELECT empid,
  """ + ",\n  ".join(f"CAST(COUNT(CASE WHEN year(orderdate) = {y} THEN 1 END) AS BIGINT) AS y{y}" for y in range(2019, 2025)) + """
FROM sales_orders GROUP BY empid
"""


def unpivot_contact_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Phone and fax as (kind, number) rows, dropping missing numbers."""
    custs = Tables(spark, base).read("customers", "custid", "phone", "fax")
    return unpivot(custs, ["custid"], ["phone", "fax"], "kind", "number", keep_nulls=False)


UNPIVOT_CONTACT_NUMBERS_SQL = """
SELECT custid, 'phone' AS kind, phone AS number FROM customers WHERE phone IS NOT NULL
UNION ALL SELECT custid, 'fax', fax FROM customers WHERE fax IS NOT NULL
"""


def unpivot_address_parts(spark: SparkSession, base: str) -> DataFrame:
    """Region, postal code and fax as labelled rows, keeping NULL values."""
    custs = Tables(spark, base).read("customers", "custid", "region", "postalcode", "fax")
    return unpivot(custs, ["custid"], ["region", "postalcode", "fax"], "attribute", "value", keep_nulls=True)


UNPIVOT_ADDRESS_PARTS_SQL = """
SELECT c.custid, v.attribute, v.value FROM customers c
CROSS JOIN LATERAL (VALUES ('region', c.region), ('postalcode', c.postalcode), ('fax', c.fax)) AS v(attribute, value)
"""


def grouping_sets_orders(spark: SparkSession, base: str) -> DataFrame:
    """Quantity over (empid, custid, year), (empid, year) and (custid, year) in one pass.

    The lines are summed to the finest grouping first; only those sums are
    fanned out to the three sets.
    """
    lines = order_lines_with_orders(Tables(spark, base)).withColumn("orderyear", F.year("orderdate"))
    finest = lines.groupBy("empid", "custid", "orderyear").agg(F.sum("qty").alias("qty"))
    return (finest.groupingSets([["empid", "custid", "orderyear"], ["empid", "orderyear"], ["custid", "orderyear"]],
                               "empid", "custid", "orderyear")
            .agg(F.grouping_id("empid", "custid", "orderyear").cast("int").alias("groupingset"),
                 F.sum("qty").cast("bigint").alias("sumqty"))
            .select("groupingset", "empid", "custid", F.col("orderyear").cast("int"), "sumqty"))


GROUPING_SETS_ORDERS_SQL = """
SELECT CAST(GROUPING(o.empid, o.custid, year(o.orderdate)) AS INTEGER) AS groupingset,
       o.empid, o.custid, CAST(year(o.orderdate) AS INTEGER) AS orderyear, CAST(SUM(d.qty) AS BIGINT) AS sumqty
FROM order_details d JOIN sales_orders o ON o.orderid = d.orderid
GROUP BY GROUPING SETS ((o.empid, o.custid, year(o.orderdate)), (o.empid, year(o.orderdate)), (o.custid, year(o.orderdate)))
"""


def cube_employee_customer(spark: SparkSession, base: str) -> DataFrame:
    """Quantity over every subset of (empid, custid), with GROUPING flags; lines are summed to the pairs first."""
    pairs = order_lines_with_orders(Tables(spark, base)).groupBy("empid", "custid").agg(F.sum("qty").alias("qty"))
    return (pairs.cube("empid", "custid")
            .agg(F.grouping("empid").cast("int").alias("gemp"), F.grouping("custid").cast("int").alias("gcust"),
                 F.sum("qty").cast("bigint").alias("sumqty")))


CUBE_EMPLOYEE_CUSTOMER_SQL = """
SELECT o.empid, o.custid, CAST(GROUPING(o.empid) AS INTEGER) AS gemp, CAST(GROUPING(o.custid) AS INTEGER) AS gcust,
       CAST(SUM(d.qty) AS BIGINT) AS sumqty
FROM order_details d JOIN sales_orders o ON o.orderid = d.orderid
GROUP BY CUBE (o.empid, o.custid)
"""


def rollup_order_dates(spark: SparkSession, base: str) -> DataFrame:
    """Order counts by year, month and day with a subtotal for each prefix."""
    orders = Tables(spark, base).read("sales_orders", "orderdate")
    parts = orders.select(F.year("orderdate").alias("orderyear"), F.month("orderdate").alias("ordermonth"),
                          F.dayofmonth("orderdate").alias("orderday"))
    return (parts.rollup("orderyear", "ordermonth", "orderday")
            .agg(F.grouping_id("orderyear", "ordermonth", "orderday").alias("_g"),
                 F.count(F.lit(1)).cast("bigint").alias("numorders"))
            .select("orderyear", "ordermonth", "orderday",
                    (F.lit(3) - F.bit_count("_g")).cast("int").alias("level"), "numorders"))


ROLLUP_ORDER_DATES_SQL = """
SELECT CAST(year(orderdate) AS INTEGER) AS orderyear, CAST(month(orderdate) AS INTEGER) AS ordermonth,
       CAST(day(orderdate) AS INTEGER) AS orderday,
       CAST(3 - GROUPING(year(orderdate)) - GROUPING(month(orderdate)) - GROUPING(day(orderdate)) AS INTEGER) AS level,
       CAST(COUNT(*) AS BIGINT) AS numorders
FROM sales_orders GROUP BY ROLLUP (year(orderdate), month(orderdate), day(orderdate))
"""


def customer_qty_two_years(spark: SparkSession, base: str, first: int = 2023) -> DataFrame:
    """Each customer's quantity in two years as separate columns (conditional aggregates)."""
    lines = order_lines_with_orders(Tables(spark, base)).where(F.col("custid").isNotNull())
    a, b = in_year("orderdate", first), in_year("orderdate", first + 1)
    return (lines.groupBy("custid")
            .agg(F.coalesce(F.sum(F.when(a, F.col("qty"))), F.lit(0)).cast("bigint").alias(f"qty{first}"),
                 F.coalesce(F.sum(F.when(b, F.col("qty"))), F.lit(0)).cast("bigint").alias(f"qty{first + 1}"),
                 F.count_distinct(F.when(b, F.col("orderid"))).cast("bigint").alias(f"n{first + 1}")))


CUSTOMER_QTY_TWO_YEARS_SQL = """
SELECT o.custid,
       CAST(COALESCE(SUM(CASE WHEN year(o.orderdate) = 2023 THEN d.qty END), 0) AS BIGINT) AS qty2023,
       CAST(COALESCE(SUM(CASE WHEN year(o.orderdate) = 2024 THEN d.qty END), 0) AS BIGINT) AS qty2024,
       CAST(COUNT(DISTINCT CASE WHEN year(o.orderdate) = 2024 THEN o.orderid END) AS BIGINT) AS n2024
FROM order_details d JOIN sales_orders o ON o.orderid = d.orderid WHERE o.custid IS NOT NULL GROUP BY o.custid
"""


def employee_year_stats(spark: SparkSession, base: str, threshold: int = 1000) -> DataFrame:
    """Per employee and year: order count and freight total, mean and maximum, above a threshold."""
    orders = Tables(spark, base).read("sales_orders", "empid", "orderdate", "freight")
    return (orders.groupBy("empid", F.year("orderdate").alias("orderyear"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("numorders"),
                 F.sum("freight").cast("decimal(29,4)").alias("sumfreight"),
                 F.max("freight").alias("maxfreight"))
            .where(F.col("sumfreight") > threshold)
            .select("empid", F.col("orderyear").cast("int"), "numorders", "sumfreight",
                    F.round(F.col("sumfreight") / F.col("numorders"), 4).cast("decimal(19,4)").alias("avgfreight"),
                    "maxfreight"))


EMPLOYEE_YEAR_STATS_SQL = f"""
SELECT empid, CAST(year(orderdate) AS INTEGER) AS orderyear, CAST(COUNT(*) AS BIGINT) AS numorders,
       CAST(SUM(freight) AS DECIMAL(29,4)) AS sumfreight,
       {div_half_up("SUM(freight)", "COUNT(*)", 4, 4, 0, "DECIMAL(19,4)")} AS avgfreight,
       MAX(freight) AS maxfreight
FROM sales_orders GROUP BY empid, year(orderdate) HAVING SUM(freight) > 1000
"""


def order_overall_summary(spark: SparkSession, base: str) -> DataFrame:
    """Whole-table totals of the order table in one row (a global aggregate)."""
    orders = Tables(spark, base).read("sales_orders", "orderid", "orderdate", "freight")
    return orders.agg(F.count(F.lit(1)).cast("bigint").alias("numorders"),
                      F.sum("freight").cast("decimal(29,4)").alias("sumfreight"),
                      F.min("orderdate").alias("minorderdate"), F.max("orderdate").alias("maxorderdate"),
                      F.min("orderid").alias("minorderid"), F.max("orderid").alias("maxorderid"))


ORDER_OVERALL_SUMMARY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS numorders, CAST(SUM(freight) AS DECIMAL(29,4)) AS sumfreight,
       MIN(orderdate) AS minorderdate, MAX(orderdate) AS maxorderdate, MIN(orderid) AS minorderid, MAX(orderid) AS maxorderid
FROM sales_orders
"""
