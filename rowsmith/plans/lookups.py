"""Filters, joins and subqueries over customers, employees and orders.

Subqueries are written as the joins Spark runs best: IN / EXISTS as left-semi
joins, NOT IN / NOT EXISTS as left-anti joins, correlated MAX lookups as an
aggregate joined back on (key, value).  Date predicates are half-open ranges
so that they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.dates import in_month, in_year
from rowsmith.functions.sqltext import div_half_up
from rowsmith.operators.ordering import partitioned_row_number
from rowsmith.sources.tables import Tables

DAY = dt.date(2024, 2, 12)


def country_order_summary(spark: SparkSession, base: str, country: str = "USA") -> DataFrame:
    """Per customer of one country: distinct orders and total quantity ordered.

    Lines are summed per order first (partial aggregation before any join), so
    the joins move one row per order; the country filter reaches the scan.
    """
    t = Tables(spark, base)
    custs = t.read("customers", "custid", "country").where(F.col("country") == country).select("custid")
    orders = t.read("sales_orders", "orderid", "custid").join(custs, "custid", "left_semi")
    per_order = t.read("order_details", "orderid", "qty").groupBy("orderid").agg(F.sum("qty").alias("qty"))
    return (orders.join(per_order, "orderid")
            .groupBy("custid")
            .agg(F.count("orderid").cast("bigint").alias("numorders"), F.sum("qty").cast("bigint").alias("totalqty")))


COUNTRY_ORDER_SUMMARY_SQL = """
SELECT c.custid, CAST(COUNT(DISTINCT o.orderid) AS BIGINT) AS numorders, CAST(SUM(d.qty) AS BIGINT) AS totalqty
FROM customers c JOIN sales_orders o ON o.custid = c.custid JOIN order_details d ON d.orderid = o.orderid
WHERE c.country = 'USA'
GROUP BY c.custid
"""


def customers_without_orders(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose custid appears in no order (NOT EXISTS as a left-anti join)."""
    t = Tables(spark, base)
    orders = t.read("sales_orders", "custid").where(F.col("custid").isNotNull())
    return t.read("customers", "custid", "companyname").join(orders, "custid", "left_anti")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c.custid, c.companyname FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.custid = c.custid)
"""


def customer_order_flag(spark: SparkSession, base: str, day: dt.date = DAY) -> DataFrame:
    """Every customer with 'Yes' or 'No' for having an order on ``day``."""
    t = Tables(spark, base)
    hit = (t.read("sales_orders", "custid", "orderdate").where(F.col("orderdate") == F.lit(day))
           .select("custid").distinct().withColumn("_hit", F.lit(True)))
    return (t.read("customers", "custid", "companyname").join(hit, "custid", "left")
            .select("custid", "companyname",
                    F.when(F.col("_hit"), F.lit("Yes")).otherwise(F.lit("No")).alias("hasorder")))


CUSTOMER_ORDER_FLAG_SQL = """
SELECT c.custid, c.companyname,
       CASE WHEN EXISTS (SELECT 1 FROM sales_orders o WHERE o.custid = c.custid AND o.orderdate = DATE '2024-02-12')
            THEN 'Yes' ELSE 'No' END AS hasorder
FROM customers c
"""


def customer_orders_on_date(spark: SparkSession, base: str, day: dt.date = DAY) -> DataFrame:
    """All customers with their orders of ``day``; the date filter sits in the ON clause."""
    t = Tables(spark, base)
    orders = t.read("sales_orders", "orderid", "custid", "orderdate").where(F.col("orderdate") == F.lit(day))
    return (t.read("customers", "custid", "companyname")
            .join(orders.select("custid", "orderid"), "custid", "left")
            .select("custid", "companyname", "orderid"))


CUSTOMER_ORDERS_ON_DATE_SQL = """
SELECT c.custid, c.companyname, o.orderid
FROM customers c LEFT JOIN sales_orders o ON o.custid = c.custid AND o.orderdate = DATE '2024-02-12'
"""


def orders_on_last_date(spark: SparkSession, base: str) -> DataFrame:
    """Orders placed on the table's latest order date (a scalar subquery)."""
    t = Tables(spark, base)
    orders = t.read("sales_orders", "orderid", "orderdate", "custid", "empid")
    last = t.read("sales_orders", "orderdate").select(F.max("orderdate")).scalar()
    return orders.where(F.col("orderdate") == last)


ORDERS_ON_LAST_DATE_SQL = """
SELECT orderid, orderdate, custid, empid FROM sales_orders
WHERE orderdate = (SELECT MAX(orderdate) FROM sales_orders)
"""


def customers_most_orders(spark: SparkSession, base: str) -> DataFrame:
    """The customer(s) with the most orders, ties included (TOP 1 WITH TIES)."""
    t = Tables(spark, base)
    counts = (t.read("sales_orders", "custid").where(F.col("custid").isNotNull())
              .groupBy("custid").agg(F.count(F.lit(1)).cast("bigint").alias("numorders")))
    top = counts.select(F.max("numorders")).scalar()
    return counts.where(F.col("numorders") == top)


CUSTOMERS_MOST_ORDERS_SQL = """
WITH c AS (SELECT custid, COUNT(*) AS n FROM sales_orders WHERE custid IS NOT NULL GROUP BY custid)
SELECT custid, CAST(n AS BIGINT) AS numorders FROM c WHERE n = (SELECT MAX(n) FROM c)
"""


def employees_without_recent_orders(spark: SparkSession, base: str,
                                    cutoff: dt.date = dt.date(2024, 5, 1)) -> DataFrame:
    """Employees who took no order on or after ``cutoff``.

    NOT IN over a column that is never NULL (order empids always are set) is a
    plain left-anti join, which Spark plans as a shuffled or broadcast hash join
    instead of the null-aware variant.
    """
    t = Tables(spark, base)
    recent = t.read("sales_orders", "empid", "orderdate").where(F.col("orderdate") >= F.lit(cutoff)).select("empid")
    return t.read("employees", "empid", "firstname", "lastname").join(recent, "empid", "left_anti")


EMPLOYEES_WITHOUT_RECENT_ORDERS_SQL = """
SELECT empid, firstname, lastname FROM employees
WHERE empid NOT IN (SELECT empid FROM sales_orders WHERE orderdate >= DATE '2024-05-01')
"""


def customer_countries_without_employees(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customer countries with no employee, compared exactly (EXCEPT)."""
    t = Tables(spark, base)
    return t.read("customers", "country").subtract(t.read("employees", "country"))


CUSTOMER_COUNTRIES_WITHOUT_EMPLOYEES_SQL = """
SELECT country FROM customers EXCEPT SELECT country FROM employees
"""


def latest_orders_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's orders on that customer's latest order date, ties included.

    The per-customer maximum is an aggregate (combined map-side, so a customer
    with a huge share of orders costs one row per task) joined back on
    (custid, orderdate), which spreads a busy customer over its many dates.
    """
    t = Tables(spark, base)
    orders = t.read("sales_orders", "custid", "orderid", "orderdate", "empid").where(F.col("custid").isNotNull())
    last = orders.groupBy("custid").agg(F.max("orderdate").alias("orderdate"))
    return orders.join(last, ["custid", "orderdate"]).select("custid", "orderid", "orderdate", "empid")


LATEST_ORDERS_PER_CUSTOMER_SQL = """
SELECT custid, orderid, orderdate, empid FROM sales_orders o
WHERE custid IS NOT NULL AND orderdate = (SELECT MAX(orderdate) FROM sales_orders i WHERE i.custid = o.custid)
"""


def customers_active_then_lapsed(spark: SparkSession, base: str, year: int = 2023) -> DataFrame:
    """Customers with an order in ``year`` and none in the year after (EXISTS, NOT EXISTS)."""
    t = Tables(spark, base)
    orders = t.read("sales_orders", "custid", "orderdate")
    then = orders.where(in_year("orderdate", year)).select("custid")
    after = orders.where(in_year("orderdate", year + 1)).select("custid")
    return (t.read("customers", "custid", "companyname")
            .join(then, "custid", "left_semi").join(after, "custid", "left_anti"))


CUSTOMERS_ACTIVE_THEN_LAPSED_SQL = """
SELECT c.custid, c.companyname FROM customers c
WHERE EXISTS (SELECT 1 FROM sales_orders o WHERE o.custid = c.custid
              AND o.orderdate >= DATE '2023-01-01' AND o.orderdate < DATE '2024-01-01')
  AND NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.custid = c.custid
              AND o.orderdate >= DATE '2024-01-01' AND o.orderdate < DATE '2025-01-01')
"""


def customers_bought_product(spark: SparkSession, base: str, productid: int = 12) -> DataFrame:
    """Customers with an order having a line of ``productid`` (nested EXISTS as two semi joins)."""
    t = Tables(spark, base)
    lines = t.read("order_details", "orderid", "productid").where(F.col("productid") == productid).select("orderid")
    orders = t.read("sales_orders", "orderid", "custid").join(lines, "orderid", "left_semi").select("custid")
    return t.read("customers", "custid", "companyname").join(orders, "custid", "left_semi")


CUSTOMERS_BOUGHT_PRODUCT_SQL = """
SELECT c.custid, c.companyname FROM customers c
WHERE EXISTS (SELECT 1 FROM sales_orders o WHERE o.custid = c.custid
  AND EXISTS (SELECT 1 FROM order_details d WHERE d.orderid = o.orderid AND d.productid = 12))
"""


def orders_in_month(spark: SparkSession, base: str, year: int = 2024, month: int = 6) -> DataFrame:
    """Orders of one calendar month, as a half-open date range pushed to the scan."""
    t = Tables(spark, base)
    return t.read("sales_orders", "orderid", "orderdate", "custid", "empid").where(in_month("orderdate", year, month))


ORDERS_IN_MONTH_SQL = """
SELECT orderid, orderdate, custid, empid FROM sales_orders
WHERE orderdate >= DATE '2024-06-01' AND orderdate < DATE '2024-07-01'
"""


def orders_on_month_end(spark: SparkSession, base: str) -> DataFrame:
    """Orders placed on the last day of their month (EOMONTH)."""
    t = Tables(spark, base)
    return (t.read("sales_orders", "orderid", "orderdate", "custid", "empid")
            .where(F.col("orderdate") == F.last_day("orderdate")))


ORDERS_ON_MONTH_END_SQL = """
SELECT orderid, orderdate, custid, empid FROM sales_orders WHERE orderdate = last_day(orderdate)
"""


def employees_two_e(spark: SparkSession, base: str) -> DataFrame:
    """Employees whose last name has at least two letters e, either case."""
    t = Tables(spark, base)
    return (t.read("employees", "empid", "firstname", "lastname")
            .where(F.lower(F.col("lastname")).like("%e%e%")))


EMPLOYEES_TWO_E_SQL = """
SELECT empid, firstname, lastname FROM employees WHERE lower(lastname) LIKE '%e%e%'
"""


def customers_name_class(spark: SparkSession, base: str, letters: str = "ABC") -> DataFrame:
    """Customers whose company name starts with one of ``letters``, case-sensitively."""
    t = Tables(spark, base)
    return (t.read("customers", "custid", "companyname")
            .where(F.col("companyname").rlike("^[" + letters + "]")))


CUSTOMERS_NAME_CLASS_SQL = """
SELECT custid, companyname FROM customers WHERE regexp_matches(companyname, '^[ABC]')
"""


def high_value_orders(spark: SparkSession, base: str, threshold: int = 10000) -> DataFrame:
    """Orders whose lines total more than ``threshold`` (GROUP BY ... HAVING)."""
    t = Tables(spark, base)
    return (t.read("order_details", "orderid", "qty", "unitprice")
            .groupBy("orderid").agg(F.sum(F.col("qty") * F.col("unitprice")).cast("decimal(38,4)").alias("totalvalue"))
            .where(F.col("totalvalue") > threshold))


HIGH_VALUE_ORDERS_SQL = """
SELECT orderid, CAST(SUM(qty * unitprice) AS DECIMAL(38,4)) AS totalvalue
FROM order_details GROUP BY orderid HAVING SUM(qty * unitprice) > 10000
"""


def top_freight_countries(spark: SparkSession, base: str, year: int = 2024, n: int = 3) -> DataFrame:
    """The ``n`` ship countries with the highest average freight in ``year``.

    The average is sum / count rounded half up to 4 places; the top-n is a
    ``TakeOrderedAndProject`` over the (small) per-country aggregate.
    """
    t = Tables(spark, base)
    avg = (t.read("sales_orders", "shipcountry", "freight", "orderdate").where(in_year("orderdate", year))
           .groupBy("shipcountry")
           .agg(F.round(F.sum("freight") / F.count(F.lit(1)), 4).cast("decimal(19,4)").alias("avgfreight")))
    order = [F.col("avgfreight").desc(), F.col("shipcountry").asc()]
    top = avg.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("pos"), "shipcountry", "avgfreight")


TOP_FREIGHT_COUNTRIES_SQL = f"""
WITH a AS (
  SELECT shipcountry, {div_half_up("SUM(freight)", "COUNT(*)", 4, 4, 0, "DECIMAL(19,4)")} AS avgfreight
  FROM sales_orders WHERE orderdate >= DATE '2024-01-01' AND orderdate < DATE '2025-01-01'
  GROUP BY shipcountry)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avgfreight DESC, shipcountry) AS INTEGER) AS pos, shipcountry, avgfreight
FROM a QUALIFY pos <= 3
"""


def row_number_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's orders numbered by (orderdate, orderid); NULL custid is one group."""
    t = Tables(spark, base)
    orders = t.read("sales_orders", "custid", "orderdate", "orderid")
    out = partitioned_row_number(orders, ["custid"], ["orderdate", "orderid"], "rownum")
    return out.select("custid", "orderdate", "orderid", F.col("rownum").cast("int").alias("rownum"))


ROW_NUMBER_PER_CUSTOMER_SQL = """
SELECT custid, orderdate, orderid,
       CAST(ROW_NUMBER() OVER (PARTITION BY custid ORDER BY orderdate, orderid) AS INTEGER) AS rownum
FROM sales_orders
"""


def employee_gender(spark: SparkSession, base: str) -> DataFrame:
    """Gender label from the title of courtesy (a simple CASE)."""
    t = Tables(spark, base)
    title = F.col("titleofcourtesy")
    gender = (F.when(title.isin("Ms.", "Mrs."), F.lit("Female"))
              .when(title == "Mr.", F.lit("Male")).otherwise(F.lit("Unknown")))
    return t.read("employees", "empid", "firstname", "lastname", "titleofcourtesy").withColumn("gender", gender)


EMPLOYEE_GENDER_SQL = """
SELECT empid, firstname, lastname, titleofcourtesy,
       CASE titleofcourtesy WHEN 'Ms.' THEN 'Female' WHEN 'Mrs.' THEN 'Female' WHEN 'Mr.' THEN 'Male' ELSE 'Unknown' END AS gender
FROM employees
"""


def customers_region_nulls_last(spark: SparkSession, base: str) -> DataFrame:
    """Customers sorted by region with NULL regions last, numbered by position."""
    from rowsmith.operators.ordering import Key, global_row_number

    t = Tables(spark, base)
    out = global_row_number(t.read("customers", "custid", "region"),
                            [Key("region", True, False), Key("custid")], "pos")
    return out.select("pos", "custid", "region")


CUSTOMERS_REGION_NULLS_LAST_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY region ASC NULLS LAST, custid) AS BIGINT) AS pos, custid, region
FROM customers
"""


def employee_day_spine(spark: SparkSession, base: str, start: dt.date = dt.date(2024, 6, 12),
                       end: dt.date = dt.date(2024, 6, 16)) -> DataFrame:
    """One row per employee per day of [start, end]: a generated sequence, exploded per row."""
    t = Tables(spark, base)
    return (t.read("employees", "empid")
            .select("empid", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("dt")))


EMPLOYEE_DAY_SPINE_SQL = """
SELECT e.empid, CAST(DATE '2024-06-12' + CAST(n.i AS INTEGER) AS DATE) AS dt
FROM employees e CROSS JOIN range(0, 5) AS n(i)
"""


def employee_copies(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """n numbered copies of each employee, from a number series of fixed size."""
    t = Tables(spark, base)
    nums = spark.range(1, n + 1).select(F.col("id").cast("int").alias("n"))
    return t.read("employees", "empid").crossJoin(F.broadcast(nums))


EMPLOYEE_COPIES_SQL = """
SELECT e.empid, CAST(n.i AS INTEGER) AS n FROM employees e CROSS JOIN range(1, 6) AS n(i)
"""

# Freight bands: (band, lower bound inclusive, upper bound exclusive or None for open).
FREIGHT_BANDS = [("low", Decimal(0), Decimal(50)), ("mid", Decimal(50), Decimal(500)), ("high", Decimal(500), None)]


def freight_band_orders(spark: SparkSession, base: str, bands=FREIGHT_BANDS) -> DataFrame:
    """Each order with every freight band it falls in (a range join with no key).

    The band table is a fixed literal of a few rows, so broadcasting it is
    bounded; the join is a broadcast nested loop that streams the orders.
    """
    t = Tables(spark, base)
    b = spark.createDataFrame(bands, "band string, lo decimal(19,4), hi decimal(19,4)")
    orders = t.read("sales_orders", "orderid", "freight")
    cond = (orders["freight"] >= b["lo"]) & (b["hi"].isNull() | (orders["freight"] < b["hi"]))
    return orders.join(F.broadcast(b), cond, "left").select("orderid", "freight", "band")


FREIGHT_BAND_ORDERS_SQL = """
WITH b(band, lo, hi) AS (VALUES ('low', 0, 50), ('mid', 50, 500), ('high', 500, NULL))
SELECT o.orderid, o.freight, b.band FROM sales_orders o
LEFT JOIN b ON o.freight >= b.lo AND (b.hi IS NULL OR o.freight < b.hi)
"""


def customers_of_country_any_spelling(spark: SparkSession, base: str, country: str = "USA") -> DataFrame:
    """Customers of a country however its name was typed: case ignored, surrounding blanks dropped.

    The comparison uses the case-insensitive ``UTF8_LCASE`` collation on the
    trimmed value, so 'usa', ' USA ' and 'Usa' all match 'USA'.
    """
    t = Tables(spark, base)
    folded = F.collate(F.trim(F.col("country")), "UTF8_LCASE")
    return t.read("customers", "custid", "country").where(folded == F.lit(country.strip()))


CUSTOMERS_OF_COUNTRY_ANY_SPELLING_SQL = """
SELECT custid, country FROM customers WHERE lower(trim(country)) = 'usa'
"""


def country_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Per country folded to trimmed lower case: how many raw spellings and customers it has.

    A data-quality report for cleaning the country column: a folded country
    with more than one spelling has variants to fix.
    """
    t = Tables(spark, base)
    return (t.read("customers", "country")
            .groupBy(F.lower(F.trim("country")).alias("country_key"))
            .agg(F.count_distinct("country").cast("bigint").alias("spellings"),
                 F.count(F.lit(1)).cast("bigint").alias("customers")))


COUNTRY_SPELLING_VARIANTS_SQL = """
SELECT lower(trim(country)) AS country_key, CAST(COUNT(DISTINCT country) AS BIGINT) AS spellings,
       CAST(COUNT(*) AS BIGINT) AS customers
FROM customers GROUP BY 1
"""
