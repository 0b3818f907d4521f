"""Set operations over employee, customer and supplier locations.

A location is (country, region, city) as stored.  Spark's set operators
compare NULLs as equal, as SQL's do, so they are used directly rather than
rewritten as equi-joins (which would drop NULL regions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.dates import in_month
from rowsmith.operators.ordering import Key, global_row_number
from rowsmith.operators.setops import numbered_except_all, numbered_intersect_all
from rowsmith.sources.tables import Tables

LOC = ("country", "region", "city")


def _locs(spark: SparkSession, base: str, table: str) -> DataFrame:
    return Tables(spark, base).read(table, *LOC)


def locations_union(spark: SparkSession, base: str) -> DataFrame:
    """Distinct locations of employees and customers together (UNION)."""
    return _locs(spark, base, "employees").union(_locs(spark, base, "customers")).distinct()


LOCATIONS_UNION_SQL = "SELECT country, region, city FROM employees UNION SELECT country, region, city FROM customers"


def locations_intersect(spark: SparkSession, base: str) -> DataFrame:
    """Distinct locations with both employees and customers (INTERSECT)."""
    return _locs(spark, base, "employees").intersect(_locs(spark, base, "customers"))


LOCATIONS_INTERSECT_SQL = "SELECT country, region, city FROM employees INTERSECT SELECT country, region, city FROM customers"


def locations_intersect_all(spark: SparkSession, base: str) -> DataFrame:
    """Employee and customer locations intersected as multisets, copies numbered."""
    return numbered_intersect_all(_locs(spark, base, "employees"), _locs(spark, base, "customers"))


LOCATIONS_INTERSECT_ALL_SQL = """
SELECT country, region, city,
       CAST(ROW_NUMBER() OVER (PARTITION BY country, region, city ORDER BY country) AS BIGINT) AS copy_no
FROM (SELECT country, region, city FROM employees INTERSECT ALL SELECT country, region, city FROM customers)
"""


def customer_locations_except_employees(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customer locations with no employee (EXCEPT)."""
    return _locs(spark, base, "customers").subtract(_locs(spark, base, "employees"))


CUSTOMER_LOCATIONS_EXCEPT_EMPLOYEES_SQL = "SELECT country, region, city FROM customers EXCEPT SELECT country, region, city FROM employees"


def locations_except_all(spark: SparkSession, base: str) -> DataFrame:
    """Customer minus employee locations as multisets, copies numbered."""
    return numbered_except_all(_locs(spark, base, "customers"), _locs(spark, base, "employees"))


LOCATIONS_EXCEPT_ALL_SQL = """
SELECT country, region, city,
       CAST(ROW_NUMBER() OVER (PARTITION BY country, region, city ORDER BY country) AS BIGINT) AS copy_no
FROM (SELECT country, region, city FROM customers EXCEPT ALL SELECT country, region, city FROM employees)
"""


def set_precedence_locations(spark: SparkSession, base: str) -> DataFrame:
    """(customers INTERSECT employees) EXCEPT suppliers: intersection binds first."""
    return (_locs(spark, base, "customers").intersect(_locs(spark, base, "employees"))
            .subtract(_locs(spark, base, "suppliers")))


SET_PRECEDENCE_LOCATIONS_SQL = """
SELECT country, region, city FROM customers INTERSECT SELECT country, region, city FROM employees
EXCEPT SELECT country, region, city FROM suppliers
"""


def pairs_over_union(spark: SparkSession, base: str) -> DataFrame:
    """Per employee, distinct customers active in either of two months (aggregate over UNION)."""
    orders = Tables(spark, base).read("sales_orders", "empid", "custid", "orderdate")
    a = orders.where(in_month("orderdate", 2024, 1)).select("empid", "custid")
    b = orders.where(in_month("orderdate", 2024, 2)).select("empid", "custid")
    pairs = a.union(b).distinct()
    return pairs.groupBy("empid").agg(F.count(F.lit(1)).cast("bigint").alias("numcusts"))


PAIRS_OVER_UNION_SQL = """
SELECT empid, CAST(COUNT(*) AS BIGINT) AS numcusts FROM (
  SELECT empid, custid FROM sales_orders WHERE orderdate >= DATE '2024-01-01' AND orderdate < DATE '2024-02-01'
  UNION
  SELECT empid, custid FROM sales_orders WHERE orderdate >= DATE '2024-02-01' AND orderdate < DATE '2024-03-01')
GROUP BY empid
"""


def union_of_top_n(spark: SparkSession, base: str, empids=(1, 2), n: int = 2) -> DataFrame:
    """Each listed employee's n latest orders, limited per branch, then concatenated."""
    orders = Tables(spark, base).read("sales_orders", "empid", "orderid", "orderdate")
    parts = [orders.where(F.col("empid") == e).orderBy(F.col("orderdate").desc(), F.col("orderid").desc()).limit(n)
             for e in empids]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


UNION_OF_TOP_N_SQL = """
(SELECT empid, orderid, orderdate FROM sales_orders WHERE empid = 1 ORDER BY orderdate DESC, orderid DESC LIMIT 2)
UNION ALL
(SELECT empid, orderid, orderdate FROM sales_orders WHERE empid = 2 ORDER BY orderdate DESC, orderid DESC LIMIT 2)
"""


def ordered_union_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Employee then supplier locations, numbered by source and then location."""
    emp = _locs(spark, base, "employees").distinct().withColumn("source", F.lit(1))
    sup = _locs(spark, base, "suppliers").distinct().withColumn("source", F.lit(2))
    both = emp.unionByName(sup)
    out = global_row_number(both, ["source", "country", Key("region", True, True), "city"], "pos")
    return out.select("pos", "source", "country", "region", "city")


ORDERED_UNION_BY_SOURCE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY source, country, region NULLS FIRST, city) AS BIGINT) AS pos, source, country, region, city
FROM (SELECT DISTINCT 1 AS source, country, region, city FROM employees
      UNION ALL SELECT DISTINCT 2, country, region, city FROM suppliers)
"""
