"""Jobs that build whole tables with declared types: a star, accounts, numbered employees, emptied orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.money import line_value, round_to
from rowsmith.operators.keys import assign_keys, draw_from_sequence, high_water_mark
from rowsmith.session import save_table
from rowsmith.sources.published import declare_reference, empty_table, lift_reference, publish_table
from rowsmith.sources.tables import Tables

CUSTOMER_DIMENSION = "customer_key bigint, custid bigint, companyname string, country string, region string, city string"
ORDER_FACTS = ("orderid bigint, customer_key bigint, empid bigint, orderdate date, n_lines bigint, qty bigint, "
               "val decimal(38,2)")
UNKNOWN_CUSTOMER = -1


def load_sales_star(spark: SparkSession, base: str, dimension: str = "star_customers", facts: str = "star_orders") -> DataFrame:
    """Load the customer dimension and the order facts of a star schema; returns the facts.

    Customers get surrogate keys 1, 2, 3, ... in the order of their ids.  Key -1
    is the unknown customer, inserted as a literal row, and takes the orders
    whose customer is missing, so that every fact finds one dimension row.
    """
    t = Tables(spark, base)
    unknown = spark.createDataFrame([(UNKNOWN_CUSTOMER, None, "Unknown", None, None, None)], CUSTOMER_DIMENSION)
    customers = assign_keys(t.read("customers", "custid", "companyname", "country", "region", "city"), ["custid"], 1,
                            "customer_key")
    members = publish_table(unknown.unionByName(customers), dimension, CUSTOMER_DIMENSION, key="customer_key")

    lines = t.read("order_details", "orderid", "qty", "unitprice", "discount").groupBy("orderid").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("qty").alias("qty"), F.sum(line_value()).alias("val"))
    orders = t.read("sales_orders", "orderid", "custid", "empid", "orderdate")
    keyed = orders.join(members.where(F.col("custid").isNotNull()).select("custid", "customer_key"), "custid", "left")
    rows = keyed.join(lines, "orderid", "left").select(
        "orderid", F.coalesce("customer_key", F.lit(UNKNOWN_CUSTOMER)).alias("customer_key"), "empid", "orderdate",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("qty", F.lit(0)).alias("qty"),
        F.coalesce(round_to(F.col("val"), 2, "decimal(38,2)"), F.lit(0)).alias("val"))
    return publish_table(rows, facts, ORDER_FACTS)


LOAD_SALES_STAR_SQL = """
WITH d AS (SELECT custid, ROW_NUMBER() OVER (ORDER BY custid) AS customer_key FROM customers),
l AS (SELECT orderid, COUNT(*) AS n_lines, SUM(qty) AS qty, ROUND(SUM(qty * unitprice * (1 - discount)), 2) AS val
      FROM order_details GROUP BY orderid)
SELECT o.orderid, COALESCE(d.customer_key, -1) AS customer_key, o.empid, o.orderdate, COALESCE(l.n_lines, 0) AS n_lines,
       CAST(COALESCE(l.qty, 0) AS BIGINT) AS qty, CAST(COALESCE(l.val, 0) AS DECIMAL(38,2)) AS val
FROM sales_orders o LEFT JOIN d ON d.custid = o.custid LEFT JOIN l ON l.orderid = o.orderid
"""

ACCOUNTS = ("accountid bigint, kind string, source_id bigint, companyname string, country string, region string, "
            "city string")


def build_partner_accounts(spark: SparkSession, base: str, table: str = "partner_accounts") -> DataFrame:
    """Customers and suppliers as one account table.

    Customers bring their own keys; suppliers are numbered after the highest of
    them.  The table is published only if no key occurs twice.
    """
    t = Tables(spark, base)
    place = ("companyname", "country", "region", "city")
    customers = t.read("customers", "custid", *place).select(
        F.col("custid").alias("accountid"), F.lit("customer").alias("kind"), F.col("custid").alias("source_id"), *place)
    suppliers = assign_keys(t.read("suppliers", "supplierid", *place), ["supplierid"],
                            high_water_mark(customers, "accountid") + 1, "accountid")
    accounts = customers.unionByName(suppliers.select(
        "accountid", F.lit("supplier").alias("kind"), F.col("supplierid").alias("source_id"), *place))
    return publish_table(accounts, table, ACCOUNTS, key="accountid")


BUILD_PARTNER_ACCOUNTS_SQL = """
SELECT custid AS accountid, 'customer' AS kind, custid AS source_id, companyname, country, region, city FROM customers
UNION ALL
SELECT (SELECT COALESCE(MAX(custid), 0) FROM customers) + ROW_NUMBER() OVER (ORDER BY supplierid), 'supplier',
       supplierid, companyname, country, region, city FROM suppliers
"""


def number_employees_by_hiredate(spark: SparkSession, base: str, maximum: int = 2147483647,
                                 path: str | None = None) -> DataFrame:
    """Employees numbered from a bounded sequence in order of hiring, with their initials.

    More employees than the sequence has numbers is an error, and nothing is written.
    """
    people = Tables(spark, base).read("employees", "empid", "firstname", "lastname", "hiredate")
    numbered = draw_from_sequence(people, ["hiredate", "empid"], "keycol", maximum=maximum)
    initials = F.concat(F.substring("firstname", 1, 1), F.substring("lastname", 1, 1))
    return save_table(numbered.select("empid", "keycol", initials.alias("datacol")), "numbered_employees", path)


NUMBER_EMPLOYEES_BY_HIREDATE_SQL = """
SELECT empid, ROW_NUMBER() OVER (ORDER BY hiredate, empid) AS keycol,
       substring(firstname, 1, 1) || substring(lastname, 1, 1) AS datacol FROM employees
"""


def empty_order_tables(spark: SparkSession, base: str, suffix: str = "_to_empty") -> DataFrame:
    """Empty copies of the order and order-line tables together; returns the rows removed and left in each.

    The rule that every line has an order stands in the way, so it is lifted,
    and declared and checked again once both tables are empty.  The copies keep
    their columns and accept new rows.
    """
    names = {name: name + suffix for name in ("sales_orders", "order_details")}
    removed = {}
    for name, copy in names.items():
        rows = Tables(spark, base).read(name)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        removed[name] = publish_table(rows, copy, columns).count()
    orders, lines = names.values()
    # The lines hold some without an order, so the rule is declared unchecked at first.
    declare_reference(spark, lines, "orderid", orders, "orderid", check=False)

    lift_reference(spark, lines, "orderid")
    for copy in names.values():
        empty_table(spark, copy)
    declare_reference(spark, lines, "orderid", orders, "orderid")
    return spark.createDataFrame([(name, removed[name], spark.table(copy).count()) for name, copy in names.items()],
                                 "table_name string, rows_removed bigint, rows_after bigint")


EMPTY_ORDER_TABLES_SQL = """
SELECT 'sales_orders' AS table_name, COUNT(*) AS rows_removed, CAST(0 AS BIGINT) AS rows_after FROM sales_orders
UNION ALL
SELECT 'order_details', COUNT(*), 0 FROM order_details
"""
