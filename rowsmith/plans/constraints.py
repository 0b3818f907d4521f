"""Declared rules of the order-management tables, checked as Spark jobs."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.checks import Rule, duplicate_keys, failed_rules, null_counts, orphans, rule_counts, too_long
from rowsmith.sources.tables import Tables
from rowsmith.session import cut_lineage, save_table

# Columns declared NOT NULL, per table.
REQUIRED = {
    "customers": ["custid", "companyname", "contactname", "contacttitle", "address", "city", "country", "phone"],
    "customer_staging": ["custid", "companyname", "contactname", "contacttitle", "address", "city", "country", "phone"],
    "sales_orders": ["orderid", "empid", "orderdate", "requireddate", "shipperid", "freight", "shipname",
                     "shipaddress", "shipcity", "shipcountry"],
    "order_details": ["orderid", "productid", "unitprice", "qty", "discount"],
    "products": ["productid", "productname", "supplierid", "categoryid", "unitprice", "discontinued"],
}

# Declared foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS = [
    ("order_details", "orderid", "sales_orders", "orderid"),
    ("order_details", "productid", "products", "productid"),
    ("sales_orders", "custid", "customers", "custid"),
    ("products", "supplierid", "suppliers", "supplierid"),
    ("products", "categoryid", "categories", "categoryid"),
]

# Declared text lengths in characters.
DECLARED_LENGTHS = {
    "customers": {"companyname": 40, "contactname": 30, "contacttitle": 30, "address": 60, "city": 15,
                  "region": 15, "postalcode": 10, "country": 15, "phone": 24, "fax": 24},
    "products": {"productname": 40},
}

LINE_RULES = [
    Rule("qty_positive", "qty > 0"),
    Rule("unitprice_nonnegative", "unitprice >= 0"),
    Rule("discount_range", "discount >= 0 AND discount <= 1"),
]
PRODUCT_RULES = [Rule("unitprice_nonnegative", "unitprice >= 0")]


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts of every required column, one scan per table."""
    t = Tables(spark, base)
    parts = [null_counts(t.read(table, *cols), table, cols) for table, cols in REQUIRED.items()]
    return functools.reduce(DataFrame.unionAll, parts)


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_rows FROM {table}"
    for table, cols in REQUIRED.items() for c in cols)


def check_primary_key(spark: SparkSession, base: str) -> DataFrame:
    """(orderid, productid) values held by more than one order line."""
    lines = Tables(spark, base).read("order_details")
    return duplicate_keys(lines, ["orderid", "productid"]).select(
        "orderid", "productid", F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"))


CHECK_PRIMARY_KEY_SQL = """
SELECT orderid, productid, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT (unitprice, qty, discount)) AS BIGINT) AS n_distinct
FROM order_details GROUP BY orderid, productid HAVING COUNT(*) > 1
"""


def check_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    """Orphan child values per declared foreign key."""
    t = Tables(spark, base)
    parts = [orphans(t.read(child, col), col, t.read(parent, key), key)
             .select(F.lit(f"{child}.{col}").alias("fk"), F.col("key_value").cast("bigint"),
                     F.col("n_rows").cast("bigint"))
             for child, col, parent, key in FOREIGN_KEYS]
    return functools.reduce(DataFrame.unionAll, parts)


CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{child}.{col}' AS fk, CAST(c.{col} AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS n_rows "
    f"FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{col}) "
    f"GROUP BY c.{col}"
    for child, col, parent, key in FOREIGN_KEYS)


def check_predicate(spark: SparkSession, base: str) -> DataFrame:
    """Counts of rows breaking each row rule of order lines and products."""
    t = Tables(spark, base)
    return (rule_counts(t.read("order_details", "qty", "unitprice", "discount"), "order_details", LINE_RULES)
            .unionAll(rule_counts(t.read("products", "unitprice"), "products", PRODUCT_RULES)))


CHECK_PREDICATE_SQL = """
SELECT 'order_details' AS table_name, 'qty_positive' AS rule, CAST(COUNT(*) FILTER (WHERE NOT (qty > 0)) AS BIGINT) AS n_rows FROM order_details
UNION ALL SELECT 'order_details', 'unitprice_nonnegative', CAST(COUNT(*) FILTER (WHERE NOT (unitprice >= 0)) AS BIGINT) FROM order_details
UNION ALL SELECT 'order_details', 'discount_range', CAST(COUNT(*) FILTER (WHERE NOT (discount >= 0 AND discount <= 1)) AS BIGINT) FROM order_details
UNION ALL SELECT 'products', 'unitprice_nonnegative', CAST(COUNT(*) FILTER (WHERE NOT (unitprice >= 0)) AS BIGINT) FROM products
"""


def check_declared_type(spark: SparkSession, base: str) -> DataFrame:
    """Text values longer than their declared length in customers and products."""
    t = Tables(spark, base)
    return (too_long(t.read("customers"), "customers", "custid", DECLARED_LENGTHS["customers"])
            .unionAll(too_long(t.read("products"), "products", "productid", DECLARED_LENGTHS["products"])))


CHECK_DECLARED_TYPE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST({key} AS BIGINT) AS row_key, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {table} WHERE length({c}) > {n}"
    for table, key in (("customers", "custid"), ("products", "productid"))
    for c, n in DECLARED_LENGTHS[table].items())


def dedupe_order_details(spark: SparkSession, base: str) -> DataFrame:
    """One copy of each distinct order line."""
    return Tables(spark, base).read("order_details").distinct()


DEDUPE_ORDER_DETAILS_SQL = "SELECT DISTINCT * FROM order_details"


def classify_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct order lines with the sorted list of rules each breaks (empty if clean)."""
    t = Tables(spark, base)
    lines = t.read("order_details").distinct()
    orders = t.read("sales_orders", "orderid").withColumn("_has_order", F.lit(True))
    # Ids without a product are few, and looking for them by distinct id spares the best seller's lines a shuffle.
    unknown = (lines.select("productid").where(F.col("productid").isNotNull()).distinct()
               .join(t.read("products", "productid"), "productid", "left_anti").withColumn("_no_product", F.lit(True)))
    dup = (lines.groupBy("orderid", "productid").agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).select("orderid", "productid", F.lit(True).alias("_dup")))
    joined = (lines.join(orders, "orderid", "left").join(unknown, "productid", "left")
              .join(dup, ["orderid", "productid"], "left"))
    rules = LINE_RULES + [Rule("orphan_order", "_has_order IS NOT NULL"),
                          Rule("orphan_product", "productid IS NOT NULL AND _no_product IS NULL"),
                          Rule("duplicate_key", "_dup IS NULL")]
    return joined.select("orderid", "productid", "unitprice", "qty", "discount", failed_rules(rules).alias("reasons"))


def validate_order_lines(spark: SparkSession, base: str, clean_path: str | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Order lines that break a rule, with every rule they break.

    The lines are classified once; clean ones are written to a new table and the
    others to the quarantine table, which is returned.
    """
    classified = cut_lineage(classify_order_lines(spark, base))
    save_table(classified.where(F.size("reasons") == 0).drop("reasons"), "order_details", clean_path)
    return save_table(classified.where(F.size("reasons") > 0), "rejected_order_details", quarantine_path)


VALIDATE_ORDER_LINES_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_details),
k AS (SELECT orderid, productid FROM d GROUP BY 1, 2 HAVING COUNT(*) > 1),
r AS (
  SELECT d.*, list_sort(list_filter([
      CASE WHEN NOT (d.qty > 0) THEN 'qty_positive' END,
      CASE WHEN NOT (d.unitprice >= 0) THEN 'unitprice_nonnegative' END,
      CASE WHEN NOT (d.discount >= 0 AND d.discount <= 1) THEN 'discount_range' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.orderid = d.orderid) THEN 'orphan_order' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.productid = d.productid) THEN 'orphan_product' END,
      CASE WHEN EXISTS (SELECT 1 FROM k WHERE k.orderid = d.orderid AND k.productid = d.productid) THEN 'duplicate_key' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM d)
SELECT * FROM r WHERE len(reasons) > 0
"""
