"""Table maintenance: merges of the customer staging batch, updates and deletes.

Each job computes the new table and the change rows from one plan (see
:mod:`rowsmith.operators.modify`).  Jobs that persist write to a new location;
Spark cannot overwrite a table it is reading from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.dates import in_year, ts
from rowsmith.operators.modify import delete, delete_matching, latest_per_key, merge, update, update_from
from rowsmith.operators.ordering import Key, global_row_number
from rowsmith.session import cut_lineage, new_table_path, save_table
from rowsmith.sources.tables import CUSTOMER_COLUMNS, Tables

CUSTOMER_COLS = list(CUSTOMER_COLUMNS)

STAGED_SOURCE_SQL = """
WITH src AS (SELECT * FROM customer_staging
             QUALIFY ROW_NUMBER() OVER (PARTITION BY custid ORDER BY staged_at DESC, stage_id DESC) = 1)
"""


def staged_customers(t: Tables) -> DataFrame:
    """The staging batch reduced to one row per custid: latest staged_at, then greatest stage_id."""
    staged = t.read("customer_staging", "custid", *CUSTOMER_COLS, "staged_at", "stage_id")
    return latest_per_key(staged, ["custid"], ["staged_at", "stage_id"]).select("custid", *CUSTOMER_COLS)


def customer_upsert(spark: SparkSession, base: str, **options):
    t = Tables(spark, base)
    return merge(t.read("customers"), staged_customers(t), ["custid"], CUSTOMER_COLS, check_source=False, **options)


def merge_customer_staging(spark: SparkSession, base: str, table_path: str | None = None,
                           changes_path: str | None = None) -> DataFrame:
    """Upsert the staging batch into customers; write the new table and the change rows of the same merge."""
    result = customer_upsert(spark, base, once=True)
    save_table(result.changes, "customer_changes", changes_path)
    return save_table(result.table, "customers", table_path)


_UPSERT_COLS = ", ".join(f"CASE WHEN s.custid IS NOT NULL THEN s.{c} ELSE c.{c} END AS {c}" for c in CUSTOMER_COLS)
MERGE_CUSTOMER_STAGING_SQL = STAGED_SOURCE_SQL + f"""
SELECT COALESCE(c.custid, s.custid) AS custid, {_UPSERT_COLS}
FROM customers c FULL JOIN src s ON s.custid = c.custid
"""


def sync_customers_from_staging(spark: SparkSession, base: str, table_path: str | None = None,
                                changes_path: str | None = None) -> DataFrame:
    """Make customers equal to the staging batch: update, insert, delete the rest.

    The new table is written, and so are the change rows, those of deleted customers included.
    """
    result = customer_upsert(spark, base, delete_not_in_source=True, once=True)
    save_table(result.changes, "customer_changes", changes_path)
    return save_table(result.table, "customers", table_path)


SYNC_CUSTOMERS_FROM_STAGING_SQL = STAGED_SOURCE_SQL + "SELECT custid, " + ", ".join(CUSTOMER_COLS) + " FROM src"


def merge_customers_changed_only(spark: SparkSession, base: str, changed_path: str | None = None) -> DataFrame:
    """Customers the merge really touches, with the columns that change.

    Only changed and new rows are written, as a table that lies over the stored
    one; :func:`rowsmith.operators.modify.overlay` reads both as the new table.
    """
    t = Tables(spark, base)
    changes = cut_lineage(merge(t.read("customers"), staged_customers(t), ["custid"], CUSTOMER_COLS,
                                when_matched="changed", check_source=False).changes)
    save_table(changes.select("custid", *[F.col("new_" + c).alias(c) for c in CUSTOMER_COLS]), "changed_customers", changed_path)
    return changes.select("custid", "action", "changed")


_DIFF = ", ".join(f"CASE WHEN c.{col} IS DISTINCT FROM s.{col} THEN '{col}' END" for col in CUSTOMER_COLS)
_ALL = ", ".join(f"'{col}'" for col in sorted(CUSTOMER_COLS))
MERGE_CUSTOMERS_CHANGED_ONLY_SQL = STAGED_SOURCE_SQL + f"""
, d AS (SELECT s.custid, c.custid AS old_id, list_sort(list_filter([{_DIFF}], lambda x: x IS NOT NULL)) AS changed
        FROM src s LEFT JOIN customers c ON c.custid = s.custid)
SELECT custid, CASE WHEN old_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS action,
       CASE WHEN old_id IS NULL THEN [{_ALL}] ELSE changed END AS changed
FROM d WHERE old_id IS NULL OR len(changed) > 0
"""


def customer_merge_changes(spark: SparkSession, base: str) -> DataFrame:
    """Change rows of the customer upsert: action with old and new images."""
    ch = customer_upsert(spark, base).changes
    return ch.select("custid", "action", "old_companyname", "old_phone", "old_address",
                     "new_companyname", "new_phone", "new_address")


CUSTOMER_MERGE_CHANGES_SQL = STAGED_SOURCE_SQL + """
SELECT s.custid, CASE WHEN c.custid IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS action,
       c.companyname AS old_companyname, c.phone AS old_phone, c.address AS old_address,
       s.companyname AS new_companyname, s.phone AS new_phone, s.address AS new_address
FROM src s LEFT JOIN customers c ON c.custid = s.custid
"""


def price_rise(products: DataFrame, supplierid: int, factor: str, at: dt.datetime,
               threshold: int = 20) -> tuple[DataFrame, DataFrame]:
    """Raise one supplier's prices by ``factor``; audit rows for rises crossing ``threshold``.

    Returns (new products table, audit rows).  Audit rows are numbered by
    productid (lsn), stamped with ``at`` and hold old and new values as text.
    """
    ch = update(products, F.col("supplierid") == supplierid,
                {"unitprice": F.round(F.col("unitprice") * F.lit(factor).cast("decimal(10,4)"), 4)}, ["productid"])
    crossing = ch.changes.where((F.col("old_unitprice") < threshold) & (F.col("new_unitprice") >= threshold))
    audit = global_row_number(crossing, ["productid"], "lsn")
    audit = audit.select("lsn", ts(at).alias("ts"), "productid",
                         F.lit("unitprice").alias("colname"),
                         F.col("old_unitprice").cast("string").alias("oldval"),
                         F.col("new_unitprice").cast("string").alias("newval"))
    return ch.table, audit


def price_rise_audit(spark: SparkSession, base: str, at: dt.datetime | None = None,
                     products_path: str | None = None, audit_path: str | None = None) -> DataFrame:
    """Raise supplier 1's prices by 15% and return the audit rows of rises crossing 20.

    ``at`` defaults to the current UTC time, fixed once so every row and both
    outputs carry the same stamp.  The new products table is written and the
    audit rows are appended to the audit table.
    """
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    table, audit = price_rise(Tables(spark, base).read("products"), 1, "1.15", at)
    save_table(table, "products", products_path)
    audit = cut_lineage(audit)
    save_table(audit, "price_audit", audit_path, append=True)
    return audit


def refresh_product_prices(spark: SparkSession, base: str) -> DataFrame:
    """Products updated or deleted from their latest logged change; nothing inserted."""
    t = Tables(spark, base)
    changes = t.read("product_changes", "productid", "change_id", "op", "unitprice")
    last = latest_per_key(changes, ["productid"], ["change_id"])
    products = t.read("products")
    removed = delete_matching(products, last.where(F.col("op") == "delete"), ["productid"]).table
    prices = last.where((F.col("op") != "delete") & F.col("unitprice").isNotNull()).select("productid", "unitprice")
    return update_from(removed, prices, ["productid"], ["unitprice"], ["productid"]).table


REFRESH_PRODUCT_PRICES_SQL = """
WITH l AS (SELECT * FROM (SELECT DISTINCT productid, change_id, op, unitprice FROM product_changes)
           QUALIFY ROW_NUMBER() OVER (PARTITION BY productid ORDER BY change_id DESC) = 1)
SELECT p.productid, p.productname, p.supplierid, p.categoryid,
       CASE WHEN l.unitprice IS NOT NULL THEN l.unitprice ELSE p.unitprice END AS unitprice, p.discontinued
FROM products p LEFT JOIN l ON l.productid = p.productid
WHERE l.op IS NULL OR l.op <> 'delete'
"""


def archive_old_orders(spark: SparkSession, base: str, before: dt.date = dt.date(2020, 1, 1),
                       remaining_path: str | None = None, archive_path: str | None = None) -> DataFrame:
    """Delete orders placed before ``before`` and return the deleted rows for the archive."""
    orders = Tables(spark, base).read("sales_orders")
    ch = delete(orders, F.col("orderdate") < F.lit(before))
    save_table(ch.table, "sales_orders", remaining_path)
    save_table(ch.changes, "archived_orders", archive_path, append=True)
    return ch.changes.select("orderid", "orderdate", "empid", "custid")


ARCHIVE_OLD_ORDERS_SQL = "SELECT orderid, orderdate, empid, custid FROM sales_orders WHERE orderdate < DATE '2020-01-01'"


def delete_orders_of_country(spark: SparkSession, base: str, country: str = "USA",
                             remaining_path: str | None = None) -> DataFrame:
    """Delete orders whose customer is in ``country`` (DELETE ... FROM orders JOIN customers)."""
    t = Tables(spark, base)
    custs = t.read("customers", "custid", "country").where(F.col("country") == country)
    ch = delete_matching(t.read("sales_orders"), custs, ["custid"])
    save_table(ch.table, "sales_orders", remaining_path)
    return ch.changes.select("orderid", "custid")


DELETE_ORDERS_OF_COUNTRY_SQL = """
SELECT o.orderid, o.custid FROM sales_orders o
WHERE EXISTS (SELECT 1 FROM customers c WHERE c.custid = o.custid AND c.country = 'USA')
"""


def update_line_discount(spark: SparkSession, base: str, productid: int = 1, points: str = "0.050",
                         table_path: str | None = None) -> DataFrame:
    """Add ``points`` of discount to every line of one product; old and new values per line."""
    lines = Tables(spark, base).read("order_details")
    ch = update(lines, F.col("productid") == productid,
                {"discount": F.col("discount") + F.lit(points).cast("decimal(4,3)")}, ["orderid", "productid"])
    save_table(ch.table, "order_details", table_path)
    return ch.changes.select("orderid", "productid", "old_discount", "new_discount")


UPDATE_LINE_DISCOUNT_SQL = """
SELECT orderid, productid, discount AS old_discount, CAST(discount + 0.050 AS DECIMAL(4,3)) AS new_discount
FROM order_details WHERE productid = 1
"""


def update_orders_from_customers(spark: SparkSession, base: str, country: str = "UK",
                                 table_path: str | None = None) -> DataFrame:
    """Copy the customer's country, region and city into the ship-to columns of its orders."""
    t = Tables(spark, base)
    src = (t.read("customers", "custid", "country", "region", "city").where(F.col("country") == country)
           .select("custid", F.col("country").alias("shipcountry"), F.col("region").alias("shipregion"),
                   F.col("city").alias("shipcity")))
    ch = update_from(t.read("sales_orders"), src, ["custid"], ["shipcountry", "shipregion", "shipcity"], ["orderid"])
    save_table(ch.table, "sales_orders", table_path)
    return ch.changes.select("orderid", F.col("new_shipcountry").alias("shipcountry"),
                             F.col("new_shipregion").alias("shipregion"), F.col("new_shipcity").alias("shipcity"))


UPDATE_ORDERS_FROM_CUSTOMERS_SQL = """
SELECT o.orderid, c.country AS shipcountry, c.region AS shipregion, c.city AS shipcity
FROM sales_orders o JOIN customers c ON c.custid = o.custid WHERE c.country = 'UK'
"""


def _first_n_keys(orders: DataFrame, order, n: int) -> DataFrame:
    """Keys of the first n orders: a top-k, each task keeping only its best n rows."""
    return orders.orderBy(*[k.sort_col() for k in order]).limit(n).select("orderid")


def delete_oldest_orders(spark: SparkSession, base: str, n: int = 50,
                         remaining_path: str | None = None) -> DataFrame:
    """Delete the first n orders in (orderdate, orderid) order and return their keys."""
    orders = Tables(spark, base).read("sales_orders")
    ch = delete_matching(orders, _first_n_keys(orders, [Key("orderdate"), Key("orderid")], n), ["orderid"])
    save_table(ch.table, "sales_orders", remaining_path)
    return ch.changes.select("orderid", "orderdate")


DELETE_OLDEST_ORDERS_SQL = "SELECT orderid, orderdate FROM sales_orders ORDER BY orderdate, orderid LIMIT 50"


def update_latest_orders_freight(spark: SparkSession, base: str, n: int = 50, add: str = "10.0000",
                                 table_path: str | None = None) -> DataFrame:
    """Raise the freight of the n most recent orders; old and new freight per order."""
    orders = Tables(spark, base).read("sales_orders")
    keys = _first_n_keys(orders, [Key("orderdate", False), Key("orderid", False)], n).withColumn("_hit", F.lit(True))
    marked = orders.join(keys, "orderid", "left")
    ch = update(marked, F.col("_hit"), {"freight": F.col("freight") + F.lit(add).cast("decimal(19,4)")}, ["orderid"])
    save_table(ch.table.drop("_hit"), "sales_orders", table_path)
    return ch.changes.select("orderid", "old_freight", "new_freight")


UPDATE_LATEST_ORDERS_FREIGHT_SQL = """
SELECT orderid, freight AS old_freight, CAST(freight + 10 AS DECIMAL(19,4)) AS new_freight
FROM sales_orders ORDER BY orderdate DESC, orderid DESC LIMIT 50
"""


def store_price_rank(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Store each product's position by price (descending, then productid) as a column."""
    products = Tables(spark, base).read("products")
    ranked = global_row_number(products, [Key("unitprice", False), Key("productid")], "price_rank")
    return save_table(ranked, "products", table_path).select("productid", "price_rank")


STORE_PRICE_RANK_SQL = """
SELECT productid, ROW_NUMBER() OVER (ORDER BY unitprice DESC NULLS LAST, productid) AS price_rank FROM products
"""


def select_into(df: DataFrame, path: str) -> DataFrame:
    """SELECT ... INTO: create a table at ``path`` from a query; fails if it exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def select_into_orders_2024(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Create a new table of the 2024 orders' key columns; fail if the target exists."""
    orders = (Tables(spark, base).read("sales_orders", "orderid", "orderdate", "empid", "custid")
              .where(in_year("orderdate", 2024)))
    return select_into(orders, target or new_table_path(spark, "orders_2024"))


SELECT_INTO_ORDERS_2024_SQL = """
SELECT orderid, orderdate, empid, custid FROM sales_orders WHERE orderdate >= DATE '2024-01-01' AND orderdate < DATE '2025-01-01'
"""


def truncate_order_years(spark: SparkSession, base: str, years=(2019, 2020), path: str | None = None,
                         report_years=range(2019, 2025)) -> DataFrame:
    """Store orders partitioned by order year, empty the chosen year partitions, count what is left.

    The table is registered as an external table over ``path``; each chosen
    partition is emptied by a static-partition ``INSERT OVERWRITE`` of no rows
    (Spark refuses ``TRUNCATE`` on external tables), which replaces only that
    partition's folder; other years are not rewritten.
    """
    path = path or new_table_path(spark, "orders_by_year")
    orders = Tables(spark, base).read("sales_orders").withColumn("orderyear", F.year("orderdate"))
    orders.write.mode("errorifexists").partitionBy("orderyear").parquet(path)
    name = "orders_by_year_" + path.rstrip("/").rsplit("-", 1)[-1]
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        empty = spark.createDataFrame([], orders.drop("orderyear").schema)
        for y in years:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (orderyear = {int(y)}) SELECT * FROM {{empty}}",
                      empty=empty)
        counts = spark.table(name).groupBy("orderyear").agg(F.count(F.lit(1)).alias("rows_after")).collect()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    got = {r[0]: r[1] for r in counts}
    return spark.createDataFrame([(int(y), int(got.get(y, 0))) for y in report_years],
                                 "orderyear int, rows_after bigint")


TRUNCATE_ORDER_YEARS_SQL = """
SELECT CAST(y.i AS INTEGER) AS orderyear,
       CAST((SELECT COUNT(*) FROM sales_orders WHERE year(orderdate) = y.i AND y.i NOT IN (2019, 2020)) AS BIGINT) AS rows_after
FROM range(2019, 2025) AS y(i)
"""


def delete_customers_staged_without_name(spark: SparkSession, base: str,
                                         table_path: str | None = None) -> DataFrame:
    """Delete the customers whose latest staged row has no company name; return the deleted rows.

    A MERGE whose source is a filtered staging set and whose only clause is
    WHEN MATCHED THEN DELETE: no update, no insert.
    """
    t = Tables(spark, base)
    flagged = staged_customers(t).where(F.col("companyname").isNull())
    result = merge(t.read("customers"), flagged, ["custid"], CUSTOMER_COLS, when_matched="delete", insert=False,
                   check_source=False)
    save_table(result.table, "customers", table_path)
    return result.changes.select("custid", F.col("old_companyname").alias("companyname"))


DELETE_CUSTOMERS_STAGED_WITHOUT_NAME_SQL = STAGED_SOURCE_SQL + """
SELECT c.custid, c.companyname FROM customers c JOIN src s ON s.custid = c.custid WHERE s.companyname IS NULL
"""
