"""Loading landed order files into the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources import order_files
from rowsmith.sources.tables import Tables
from rowsmith.session import new_table_path, save_table

LOADED_ORDERS_CTE = r"""
WITH f AS (SELECT file_name, MIN(arrived_at) AS a FROM order_loads GROUP BY 1),
l AS (SELECT o.*, regexp_replace(o.line, '\r$', '') AS t
      FROM order_loads o JOIN f ON f.file_name = o.file_name AND f.a = o.arrived_at),
c AS (SELECT * FROM l WHERE t <> 'orderid,orderdate,empid,custid' AND NOT regexp_full_match(t, '[ \t]*')),
p AS (SELECT *, string_split(t, ',') AS fs FROM c),
q AS (SELECT *, trim(fs[1]) AS f1, trim(fs[2]) AS f2, trim(fs[3]) AS f3, trim(fs[4]) AS f4 FROM p),
r AS (SELECT *, CASE
        WHEN len(fs) <> 4 THEN 'fields'
        WHEN NOT regexp_full_match(f1, '[0-9]+') OR TRY_CAST(f1 AS BIGINT) IS NULL THEN 'orderid'
        WHEN NOT regexp_full_match(f2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(f2 AS DATE) IS NULL THEN 'orderdate'
        WHEN NOT regexp_full_match(f3, '[0-9]+') OR TRY_CAST(f3 AS BIGINT) IS NULL THEN 'empid'
        WHEN f4 <> '' AND (NOT regexp_full_match(f4, '[0-9]+') OR TRY_CAST(f4 AS BIGINT) IS NULL) THEN 'custid'
        WHEN TRY_CAST(f1 AS BIGINT) IN (SELECT orderid FROM sales_orders) THEN 'exists' END AS reason
      FROM q),
acc AS (SELECT CAST(f1 AS BIGINT) AS orderid, CAST(f2 AS DATE) AS orderdate, CAST(f3 AS BIGINT) AS empid,
               TRY_CAST(NULLIF(f4, '') AS BIGINT) AS custid, file_name, line_no, arrived_at
        FROM r WHERE reason IS NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY CAST(f1 AS BIGINT)
                                   ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1)
"""


def accepted_orders(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    accepted, _ = order_files.load(t.read("order_loads"), t.read("sales_orders", "orderid"))
    return accepted


def load_order_files(spark: SparkSession, base: str, orders_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Typed order rows from the landed files, one per order id.

    Rejected lines are appended to the quarantine table and accepted rows to
    the order table, both from one checkpointed parse.
    """
    t = Tables(spark, base)
    accepted, rejected = order_files.load(t.read("order_loads"), t.read("sales_orders", "orderid"), once=True)
    save_table(rejected, "rejected_order_lines", quarantine_path, append=True)
    save_table(as_orders(accepted, t.read("sales_orders").schema), "loaded_orders", orders_path, append=True)
    return accepted.drop("arrived_at")


LOAD_ORDER_FILES_SQL = LOADED_ORDERS_CTE + "SELECT orderid, orderdate, empid, custid, file_name, line_no FROM acc"


def reject_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Landed lines the load rejects, each with the first check it fails."""
    t = Tables(spark, base)
    _, rejected = order_files.load(t.read("order_loads"), t.read("sales_orders", "orderid"))
    return rejected


REJECT_ORDER_LINES_SQL = LOADED_ORDERS_CTE + "SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL"


def as_orders(accepted: DataFrame, schema) -> DataFrame:
    """Accepted records as full order rows: freight defaults to 0, other missing columns NULL."""
    given = {"orderid", "custid", "empid", "orderdate"}
    cols = []
    for field in schema.fields:
        if field.name in given:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "freight":
            cols.append(F.lit(0).cast(field.dataType).alias("freight"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return accepted.select(*cols)


def append_loaded_orders(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """A copy of the order table to which the accepted loaded orders are appended."""
    orders = Tables(spark, base).read("sales_orders")
    path = path or new_table_path(spark, "sales_orders")
    save_table(orders, "sales_orders", path)
    return save_table(as_orders(accepted_orders(spark, base), orders.schema), "sales_orders", path, append=True)


APPEND_LOADED_ORDERS_SQL = LOADED_ORDERS_CTE + """
SELECT orderid, custid, empid, orderdate, requireddate, shippeddate, shipperid, freight, shipname, shipaddress,
       shipcity, shipregion, shippostalcode, shipcountry FROM sales_orders
UNION ALL
SELECT orderid, custid, empid, orderdate, NULL, NULL, NULL, CAST(0 AS DECIMAL(19,4)), NULL, NULL, NULL, NULL, NULL, NULL
FROM acc
"""


def order_load_balance(spark: SparkSession, base: str, orders_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Run the order load and account for every line of every landed file.

    Accepted orders are appended to a copy of the order table, or to the one at
    ``orders_path``; rejected lines go to the quarantine table with their reasons.
    """
    t = Tables(spark, base)
    orders = t.read("sales_orders")
    accepted, rejected, balance = order_files.load_with_balance(t.read("order_loads"), orders.select("orderid"))
    if orders_path is None:
        orders_path = new_table_path(spark, "sales_orders")
        save_table(orders, "sales_orders", orders_path)
    save_table(as_orders(accepted, orders.schema), "sales_orders", orders_path, append=True)
    save_table(rejected, "rejected_order_lines", quarantine_path, append=True)
    return balance


ORDER_LOAD_BALANCE_SQL = LOADED_ORDERS_CTE + """,
n AS (SELECT file_name, COUNT(*) AS n_lines FROM l GROUP BY 1),
s AS (SELECT file_name, COUNT(*) AS skipped FROM l
      WHERE t = 'orderid,orderdate,empid,custid' OR regexp_full_match(t, '[ \t]*') GROUP BY 1),
a AS (SELECT file_name, COUNT(*) AS accepted FROM acc GROUP BY 1),
w AS (SELECT r.file_name, COUNT(*) AS superseded FROM r LEFT JOIN acc ON acc.file_name = r.file_name AND acc.line_no = r.line_no
      WHERE r.reason IS NULL AND acc.line_no IS NULL GROUP BY 1),
x AS (SELECT file_name, COUNT(*) AS rejected FROM r WHERE reason IS NOT NULL GROUP BY 1)
SELECT n.file_name, n_lines, COALESCE(skipped, 0) AS skipped, COALESCE(accepted, 0) AS accepted,
       COALESCE(superseded, 0) AS superseded, COALESCE(rejected, 0) AS rejected
FROM n LEFT JOIN s USING (file_name) LEFT JOIN a USING (file_name) LEFT JOIN w USING (file_name) LEFT JOIN x USING (file_name)
"""
