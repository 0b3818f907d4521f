"""Versioned product history built from the committed product change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.money import percent
from rowsmith.functions.sqltext import div_half_up
from rowsmith.operators import temporal
from rowsmith.operators.asof import as_of_join
from rowsmith.sources.tables import PRODUCT_COLUMNS, Tables
from rowsmith.session import cut_lineage, save_table

COLS = list(PRODUCT_COLUMNS)
OUT = ["productid", *COLS, "valid_from", "valid_to"]
PERIOD_A = dt.datetime(2021, 1, 1)
PERIOD_B = dt.datetime(2022, 1, 1)

VERSIONS_CTE = """
WITH d AS (SELECT DISTINCT * FROM product_changes),
l AS (SELECT * FROM d QUALIFY ROW_NUMBER() OVER (PARTITION BY productid, changed_at ORDER BY change_id DESC) = 1),
n AS (SELECT *, LEAD(changed_at) OVER (PARTITION BY productid ORDER BY changed_at) AS nxt FROM l),
v AS (SELECT productid, productname, supplierid, categoryid, unitprice, discontinued, changed_at AS valid_from,
             COALESCE(nxt, TIMESTAMP '9999-12-31 23:59:59') AS valid_to FROM n WHERE op <> 'delete')
"""


def product_versions(spark: SparkSession, base: str) -> DataFrame:
    log = Tables(spark, base).read("product_changes")
    return temporal.versions_from_log(log, "productid", COLS, "changed_at", "change_id", "op").select(*OUT)


def product_history_from_log(spark: SparkSession, base: str, path: str | None = None,
                             current_path: str | None = None, history_path: str | None = None) -> DataFrame:
    """All product versions with validity periods, written whole and on request also split in two.

    The tables are clustered by (productid, valid_from) within files so
    that point-in-time reads can skip row groups by their statistics.
    """
    sorted_v = lambda df: df.sortWithinPartitions("productid", "valid_from")
    versions = save_table(sorted_v(product_versions(spark, base)), "product_versions", path)
    if current_path:
        save_table(sorted_v(temporal.current(versions, keep_period=True)), "current_products", current_path)
    if history_path:
        save_table(sorted_v(temporal.history(versions)), "product_history", history_path)
    return versions


PRODUCT_HISTORY_FROM_LOG_SQL = VERSIONS_CTE + "SELECT * FROM v"


def product_states(spark: SparkSession, base: str, columns: list[str], times: dict[str, dt.datetime | None]) -> DataFrame:
    """Each product's ``columns`` at the named instants, from the log without building its history."""
    log = Tables(spark, base).read("product_changes")
    return temporal.images_at(log, "productid", columns, "changed_at", "change_id", "op", times)


def product_current(spark: SparkSession, base: str) -> DataFrame:
    """Current product rows, without period columns."""
    now = product_states(spark, base, COLS, {"now": None})
    return now.where(F.col("now").isNotNull()).select("productid", "now.*").drop(*temporal.PERIOD)


PRODUCT_CURRENT_SQL = VERSIONS_CTE + """
SELECT productid, productname, supplierid, categoryid, unitprice, discontinued FROM v
WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59'
"""


def product_closed_versions(spark: SparkSession, base: str) -> DataFrame:
    """Closed (historical) product versions."""
    return temporal.history(product_versions(spark, base))


PRODUCT_CLOSED_VERSIONS_SQL = VERSIONS_CTE + "SELECT * FROM v WHERE valid_to < TIMESTAMP '9999-12-31 23:59:59'"


def product_as_of(spark: SparkSession, base: str, t: dt.datetime = dt.datetime(2022, 6, 30, 12)) -> DataFrame:
    """Product state at one instant."""
    state = product_states(spark, base, COLS, {"then": t})
    return state.where(F.col("then").isNotNull()).select("productid", "then.*")


PRODUCT_AS_OF_SQL = VERSIONS_CTE + """
SELECT * FROM v WHERE valid_from <= TIMESTAMP '2022-06-30 12:00:00' AND valid_to > TIMESTAMP '2022-06-30 12:00:00'
"""


def product_from_to(spark: SparkSession, base: str, a: dt.datetime = PERIOD_A, b: dt.datetime = PERIOD_B) -> DataFrame:
    """Versions current at some moment of [a, b)."""
    return temporal.from_to(product_versions(spark, base), a, b)


PRODUCT_FROM_TO_SQL = VERSIONS_CTE + """
SELECT * FROM v WHERE valid_from < TIMESTAMP '2022-01-01 00:00:00' AND valid_to > TIMESTAMP '2021-01-01 00:00:00'
"""


def product_between(spark: SparkSession, base: str, a: dt.datetime = PERIOD_A, b: dt.datetime = PERIOD_B) -> DataFrame:
    """Versions current at some moment of [a, b]."""
    return temporal.between(product_versions(spark, base), a, b)


PRODUCT_BETWEEN_SQL = VERSIONS_CTE + """
SELECT * FROM v WHERE valid_from <= TIMESTAMP '2022-01-01 00:00:00' AND valid_to > TIMESTAMP '2021-01-01 00:00:00'
"""


def product_contained_in(spark: SparkSession, base: str, a: dt.datetime = PERIOD_A,
                         b: dt.datetime = PERIOD_B) -> DataFrame:
    """Versions that began and ended inside [a, b]."""
    return temporal.contained_in(product_versions(spark, base), a, b)


PRODUCT_CONTAINED_IN_SQL = VERSIONS_CTE + """
SELECT * FROM v WHERE valid_from >= TIMESTAMP '2021-01-01 00:00:00' AND valid_to <= TIMESTAMP '2022-01-01 00:00:00'
"""


def product_price_compare(spark: SparkSession, base: str, t1: dt.datetime = dt.datetime(2021, 1, 1),
                          t2: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Products dearer at t2 than at t1, with the percentage increase; one pass gives both states."""
    states = product_states(spark, base, ["unitprice"], {"t1": t1, "t2": t2})
    j = states.select("productid", F.col("t1.unitprice").alias("old_price"), F.col("t2.unitprice").alias("new_price")) \
        .where((F.col("old_price") > 0) & (F.col("new_price") > F.col("old_price")))
    pct = F.round(F.lit(100) * (F.col("new_price") - F.col("old_price")) / F.col("old_price"), 2)
    return j.select("productid", "old_price", "new_price", pct.cast("decimal(10,2)").alias("pct_increase"))


def _pct_sql():
    return div_half_up("100 * (n.unitprice - o.unitprice)", "o.unitprice", 2, 4, 4, "DECIMAL(10,2)")


PRODUCT_PRICE_COMPARE_SQL = VERSIONS_CTE + f"""
, o AS (SELECT * FROM v WHERE valid_from <= TIMESTAMP '2021-01-01' AND valid_to > TIMESTAMP '2021-01-01'),
t2 AS (SELECT * FROM v WHERE valid_from <= TIMESTAMP '2024-01-01' AND valid_to > TIMESTAMP '2024-01-01')
SELECT o.productid, o.unitprice AS old_price, n.unitprice AS new_price, {_pct_sql()} AS pct_increase
FROM o JOIN t2 n ON n.productid = o.productid WHERE o.unitprice > 0 AND n.unitprice > o.unitprice
"""


def product_versions_local_time(spark: SparkSession, base: str, zone: str = "America/Los_Angeles") -> DataFrame:
    """Each version's period as wall-clock time in a business zone; the open end untouched."""
    local = temporal.to_local(product_versions(spark, base), zone)
    return local.select("productid", "valid_from", "valid_from_local", "valid_to_local", "offset_minutes")


_LOCAL = "timezone('America/Los_Angeles', timezone('UTC', {c}))"
PRODUCT_VERSIONS_LOCAL_TIME_SQL = VERSIONS_CTE + f"""
SELECT productid, valid_from, {_LOCAL.format(c="valid_from")} AS valid_from_local,
       CASE WHEN valid_to = TIMESTAMP '9999-12-31 23:59:59' THEN valid_to ELSE {_LOCAL.format(c="valid_to")} END
         AS valid_to_local,
       CAST(date_diff('minute', valid_from, {_LOCAL.format(c="valid_from")}) AS INTEGER) AS offset_minutes
FROM v
"""

VERSIONING_START = dt.datetime(2025, 1, 1)


def enable_product_versioning(spark: SparkSession, base: str, at: dt.datetime = VERSIONING_START,
                              path: str | None = None) -> DataFrame:
    """Products as open versions from ``at``, with a new launchdate column defaulting to 1900-01-01."""
    products = Tables(spark, base).read("products", "productid", *COLS)
    versioned = temporal.enable(products, at, {"launchdate": F.lit(dt.date(1900, 1, 1))})
    return save_table(versioned, "product_versions", path)


ENABLE_PRODUCT_VERSIONING_SQL = """
SELECT productid, productname, supplierid, categoryid, unitprice, discontinued, DATE '1900-01-01' AS launchdate,
       TIMESTAMP '2025-01-01 00:00:00' AS valid_from, TIMESTAMP '9999-12-31 23:59:59' AS valid_to FROM products
"""


def versioned_price_rise(spark: SparkSession, base: str, at: dt.datetime = dt.datetime(2025, 2, 1),
                         categoryid: int = 1, factor: str = "1.05") -> DataFrame:
    """One update batch on the versioned products: category prices up 5% from ``at``."""
    versions = enable_product_versioning(spark, base).drop("launchdate")
    updates = (versions.where((F.col("categoryid") == categoryid) & (F.col("valid_to") == temporal.open_end()))
               .select("productid", F.round(F.col("unitprice") * F.lit(factor).cast("decimal(10,4)"), 4)
                       .alias("unitprice")))
    return temporal.apply_updates(versions, "productid", updates, at)


VERSIONED_PRICE_RISE_SQL = """
SELECT productid, productname, supplierid, categoryid, unitprice, discontinued, TIMESTAMP '2025-01-01 00:00:00' AS valid_from,
       CASE WHEN categoryid = 1 THEN TIMESTAMP '2025-02-01 00:00:00' ELSE TIMESTAMP '9999-12-31 23:59:59' END AS valid_to
FROM products
UNION ALL
SELECT productid, productname, supplierid, categoryid, CAST(ROUND(unitprice * 1.05, 4) AS DECIMAL(19,4)), discontinued,
       TIMESTAMP '2025-02-01 00:00:00', TIMESTAMP '9999-12-31 23:59:59'
FROM products WHERE categoryid = 1
"""


def versioned_customer_upsert(spark: SparkSession, base: str, start: dt.datetime = VERSIONING_START,
                              at: dt.datetime = dt.datetime(2025, 4, 1)) -> DataFrame:
    """The staging upsert recorded in a versioned customer table.

    Customers start as open versions from ``start``; the merge's change rows
    (only customers whose values really differ, plus new customers) are
    applied at ``at``: a changed customer's version closes and a new one opens,
    a new customer opens its first version, unchanged customers keep theirs.
    """
    from rowsmith.operators.modify import merge
    from rowsmith.plans.maintenance import CUSTOMER_COLS, staged_customers

    t = Tables(spark, base)
    customers = t.read("customers", "custid", *CUSTOMER_COLS)
    changes = merge(customers, staged_customers(t), ["custid"], CUSTOMER_COLS, when_matched="changed",
                    check_source=False).changes
    return temporal.apply_changes(temporal.enable(customers, start), "custid", changes, at)


def _versioned_upsert_sql() -> str:
    from rowsmith.plans.maintenance import CUSTOMER_COLS, STAGED_SOURCE_SQL

    cols = ", ".join(CUSTOMER_COLS)
    differs = " OR ".join(f"c.{col} IS DISTINCT FROM s.{col}" for col in CUSTOMER_COLS)
    return STAGED_SOURCE_SQL + f""",
d AS (SELECT s.*, c.custid AS old_id FROM src s LEFT JOIN customers c ON c.custid = s.custid
      WHERE c.custid IS NULL OR {differs})
SELECT c.custid, {", ".join("c." + x for x in CUSTOMER_COLS)}, TIMESTAMP '2025-01-01 00:00:00' AS valid_from,
       CASE WHEN c.custid IN (SELECT custid FROM d) THEN TIMESTAMP '2025-04-01 00:00:00'
            ELSE TIMESTAMP '9999-12-31 23:59:59' END AS valid_to
FROM customers c
UNION ALL
SELECT custid, {cols}, TIMESTAMP '2025-04-01 00:00:00', TIMESTAMP '9999-12-31 23:59:59' FROM d
"""


VERSIONED_CUSTOMER_UPSERT_SQL = _versioned_upsert_sql()


def order_line_list_prices(spark: SparkSession, base: str) -> DataFrame:
    """Every order line beside the product's list price on the order date, and the charged price's departure from it.

    Lines without an order are left out; a product that did not exist on that
    day, or had no price, gives a null list price.
    """
    t = Tables(spark, base)
    lines = t.read("order_details", "orderid", "productid", "qty", "unitprice") \
        .join(t.read("sales_orders", "orderid", "orderdate"), "orderid")
    log = t.read("product_changes", "productid", "changed_at", "change_id", "unitprice", "op")
    prices = log.withColumn("unitprice", F.when(F.col("op") != "delete", F.col("unitprice")))
    priced = as_of_join(lines, prices, "productid", "orderdate", "changed_at", "change_id", {"list_price": "unitprice"})
    diff = percent(F.col("unitprice") - F.col("list_price"), F.col("list_price"), "decimal(10,2)")
    return priced.select("orderid", "productid", "orderdate", "qty", "unitprice", "list_price",
                         F.when(F.col("list_price") > 0, diff).alias("pct_diff"))


_PRICE_DIFF = div_half_up("100 * (d.unitprice - v.unitprice)", "v.unitprice", 2, 4, 4, "DECIMAL(10,2)", try_cast=True)
ORDER_LINE_LIST_PRICES_SQL = VERSIONS_CTE + f"""
SELECT d.orderid, d.productid, o.orderdate, d.qty, d.unitprice, v.unitprice AS list_price,
       CASE WHEN v.unitprice > 0 THEN {_PRICE_DIFF} END AS pct_diff
FROM order_details d JOIN sales_orders o ON o.orderid = d.orderid
LEFT JOIN v ON v.productid = d.productid AND v.valid_from <= o.orderdate AND v.valid_to > o.orderdate
"""


RESTORE_TO = dt.datetime(2022, 6, 30, 12)


def restore_products_as_of(spark: SparkSession, base: str, t: dt.datetime = RESTORE_TO,
                           path: str | None = None) -> DataFrame:
    """Bring the versioned products back to their state at ``t`` and return the changes this takes.

    The restore is one more batch of changes, a second after the last logged
    one: it closes versions and opens others, and every earlier version stays.
    """
    versions = product_versions(spark, base)
    last = Tables(spark, base).read("product_changes", "changed_at").agg(F.max("changed_at")).first()[0]
    changes = cut_lineage(temporal.changes_back_to(versions, "productid", t))
    if last is not None:
        versions = temporal.apply_changes(versions, "productid", changes, last + dt.timedelta(seconds=1))
    save_table(versions.sortWithinPartitions("productid", "valid_from"), "product_versions", path)
    return changes.select("productid", "action", *[F.col("new_" + c).alias(c) for c in COLS])


RESTORE_PRODUCTS_AS_OF_SQL = VERSIONS_CTE + """,
a AS (SELECT * FROM v WHERE valid_from <= TIMESTAMP '2022-06-30 12:00:00' AND valid_to > TIMESTAMP '2022-06-30 12:00:00'),
c AS (SELECT * FROM v WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59')
SELECT COALESCE(a.productid, c.productid) AS productid,
       CASE WHEN c.productid IS NULL THEN 'INSERT' WHEN a.productid IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action,
       a.productname, a.supplierid, a.categoryid, a.unitprice, a.discontinued
FROM a FULL JOIN c ON c.productid = a.productid
WHERE a.productid IS NULL OR c.productid IS NULL
   OR a.productname IS DISTINCT FROM c.productname OR a.supplierid IS DISTINCT FROM c.supplierid
   OR a.categoryid IS DISTINCT FROM c.categoryid OR a.unitprice IS DISTINCT FROM c.unitprice
   OR a.discontinued IS DISTINCT FROM c.discontinued
"""


def evolve_product_history(spark: SparkSession, base: str, current_path: str | None = None,
                           history_path: str | None = None) -> DataFrame:
    """Add launchdate (1900-01-01) to all product versions and drop discontinued; returns all versions.

    Current rows and closed ones are written as two tables with the same columns.
    """
    evolved = temporal.evolve(product_versions(spark, base), {"launchdate": F.lit(dt.date(1900, 1, 1))}, ("discontinued",))
    now = save_table(temporal.current(evolved, keep_period=True), "current_products", current_path)
    return now.unionByName(save_table(temporal.history(evolved), "product_history", history_path))


EVOLVE_PRODUCT_HISTORY_SQL = VERSIONS_CTE + """
SELECT productid, productname, supplierid, categoryid, unitprice, DATE '1900-01-01' AS launchdate, valid_from, valid_to FROM v
"""
