"""Window queries over order values: shares, ranks, neighbours, running totals.

Per-customer windows are the risky ones at scale, because a busy customer's
orders would all land in one task.  Group totals are therefore aggregates
joined back (combined map-side), and ranks, row numbers and neighbours use the
skew-safe operators of :mod:`rowsmith.operators.ordering`.  Whole-table
orderings never use a window without ``PARTITION BY``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.money import PERCENT, line_value, percent, round_to
from rowsmith.functions.sqltext import div_half_up
from rowsmith.operators.ordering import (Key, global_neighbours, global_ranks, global_row_number, ntile_in_group,
                                         ntile_of, page, partitioned_ranks, partitioned_row_number,
                                         partitioned_shift)
from rowsmith.plans.common import ORDER_VALUES_CTE, order_lines_with_orders, order_values
from rowsmith.session import cut_lineage
from rowsmith.sources.tables import Tables

PCT = lambda num, den: div_half_up(num, den, 2, 2, 2, "DECIMAL(5,2)", try_cast=True)


def _null_safe_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    return left.join(right, left[on].eqNullSafe(right[on])).drop(right[on])


def order_value_share(spark: SparkSession, base: str) -> DataFrame:
    """Each order's value and its percentage of its customer's total value."""
    vals = order_values(Tables(spark, base), keep_null_custid=False)
    totals = vals.groupBy("custid").agg(F.sum("val").alias("_custsum"))
    return (vals.join(totals, "custid")
            .select("orderid", "custid", "val", percent(F.col("val"), F.col("_custsum")).alias("pctcust")))


ORDER_VALUE_SHARE_SQL = f"""
WITH v AS ({ORDER_VALUES_CTE}),
c AS (SELECT custid, SUM(val) AS s FROM v WHERE custid IS NOT NULL GROUP BY custid)
SELECT v.orderid, v.custid, v.val, {PCT("100 * v.val", "c.s")} AS pctcust
FROM v JOIN c ON c.custid = v.custid
"""


def order_value_ranks(spark: SparkSession, base: str, tiles: int = 10) -> DataFrame:
    """All orders ranked by value: row number, rank, dense rank and NTILE.

    The row number comes from the range-partitioned ordering; rank and dense
    rank from distinct values with counts; the tile is arithmetic on the row
    number and the row count, so no step holds all orders in one task.
    """
    vals = order_values(Tables(spark, base)).select("orderid", "custid", "val")
    numbered = global_row_number(vals, ["val", "orderid"], "rownum")
    n = numbered.count()
    ranked = global_ranks(numbered, ["val"], "rnk", "drnk")
    return ranked.select("orderid", "custid", "val", "rownum", "rnk", "drnk",
                         ntile_of(F.col("rownum"), n, tiles).alias("tile"))


ORDER_VALUE_RANKS_SQL = f"""
WITH v AS ({ORDER_VALUES_CTE})
SELECT orderid, custid, val,
       CAST(ROW_NUMBER() OVER (ORDER BY val, orderid) AS BIGINT) AS rownum,
       CAST(RANK() OVER (ORDER BY val) AS BIGINT) AS rnk,
       CAST(DENSE_RANK() OVER (ORDER BY val) AS BIGINT) AS drnk,
       CAST(NTILE(10) OVER (ORDER BY val, orderid) AS INTEGER) AS tile
FROM v
"""


def order_value_rank_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's orders ranked by value descending, with and without gaps."""
    vals = order_values(Tables(spark, base), keep_null_custid=False).select("custid", "orderid", "val")
    return partitioned_ranks(vals, ["custid"], [Key("val", False)], "rnk", "drnk") \
        .select("custid", "orderid", "val", "rnk", "drnk")


ORDER_VALUE_RANK_PER_CUSTOMER_SQL = f"""
WITH v AS ({ORDER_VALUES_CTE})
SELECT custid, orderid, val,
       CAST(RANK() OVER (PARTITION BY custid ORDER BY val DESC) AS BIGINT) AS rnk,
       CAST(DENSE_RANK() OVER (PARTITION BY custid ORDER BY val DESC) AS BIGINT) AS drnk
FROM v WHERE custid IS NOT NULL
"""


def order_value_lag_lead(spark: SparkSession, base: str) -> DataFrame:
    """Each order's value beside the customer's previous and next order value."""
    vals = order_values(Tables(spark, base), keep_null_custid=False).select("custid", "orderid", "orderdate", "val")
    shifted = partitioned_shift(vals, ["custid"], ["orderdate", "orderid"], ["val"])
    return shifted.select("custid", "orderid", "orderdate", "val",
                          F.col("prev_val").alias("prevval"), F.col("next_val").alias("nextval"),
                          (F.col("val") - F.col("prev_val")).cast("decimal(13,2)").alias("diffprev"),
                          (F.col("val") - F.col("next_val")).cast("decimal(13,2)").alias("diffnext"))


ORDER_VALUE_LAG_LEAD_SQL = f"""
WITH v AS ({ORDER_VALUES_CTE}),
w AS (SELECT custid, orderid, orderdate, val,
             LAG(val) OVER (PARTITION BY custid ORDER BY orderdate, orderid) AS prevval,
             LEAD(val) OVER (PARTITION BY custid ORDER BY orderdate, orderid) AS nextval
      FROM v WHERE custid IS NOT NULL)
SELECT custid, orderid, orderdate, val, prevval, nextval,
       CAST(val - prevval AS DECIMAL(13,2)) AS diffprev, CAST(val - nextval AS DECIMAL(13,2)) AS diffnext
FROM w
"""


def customer_first_last_value(spark: SparkSession, base: str) -> DataFrame:
    """Each order beside the values of its customer's first and last orders.

    FIRST_VALUE / LAST_VALUE over a whole partition equal MIN_BY / MAX_BY per
    customer, an aggregate that Spark combines map-side before the shuffle.
    """
    vals = order_values(Tables(spark, base), keep_null_custid=False).select("custid", "orderid", "orderdate", "val")
    pos = F.struct("orderdate", "orderid")
    ends = vals.groupBy("custid").agg(F.min_by("val", pos).alias("firstval"), F.max_by("val", pos).alias("lastval"))
    return vals.join(ends, "custid").select("custid", "orderid", "val", "firstval", "lastval")


CUSTOMER_FIRST_LAST_VALUE_SQL = f"""
WITH v AS ({ORDER_VALUES_CTE})
SELECT custid, orderid, val,
       FIRST_VALUE(val) OVER (PARTITION BY custid ORDER BY orderdate, orderid
                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS firstval,
       LAST_VALUE(val) OVER (PARTITION BY custid ORDER BY orderdate, orderid
                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS lastval
FROM v WHERE custid IS NOT NULL
"""


def employee_running_value(spark: SparkSession, base: str) -> DataFrame:
    """Monthly order value per employee with a running total over the months.

    Orders are first summed per (employee, month), so the window sees one row
    per month of an employee however many orders that employee took.
    """
    vals = order_values(Tables(spark, base))
    monthly = (vals.groupBy("empid", F.trunc("orderdate", "month").alias("ordermonth"))
               .agg(F.sum("val").cast("decimal(22,2)").alias("val")))
    w = Window.partitionBy("empid").orderBy("ordermonth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("runval", F.sum("val").over(w).cast("decimal(22,2)"))


EMPLOYEE_RUNNING_VALUE_SQL = f"""
WITH v AS ({ORDER_VALUES_CTE}),
m AS (SELECT empid, CAST(date_trunc('month', orderdate) AS DATE) AS ordermonth, CAST(SUM(val) AS DECIMAL(22,2)) AS val
      FROM v GROUP BY 1, 2)
SELECT empid, ordermonth, val,
       CAST(SUM(val) OVER (PARTITION BY empid ORDER BY ordermonth ROWS UNBOUNDED PRECEDING) AS DECIMAL(22,2)) AS runval
FROM m
"""


def order_value_percent_of_total(spark: SparkSession, base: str) -> DataFrame:
    """Each order's value beside the grand and customer totals and its share of each.

    The order values are computed once.  Customer totals are joined back, with
    NULL custid forming one group, and add up to the grand total.
    """
    vals = cut_lineage(order_values(Tables(spark, base)).select("orderid", "custid", "val"))
    cust = vals.groupBy("custid").agg(F.sum("val").cast("decimal(22,2)").alias("custval"))
    total = cust.select(F.sum("custval").cast("decimal(22,2)")).scalar()
    out = _null_safe_join(vals, cust, "custid").withColumn("totalval", total)
    return out.select("orderid", "custid", "val", "totalval", "custval",
                      percent(F.col("val"), F.col("totalval")).alias("pcttotal"),
                      percent(F.col("val"), F.col("custval")).alias("pctcust"))


ORDER_VALUE_PERCENT_OF_TOTAL_SQL = f"""
WITH v AS ({ORDER_VALUES_CTE}),
w AS (SELECT orderid, custid, val,
             CAST(SUM(val) OVER () AS DECIMAL(22,2)) AS totalval,
             CAST(SUM(val) OVER (PARTITION BY custid) AS DECIMAL(22,2)) AS custval FROM v)
SELECT orderid, custid, val, totalval, custval,
       {PCT("100 * val", "totalval")} AS pcttotal, {PCT("100 * val", "custval")} AS pctcust
FROM w
"""


def distinct_values_numbered(spark: SparkSession, base: str) -> DataFrame:
    """The distinct order values numbered in ascending order (DISTINCT before ROW_NUMBER)."""
    vals = order_values(Tables(spark, base)).select("val").distinct()
    return global_row_number(vals, ["val"], "rownum")


DISTINCT_VALUES_NUMBERED_SQL = f"""
WITH v AS ({ORDER_VALUES_CTE})
SELECT val, CAST(ROW_NUMBER() OVER (ORDER BY val) AS BIGINT) AS rownum FROM (SELECT DISTINCT val FROM v)
"""


def category_sales_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sales per category with the category's share of the month and its rank.

    Line values are summed per (month, product) before joining products, so
    the best-selling product's many lines become one row per month before the
    product join.
    """
    t = Tables(spark, base)
    lines = t.read("order_details", "orderid", "productid", "qty", "unitprice", "discount")
    orders = t.read("sales_orders", "orderid", "orderdate")
    per_product = (lines.join(orders, "orderid")
                   .groupBy(F.trunc("orderdate", "month").alias("ordermonth"), "productid")
                   .agg(F.sum(line_value()).alias("_raw")))
    cats = t.read("categories", "categoryid", "categoryname")
    sales = (per_product.join(t.read("products", "productid", "categoryid"), "productid")
             .join(cats, "categoryid")
             .groupBy("ordermonth", "categoryname")
             .agg(round_to(F.sum("_raw"), 2, "decimal(38,2)").alias("sales")))
    month = sales.groupBy("ordermonth").agg(F.sum("sales").alias("_monthsales"))
    w = Window.partitionBy("ordermonth").orderBy(F.col("sales").desc())
    return (sales.join(month, "ordermonth")
            .select("ordermonth", "categoryname", "sales",
                    percent(F.col("sales"), F.col("_monthsales")).alias("share"),
                    F.rank().over(w).alias("rnk")))


CATEGORY_SALES_BY_MONTH_SQL = f"""
WITH s AS (
  SELECT CAST(date_trunc('month', o.orderdate) AS DATE) AS ordermonth, c.categoryname,
         CAST(ROUND(SUM(d.qty * d.unitprice * (1 - d.discount)), 2) AS DECIMAL(38,2)) AS sales
  FROM order_details d JOIN sales_orders o ON o.orderid = d.orderid
  JOIN products p ON p.productid = d.productid JOIN categories c ON c.categoryid = p.categoryid
  GROUP BY 1, 2),
m AS (SELECT ordermonth, SUM(sales) AS ms FROM s GROUP BY 1)
SELECT s.ordermonth, s.categoryname, s.sales, {PCT("100 * s.sales", "m.ms")} AS share,
       CAST(RANK() OVER (PARTITION BY s.ordermonth ORDER BY s.sales DESC) AS INTEGER) AS rnk
FROM s JOIN m ON m.ordermonth = s.ordermonth
"""


def running_qty_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Quantity per order year with a running total over the years.

    The window runs over the yearly aggregate (one row per year present), so
    its single partition holds a handful of rows whatever the table's size.
    """
    lines = order_lines_with_orders(Tables(spark, base))
    yearly = lines.groupBy(F.year("orderdate").alias("orderyear")).agg(F.sum("qty").cast("bigint").alias("qty"))
    w = Window.orderBy("orderyear").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.withColumn("runqty", F.sum("qty").over(w).cast("bigint"))


RUNNING_QTY_BY_YEAR_SQL = """
WITH y AS (SELECT CAST(year(o.orderdate) AS INTEGER) AS orderyear, CAST(SUM(d.qty) AS BIGINT) AS qty
           FROM order_details d JOIN sales_orders o ON o.orderid = d.orderid GROUP BY 1)
SELECT orderyear, qty, CAST((SELECT SUM(qty) FROM y y2 WHERE y2.orderyear <= y.orderyear) AS BIGINT) AS runqty FROM y
"""


def days_since_previous_order(spark: SparkSession, base: str) -> DataFrame:
    """Days since the same customer's previous order by (orderdate, orderid)."""
    orders = (Tables(spark, base).read("sales_orders", "custid", "orderid", "orderdate")
              .where(F.col("custid").isNotNull()))
    shifted = partitioned_shift(orders, ["custid"], ["orderdate", "orderid"], ["orderdate"])
    return shifted.select("custid", "orderid", "orderdate",
                          F.datediff("orderdate", "prev_orderdate").cast("int").alias("diff"))


DAYS_SINCE_PREVIOUS_ORDER_SQL = """
SELECT custid, orderid, orderdate,
       CAST(orderdate - LAG(orderdate) OVER (PARTITION BY custid ORDER BY orderdate, orderid) AS INTEGER) AS diff
FROM sales_orders WHERE custid IS NOT NULL
"""


def neighbour_order_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each order's next smaller and next larger order id."""
    ids = Tables(spark, base).read("sales_orders", "orderid")
    return global_neighbours(ids, "orderid", "prevorderid", "nextorderid")


NEIGHBOUR_ORDER_IDS_SQL = """
SELECT orderid, LAG(orderid) OVER (ORDER BY orderid) AS prevorderid, LEAD(orderid) OVER (ORDER BY orderid) AS nextorderid
FROM sales_orders
"""


def order_id_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Ranges of integers missing between the smallest and largest order id.

    Each id is paired with the next larger id; a difference above one is a gap.
    This lists runs, not single missing numbers, so the output stays small
    even when the key space is sparse.
    """
    ids = Tables(spark, base).read("sales_orders", "orderid").distinct()
    nb = global_neighbours(ids, "orderid", "_prev", "_next")
    return (nb.where(F.col("_next") - F.col("orderid") > 1)
            .select((F.col("orderid") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"),
                    (F.col("_next") - F.col("orderid") - 1).alias("n_missing")))


ORDER_ID_GAPS_SQL = """
WITH n AS (SELECT orderid, LEAD(orderid) OVER (ORDER BY orderid) AS nxt FROM (SELECT DISTINCT orderid FROM sales_orders))
SELECT orderid + 1 AS gap_start, nxt - 1 AS gap_end, nxt - orderid - 1 AS n_missing FROM n WHERE nxt - orderid > 1
"""


def customer_growth_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ordering customers per year and the change from the calendar year before."""
    orders = Tables(spark, base).read("sales_orders", "custid", "orderdate")
    cur = (orders.groupBy(F.year("orderdate").alias("orderyear"))
           .agg(F.count_distinct("custid").cast("bigint").alias("numcusts")))
    prv = cur.select((F.col("orderyear") + 1).alias("orderyear"), F.col("numcusts").alias("prevnumcusts"))
    return (cur.join(prv, "orderyear", "left")
            .select("orderyear", "numcusts", "prevnumcusts",
                    (F.col("numcusts") - F.col("prevnumcusts")).alias("growth")))


CUSTOMER_GROWTH_BY_YEAR_SQL = """
WITH c AS (SELECT CAST(year(orderdate) AS INTEGER) AS orderyear, CAST(COUNT(DISTINCT custid) AS BIGINT) AS numcusts
           FROM sales_orders GROUP BY 1)
SELECT cur.orderyear, cur.numcusts, prv.numcusts AS prevnumcusts, cur.numcusts - prv.numcusts AS growth
FROM c cur LEFT JOIN c prv ON cur.orderyear = prv.orderyear + 1
"""


def order_page(spark: SparkSession, base: str, page_no: int = 2, page_size: int = 10) -> DataFrame:
    """One page of orders in (orderdate, orderid) order, with row numbers."""
    orders = Tables(spark, base).read("sales_orders", "orderid", "orderdate", "custid", "empid")
    out = page(orders, ["orderdate", "orderid"], (page_no - 1) * page_size, page_size, "rownum")
    return out.select("rownum", "orderid", "orderdate", "custid", "empid")


ORDER_PAGE_SQL = """
SELECT * FROM (SELECT CAST(ROW_NUMBER() OVER (ORDER BY orderdate, orderid) AS BIGINT) AS rownum,
                      orderid, orderdate, custid, empid FROM sales_orders) WHERE rownum BETWEEN 11 AND 20
"""


def order_value_quartiles_per_customer(spark: SparkSession, base: str, tiles: int = 4) -> DataFrame:
    """Each customer's orders split into value quartiles (NTILE within the customer).

    Row numbers come from the skew-safe per-key numbering and group sizes from
    an aggregate joined back, so a customer with a huge order count is never
    one window partition.
    """
    vals = order_values(Tables(spark, base), keep_null_custid=False).select("custid", "orderid", "val")
    numbered = partitioned_row_number(vals, ["custid"], ["val", "orderid"], "_rn")
    sizes = vals.groupBy("custid").agg(F.count(F.lit(1)).alias("_n"))
    return (numbered.join(sizes, "custid")
            .select("custid", "orderid", "val", ntile_in_group(F.col("_rn"), F.col("_n"), tiles).alias("quartile")))


ORDER_VALUE_QUARTILES_PER_CUSTOMER_SQL = f"""
WITH v AS ({ORDER_VALUES_CTE})
SELECT custid, orderid, val, CAST(NTILE(4) OVER (PARTITION BY custid ORDER BY val, orderid) AS INTEGER) AS quartile
FROM v WHERE custid IS NOT NULL
"""
