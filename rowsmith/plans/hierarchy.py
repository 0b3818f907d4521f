"""Reporting-line queries over employees (empid, mgrid)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.hierarchy import ancestors, levels_below, subtree_sizes
from rowsmith.sources.tables import Tables


def employee_subordinates(spark: SparkSession, base: str, seed: int = 1) -> DataFrame:
    """The seed employee and everyone below it, with depth below the seed."""
    emps = Tables(spark, base).read("employees", "empid", "mgrid", "firstname", "lastname")
    below = levels_below(emps, "empid", "mgrid", seed)
    return below.join(emps, "empid").select("empid", "mgrid", "firstname", "lastname", "lvl")


EMPLOYEE_SUBORDINATES_SQL = """
WITH RECURSIVE r(empid, mgrid, firstname, lastname, lvl) AS (
  SELECT empid, mgrid, firstname, lastname, 0 FROM employees WHERE empid = 1
  UNION ALL
  SELECT e.empid, e.mgrid, e.firstname, e.lastname, r.lvl + 1 FROM employees e JOIN r ON e.mgrid = r.empid)
SELECT empid, mgrid, firstname, lastname, CAST(lvl AS INTEGER) AS lvl FROM r
"""


def employee_team_sizes(spark: SparkSession, base: str, top: int = 1) -> DataFrame:
    """Direct and total reports of every employee, and depth below employee ``top``.

    The depth is NULL for employees that are not below ``top``.
    """
    emps = Tables(spark, base).read("employees", "empid", "mgrid")
    directs = (emps.where(F.col("mgrid").isNotNull()).groupBy(F.col("mgrid").alias("empid"))
               .agg(F.count(F.lit(1)).alias("directs")))
    depth = levels_below(emps, "empid", "mgrid", top).select("empid", F.col("lvl").alias("depth"))
    return (emps.select("empid")
            .join(directs, "empid", "left").join(subtree_sizes(emps, "empid", "mgrid"), "empid", "left")
            .join(depth, "empid", "left")
            .select("empid", F.coalesce("directs", F.lit(0)).cast("bigint").alias("directs"),
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total"), "depth"))


EMPLOYEE_TEAM_SIZES_SQL = """
WITH RECURSIVE up(empid, anc) AS (
  SELECT empid, mgrid FROM employees WHERE mgrid IS NOT NULL
  UNION ALL
  SELECT up.empid, e.mgrid FROM up JOIN employees e ON e.empid = up.anc WHERE e.mgrid IS NOT NULL),
down(empid, lvl) AS (
  SELECT empid, 0 FROM employees WHERE empid = 1
  UNION ALL
  SELECT e.empid, d.lvl + 1 FROM employees e JOIN down d ON e.mgrid = d.empid)
SELECT e.empid,
       CAST((SELECT COUNT(*) FROM employees c WHERE c.mgrid = e.empid) AS BIGINT) AS directs,
       CAST((SELECT COUNT(*) FROM up WHERE up.anc = e.empid) AS BIGINT) AS total,
       CAST((SELECT lvl FROM down WHERE down.empid = e.empid) AS INTEGER) AS depth
FROM employees e
"""


def employee_manager_chains(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's chain of managers, nearest first, and its length."""
    emps = Tables(spark, base).read("employees", "empid", "mgrid")
    walked = ancestors(emps, "empid", "mgrid")
    return walked.select("empid", F.col("ups").alias("chain"), F.size("ups").cast("int").alias("depth"))


EMPLOYEE_MANAGER_CHAINS_SQL = """
WITH RECURSIVE up(empid, anc, n) AS (
  SELECT empid, mgrid, 1 FROM employees WHERE mgrid IN (SELECT empid FROM employees)
  UNION ALL
  SELECT up.empid, e.mgrid, up.n + 1 FROM up JOIN employees e ON e.empid = up.anc
  WHERE e.mgrid IN (SELECT empid FROM employees))
SELECT e.empid,
       COALESCE((SELECT list(anc ORDER BY n) FROM up WHERE up.empid = e.empid), CAST([] AS BIGINT[])) AS chain,
       CAST((SELECT COUNT(*) FROM up WHERE up.empid = e.empid) AS INTEGER) AS depth
FROM employees e
"""
