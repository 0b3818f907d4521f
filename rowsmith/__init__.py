"""rowsmith: relational analytics and table maintenance as PySpark DataFrame jobs.

Queries (joins, subqueries, windows, pivots, set operations) are plain
DataFrame plans that Catalyst optimises.  Maintenance jobs that Spark does not
offer over plain Parquet -- update, delete and merge with change rows, key
assignment, constraint checks and versioned history -- are functions from old
DataFrames to new ones, which callers write with Spark's ordinary writers.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
