"""The query catalogue: each function takes (spark, folder) and returns a DataFrame.

Functions read the order-management tables from the given folder.  Where a
query's result can be stated in plain SQL, a constant named ``<QUERY>_SQL``
beside it gives that statement for an independent check in DuckDB.
"""
