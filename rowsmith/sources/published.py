"""Named tables with declared column types, rebuilt from scratch, and rules between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.operators.checks import orphans
from rowsmith.session import new_table_path, save_table

REFERENCE = "rowsmith.references."


def publish_table(df: DataFrame, name: str, columns: str, key: str | None = None) -> DataFrame:
    """Drops the table ``name`` if there is one and creates it anew with declared ``columns`` and the rows of ``df``.

    The rows are written to a new folder first.  A value that its declared type
    can't hold, or a ``key`` that is null or occurs twice, raises while the old
    table still stands.  Only external tables are replaced: dropping one leaves
    its files, so readers of the old rows can finish.
    """
    spark = df.sparkSession
    declared = T.StructType.fromDDL(columns)
    path = new_table_path(spark, name)
    rows = save_table(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared]), name, path)
    if key:
        wrong = rows.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull()).limit(1).collect()
        if wrong:
            raise ValueError(f"{name}: {key} {wrong[0][0]} occurs {wrong[0][1]} times")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} keeps its own files; dropping it would delete them")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")
    return spark.table(name)


def switch_table(df: DataFrame, name: str) -> DataFrame:
    """Makes ``df`` the content of the table ``name`` in one step, creating the table if it isn't there.

    The rows are written to a new folder first; then the catalogue entry is
    pointed at it.  A job that fails before that leaves readers the old rows.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    save_table(df, name, path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return spark.table(name)


def empty_table(spark: SparkSession, name: str) -> None:
    """Removes all rows of a published table; its columns, types and place stay.

    A table that another one refers to can't be emptied before that rule is lifted.
    """
    for table in spark.catalog.listTables():
        if not table.isTemporary and any(parent.split(".")[0] == name for parent in _references(spark, table.name).values()):
            raise ValueError(f"{table.name} refers to {name}")
    nothing = spark.createDataFrame([], spark.table(name).schema)
    spark.sql(f"INSERT OVERWRITE TABLE {name} SELECT * FROM {{nothing}}", nothing=nothing)


def _references(spark: SparkSession, child: str) -> dict[str, str]:
    """The rules of a table: its column, and the table and column that this one refers to."""
    properties = spark.sql(f"SHOW TBLPROPERTIES {child}").collect()
    return {r["key"].removeprefix(REFERENCE): r["value"] for r in properties if r["key"].startswith(REFERENCE)}


def declare_reference(spark: SparkSession, child: str, column: str, parent: str, key: str, check: bool = True) -> None:
    """Notes on the child table that its ``column`` refers to ``key`` of the parent.

    With ``check``, values without a parent row raise and no rule is noted.
    """
    if check:
        lost = orphans(spark.table(child), column, spark.table(parent), key).limit(1).collect()
        if lost:
            raise ValueError(f"{child}: {column} {lost[0][0]} has no row in {parent}")
    spark.sql(f"ALTER TABLE {child} SET TBLPROPERTIES ('{REFERENCE}{column}' = '{parent}.{key}')")


def lift_reference(spark: SparkSession, child: str, column: str) -> None:
    spark.sql(f"ALTER TABLE {child} UNSET TBLPROPERTIES ('{REFERENCE}{column}')")
