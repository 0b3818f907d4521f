"""Keeping the product version history current as change-log rows arrive.

A batch adds its rows to the stored log and writes the versions of the products
it touches anew, from all their changes.  A late change so splits or closes
versions exactly as the batch build would place it, and a redelivered row
changes nothing.  Of each product the versions of its latest batch hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowsmith.operators.temporal import versions_from_log
from rowsmith.sources.tables import PRODUCT_COLUMNS
from rowsmith.streaming.appended import AppendedTable

COLS = list(PRODUCT_COLUMNS)
CHANGE_COLS = ["productid", "change_id", "op", "changed_at", *COLS]


class ProductHistory:
    """The received changes and the versions of the products, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, log_schema: T.StructType):
        self.spark, self.root, self.log_schema = spark, root.rstrip("/"), log_schema
        self.changes = AppendedTable(spark, f"{self.root}/changes", T.StructType([log_schema[c] for c in CHANGE_COLS]))
        self.versions = AppendedTable(spark, f"{self.root}/versions", T.StructType(
            [log_schema[c] for c in ["productid", *COLS]]
            + [T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
               T.StructField("batch", T.LongType())]))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.changes.add(batch)
        touched = batch.select("productid").distinct()
        log = self.changes.read().join(touched, "productid", "left_semi")
        versions = versions_from_log(log, "productid", COLS, "changed_at", "change_id", "op")
        # A row without a period stands for a product that has no version left.
        self.versions.add(versions.unionByName(touched, allowMissingColumns=True).withColumn("batch", F.lit(batch_id)))

    def start(self, landing: str, max_files_per_trigger: int = 1) -> StreamingQuery:
        stream = (self.spark.readStream.schema(self.log_schema)
                  .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
        return (stream.writeStream.foreachBatch(self.apply)
                .option("checkpointLocation", f"{self.root}/_progress")
                .trigger(availableNow=True).start())

    def result(self) -> DataFrame:
        versions = self.versions.read()
        latest = versions.groupBy("productid").agg(F.max("batch").alias("batch"))
        return (versions.where(F.col("valid_from").isNotNull()).join(latest, ["productid", "batch"], "left_semi")
                .drop("batch").distinct())
