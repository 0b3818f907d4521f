"""Applying staged customer rows to the customer table as they arrive.

A staged row replaces its customer's values only if it is later by
(staged_at, stage_id) than the row already applied, so arrival order does not
matter and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowsmith.operators.modify import latest_per_key
from rowsmith.sources.tables import CUSTOMER_COLUMNS
from rowsmith.streaming.appended import AppendedTable

COLS = ["custid", *CUSTOMER_COLUMNS]


class CustomerMerge:
    """The customer table under ``root``: the starting rows and every staged row applied since.

    Each batch adds the latest row of every customer it holds; readers take the
    latest of all.  A batch costs no more than its own rows, however large the
    table is.
    """

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame, staging_schema: T.StructType):
        self.spark, self.root = spark, root.rstrip("/")
        self.staging_schema, self.customers = staging_schema, customers
        self.table = AppendedTable(spark, f"{self.root}/customers", T.StructType(
            [customers.schema[c] for c in COLS]
            + [T.StructField("staged_at", T.TimestampNTZType()), T.StructField("stage_id", T.LongType())]))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.add(latest_per_key(batch.select(*COLS, "staged_at", "stage_id"), ["custid"], ["staged_at", "stage_id"]))

    def start(self, landing: str, max_files_per_trigger: int = 1) -> StreamingQuery:
        if not self.table.exists():
            # The starting rows carry no stamp, so any staged row is later.
            self.table.add(self.customers.withColumn("staged_at", F.lit(None).cast("timestamp_ntz"))
                           .withColumn("stage_id", F.lit(None).cast("bigint")))
        stream = (self.spark.readStream.schema(self.staging_schema)
                  .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
        return (stream.writeStream.foreachBatch(self.apply)
                .option("checkpointLocation", f"{self.root}/_progress")
                .trigger(availableNow=True).start())

    def result(self) -> DataFrame:
        return latest_per_key(self.table.read(), ["custid"], ["staged_at", "stage_id"]).select(*COLS)
