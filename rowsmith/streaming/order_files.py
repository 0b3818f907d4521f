"""Continuous ingestion of landed order files into the order table.

Same rules as the batch load (:mod:`rowsmith.sources.order_files`): only a
file name's first arrival counts, bad lines are quarantined with their first
failing check, and of several valid records of one order id the latest by
(arrived_at, file_name, line_no) wins.  Every rule is order-independent, so a
replayed micro-batch leaves the tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowsmith.sources.order_files import (LANDED_LINES, content_lines, latest_per_order, lines_of_files,
                                          parse_records)
from rowsmith.streaming.appended import AppendedTable
from rowsmith.session import cut_lineage

ACCEPTED = T.StructType([
    T.StructField("orderid", T.LongType()), T.StructField("orderdate", T.DateType()),
    T.StructField("empid", T.LongType()), T.StructField("custid", T.LongType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])
FIRST_ARRIVALS = T.StructType([T.StructField("file_name", T.StringType()),
                               T.StructField("arrived_at", T.TimestampNTZType())])
REJECTED = "file_name string, line_no int, line string, reason string, arrived_at timestamp_ntz"


class OrderFileIngest:
    """State and per-batch logic of the ingestion job rooted at ``root``.

    Tables under ``root``: ``orders`` (valid records), ``files`` (arrivals of
    files), ``rejected`` (the quarantine) and ``_progress`` (the stream's checkpoint).
    """

    def __init__(self, spark: SparkSession, root: str, existing_orders: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.orders = AppendedTable(spark, f"{self.root}/orders", ACCEPTED)
        self.files = AppendedTable(spark, f"{self.root}/files", FIRST_ARRIVALS)
        self.quarantine = AppendedTable(spark, f"{self.root}/rejected", REJECTED)
        self.existing = existing_orders.select("orderid")

    def _first_arrivals(self, rows: DataFrame) -> DataFrame:
        """The rows that came with the first arrival of their file."""
        first = self.files.read().groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
        return rows.join(first, ["file_name", "arrived_at"], "left_semi")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.files.add(batch.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")))
        parsed = cut_lineage(parse_records(content_lines(self._first_arrivals(batch)), self.existing))
        self.quarantine.add(parsed.where(F.col("reason").isNotNull()))
        self.orders.add(latest_per_order(parsed.where(F.col("reason").isNull())))

    def start(self, landing: str, max_files_per_trigger: int = 1, raw: bool = False) -> StreamingQuery:
        """Process every landed file not yet processed, then stop (restartable).

        ``landing`` holds landed lines as Parquet in the declared schema, or
        with ``raw=True`` the delimited files themselves, read whole.
        """
        if raw:
            files = (self.spark.readStream.format("text").option("wholetext", True)
                     .option("maxFilesPerTrigger", max_files_per_trigger).load(landing))
            stream = lines_of_files(files)
        else:
            stream = (self.spark.readStream.schema(LANDED_LINES)
                      .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
        return (stream.writeStream.foreachBatch(self.apply)
                .option("checkpointLocation", f"{self.root}/_progress")
                .trigger(availableNow=True).start())

    def result(self) -> DataFrame:
        """One record per order: the latest of all batches."""
        return latest_per_order(self._first_arrivals(self.orders.read())).drop("arrived_at")

    def rejected(self) -> DataFrame:
        """Quarantined lines; a line quarantined again by a repeated batch is listed once."""
        return self._first_arrivals(self.quarantine.read()).select("file_name", "line_no", "line", "reason").distinct()
