"""Tables that streaming batches only add to.

Nothing that was written is ever replaced, so a crash can't lose earlier rows.
A batch that was interrupted is repeated and may add its rows twice; the jobs'
rules ("the latest row wins", "equal rows count once") make that harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class AppendedTable:
    """A Parquet table at ``path`` with declared columns; empty until the first rows are added."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        """True once a first addition is complete."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(self.path, "_SUCCESS")
        return done.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(done)

    def add(self, rows: DataFrame) -> None:
        rows.select(*self.schema.names).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)
