"""Bulk loading of landed, comma-delimited order files.

The files arrive as raw lines (file_name, line_no, line, arrived_at).  Parsing
and validation are column expressions (split, trim, regular expressions and
``try_`` casts), so they run inside whole-stage code generation; there is no
Python per line.  Rejected lines keep the first reason they fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.session import cut_lineage

HEADER = "orderid,orderdate,empid,custid"

# Declared schema of the landed lines.
LANDED_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("arrived_at", T.TimestampNTZType(), False),
])

# Validation checks in the order they are reported.
REASONS = ("fields", "orderid", "orderdate", "empid", "custid", "exists")


def lines_of_files(files: DataFrame) -> DataFrame:
    """Landed lines from whole-file text rows (``value`` plus the file ``_metadata``).

    Each file is split on line feeds only (a carriage return stays part of its
    line, as landed) and numbered from 1; a final line feed ends the last line
    rather than starting an empty one.  The file's modification time is its
    arrival time.  One task handles one file, which suits the many modest
    files a landing folder receives.
    """
    split = files.select(F.col("_metadata.file_path").alias("file_name"),
                         F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
                         F.split(F.regexp_replace("value", "\\n$", ""), "\\n", -1).alias("lines"))
    return split.select("file_name", F.posexplode("lines").alias("pos", "line"), "arrived_at").select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "arrived_at")


def read_landed_files(spark, path: str) -> DataFrame:
    """Raw lines of the delimited files under ``path`` in the landed-lines schema."""
    return lines_of_files(spark.read.text(path, wholetext=True))


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Only the lines of each file name's earliest arrival.

    The earliest arrival per file is an aggregate (one row per file) joined
    back on (file_name, arrived_at), so a huge file is never gathered into one
    window partition.
    """
    first = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return lines.join(first, ["file_name", "arrived_at"], "left_semi")


def marked_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing carriage return dropped (as ``text``); ``skipped`` marks headers and blank lines."""
    text = F.regexp_replace("line", r"\r\z", "")
    return lines.withColumn("text", text) \
        .withColumn("skipped", (F.col("text") == HEADER) | F.col("text").rlike(r"^[ \t]*\z"))


def content_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing carriage return dropped (as ``text``), minus headers and blank lines."""
    return marked_lines(lines).where(~F.col("skipped")).drop("skipped")


def _digits(c: Column) -> Column:
    return c.rlike(r"^[0-9]+\z") & c.try_cast("bigint").isNotNull()


def parse_records(lines: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Add parsed fields and ``reason`` (NULL for a valid record) to content lines.

    ``existing_ids`` holds the order ids already in the order table (one
    column ``orderid``); a record reusing one is rejected as 'exists'.
    """
    fields = F.split("text", ",", -1)
    f = [F.trim(F.get(fields, i)) for i in range(4)]
    date_ok = f[1].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(f[1], "yyyy-MM-dd").isNotNull()
    cust_ok = (f[3] == "") | _digits(f[3])
    parsed = lines.select(
        "*",
        F.size(fields).alias("_nfields"),
        F.when(_digits(f[0]), f[0].try_cast("bigint")).alias("orderid"),
        F.when(date_ok, F.try_to_date(f[1], "yyyy-MM-dd")).alias("orderdate"),
        F.when(_digits(f[2]), f[2].try_cast("bigint")).alias("empid"),
        F.when(f[3] != "", f[3].try_cast("bigint")).alias("custid"),
        cust_ok.alias("_cust_ok"),
    )
    known = existing_ids.select("orderid").distinct().withColumn("_exists", F.lit(True))
    parsed = parsed.join(known, "orderid", "left")
    reason = (F.when(F.col("_nfields") != 4, F.lit("fields"))
              .when(F.col("orderid").isNull(), F.lit("orderid"))
              .when(F.col("orderdate").isNull(), F.lit("orderdate"))
              .when(F.col("empid").isNull(), F.lit("empid"))
              .when(~F.col("_cust_ok"), F.lit("custid"))
              .when(F.col("_exists").isNotNull(), F.lit("exists")))
    return parsed.withColumn("reason", reason).drop("_nfields", "_cust_ok", "_exists")


def latest_per_order(records: DataFrame) -> DataFrame:
    """One record per orderid: the latest by (arrived_at, file_name, line_no).

    ``max_by`` is an aggregate combined map-side, so an order id sent many
    times costs one partial row per task.
    """
    rank = F.struct("arrived_at", "file_name", "line_no")
    best = F.max_by(F.struct("orderdate", "empid", "custid", "file_name", "line_no", "arrived_at"), rank)
    return (records.groupBy("orderid").agg(best.alias("_w"))
            .select("orderid", "_w.orderdate", "_w.empid", "_w.custid", "_w.file_name", "_w.line_no", "_w.arrived_at"))


def load(lines: DataFrame, existing_ids: DataFrame, once: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) for a batch of landed lines; with ``once`` both come from one checkpointed parse.

    accepted: orderid, orderdate, empid, custid, file_name, line_no, arrived_at
    rejected: file_name, line_no, line, reason
    """
    parsed = parse_records(content_lines(first_arrivals(lines)), existing_ids)
    if once:
        parsed = cut_lineage(parsed)
    return _split(parsed)


def _split(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted = latest_per_order(parsed.where(F.col("reason").isNull()))
    rejected = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return accepted, rejected


def load_with_balance(lines: DataFrame, existing_ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted, rejected, balance) of a batch of landed lines, all from one checkpointed parse.

    The balance accounts for every line of each file's first arrival: skipped,
    accepted, superseded by another record of the same order, or rejected.
    """
    parsed = cut_lineage(parse_records(marked_lines(first_arrivals(lines)), existing_ids))
    accepted, rejected = _split(parsed.where(~F.col("skipped")))
    valid = F.col("reason").isNull() & ~F.col("skipped")
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("skipped").alias("skipped"), F.count_if(valid).alias("valid"),
        F.count_if(F.col("reason").isNotNull() & ~F.col("skipped")).alias("rejected"))
    won = accepted.groupBy("file_name").agg(F.count(F.lit(1)).alias("won"))
    accepted_rows = F.coalesce("won", F.lit(0))
    balance = counts.join(won, "file_name", "left").select(
        "file_name", "n_lines", "skipped", accepted_rows.alias("accepted"),
        (F.col("valid") - accepted_rows).alias("superseded"), "rejected")
    return accepted, rejected, balance
