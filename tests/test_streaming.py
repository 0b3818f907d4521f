"""Streaming jobs: a stop and restart, and a replayed micro-batch, leave the batch result."""

import os

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import loading, maintenance, versioning
from rowsmith.sources.tables import Tables
from rowsmith.streaming.customer_merge import CustomerMerge
from rowsmith.streaming.order_files import OrderFileIngest
from rowsmith.streaming.product_history import ProductHistory
from tests.conftest import data_root
from tests.sqlcheck import assert_same_rows, rows_of_spark


def _land(df, arrival, folder, parts=4):
    """Write ``df`` as ``parts`` files in arrival order, with increasing modification times."""
    staged = folder + "-staged"
    df.repartitionByRange(parts, arrival).sortWithinPartitions(arrival).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(folder)
    return staged, files


def _release(staged, files, folder, start):
    for i, name in enumerate(files):
        os.link(os.path.join(staged, name), os.path.join(folder, name))
        os.utime(os.path.join(folder, name), (1_700_000_000 + start + i,) * 2)


def _run(job, df, arrival, scratch):
    folder = os.path.join(scratch, "landing")
    staged, files = _land(df, arrival, folder)
    _release(staged, files[:2], folder, 0)
    job.start(folder).awaitTermination()
    _release(staged, files[2:], folder, 2)
    job.start(folder).awaitTermination()


@pytest.fixture
def base():
    return os.path.join(data_root(), "sf0.001")


def test_order_stream_equals_batch_and_survives_replay(spark, scratch, base):
    t = Tables(spark, base)
    job = OrderFileIngest(spark, os.path.join(scratch, "job"), t.read("sales_orders", "orderid"))
    loads = t.read("order_loads")
    _run(job, loads, "arrived_at", scratch)
    want = rows_of_spark(loading.load_order_files(spark, base))
    assert_same_rows(rows_of_spark(job.result()), want, "stream")
    job.apply(loads, 99)  # replay every landed line once more
    assert_same_rows(rows_of_spark(job.result()), want, "replay")
    assert_same_rows(rows_of_spark(job.rejected()),
                     rows_of_spark(loading.reject_order_lines(spark, base)), "quarantine")


def test_customer_stream_equals_batch_upsert(spark, scratch, base):
    t = Tables(spark, base)
    staging = t.read("customer_staging")
    job = CustomerMerge(spark, os.path.join(scratch, "job"), t.read("customers"), staging.schema)
    _run(job, staging, "staged_at", scratch)
    want = rows_of_spark(maintenance.merge_customer_staging(spark, base))
    assert_same_rows(rows_of_spark(job.result()), want, "stream")
    job.apply(staging, 99)
    assert_same_rows(rows_of_spark(job.result()), want, "replay")
    # A restarted job finds the table.
    again = CustomerMerge(spark, os.path.join(scratch, "job"), t.read("customers"), staging.schema)
    assert_same_rows(rows_of_spark(again.result()), want, "restart")


def test_product_stream_equals_history_from_log(spark, scratch, base):
    log = Tables(spark, base).read("product_changes")
    job = ProductHistory(spark, os.path.join(scratch, "job"), log.schema)
    _run(job, log, "received_at", scratch)
    want = rows_of_spark(versioning.product_history_from_log(spark, base))
    assert_same_rows(rows_of_spark(job.result()), want, "stream")
    job.apply(log, 99)  # redeliver the whole log once more
    assert_same_rows(rows_of_spark(job.result()), want, "replay")


def test_a_late_delete_removes_the_only_version(spark, scratch, base):
    # Made-up changes: the delete has the time of the insert and comes a batch later.
    log = Tables(spark, base).read("product_changes")
    first = log.where("op = 'insert'").limit(1).withColumn("productid", F.lit(-1).cast("long"))
    late = first.withColumn("op", F.lit("delete")).withColumn("change_id", F.col("change_id") + 1)
    job = ProductHistory(spark, os.path.join(scratch, "job"), log.schema)
    job.apply(first, 0)
    assert job.result().count() == 1
    job.apply(late, 1)
    assert job.result().count() == 0


def test_order_stream_reads_raw_files(spark, scratch):
    from rowsmith.sources import order_files

    # Made-up landed files: CRLF endings, a blank line, a bad date, a resent order with a new employee.
    landing = os.path.join(scratch, "raw")
    os.makedirs(landing)
    texts = [("o1.csv", "orderid,orderdate,empid,custid\r\n1,2025-01-01,5,7\r\n\r\n2,2025-13-01,5,\r\n"),
             ("o2.csv", "orderid,orderdate,empid,custid\n3,2025-01-03,6,\n1,2025-01-01,9,7\n")]
    existing = spark.createDataFrame([(100,)], "orderid long")
    job = OrderFileIngest(spark, os.path.join(scratch, "job"), existing)
    for i, (name, text) in enumerate(texts):
        path = os.path.join(landing, name)
        with open(path, "w", newline="") as f:
            f.write(text)
        os.utime(path, (1_700_000_000 + i,) * 2)
        job.start(landing, raw=True).awaitTermination()
    got = sorted((r.orderid, r.empid, r.custid) for r in job.result().collect())
    assert got == [(1, 9, 7), (3, 6, None)]
    want, _ = order_files.load(order_files.read_landed_files(spark, landing), existing)
    assert sorted((r.orderid, r.empid, r.custid) for r in want.collect()) == got
    assert [(r.line_no, r.reason) for r in job.rejected().collect()] == [(4, "orderdate")]
