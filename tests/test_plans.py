"""Physical plans of the catalogue: no Python in the hot path, no unbounded single-partition steps."""

import os

import pytest

from tests.conftest import data_root
from tests.test_queries_vs_sql import PAIRS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Queries whose single-partition step is bounded by construction: a top-n or page
# (at most n rows), or a window over a per-year aggregate (one row per year).
BOUNDED_SINGLE_PARTITION = {"top_freight_countries", "order_page", "union_of_top_n", "delete_oldest_orders",
                            "update_latest_orders_freight", "running_qty_by_year"}


# Range or cross joins against a fixed literal table of a few rows, broadcast by design.
LITERAL_NESTED_LOOP = {"freight_band_orders", "employee_copies"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unbounded_single_partition(plan: str) -> list[str]:
    """Single-partition exchanges not feeding a keyless final aggregate (whose input is one row per task)."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            parent = lines[i - 1] if i else ""
            if "Aggregate(keys=[]" not in parent:
                bad.append(parent.strip() + " <- " + line.strip())
    return bad


@pytest.fixture
def many_ranges(spark):
    """Several ranges for every whole-table ordering, however small the table."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_plan_shape(spark, fn, sql):
    plan = _plan(fn(spark, os.path.join(data_root(), "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    if fn.__name__ not in BOUNDED_SINGLE_PARTITION:
        assert not _unbounded_single_partition(plan), plan
    if fn.__name__ not in LITERAL_NESTED_LOOP:
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, plan


ORDERING_QUERIES = ["assign_order_keys", "allocate_key_ranges", "rekey_customers", "cycle_sequence_orders",
                    "customers_region_nulls_last", "store_price_rank", "order_value_ranks", "distinct_values_numbered",
                    "neighbour_order_ids", "order_id_gaps", "row_number_per_customer", "days_since_previous_order",
                    "order_value_rank_per_customer", "order_value_lag_lead", "order_value_quartiles_per_customer",
                    "ordered_union_by_source", "product_history_from_log"]


@pytest.mark.parametrize("fn,sql", [p for p in PAIRS if p.values[0].__name__ in ORDERING_QUERIES])
def test_results_over_many_ranges_match_sql(spark, many_ranges, fn, sql):
    from tests.sqlcheck import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark

    base = os.path.join(data_root(), "sf0.001")
    assert_same_rows(rows_of_spark(fn(spark, base)), rows_of_duckdb(duckdb_over(base), sql), fn.__name__)


def _scans(df) -> list[str]:
    return [line for line in _plan(df).splitlines() if "FileScan parquet" in line]


def test_date_range_and_columns_reach_the_scan(spark):
    from rowsmith.plans import lookups

    scans = _scans(lookups.orders_in_month(spark, os.path.join(data_root(), "sf0.001")))
    assert len(scans) == 1
    assert "GreaterThanOrEqual(orderdate,2024-06-01)" in scans[0] and "LessThan(orderdate,2024-07-01)" in scans[0]
    assert "ReadSchema: struct<orderid:bigint,custid:bigint,empid:bigint,orderdate:date>" in scans[0]


def test_country_filter_and_pruning_in_joins(spark):
    from rowsmith.plans import lookups, windows

    base = os.path.join(data_root(), "sf0.001")
    scans = _scans(lookups.country_order_summary(spark, base))
    assert any("EqualTo(country,USA)" in s for s in scans)
    assert any("ReadSchema: struct<orderid:bigint,qty:smallint>" in s for s in scans)
    lines = [s for s in _scans(windows.order_value_share(spark, base)) if "order_details" in s]
    assert lines and all("productid" not in s.split("ReadSchema:")[1] for s in lines)
