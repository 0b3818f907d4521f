"""Date helpers written as half-open ranges so that Parquet can prune row groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The open end of a version's validity period.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)


def in_year(col: str, year: int) -> Column:
    """col falls in calendar ``year`` (a range, not YEAR(col) = y, so it is pushed down)."""
    return (F.col(col) >= F.lit(dt.date(year, 1, 1))) & (F.col(col) < F.lit(dt.date(year + 1, 1, 1)))


def in_month(col: str, year: int, month: int) -> Column:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def in_range(col: str, start: dt.date, end_inclusive: dt.date) -> Column:
    return (F.col(col) >= F.lit(start)) & (F.col(col) <= F.lit(end_inclusive))


def open_end() -> Column:
    return ts(OPEN_END)


def ts(value: dt.datetime) -> Column:
    """A timestamp_ntz literal, built from text so no time zone is applied on the way."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
