"""A table update and its audit rows committed together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.plans.maintenance import price_rise
from rowsmith.sources.published import switch_table
from rowsmith.sources.tables import Tables


def atomic_update_with_audit(spark: SparkSession, base: str, table: str = "audited_products",
                             at: dt.datetime | None = None) -> DataFrame:
    """Raise supplier 1's prices by 15% and commit the new products together with their audit rows.

    A product's row carries its own audit entry, if it has one, and the table
    moves to the new rows in a single step.  So no reader finds a new price
    without its entry or the reverse.  Returns the audit rows as readers see them.
    """
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    products, audit = price_rise(Tables(spark, base).read("products"), 1, "1.15", at)
    entries = audit.select("productid", F.struct(*audit.columns).alias("audit"))
    committed = switch_table(products.join(entries, "productid", "left"), table)
    return committed.where(F.col("audit").isNotNull()).select("audit.*")
