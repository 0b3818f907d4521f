"""Joining rows to the state that was in force at each row's own time.

An equality join on the key with a condition on the period would pair every row
of a key with every state of that key.  Here rows and states are put into one
order by key and time, so that the state in force is simply the last one before
a row.  A plain window does this for each key that one task can hold.  The rows
and states of busier keys are cut into ranges of equal size wherever they fall,
also within a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.operators.ordering import in_order, split_by_size


def as_of_join(rows: DataFrame, states: DataFrame, by: str, at: str, since: str, seq: str,
               values: dict[str, str]) -> DataFrame:
    """Adds to each row the values of the latest state of its ``by`` that began at or before its ``at``.

    ``values`` maps new column names to columns of ``states``.  Of states that
    begin at the same time the one with the greatest ``seq`` counts.  A row
    without such a state, without a key or without a time gets nulls; every row
    comes out exactly once.
    """
    time_type = states.schema[since].dataType
    state = F.struct(F.col(by).alias("by"), *[F.col(c).alias(f"v{k}") for k, c in enumerate(values.values())])
    begun = states.select(F.col(by).alias("_by"), F.col(since).alias("_at"), F.lit(0).alias("_kind"),
                          F.col(seq).alias("_seq"), state.alias("_state"))
    asked = rows.select(F.col(by).alias("_by"), F.col(at).cast(time_type).alias("_at"), F.lit(1).alias("_kind"),
                        F.struct(*rows.columns).alias("_row"))
    small, large = split_by_size(begun.unionByName(asked, allowMissingColumns=True), ["_by"])
    so_far = Window.partitionBy("_by").orderBy("_at", "_kind", "_seq") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = small.withColumn("_found", F.last("_state", ignorenulls=True).over(so_far))
    if large is not None:
        found = found.unionByName(_found_over_tasks(large))
    same = F.col("_found.by") == F.col("_by")
    return found.where(F.col("_kind") == 1).select(
        "_row.*", *[F.when(same, F.col(f"_found.v{k}")).alias(name) for k, name in enumerate(values)])


def _found_over_tasks(df: DataFrame) -> DataFrame:
    """Adds to the rows and states of busy keys the last state up to each, perhaps one of the key before."""
    # The hash spreads the rows of one key and time over several ranges.
    r = in_order(df.withColumn("_spread", F.xxhash64("_row")), ["_by", "_at", "_kind", "_seq", "_spread"])
    last = r.df.groupBy("_range").agg(F.max_by("_state", F.when(F.col("_kind") == 0, F.col("_place"))).alias("last"))
    carried, before = None, []
    for end in last.orderBy("_range").collect():
        before.append((end["_range"], carried))
        carried = end["last"] or carried
    kind = last.schema["last"].dataType.simpleString()
    earlier = df.sparkSession.createDataFrame(before, f"_range int, _earlier {kind}")

    so_far = r.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Sorted rows of one key compress so well that Spark would join many ranges into one task.
    return r.df.repartition(r.n_ranges, "_range").join(F.broadcast(earlier), "_range").withColumn(
        "_found", F.coalesce(F.last("_state", ignorenulls=True).over(so_far), F.col("_earlier"))) \
        .select(*df.columns, "_found")
