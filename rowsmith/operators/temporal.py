"""Versioned tables: every version of a row with its validity period.

One DataFrame holds all versions, each with ``valid_from`` (inclusive) and
``valid_to`` (exclusive); a version still current ends at :data:`OPEN_END`.
Point-in-time and period reads are plain filters on the two period columns,
so on a table clustered by key and period Parquet statistics can skip files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.dates import open_end, ts
from rowsmith.operators.modify import latest_per_key
from rowsmith.operators.ordering import partitioned_shift

PERIOD = ("valid_from", "valid_to")


def versions_from_log(changes: DataFrame, key: str, columns: list[str], time_col: str, seq_col: str,
                      op_col: str, delete_op: str = "delete") -> DataFrame:
    """Version history from a change log whose changes of one commit share ``time_col``.

    Repeated identical rows count once; of several changes to a key at one
    time only the greatest ``seq_col`` counts.  Each counted non-delete change
    opens a version that lasts until the key's next counted change.  The next
    change per key is found with the skew-safe shift, so a key with a huge
    history does not land in one task.
    """
    log = changes.select(key, seq_col, op_col, time_col, *columns).distinct()
    counted = latest_per_key(log, [key, time_col], [seq_col])
    shifted = partitioned_shift(counted.select(key, time_col, op_col, *columns), [key], [time_col], [time_col],
                                prev_prefix="_prev_", next_prefix="_next_")
    return (shifted.where(F.col(op_col) != delete_op)
            .select(key, *columns, F.col(time_col).cast("timestamp_ntz").alias("valid_from"),
                    F.coalesce(F.col("_next_" + time_col).cast("timestamp_ntz"), open_end()).alias("valid_to")))


def images_at(changes: DataFrame, key: str, columns: list[str], time_col: str, seq_col: str, op_col: str,
              times: dict[str, dt.datetime | None], delete_op: str = "delete") -> DataFrame:
    """Each key's row at several instants, straight from the change log by one aggregate.

    For every name in ``times`` there is a struct of ``columns``, ``valid_from``
    and ``valid_to``, null where the key did not exist then; an instant of None
    means after all changes.  Partial results are combined before the shuffle,
    so a key with a long history costs one row per task.
    """
    when = F.col(time_col).cast("timestamp_ntz")
    image = F.struct(F.col(op_col).alias("op"), *columns, when.alias("valid_from"))
    aggregates = []
    for name, t in times.items():
        done = F.lit(True) if t is None else when <= ts(t)
        aggregates += [F.max_by(image, F.when(done, F.struct(time_col, seq_col))).alias("_i_" + name),
                       F.min(F.when(~done, when)).alias("_n_" + name)]

    def state(name: str) -> Column:
        found = F.col("_i_" + name)
        return F.when(found["op"] != delete_op, F.struct(
            *[found[c].alias(c) for c in (*columns, "valid_from")],
            F.coalesce("_n_" + name, open_end()).alias("valid_to"))).alias(name)

    return changes.groupBy(key).agg(*aggregates).select(key, *[state(name) for name in times])


def current(versions: DataFrame, keep_period: bool = False) -> DataFrame:
    out = versions.where(F.col("valid_to") == open_end())
    return out if keep_period else out.drop(*PERIOD)


def history(versions: DataFrame) -> DataFrame:
    return versions.where(F.col("valid_to") < open_end())


def as_of(versions: DataFrame, t: dt.datetime) -> DataFrame:
    """FOR SYSTEM_TIME AS OF t: valid_from <= t < valid_to."""
    return versions.where((F.col("valid_from") <= ts(t)) & (F.col("valid_to") > ts(t)))


def from_to(versions: DataFrame, a: dt.datetime, b: dt.datetime) -> DataFrame:
    """FOR SYSTEM_TIME FROM a TO b: overlapping [a, b), end excluded."""
    return versions.where((F.col("valid_from") < ts(b)) & (F.col("valid_to") > ts(a)))


def between(versions: DataFrame, a: dt.datetime, b: dt.datetime) -> DataFrame:
    """FOR SYSTEM_TIME BETWEEN a AND b: overlapping [a, b], end included."""
    return versions.where((F.col("valid_from") <= ts(b)) & (F.col("valid_to") > ts(a)))


def contained_in(versions: DataFrame, a: dt.datetime, b: dt.datetime) -> DataFrame:
    """FOR SYSTEM_TIME CONTAINED IN (a, b): began and ended inside the period."""
    return versions.where((F.col("valid_from") >= ts(a)) & (F.col("valid_to") <= ts(b)))


def enable(df: DataFrame, at: dt.datetime, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Turn a plain table into open versions from ``at``, adding columns with defaults."""
    out = df
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, value)
    return out.withColumn("valid_from", ts(at)).withColumn("valid_to", open_end())


def apply_updates(versions: DataFrame, key: str, updates: DataFrame, at: dt.datetime) -> DataFrame:
    """Apply one batch of updates at time ``at``.

    ``updates`` holds the key and the new values of the changed columns.  The
    open version of each updated key is closed at ``at`` and a new open
    version, equal to it except for the updated columns, starts at ``at``.
    Versions of other keys pass through untouched.
    """
    changed = [c for c in updates.columns if c != key]
    marks = updates.select(key, *[F.col(c).alias("_u_" + c) for c in changed]).withColumn("_upd", F.lit(True))
    is_open = F.col("valid_to") == open_end()
    j = versions.join(marks, key, "left")
    hit = F.col("_upd").isNotNull() & is_open
    types = {f.name: f.dataType for f in versions.schema.fields}
    closed = j.withColumn("valid_to", F.when(hit, ts(at)).otherwise(F.col("valid_to")))
    opened = j.where(hit).select(*[F.col("_u_" + c).cast(types[c]).alias(c) if c in changed
                                   else (ts(at).alias(c) if c == "valid_from" else F.col(c))
                                   for c in versions.columns])
    return closed.select(*versions.columns).unionByName(opened)


def to_local(versions: DataFrame, zone: str) -> DataFrame:
    """Periods as wall-clock times in ``zone``, with the zone's UTC offset at valid_from.

    The open end is left as it is: converting the sentinel would move it past
    the largest representable year in eastern zones.
    """
    local = lambda c: F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col(c))
    return versions.select(
        "*",
        local("valid_from").alias("valid_from_local"),
        F.when(F.col("valid_to") == open_end(), F.col("valid_to")).otherwise(local("valid_to")).alias("valid_to_local"),
    ).withColumn("offset_minutes",
                 F.expr("CAST(timestampdiff(MINUTE, valid_from, valid_from_local) AS INT)"))


def apply_changes(versions: DataFrame, key: str, changes: DataFrame, at: dt.datetime) -> DataFrame:
    """Apply a batch of change rows, all committed at ``at``, to a versioned table.

    ``changes`` has ``key``, ``action`` ('INSERT', 'UPDATE' or 'DELETE') and a
    ``new_<col>`` image for every versioned column (the change rows a merge
    returns).  A delete closes the key's open version, an insert opens one,
    an update does both.  ``at`` must not be earlier than the versions it
    closes; out-of-order history is built with :func:`versions_from_log`.
    """
    cols = [c for c in versions.columns if c not in (key, "valid_from", "valid_to")]
    acts = changes.select(key, F.col("action").alias("_action"), *[F.col("new_" + c).alias("_n_" + c) for c in cols])
    closing = acts.where(F.col("_action").isin("UPDATE", "DELETE")).select(key, F.lit(True).alias("_close"))
    is_open = F.col("valid_to") == open_end()
    kept = (versions.join(closing, key, "left")
            .withColumn("valid_to", F.when(F.col("_close").isNotNull() & is_open, ts(at)).otherwise(F.col("valid_to")))
            .select(*versions.columns))
    types = {f.name: f.dataType for f in versions.schema.fields}
    opened = (acts.where(F.col("_action").isin("INSERT", "UPDATE"))
              .select(F.col(key).cast(types[key]).alias(key), *[F.col("_n_" + c).cast(types[c]).alias(c) for c in cols],
                      ts(at).alias("valid_from"), open_end().alias("valid_to")))
    return kept.unionByName(opened.select(*versions.columns))


def changes_back_to(versions: DataFrame, key: str, t: dt.datetime) -> DataFrame:
    """The changes that turn the present state into the one at ``t``, as :func:`apply_changes` takes them.

    Keys whose two states are equal, nulls counting as equal, give no row.
    """
    cols = [c for c in versions.columns if c not in (key, *PERIOD)]
    then = (F.col("valid_from") <= ts(t)) & (F.col("valid_to") > ts(t))
    now = F.col("valid_to") == open_end()
    image = F.struct(*cols)
    # At most one version of a key holds at an instant, so any one is the one.
    both = versions.where(then | now).groupBy(key).agg(
        F.first(F.when(then, image), ignorenulls=True).alias("then"),
        F.first(F.when(now, image), ignorenulls=True).alias("now"))
    action = (F.when(F.col("now").isNull(), F.lit("INSERT")).when(F.col("then").isNull(), F.lit("DELETE"))
              .otherwise(F.lit("UPDATE")))
    return both.where(~F.col("then").eqNullSafe(F.col("now"))).select(
        key, action.alias("action"), *[F.col("then")[c].alias("new_" + c) for c in cols])


def evolve(versions: DataFrame, add: dict[str, Column] | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """Adds columns with defaults and drops others in all versions, open and closed.

    The periods stay as they are: a change of columns begins no version, and
    neighbours that differed only in a dropped column stay apart.
    """
    kept = [c for c in versions.columns if c not in (*drop, *PERIOD)]
    return versions.select(*kept, *[value.alias(name) for name, value in (add or {}).items()], *PERIOD)
