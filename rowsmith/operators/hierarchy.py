"""Walking an adjacency-list hierarchy (id, parent) by pointer doubling.

A recursive CTE walks the tree one level per step, a join and a job per level.
Pointer doubling needs ``ceil(log2(depth))`` rounds instead: each node keeps a
pointer to an ancestor, and one round joins it to that one and takes over its
pointer, doubling the distance covered.  Levels and counts need one number per
node; only :func:`ancestors` carries the whole list, because that is its result.
Every round is checkpointed to the shared checkpoint folder, which cuts the
lineage and makes the loop restartable after a lost executor.

The join is on the jump target, which for late rounds is mostly the root: a
hot key on one side only, which AQE's skew-join handling splits.  A node that
turns up among its own ancestors is on a cycle, and the job fails instead of
looping; depth has no limit.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import cut_lineage, ensure_checkpoint_dir


def ancestors(edges: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Every node with ``ups``: its ancestors nearest first (parent, grandparent, ...).

    Ancestry stops at a node whose parent is NULL or is not a node.
    """
    nodes = edges.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    known = nodes.select(F.col("id").alias("parent"), F.lit(True).alias("_known"))
    state = (nodes.join(known, "parent", "left")
             .select("id", F.when(F.col("_known"), F.array("parent")).otherwise(F.array().cast("array<long>"))
                     .alias("ups"),
                     F.when(F.col("_known"), F.col("parent")).alias("jump_from")))
    # jump_from is the farthest known ancestor; its own list extends ours.
    while True:
        state, pending, cyclic = _settle(state)
        if cyclic is not None:
            raise RuntimeError(f"the parent links of node {cyclic} lead back to it")
        if pending == 0:
            return state.select(F.col("id").alias(id_col), "ups")
        target = state.select(F.col("id").alias("jump_from"), F.col("ups").alias("_more"),
                              F.col("jump_from").alias("_next"))
        state = (state.join(target, "jump_from", "left")
                 .select("id",
                         F.when(F.col("jump_from").isNotNull(), F.concat("ups", "_more")).otherwise(F.col("ups"))
                         .alias("ups"),
                         F.when(F.col("jump_from").isNotNull(), F.element_at(F.concat("ups", "_more"), -1))
                         .alias("_last"),
                         F.col("_next"))
                 .select("id", "ups", F.when(F.col("_next").isNotNull(), F.col("_last")).alias("jump_from")))


def _settle(state: DataFrame) -> tuple[DataFrame, int, int | None]:
    """Checkpoint a round; also its open jumps, and the first node that is its own ancestor."""
    ensure_checkpoint_dir(state.sparkSession)
    cached = state.persist()
    pending, cyclic = cached.agg(F.count("jump_from"), F.min(F.when(F.array_contains("ups", F.col("id")), F.col("id")))).first()
    done = cached.checkpoint(eager=True)
    cached.unpersist()
    return done, pending, cyclic


def _links(edges: DataFrame, id_col: str, parent_col: str) -> tuple[DataFrame, int]:
    """Every node with its parent as ``to`` (null at the end of a line), and how many nodes there are."""
    nodes = edges.select(F.col(id_col).alias("id"), F.col(parent_col).alias("to"))
    linked = cut_lineage(nodes.join(nodes.select(F.col("id").alias("to"), F.lit(True).alias("_known")), "to", "left")
                         .select("id", F.when(F.col("_known"), F.col("to")).alias("to")))
    return linked, linked.count()


def _fail_on_cycle(pending: DataFrame, reach: int, nodes: int) -> None:
    if reach > nodes:
        raise RuntimeError(f"the parent links above node {pending.first()['id']} form a cycle")


def levels_below(edges: DataFrame, id_col: str, parent_col: str, top: int) -> DataFrame:
    """``top`` and every node below it, with ``lvl`` = its distance below.

    Each node carries one pointer upward and how far it leads; a round lets it
    take over its target's pointer, which doubles the distance.  Nodes that have
    reached the end of their line leave the loop.
    """
    linked, n_nodes = _links(edges, id_col, parent_col)
    linked = linked.withColumn("to", F.when(F.col("id") != top, F.col("to")))
    pending = linked.where(F.col("to").isNotNull()).select("id", "to", F.lit(1).alias("dist"))
    arrived = linked.where(F.col("to").isNull()).select("id", F.lit(0).alias("dist"), F.col("id").alias("end"))
    reach = 1
    while not pending.isEmpty():
        _fail_on_cycle(pending, reach, n_nodes)
        targets = pending.unionByName(arrived, allowMissingColumns=True).select(
            F.col("id").alias("to"), F.col("to").alias("next"), F.col("dist").alias("more"), "end")
        # Every target exists.  A left join keeps the partitions of ``pending``, where an inner one may
        # take those of all earlier rounds, more in each.
        moved = cut_lineage(pending.join(targets, "to", "left").select(
            "id", F.col("next").alias("to"), (F.col("dist") + F.col("more")).alias("dist"), "end"))
        pending = moved.where(F.col("to").isNotNull()).select("id", "to", "dist")
        arrived = arrived.unionByName(moved.where(F.col("to").isNull()).select("id", "dist", "end"))
        reach *= 2
    return arrived.where(F.col("end") == top).select(F.col("id").alias(id_col), F.col("dist").alias("lvl"))


def subtree_sizes(edges: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """The number of nodes strictly below each node that has any.

    In round k a node hands the count of its nearest 2**k levels to the ancestor
    2**k above it.  Counts are added up before the shuffle, and a node with no
    ancestor that far up leaves the loop.
    """
    linked, n_nodes = _links(edges, id_col, parent_col)
    state = linked.where(F.col("to").isNotNull()).withColumn("size", F.lit(1).cast("long"))
    handed, reach = [], 1
    while not state.isEmpty():
        _fail_on_cycle(state, reach, n_nodes)
        gains = state.groupBy(F.col("to").alias("id")).agg(F.sum("size").alias("gain"))
        handed.append(gains)
        further = state.select(F.col("id").alias("to"), F.col("to").alias("next"))
        state = cut_lineage(state.join(further, "to").join(gains, "id", "left").select(
            "id", F.col("next").alias("to"), (F.col("size") + F.coalesce("gain", F.lit(0))).alias("size")))
        reach *= 2
    if not handed:
        return linked.where(F.lit(False)).select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("total"))
    return functools.reduce(DataFrame.unionByName, handed).groupBy(F.col("id").alias(id_col)).agg(F.sum("gain").alias("total"))
