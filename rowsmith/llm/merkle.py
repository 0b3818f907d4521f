"""A manifest of a dataset as a tree of hashes, with a proof for every document.

Every document is a leaf.  The leaves of a source, in the order of their ids,
form a tree in which three neighbours share a parent; the roots of the sources
form another such tree, whose root stands for the whole dataset.  A document and
its proof (the hashes beside its way up) give that root again, so one document
can be checked without reading any other.

The leaves are cut into aligned blocks.  A block keeps each of its levels as one
string of hashes, 64 hex digits each: a parent is the hash of a piece of fixed
width, and the pieces on both sides of a node are its siblings.  The blocks'
roots are leaves again, until one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.ordering import global_row_number
from rowsmith.session import cut_lineage

FANOUT = 3
#: Levels that a block climbs, and the nodes that it holds for that.
LEVELS = 5
BLOCK = FANOUT ** LEVELS
HEX = 64

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(text: Column | None = None) -> Column:
    """The hash of a document's fields, each with its length; ``text`` may replace the stored one."""
    values = [F.col(c).cast("string") if c != "text" or text is None else text for c in FIELDS]
    parts = [F.when(v.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


def _joined(hashes: Column) -> Column:
    """Hashes as one string, kept as bytes so that a piece is found without counting characters."""
    return F.array_join(hashes, "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree``, ``place``, ``total``, ``node``, ``kept``) gathered into blocks with all their ``levels``."""
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "total").agg(
        F.array_sort(F.collect_list(F.struct("place", "node", "kept"))).alias("members"))
    blocks = blocks.withColumn("level0", _joined(F.transform("members", lambda m: m["node"])))
    for k in range(LEVELS):
        below = F.col(f"level{k}")
        starts = F.sequence(F.lit(1), F.length(below), F.lit(FANOUT * HEX))
        parents = F.transform(starts, lambda i: F.sha2(F.substring(below, i, F.lit(FANOUT * HEX)), 256))
        # A tree that has come down to one node is done.
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("total") > FANOUT ** k, _joined(parents)).otherwise(below))
    return blocks.select("tree", "block", "total", "members", F.array(*[f"level{k}" for k in range(LEVELS)]).alias("levels"),
                         F.col(f"level{LEVELS}").cast("string").alias("root"))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every tier from the leaves up, and the root of each tree."""
    tiers = []
    while True:
        blocks = cut_lineage(_blocks(nodes))
        tiers.append(blocks)
        nodes = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"),
                              F.col("root").alias("node"), F.lit(None).cast("int").alias("kept"))
        if not (blocks.agg(F.max("total")).first()[0] or 0) > BLOCK:
            return tiers, nodes.select("tree", "node")


def _siblings(place: Column) -> Column:
    """What stands beside the way of one node through its block: an array of ``left`` and ``right`` strings."""
    steps = []
    for k in range(LEVELS):
        at = F.floor(place % BLOCK / FANOUT ** k).cast("int")
        within, level = at % FANOUT, F.col("levels")[k]
        left = F.substring(level, (at - within) * HEX + 1, within * HEX)
        right = F.substring(level, (at + 1) * HEX + 1, (FANOUT - 1 - within) * HEX)
        steps.append(F.when(F.col("total") > FANOUT ** k,
                            F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))))
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def _descend(tiers: list[DataFrame], above: DataFrame, *passed: str) -> DataFrame:
    """All leaves with their ``steps`` up to the end of those that ``above`` gives for each tree."""
    known = above.select("tree", F.lit(0).cast("long").alias("place"), "steps", *passed)
    for blocks in reversed(tiers):
        upper = known.select("tree", F.col("place").alias("block"), F.col("steps").alias("upper"), *passed)
        way = F.transform("members", lambda m: F.struct(m["place"].alias("place"), m["node"].alias("node"),
                                                        m["kept"].alias("kept"), _siblings(m["place"]).alias("own")))
        known = blocks.drop("root").join(upper, ["tree", "block"]).select("tree", "upper", *passed, F.inline(way)) \
            .select("tree", "place", "node", "kept", F.concat("own", "upper").alias("steps"), *passed)
    return known


def manifest(docs: DataFrame, *carried: Column) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``steps`` of every document, with the ``carried`` columns.

    ``steps`` are the siblings on the way up, level by level, as strings to the
    left and to the right; :func:`fold` retraces it.  Rows with a null source
    form a source of their own, the first.  Rows with equal or null ids are
    ordered by their hash, and repeated rows are leaves of their own.  An empty
    table gives no row.
    """
    leaves = docs.select("source", "doc_id", leaf().alias("node"), F.struct("doc_id", *carried).alias("kept"))
    numbered = global_row_number(leaves, ["source", "doc_id", "node"], "n")
    # The first number of a source names its tree and keeps the order of the sources.
    trees = numbered.groupBy(F.col("source").alias("of")).agg(F.min("n").alias("tree"), F.count("*").alias("total"))
    nodes = numbered.join(trees, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("n") - F.col("tree")).alias("place"), "total", "node", "kept")
    tiers, subroots = _climb(nodes)

    sources = global_row_number(subroots, ["tree"], "n")
    top = sources.select(F.lit(0).cast("long").alias("tree"), (F.col("n") - 1).alias("place"),
                         F.lit(sources.count()).cast("long").alias("total"), "node", F.col("tree").alias("kept"))
    top_tiers, roots = _climb(top)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    placed = _descend(top_tiers, roots.select("tree", F.col("node").alias("root"), nothing.alias("steps")), "root")
    above = placed.select(F.col("kept").alias("tree"), F.col("node").alias("subroot"), "root", "steps")
    return _descend(tiers, above, "subroot", "root").select(
        "kept.*", F.col("node").alias("leaf"), "subroot", "root", "steps")


def fold(start: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(steps, start, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """The hash of all siblings, from the leaf's up to the root's."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def verify(listed: DataFrame, found: str) -> DataFrame:
    """A manifest with the root that each row's ``found`` leaf leads to, and whether it is the right one."""
    return listed.withColumn("folded_root", fold(F.col(found), F.col("steps"))) \
        .withColumn("verified", F.col("folded_root") == F.col("root")) \
        .withColumn("proof_sha256", proof_digest(F.col("steps")))
