"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

The rows of each group, such as a source, are the leaves of one tree, in order.
Runs of ``FANOUT`` consecutive nodes become one parent until a tree has a single
node, its subroot; the subroots are the leaves of one more tree, whose top is the
root.  A proof is the list of a row's siblings on the way up.  Whoever holds a row,
its proof and the root can tell whether the row is the one the manifest was made
of, without the other rows.

Each level is one aggregation: conditional aggregates spread the children of a
parent into ``FANOUT`` slot columns.  The columns joined give the parent's digest,
and the columns without a child's own slot give the child's siblings.  On the way
down, a parent hands its own proof to its children, so a level costs a join of a
sixteenth of the rows below it.  Groups are numbered in sampled ranges, so a group
that holds most rows is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventforge.llm.common import stored
from eventforge.operators.sequences import local_window, range_buckets, with_prior

FANOUT = 16
STEP = "array<struct<left:string,right:string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over the columns: each value's bytes as UTF-8 after their number and
    a colon, a single ``-`` for NULL, so that no two rows give the same input."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``pos``, a node's place in its tree, from 0."""
    columns = [F.col(c) for c in order]
    ranged = range_buckets(nodes, ["tree"], columns)
    local = ranged.withColumn("_n", F.row_number().over(local_window(["tree"], columns)))
    placed = with_prior(local, ["tree"], {"_before": ("sum", F.count("*"))})
    return placed.select("tree", (F.col("_n") - 1 + F.coalesce("_before", F.lit(0))).alias("pos"), "node")


def _slots() -> list[Column]:
    return [F.col(f"slot_{i}") for i in range(FANOUT)]


def _alone() -> Column:
    """A tree's only node is its top: nothing is hashed above it."""
    return (F.col("pos") == 0) & F.col("slot_1").isNull()


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """All levels above (tree, pos, node), up to one row per tree.  A row is a
    parent: tree, pos, its children's slots, and its digest."""
    levels, size = [], (nodes.agg(F.max("pos")).first()[0] or 0) + 1
    while not levels or size > 1:
        slot = F.col("pos") % FANOUT
        parents = nodes.groupBy("tree", F.floor(F.col("pos") / FANOUT).alias("pos")).agg(
            *(F.first(F.when(slot == i, F.col("node")), ignorenulls=True).alias(f"slot_{i}") for i in range(FANOUT)))
        joined = F.sha2(F.concat_ws("", *(s["hash"] for s in _slots())), 256)
        levels.append(stored(parents.withColumn("hash", F.when(_alone(), F.col("slot_0.hash")).otherwise(joined)), "merkle-level"))
        nodes = levels[-1].select("tree", "pos", F.struct("hash").alias("node"))
        size = -(-size // FANOUT)
    return levels


def _children(parents: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Each child of (tree, pos, slots, path) with its own path: its siblings, then the parent's."""
    hashes = [s["hash"] for s in _slots()]
    rows = []
    for i, slot in enumerate(_slots()):
        own = F.struct(F.concat_ws("", *hashes[:i]).alias("left"), F.concat_ws("", *hashes[i + 1:]).alias("right"))
        path = F.when(_alone(), F.col("path")).otherwise(F.concat(F.array(own), F.col("path")))
        rows.append(F.when(slot.isNotNull(), F.struct((F.col("pos") * FANOUT + i).alias("pos"), slot.alias("node"), path.alias("path"))))
    return parents.select("tree", *carried, F.explode(F.array_compact(F.array(*rows))).alias("c")).select("tree", *carried, "c.*")


def _prove(levels: list[DataFrame], tops: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The leaves with their paths, given those of the trees' tops (tree, path, carried)."""
    above = tops.withColumn("pos", F.lit(0).cast("long"))
    for level in reversed(levels):
        above = _children(level.drop("hash").join(above.select("tree", "pos", "path", *carried), ["tree", "pos"]), carried)
    return above


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings of a path as one text, level by level, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def manifest(docs: DataFrame, columns: Sequence[str], group_col: str = "source", id_col: str = "doc_id",
             beside: Column | None = None) -> DataFrame:
    """Per row: id, leaf, subroot, root, path, and ``beside``, any value of the row.

    ``columns`` make the leaf's digest.  Trees hold the rows of one group by
    ascending id, and follow each other by group, NULL first, then by UTF-8
    bytes.  Rows that repeat an id are ordered by their digests; a NULL id comes
    first.  A table without rows has no root and gives no rows."""
    group = F.col(group_col).cast("string")
    node = F.struct(row_digest([F.col(c) for c in columns]).alias("hash"), F.col(id_col).alias("id"),
                    (F.lit(None).cast("string") if beside is None else beside).alias("beside"))
    # Group texts get a first letter, so that NULL can be the empty text: joins match it, and it sorts first.
    leaves = stored(docs.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), node.alias("node")), "merkle-leaves")
    trees = _grow(_numbered(leaves, ["node.id", "node.hash", "node.beside"]))
    subroots = trees[-1].select(F.lit("").alias("tree"), F.struct("hash", F.col("tree").alias("id")).alias("node"))
    forest = _grow(_numbered(subroots, ["node.id"]))
    top = forest[-1].select("tree", F.array().cast(STEP).alias("path"), F.col("hash").alias("root"))
    placed = _prove(forest, top, ["root"]).select(
        F.col("node.id").alias("tree"), "path", F.col("node.hash").alias("subroot"), "root")
    return _prove(trees, stored(placed, "merkle-subroots"), ["subroot", "root"]).select(
        F.col("node.id").alias("id"), F.col("node.hash").alias("leaf"), "subroot", "root", "path", F.col("node.beside").alias("beside"))
