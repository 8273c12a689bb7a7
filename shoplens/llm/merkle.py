"""A Merkle tree over the rows of a table, built and proved level by level.

Rows are leaves in a given order, one tree per group; 16 neighbouring nodes make a
parent, and the groups' roots make the tree of the whole table in the same way.

A level is a *slot pivot*: conditional aggregates spread the children of each parent into
16 slot columns.  All slots run together and hashed are the parent.  A child's siblings are
the slots but its own, so a proof is a join of each level with the one above, and any row
can be checked against the root without the rest of the table.

Hashes are SHA-256 in lower-case hex, of the hex texts of what they cover.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplens.llm.files import stored

FANOUT = 16
SLOTS = [f"slot{i}" for i in range(FANOUT)]
ROW_BITS = 33                   # monotonically_increasing_id: partition, then row within it


def row_hash(*values: Column) -> Column:
    """Hash of a row's values: each ``-`` if null, else its byte count, a colon and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df``, stored, with each row's place from 0 in ``order`` over the whole table.

    Rows are sorted in ranges of their own; only one count per range meets in one task.
    """
    spot = F.monotonically_increasing_id()
    ranged = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_spot", spot),
                    "ranges").withColumn("_range", F.shiftright("_spot", ROW_BITS))
    before = W.orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    starts = (ranged.groupBy("_range").agg(F.count("*").alias("_n"))
              .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    row = F.col("_spot").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (ranged.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + row)
            .drop("_range", "_spot", "_start"))


class Level(NamedTuple):
    """Nodes (tree, place, width, hash) and the parents that they have, with their slots.

    ``width`` counts the tree's nodes on this level; a tree ends where it is 1.
    """
    nodes: DataFrame
    parents: DataFrame


def grow(nodes: DataFrame, widest: int) -> list[Level]:
    """The levels above ``nodes``, of which the largest tree has ``widest``; the last holds roots."""
    levels = []
    while widest > 1:
        children = nodes.where("width > 1").select(
            "tree", "width", "hash", F.floor(F.col("place") / FANOUT).alias("parent"),
            (F.col("place") % FANOUT).alias("slot"))
        slots = [F.max(F.when(F.col("slot") == i, F.col("hash"))).alias(s) for i, s in enumerate(SLOTS)]
        parents = stored(children.groupBy("tree", "parent", "width").agg(*slots), "tree_levels")
        levels.append(Level(nodes, parents))
        nodes = parents.select("tree", F.col("parent").alias("place"),
                               F.ceil(F.col("width") / FANOUT).alias("width"),
                               F.sha2(F.concat_ws("", *SLOTS), 256).alias("hash"))
        widest = -(-widest // FANOUT)
    return [*levels, Level(nodes, None)]


def roots(levels: list[Level]) -> DataFrame:
    """(tree, hash) of every tree's root."""
    return reduce(DataFrame.union, [v.nodes.where("width = 1").select("tree", "hash") for v in levels])


def siblings() -> Column:
    """What stands left and right of the node in ``slot`` among its parent's children."""
    slot = F.col("slot")
    return F.struct(F.concat_ws("", *[F.when(slot > i, F.col(s)) for i, s in enumerate(SLOTS)]).alias("left"),
                    F.concat_ws("", *[F.when(slot < i, F.col(s)) for i, s in enumerate(SLOTS)]).alias("right"))


def with_paths(levels: list[Level], above: DataFrame) -> DataFrame:
    """The lowest level's nodes with the columns of ``above`` (tree, path, ...) of their tree,
    each node's own siblings on all levels coming first in ``path``."""
    more = [c for c in above.columns if c not in ("tree", "path")]
    found = None
    for level in reversed(levels):
        nodes = level.nodes
        ends = nodes.where("width = 1").join(above, "tree")
        if level.parents is not None:
            known = level.parents.drop("width").join(
                found.select("tree", F.col("place").alias("parent"), "path", *more), ["tree", "parent"])
            inner = (nodes.where("width > 1").withColumn("parent", F.floor(F.col("place") / FANOUT))
                     .withColumn("slot", F.col("place") % FANOUT).join(known, ["tree", "parent"])
                     .withColumn("path", F.concat(F.array(siblings()), "path")))
            ends = ends.unionByName(inner.select(*ends.columns))
        found = ends
    return found


def prove(rows: DataFrame, leaf: str, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``subroot`` (of its group's tree), ``root`` and ``path``, its proof.

    ``leaf`` names the column of hashes.  A tree takes the rows of one ``group`` in ``order``;
    ties stand in order of their hash, so repeated rows are leaves of their own.  Groups,
    null first, stand in the order of their bytes.  ``path`` lists what stands left and
    right of the row's ancestors, from the leaf to the root; a table of one row has none.
    An empty table gives an empty result.  Columns of ``rows`` named like results go.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    keys = [f"key{i}" for i in range(len(order))]
    leaves = stored(rows.select(F.struct(*[F.col(c) for c in kept]).alias("row"), F.col(group).alias("group"),
                                *[F.col(c).alias(k) for c, k in zip(order, keys)],
                                F.col(leaf).alias("hash")), "leaves")
    placed = numbered(leaves, ["group", *keys, "hash"], "at").drop(*keys)
    groups = numbered(placed.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("width")),
                      ["first"], "tree")
    widest, count = groups.agg(F.max("width"), F.count("*")).first()
    of_group = groups.withColumnRenamed("group", "of")
    nodes = (placed.join(of_group, F.col("group").eqNullSafe(F.col("of")))
             .select("row", "tree", "width", "hash", (F.col("at") - F.col("first")).alias("place")))

    trees = grow(nodes, widest or 0)
    subroots = stored(roots(trees).select(F.lit(0).alias("tree"), F.col("tree").alias("place"),
                                          F.lit(count).alias("width"), "hash"), "subroots")
    top = grow(subroots, count)
    root = roots(top).select("hash").first()
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    whole = with_paths(top, rows.sparkSession.range(1).select(F.lit(0).alias("tree"), no_path.alias("path")))
    above = stored(whole.select(F.col("place").alias("tree"), "path", F.col("hash").alias("subroot")), "proofs")
    return with_paths(trees, above).select("row.*", "subroot", F.lit(root and root[0]).alias("root"), "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and what stands beside its ancestors."""
    return F.aggregate(path, leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def path_text(path: Column) -> Column:
    """All siblings of a proof run together, from the leaf's to the root's, left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")
