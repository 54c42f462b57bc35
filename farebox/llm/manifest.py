"""A Merkle manifest of a table: one hash for all rows, one for each group, and a proof for every row.

Rows are the leaves. The leaves of a group, in key order, are hashed in runs of
16 until one node remains, the group's root; the roots of the groups, in order
of the groups, are hashed in the same way into the root of the table. Whoever
holds the root can check one row with the siblings on its way up, without
reading any other row.

Each level is a pivot: conditional aggregates spread the children of a parent
into 16 slots. All slots together are hashed into the parent; all but a child's
own slot are its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FANOUT = 16

_STEP = "array<struct<left:string,right:string>>"


def row_hash(*fields: str | Column) -> Column:
    """Hex SHA-256 of the fields: each is its length in bytes, a colon and its text, or a dash if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of `path`."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings of a path as one text, level by level, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def manifest(rows: DataFrame, group: str, key: str, leaf: Column, **carried: Column) -> DataFrame:
    """One row per row of the table: its key, leaf, group_root, root, and the path from leaf to root.

    `leaf` is the row's hash, see `row_hash`. `carried` are further columns to
    return with each row; they have no part in the hashes. Rows without a group
    form one, before all others. Rows with equal keys are ordered by their
    hashes, so repeated rows are leaves of their own and the order of the table
    never matters. An empty table gives no rows.
    """
    leaves = rows.select(F.struct(F.col(group).alias("group")).alias("tree"), F.col(key).alias("key"), leaf.alias("node"),
                         F.struct(F.col(key).alias("key"), *(c.alias(name) for name, c in carried.items())).alias("carried"))
    # Hashes are read more than once from here on; whole texts are read only for them.
    levels = _climb(_numbered(leaves.checkpoint()))
    group_roots = levels[-1].select(F.struct(F.lit(0).alias("group")).alias("tree"), F.col("tree.group").alias("key"), "node",
                                    F.struct(F.col("tree.group").alias("group")).alias("carried"))
    upper = _climb(_numbered(group_roots))
    top = upper[-1].select("tree", "pos", F.array().cast(_STEP).alias("path"), F.col("node").alias("root"))
    groups = _descend(upper, top).select(F.struct("carried.group").alias("tree"), F.lit(0).cast("long").alias("pos"), "path",
                                         "root", F.col("node").alias("group_root"))
    return _descend(levels, groups).select(F.col("carried.key").alias(key), F.col("node").alias("leaf"), "group_root", "root", "path",
                                           *(F.col("carried")[name].alias(name) for name in carried))


def _numbered(nodes: DataFrame) -> DataFrame:
    """Nodes with their place `pos` in their tree, by key, and the tree's number of nodes `n`.

    The nodes are sorted over all tasks. A node's place is that within its task
    plus the nodes of the tree in earlier tasks, so a tree may fill many tasks.
    """
    order = ["tree", "key", "node"]
    placed = (nodes.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("at", F.monotonically_increasing_id())
              .withColumn("task", F.shiftright("at", 33)).checkpoint())
    runs = placed.groupBy("tree", "task").agg(F.count("*").alias("length"), F.min("at").alias("first"))
    of_tree = Window.partitionBy("tree")
    before = F.sum("length").over(of_tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "task", F.sum("length").over(of_tree).alias("n"),
                       (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(runs, ["tree", "task"]).select("tree", (F.col("at") + F.col("shift")).alias("pos"), "n", "node", "carried")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The levels above the nodes, the last of which has one node per tree."""
    levels = []
    while True:
        slots = [F.max(F.when(F.col("pos") % FANOUT == i, F.struct("node", "carried"))).alias(f"slot{i}") for i in range(FANOUT)]
        children = F.array_compact(F.array(*(f"slot{i}" for i in range(FANOUT))))
        level = (nodes.groupBy("tree", F.floor(F.col("pos") / FANOUT).alias("pos"), "n").agg(*slots)
                 .select("tree", "pos", F.ceil(F.col("n") / FANOUT).alias("n"), (F.col("n") == 1).alias("alone"), children.alias("children"))
                 # The last node of a tree is not hashed again while larger trees go on.
                 .withColumn("node", F.when(F.col("alone"), F.col("children")[0]["node"])
                             .otherwise(F.sha2(F.array_join("children.node", ""), 256))).checkpoint())
        levels.append(level)
        if (level.agg(F.max("n")).first()[0] or 1) == 1:
            return levels
        nodes = level.select("tree", "pos", "n", "node", F.lit(None).cast("int").alias("carried"))


def _descend(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The nodes below the levels with their paths; `paths` has those of the highest nodes, and columns to hand down."""
    handed = [c for c in paths.columns if c not in ("tree", "pos", "path")]
    for level in reversed(levels):
        def child(node: Column, slot: Column) -> Column:
            others = F.transform(F.col("children"), lambda c: c["node"])
            step = F.struct(F.array_join(F.slice(others, 1, slot), "").alias("left"),
                            F.array_join(F.slice(others, slot + 2, FANOUT), "").alias("right"))
            return F.struct(slot.alias("slot"), node["node"].alias("node"), node["carried"].alias("carried"), step.alias("step"))

        paths = (level.select("tree", "pos", "alone", "children").join(paths, ["tree", "pos"])
                 .select("*", F.explode(F.transform("children", child)).alias("child"))
                 .select("tree", (F.col("pos") * FANOUT + F.col("child.slot")).alias("pos"), "child.node", "child.carried", *handed,
                         F.when(F.col("alone"), F.col("path")).otherwise(F.concat(F.array("child.step"), "path")).alias("path")))
        last, paths = paths, paths.drop("node", "carried")
    return last
