"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keep(rows: DataFrame) -> DataFrame:
    """`rows`, written to a new folder under spark.checkpoint.dir and read from there.

    A checkpoint computes its rows twice and estimates its size from the plan
    before. After some rounds of joins these estimates get astronomic, and
    planning with them takes longer than the joins.
    """
    spark = rows.sparkSession
    folder = f"{spark.sparkContext.getCheckpointDir()}/graph-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _follow(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """`rows` with the nodes in `column` replaced by those they were merged into."""
    return (rows.join(merged.select(F.col("node").alias(column), F.col("into").alias("_into")), column, "left")
            .withColumn(column, F.coalesce("_into", column)).drop("_into"))


def _apart(edges: DataFrame) -> DataFrame:
    """The distinct edges between two nodes, from the larger to the smaller one."""
    return edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) with component = the smallest node of its part.

    Each round merges every node into its smallest neighbor, if that one is
    smaller, and so on along the chain; pointer jumps make that a logarithmic
    number of steps. Only edges between nodes that are still apart go on to the
    next round. In a part with many edges these are few, so its edges are
    followed about once and not in every round. Every two rounds at least halve
    the nodes that still have edges.
    """
    e = _keep(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL").distinct())
    labels = e.select(F.col("a").alias("node")).union(e.select("b")).distinct().withColumn("component", F.col("node"))
    e = _apart(e)
    while not e.isEmpty():
        merged = _keep(e.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("into")))
        while True:
            jump = _keep(_follow(merged.withColumn("old", F.col("into")), "into", merged))
            merged = jump.select("node", "into")
            if jump.filter("into != old").isEmpty():
                break
        labels = _keep(_follow(labels, "component", merged).select("node", "component"))
        # Many edges of a merged node lead to the same few others, so they are made distinct before the other end is looked up.
        e = _keep(_apart(_follow(_follow(e, "a", merged).filter("a != b").distinct(), "b", merged)))
    return labels
