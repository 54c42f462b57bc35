"""Surrogate ids for new rows without a global sort in one task.

Rows are ranked inside fixed-width buckets of a unique numeric order key,
and each bucket is offset by the row counts of the buckets before it. Only
the per-bucket counts (one row per bucket) are ordered together, so the
numbering is parallel, gap-free and the same on every rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 16


def assign_ids(df: DataFrame, id_col: str, order_col: str, top: DataFrame | int,
               bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add `id_col` = top + 1, top + 2, ... in `order_col` order.

    `top` is the highest id already stored, as an int or a one-row
    DataFrame with a column `top`.
    """
    if isinstance(top, DataFrame):
        top = top.first()["top"] or 0
    # The rows are counted and then numbered; a checkpoint makes both passes
    # see the same rows and computes the input once.
    df = df.checkpoint()
    b = df.withColumn("_bucket", F.floor(F.col(order_col) / bucket_width))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (b.groupBy("_bucket").agg(F.count("*").alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_bucket", "_off"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col))
    return (b.join(offsets, "_bucket")
            .withColumn(id_col, (F.lit(int(top)) + F.col("_off") + rank).cast("bigint"))
            .drop("_bucket", "_off"))


def count_within(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add `name` = 1, 2, ... to the rows of each group in `order`.

    Rows are sorted over all tasks. A row's number is that within its task plus
    the rows of its group in earlier tasks, so a group may fill many tasks.
    """
    placed = (df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
              .withColumn("_at", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_at", 33)).checkpoint())
    runs = placed.groupBy(group, "_task").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(runs, [group, "_task"]).withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")
