"""Approximate nearest neighbours by inner product, from projections to few dimensions.

Vectors get one more component, so that the largest inner product is the
smallest distance. Random projections keep distances on average: the squared
ratio of the projected to the true distance follows a chi-square distribution.
A kd-tree cuts the projected space into cells. A query first looks into its own
cell; then into all others near enough that, by a chi-square test, they may
still hold a closer vector than the ones it has.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Projected dimensions; even, so that the chi-square distribution has a closed form.
DIMENSIONS = 6
#: Vectors on which the kd-tree is fitted, vectors in a cell, and cells at most.
SAMPLE, CELL, MOST_CELLS = 20_000, 8192, 4096


def chi_square_quantile(share: float, dimensions: int = DIMENSIONS) -> float:
    """The value below which this share of a chi-square distribution lies."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 4
        below = 1 - math.exp(-x) * sum(x ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (2 * x, high) if below < share else (low, 2 * x)
    return high


def _cells(points: np.ndarray, cells: int) -> np.ndarray:
    """Boxes (cell, lower and upper, dimension) of a kd-tree with about this many leaves."""
    boxes = [(points, np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf))]
    while len(boxes) < cells:
        points, low, high = boxes.pop(0)
        if not len(points):
            return np.array([(b[1], b[2]) for b in [*boxes, (points, low, high)]])
        widest = int(np.argmax(np.ptp(points, axis=0)))
        cut = float(np.median(points[:, widest]))
        below, above = high.copy(), low.copy()
        below[widest] = above[widest] = cut
        side = points[:, widest] < cut
        boxes += [(points[side], low, below), (points[~side], above, high)]
    return np.array([(low, high) for _, low, high in boxes])


def _distances(points: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Squared distances of points to boxes."""
    out = np.zeros((len(points), len(boxes)))
    for i in range(points.shape[1]):
        x = points[:, i, None]
        out += np.maximum(0, np.maximum(boxes[:, 0, i] - x, x - boxes[:, 1, i])) ** 2
    return out


def _best(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, confidence: float = 0.99) -> DataFrame:
    """The k vectors with the largest inner product for each query.

    `vectors` has a unique vec_id and an embedding; rows for which `queries`
    holds are the queries, and all rows but the query's own are candidates. A
    vector closer than those found is missed with a chance of at most
    1 - `confidence`. Null and zero vectors and those with null, infinite or
    NaN components take no part; nor do vectors of another length than most.

    Returns query_id, rank (from 1), vec_id and score (the inner product in
    double precision), ties by the smaller vec_id; fewer than k rows only if
    there are fewer candidates.
    """
    values = F.col("embedding").cast("array<double>")
    sane = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    vectors = (vectors.select("vec_id", values.alias("x"), F.coalesce(queries, F.lit(False)).alias("asks"))
               .filter(F.coalesce(sane, F.lit(False))).withColumn("size", F.size("x")))
    norm = F.aggregate("x", F.lit(0.0), lambda a, b: a + b * b)
    shape = vectors.groupBy("size").agg(F.count("*").alias("n"), F.max(norm).alias("most"), F.sum(F.col("asks").cast("long")).alias("asking")
                                        ).orderBy(F.desc("n"), "size").first()
    out = "query_id long, vec_id long, score double"
    if shape is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, most = shape["size"], shape["most"]
    directions = np.random.default_rng(3).normal(size=(size + 1, DIMENSIONS))

    def project(x: np.ndarray, query: bool) -> np.ndarray:
        # Added in order, so that equal vectors are in one place; a matrix product can round them differently.
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(0, most - sum(a * a for a in x.T)))
        return sum(a[:, None] * direction for a, direction in zip((*x.T, rest), directions))

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)

    vectors = vectors.filter(F.col("size") == size).drop("size")
    step = max(1, shape["n"] // SAMPLE)
    sample = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(step)) == 0).select("x").toPandas()
    boxes = _cells(project(np.array(sample["x"].tolist()).reshape(-1, size), False), min(MOST_CELLS, -(-shape["n"] // CELL)))

    @F.arrow_udf("int")
    def cell_of(x: pa.Array) -> pa.Array:
        return pa.array(_distances(project(matrix(x), False), boxes).argmin(axis=1).astype(np.int32))

    @F.arrow_udf("array<int>")
    def cells_near(x: pa.Array, score: pa.Array) -> pa.Array:
        """The nearest cell without a score, else all others that pass the test."""
        x, score = matrix(x), score.to_numpy(zero_copy_only=False)
        near = _distances(project(x, True), boxes)
        first = near.argmin(axis=1)
        true = np.maximum(0, (x * x).sum(axis=1) + most - 2 * score)
        far = near > chi_square_quantile(confidence) * true[:, None]
        far[np.arange(len(x)), first] = True
        return pa.array([[f] if np.isnan(s) else np.flatnonzero(~row) for f, s, row in zip(first, score, far)], pa.list_(pa.int32()))

    # Crowded cells and many queries are dealt to blocks, and each pair of blocks is compared in a task.
    # Of equal vectors, a query needs the k with the smallest vec_id besides itself.
    copy = F.row_number().over(Window.partitionBy("x").orderBy("vec_id"))
    placed = (vectors.select("vec_id", "x").withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy")
              .withColumn("cell", cell_of("x")).checkpoint())
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / CELL).cast("int").alias("parts"))
    asked = max(1, -(-shape["asking"] // CELL))
    stored = (placed.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
              .select("cell", "part", F.explode(F.sequence(F.lit(0), F.lit(asked - 1))).alias("asked"),
                      F.col("vec_id").alias("there_id"), F.col("x").alias("there_x")))

    def compare(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        there = there.sort_values("there_id")
        ids, x = there["there_id"].to_numpy(), np.array(there["there_x"].tolist())
        # Two scores of a matrix product can be off by this much; those near the bound are added up in order.
        slack = 4 * size * np.finfo(float).eps * most
        found = []
        for at in range(0, len(asking), 256):
            part = asking.iloc[at:at + 256]
            asked_x = np.array(part["x"].tolist())
            scores = asked_x @ x.T
            scores[part["vec_id"].to_numpy()[:, None] == ids] = -np.inf
            bound = np.maximum(np.nan_to_num(part["score"].to_numpy(float), nan=-np.inf), -np.finfo(float).max)
            if len(ids) > k:  # the k-th largest; equal ones stay until all are ranked
                bound = np.maximum(bound, np.partition(scores, -k, axis=1)[:, -k])
            row, column = np.nonzero(scores >= bound[:, None] - slack)
            exact = sum(a[row] * b[column] for a, b in zip(asked_x.T, x.T))
            part = pd.DataFrame({"query_id": part["vec_id"].to_numpy()[row], "vec_id": ids[column], "score": exact})
            part = part.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            found.append(part.groupby("query_id").head(k))
        return pd.concat(found)

    def search(asking: DataFrame) -> DataFrame:
        """The best of the cells each query names; only those not below its score."""
        sent = (asking.select("vec_id", "x", "score", F.explode("cells").alias("cell")).join(sizes, "cell")
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .withColumn("asked", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(asked)).cast("int")))
        return sent.groupBy("cell", "part", "asked").cogroup(stored.groupBy("cell", "part", "asked")).applyInPandas(compare, out)

    asking = vectors.filter("asks").select("vec_id", "x")
    first = _best(search(asking.withColumn("score", F.lit(None).cast("double")).withColumn("cells", cells_near("x", "score"))), k).checkpoint()
    bound = first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "score")
    lowest = F.lit(-float(most) * 4)  # fewer than k so far: every cell may hold one
    again = (asking.join(bound, "vec_id", "left").withColumn("score", F.coalesce("score", lowest))
             .withColumn("cells", cells_near("x", "score")))
    pairs = first.drop("rank").unionByName(search(again))
    return _best(pairs, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
