"""Network components against union-find, the risk model's held-out quality, and store resume."""

from __future__ import annotations

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

import feed_model as M

from farebox import load_tables
from farebox.operators import network, risk
from farebox.operators.graph import connected_components


def test_network_components_match_union_find(spark, small_dir):
    stations = {s["id"] for s in M.load(small_dir, "station")}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    lines_of = {}
    for line in M.load(small_dir, "transit_line"):
        ids = [s["station_id"] for s in (line["stops"] or []) if s["station_id"] in stations]
        for i in ids:
            parent.setdefault(i, i)
            lines_of.setdefault(i, set()).add(line["code"])
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    exp = {(i, min(members), len(lines_of[i])) for members in groups.values() for i in members}
    got = {tuple(r) for r in network.network_components(load_tables(spark, small_dir)).collect()}
    assert got == exp


def test_edges_of_a_large_part_are_followed_once(spark, monkeypatch):
    random.seed(4)
    # Made up: a part in which every node has many edges, and a chain whose nodes are in no order.
    dense = {(a, b) for a in range(1, 300) for b in random.sample(range(300), 20) if a > b} | {(a, a - 1) for a in range(1, 300)}
    chain = random.sample(range(1000, 1040), 40)
    edges = spark.createDataFrame([*dense, *zip(chain, chain[1:]), (5000, 5000), (5001, None)], "src long, dst long")
    join, made = type(edges).join, []

    def counted(*args, **kwargs):
        rows = join(*args, **kwargs)
        made.append(rows.count())
        return rows

    monkeypatch.setattr(type(edges), "join", counted)
    got = sorted(map(tuple, connected_components(edges).collect()))
    assert got == [(i, 0) for i in range(300)] + [(i, 1000) for i in range(1000, 1040)] + [(5000, 5000)]
    assert len([n for n in made if n >= len(dense) / 2]) == 1 and sum(made) < 3 * len(dense)


def test_payment_risk_auc(spark, data_dir_01):
    t = load_tables(spark, data_dir_01)
    scored = risk.payment_risk_model(t)
    assert scored.filter((F.col("p_paid") < 0) | (F.col("p_paid") > 1)).count() == 0
    odd_ids = t.billing.filter(F.col("id") % 2 == 1).count()
    assert scored.count() == odd_ids
    labels = t.billing.select("id", F.col("is_paid").cast("double").alias("label")).filter("label IS NOT NULL")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_paid", labelCol="label").evaluate(scored.join(labels, "id"))
    assert auc >= 0.60
