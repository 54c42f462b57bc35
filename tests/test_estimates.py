"""Sketch-based estimates stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

import feed_model as M

from farebox import load_tables
from farebox.operators import journeys


def test_distinct_travelers_per_station_day(spark, small_dir):
    t = load_tables(spark, small_dir)
    exact = t.journey.groupBy("start_station", F.to_date("start_time").alias("day")).agg(
        F.count_distinct("traveler_id").alias("x"))
    j = journeys.approx_station_daily_travelers(t).join(exact, ["start_station", "day"], "full").collect()
    assert all(r.travelers is not None and r.x is not None for r in j)
    assert all(r.travelers == r.x for r in j if r.x <= 50)
    close = sum(abs(r.travelers - r.x) <= 0.05 * r.x for r in j)
    assert close >= 0.95 * len(j)
    assert all(abs(r.travelers - r.x) <= 0.2 * r.x for r in j)


def test_duration_quantile_ranks(spark, small_dir):
    stations = {s["id"]: s["type_code"] for s in M.load(small_dir, "station")}
    seen, per_type = set(), {}
    for j in M.load(small_dir, "journey"):
        if j["id"] in seen or j["end_time"] is None or j["start_station"] not in stations:
            continue
        seen.add(j["id"])
        d = (j["end_time"] - j["start_time"]).total_seconds() / 60
        if 0 < d <= 24 * 60:
            per_type.setdefault(stations[j["start_station"]], []).append(d)
    got = {r.type_code: r for r in journeys.approx_journey_duration_quantiles(load_tables(spark, small_dir)).collect()}
    assert set(got) == set(per_type)
    for code, values in per_type.items():
        values.sort()
        n = len(values)
        assert got[code].journeys == n
        for q, v in ((0.5, got[code].p50), (0.9, got[code].p90), (0.99, got[code].p99)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(rk - want) for rk in ranks) <= max(1, 0.01 * n)
