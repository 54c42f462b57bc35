"""Loads and closures equal a count over every quickest route of small random networks."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from helpers import tables
from test_travel_times import search

from farebox.operators import routes

TYPES = [{"code": "A", "avg_interval": 2}, {"code": "B", "avg_interval": 4}, {"code": "C", "avg_interval": 0}]


def network(seed: int) -> list[dict]:
    random.seed(seed)
    return [{"code": f"l{i}", "type_code": random.choice("AABBC"), "stops": [
        {"station_id": random.choice([*range(12), 99]), "position": random.choice([*range(6), None])} for _ in range(random.randrange(7))]}
        for i in range(9)] + [{"code": "none", "type_code": "A", "stops": None}]


def journeys() -> list[dict]:
    found = [{"id": i, "traveler_id": 1, "start_time": dt.datetime(2024, 1, 1 + i % 5, random.choice([0, 8, 23])),
              "start_station": random.randrange(13), "end_station": random.randrange(13)} for i in range(150)]
    return found + found[:20]  # some are delivered twice


def given(spark, lines: list[dict], trips: list[dict]):
    stops = [line | {"stops": line["stops"] and [(s["station_id"], s["position"]) for s in line["stops"]]} for line in lines]
    return tables(spark, station=[{"id": i} for i in range(12)], transport_type=TYPES, transit_line=stops, journey=trips)


def minutes_between(lines: list[dict]) -> dict:
    found = search(lines, TYPES, set(range(12)))
    return found | {(b, a): m for (a, b), m in found.items()}


def all_quickest(lines: list[dict]) -> dict:
    """Every quickest route of each pair, written out station by station."""
    minutes, interval = minutes_between(lines), {t["code"]: t["avg_interval"] for t in TYPES}
    steps = {}
    for line in lines:
        stops = [s for s in line["stops"] or () if s["position"] is not None and s["station_id"] < 12]
        stops = [s["station_id"] for s in sorted(stops, key=lambda s: s["position"])]
        for a, b in zip(stops, stops[1:]) if interval[line["type_code"]] else ():
            if a != b:
                steps[a, b] = steps[b, a] = min(steps.get((a, b), 99), interval[line["type_code"]])

    def go(a: int, end: int) -> list[list[int]]:
        if a == end:
            return [[a]]
        return [[a, *rest] for (x, b), m in steps.items() if x == a and m + (minutes[b, end] if b != end else 0) == minutes[a, end] for rest in go(b, end)]

    return {(a, b): go(a, b) for a, b in minutes}


@pytest.mark.parametrize("seed", range(3))
def test_section_loads(spark, seed):
    lines = network(seed)
    trips = journeys()
    expected, unrouted, quickest = collections.Counter(), collections.Counter(), all_quickest(lines)
    for trip in trips[:150]:
        pair, hour = (trip["start_station"], trip["end_station"]), trip["start_time"].hour
        if pair[0] != pair[1] and pair not in quickest:
            unrouted[hour] += 1
        for route in quickest.get(pair, ()):
            for a, b in zip(route, route[1:]):
                expected[a, b, hour] += 1 / len(quickest[pair])
    got = {tuple(r[:3]): r[3] for r in routes.route_loads(given(spark, lines, trips)).collect()}
    assert {k[2]: n for k, n in got.items() if k[0] is None} == unrouted
    assert {k: n for k, n in got.items() if k[0] is not None} == pytest.approx(dict(expected))


@pytest.mark.parametrize("seed", [0, 1, 3])
def test_line_closures(spark, seed):
    lines = network(seed)
    trips = journeys()
    open_minutes, expected = minutes_between(lines), {}
    for line in lines:
        left = minutes_between([other for other in lines if other is not line])
        pairs = [p for p in ((t["start_station"], t["end_station"]) for t in trips[:150]) if p in open_minutes]
        more = [left[p] - open_minutes[p] for p in pairs if p in left]
        expected[line["code"]] = (sum(p not in left for p in pairs), sum(m > 0 for m in more), sum(more))
    got = {r[0]: tuple(r[1:]) for r in routes.line_closures(given(spark, lines, trips)).collect()}
    assert got == expected
    assert any(cut for cut, _, _ in got.values()) and any(late for _, late, _ in got.values())


def test_no_network(spark):
    trips = [{"id": 1, "start_station": 1, "end_station": 2, "start_time": dt.datetime(2024, 1, 1)}]
    assert [tuple(r) for r in routes.route_loads(tables(spark, journey=trips)).collect()] == [(None, None, 0, 1.0)]
    assert routes.section_loads(tables(spark)).count() == routes.line_closures(tables(spark, journey=trips)).count() == 0
