"""Travel times equal a textbook search from every station."""

from __future__ import annotations

import collections
import heapq
import random

from feed_model import load
from helpers import tables

from farebox import load_tables
from farebox.operators import network


def search(lines: list[dict], types: list[dict], stations: set[int]) -> dict:
    """Dijkstra's algorithm from each station over neighbouring stops."""
    interval = {t["code"]: t["avg_interval"] for t in types if t["avg_interval"] and t["avg_interval"] > 0}
    near = collections.defaultdict(list)
    for line in lines:
        stops = [s for s in line["stops"] or () if s and s["position"] is not None and s["station_id"] in stations]
        stops = [s["station_id"] for s in sorted(stops, key=lambda s: s["position"])]
        for a, b in zip(stops, stops[1:]) if line["type_code"] in interval else ():
            near[a].append((interval[line["type_code"]], b))
            near[b].append((interval[line["type_code"]], a))
    found = {}
    for start in near:
        seen, queue = {}, [(0, start)]
        while queue:
            minutes, at = heapq.heappop(queue)
            if at not in seen:
                seen[at] = minutes
                queue_more = [(minutes + m, b) for m, b in near[at] if b not in seen]
                for item in queue_more:
                    heapq.heappush(queue, item)
        found |= {(start, b): m for b, m in seen.items() if start < b}
    return found


def test_given_network(spark, odd_dir):
    got = network.travel_times(load_tables(spark, odd_dir)).collect()
    assert {(r[0], r[1]): r[2] for r in got} == search(load(odd_dir, "transit_line"), load(odd_dir, "transport_type"), {s["id"] for s in load(odd_dir, "station")})
    assert len(got) > 1000


def test_loops_shared_stations_and_odd_stops(spark):
    random.seed(5)
    types = [{"code": "A", "avg_interval": 2}, {"code": "B", "avg_interval": 7}, {"code": "C", "avg_interval": 0}, {"code": "D", "avg_interval": None}]
    lines = [{"code": f"l{i}", "type_code": random.choice("AABBCDX"), "stops": [
        {"station_id": random.choice([*range(20), 99, None]), "position": random.choice([*range(9), None])} for _ in range(random.randrange(8))]} for i in range(14)]
    lines += [{"code": "none", "type_code": "A", "stops": None}]
    t = tables(spark, station=[{"id": i} for i in range(20)], transport_type=types,
               transit_line=[line | {"stops": line["stops"] and [(s["station_id"], s["position"]) for s in line["stops"]]} for line in lines])
    assert {(r[0], r[1]): r[2] for r in network.travel_times(t).collect()} == search(lines, types, set(range(20)))
    assert network.travel_times(tables(spark)).count() == 0
