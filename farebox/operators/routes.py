"""How journeys spread over the network, and what riders lose when a line closes.

Journeys are first counted by station pair. Tasks then search the quickest routes
from each start station; the network has a fixed size, so every task holds it whole.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.network import served_stops
from farebox.sources.tables import Tables

# Searches take long for their few bytes, so the number of tasks doesn't follow the data's size.
SEARCH_TASKS = 64


class Section(NamedTuple):
    """The way from a station to its neighbour `to`."""

    to: int
    minutes: int
    only_line: frozenset[str]  # the line, if just one is this quick
    lines: dict[str, int]  # minutes by line


class Arrival(NamedTuple):
    """The quickest routes from a start to one station."""

    minutes: int
    routes: int
    before: list[int]  # the stations they come from
    needs: frozenset[str]  # lines without which it takes longer


Network = dict[int, list[Section]]


def network_sections(t: Tables) -> Network:
    """By station, the sections to its neighbours on any line."""
    line = Window.partitionBy("line_code").orderBy("nth")
    steps = (served_stops(t).withColumn("next", F.lead("station_id").over(line)).filter("next <> station_id")
             .select("station_id", "next", "line_code", "avg_interval").distinct())
    found: dict[int, dict[int, dict[str, int]]] = defaultdict(lambda: defaultdict(dict))
    for a, b, code, minutes in steps.collect():
        found[a][b][code] = found[b][a][code] = minutes
    network = {}
    for a, neighbours in found.items():
        network[a] = []
        for b, lines in neighbours.items():
            least = min(lines.values())
            quickest = frozenset(code for code, minutes in lines.items() if minutes == least)
            network[a].append(Section(b, least, quickest if len(quickest) == 1 else frozenset(), lines))
    return network


def quickest_routes(network: Network, start: int) -> dict[int, Arrival]:
    """Every station that can be reached from `start`, nearest first."""
    found: dict[int, Arrival] = {}
    queue = [(0, start)]
    while queue:
        minutes, at = heapq.heappop(queue)
        if at in found:
            continue
        last = [s for s in network.get(at, ()) if s.to in found and found[s.to].minutes + s.minutes == minutes]
        needs = [found[s.to].needs | s.only_line for s in last]
        found[at] = Arrival(minutes, sum(found[s.to].routes for s in last) or 1, [s.to for s in last],
                            frozenset.intersection(*needs) if needs else frozenset())
        for s in network.get(at, ()):
            if s.to not in found:
                heapq.heappush(queue, (minutes + s.minutes, s.to))
    return found


def detours(network: Network, found: dict[int, Arrival], line: str, delayed: set[int]) -> dict[int, int]:
    """Minutes to the `delayed` stations without `line`; those cut off are left out. All others keep their minutes."""
    def ways(at: int) -> Iterator[tuple[int, int]]:
        for s in network[at]:
            minutes = min((m for code, m in s.lines.items() if code != line), default=None)
            if minutes is not None:
                yield s.to, minutes

    queue = [(found[near].minutes + more, at) for at in delayed for near, more in ways(at) if near in found and near not in delayed]
    heapq.heapify(queue)
    minutes_to: dict[int, int] = {}
    while queue:
        minutes, at = heapq.heappop(queue)
        if at not in minutes_to:
            minutes_to[at] = minutes
            for near, more in ways(at):
                if near in delayed and near not in minutes_to:
                    heapq.heappush(queue, (minutes + more, near))
    return minutes_to


def _by_start(journeys: DataFrame) -> DataFrame:
    return journeys.repartition(SEARCH_TASKS, "start_station").sortWithinPartitions("start_station")


def route_loads(t: Tables) -> DataFrame:
    """Journeys per section, direction and hour; those without a route per hour, with null stations.

    Equally quick routes carry equal parts of a journey. Walking back from the
    farthest station, each passes on what it carries to the stations before it,
    by their numbers of routes.
    """
    network = network_sections(t)
    asked = (t.once("journey").filter("start_station <> end_station")
             .groupBy("start_station", "end_station", F.hour("start_time").alias("hour")).agg(F.count("*").alias("journeys")))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loads: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros(24))
        for batch in batches:
            for start, rows in batch.groupby("start_station"):
                found = quickest_routes(network, start)
                carried: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(24))
                for end, hour, journeys in zip(rows["end_station"], rows["hour"], rows["journeys"]):
                    (carried[end] if end in found else loads[None, None])[hour] += journeys
                for at, arrival in reversed(found.items()):
                    if at in carried:
                        for before in arrival.before:
                            part = carried[at] * (found[before].routes / arrival.routes)
                            loads[before, at] += part
                            carried[before] += part
        rows = [(a, b, hour, load[hour]) for (a, b), load in loads.items() for hour in np.flatnonzero(load)]
        yield pd.DataFrame(rows, columns=["from_station", "to_station", "hour", "journeys"]).astype({"from_station": "Int64", "to_station": "Int64"})

    parts = _by_start(asked).mapInPandas(spread, "from_station long, to_station long, hour int, journeys double")
    return parts.groupBy("from_station", "to_station", "hour").agg(F.sum("journeys").alias("journeys"))


def section_loads(t: Tables) -> DataFrame:
    """Riders that each section between neighbouring stations carries per direction and hour of the day."""
    return route_loads(t).filter("from_station IS NOT NULL")


def line_closures(t: Tables) -> DataFrame:
    """What closing each line would cost: journeys cut off, journeys delayed and the minutes these lose.

    The search notes which lines a station's quickest routes can't do without,
    so only stations that a closure delays are searched again.
    """
    network = network_sections(t)
    asked = (t.once("journey").filter("start_station <> end_station")
             .groupBy("start_station", "end_station").agg(F.count("*").alias("journeys")))

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cut_off, delayed, extra = Counter(), Counter(), Counter()
        for batch in batches:
            for start, rows in batch.groupby("start_station"):
                found = quickest_routes(network, start)
                needing = defaultdict(set)
                for at, arrival in found.items():
                    for line in arrival.needs:
                        needing[line].add(at)
                journeys = {end: n for end, n in zip(rows["end_station"], rows["journeys"]) if end in found}
                for line in set().union(*(found[end].needs for end in journeys)):
                    minutes_to = detours(network, found, line, needing[line])
                    for end in needing[line] & journeys.keys():
                        if end in minutes_to:
                            delayed[line] += journeys[end]
                            extra[line] += journeys[end] * (minutes_to[end] - found[end].minutes)
                        else:
                            cut_off[line] += journeys[end]
        rows = [(line, cut_off[line], delayed[line], extra[line]) for line in cut_off.keys() | delayed.keys()]
        yield pd.DataFrame(rows, columns=["line_code", "cut_off", "delayed", "extra_minutes"])

    costs = ["cut_off", "delayed", "extra_minutes"]
    parts = _by_start(asked).mapInPandas(close, "line_code string, cut_off long, delayed long, extra_minutes long")
    totals = parts.groupBy("line_code").agg(*[F.sum(c).alias(c) for c in costs])
    return t.transit_line.select(F.col("code").alias("line_code")).join(totals, "line_code", "left").fillna(0, costs)
