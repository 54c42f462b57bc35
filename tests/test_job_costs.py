"""What jobs shuffle and send through the driver stays in proportion to what they read."""

from __future__ import annotations

import datetime as dt
import os
import random

from farebox import load_tables
from farebox.operators import trips
from farebox.operators.result import WriteResult
from farebox.plans import close, writes
from farebox.streaming import feeds
from helpers import tables, write_tables
from test_plans import plan_of


def shuffles(df) -> list[str]:
    return [line for line in plan_of(df).splitlines() if " Exchange hashpartitioning(" in line and "journey" not in line]


def test_jobs_send_only_small_tables_through_the_driver(spark, tmp_path):
    folder, plans = write_tables(tmp_path, change_request=[{"seq": 1, "kind": "probe"}]), []
    rows = spark.range(100_000)  # far below the size that Spark sends to all tasks by default

    def op(t):
        plans.append(plan_of(rows.join(rows.selectExpr("id", "id * 2 AS twice"), "id")))
        return WriteResult(t.change_request.selectExpr("seq", "'noop' AS outcome"))

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    outcomes = writes._outcomes(spark, folder, "probe", op)
    assert "BroadcastHashJoin" not in plans[0] and "BroadcastHashJoin" not in plan_of(outcomes)
    assert outcomes.count() == 1 and spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before


def month_end_journeys() -> list[dict]:
    """Made-up journeys around the ends of months, some of them faulty, all in the way of others."""
    random.seed(5)
    out = []
    for i in range(600):
        start = random.choice([dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)]) + dt.timedelta(minutes=random.randrange(-900, 900))
        length = random.choice([0, 5, 20, 20, 20, 60, 600, 1440, 1441, -10, None])
        out.append({"id": i, "traveler_id": random.choice([1, 2, 3, 9]), "start_time": start, "start_station": random.choice([1, 1, 1, 1, 7]),
                    "end_time": None if length is None else start + dt.timedelta(minutes=length), "end_station": 1})
    return out


def one_at_a_time(journeys: list[dict]) -> dict[int, str | None]:
    held, reasons = [], {}
    for j in sorted(journeys, key=lambda j: j["id"]):
        start, end = j["start_time"], j["end_time"]
        if j["traveler_id"] == 9:
            reason = "unknown_traveler"
        elif end and end - start > dt.timedelta(hours=24):
            reason = "too_long"
        elif end and any(h["traveler_id"] == j["traveler_id"] and h["start_time"] <= end and h["end_time"] >= start for h in held):
            reason = "overlap"
        else:
            reason = "missing_end" if end is None else "bad_order" if end <= start else "unknown_station" if j["start_station"] == 7 else None
        if reason is None:
            held.append(j)
        reasons[j["id"]] = reason
    return reasons


def test_trips_shuffle_the_journeys_once(spark):
    at = dt.datetime(2024, 1, 31, 23)
    # Twenty rides through the end of the month with a change of half an hour after each, then one that is a second late.
    rides = [(at + dt.timedelta(minutes=35 * i), at + dt.timedelta(minutes=35 * i + 5)) for i in range(20)]
    rides.append((rides[-1][1] + dt.timedelta(minutes=30, seconds=1), rides[-1][1] + dt.timedelta(minutes=40)))
    t = tables(spark, journey=[{"id": i, "traveler_id": 1, "start_time": a, "end_time": b, "start_station": i, "end_station": i + 1}
                               for i, (a, b) in enumerate(rides)])
    linked = trips.link_trips(t.journey)
    assert len(shuffles(linked)) == 1
    assert sorted((r.first_journey, r.to_station, r.journeys) for r in linked.collect()) == [(0, 20, 20), (20, 21, 1)]


def test_stream_writes_each_journey_of_its_first_batch_once(spark, tmp_path):
    journeys = month_end_journeys()
    folder = write_tables(tmp_path, traveler=[{"id": i} for i in (1, 2, 3)], station=[{"id": 1}], journey=journeys)
    assert {r.id: r.reason for r in feeds.stream_ingest_journeys(spark, folder).collect()} == one_at_a_time(journeys)
    home = feeds.stream_home(spark, "ingest_journeys", folder)
    written = spark.read.option("recursiveFileLookup", "true").parquet(*[f"{home}/{x}" for x in os.listdir(home) if x != "checkpoint"])
    assert written.count() == len(journeys)


def test_close_keeps_the_journeys_without_writing_them_out(spark, small_dir):
    cached = []
    _, changed, outcomes = close.close_month(load_tables(spark, small_dir), cached=cached)
    assert cached and all("InMemoryTableScan" in plan_of(df) for df in (changed["journey"], outcomes["ingest_journeys"]))
    for df in cached:
        df.unpersist()
