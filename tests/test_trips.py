"""Linked trips equal a walk through each traveler's journeys; lookups for many days equal those for one."""

from __future__ import annotations

import datetime as dt
import itertools

from helpers import make, rows, tables

from farebox import load_tables
from farebox.operators import staff, subscriptions, trips
from farebox.plans import writes

DAYS = ["2021-06-30", "2023-01-31", "2023-12-31", "2024-01-01", "2024-02-29", "2024-03-01", "2030-01-01"]


def walk(journeys: list) -> list[tuple]:
    found = []
    for _, own in itertools.groupby(sorted(journeys, key=lambda j: (j.traveler_id, j.start_time)), key=lambda j: j.traveler_id):
        last = None
        for j in own:
            if last is None or j.start_time - last > dt.timedelta(minutes=30):
                found.append([j.id, j.traveler_id, j.start_time, j.end_time, j.start_station, j.end_station, 0])
            found[-1][3], found[-1][5], found[-1][6] = j.end_time, j.end_station, found[-1][6] + 1
            last = j.end_time
    return sorted(map(tuple, found))


def test_linked_trips(spark, small_dir):
    got = sorted(map(tuple, writes.link_trips(spark, small_dir).collect()))
    assert got == walk(writes.job_store(spark, small_dir, "ingest_journeys").read("journey").collect())
    assert max(trip[6] for trip in got) > 1


def test_change_of_exactly_half_an_hour_and_midnight(spark):
    def ride(i: int, start: tuple, end: tuple) -> dict:
        return {"id": i, "traveler_id": 1, "start_time": dt.datetime(2024, 1, *start), "end_time": dt.datetime(2024, 1, *end),
                "start_station": i, "end_station": i + 10}

    given = make(spark, "journey", [ride(3, (1, 23, 0), (1, 23, 40)), ride(2, (2, 0, 10), (2, 5, 0)), ride(1, (2, 5, 30, 1), (2, 6, 0)), ride(4, (2, 6, 5), (2, 7, 0))])
    assert sorted((r.first_journey, r.from_station, r.to_station, r.journeys) for r in trips.link_trips(given).collect()) == [(1, 1, 14, 2), (3, 3, 12, 2)]


def days(spark, chosen: list[str]):
    return spark.createDataFrame([(dt.date.fromisoformat(d),) for d in chosen], "day date")


def test_many_days_equal_single_days(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    asked = days(spark, DAYS)
    active = rows(subscriptions.active_subscriptions_by_day(t, asked))
    working = rows(staff.staff_by_day(t, asked))
    others = rows(staff.non_staff_by_day(t, t.traveler.select("id").join(asked)))
    for text in DAYS:
        day = dt.date.fromisoformat(text)
        assert [r[1:] for r in active if r[0] == day] == rows(subscriptions.active_subscriptions(t, text))
        assert [r[1:] for r in working if r[0] == day] == rows(staff.staff_on_date(t, text))
        assert [(r[0], r[2]) for r in others if r[1] == day] == rows(staff.non_staff_on_date(t, text).select("id", "has_worked"))


def test_no_days(spark):
    t = tables(spark, contract=[{"id": 1, "date_start": dt.date(2024, 1, 1)}])
    assert staff.staff_by_day(t, days(spark, [])).count() == 0
