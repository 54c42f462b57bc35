"""Forecasts and status periods on small made-up tables, and forecast accuracy on held-out days."""

from __future__ import annotations

import datetime as dt

from helpers import tables
from pyspark.sql import functions as F

from farebox import load_tables
from farebox.operators import audit, journeys

T = dt.datetime


def test_status_periods_leave_no_gap(spark):
    def ask(seq: int, day: int, status: str) -> dict:
        return {"seq": seq, "ts": T(2024, 1, day), "kind": "subscription_status", "subscription_id": 1, "status": status}

    t = tables(spark, subscription=[{"id": 1, "status": "Pending"}, {"id": 2, "status": "Cancelled"}],
               change_request=[ask(3, 9, "Pending"), ask(1, 5, "Registered"), ask(2, 7, "Registered"), ask(4, 9, "Incomplete"), ask(5, 9, "odd")])
    found = [tuple(r) for r in audit.status_periods(t).orderBy("subscription_id", "period").collect()]
    assert found == [(1, 1, "Pending", None, T(2024, 1, 5)), (1, 2, "Registered", T(2024, 1, 5), T(2024, 1, 9)),
                     (1, 3, "Pending", T(2024, 1, 9), T(2024, 1, 9)), (1, 4, "Incomplete", T(2024, 1, 9), None),
                     (2, 1, "Cancelled", None, None)]


def test_entry_forecast_beats_last_week(spark, data_dir_01):
    t = load_tables(spark, data_dir_01)
    actual = (t.once("journey").groupBy(F.col("start_station").alias("station_id"), F.to_date("start_time").alias("day"))
              .agg(F.count("*").alias("n")))
    last = actual.select("station_id", F.date_add("day", 7).alias("day"), F.col("n").alias("last"))
    forecast = journeys.station_entry_forecast(t)
    errors = (forecast.join(actual, ["station_id", "day"], "left").join(last, ["station_id", "day"], "left").fillna(0, ["n", "last"])
              .agg(F.count("*"), F.sum(F.abs(F.col("entries") - F.col("n"))), F.sum(F.abs(F.col("last") - F.col("n")))).first())
    assert errors[0] == 7 * t.station.count()
    assert errors[1] < errors[2]
