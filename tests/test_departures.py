"""Rules that small made-up rows bring out: time zones, month order, missing tables, long chains."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import tables
from pyspark.errors import AnalysisException

from farebox.operators import billing, journeys, risk
from farebox.operators.graph import connected_components
from farebox.sources.tables import read_table


def test_hours_have_no_time_zone(spark):
    start = dt.datetime(2024, 3, 31, 2, 30)  # an hour that Paris clocks skip
    t = tables(spark, journey=[{"id": 1, "traveler_id": 1, "start_time": start, "start_station": 5, "end_station": 6}])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        got = journeys.hourly_station_entries(t)
        assert dict(got.dtypes)["hour"] == "timestamp_ntz"
        assert got.first()["hour"] == start.replace(minute=0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_impossible_month_of_a_past_year_is_an_error(spark):
    t = tables(spark, traveler=[{"id": 1, "firstname": "A", "lastname": "B", "town": "C"}])
    asked = spark.createDataFrame([(1, 1, 2023, 16), (2, 1, 2030, 1)], "seq long, traveler_id long, year int, month int")
    out = {r["seq"]: (r["outcome"], r["reason"]) for r in billing.add_bills(t, asked, as_of="2024-02-01").outcomes.collect()}
    assert out[1] == ("error", "bad_month")
    assert out[2][0] == "rejected"


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path), "journey")


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)], "src long, dst long")
    assert {r["component"] for r in connected_components(edges).collect()} == {0}


def test_payment_is_no_feature():
    assert not {"paid_rate", "past_bills", "is_paid"} & set(risk.FEATURES)


def test_a_bill_is_made_once_and_only_with_an_amount(spark):
    people = [{"id": i, "firstname": "A", "lastname": "B", "town": "C"} for i in (1, 2)]
    trips = [{"id": 1, "traveler_id": 1, "start_time": dt.datetime(2023, 5, 2), "start_station": 1, "end_station": 2}]
    rows = [(1, 9, 1, 2023, 5), (2, 3, 1, 2023, 5), (3, 4, 2, 2023, 5), (4, 5, 1, None, 5), (5, 6, 1, 2023, 13), (6, 7, None, 2023, 5)]
    asked = spark.createDataFrame([(seq, dt.datetime(2024, 1, day), *key) for seq, day, *key in rows],
                                  "seq long, ts timestamp_ntz, traveler_id long, year int, month int")
    result = billing.add_bills(tables(spark, traveler=people, journey=trips), asked)
    assert {r["seq"]: (r["outcome"], r["reason"], r["amount"]) for r in result.outcomes.collect()} == {
        1: ("rejected", "bill_exists", None), 2: ("applied", None, 10.0), 3: ("noop", "no_bill", None), 4: ("noop", "no_bill", None),
        5: ("error", "bad_month", None), 6: ("rejected", "unknown_traveler", None)}
    assert [(r["traveler_id"], r["amount"], r["is_paid"]) for r in result.appends["billing"].collect()] == [(1, 10.0, False)]
