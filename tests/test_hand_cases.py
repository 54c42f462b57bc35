"""Boundary cases worked out by hand from the business rules.

All names, emails and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import tables

from farebox.operators import audit, backoffice, billing, journeys, network
from farebox.sources.tables import Tables

D = dt.date
T = dt.datetime


def seqs(df, col="outcome"):
    return [r[col] for r in df.orderBy("seq").collect()]


def _hire_tables(spark, people, contracts=()):
    trav = [{"id": i + 1, "firstname": f, "lastname": l, "email": f"p{i + 1}@example.org", "town": "X"}
            for i, (f, l) in enumerate(people)]
    reqs = [{"seq": i + 1, "ts": T(2024, 1, 1, 8, 0, i), "kind": "hire", "email": f"p{i + 1}@example.org",
             "on_date": D(2024, 1, 2), "service_name": "Guichets"} for i in range(len(people))]
    return tables(spark, traveler=trav, change_request=reqs, contract=list(contracts))


def test_logins_bump_the_initial(spark):
    t = _hire_tables(spark, [("Anne", "Lefebvre"), ("Alain", "Lefebvre"), ("Bruno", "Lefebvre"),
                             ("Zoé", "Martin"), ("Zacharie", "Martin")])
    assert seqs(backoffice.hire_employees(t).outcomes, "login") == \
        ["Lefebv_A", "Lefebv_B", "Lefebv_C", "Martin_Z", "Martin_["]


def test_logins_run_out_after_27(spark):
    t = _hire_tables(spark, [("Paul", "Durand")] * 28)
    out = seqs(backoffice.hire_employees(t).outcomes, "reason")
    assert out[:27] == [None] * 27 and out[27] == "login_exhausted"


def test_rehire_keeps_the_login(spark):
    trav = [{"id": 1, "firstname": "Anne", "lastname": "Lefebvre", "email": "a@example.org", "town": "X"}]
    old = [{"id": 1, "employee_id": 1, "login": "Lefebv_A", "service_name": "Guichets",
            "date_start": D(2023, 1, 1), "date_end": D(2024, 6, 30)}]
    reqs = [{"seq": 1, "ts": T(2024, 7, 1), "kind": "hire", "email": "a@example.org", "on_date": D(2024, 6, 30),
             "service_name": "Guichets"},
            {"seq": 2, "ts": T(2024, 7, 2), "kind": "hire", "email": "a@example.org", "on_date": D(2024, 7, 1),
             "service_name": "Guichets"}]
    t = tables(spark, traveler=trav, contract=old, change_request=reqs)
    out = backoffice.hire_employees(t).outcomes.orderBy("seq").collect()
    assert [(r.outcome, r.login) for r in out] == [("rejected", None), ("applied", "Lefebv_A")]


def _journey(i, traveler, start, end):
    return {"id": i, "traveler_id": traveler, "start_time": start, "end_time": end,
            "start_station": 1, "end_station": 1}


def test_email_freed_by_one_request_is_taken_by_a_later_one(spark):
    trav = [{"id": 1, "email": "a"}, {"id": 2, "email": "b"}]
    ctr = [{"id": 1, "employee_id": 1, "login": "P"}, {"id": 2, "employee_id": 2, "login": "Q"}]
    reqs = [{"seq": i + 1, "ts": T(2024, 1, 1, 8, i), "kind": "employee_email", "login": lg, "email": e}
            for i, (lg, e) in enumerate([("Q", "a"), ("P", "c"), ("Q", "a"), ("Q", "a")])]
    out = backoffice.set_employee_emails(tables(spark, traveler=trav, contract=ctr, change_request=reqs)).outcomes
    assert seqs(out) == ["rejected", "applied", "applied", "noop"]


def test_zone_fares(spark):
    zones = [{"id": 1, "name": "a", "price": 1.5}, {"id": 2, "name": "b", "price": 2.0},
             {"id": 3, "name": "c", "price": 2.5}]
    st = [{"id": 1, "zone_id": 1}, {"id": 2, "zone_id": 2}, {"id": 3, "zone_id": 3}]
    trips = [_journey(1, 1, T(2024, 1, 1), None), _journey(2, 1, T(2024, 1, 1), None),
             _journey(3, 1, T(2024, 1, 1), None), _journey(4, 1, T(2024, 1, 1), None)]
    pairs = [(1, 3), (3, 1), (2, 2), (1, 99)]
    for j, (a, b) in zip(trips, pairs):
        j["start_station"], j["end_station"] = a, b
    t = tables(spark, fare_zone=zones, station=st, journey=trips)
    assert {r.id: r.fare for r in network.trip_fares(t).collect()} == {1: 6.0, 2: 6.0, 3: 2.0, 4: 0.0}
    gap = tables(spark, fare_zone=[zones[0], zones[2]], station=[st[0], st[2]], journey=[trips[0]])
    assert [r.fare for r in network.trip_fares(gap).collect()] == [None]


def test_bill_with_expired_subscription_and_discount(spark):
    trav = [{"id": 1, "email": "a"}]
    trips = [_journey(i, 1, T(2024, 1, 3, 8 + i), T(2024, 1, 3, 8 + i, 30)) for i in (1, 2, 3)]
    subs = [{"id": 1, "traveler_id": 1, "offer_code": "O1", "date_subscribed": D(2020, 1, 1), "status": "Registered"}]
    offers = [{"code": "O1", "price": 40.25, "duration_months": 1}]
    ctr = [{"id": 1, "employee_id": 1, "login": "x", "service_name": "S", "date_start": D(2023, 1, 1)}]
    t = tables(spark, traveler=trav, journey=trips, subscription=subs, offer=offers, contract=ctr,
               department=[{"id": 1, "name": "S", "discount": 50}])
    r = billing.compute_bills(t).collect()[0]
    assert (r.journey_charge, r.subscription_charge, r.discount, r.amount) == (30.0, 40.25, 50, 35.13)


def test_line_durations(spark):
    lines = [{"code": "L1", "type_code": "B", "stops": [(1, 1), (2, 2), (3, 5), (4, 9)]},
             {"code": "L2", "type_code": "B", "stops": [(1, 1)]}, {"code": "L3", "type_code": "B", "stops": []}]
    t = tables(spark, transit_line=lines,
               transport_type=[{"code": "B", "name": "Bus", "capacity": 50, "avg_interval": 3}])
    assert {r.line: r.minutes for r in network.line_durations(t).collect()} == {"L1": 9, "L2": 0}


def test_daily_traffic_truncates_and_merges_namesakes(spark):
    st = [{"id": 1, "name": "Gare", "type_code": "B"}, {"id": 2, "name": "Parc", "type_code": "B"},
          {"id": 3, "name": "Parc", "type_code": "B"}, {"id": 4, "name": "Vide", "type_code": "B"}]
    days = [1, 1, 2, 3, 3]
    js = [dict(_journey(i + 1, 1, T(2024, 1, d, 8, i), T(2024, 1, d, 9, i)), end_station=1)
          for i, d in enumerate(days)]
    js += [dict(_journey(10 + i, 1, T(2024, 1, 1 + i % 2, 8, i), T(2024, 1, 1 + i % 2, 9, i)), end_station=2)
           for i in range(4)]
    js += [dict(_journey(20 + i, 1, T(2024, 1, 1 + i % 2, 8, i), T(2024, 1, 1 + i % 2, 9, i)), end_station=3)
           for i in range(2)]
    out = {(r.station, r.active_days): r.entries
           for r in journeys.station_daily_traffic(tables(spark, station=st, journey=js)).collect()}
    assert out == {("Gare", 3): Decimal("1.66"), ("Parc", 2): Decimal("3.00"), ("Vide", None): None}


def test_price_log_compares_doubles_and_logs_cents(spark):
    reqs = [{"seq": i + 1, "ts": T(2024, 1, 1, 8, i), "kind": "offer_price", "offer_code": "O1", "price": p}
            for i, p in enumerate([10.0, 12.5, 12.501])]
    t = tables(spark, offer=[{"code": "O1", "price": 10.0}], change_request=reqs)
    log = [(r.old_price, r.new_price) for r in audit.capture_price_changes(t).collect()]
    assert log == [(Decimal("10.00"), Decimal("12.50")), (Decimal("12.50"), Decimal("12.50"))]


def test_status_log_skips_unchanged(spark):
    reqs = [{"seq": i + 1, "ts": T(2024, 1, 1, 8, i), "kind": "subscription_status", "subscription_id": 1,
             "status": s} for i, s in enumerate(["Pending", "Pending", "Registered"])]
    t = tables(spark, subscription=[{"id": 1, "traveler_id": 1, "status": "Incomplete"}],
               traveler=[{"id": 1, "email": "a"}], change_request=reqs)
    log = [(r.old_status, r.new_status) for r in audit.capture_status_changes(t).collect()]
    assert log == [("Incomplete", "Pending"), ("Pending", "Registered")]


def test_bill_requests(spark):
    trav = [{"id": 1, "email": "a"}, {"id": 2, "email": "b"}]
    trips = [_journey(1, 1, T(2024, 1, 31, 23, 50), T(2024, 2, 1, 0, 10)),
             _journey(2, 2, T(2024, 1, 10, 8), T(2024, 1, 10, 9))]
    ctr = [{"id": 1, "employee_id": 2, "login": "x", "service_name": "S", "date_start": D(2023, 1, 1)}]
    reqs = [(1, 1, 2024, 1), (2, 1, 2024, 2), (3, 2, 2024, 1), (4, 1, 2024, 4), (5, 1, 2024, 1)]
    t = tables(spark, traveler=trav, journey=trips, contract=ctr,
               department=[{"id": 1, "name": "S", "discount": 100}])
    requests = spark.createDataFrame(reqs, "seq long, traveler_id long, year int, month int")
    res = billing.add_bills(t, requests, as_of="2024-04-01")
    assert seqs(res.outcomes) == ["applied", "noop", "noop", "rejected", "rejected"]
    bill = res.appends["billing"].collect()
    assert [(b.traveler_id, b.month, b.amount, b.discount_applied, b.is_paid) for b in bill] == \
        [(1, 1, 10.0, None, False)]


def test_overlaps_with_long_spans(spark):
    rows = [_journey(1, 1, T(2024, 1, 1, 8), T(2024, 1, 5, 8)),       # four days
            _journey(2, 1, T(2024, 1, 3, 9), T(2024, 1, 3, 10)),
            _journey(3, 1, T(2024, 1, 9, 9), T(2023, 6, 1, 9)),        # end long before start
            _journey(4, 1, T(2024, 1, 2, 9), T(2024, 1, 2, 9, 30)),
            _journey(5, 1, T(2024, 1, 6, 9), T(2024, 1, 6, 9, 30)),
            _journey(6, 2, T(2024, 1, 3, 9), T(2024, 1, 3, 10))]
    got = {tuple(r) for r in journeys.overlapping_journeys(tables(spark, journey=rows)).collect()}
    brute = {(1, a["id"], b["id"]) for a in rows for b in rows
             if a["traveler_id"] == b["traveler_id"] and a["id"] < b["id"]
             and a["start_time"] <= b["end_time"] and a["end_time"] >= b["start_time"]}
    assert got == brute and (1, 1, 2) in got


def test_names_sort_by_code_points_or_by_language(spark):
    names = ["Zoo", "Étoile", "abbesses", "Ecole", None]
    t = tables(spark, station=[{"id": i, "name": n, "town": "Villejuif"} for i, n in enumerate(names)])
    french = Tables(spark, None, {"station": t.station}, collation="fr")
    assert [r["station"] for r in network.stations_in_town(t).collect()] == ["Ecole", "Zoo", "abbesses", "Étoile", None]
    assert [r["station"] for r in network.stations_in_town(french.replace()).collect()] == ["abbesses", "Ecole", "Étoile", "Zoo", None]
