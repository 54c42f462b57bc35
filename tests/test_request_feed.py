"""The whole request feed equals applying its requests one at a time, across kinds."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from helpers import write_tables
from sequence_model import Company

from farebox import load_tables
from farebox.operators import request_feed as feed


def compare(spark, path: str) -> dict:
    """Apply the feed both ways; all outcomes, logs and tables must be equal."""
    model, t = Company(path), load_tables(spark, path)
    expected, steps = {}, collections.Counter()
    for r in model.feed:
        who, outcome, reason = model.apply(r)
        steps[who] += who is not None
        expected[r["seq"]] = (who, steps[who] or None, r["kind"], outcome, reason)
    result = feed.apply_request_feed(t)
    got = {r["seq"]: (r["traveler_id"], r["step"], r["kind"], r["outcome"], r["reason"]) for r in feed.by_traveler(result.outcomes).collect()}
    assert {k: (v, got.get(k)) for k, v in expected.items() if got.get(k) != v} == {}
    assert len(got) == len(expected)
    after = result.applied_to(t)
    for name, rows in (("traveler", model.travelers), ("subscription", model.subscriptions), ("contract", model.contracts),
                       ("billing", model.bills), ("offer", model.offers), ("department", model.departments)):
        columns = t[name].columns
        assert sorted((tuple(r) for r in after[name].collect()), key=str) == sorted((tuple(r[c] for c in columns) for r in rows.values()), key=str), name
    prices = result.appends["offer_price_history"].select("seq", "offer_code", "old_price", "new_price").collect()
    assert sorted(map(tuple, prices)) == sorted(model.price_log)
    statuses = result.appends["subscription_status_history"].select("seq", "user_email", "subscription_code", "old_status", "new_status").collect()
    assert sorted(map(tuple, statuses), key=str) == sorted(model.status_log, key=str)
    return expected


def test_small_tables(spark, small_dir):
    compare(spark, small_dir)


def test_odd_tables(spark, odd_dir):
    compare(spark, odd_dir)


@pytest.fixture
def chains(tmp_path) -> str:
    """Made-up tables in which requests of different kinds and travelers depend on each other."""
    day = dt.date(2023, 5, 1)
    rows = {
        "traveler": [{"id": i, "firstname": "Zoé", "lastname": "Martinez", "email": f"t{i}@example.com", "town": "X"} for i in range(1, 9)],
        "offer": [{"code": "A", "name": "a", "price": 10.0, "duration_months": 1, "zone_from": 1, "zone_to": 1}],
        "department": [{"id": 1, "name": "Ops", "discount": 50}],
        "subscription": [{"id": 7, "traveler_id": 1, "offer_code": "A", "date_subscribed": day, "status": "Registered"}],
        "contract": [{"id": 1, "employee_id": 1, "login": "Martin_Z", "service_name": "Ops", "date_start": day}],
        "billing": [{"id": 1, "traveler_id": 2, "year": 2024, "month": 1, "amount": 5.0}],
    }
    asks = [
        ("bill_payment", {"email": "t1@example.com", "year": 2023, "month": 6}),  # half of 10
        ("offer_price", {"offer_code": "A", "price": 30.0}), ("service_discount", {"service_name": "Ops", "discount": 10}),
        ("bill_payment", {"email": "t1@example.com", "year": 2023, "month": 7}),
        # An address goes from 1 to 2, who needs a login first, and from 2 to 3.
        ("employee_email", {"login": "Martin_[", "email": "t1@example.com"}), ("hire", {"email": "t2@example.com", "on_date": dt.date(2023, 6, 1), "service_name": "Ops"}),
        ("employee_email", {"login": "Martin_[", "email": "t1@example.com"}), ("employee_email", {"login": "Martin_Z", "email": "new@example.com"}),
        ("employee_email", {"login": "Martin_[", "email": "t1@example.com"}), ("hire", {"email": "t2@example.com", "on_date": day, "service_name": "Ops"}),
        ("hire", {"email": "t3@example.com", "on_date": day, "service_name": "Ops"}), ("employee_email", {"login": "Martin_\\", "email": "t2@example.com"}),
        ("contract_end", {"email": "t1@example.com", "on_date": dt.date(2023, 9, 1)}), ("hire", {"email": "t1@example.com", "on_date": dt.date(2023, 10, 1), "service_name": "None"}),
        ("bill_payment", {"email": "t1@example.com", "year": 2024, "month": 1}), ("new_subscription", {"email": "t2@example.com", "offer_code": "A", "on_date": day}),
        # Subscriptions made by this feed: 8 exists by now, 9 and 10 follow each other.
        ("subscription_status", {"subscription_id": 9, "status": "Registered"}), ("subscription_status", {"subscription_id": 8, "status": "Registered"}),
        ("new_subscription", {"email": "t2@example.com", "offer_code": "A", "on_date": day}), ("subscription_status", {"subscription_id": 9, "status": "Pending"}),
        ("new_subscription", {"email": "t2@example.com", "offer_code": "A", "on_date": day}), ("subscription_status", {"subscription_id": 9, "status": "Registered"}),
        ("new_subscription", {"email": "t2@example.com", "offer_code": "A", "on_date": day}), ("subscription_status", {"subscription_id": 10, "status": "Registered"}),
        ("bill_payment", {"email": "t2@example.com", "year": 2023, "month": 12}), ("bill_payment", {"email": "t2@example.com", "year": None, "month": 12}),
        ("bill_payment", {"email": "t2@example.com", "year": 2025, "month": None}), ("bill_payment", {"email": "t5@example.com", "year": 2023, "month": 2}),
        ("dance", {"email": "t5@example.com"}),
    ]
    # Everyone shares the first six letters, so each hire depends on the ones before.
    asks += [("hire", {"email": f"t{i}@example.com", "on_date": day, "service_name": "Ops"}) for i in (6, 5, 4, 7, 8)]
    rows["change_request"] = [{"seq": 100 - i, "ts": dt.datetime(2024, 2, 1, 8, i), "kind": kind, **a} for i, (kind, a) in enumerate(asks)]
    return write_tables(tmp_path, **rows)


def test_requests_that_build_on_each_other(spark, chains):
    expected = compare(spark, chains)
    assert collections.Counter(e[3] for e in expected.values())["applied"] > 20, expected


def test_register_has_everyone_ever_hired(spark, chains):
    t = load_tables(spark, chains)
    found = {r["traveler_id"]: tuple(r)[1:] for r in feed.employee_register(feed.apply_staff_requests(t).applied_to(t)).collect()}
    assert len(found) == 8 and found[1][0] == "Martin_Z"
    model = Company(chains)
    for r in model.feed:
        if r["kind"] in feed.STAFF_KINDS:
            model.apply(r)
    for who, (login, email, contracts, working, service) in found.items():
        mine = sorted((c for c in model.contracts.values() if c["employee_id"] == who), key=lambda c: c["id"])
        latest = max(mine, key=lambda c: (c["date_start"], c["id"]))
        assert (login, email, contracts, working, service) == (mine[0]["login"], model.travelers[who]["email"], len(mine),
                                                               any(c["date_end"] is None for c in mine), latest["service_name"])
