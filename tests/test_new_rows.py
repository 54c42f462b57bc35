"""Write jobs see rows that arrive in their tables between two runs, and write only what they change."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import write_tables
from sequence_model import Company

from farebox import load_tables
from farebox.plans import writes
from farebox.plans.changes import JobTables
from farebox.sources.tables import Tables

DAY = dt.date(2023, 5, 1)


def person(i: int) -> dict:
    return {"id": i, "firstname": "Ada", "lastname": f"Nom{i}", "email": f"t{i}@example.com", "town": "X"}


def start() -> dict:
    """Made-up tables of one traveler."""
    return {
        "traveler": [person(1)], "offer": [{"code": "A", "name": "a", "price": 10.0, "duration_months": 1, "zone_from": 1, "zone_to": 1}],
        "department": [{"id": 1, "name": "Ops", "discount": 50}], "billing": [],
        "subscription": [{"id": 1, "traveler_id": 1, "offer_code": "A", "date_subscribed": DAY, "status": "Registered"}],
        "contract": [{"id": 1, "employee_id": 1, "login": "Nom1_A", "service_name": "Ops", "date_start": DAY}],
    }


NEW = {
    "set_subscription_status": ("subscription_status", {"subscription_id": 1, "status": "Pending"}, {"subscription_id": 2, "status": "Pending"},
                                {"subscription": [{"id": 2, "traveler_id": 1, "offer_code": "A", "date_subscribed": DAY, "status": "Registered"}]}),
    "set_offer_prices": ("offer_price", {"offer_code": "A", "price": 5.0}, {"offer_code": "B", "price": 7.0},
                         {"offer": [{"code": "B", "name": "b", "price": 9.0, "duration_months": 1, "zone_from": 1, "zone_to": 1}]}),
    "set_service_discounts": ("service_discount", {"service_name": "Ops", "discount": 5}, {"service_name": "New", "discount": 7},
                              {"department": [{"id": 2, "name": "New", "discount": 1}]}),
    "close_contracts": ("contract_end", {"email": "t1@example.com", "on_date": dt.date(2024, 1, 1)}, {"email": "t2@example.com", "on_date": dt.date(2024, 1, 1)},
                        {"traveler": [person(2)], "contract": [{"id": 2, "employee_id": 2, "login": "Nom2_A", "service_name": "Ops", "date_start": DAY}]}),
    "ingest_subscriptions": ("new_subscription", {"email": "t1@example.com", "offer_code": "A", "on_date": DAY}, {"email": "t2@example.com", "offer_code": "A", "on_date": DAY},
                             {"traveler": [person(2)], "subscription": [{"id": 2, "traveler_id": 2, "offer_code": "A", "date_subscribed": DAY, "status": "Registered"}]}),
    "settle_bills": ("bill_payment", {"email": "t1@example.com", "year": 2023, "month": 6}, {"email": "t1@example.com", "year": 2023, "month": 7},
                     # The input uses the id of the bill made before, and has a bill for the second month.
                     {"billing": [{"id": 1, "traveler_id": 1, "year": 2023, "month": 7, "amount": 3.0, "is_paid": False}]}),
    "hire_employees": ("hire", {"email": "t1@example.com", "on_date": DAY, "service_name": "Ops"}, {"email": "t2@example.com", "on_date": DAY, "service_name": "Ops"},
                       {"traveler": [person(2)]}),
    "set_employee_emails": ("employee_email", {"login": "Nom1_A", "email": "a@example.com"}, {"login": "Nom2_A", "email": "b@example.com"},
                            {"traveler": [person(2)], "contract": [{"id": 2, "employee_id": 2, "login": "Nom2_A", "service_name": "Ops", "date_start": DAY}]}),
}


@pytest.mark.parametrize("job", NEW)
def test_the_next_request_finds_a_new_row(spark, tmp_path, job):
    kind, first, second, rows = NEW[job]
    tables = start() | {"change_request": [{"seq": 5, "ts": dt.datetime(2024, 2, 1), "kind": kind, **first}]}
    path = write_tables(tmp_path, **tables)
    run = getattr(writes, job)
    before = {r["seq"]: r["outcome"] for r in run(spark, path).collect()}
    for name, new in rows.items():
        tables[name] += new
    tables["change_request"] = [{"seq": 2, "ts": dt.datetime(2024, 2, 2), "kind": kind, **second}]
    write_tables(tmp_path, **tables)
    assert {r["seq"]: r["outcome"] for r in run(spark, path).collect()} == {2: "applied"}
    now = JobTables(writes.job_store(spark, path, job), load_tables(spark, path)).now
    for name in ("traveler", "subscription", "contract", "billing", "offer", "department"):
        ids = [r[0] for r in now[name].collect()]
        assert len(ids) == len(set(ids)) >= len(tables[name]), name
    if job == "settle_bills":
        assert before == {5: "applied"}
        assert sorted((r.month, r.amount, r.is_paid) for r in now.billing.collect()) == [(6, 5.0, True), (7, 3.0, True)]


def test_histories_and_periods_only_grow(spark, tmp_path):
    asks = [("subscription_status", {"subscription_id": 1, "status": s}) for s in ("Pending", "Registered")] + \
           [("offer_price", {"offer_code": "A", "price": p}) for p in (5.0, 6.0)]
    asks = [{"seq": i, "ts": dt.datetime(2024, 2, 1 + i), "kind": kind, **a} for i, (kind, a) in enumerate(asks)]
    for feed in (asks[::2], asks[1::2]):  # the second feed no longer has the first requests
        path = write_tables(tmp_path, **start(), change_request=feed)
        writes.capture_price_changes(spark, path), writes.capture_status_changes(spark, path)
    assert sorted((float(r.old_price), float(r.new_price)) for r in writes.capture_price_changes(spark, path).collect()) == [(5, 6), (10, 5)]
    assert sorted(r.new_status for r in writes.capture_status_changes(spark, path).collect()) == ["Pending", "Registered"]
    assert [r.status for r in writes.status_periods(spark, path).orderBy("period").collect()] == ["Registered", "Pending", "Registered"]


def test_ten_price_changes_write_small_files_and_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("farebox.plans.changes.MERGE_AFTER", 3)
    tables = start() | {"offer": [{"code": f"o{i}", "name": "x" * 200, "price": 1.0, "duration_months": 1, "zone_from": 1, "zone_to": 1} for i in range(20_000)]}
    for i in range(5):
        path = write_tables(tmp_path, **tables, change_request=[{"seq": i, "ts": dt.datetime(2024, 2, 1), "kind": "offer_price", "offer_code": f"o{i // 2}", "price": 2.0 + i}])
        writes.set_offer_prices(spark, path)
    store = writes.job_store(spark, path, "set_offer_prices")
    prices = {r.code: r.price for r in JobTables(store, load_tables(spark, path)).now.offer.filter("price > 1").collect()}
    assert prices == {"o0": 3.0, "o1": 5.0, "o2": 6.0} and len(store.versions()) == 2
    written = sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(store.root) for f in files)
    assert written < os.path.getsize(tmp_path / "offer.parquet")


def test_a_stopped_replay_bills_nobody_twice(spark, small_dir, monkeypatch):
    saved, save, read, table = [], JobTables.save, [], Tables.__getitem__
    monkeypatch.setattr(Tables, "__getitem__", lambda self, name: read.append(name) or table(self, name))

    def stop_after_three(self, *args):
        if len(saved) == 3:
            raise RuntimeError("stopped")
        saved.append(save(self, *args))

    monkeypatch.setattr(JobTables, "save", stop_after_three)
    with pytest.raises(RuntimeError, match="stopped"):
        writes.replay_quarter(spark, small_dir)
    monkeypatch.setattr(JobTables, "save", save)
    found = sorted(tuple(r)[:6] for r in writes.replay_quarter(spark, small_dir).select("traveler_id", "year", "month", "amount", "discount_applied", "is_paid").collect())
    assert read.count("journey") == 2  # once before the stop and once after it

    model = Company(small_dir)
    runs = [dt.datetime(2024, m, 1) for m in (2, 3, 4)]
    for r in [*model.feed, {"ts": dt.datetime.max}]:
        while runs and runs[0] <= r["ts"]:
            year, month = 2024, runs.pop(0).month - 1
            billed = {b["traveler_id"] for b in model.bills.values() if (b["year"], b["month"]) == (year, month)}
            for who in sorted(model.travelers.keys() - billed):
                amount, discount = model.amount(who, year, month)
                if amount > 0:
                    model.bill(who, year, month, amount, discount, False)
        if "kind" in r:
            model.apply(r, r["ts"].date())
    made = [model.bills[i] for i in model.made]
    assert found == sorted((b["traveler_id"], b["year"], b["month"], b["amount"], b["discount_applied"], b["is_paid"]) for b in made)
