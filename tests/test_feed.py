"""The request-feed operators equal applying the requests one at a time."""

from __future__ import annotations

import pytest

import feed_model as M

from farebox import load_tables
from farebox.operators import audit, backoffice


def outcomes(df, extra=()):
    return {r.seq: (r.outcome, r.reason, *[r[c] for c in extra]) for r in df.collect()}


def both(small_dir, odd_dir):
    return [small_dir, odd_dir]


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_status(spark, folder):
    t = load_tables(spark, folder)
    exp, log, final = M.status_model(folder)
    res = backoffice.set_subscription_status(t)
    assert outcomes(res.outcomes) == exp
    assert sorted(tuple(r) for r in audit.capture_status_changes(t).collect()) == sorted(log)
    stored = {r.id: r.status for r in res.applied_to(t).subscription.collect()}
    assert stored == final


def test_prices(spark, folder):
    t = load_tables(spark, folder)
    exp, log, final = M.price_model(folder)
    res = backoffice.set_offer_prices(t)
    assert outcomes(res.outcomes) == exp
    assert sorted(tuple(r) for r in audit.capture_price_changes(t).collect()) == sorted(log)
    assert {r.code: r.price for r in res.applied_to(t).offer.collect()} == final


def test_discounts(spark, folder):
    exp, final = M.discount_model(folder)
    t = load_tables(spark, folder)
    res = backoffice.set_service_discounts(t)
    assert outcomes(res.outcomes) == exp
    assert {r.name: r.discount for r in res.applied_to(t).department.collect()} == final


def test_contract_ends(spark, folder):
    exp, contracts = M.close_model(folder)
    t = load_tables(spark, folder)
    res = backoffice.close_contracts(t)
    assert outcomes(res.outcomes) == exp
    assert sorted((r.id, r.date_end) for r in res.applied_to(t).contract.collect()) == \
        sorted((c["id"], c["date_end"]) for c in contracts)


def test_new_subscriptions(spark, folder):
    t = load_tables(spark, folder)
    res = backoffice.ingest_subscriptions(t)
    assert outcomes(res.outcomes) == M.new_subscription_model(folder)
    new = res.appends["subscription"].collect()
    top = max(r.id for r in t.subscription.collect())
    assert sorted(r.id for r in new) == list(range(top + 1, top + 1 + len(new)))
    assert all(r.status == "Incomplete" and r.bank_account_provided is False for r in new)


def test_payments(spark, folder):
    assert outcomes(backoffice.settle_bills(load_tables(spark, folder)).outcomes) == M.settle_model(folder)


def test_hires(spark, folder):
    got = outcomes(backoffice.hire_employees(load_tables(spark, folder)).outcomes, ("login",))
    assert got == M.hire_model(folder)


def test_email_changes(spark, folder):
    exp, final = M.email_model(folder)
    t = load_tables(spark, folder)
    res = backoffice.set_employee_emails(t)
    assert outcomes(res.outcomes) == exp
    assert {r.id: r.email for r in res.applied_to(t).traveler.collect()} == final
