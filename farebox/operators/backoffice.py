"""The back-office request feed: status, price, discount, contract, subscription,
payment, hire and email requests applied in (ts, seq) order.

Every operator returns one outcome row per request and the new state of the
tables it changes. The sequential rule ("each request sees the effects of
the earlier ones") is reduced per key: a request's outcome depends on its
own key's state only, and that state changes at the first applied request
(contracts, subscriptions, payments) or at every applied request (status,
price, discount), whose last value wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import date_lit, first_failure, outcome_cols, to_numeric
from farebox.functions.folds import EMAIL_FOLD, HIRE_FOLD, fold_emails, fold_hires
from farebox.operators.admission import feed, order_key, resolve_emails
from farebox.operators.billing import price_bills
from farebox.operators.ids import assign_ids
from farebox.operators.result import WriteResult
from farebox.operators.tables import fill_defaults
from farebox.sources.schemas import STATUSES
from farebox.sources.tables import Tables

ORDER = ["ts", "seq"]


def _fires(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _first_applied(r: DataFrame, key: list[str], applied: Column) -> DataFrame:
    """Add `_after`: an earlier request of the same key was applied."""
    r = r.withColumn("_ord", order_key(*ORDER)).withColumn("_tent", _fires(applied))
    firsts = r.filter("_tent").groupBy(*key).agg(F.min("_ord").alias("_first_ord"))
    return (r.join(firsts, key, "left")
            .withColumn("_after", _fires(F.col("_first_ord") < F.col("_ord")))
            .withColumn("_is_first", _fires(F.col("_first_ord") == F.col("_ord"))))


def _last_applied(applied: DataFrame, key: str, value: str) -> DataFrame:
    """The value of the last applied request per key."""
    return applied.groupBy(key).agg(F.max_by(value, order_key(*ORDER)).alias("_final"))


def _outcomes(r: DataFrame, outcome: Column, reason: Column) -> DataFrame:
    return r.select("seq", *outcome_cols(outcome, reason))


# -- subscription status ----------------------------------------------------

def decide_status(requests: DataFrame) -> DataFrame:
    """Add outcome and reason to status requests; `_known` is null for unknown subscriptions."""
    outcome, reason = first_failure(
        (~F.col("status").isin(*STATUSES), "rejected", "invalid_status"),
        (F.col("_known").isNull(), "rejected", "unknown_subscription"),
        (F.col("status").isNull(), "error", "missing_status"))
    return requests.withColumn("outcome", outcome).withColumn("reason", reason)


def status_requests(t: Tables) -> DataFrame:
    """Status requests with their outcome; `_stored` is the stored status."""
    subs = t.subscription.select(F.col("id").alias("subscription_id"), F.col("status").alias("_stored"),
                                 F.lit(True).alias("_known"))
    return decide_status(feed(t, "subscription_status").select("seq", "ts", "subscription_id", "status").join(
        subs, "subscription_id", "left"))


def set_subscription_status(t: Tables) -> WriteResult:
    """Apply status requests; the last applied status per subscription is stored."""
    from farebox.operators.audit import real_status_changes, status_changes

    r = status_requests(t).checkpoint()
    final = _last_applied(r.filter(F.col("outcome") == "applied"), "subscription_id", "status")
    final = final.select(F.col("subscription_id").alias("id"), F.col("_final").alias("status"))
    return WriteResult(_outcomes(r, F.col("outcome"), F.col("reason")), {},
                       {"subscription_status_history": status_changes(t, r), "subscription_status_change": real_status_changes(r)}, updates={"subscription": final})


# -- offer prices ------------------------------------------------------------

PRICE_LIMIT = 100_000_000  # the price history keeps decimal(10,2)


def decide_price(requests: DataFrame) -> DataFrame:
    """Add outcome and reason to price requests; `_known` is null for unknown offers."""
    # Prices of 1e18 and more don't even fit the decimal that they are compared as.
    overflow = (F.col("price") >= 1e18) | (to_numeric(F.col("price"), 2, 38) >= PRICE_LIMIT)
    outcome, reason = first_failure(
        (F.col("price") <= 0, "rejected", "bad_price"),
        (F.col("_known").isNull(), "rejected", "unknown_offer"),
        (F.col("price").isNull(), "error", "missing_price"),
        (overflow, "error", "log_overflow"))
    return requests.withColumn("outcome", outcome).withColumn("reason", reason)


def price_requests(t: Tables) -> DataFrame:
    """Price requests with their outcome; `_stored` is the stored price."""
    offers = t.offer.select(F.col("code").alias("offer_code"), F.col("price").alias("_stored"),
                            F.lit(True).alias("_known"))
    return decide_price(feed(t, "offer_price").select("seq", "ts", "offer_code", "price").join(offers, "offer_code", "left"))


def set_offer_prices(t: Tables) -> WriteResult:
    """Apply price requests; the last applied price per offer is stored."""
    from farebox.operators.audit import price_changes

    r = price_requests(t).checkpoint()
    final = _last_applied(r.filter(F.col("outcome") == "applied"), "offer_code", "price")
    final = final.select(F.col("offer_code").alias("code"), F.col("_final").alias("price"))
    return WriteResult(_outcomes(r, F.col("outcome"), F.col("reason")), {},
                       {"offer_price_history": price_changes(t, r)}, updates={"offer": final})


# -- department discounts ----------------------------------------------------

def set_service_discounts(t: Tables) -> WriteResult:
    """Apply discount requests; the last applied discount per department is stored."""
    depts = t.department.select(F.col("name").alias("service_name"), F.lit(True).alias("_known"))
    r = (feed(t, "service_discount").select("seq", "ts", "service_name", "discount")
         .join(t.small_derived(depts, "department"), "service_name", "left"))
    outcome, reason = first_failure(
        (~F.col("discount").between(0, 100), "rejected", "bad_discount"),
        (F.col("_known").isNull(), "rejected", "unknown_service"),
        (F.col("discount").isNull(), "error", "missing_discount"))
    r = r.withColumn("outcome", outcome).withColumn("reason", reason).checkpoint()
    final = _last_applied(r.filter(F.col("outcome") == "applied"), "service_name", "discount")
    final = final.select(F.col("service_name").alias("name"), F.col("_final").alias("discount")).join(t.department.select("id", "name"), "name").select("id", "discount")
    return WriteResult(_outcomes(r, outcome, reason), updates={"department": final})


# -- contract ends -----------------------------------------------------------

def close_contracts(t: Tables) -> WriteResult:
    """End every open contract of the traveler at the requested date.

    Only the first applied request of a traveler closes contracts; later
    ones find none open.
    """
    open_ = (t.contract.filter(F.col("date_end").isNull()).groupBy(F.col("employee_id").alias("traveler_id"))
             .agg(F.max("date_start").alias("_max_start")))
    r = (feed(t, "contract_end").select("seq", "ts", "email", "on_date")
         .join(resolve_emails(t), "email", "left").join(open_, "traveler_id", "left"))
    unknown = F.col("traveler_id").isNull()
    no_open = F.col("_max_start").isNull()
    noop = F.col("on_date").isNull()
    bad = F.col("on_date") <= F.col("_max_start")
    tentative, _ = first_failure((unknown, "rejected", ""), (no_open, "rejected", ""),
                                 (noop, "noop", ""), (bad, "error", ""))
    r = _first_applied(r, ["traveler_id"], tentative == "applied").checkpoint()
    outcome, reason = first_failure(
        (unknown, "rejected", "unknown_traveler"), (no_open | F.col("_after"), "rejected", "no_open_contract"),
        (noop, "noop", None), (bad, "error", "end_before_start"))
    ends = r.filter("_is_first").select(F.col("traveler_id").alias("employee_id"), F.col("on_date").alias("date_end"))
    ended = t.contract.filter("date_end IS NULL").select("id", "employee_id").join(ends, "employee_id").select("id", "date_end")
    return WriteResult(_outcomes(r, outcome, reason), updates={"contract": ended})


# -- new subscriptions -------------------------------------------------------

def ingest_subscriptions(t: Tables) -> WriteResult:
    """Admit at most one open application (Pending or Incomplete) per traveler."""
    offers = t.offer.select(F.col("code").alias("offer_code"), F.lit(True).alias("_offer_ok"))
    pending = (t.subscription.filter(F.col("status").isin("Pending", "Incomplete"))
               .select("traveler_id").distinct().withColumn("_open", F.lit(True)))
    r = (feed(t, "new_subscription").select("seq", "ts", "email", "offer_code", "on_date")
         .join(resolve_emails(t), "email", "left")
         .join(t.small_derived(offers, "offer"), "offer_code", "left").join(pending, "traveler_id", "left"))
    unknown = F.col("traveler_id").isNull()
    bad_offer = F.col("_offer_ok").isNull()
    stored_open = F.col("_open").isNotNull()
    missing = F.col("on_date").isNull()
    tentative, _ = first_failure((unknown, "rejected", ""), (bad_offer, "rejected", ""),
                                 (stored_open, "rejected", ""), (missing, "error", ""))
    r = _first_applied(r, ["traveler_id"], tentative == "applied").checkpoint()
    outcome, reason = first_failure(
        (unknown, "rejected", "unknown_traveler"), (bad_offer, "rejected", "unknown_offer"),
        (stored_open | F.col("_after"), "rejected", "open_application"),
        (missing, "error", "missing_date"))
    new_rows = (r.filter("_is_first")
                .select("seq", "traveler_id", "offer_code", F.col("on_date").alias("date_subscribed"),
                        F.lit("Incomplete").alias("status")))
    top = t.subscription.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top"))
    new_rows = fill_defaults("subscription", assign_ids(new_rows, "id", "seq", top), t.subscription.columns)
    return WriteResult(_outcomes(r, outcome, reason), {}, {"subscription": new_rows})


# -- bill payments -----------------------------------------------------------

BILL_KEY = ["traveler_id", "year", "month"]


def find_bills(t: Tables, payments: DataFrame, as_of: Column) -> DataFrame:
    """Payments with the bill they mean (the lowest id if several), and whether one has to be made (`_priced`)."""
    bills = t.billing.groupBy(*BILL_KEY).agg(F.min_by(F.struct("id", "amount", "is_paid"), "id").alias("_bill"))
    year, month = F.year(as_of), F.month(as_of)
    unfinished = (F.col("year") > year) | ((F.col("year") == year) & (F.col("month") >= month))
    no_bill = F.col("traveler_id").isNotNull() & F.col("_bill").isNull()
    return (payments.join(bills, BILL_KEY, "left").withColumn("_unfinished", no_bill & _fires(unfinished))
            .withColumn("_priced", no_bill & ~F.col("_unfinished") & F.col("year").isNotNull() & _fires(F.col("month").between(1, 12)))).checkpoint()


def pay_bills(t: Tables, r: DataFrame) -> WriteResult:
    """Settle payments from `find_bills`, priced where a bill has to be made (`_new_amount`, `_new_discount`).

    The first applied request of a (traveler, year, month) pays the bill;
    later ones find it paid (noop). Other outcomes do not change state.
    """
    has_bill = F.col("_bill").isNotNull()
    no_month = ~has_bill & (F.col("year").isNull() | F.col("month").isNull())
    checks = [(F.col("_unfinished"), "rejected", "unfinished_month"), (no_month, "noop", "no_bill"),
              (~has_bill & ~F.col("month").between(1, 12), "error", "bad_month"),
              (~has_bill & (F.col("_new_amount") == 0), "noop", "no_bill"),
              (has_bill & (F.col("_bill.amount") == 0), "rejected", "zero_bill"), (has_bill & _fires(F.col("_bill.is_paid")), "noop", None)]
    unknown = (F.col("traveler_id").isNull(), "rejected", "unknown_traveler")
    r = _first_applied(r, BILL_KEY, first_failure(unknown, *checks)[0] == "applied").checkpoint()
    outcome, reason = first_failure(unknown, (F.col("_after"), "noop", None), *checks)
    firsts = r.filter("_is_first")
    pay = firsts.filter(has_bill).select(F.col("_bill.id").alias("id"), F.lit(True).alias("is_paid"))
    order = "place" if "place" in r.columns else "seq"
    created = (firsts.filter(~has_bill)
               .select(order, *BILL_KEY, F.col("_new_amount").cast("double").alias("amount"),
                       F.lit(True).alias("is_paid"), F.col("_new_discount").alias("discount_applied")))
    top = t.billing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top"))
    created = assign_ids(created, "id", order, top).select(*t.billing.columns)
    return WriteResult(_outcomes(r, outcome, reason), {}, {"billing": created}, updates={"billing": pay})


def settle_bills(t: Tables, as_of: str | dt.date = "2024-04-01") -> WriteResult:
    """Pay bills, creating a missing bill by the billing formula first."""
    payments = feed(t, "bill_payment").select("seq", "ts", "email", "year", "month").join(resolve_emails(t), "email", "left")
    r = find_bills(t, payments, date_lit(as_of))
    priced = price_bills(t, r.filter("_priced")).select(*BILL_KEY, F.col("amount").alias("_new_amount"), F.col("discount").alias("_new_discount"))
    return pay_bills(t, r.join(priced, BILL_KEY, "left"))


# -- hires -------------------------------------------------------------------

def login_prefix(login: Column) -> Column:
    """The last-name part of a login of the form <prefix>_<one character>."""
    n = F.length(login)
    return F.when((n >= 2) & (F.substring(login, -2, 1) == "_"), F.expr("substring(login, 1, length(login) - 2)"))


def hire_employees(t: Tables) -> WriteResult:
    """Open contracts for hire requests, creating employees and logins on first hire.

    Requests are folded per login prefix (the first six characters of the
    last name), since only those can compete for the same logins; the fold
    sees the stored logins of that prefix and the earlier hires.
    """
    people = t.traveler.select(F.col("id").alias("traveler_id"), "lastname", "firstname")
    past = (t.contract.groupBy(F.col("employee_id").alias("traveler_id"))
            .agg(F.max(F.col("date_end").isNull()).alias("has_open"), F.max("date_end").alias("max_end"),
                 F.min("login").alias("old_login")))
    r = (feed(t, "hire").select("seq", "ts", "email", "on_date", "service_name")
         .join(resolve_emails(t), "email", "left"))
    known = (r.filter(F.col("traveler_id").isNotNull()).join(people, "traveler_id", "left")
             .join(past, "traveler_id", "left")
             .withColumn("prefix", F.substring("lastname", 1, 6))
             .withColumn("has_open", F.coalesce("has_open", F.lit(False)))
             .select("seq", "ts", "traveler_id", "prefix", "firstname", "has_open", "max_end", "old_login",
                     "on_date", "service_name")).checkpoint()
    held = (t.contract.select("login", login_prefix(F.col("login")).alias("prefix"))
            .join(known.select("prefix").distinct(), "prefix", "left_semi").distinct())
    folded = known.groupBy("prefix").cogroup(held.groupBy("prefix")).applyInPandas(fold_hires, HIRE_FOLD)
    folded = folded.checkpoint()
    unknown = r.filter(F.col("traveler_id").isNull()).select(
        "seq", F.lit("rejected").alias("outcome"), F.lit("unknown_traveler").alias("reason"),
        F.lit(None).cast("string").alias("login"))
    decided = folded.select("seq", "outcome", "reason", "login").unionByName(unknown)
    out = decided.select("seq", *outcome_cols(F.col("outcome"), F.col("reason")), "login")
    applied = folded.filter(F.col("outcome") == "applied")
    top = t.contract.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top"))
    contracts = assign_ids(applied.select("seq", F.col("traveler_id").alias("employee_id"), "login",
                                          "service_name", F.col("on_date").alias("date_start"),
                                          F.lit(None).cast("date").alias("date_end")), "id", "seq", top)
    employees = applied.filter("is_new").select(F.col("traveler_id"), "login")
    return WriteResult(out, {}, {"contract": contracts.select(*t.contract.columns), "employee": employees})


# -- employee email changes --------------------------------------------------

def set_employee_emails(t: Tables) -> WriteResult:
    """Change employees' emails by login, keeping addresses unique among travelers.

    One request can free an address that a later one takes, so travelers who
    ask for or hold the same address interact. Each connected group of such
    travelers is folded in order on its own; most groups are a single traveler.
    """
    from farebox.operators.graph import connected_components

    logins = (t.contract.groupBy("login").agg(F.count_distinct("employee_id").alias("_n"),
                                              F.min("employee_id").alias("traveler_id"))
              .filter(F.col("_n") == 1).drop("_n"))
    r = feed(t, "employee_email").select("seq", "ts", "login", "email").join(logins, "login", "left").checkpoint()
    known = r.filter(F.col("traveler_id").isNotNull())
    asked = known.select("traveler_id", "email").filter(F.col("email").isNotNull())
    trav = t.traveler.select(F.col("id").alias("traveler_id"), "email")
    holders = trav.join(asked.select("email").distinct(), "email", "left_semi")
    movers = known.select("traveler_id").distinct().join(trav, "traveler_id", "left")
    held = movers.unionByName(holders).distinct().checkpoint()
    claims = held.filter(F.col("email").isNotNull()).unionByName(asked).distinct()
    shared = claims.groupBy("email").agg(F.min("traveler_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    meet = claims.join(shared, "email").filter("traveler_id != first").select("traveler_id", "first").distinct()
    groups = connected_components(meet, "traveler_id", "first").withColumnRenamed("node", "traveler_id")

    def grouped(df: DataFrame) -> DataFrame:
        return df.join(groups, "traveler_id", "left").withColumn("component", F.coalesce("component", "traveler_id"))

    reqs = grouped(known).select("component", "seq", "ts", F.col("traveler_id").alias("traveler_id"), "email")
    folded = (reqs.groupBy("component").cogroup(grouped(held).groupBy("component"))
              .applyInPandas(fold_emails, EMAIL_FOLD)).checkpoint()
    unknown = r.filter(F.col("traveler_id").isNull()).select(
        "seq", F.lit("rejected").alias("outcome"), F.lit("unknown_login").alias("reason"))
    decided = folded.select("seq", "outcome", "reason").unionByName(unknown)
    final = (folded.filter(F.col("outcome") == "applied")
             .join(r.select("seq", "ts"), "seq")
             .groupBy(F.col("traveler_id").alias("id")).agg(F.max_by("email", order_key(*ORDER)).alias("email")))
    return WriteResult(decided.select("seq", *outcome_cols(F.col("outcome"), F.col("reason"))), updates={"traveler": final})
