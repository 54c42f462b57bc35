"""The back-office feed as one sequence: every request sees what all earlier ones changed, whatever their kind.

What a request sees is mostly its own traveler's: contracts, subscriptions,
bills. That part is folded per traveler, in order, in tasks that hold one
traveler's state at a time. Only a few things pass between travelers: who holds
an email address, which logins are taken, and the ids of new subscriptions.
These are looked up as they were at each request's moment, from the changes that
the round before found; rounds are repeated until they find the same changes
again. A request depends on earlier ones only, so that result is the one of
applying requests one at a time, and there are as many rounds as such changes
build on each other, not as there are requests.

Offer prices and department discounts depend on nothing else and are applied
first; bills, on which nothing else depends, come last, priced with what was in
force at the moment of each payment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import folds
from farebox.functions.columns import date_lit, month_start, outcome_cols, to_numeric
from farebox.operators import backoffice, billing
from farebox.operators.ids import assign_ids, count_within
from farebox.operators.result import WriteResult
from farebox.sources.schemas import STATUSES
from farebox.sources.tables import Tables

STAFF_KINDS = ("hire", "contract_end", "employee_email")
KINDS = (*STAFF_KINDS, "subscription_status", "offer_price", "bill_payment", "new_subscription", "service_discount")
PERIOD = ["since", "until"]


def in_sequence(t: Tables) -> DataFrame:
    """Each request once, with its `place`, a number that rises in (ts, seq) order."""
    r = t.once("change_request").repartitionByRange("ts", "seq").sortWithinPartitions("ts", "seq")
    return r.withColumn("place", F.monotonically_increasing_id()).checkpoint()


def _during(place: str = "place") -> Column:
    """A change holds from the request after it up to the next change."""
    return (F.col("since") < F.col(place)) & (F.col("until").isNull() | (F.col("until") >= F.col(place)))


def _periods(rows: DataFrame, key: str) -> DataFrame:
    """Rows with `since`, each lasting until the next of its key."""
    return rows.withColumn("until", F.lead("since").over(Window.partitionBy(key).orderBy("since")))


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _fold(rows: DataFrame, schema, start, step, key: str = "traveler_id") -> DataFrame:
    """Fold the rows of every traveler, or other key, in order of their place."""
    return rows.repartition(key).sortWithinPartitions(key, "place").mapInArrow(folds.fold_in_order(key, schema, start, step), schema)


# -- hires, contract ends and email changes ------------------------------------

class Staff:
    """Staff requests settled: `decided` has their outcomes, `emails` who holds which address and when."""

    def __init__(self, t: Tables, requests: DataFrame):
        self.t = t
        self.requests = requests.filter(F.col("kind").isin(*STAFF_KINDS))
        asked = requests.filter("email IS NOT NULL").select("email").distinct()
        self.logins = (t.contract.groupBy("login").agg(F.count_distinct("employee_id").alias("holders"), F.min("employee_id").alias("traveler_id"))
                       .withColumn("since", F.lit(-1).cast("long"))).checkpoint()
        owners = (self.logins.join(self.requests.select("login").distinct(), "login", "left_semi").filter("holders = 1")
                  .select(F.col("traveler_id").alias("id")).distinct())
        # Only travelers that a request can mean or touch take part.
        people = t.traveler.join(asked, "email", "left_semi").select("id", "email", "lastname", "firstname")
        self.people = (people.unionByName(t.traveler.join(owners, "id", "left_semi").select(*people.columns)).dropDuplicates(["id"])
                       .withColumnRenamed("id", "traveler_id"))
        self.held = (t.contract.select("login", backoffice.login_prefix(F.col("login")).alias("prefix")).groupBy("prefix")
                     .agg(F.collect_set("login").alias("logins"))).checkpoint()
        is_open = F.col("date_end").isNull()
        self.employees = t.contract.groupBy(F.col("employee_id").alias("traveler_id")).agg(
            F.max(is_open).alias("has_open"), F.max(F.when(is_open, F.col("date_start"))).alias("open_start"),
            F.max("date_end").alias("last_end"), F.min_by("login", "id").alias("held_login"))
        self.people = self.people.join(self.employees, "traveler_id", "left").checkpoint()
        changes = None
        while True:
            self.decided = self._round(changes).checkpoint()
            found = self.decided.filter("outcome = 'applied' AND (kind = 'employee_email' OR is_new)").select("place", "traveler_id", "kind", "email", "login")
            if found.isEmpty() if changes is None else _same(found, changes):
                break
            changes = found
        self.emails = self._emails(changes)

    def _emails(self, changes: DataFrame | None) -> DataFrame:
        """Periods in which a traveler holds an address."""
        rows = self.people.select("traveler_id", "email", F.lit(-1).cast("long").alias("since"))
        if changes is not None:
            rows = rows.unionByName(changes.filter("kind = 'employee_email'").select("traveler_id", "email", F.col("place").alias("since")))
        return _periods(rows, "traveler_id").filter("email IS NOT NULL")

    def _round(self, changes: DataFrame | None) -> DataFrame:
        emails, logins, r = self._emails(changes), self.logins, self.requests
        if changes is not None:
            hired = changes.filter("kind = 'hire'")
            logins = logins.unionByName(hired.select("login", F.lit(1).cast("long").alias("holders"), "traveler_id", F.col("place").alias("since")))
        by_email = r.filter("kind <> 'employee_email'").select("place", "email")
        by_login = (r.filter("kind = 'employee_email'").select("place", "login").join(logins, "login").filter("since < place")
                    .groupBy("place").agg(F.sum("holders").alias("holders"), F.min("traveler_id").alias("traveler_id")).filter("holders = 1"))
        found = holder(by_email, emails).unionByName(by_login.select("place", "traveler_id"))
        r = r.drop("login").join(found, "place", "left")
        others = emails.select("email", F.col("traveler_id").alias("other"), *PERIOD)
        taken = (r.filter("kind = 'employee_email'").select("place", "traveler_id", "email").join(others, "email")
                 .filter(_during() & (F.col("other") != F.col("traveler_id"))).select("place").distinct().withColumn("taken", F.lit(True)))
        rows = (r.filter("traveler_id IS NOT NULL").join(self.people.withColumnRenamed("email", "stored_email"), "traveler_id", "left")
                .join(taken, "place", "left"))
        rows = rows.join(self._free_logins(rows, changes), "place", "left")
        settled = _fold(rows.select("place", "traveler_id", "kind", "on_date", "service_name", "email", "stored_email", "has_open", "open_start",
                                    "last_end", "held_login", "taken", "free_login"), folds.STAFF_FOLD, folds.start_employee, folds.staff_step)
        nobody = F.when(F.col("kind") == "employee_email", "unknown_login").otherwise("unknown_traveler")
        return (r.join(settled, "place", "left")
                .withColumn("reason", F.when(F.col("traveler_id").isNull(), nobody).otherwise(F.col("reason")))
                .withColumn("outcome", F.coalesce("outcome", F.lit("rejected"))))

    def _free_logins(self, rows: DataFrame, changes: DataFrame | None) -> DataFrame:
        """For each hire the first login of its traveler's that nobody holds by then.

        Travelers whose names begin alike compete for logins, so these hires are
        folded in order; which of them take a login is known from the round before.
        """
        hires = rows.filter("kind = 'hire'").withColumn("prefix", F.substring(F.coalesce("lastname", F.lit("")), 1, 6))
        if changes is None:
            hires = hires.withColumn("takes", F.col("held_login").isNull() & F.col("on_date").isNotNull() & F.col("service_name").isNotNull())
        else:
            hires = hires.join(changes.filter("kind = 'hire'").select("place", F.lit(True).alias("takes")), "place", "left")
        return _fold(hires.join(self.held, "prefix", "left").select("place", "prefix", "lastname", "firstname", "takes", "logins"),
                     folds.LOGIN_FOLD, folds.start_logins, folds.login_step, "prefix")


def holder(requests: DataFrame, emails: DataFrame) -> DataFrame:
    """place, traveler_id of the requests (place, email) whose address exactly one traveler holds at that moment."""
    return (requests.join(emails, "email").filter(_during()).groupBy("place")
            .agg(F.count("*").alias("holders"), F.min("traveler_id").alias("traveler_id")).filter("holders = 1").drop("holders"))


def staff_tables(t: Tables, decided: DataFrame) -> WriteResult:
    """New contracts and employees, ended contracts and changed addresses of settled staff requests."""
    applied = decided.filter("outcome = 'applied'")
    turns = applied.filter("kind <> 'employee_email'").select("place", "seq", "traveler_id", "kind", "on_date", "login", "service_name", "is_new")
    # An open contract can only be followed by its end, so the next turn of a traveler ends it.
    in_turn = Window.partitionBy("traveler_id").orderBy("place")
    turns = turns.withColumn("nth", F.row_number().over(in_turn)).withColumn("next_date", F.lead("on_date").over(in_turn))
    ends = turns.filter("kind = 'contract_end' AND nth = 1").select(F.col("traveler_id").alias("employee_id"), F.col("on_date").alias("date_end"))
    ended = t.contract.filter("date_end IS NULL").select("id", "employee_id").join(ends, "employee_id").select("id", "date_end")
    hires = turns.filter("kind = 'hire'")
    rows = hires.select("place", F.col("traveler_id").alias("employee_id"), "login", "service_name", F.col("on_date").alias("date_start"),
                        F.col("next_date").alias("date_end"))
    contracts = assign_ids(rows, "id", "place", t.contract.agg(F.max("id").alias("top"))).select(*t.contract.columns)
    last = applied.filter("kind = 'employee_email'").groupBy(F.col("traveler_id").alias("id")).agg(F.max_by("email", "place").alias("email"))
    outcomes = decided.select("seq", *outcome_cols(F.col("outcome"), F.col("reason")))
    return WriteResult(outcomes, {}, {"contract": contracts, "employee": hires.filter("is_new").select("traveler_id", "login")},
                       updates={"contract": ended, "traveler": last})


def employee_register(t: Tables) -> DataFrame:
    """Everyone who ever had a contract: first login, present address, number of contracts, whether working, latest service."""
    people = t.traveler.select(F.col("id").alias("traveler_id"), "email")
    staff = t.contract.groupBy(F.col("employee_id").alias("traveler_id")).agg(
        F.min_by("login", "id").alias("login"), F.count("*").alias("contracts"), F.max(F.col("date_end").isNull()).alias("working"),
        F.max_by("service_name", F.struct("date_start", "id")).alias("service"))
    return staff.join(people, "traveler_id", "left").select("traveler_id", "login", "email", "contracts", "working", "service")


def apply_staff_requests(t: Tables) -> WriteResult:
    """Apply hires, contract ends and email changes in one order."""
    staff = t.change_request.filter(F.col("kind").isin(*STAFF_KINDS))
    return staff_tables(t, Staff(t, in_sequence(t.replace(change_request=staff))).decided)


# -- applications and status changes -------------------------------------------

def settle_subscriptions(t: Tables, requests: DataFrame, emails: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settle applications and status changes; also find the offers registered at each bill payment.

    Returns the settled requests, and the applied applications with the ids of
    their new subscriptions.
    """
    r = requests.filter(F.col("kind").isin("new_subscription", "subscription_status", "bill_payment"))
    by_email = r.filter("kind <> 'subscription_status'")
    offers = t.offer.select(F.col("code").alias("offer_code"), F.lit(True).alias("offer_known"))
    by_email = by_email.join(holder(by_email.select("place", "email"), emails), "place", "left").join(offers, "offer_code", "left")
    stored = t.subscription.select(F.col("id").alias("subscription_id"), "traveler_id", "offer_code", F.col("status").alias("stored_status"), F.lit(True).alias("stored"))
    by_id = r.filter("kind = 'subscription_status'").drop("offer_code").join(stored, "subscription_id", "left").checkpoint()
    top = t.subscription.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).first()["top"]
    concerned = by_email.select("traveler_id").union(by_id.select("traveler_id")).distinct()
    ours = t.subscription.join(concerned, "traveler_id", "left_semi")
    n_open = ours.filter(F.col("status").isin(*folds.OPEN_STATUSES)).groupBy("traveler_id").agg(F.count("*").alias("n_open"))
    registered = (ours.filter("status = 'Registered'").groupBy("traveler_id", "offer_code").agg(F.count("*").cast("int").alias("n"))
                  .groupBy("traveler_id").agg(F.collect_list(F.struct("offer_code", "n")).alias("stored_offers")))
    before = n_open.join(registered, "traveler_id", "full").checkpoint()
    by_email = by_email.checkpoint()
    created = None
    while True:
        found = by_id.withColumn("made_at", F.lit(None).cast("long"))
        if created is not None:  # ids above the stored ones may be subscriptions of this feed
            made = created.select(F.col("id").alias("subscription_id"), F.col("traveler_id").alias("_traveler"), F.col("offer_code").alias("_offer"),
                                  F.col("place").alias("_place"))
            found = (by_id.join(made, "subscription_id", "left").withColumn("made_at", F.when(F.col("_place") < F.col("place"), F.col("_place")))
                     .withColumn("traveler_id", F.when(F.col("made_at").isNotNull(), F.col("_traveler")).otherwise(F.col("traveler_id")))
                     .withColumn("offer_code", F.when(F.col("made_at").isNotNull(), F.col("_offer")).otherwise(F.col("offer_code")))
                     .drop("_traveler", "_offer", "_place"))
        rows = by_email.unionByName(found, allowMissingColumns=True)
        known = F.col("traveler_id").isNotNull() & ((F.col("kind") != "subscription_status") | F.coalesce("stored", F.lit(False)) | F.col("made_at").isNotNull())
        settled = _fold(rows.filter(known).join(before, "traveler_id", "left")
                        .select("place", "traveler_id", "kind", "subscription_id", "made_at", "offer_code", "offer_known", "stored_status", "status",
                                "on_date", "n_open", "stored_offers"), folds.SUBSCRIPTION_FOLD, folds.start_subscriber, folds.subscription_step)
        invalid = (F.col("kind") == "subscription_status") & F.coalesce(~F.col("status").isin(*STATUSES), F.lit(False))
        nobody = F.when(invalid, "invalid_status").when(F.col("kind") == "subscription_status", "unknown_subscription").otherwise("unknown_traveler")
        decided = (rows.join(settled, "place", "left").withColumn("reason", F.when(F.col("outcome").isNull(), nobody).otherwise(F.col("reason")))
                   .withColumn("outcome", F.coalesce("outcome", F.lit("rejected")))).checkpoint()
        new = decided.filter("kind = 'new_subscription' AND outcome = 'applied'").select("place", "traveler_id", "offer_code", "on_date")
        new = assign_ids(new, "id", "place", top).checkpoint()
        if created is None and by_id.filter(F.col("stored").isNull()).join(new.select(F.col("id").alias("subscription_id")), "subscription_id", "left_semi").isEmpty():
            return decided, new
        if created is not None and _same(new, created):
            return decided, new
        created = new


def subscription_tables(t: Tables, decided: DataFrame, created: DataFrame, emails: DataFrame) -> WriteResult:
    """New and changed subscriptions, and the status history with the address each holder had at the time."""
    new = created.select("id", "traveler_id", "offer_code", F.col("on_date").alias("date_subscribed"), F.lit("Incomplete").alias("status"),
                         F.lit(False).alias("bank_account_provided"), F.lit(False).alias("proof_of_address_provided")).select(*t.subscription.columns)
    changes = decided.filter("kind = 'subscription_status' AND outcome = 'applied'")
    last = changes.groupBy(F.col("subscription_id").alias("id")).agg(F.max_by("status", "place").alias("status"))
    real = changes.filter(~F.col("status").eqNullSafe(F.col("old_status"))).select("place", "seq", "ts", "traveler_id", "offer_code", "old_status", "status")
    # Addresses that changed come with their periods; all others are as stored.
    moved = emails.join(emails.filter("since >= 0").select("traveler_id").distinct(), "traveler_id", "left_semi")
    then = real.join(moved, "traveler_id").filter(_during()).select("place", F.col("email").alias("then"))
    stored = t.traveler.select(F.col("id").alias("traveler_id"), "email")
    history = (real.join(stored, "traveler_id", "left").join(then, "place", "left")
               .select("seq", F.coalesce("then", "email").alias("user_email"), F.col("offer_code").alias("subscription_code"),
                       F.col("ts").alias("modification_datetime"), "old_status", F.col("status").alias("new_status")))
    return WriteResult(decided, {}, {"subscription": new, "subscription_status_history": history}, updates={"subscription": last})


# -- bill payments --------------------------------------------------------------

def value_then(points: DataFrame, changes: DataFrame, key: str, value: str) -> DataFrame:
    """The last change before each point of the same key: adds `value` to `points` (place, ts, key).

    Both are ranked together within an hour; an hour without an earlier change
    takes over the last value of the hours before it, so a key may fill many
    tasks.
    """
    hour = F.date_trunc("hour", "ts")
    rows = (points.withColumn("_point", F.lit(True)).unionByName(changes.select("place", "ts", key, value), allowMissingColumns=True)
            .withColumn("_hour", hour).repartition(key, "_hour"))
    before = Window.partitionBy(key, "_hour").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy(key, "_hour").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col("place"))).alias("_last"))
             .withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier)).drop("_last"))
    rows = rows.withColumn("_in_hour", F.last(value, ignorenulls=True).over(before)).filter("_point").join(hours, [key, "_hour"])
    return rows.select(*points.columns, F.coalesce("_in_hour", "_carry").alias(value))


def price_payments(t: Tables, asked: DataFrame, contracts: DataFrame, prices: DataFrame, discounts: DataFrame,
                   counted: DataFrame | None = None) -> DataFrame:
    """Price the bill that each payment asks for, with what was in force at its moment: place, _new_amount, _new_discount.

    `asked` has place, ts, traveler_id, year, month and `registered`, the offers held then;
    `contracts` are contracts with the places between which they had their dates.
    With `counted`, the result of `billing.count_journeys`, journeys are not read.
    """
    held = asked.select("place", "ts", F.inline("registered"))
    stored = t.offer.select(F.col("code").alias("offer_code"), F.col("price").alias("stored_price"))
    held = value_then(held, prices, "offer_code", "price").join(stored, "offer_code")
    charges = held.groupBy("place").agg(to_numeric(F.sum(F.coalesce("price", "stored_price") * F.col("n"))).alias("subscription_charge"))
    day = month_start("year", "month")
    listed = t.department.select(F.col("name").alias("service_name"), F.col("discount").alias("stored_discount"))
    covering = (asked.select("place", "ts", "traveler_id", day.alias("day")).join(contracts, "traveler_id")
                .filter(_during() & (F.col("date_start") <= F.col("day")) & (F.col("date_end").isNull() | (F.col("date_end") >= F.col("day"))))
                .join(listed, "service_name")
                .groupBy("place", "ts").agg(F.max_by(F.struct("service_name", "stored_discount"), F.struct("date_start", "id")).alias("c"))
                .select("place", "ts", "c.*"))
    covering = value_then(covering, discounts, "service_name", "discount").select("place", F.coalesce("discount", "stored_discount").alias("discount"))
    trips = billing.bill_journeys(t, asked) if counted is None else counted
    priced = billing.finish_bills(asked.join(trips, ["traveler_id", "year", "month"], "left")
                                  .join(charges, "place", "left").join(covering, "place", "left"))
    return priced.select("place", F.col("amount").alias("_new_amount"), F.col("discount").alias("_new_discount"))


def _contract_periods(t: Tables, decided: DataFrame, new: DataFrame) -> DataFrame:
    """Every contract as it stood between two requests: open first, with its end afterwards."""
    turns = decided.filter("outcome = 'applied' AND kind <> 'employee_email'").select("place", "traveler_id", "kind", "on_date")
    hires = turns.filter("kind = 'hire'").select("traveler_id", F.col("place").alias("made"))
    stored = t.contract.select("id", F.col("employee_id").alias("traveler_id"), "service_name", "date_start", "date_end", F.lit(-1).cast("long").alias("since"))
    rank = Window.partitionBy("traveler_id")
    made = (new.select("id", F.col("employee_id").alias("traveler_id"), "service_name", "date_start", F.lit(None).cast("date").alias("date_end"))
            .withColumn("nth", F.row_number().over(rank.orderBy("id")))
            .join(hires.withColumn("nth", F.row_number().over(rank.orderBy("made"))), ["traveler_id", "nth"])
            .withColumnRenamed("made", "since").drop("nth"))
    first = stored.unionByName(made)
    ends = turns.filter("kind = 'contract_end'").select("traveler_id", F.col("place").alias("ended_at"), F.col("on_date").alias("ends"))
    closed = (first.filter("date_end IS NULL").join(ends, "traveler_id").filter("ended_at > since").groupBy("id")
              .agg(F.min(F.struct("ended_at", "ends")).alias("end")).select("id", "end.*"))
    both = first.join(closed, "id", "left")
    return both.select("traveler_id", "id", "service_name", "date_start", "date_end", "since", F.col("ended_at").alias("until")).unionByName(
        both.filter("ended_at IS NOT NULL").select("traveler_id", "id", "service_name", "date_start", F.col("ends").alias("date_end"),
                                                    F.col("ended_at").alias("since"), F.lit(None).cast("long").alias("until")))


# -- the whole feed ---------------------------------------------------------------

def apply_request_feed(t: Tables, as_of: str | dt.date | None = "2024-04-01", counted: DataFrame | None = None) -> WriteResult:
    """Apply all requests in (ts, seq) order.

    `outcomes` also names the traveler each request concerns. Bills are made for
    months before that of `as_of`; without it, before that of the request. For
    `counted` see `price_payments`.
    """
    requests = in_sequence(t)
    t = t.replace(change_request=requests.drop("place"))
    prices, discounts = backoffice.set_offer_prices(t), backoffice.set_service_discounts(t)
    staff = Staff(t, requests)
    contracts = staff_tables(t, staff.decided)
    new_contracts = contracts.appends["contract"].checkpoint()
    decided, created = settle_subscriptions(t, requests, staff.emails)
    subscriptions = subscription_tables(t, decided, created, staff.emails)

    def applied(result: WriteResult, kind: str, *columns: str) -> DataFrame:
        return (requests.filter(F.col("kind") == kind).join(result.outcomes.filter("outcome = 'applied'").select("seq"), "seq", "left_semi")
                .select("place", "ts", *columns))

    payments = decided.filter("kind = 'bill_payment'").select("place", "seq", "ts", "traveler_id", "year", "month", "registered")
    today = F.to_date("ts") if as_of is None else date_lit(as_of)
    payments = backoffice.find_bills(t, payments, today)
    priced = price_payments(t, payments.filter("_priced"), _contract_periods(t, staff.decided, new_contracts),
                            applied(prices, "offer_price", "offer_code", "price"), applied(discounts, "service_discount", "service_name", "discount"), counted)
    bills = backoffice.pay_bills(t, payments.join(priced, "place", "left"))

    def outcomes(r: DataFrame, who: Column) -> DataFrame:
        return r.select("seq", who.cast("long").alias("traveler_id"), *outcome_cols(F.col("outcome"), F.col("reason")))

    nobody = F.lit(None)
    parts = [outcomes(prices.outcomes, nobody), outcomes(discounts.outcomes, nobody), outcomes(staff.decided, F.col("traveler_id")),
             outcomes(decided.filter("kind <> 'bill_payment'"), F.col("traveler_id")),
             outcomes(bills.outcomes.join(payments.select("seq", "traveler_id"), "seq"), F.col("traveler_id")),
             outcomes(requests.filter(~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False)))
                      .select("seq", F.lit("rejected").alias("outcome"), F.lit("unknown_kind").alias("reason")), nobody)]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    whole = whole.join(requests.select("seq", "ts", "kind"), "seq").checkpoint()
    results = (prices, discounts, contracts, subscriptions, bills)
    return WriteResult(whole, {}, {k: v for r in results for k, v in r.appends.items()} | {"contract": new_contracts},
                       updates={k: v for r in results for k, v in r.updates.items()})


def by_traveler(outcomes: DataFrame) -> DataFrame:
    """Outcomes of the feed with each request's step among those of its traveler."""
    known = count_within(outcomes.filter("traveler_id IS NOT NULL"), "traveler_id", ["ts", "seq"], "step")
    rest = outcomes.filter("traveler_id IS NULL").withColumn("step", F.lit(None).cast("long"))
    return known.unionByName(rest).select("seq", "traveler_id", "step", "kind", "outcome", "ok", "reason")
