"""Monthly billing: pricing, bill runs and bill reports.

The bill of a traveler for a month is
  journeys: 10 per distinct journey starting in the month,
  subscriptions: the sum of current offer prices over all Registered
    subscriptions (at any date), rounded to cents,
  discount: that of the department of the contract covering the first day
    of the month (latest start, then highest contract id), NULL without one,
  amount: (journeys + subscriptions) x (1 - discount / 100), rounded half
    away from zero to cents.
All arithmetic is decimal; the amount is stored as a double.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import cents, date_lit, first_failure, month_start, outcome_cols, to_numeric, ts_lit
from farebox.operators.ids import assign_ids
from farebox.operators.result import WriteResult
from farebox.operators.staff import covering_contracts
from farebox.operators.subscriptions import in_force
from farebox.sources.tables import Tables

JOURNEY_PRICE = 10
MONEY = "decimal(20,2)"


def _month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt


def month_has_ended(year: int, month: int, as_of: str | dt.date) -> bool:
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return (year, month) < (as_of.year, as_of.month)


def subscription_charges(t: Tables) -> DataFrame:
    """Per traveler, the rounded sum of offer prices of Registered subscriptions."""
    offers = t.small("offer").select(F.col("code").alias("offer_code"), "price")
    return (t.subscription.filter(F.col("status") == "Registered").select("traveler_id", "offer_code")
            .join(offers, "offer_code").groupBy("traveler_id")
            .agg(to_numeric(F.sum("price")).alias("subscription_charge")))


def finish_bills(df: DataFrame, journey_price: int = JOURNEY_PRICE) -> DataFrame:
    """Bills from the number of journeys, the subscription charge and the discount."""
    j = (F.coalesce(F.col("journeys"), F.lit(0)) * journey_price).cast(MONEY)
    s = F.coalesce(F.col("subscription_charge"), F.lit(0).cast(MONEY))
    keep = (F.lit(100) - F.coalesce(F.col("discount"), F.lit(0))).cast("decimal(3,0)")
    amount = F.round((j + s) * keep * F.lit(0.01).cast("decimal(3,2)"), 2)
    return (df.withColumn("journey_charge", j).withColumn("subscription_charge", s)
            .withColumn("amount", amount.cast(MONEY)))


def count_journeys(t: Tables) -> DataFrame:
    """Distinct journeys of every traveler and month, for jobs that price many bills in turn."""
    return (t.journey.groupBy("traveler_id", F.year("start_time").alias("year"), F.month("start_time").alias("month"))
            .agg(F.count_distinct("id").alias("journeys")))


def price_month(t: Tables, year: int, month: int, journey_price: int = JOURNEY_PRICE,
                travelers: DataFrame | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Price (year, month) for every traveler, decimals kept.

    The journey scan is restricted to the month by a half-open time range,
    which reaches the Parquet reader as a pushed filter. With `counted`, the
    result of `count_journeys`, journeys are not read.
    """
    first, nxt = _month_bounds(year, month)
    trav = travelers if travelers is not None else t.traveler.select(F.col("id").alias("traveler_id"))
    if counted is None:
        trips = (t.journey.filter((F.col("start_time") >= ts_lit(dt.datetime.combine(first, dt.time())))
                                  & (F.col("start_time") < ts_lit(dt.datetime.combine(nxt, dt.time()))))
                 .groupBy("traveler_id").agg(F.count_distinct("id").alias("journeys")))
    else:
        trips = counted.filter((F.col("year") == year) & (F.col("month") == month)).select("traveler_id", "journeys")
    disc = covering_contracts(t.contract, t.small("department"), date_lit(first)) \
        .select("traveler_id", "discount")
    priced = (trav.join(trips, "traveler_id", "left")
              .join(subscription_charges(t), "traveler_id", "left")
              .join(disc, "traveler_id", "left"))
    return finish_bills(priced, journey_price)


def bill_journeys(t: Tables, keys: DataFrame) -> DataFrame:
    """Distinct journeys of arbitrary (traveler_id, year, month) keys with a valid month.

    Journeys are read only from the first to the last of these months.
    """
    months = keys.select("year", "month").distinct()
    low, high = months.agg(F.min(month_start("year", "month")), F.max(month_start("year", "month"))).first()
    asked = F.lit(False)
    if low is not None:
        _, after = _month_bounds(high.year, high.month)
        asked = (F.col("start_time") >= ts_lit(low.isoformat())) & (F.col("start_time") < ts_lit(after.isoformat()))
    return (t.journey.filter(asked)
             .select("id", "traveler_id", F.year("start_time").alias("year"),
                              F.month("start_time").alias("month"))
             .join(F.broadcast(months), ["year", "month"], "left_semi")  # a row for each month
             .join(keys.select("traveler_id", "year", "month"), ["traveler_id", "year", "month"], "left_semi")
             .groupBy("traveler_id", "year", "month").agg(F.count_distinct("id").alias("journeys")))


def price_bills(t: Tables, keys: DataFrame, journey_price: int = JOURNEY_PRICE) -> DataFrame:
    """Price arbitrary (traveler_id, year, month) keys with a valid month, decimals kept."""
    keys = keys.select("traveler_id", "year", "month").distinct() \
        .withColumn("day", month_start("year", "month"))
    trips = bill_journeys(t, keys)
    disc = covering_contracts(t.contract, t.small("department"), F.col("day"),
                              keys=keys.select("traveler_id", "day")).select("traveler_id", "day", "discount")
    priced = (keys.join(trips, ["traveler_id", "year", "month"], "left")
              .join(subscription_charges(t), "traveler_id", "left")
              .join(disc, ["traveler_id", "day"], "left"))
    return finish_bills(priced, journey_price)


def compute_bills(t: Tables, year: int = 2024, month: int = 1,
                  journey_price: int = JOURNEY_PRICE) -> DataFrame:
    """The bill of every traveler for one month, whether or not it is stored."""
    return (price_month(t, year, month, journey_price)
            .select("traveler_id", F.col("journey_charge").cast("double").alias("journey_charge"),
                    F.col("subscription_charge").cast("double").alias("subscription_charge"),
                    "discount", F.col("amount").cast("double").alias("amount")))


def monthly_bill_run(t: Tables, year: int = 2024, month: int = 1,
                     as_of: str | dt.date = "2024-04-01",
                     journey_price: int = JOURNEY_PRICE, counted: DataFrame | None = None) -> DataFrame:
    """New bills of a finished month for travelers not yet billed for it.

    Zero totals make no bill. New ids continue above the highest stored
    bill id, in traveler id order, so a rerun computes the same bills. For
    `counted` see `price_month`.
    """
    cols = ["id", "traveler_id", "year", "month", "amount", "is_paid", "discount_applied"]
    if not month_has_ended(year, month, as_of):
        return t.billing.limit(0).select(*cols)
    billed = t.billing.filter((F.col("year") == year) & (F.col("month") == month)).select("traveler_id")
    todo = (t.traveler.select(F.col("id").alias("traveler_id")).distinct()
            .join(billed, "traveler_id", "left_anti"))
    bills = (price_month(t, year, month, journey_price, travelers=todo, counted=counted)
             .filter(F.col("amount") > 0)
             .select("traveler_id", F.lit(year).alias("year"), F.lit(month).alias("month"),
                     F.col("amount").cast("double").alias("amount"), F.lit(False).alias("is_paid"),
                     F.col("discount").alias("discount_applied")))
    top = t.billing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top"))
    return assign_ids(bills, "id", "traveler_id", top).select(*cols)


def bill_register(t: Tables) -> DataFrame:
    """Every stored bill with its holder's name, by bill number."""
    people = t.traveler.select(F.col("id").alias("traveler_id"), "lastname", "firstname")
    return (t.billing.join(people, "traveler_id")
            .select("lastname", "firstname", F.col("id").alias("bill_number"),
                    F.col("amount").alias("bill_amount"))
            .orderBy("bill_number"))


def monthly_revenue(t: Tables) -> DataFrame:
    """Count and total of stored bills per year and month, paid or not."""
    return (t.billing.groupBy("year", "month")
            .agg(F.count("*").alias("bills"), F.sum("amount").alias("total"))
            .orderBy("year", "month"))


def unpaid_bills(t: Tables) -> DataFrame:
    """Bills explicitly marked unpaid, with the holder's name."""
    people = t.traveler.select(F.col("id").alias("traveler_id"), "lastname", "firstname")
    return (t.billing.filter(F.col("is_paid") == F.lit(False)).join(people, "traveler_id")
            .select("lastname", "firstname", F.col("id").alias("bill_number"),
                    F.col("amount").alias("bill_amount"))
            .orderBy(t.by_text("lastname"), t.by_text("firstname"), "bill_number"))


def add_bills(t: Tables, requests: DataFrame, as_of: str | dt.date = "2024-04-01",
              journey_price: int = JOURNEY_PRICE) -> WriteResult:
    """Create the bill of a (traveler_id, year, month) on request, unpaid: one outcome per request.

    `requests` also has seq, and ts if that comes first in their order. Checks in order: no
    traveler (rejected), a month not before that of `as_of` (rejected), a bill
    stored or created by an earlier request (rejected), no year or month (noop), a
    month outside 1..12 (error). A total of zero makes no bill (noop), a
    negative one is an error. `amount` is that of the new bill.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    key, order = ["traveler_id", "year", "month"], [c for c in ("ts", "seq") if c in requests.columns]
    known = t.traveler.select(F.col("id").alias("traveler_id"), F.lit(True).alias("_known")).distinct()
    stored = t.billing.select(*key).distinct().withColumn("_stored", F.lit(True))
    r = requests.select(*order, *key).join(known, "traveler_id", "left").join(stored, key, "left")
    no_month, month_exists = F.col("year").isNull() | F.col("month").isNull(), F.col("month").between(1, 12)
    unfinished = (F.col("year") > as_of.year) | ((F.col("year") == as_of.year) & (F.col("month") >= as_of.month))
    before = [(F.col("_known").isNull(), "rejected", "unknown_traveler"), (unfinished, "rejected", "unfinished_month")]
    after = [(no_month, "noop", "no_bill"), (~month_exists, "error", "bad_month")]
    exists = F.col("_stored").isNotNull()
    valid = first_failure(*before, (exists, "rejected", ""), *after)[0] == "applied"
    priced = price_bills(t, r.filter(valid), journey_price).select(*key, F.col("amount").alias("_amount"), F.col("discount").alias("_discount"))
    r = r.join(priced, key, "left")
    after += [(F.col("_amount") == 0, "noop", "no_bill"), (F.col("_amount") < 0, "error", "bad_amount")]
    r = r.withColumn("_ord", F.struct(*order)).withColumn("_new", first_failure(*before, (exists, "rejected", ""), *after)[0] == "applied")
    firsts = r.filter("_new").groupBy(*key).agg(F.min("_ord").alias("_first"))
    r = r.join(firsts, key, "left").checkpoint()
    outcome, reason = first_failure(*before, (exists | (F.col("_first") < F.col("_ord")), "rejected", "bill_exists"), *after)
    amount = F.col("_amount").cast("double")
    created = r.filter(F.col("_first") == F.col("_ord")).select("seq", *key, amount.alias("amount"), F.lit(False).alias("is_paid"),
                                                                F.col("_discount").alias("discount_applied"))
    created = assign_ids(created, "id", "seq", t.billing.agg(F.max("id").alias("top"))).select(*t.billing.columns)
    out = r.select("seq", *outcome_cols(outcome, reason), F.when(outcome == "applied", amount).alias("amount"))
    return WriteResult(out, {}, {"billing": created})


def correct_bills(t: Tables, as_of: str | dt.date = "2024-04-01", journey_price: int = JOURNEY_PRICE) -> DataFrame:
    """What past bills of a traveler and month lack (above 0) or have too much (below 0) in all.

    Covers months before that of `as_of` with at least one bill. The stored
    bills are compared with the price of the month by the data as it is now.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    key = ["traveler_id", "year", "month"]
    past = (F.col("year") < as_of.year) | ((F.col("year") == as_of.year) & (F.col("month") < as_of.month))
    billed = (t.billing.filter(past & F.col("month").between(1, 12))
              .join(t.traveler.select(F.col("id").alias("traveler_id")), "traveler_id", "left_semi")
              .groupBy(*key).agg(F.count("*").alias("bills"), cents(F.sum(to_numeric("amount", 6))).alias("billed")))
    due = price_bills(t, billed, journey_price).select(*key, F.col("amount").alias("due"))
    return (billed.join(due, key).withColumn("correction", F.col("due") - F.col("billed")).filter("correction <> 0")
            .select(*key, "bills", *[F.col(c).cast("double").alias(c) for c in ("billed", "due", "correction")]))


def bill_forecast(t: Tables, month: str | dt.date = "2024-04-01", journey_price: int = JOURNEY_PRICE) -> DataFrame:
    """What every traveler is expected to pay in a month.

    Subscriptions in force on its first day count at their offers' prices, and
    journeys by the monthly average of the three months before. The staff
    discount on the first day applies to both.
    """
    first = dt.date.fromisoformat(month) if isinstance(month, str) else month
    day = date_lit(first)
    offers = t.small("offer").select(F.col("code").alias("offer_code"), "price", "duration_months")
    subs = (t.subscription.join(offers, "offer_code").filter(in_force(day))
            .groupBy("traveler_id").agg(F.sum("price").alias("subscriptions")))
    since = dt.date(first.year - (first.month <= 3), (first.month - 4) % 12 + 1, 1)
    trips = (t.journey.filter((F.col("start_time") >= ts_lit(since.isoformat())) & (F.col("start_time") < ts_lit(first.isoformat())))
             .groupBy("traveler_id").agg((F.count_distinct("id") / 3).alias("journeys")))
    discounts = covering_contracts(t.contract, t.small("department"), day).select("traveler_id", "discount")
    known = (t.traveler.select(F.col("id").alias("traveler_id")).distinct().join(subs, "traveler_id", "left")
             .join(trips, "traveler_id", "left").join(discounts, "traveler_id", "left")
             .fillna(0.0, ["subscriptions", "journeys"]))
    expected = (F.col("subscriptions") + journey_price * F.col("journeys")) * (1 - F.coalesce("discount", F.lit(0)) / 100)
    return known.select("traveler_id", "subscriptions", "journeys", "discount", expected.alias("expected"))
