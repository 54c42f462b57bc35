"""Travelers, offers and subscriptions: reports and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import date_lit
from farebox.functions.periods import covering
from farebox.sources.tables import Tables


def person_name(last: str = "lastname", first: str = "firstname"):
    """'lastname firstname', the way name-based reports print a person."""
    return F.concat_ws(" ", F.col(last), F.col(first))


def _traveler_ids(t: Tables) -> DataFrame:
    return t.traveler.select(F.col("id").alias("traveler_id"))


def short_name_travelers(t: Tables, max_len: int = 4) -> DataFrame:
    """Travelers whose last name has at most `max_len` characters, spaces included."""
    return (t.traveler.filter(F.length("lastname") <= max_len)
            .select("id", "lastname", "firstname")
            .orderBy(t.by_text("lastname"), t.by_text("firstname"), "id"))


def shared_traveler_names(t: Tables) -> DataFrame:
    """(lastname, firstname) pairs held by two or more travelers."""
    return (t.traveler.groupBy("lastname", "firstname")
            .agg(F.count_distinct("id").alias("travelers"))
            .filter(F.col("travelers") >= 2)
            .orderBy(F.desc("travelers"), "lastname", "firstname"))


def traveler_offers(t: Tables) -> DataFrame:
    """One row per distinct (lastname, firstname, offer name); namesakes merge."""
    offers = t.small("offer").select(F.col("code").alias("offer_code"), F.col("name").alias("offer"))
    people = t.traveler.select(F.col("id").alias("traveler_id"), "lastname", "firstname")
    held = (t.subscription.select("traveler_id", "offer_code").join(offers, "offer_code")
            .select("traveler_id", "offer").distinct())
    return (held.join(people, "traveler_id").select("lastname", "firstname", "offer").distinct()
            .select(person_name().alias("user"), "offer")
            .orderBy(t.by_text("user"), t.by_text("offer")))


def unsold_offers(t: Tables) -> DataFrame:
    """Offers that no subscription of any status refers to; by name."""
    sold = t.subscription.select(F.col("offer_code").alias("code")).distinct()
    return (t.offer.join(sold, "code", "left_anti")
            .select("code", F.col("name").alias("offer"))
            .orderBy(t.by_text("offer"), "code"))


def pending_subscriptions(t: Tables) -> DataFrame:
    """Subscriptions in Pending status with the holder's name; by date."""
    people = t.traveler.select(F.col("id").alias("traveler_id"), "lastname", "firstname")
    return (t.subscription.filter(F.col("status") == "Pending")
            .join(people, "traveler_id")
            .select("id", "lastname", "firstname", "date_subscribed")
            .orderBy(F.asc_nulls_last("date_subscribed"), "id"))


def stale_subscriptions(t: Tables, as_of: str | dt.date = "2024-04-01",
                        months: int = 12) -> DataFrame:
    """Pending or Incomplete subscriptions dated `months` or more before `as_of`."""
    cutoff = F.add_months(date_lit(as_of), -months)
    people = t.traveler.select(F.col("id").alias("traveler_id"), "lastname", "firstname")
    offers = t.small("offer").select(F.col("code").alias("offer_code"),
                                     F.col("name").alias("subscription"))
    return (t.subscription
            .filter(F.col("status").isin("Pending", "Incomplete") & (F.col("date_subscribed") <= cutoff))
            .join(offers, "offer_code").join(people, "traveler_id")
            .select("id", "lastname", "firstname", "subscription", "status")
            .orderBy(t.by_text("lastname"), t.by_text("firstname"),
                     t.by_text("subscription"), "id"))


def stations_near_travelers(t: Tables) -> DataFrame:
    """Distinct lower-cased names of the stations in each traveler's town.

    Names are made distinct per town on the (fixed-size) station table
    first, so the join to the travelers needs no distinct afterwards.
    """
    names = (t.station.select("town", F.lower("name").alias("station")).distinct())
    return (t.traveler.select(F.col("id").alias("traveler_id"), "town")
            .join(t.small_derived(names, "station"), "town")
            .select("traveler_id", "station")
            .orderBy("traveler_id", t.by_text("station")))


def offer_subscribers(t: Tables) -> DataFrame:
    """Distinct 'lastname firstname' of each offer's subscribers, any status."""
    people = t.traveler.select(F.col("id").alias("traveler_id"), person_name().alias("subscriber"))
    codes = t.small("offer").select(F.col("code").alias("offer_code"))
    return (t.subscription.select("traveler_id", "offer_code").join(codes, "offer_code")
            .join(people, "traveler_id").select("offer_code", "subscriber").distinct()
            .orderBy("offer_code", t.by_text("subscriber")))


def in_force(on: F.Column) -> F.Column:
    """A Registered subscription covering `on`, both ends inclusive.

    Expects columns date_subscribed, status and duration_months; adding
    months keeps the day, clamped to the end of a shorter month.
    """
    return ((F.col("status") == "Registered") & (F.col("date_subscribed") <= on)
            & (on <= F.add_months("date_subscribed", F.col("duration_months"))))


def active_subscriptions(t: Tables, on: str | dt.date = "2024-03-01") -> DataFrame:
    """Offer codes of Registered subscriptions in force on a date, per traveler."""
    day = date_lit(on)
    offers = t.small("offer").select(F.col("code").alias("offer_code"), "duration_months")
    subs = (t.subscription.filter((F.col("status") == "Registered") & (F.col("date_subscribed") <= day))
            .join(offers, "offer_code").filter(in_force(day))
            .select("traveler_id", "offer_code").distinct())
    return (subs.join(_traveler_ids(t), "traveler_id", "left_semi")
            .orderBy("traveler_id", "offer_code"))


def registered_periods(t: Tables) -> DataFrame:
    """Registered subscriptions of known travelers with the `first` and `last` day they are in force."""
    offers = t.small("offer").select(F.col("code").alias("offer_code"), "duration_months")
    return (t.subscription.filter(F.col("status") == "Registered").join(offers, "offer_code")
            .join(_traveler_ids(t), "traveler_id", "left_semi")
            .select("id", "traveler_id", "offer_code", F.col("date_subscribed").alias("first"),
                    F.add_months("date_subscribed", F.col("duration_months")).alias("last")))


def active_subscriptions_by_day(t: Tables, days: DataFrame) -> DataFrame:
    """`active_subscriptions` for each `day` of a table of different days."""
    return covering(registered_periods(t), days).select("day", "traveler_id", "offer_code").distinct()


def active_subscribers_by_offer(t: Tables, days: tuple[str, ...] = (
        "2024-01-01", "2024-02-01", "2024-03-01")) -> DataFrame:
    """Distinct travelers with a Registered subscription in force on each day, per offer."""
    offers = t.small("offer").select(F.col("code").alias("offer_code"), "duration_months")
    last = max(days)
    subs = (t.subscription.filter((F.col("status") == "Registered") & (F.col("date_subscribed") <= date_lit(last)))
            .join(offers, "offer_code")
            .join(_traveler_ids(t), "traveler_id", "left_semi")
            .withColumn("day", F.explode(F.array(*[date_lit(d) for d in days])))
            .filter(in_force(F.col("day"))))
    return (subs.groupBy("offer_code", "day").agg(F.count_distinct("traveler_id").alias("travelers"))
            .orderBy("offer_code", "day"))


def traveler_history(t: Tables) -> DataFrame:
    """Every traveler's subscriptions ('sub') and contracts ('ctr') with length in days."""
    offers = t.small("offer").select(F.col("code").alias("offer_code"), "name", "duration_months")
    subs = (t.subscription.join(offers, "offer_code")
            .select("traveler_id", F.lit("sub").alias("type"), F.col("id").alias("item_id"), "name",
                    F.col("date_subscribed").alias("start_date"),
                    F.datediff(F.add_months("date_subscribed", F.col("duration_months")),
                               F.col("date_subscribed")).alias("duration_days")))
    ctrs = t.contract.select(F.col("employee_id").alias("traveler_id"), F.lit("ctr").alias("type"),
                             F.col("id").alias("item_id"), F.col("service_name").alias("name"),
                             F.col("date_start").alias("start_date"),
                             F.datediff("date_end", "date_start").alias("duration_days"))
    return (subs.unionByName(ctrs).join(_traveler_ids(t), "traveler_id", "left_semi")
            .orderBy("traveler_id", F.asc_nulls_last("start_date"), "type", "item_id"))
