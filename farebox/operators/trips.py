"""What travelers do with their journeys: whole trips, and the subscriptions that cover them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.periods import covering
from farebox.operators.ingest import islands
from farebox.operators.network import price_trips
from farebox.operators.subscriptions import registered_periods
from farebox.sources.tables import Tables


def link_trips(journeys: DataFrame, change: str = "30 minutes") -> DataFrame:
    """Whole trips from journeys of which no two of one traveler overlap.

    A journey that starts at most `change` after the one before it ended goes on
    with its trip. A trip's journeys are in one task already when they are grouped.
    """
    first, last = F.struct("start_time", "id", "start_station"), F.struct("end_time", "end_station")
    return (islands(journeys, change).groupBy("traveler_id", "_day", "_island")
            .agg(F.min(first).alias("first"), F.max(last).alias("last"), F.count("*").alias("journeys"))
            .select(F.col("first.id").alias("first_journey"), "traveler_id", "first.start_time", "last.end_time",
                    F.col("first.start_station").alias("from_station"), F.col("last.end_station").alias("to_station"), "journeys"))


def ticket_coverage(t: Tables) -> DataFrame:
    """For every journey the subscription that covers it, the lowest id if several do, and the fare due if none does.

    Whether a journey is covered depends only on its traveler, day and zones, so
    each such case is looked up once, however many journeys it has.
    """
    case = ["traveler_id", "day", "lo", "hi"]
    trips = price_trips(t, t.once("journey").withColumn("day", F.to_date("start_time"))).select("id", "fare", *case)
    asked = trips.filter("lo IS NOT NULL AND hi IS NOT NULL").select(*case).distinct().checkpoint()
    zones = t.small("offer").select(F.col("code").alias("offer_code"), "zone_from", "zone_to")
    held = (registered_periods(t).join(zones, "offer_code")
            .groupBy("traveler_id", "first", "last", "zone_from", "zone_to").agg(F.min("id").alias("id")))
    covered = (covering(held, asked, on=("traveler_id",)).filter("zone_from <= lo AND hi <= zone_to")
               .groupBy(*case).agg(F.min("id").alias("subscription_id")))
    return (trips.join(covered, case, "left")
            .select("id", "subscription_id", F.when(F.col("subscription_id").isNull(), F.col("fare")).otherwise(0.0).alias("fare_due")))
