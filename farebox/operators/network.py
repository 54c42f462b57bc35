"""The network: transport types, fare zones, stations, lines and zone fares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import ts_lit
from farebox.sources.tables import Tables


def types_by_capacity(t: Tables, low: int = 50, high: int = 300) -> DataFrame:
    """Transport types whose vehicle capacity lies in [low, high]; by name."""
    return (t.transport_type.filter(F.col("capacity").between(low, high))
            .select("name").orderBy(t.by_text("name")))


def stations_in_town(t: Tables, town: str = "Villejuif") -> DataFrame:
    """Stations whose town equals `town` ignoring letter case only; by name."""
    return (t.station.filter(F.lower("town") == F.lower(F.lit(town)))
            .select("id", F.col("name").alias("station"))
            .orderBy(t.by_text("station"), "id"))


def station_zones(t: Tables) -> DataFrame:
    """Each station with its fare zone name; by zone id, then station name."""
    z = t.small("fare_zone").select(F.col("id").alias("zone_id"), F.col("name").alias("zone"))
    return (t.station.join(z, "zone_id")
            .orderBy(F.asc_nulls_last("zone_id"), t.by_text("name"), "id")
            .select("id", F.col("name").alias("station"), "zone"))


def station_count_by_type(t: Tables) -> DataFrame:
    """Stations per transport type, types without stations left out."""
    types = t.small("transport_type").select(F.col("code").alias("type_code"),
                                             F.col("name").alias("type"))
    counts = t.station.groupBy("type_code").agg(F.count("*").alias("stations"))
    return (counts.join(types, "type_code").select("type", "stations")
            .orderBy(F.desc("stations"), t.by_text("type")))


def line_durations(t: Tables) -> DataFrame:
    """End-to-end running time of each line: (stops - 1) x minutes between stops."""
    types = t.small("transport_type").select(F.col("code").alias("type_code"),
                                             F.col("name").alias("type"), "avg_interval")
    lines = t.transit_line.filter(F.size("stops") > 0)
    minutes = F.greatest(F.lit(0).cast("bigint"),
                         (F.size("stops") - 1).cast("bigint") * F.col("avg_interval"))
    return (lines.join(types, "type_code")
            .select("type", F.col("code").alias("line"), minutes.alias("minutes"))
            .orderBy(t.by_text("type"), F.asc_nulls_last("line")))


def station_capacity_by_prefix(t: Tables, letter: str = "A") -> DataFrame:
    """Stations whose name starts with `letter` in either case, with capacity."""
    types = t.small("transport_type").select(F.col("code").alias("type_code"), "capacity")
    starts = F.col("name").startswith(letter.upper()) | F.col("name").startswith(letter.lower())
    return (t.station.filter(starts).join(types, "type_code")
            .select("id", F.col("name").alias("station"), "capacity")
            .orderBy(t.by_text("station"), F.asc_nulls_last("capacity"), "id"))


def stop_entries(t: Tables) -> DataFrame:
    """One row per entry of every line's stop list, with its 1-based place."""
    return (t.transit_line
            .select(F.col("code").alias("line_code"), "type_code",
                    F.posexplode("stops").alias("pos0", "stop"))
            .select("line_code", "type_code",
                    (F.col("pos0") + 1).cast("int").alias("stop_index"),
                    F.col("stop.station_id").alias("station_id"),
                    F.col("stop.position").alias("position")))


def line_stops(t: Tables) -> DataFrame:
    """Station names of every line in position order."""
    st = t.small("station").select(F.col("id").alias("station_id"), F.col("name").alias("station"))
    return (stop_entries(t).join(st, "station_id")
            .select("line_code", "position", "station_id", "station")
            .orderBy(F.asc_nulls_last("line_code"), F.asc_nulls_last("position")))


def zone_transport_types(t: Tables) -> DataFrame:
    """Distinct transport type names with a station in each fare zone."""
    types = t.small("transport_type").select(F.col("code").alias("type_code"),
                                             F.col("name").alias("type"))
    zones = t.small("fare_zone").select(F.col("id").alias("zone_id"))
    return (t.station.select("zone_id", "type_code").join(zones, "zone_id")
            .join(types, "type_code").select("zone_id", "type").distinct()
            .orderBy("zone_id", t.by_text("type")))


def zone_range_fares(t: Tables) -> DataFrame:
    """Fare of every zone range (lo, hi) that stations can span.

    The fare is the sum of zone prices over ids lo..hi, added in id order;
    NULL when an id in the range has no zone. The ranges come from the zone
    ids that stations cite, so the table is bounded by the network's size.
    """
    cited = t.station.select(F.col("zone_id").alias("z")).distinct()
    ranges = (cited.agg(F.collect_set("z").alias("zs"))
              .select(F.explode("zs").alias("lo"), "zs")
              .select("lo", F.explode(F.filter("zs", lambda h: h >= F.col("lo"))).alias("hi")))
    zones = t.small("fare_zone").select(F.col("id").alias("zid"), "price")
    matched = ranges.join(zones, (F.col("zid") >= F.col("lo")) & (F.col("zid") <= F.col("hi")), "left")
    in_order = F.array_sort(F.collect_list(F.struct("zid", "price")))
    summed = F.aggregate(in_order, F.lit(0.0), lambda acc, z: acc + z["price"])
    return (matched.groupBy("lo", "hi")
            .agg(F.count("zid").alias("n"), summed.alias("total"))
            .select("lo", "hi", F.when(F.col("n") == F.col("hi") - F.col("lo") + 1,
                                       F.col("total")).alias("fare")))


def price_trips(t: Tables, trips: DataFrame, start: str = "start_station",
                end: str = "end_station") -> DataFrame:
    """Add `fare` and the zones `lo` to `hi` to trips.

    The fare is 0 for an unknown station, whose trips have no zones, and NULL
    across a missing zone.
    """
    st = t.small("station").select("id", "zone_id")
    a = st.select(F.col("id").alias("_sa"), F.col("zone_id").alias("_za"))
    b = st.select(F.col("id").alias("_sb"), F.col("zone_id").alias("_zb"))
    # At most (zone ids cited by stations)^2 rows, so as small as the station table.
    fares = t.small_derived(zone_range_fares(t), "station")
    known = F.col("_sa").isNotNull() & F.col("_sb").isNotNull()
    priced = (trips.join(a, F.col(start) == F.col("_sa"), "left")
              .join(b, F.col(end) == F.col("_sb"), "left")
              .withColumn("lo", F.when(known, F.least("_za", "_zb")))
              .withColumn("hi", F.when(known, F.greatest("_za", "_zb")))
              .join(fares, ["lo", "hi"], "left"))
    return (priced.withColumn("fare", F.when(known, F.col("fare")).otherwise(F.lit(0.0)))
            .drop("_sa", "_sb", "_za", "_zb"))


def trip_fares(t: Tables) -> DataFrame:
    """The zone fare of every distinct journey."""
    trips = t.once("journey").select("id", "start_station", "end_station")
    return price_trips(t, trips).select("id", "fare")


def fare_revenue_by_month(t: Tables) -> DataFrame:
    """Zone fares summed per start month, with journey and unpriced counts."""
    trips = t.once("journey").select("id", "start_time", "start_station", "end_station")
    priced = price_trips(t, trips)
    return (priced.groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"))
            .agg(F.count("*").alias("journeys"),
                 F.count(F.when(F.col("fare").isNull(), 1)).alias("unpriced"),
                 F.coalesce(F.sum("fare"), F.lit(0.0)).alias("revenue"))
            .orderBy("year", "month"))


def network_components(t: Tables) -> DataFrame:
    """Connected parts of the network: stations sharing a line are linked.

    Each stop links its station to its line, so a line's stations are
    connected through the line instead of through all their pairs.
    """
    from farebox.operators.graph import connected_components

    st = t.small("station").select(F.col("id").alias("station_id"))
    stops = stop_entries(t).select("station_id", "line_code").join(st, "station_id")
    lines_per_station = stops.groupBy("station_id").agg(F.count_distinct("line_code").alias("lines"))
    edges = stops.select(F.concat(F.lit("s"), F.col("station_id").cast("string")).alias("src"),
                         F.concat(F.lit("l:"), F.col("line_code")).alias("dst"))
    # Station nodes sort before line nodes only by their numeric id, so the
    # component label is mapped back to the smallest station id explicitly.
    comp = connected_components(edges).filter(F.col("node").startswith("s"))
    comp = comp.select(F.substring("node", 2, 30).cast("bigint").alias("station_id"), "component")
    smallest = comp.groupBy("component").agg(F.min("station_id").alias("component_min"))
    return (comp.join(smallest, "component").join(lines_per_station, "station_id")
            .select("station_id", F.col("component_min").alias("component"), "lines")
            .orderBy("station_id"))


def best_offers(t: Tables, month: str | dt.date = "2024-03-01") -> DataFrame:
    """The cheapest way to have paid a month's journeys, for every traveler with one.

    Without an offer all zone fares are paid; with one, its price and the fares
    of journeys that leave its zones. An offer pays only if it covers something,
    so only those are compared. Ties go to no offer, then to the lowest code.
    """
    first = dt.date.fromisoformat(month) if isinstance(month, str) else month
    after = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
    trips = (t.journey.filter((F.col("start_time") >= ts_lit(first.isoformat())) & (F.col("start_time") < ts_lit(after.isoformat())))
             .dropDuplicates(["id"]).join(t.traveler.select(F.col("id").alias("traveler_id")), "traveler_id", "left_semi"))
    # Summed by zones first: offers are then compared by zone range, not by journey.
    paid = (price_trips(t, trips).groupBy("traveler_id", "lo", "hi")
            .agg(F.count("*").alias("journeys"), F.count_if(F.col("fare").isNull()).alias("unpriced"), F.sum("fare").alias("fares")))
    offers = t.small("offer").select("code", "price", "zone_from", "zone_to")
    covers = zone_range_fares(t).select("lo", "hi").join(offers, (F.col("zone_from") <= F.col("lo")) & (F.col("hi") <= F.col("zone_to")))
    saved = (paid.filter("fares > 0").join(covers, ["lo", "hi"]).groupBy("traveler_id", "code", "price")
             .agg(F.sum("fares").alias("covered")))
    best = saved.groupBy("traveler_id").agg(F.min(F.struct((F.col("price") - F.col("covered")).alias("more"), "code")).alias("best"))
    total = paid.groupBy("traveler_id").agg(F.sum("journeys").alias("journeys"), F.sum("unpriced").alias("unpriced"),
                                            F.coalesce(F.sum("fares"), F.lit(0.0)).alias("fares"))
    pays = F.col("best.more") < 0
    return (total.join(best, "traveler_id", "left")
            .select("traveler_id", "journeys", "unpriced", "fares", F.when(pays, F.col("best.code")).alias("offer_code"),
                    (F.col("fares") + F.when(pays, F.col("best.more")).otherwise(0.0)).alias("cost")))


def served_stops(t: Tables) -> DataFrame:
    """The stops that lines with a known pace serve, numbered in their order, with the minutes from one to the next."""
    types = t.transport_type.filter("avg_interval > 0").select(F.col("code").alias("type_code"), "avg_interval")
    return (stop_entries(t).filter("position IS NOT NULL").join(t.station.select(F.col("id").alias("station_id")), "station_id", "left_semi")
             .join(types, "type_code")
             .withColumn("nth", F.row_number().over(Window.partitionBy("line_code").orderBy("position", "stop_index"))))


def rides(t: Tables) -> DataFrame:
    """Shortest ride without a change between stations of one line: station_a, station_b, minutes, in both directions."""
    stops = served_stops(t)
    a = stops.select("line_code", "avg_interval", F.col("station_id").alias("station_a"), F.col("nth").alias("from"))
    b = stops.select("line_code", F.col("station_id").alias("station_b"), F.col("nth").alias("to"))
    minutes = (F.abs(F.col("to") - F.col("from")) * F.col("avg_interval")).cast("bigint")
    return a.join(b, "line_code").filter("station_a <> station_b").groupBy("station_a", "station_b").agg(F.min(minutes).alias("minutes"))


def travel_times(t: Tables) -> DataFrame:
    """The shortest riding time between every two connected stations, with any number of changes.

    Each round adds one more ride to the routes that the round before made
    shorter, so there are as many rounds as a quickest route has rides. Routes
    are kept from both ends; the result has each pair once.
    """
    ride = rides(t).checkpoint()
    ride_on = ride.select(F.col("station_a").alias("station_b"), F.col("station_b").alias("next"), F.col("minutes").alias("more"))
    best = shorter = ride
    while not shorter.isEmpty():
        longer = (shorter.join(ride_on, "station_b").filter("next <> station_a")
                  .groupBy("station_a", F.col("next").alias("station_b")).agg(F.min(F.col("minutes") + F.col("more")).alias("found")))
        best = (best.select("station_a", "station_b", "minutes").join(longer, ["station_a", "station_b"], "full")
                .select("station_a", "station_b", F.least("minutes", "found").alias("minutes"),
                        (F.col("minutes").isNull() | (F.col("found") < F.col("minutes"))).alias("is_shorter"))).checkpoint()
        shorter = best.filter("is_shorter").select("station_a", "station_b", "minutes")
    return best.filter("station_a < station_b").select("station_a", "station_b", "minutes")
