"""Journey reports: traffic, load profiles, data quality, overlaps, estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import date_lit, ts_lit
from farebox.sources.tables import Tables

EPOCH = "1970-01-01 00:00:00"


def station_daily_traffic(t: Tables) -> DataFrame:
    """Average daily exits per station, truncated to cents.

    One aggregate over the distinct journeys yields both the exit count and
    the number of distinct start dates per end station. Stations are then
    grouped by (type, name, active days), so namesakes with equal day counts
    merge; a station without exits has NULL days and entries.
    """
    per_station = (t.once("journey")
                   .groupBy(F.col("end_station").alias("id"))
                   .agg(F.count("*").alias("n"),
                        F.count_distinct(F.to_date("start_time")).alias("days")))
    grouped = (t.station.select("id", F.col("type_code").alias("type"), F.col("name").alias("station"))
               .join(per_station, "id", "left")
               .groupBy("type", "station", F.col("days").alias("active_days"))
               .agg(F.sum("n").alias("n")))
    entries = F.when(F.col("active_days") > 0,
                     (F.expr("(n * 100) div active_days").cast("decimal(38,0)") / 100)
                     .cast("decimal(38,2)"))
    return (grouped.select("type", "station", "active_days", entries.alias("entries"))
            .orderBy(t.by_text("type"), t.by_text("station"), "active_days"))


def hourly_station_entries(t: Tables) -> DataFrame:
    """Journeys entering each station per clock hour, whatever the session's time zone."""
    at = F.col("start_time")
    hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.dayofmonth(at), F.hour(at), F.lit(0), F.lit(0))
    return (t.once("journey")
            .groupBy("start_station", hour.alias("hour"))
            .agg(F.count("*").alias("entries")))


def journey_flags(t: Tables) -> DataFrame:
    """Distinct journeys with one boolean column per rule they break."""
    trav = t.traveler.select(F.col("id").alias("traveler_id"), F.lit(True).alias("_t"))
    st = t.small("station").select("id")
    sa = st.select(F.col("id").alias("start_station"), F.lit(True).alias("_a"))
    sb = st.select(F.col("id").alias("end_station"), F.lit(True).alias("_b"))
    span = F.col("end_time") - F.col("start_time")
    return (t.once("journey").join(trav, "traveler_id", "left")
            .join(sa, "start_station", "left").join(sb, "end_station", "left")
            .withColumn("missing_end", F.col("end_time").isNull())
            .withColumn("bad_order", F.coalesce(F.col("end_time") <= F.col("start_time"), F.lit(False)))
            .withColumn("too_long", F.coalesce(span > F.expr("INTERVAL 24 HOURS"), F.lit(False)))
            .withColumn("unknown_traveler", F.col("_t").isNull())
            .withColumn("unknown_station", F.col("_a").isNull() | F.col("_b").isNull())
            .drop("_t", "_a", "_b"))


def journey_quality_report(t: Tables) -> DataFrame:
    """Per start month: rows read, distinct journeys and rule breaks."""
    month = [F.year("start_time").alias("year"), F.month("start_time").alias("month")]
    raw = t.journey.groupBy(*month).agg(F.count("*").alias("rows"))
    heads = ["missing_end", "bad_order", "too_long", "unknown_traveler", "unknown_station"]
    flags = (journey_flags(t).groupBy(*month)
             .agg(F.count("*").alias("journeys"),
                  *[F.count(F.when(F.col(h), 1)).alias(h) for h in heads]))
    return (raw.join(flags, ["year", "month"], "left")
            .select("year", "month", "rows", "journeys", *heads).orderBy("year", "month"))


def traveler_monthly_statement(t: Tables) -> DataFrame:
    """Per traveler and month: journeys taken beside the bills stored.

    Both sides are unioned as indicator rows and summed in one aggregate,
    so only one shuffle on (traveler, year, month) is needed.
    """
    trips = t.once("journey").select(
        "traveler_id", F.year("start_time").alias("year"), F.month("start_time").alias("month"),
        F.lit(1).alias("j"), F.lit(0).alias("b"), F.lit(None).cast("double").alias("amount"),
        F.lit(0).alias("u"))
    bills = t.billing.select(
        "traveler_id", "year", "month", F.lit(0).alias("j"), F.lit(1).alias("b"), "amount",
        F.when(F.col("is_paid") == F.lit(False), 1).otherwise(0).alias("u"))
    people = t.traveler.select(F.col("id").alias("traveler_id"))
    return (trips.unionByName(bills).join(people, "traveler_id", "left_semi")
            .groupBy("traveler_id", "year", "month")
            .agg(F.sum("j").cast("bigint").alias("journeys"), F.sum("b").cast("bigint").alias("bills"),
                 F.sum("amount").alias("billed"), F.sum("u").cast("bigint").alias("unpaid")))


LONG_SPAN_HOURS = 48


def _hull_hours(prefix: str = "") -> tuple[F.Column, F.Column]:
    lo = F.least("start_time", "end_time")
    hi = F.greatest("start_time", "end_time")
    epoch = ts_lit(EPOCH)
    return F.timestamp_diff("HOUR", epoch, lo), F.timestamp_diff("HOUR", epoch, hi)


def is_long(df_first: str = "_first", df_last: str = "_last") -> F.Column:
    return F.col(df_last) - F.col(df_first) > LONG_SPAN_HOURS


def hull(df: DataFrame) -> DataFrame:
    """Each interval with the first and last clock hour of its hull, and `_long`."""
    first, last = _hull_hours()
    return df.withColumn("_first", first).withColumn("_last", last).withColumn("_long", is_long())


def hour_buckets(df: DataFrame) -> DataFrame:
    """Short intervals (see `hull`) exploded to one row per clock hour they touch.

    Long ones (over 48 hours, rare) are left out here and matched by traveler
    instead, so no row explodes without bound.
    """
    return hull(df).filter(~F.col("_long")).withColumn("_bucket", F.explode(F.sequence("_first", "_last")))


def overlapping_journeys(t: Tables) -> DataFrame:
    """Every pair of one traveler's journeys whose spans overlap, ends included.

    Two overlapping spans share a clock hour, so the self-join is an
    equi-join on (traveler, hour) with the overlap test as a residual; a
    pair is kept only in the first hour both touch, so no distinct is needed.
    A busy traveler is spread over many hours instead of one task. Journeys
    spanning more than 48 hours are paired by traveler alone.
    """
    j = (t.once("journey").filter(F.col("end_time").isNotNull())
         .select("id", "traveler_id", "start_time", "end_time"))
    b = hour_buckets(j)
    a = b.select(*[F.col(c).alias(f"a_{c}") for c in b.columns])
    overlap = (F.col("a_start_time") <= F.col("end_time")) & (F.col("a_end_time") >= F.col("start_time"))
    short = (a.join(b, (F.col("a_traveler_id") == F.col("traveler_id")) & (F.col("a__bucket") == F.col("_bucket"))
                    & (F.col("a_id") < F.col("id")))
             .filter(overlap & (F.col("_bucket") == F.greatest("a__first", "_first"))))
    whole = hull(j)
    longs = whole.filter("_long").select(*[F.col(c).alias(f"a_{c}") for c in j.columns])
    long_pairs = (longs.join(whole, (F.col("a_traveler_id") == F.col("traveler_id")) & (F.col("a_id") != F.col("id")))
                  .filter(overlap)
                  .select("traveler_id", F.least("a_id", "id").alias("a_id"), F.greatest("a_id", "id").alias("id"))
                  .distinct())
    return (short.select("traveler_id", "a_id", "id").unionByName(long_pairs)
            .select("traveler_id", F.col("a_id").alias("id_a"), F.col("id").alias("id_b")))


def top_station_pairs(t: Tables, k: int = 100) -> DataFrame:
    """The k busiest (start, end) station pairs, ties at the boundary kept.

    The k-th largest count comes from a distributed top-k (one number is
    brought to the driver); every pair at or above it is kept and ranked as
    1 + the number of pairs with more journeys, over those few rows only.
    """
    # Pairs are bounded by the fixed network (stations squared), so the counts
    # are kept for the two passes: the k-th count, then the kept pairs.
    counts = t.once("journey").groupBy("start_station", "end_station").agg(F.count("*").alias("journeys")).persist()
    top = counts.select("journeys").orderBy(F.desc("journeys")).limit(k).agg(F.min("journeys")).first()[0]
    kept = counts.filter(F.col("journeys") >= F.lit(top if top is not None else 0))
    # Ranks come from the frequency of each kept count (at most k distinct
    # values), so ties of any size never meet in one window partition.
    freq = kept.groupBy("journeys").agg(F.count("*").alias("_n"))
    above = Window.orderBy(F.desc("journeys")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = freq.select("journeys", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    # `ranks` has one row per distinct kept count: at most k rows.
    return (kept.join(F.broadcast(ranks), "journeys")
            .select("start_station", "end_station", "journeys", "rank")
            .orderBy("rank", "start_station", "end_station"))


def approx_station_daily_travelers(t: Tables, lg_k: int = 14) -> DataFrame:
    """Estimated distinct travelers entering each station per day (HLL sketch).

    Sketches in list mode are exact for small counts, and per-day sketches
    can be merged into longer periods with hll_union_agg.
    """
    return (t.journey.groupBy("start_station", F.to_date("start_time").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("traveler_id", lg_k)).alias("travelers")))


def approx_journey_duration_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of valid journey durations, per start station type."""
    st = t.small("station").select(F.col("id").alias("start_station"), "type_code")
    minutes = F.timestamp_diff("MICROSECOND", "start_time", "end_time") / 60_000_000.0
    valid = (F.col("end_time") > F.col("start_time")) & \
        (F.col("end_time") - F.col("start_time") <= F.expr("INTERVAL 24 HOURS"))
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return (t.once("journey").filter(valid).join(st, "start_station")
            .withColumn("minutes", minutes)
            .groupBy("type_code").agg(F.count("*").alias("journeys"), q.alias("q"))
            .select("type_code", "journeys", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
            .orderBy("type_code"))


def station_entry_forecast(t: Tables, first: str | dt.date = "2024-03-25", days: int = 7, weeks: int = 8) -> DataFrame:
    """Expected journeys from each station on each of the coming days.

    The forecast is the median of the same weekday over the last `weeks`
    weeks, days without journeys included, so one odd day doesn't move it.
    """
    first = dt.date.fromisoformat(first) if isinstance(first, str) else first
    since = first - dt.timedelta(weeks=weeks)
    before = F.date_diff(date_lit(first), F.to_date("start_time"))
    daily = (t.journey.filter((F.col("start_time") >= ts_lit(since.isoformat())) & (F.col("start_time") < ts_lit(first.isoformat())))
             .groupBy(F.col("start_station").alias("station_id"), before.alias("before")).agg(F.count_distinct("id").alias("n")))
    seen = daily.groupBy("station_id", F.pmod(-F.col("before"), F.lit(7)).alias("weekday")).agg(F.collect_list("n").alias("n"))
    counts = F.array_sort(F.concat("n", F.array_repeat(F.lit(0).cast("long"), F.lit(weeks) - F.size("n"))))
    median = (counts[(weeks - 1) // 2] + counts[weeks // 2]) / 2
    ahead = t.station.select(F.col("id").alias("station_id")).distinct().withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    return (ahead.withColumn("weekday", F.col("ahead") % 7).join(seen, ["station_id", "weekday"], "left")
            .select("station_id", F.date_add(date_lit(first), F.col("ahead")).alias("day"), F.coalesce(median, F.lit(0.0)).alias("entries")))


PLACES = ("from_station", "to_station", "from_zone", "to_zone")


def journey_groups(t: Tables, travelers: int = 10) -> DataFrame:
    """Journeys per month between places, as fine as `travelers` different people in each group allow.

    Level 1 has both stations, 2 the start station and the end's zone, 3 both
    zones. Each level groups what the one before it could not publish. Groups
    that stay too small have no level.
    """
    st = t.small("station").select("id", "zone_id")
    start, end = (st.select(F.col("id").alias(f"{side}_station"), F.col("zone_id").alias(f"{side}_zone")) for side in ("from", "to"))
    month = ["year", "month"]
    # Counted per traveler first, so that busy groups stay small.
    left = (t.once("journey").withColumnsRenamed({"start_station": "from_station", "end_station": "to_station"})
            .join(start, "from_station").join(end, "to_station")
            .groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"), *PLACES, "traveler_id")
            .agg(F.count("*").alias("journeys")).checkpoint())
    found = []
    for level, places in enumerate((PLACES, PLACES[:1] + PLACES[2:], PLACES[2:]), 1):
        key = month + list(places)
        groups = (left.groupBy(*key, "traveler_id").agg(F.sum("journeys").alias("journeys"))
                  .groupBy(*key).agg(F.count("*").alias("people"), F.sum("journeys").alias("journeys")))
        public = F.col("people") >= travelers
        kept = groups if level == 3 else groups.filter(public)
        hidden = [F.lit(None).cast("long").alias(p) for p in PLACES if p not in places]
        found.append(kept.select(*key, *hidden, F.when(public, level).alias("level"), "journeys"))
        left = left.join(kept.select(*key), key, "left_anti")
    return found[0].unionByName(found[1]).unionByName(found[2]).select(*month, "level", *PLACES, "journeys")


def open_journey_data(t: Tables, travelers: int = 10) -> DataFrame:
    """The groups of `journey_groups` that can be published."""
    return journey_groups(t, travelers).filter("level IS NOT NULL")
