"""Streaming jobs over the journey feed and the back-office request feed.

Each job reads one table, a file or a folder of files, as a stream, keeps its progress in a checkpoint under spark.checkpoint.dir and
writes each micro-batch idempotently (a batch's output path is keyed by
its batch id, so a replayed batch overwrites itself). Running the job
again resumes from the checkpoint: nothing is lost and nothing repeats.
Late rows are never dropped for their age: none of these jobs uses a
watermark, because a journey or request of any age must still count.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.audit import describe_price_changes, describe_status_changes
from farebox.operators.backoffice import decide_price, decide_status
from farebox.operators.ingest import admit_journeys
from farebox.session import sparing_driver
from farebox.sources.schemas import SCHEMAS
from farebox.sources.store import read_if_written, scratch_path
from farebox.sources.tables import Tables, load_tables


def stream_table(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over one table in `path`, with its declared schema.

    The table may be a file, a folder of files, or several of them whose names begin alike.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{path}/{name}*.parquet")


def stream_home(spark: SparkSession, job: str, path: str) -> str:
    key = hashlib.sha256(os.path.abspath(path).encode()).hexdigest()[:12]
    return scratch_path(spark, "streams", job, key)


def _before(spark: SparkSession, where: str, batch_id: int) -> DataFrame | None:
    """What earlier batches wrote. A batch that runs again after a stop must not find its own rows."""
    written = read_if_written(spark, where)
    return None if written is None else written.filter(F.col("batch") < batch_id)


def _run(stream: DataFrame, home: str, handler, mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler)
             .option("checkpointLocation", f"{home}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


# -- station exits ----------------------------------------------------------

def stream_station_exits(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Running exits per (end station, start date), each journey id once.

    Repeats are dropped by id in the stream's state and the counts are kept
    in update mode: each batch writes only the (station, day) counts it
    changed, under its batch id, and the current count of a key is the one
    from its latest batch. A late journey updates its own day whenever it
    arrives.
    """
    home = stream_home(spark, "station_exits", path)
    counts = (stream_table(spark, path, "journey", files_per_trigger).dropDuplicates(["id"])
              .groupBy("end_station", F.to_date("start_time").alias("day"))
              .agg(F.count("*").alias("exits")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{home}/exits/batch={batch_id}")

    _run(counts, home, write, mode="update")
    state = read_if_written(spark, f"{home}/exits")
    if state is None:
        return spark.createDataFrame([], "end_station bigint, day date, exits bigint")
    latest = state.groupBy("end_station", "day").agg(F.max_by("exits", "batch").alias("exits"))
    return latest.select("end_station", "day", "exits")


# -- journey admission ------------------------------------------------------

TRAVELER_BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("traveler_id"), F.lit(TRAVELER_BUCKETS)).cast("int")


def stream_ingest_journeys(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Admit journeys batch by batch with the same outcomes as the batch admission.

    For every traveler with a new id, the requests from the smallest new one
    onward are decided again, with the traveler's journeys
    accepted below that id as blockers. When ids arrive in order, only the
    new requests are decided; an id that arrives late is still placed in id
    order. Requests are written with their decisions under the batch id, and the latest decision
    per id is the current outcome; the accepted journeys are the current
    outcomes marked applied. They are partitioned by a
    hash bucket of the traveler, so a batch reads only the buckets it touches.
    The first batch has nothing to look up and goes straight to its decisions.
    """
    home = stream_home(spark, "ingest_journeys", path)
    t = load_tables(spark, path)
    cols = SCHEMAS["journey"].fieldNames()

    def admit(batch: DataFrame, batch_id: int) -> None:
        requests, stored = batch.select(*cols), None
        state = _before(spark, f"{home}/state", batch_id)
        if state is not None:
            requests = requests.dropDuplicates(["id"]).persist()
            buckets = [r.tb for r in requests.select(_bucket().alias("tb")).distinct().collect()]
            decided = _latest(state.filter(F.col("tb").isin(buckets))).persist()
            fresh = requests.join(decided.select("id"), "id", "left_anti").persist()
            start = fresh.groupBy("traveler_id").agg(F.min("id").alias("_from"))
            again = decided.join(start, "traveler_id")
            held = [requests, decided, fresh]
            requests = fresh.unionByName(again.filter(F.col("id") > F.col("_from")).select(*cols))
            stored = again.filter((F.col("id") < F.col("_from")) & (F.col("outcome") == "applied")).select(*cols)
        (admit_journeys(t, requests, stored).withColumn("tb", _bucket()).repartition("tb")
         .write.mode("overwrite").partitionBy("tb").parquet(f"{home}/state/batch={batch_id}"))
        for df in held if state is not None else ():
            df.unpersist()

    with sparing_driver(spark):
        _run(stream_table(spark, path, "journey", files_per_trigger), home, admit)
    state = read_if_written(spark, f"{home}/state")
    if state is None:
        return spark.createDataFrame([], "id bigint, outcome string, ok boolean, reason string")
    return _latest(state.select("id", "outcome", "ok", "reason", "batch"))


def accepted_journeys(spark: SparkSession, path: str) -> DataFrame:
    """The journey store kept by `stream_ingest_journeys`: current decisions marked applied."""
    home = stream_home(spark, "ingest_journeys", path)
    return (_latest(spark.read.parquet(f"{home}/state")).filter(F.col("outcome") == "applied")
            .select(*SCHEMAS["journey"].fieldNames()))


def _latest(state: DataFrame) -> DataFrame:
    """The row of the latest batch per id from a table of per-batch decisions."""
    first, last = state.agg(F.min("batch"), F.max("batch")).first()
    if first == last:  # a batch decides each id once
        return state.drop("batch", "tb")
    fields = [c for c in state.columns if c not in ("id", "tb")]
    return (state.groupBy("id").agg(F.max_by(F.struct(*fields), "batch").alias("_r"))
            .select("id", "_r.*").drop("batch"))


# -- keyed request feeds ----------------------------------------------------

def _settle_hours(spark: SparkSession, path: str, job: str, kind: str, key: str, value: str,
                  decide: Callable[[DataFrame], DataFrame], files_per_trigger: int | None = None) -> str:
    """Keep the valid requests of one kind in the stream's state, by key and clock hour.

    A batch reads and writes only the hours that its requests fall in, however
    long the feed has run. A request that arrives late takes its place in its
    own hour, and a repeated one adds nothing. For every hour it touches, a
    batch writes the first request, the last value and the changes between
    them; the latest batch of an hour counts.
    """
    home = stream_home(spark, job, path)
    # Whether the key exists is looked up when the result is read, against the table as it is then.
    requests = (stream_table(spark, path, "change_request", files_per_trigger)
                .filter(F.col("kind") == kind).withColumn("_known", F.lit(True)))
    request = F.struct("ts", "seq", F.col(value).alias("value"))
    hours = (decide(requests).filter((F.col("outcome") == "applied") & F.col(key).isNotNull())
             .groupBy(key, F.date_trunc("hour", "ts").alias("hour"))
             .agg(F.sort_array(F.collect_set(request)).alias("requests")))

    def write(batch: DataFrame, batch_id: int) -> None:
        steps = F.transform("requests", lambda x, i: F.struct(
            x["ts"].alias("ts"), x["seq"].alias("seq"), F.get("requests", i - 1)["value"].alias("before"), x["value"].alias("value")))
        (batch.select(key, "hour", F.get("requests", F.lit(0)).alias("first"), F.element_at("requests", -1)["value"].alias("last"),
                      F.filter(steps, lambda x: x["before"] != x["value"]).alias("changes"))
         .write.mode("overwrite").parquet(f"{home}/hours/batch={batch_id}"))

    _run(hours, home, write, mode="update")
    return home


def _changes(spark: SparkSession, home: str, key: str, stored: DataFrame) -> DataFrame | None:
    """Per key and hour: the last value, and all changes, also those from one hour to the next.

    `stored` has every known key and its value before the feed, `_stored`.
    """
    written = read_if_written(spark, f"{home}/hours")
    if written is None:
        return None
    hours = (written.groupBy(key, "hour").agg(F.max_by(F.struct("first", "last", "changes"), "batch").alias("h"))
             .select(key, "hour", "h.*").join(stored, key))
    before = F.coalesce(F.lag("last").over(Window.partitionBy(key).orderBy("hour")), "_stored")
    entry = F.struct("first.ts", "first.seq", F.col("before"), "first.value")
    entered = F.when(~F.col("before").eqNullSafe(F.col("first.value")), F.array(entry)).otherwise(F.array())
    return hours.withColumn("before", before).select(key, "hour", "last", F.concat(entered, "changes").alias("changes"))


def _last_values(changes: DataFrame, key: str, value: str) -> DataFrame:
    return changes.groupBy(key).agg(F.max_by("last", F.struct("hour")).alias(value),
                                    F.sum(F.size("changes")).cast("bigint").alias("changes"))


def _history(changes: DataFrame, key: str, value: str) -> DataFrame:
    return changes.select(key, F.explode("changes").alias("c")).select(
        key, "c.ts", "c.seq", F.col("c.value").alias(value), F.col("c.before").alias("_before"))


def _status_changes(spark: SparkSession, path: str, home: str) -> DataFrame | None:
    stored = load_tables(spark, path).subscription.select(F.col("id").alias("subscription_id"), F.col("status").alias("_stored"))
    return _changes(spark, home, "subscription_id", stored)


def stream_subscription_status(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Current status and number of logged changes of every subscription touched by an applied request."""
    home = _settle_hours(spark, path, "status_hours", "subscription_status", "subscription_id", "status", decide_status, files_per_trigger)
    changes = _status_changes(spark, path, home)
    if changes is None:
        return spark.createDataFrame([], "subscription_id bigint, status string, changes bigint")
    return _last_values(changes, "subscription_id", "status")


def status_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The status history kept by `stream_subscription_status`; None before its first batch."""
    changes = _status_changes(spark, path, stream_home(spark, "status_hours", path))
    return None if changes is None else describe_status_changes(load_tables(spark, path), _history(changes, "subscription_id", "status"))


def _price_changes(spark: SparkSession, path: str, home: str) -> DataFrame | None:
    stored = load_tables(spark, path).offer.select(F.col("code").alias("offer_code"), F.col("price").alias("_stored"))
    return _changes(spark, home, "offer_code", stored)


def stream_offer_prices(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Current price and number of logged changes of every offer."""
    home = _settle_hours(spark, path, "price_hours", "offer_price", "offer_code", "price", decide_price, files_per_trigger)
    offers = load_tables(spark, path).offer.select("code", F.col("price").alias("_stored"))
    changes = _price_changes(spark, path, home)
    if changes is None:
        return offers.select("code", F.col("_stored").alias("price"), F.lit(0).cast("bigint").alias("changes"))
    return (offers.join(_last_values(changes, "offer_code", "price").withColumnRenamed("offer_code", "code"), "code", "left")
            .select("code", F.coalesce("price", "_stored").alias("price"), F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes")))


def price_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The price history kept by `stream_offer_prices`; None before its first batch."""
    changes = _price_changes(spark, path, stream_home(spark, "price_hours", path))
    return None if changes is None else describe_price_changes(_history(changes, "offer_code", "price"))
