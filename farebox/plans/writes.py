"""Write jobs over a folder of transit tables.

Each job keeps its tables in a store of its own under the shared checkpoint
folder and returns its outcomes from there. A job that finds its input
unchanged has nothing to do. Otherwise

* replays (`ingest_*`, histories, validation) are made again from the whole input;
* request jobs (`set_*`, `settle_bills` and so on) lay what they changed before over
  the input, and apply only requests that they have not applied before;
* the bill run bills only travelers without a bill for the month.

A stopped job has published nothing and can simply be run again.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import ts_lit
from farebox.operators import audit, backoffice, billing, ingest, journeys, quality, request_feed, routes, trips
from farebox.operators.admission import feed, resolve_emails
from farebox.operators.backoffice import BILL_KEY
from farebox.operators.result import WriteResult
from farebox.operators.tables import append_rows
from farebox.plans.changes import JobTables
from farebox.session import sparing_driver
from farebox.sources.store import TableStore, input_state, scratch_path
from farebox.sources.tables import Tables, load_tables


def job_store(spark: SparkSession, path: str, job: str) -> TableStore:
    """The store of one job over the tables in `path`, under spark.checkpoint.dir."""
    key = hashlib.sha256(os.path.abspath(path).encode()).hexdigest()[:12]
    return TableStore(spark, scratch_path(spark, "store", key, job))


def _run(spark: SparkSession, path: str, job: str, op: Callable[[Tables], WriteResult]) -> DataFrame:
    """Replay the whole input, unless that was done already."""
    store, inputs = job_store(spark, path, job), input_state(spark, path)
    if store.inputs() != inputs:
        with sparing_driver(spark):
            result = op(load_tables(spark, path))
            store.publish({"outcomes": result.outcomes, **result.tables, **result.appends}, inputs)
            result.release()
    return store.read("outcomes")


def _apply(spark: SparkSession, path: str, job: str, op: Callable[[Tables], WriteResult]) -> JobTables:
    """Apply the requests not applied before to the job's tables as they are now."""
    store, inputs, t = job_store(spark, path, job), input_state(spark, path), load_tables(spark, path)
    if store.inputs() != inputs:
        with sparing_driver(spark):
            _apply_new(JobTables(store, t), op, inputs)
    with sparing_driver(spark):
        return JobTables(store, t)


def _apply_new(job: JobTables, op: Callable[[Tables], WriteResult], inputs: str, until: str | None = None) -> None:
    """Apply and store new requests, all or those before `until`."""
    new = job.now.change_request
    if until:
        new = new.filter(F.col("ts") < ts_lit(until))
    if "outcomes" in job.rows:
        new = new.join(job.rows["outcomes"].select("seq"), "seq", "left_anti").select(*new.columns)
    result = op(job.now.replace(change_request=new))
    job.save(result, inputs)
    result.release()


def _outcomes(spark: SparkSession, path: str, job: str, op: Callable[[Tables], WriteResult]) -> DataFrame:
    """The outcomes of all requests in the feed, applied in this run or before."""
    done = _apply(spark, path, job, op)
    # The caller runs this join; both sides have a row for each request, too many for the driver.
    return done.rows["outcomes"].join(done.input.change_request.select("seq").hint("merge"), "seq", "left_semi")


def ingest_transport_types(spark: SparkSession, path: str) -> DataFrame:
    """Replay transport types as inserts; write the accepted ones."""
    return _run(spark, path, "ingest_transport_types", ingest.ingest_transport_types)


def ingest_zones(spark: SparkSession, path: str) -> DataFrame:
    """Replay fare zones as inserts in id order; write the accepted ones."""
    return _run(spark, path, "ingest_zones", ingest.ingest_zones)


def ingest_stations(spark: SparkSession, path: str) -> DataFrame:
    """Replay stations as inserts; write the accepted ones."""
    return _run(spark, path, "ingest_stations", ingest.ingest_stations)


def ingest_lines(spark: SparkSession, path: str) -> DataFrame:
    """Replay lines as inserts; write the accepted ones."""
    return _run(spark, path, "ingest_lines", ingest.ingest_lines)


def ingest_line_stops(spark: SparkSession, path: str) -> DataFrame:
    """Replay every line's stops as inserts; write the accepted stops."""
    return _run(spark, path, "ingest_line_stops", ingest.ingest_line_stops)


def ingest_offers(spark: SparkSession, path: str) -> DataFrame:
    """Replay offers as inserts; write the accepted ones."""
    return _run(spark, path, "ingest_offers", ingest.ingest_offers)


def ingest_services(spark: SparkSession, path: str) -> DataFrame:
    """Replay departments as inserts; write the accepted ones with new ids."""
    return _run(spark, path, "ingest_services", ingest.ingest_services)


def ingest_travelers(spark: SparkSession, path: str) -> DataFrame:
    """Replay traveler registrations; write the accepted travelers."""
    return _run(spark, path, "ingest_travelers", ingest.ingest_travelers)


def ingest_journeys(spark: SparkSession, path: str) -> DataFrame:
    """Admit the journey feed in id order; write accepted journeys and outcomes."""
    return _run(spark, path, "ingest_journeys", ingest.ingest_journeys)


def set_subscription_status(spark: SparkSession, path: str) -> DataFrame:
    """Apply status requests; write subscriptions and status history together."""
    return _outcomes(spark, path, "set_subscription_status", backoffice.set_subscription_status)


def set_offer_prices(spark: SparkSession, path: str) -> DataFrame:
    """Apply price requests; write offers and price history together."""
    return _outcomes(spark, path, "set_offer_prices", backoffice.set_offer_prices)


def set_service_discounts(spark: SparkSession, path: str) -> DataFrame:
    """Apply department discount requests; write departments."""
    return _outcomes(spark, path, "set_service_discounts", backoffice.set_service_discounts)


def close_contracts(spark: SparkSession, path: str) -> DataFrame:
    """Apply contract end requests; write contracts."""
    return _outcomes(spark, path, "close_contracts", backoffice.close_contracts)


def ingest_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    """Apply new subscription requests; append the new subscriptions."""
    return _outcomes(spark, path, "ingest_subscriptions", backoffice.ingest_subscriptions)


def settle_bills(spark: SparkSession, path: str) -> DataFrame:
    """Apply bill payments, creating missing bills; write billing."""
    return _outcomes(spark, path, "settle_bills", backoffice.settle_bills)


def hire_employees(spark: SparkSession, path: str) -> DataFrame:
    """Apply hire requests; append contracts and new employees."""
    return _outcomes(spark, path, "hire_employees", backoffice.hire_employees)


def set_employee_emails(spark: SparkSession, path: str) -> DataFrame:
    """Apply employee email changes; write travelers."""
    return _outcomes(spark, path, "set_employee_emails", backoffice.set_employee_emails)


def monthly_bill_run(spark: SparkSession, path: str, year: int = 2024, month: int = 1,
                     as_of: str = "2024-04-01") -> DataFrame:
    """Bill a month for all travelers not billed yet and append the new bills; returns the month's bills from this job."""
    store, inputs = job_store(spark, path, "monthly_bill_run"), f"{year}-{month} as of {as_of}: {input_state(spark, path)}"
    if store.inputs() != inputs:
        t = load_tables(spark, path)
        issued = store.tables().get("issued")
        if issued is not None:
            unknown = issued.join(t.billing, ["traveler_id", "year", "month"], "left_anti")
            t = t.replace(billing=append_rows(t.billing, unknown))
        with sparing_driver(spark):
            bills = billing.monthly_bill_run(t, year, month, as_of).checkpoint()
            store.publish({"billing": append_rows(t.billing, bills),
                           "issued": bills if issued is None else issued.unionByName(bills)}, inputs)
    return store.read("issued").filter((F.col("year") == year) & (F.col("month") == month))


def capture_status_changes(spark: SparkSession, path: str) -> DataFrame:
    """The status history, to which each run of the status requests adds."""
    return _apply(spark, path, "set_subscription_status", backoffice.set_subscription_status).rows["subscription_status_history"]


def capture_price_changes(spark: SparkSession, path: str) -> DataFrame:
    """The price history, to which each run of the price requests adds."""
    return _apply(spark, path, "set_offer_prices", backoffice.set_offer_prices).rows["offer_price_history"]


def status_periods(spark: SparkSession, path: str) -> DataFrame:
    """The status of every subscription over time, extended by each run of the status requests."""
    done = _apply(spark, path, "set_subscription_status", backoffice.set_subscription_status)
    return audit.status_periods(done.input, done.rows["subscription_status_change"])


def apply_request_feed(spark: SparkSession, path: str) -> DataFrame:
    """Apply all kinds of requests in one order; write only what they change."""
    return _outcomes(spark, path, "apply_request_feed", request_feed.apply_request_feed).select("seq", "kind", "outcome", "ok", "reason")


def apply_request_feed_by_traveler(spark: SparkSession, path: str) -> DataFrame:
    """The outcomes of all requests with the traveler each concerns, and its step among that traveler's."""
    return request_feed.by_traveler(_outcomes(spark, path, "apply_request_feed", request_feed.apply_request_feed))


def table_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every value that differs between the input and the tables the request feed leaves."""
    done = _apply(spark, path, "apply_request_feed", request_feed.apply_request_feed)
    return audit.table_changes(done.input, done.now)


def employee_register(spark: SparkSession, path: str) -> DataFrame:
    """Everyone ever hired, after all hires, contract ends and email changes."""
    return request_feed.employee_register(_apply(spark, path, "employee_register", request_feed.apply_staff_requests).now)


def add_bills(spark: SparkSession, path: str) -> DataFrame:
    """Create the bills that payments ask for, unpaid."""
    def add(t: Tables) -> WriteResult:
        return billing.add_bills(t, feed(t, "bill_payment").join(resolve_emails(t), "email", "left"))

    return _outcomes(spark, path, "add_bills", add)


def replay_quarter(spark: SparkSession, path: str, year: int = 2024, quarter: int = 1) -> DataFrame:
    """Replay a quarter: the requests of each month, then its bill run, then the next month.

    Each step starts from the tables that the one before it stored. A replay
    that was stopped goes on after the last stored step; one with new input
    goes through all steps, which apply new requests and bill new travelers only.
    No step changes the journeys, so they are counted once for all of them.
    """
    store, inputs, t = job_store(spark, path, f"replay_{year}_{quarter}"), input_state(spark, path), load_tables(spark, path)
    steps: list[tuple[str, Callable[[JobTables, str, DataFrame], None]]] = []
    for month in range(3 * quarter - 2, 3 * quarter + 1):
        end = f"{year + month // 12}-{month % 12 + 1:02}-01"

        def requests(job: JobTables, note: str, counted: DataFrame, end: str = end) -> None:
            _apply_new(job, lambda now: _with_origin(now, counted), note, end)

        def bills(job: JobTables, note: str, counted: DataFrame, month: int = month, end: str = end) -> None:
            made = billing.monthly_bill_run(job.now, year, month, end, counted=counted).checkpoint()
            job.save(WriteResult(None, {}, {"billing": made, "origin": _origin(made, "run")}), note)

        steps += [(f"requests before {end}", requests), (f"bills before {end}", bills)]
    steps.append(("later requests", lambda job, note, counted: _apply_new(job, lambda now: _with_origin(now, counted), note)))
    notes = [f"{name}: {inputs}" for name, _ in steps]
    done = notes.index(store.inputs()) + 1 if store.inputs() in notes else 0
    with sparing_driver(spark):
        counted = billing.count_journeys(t).checkpoint() if done < len(steps) else None
        for at, (_, step) in list(enumerate(steps))[done:]:
            step(JobTables(store, t, settled=at > 0), notes[at], counted)
        job = JobTables(store, t, settled=True)
    return (job.added["billing"].join(job.rows["origin"].dropDuplicates(BILL_KEY).hint("merge"), BILL_KEY)
            .select("traveler_id", "year", "month", "amount", "discount_applied", "is_paid", "origin"))


def _origin(bills: DataFrame, origin: str) -> DataFrame:
    return bills.select(*BILL_KEY, F.lit(origin).alias("origin"))


def _with_origin(t: Tables, counted: DataFrame) -> WriteResult:
    """The request feed, each request on its own day, with the bills that payments made."""
    result = request_feed.apply_request_feed(t, as_of=None, counted=counted)
    result.appends["origin"] = _origin(result.appends["billing"], "payment")
    return result


def bill_forecast(spark: SparkSession, path: str) -> DataFrame:
    """What every traveler is expected to pay next month, kept beside the month's total."""
    def forecast(t: Tables) -> WriteResult:
        bills = billing.bill_forecast(t).checkpoint()
        return WriteResult(bills, {"total": bills.agg(F.sum("expected").alias("expected"))}, {})

    return _run(spark, path, "bill_forecast", forecast)


def correct_bills(spark: SparkSession, path: str) -> DataFrame:
    """What travelers are still to pay or get back for past months, one row each.

    Corrections are kept apart from the bills and always made whole from them,
    so a later run replaces a correction instead of charging it again.
    """
    return _run(spark, path, "correct_bills", lambda t: WriteResult(billing.correct_bills(t)))


def open_journey_data(spark: SparkSession, path: str) -> DataFrame:
    """Journeys per month between places, for publication; `withheld` beside it counts those left out."""
    def publish(t: Tables) -> WriteResult:
        groups = journeys.journey_groups(t).checkpoint()
        withheld = groups.filter("level IS NULL").agg(F.coalesce(F.sum("journeys"), F.lit(0)).alias("journeys"))
        return WriteResult(groups.filter("level IS NOT NULL"), {"withheld": withheld})

    return _run(spark, path, "open_journey_data", publish)


def section_loads(spark: SparkSession, path: str) -> DataFrame:
    """Riders per section, direction and hour; `unrouted` beside it counts journeys without a route."""
    def load(t: Tables) -> WriteResult:
        loads = routes.route_loads(t).checkpoint()
        unrouted = loads.filter("from_station IS NULL").agg(F.coalesce(F.sum("journeys"), F.lit(0)).cast("long").alias("journeys"))
        return WriteResult(loads.filter("from_station IS NOT NULL"), {"unrouted": unrouted})

    return _run(spark, path, "section_loads", load)


def link_trips(spark: SparkSession, path: str) -> DataFrame:
    """Whole trips from the journeys that admission accepts."""
    def link(t: Tables) -> WriteResult:
        ingest_journeys(spark, path)
        return WriteResult(trips.link_trips(job_store(spark, path, "ingest_journeys").read("journey")))

    return _run(spark, path, "link_trips", link)


def load_and_validate_tables(spark: SparkSession, path: str) -> DataFrame:
    """Validate all tables; write clean tables and the quarantine; return counts."""
    store = job_store(spark, path, "load_and_validate_tables")
    return quality.load_and_validate_tables(load_tables(spark, path), store, input_state(spark, path))


def offer_price_log(spark: SparkSession, path: str) -> DataFrame:
    """The offer price history, ordered by time."""
    return audit.offer_price_log(load_tables(spark, path))


def subscription_status_log(spark: SparkSession, path: str) -> DataFrame:
    """The subscription status history, renamed and ordered by time."""
    return audit.subscription_status_log(load_tables(spark, path))


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    """Missing values in required columns, for all tables."""
    return quality.check_not_null(load_tables(spark, path))


def check_lengths(spark: SparkSession, path: str) -> DataFrame:
    """Text values over their column limit, for all tables."""
    return quality.check_lengths(load_tables(spark, path))


def check_rules(spark: SparkSession, path: str) -> DataFrame:
    """Rows breaking a row rule of the schema, for all tables."""
    return quality.check_rules(load_tables(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    """Key values held by more than one row, for every key."""
    return quality.check_unique(load_tables(spark, path))


def check_references(spark: SparkSession, path: str) -> DataFrame:
    """Values pointing at a missing row of another table."""
    return quality.check_references(load_tables(spark, path))
