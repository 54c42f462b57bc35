"""The month-end close: every step of the month, in order, as one published version.

1. Admit the journey feed.
2. Apply the back-office requests kind by kind: department discounts, offer
   prices, subscription statuses, new subscriptions, contract ends, hires,
   employee emails. Each kind sees the tables left by the kinds before it.
3. Bill the month for every traveler not yet billed.
4. Settle the bill payments, creating missing bills on the way.
5. Publish all changed tables, the audit trails and the revenue report as
   one version of the store, and return the revenue report.

Each intermediate table is checkpointed, so the plan of a later step does
not carry the lineage of all the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import backoffice, billing, ingest
from farebox.operators.tables import append_rows
from farebox.plans.writes import job_store
from farebox.session import sparing_driver
from farebox.sources.schemas import SCHEMAS
from farebox.sources.store import input_state
from farebox.sources.tables import Tables, load_tables

FEED_ORDER = (
    backoffice.set_service_discounts, backoffice.set_offer_prices, backoffice.set_subscription_status,
    backoffice.ingest_subscriptions, backoffice.close_contracts, backoffice.hire_employees,
    backoffice.set_employee_emails,
)


def close_month(t: Tables, year: int = 2024, month: int = 1,
                as_of: str = "2024-04-01", cached: list[DataFrame] | None = None) -> tuple[Tables, dict[str, DataFrame], dict[str, DataFrame]]:
    """Run the close; returns the new tables, the changed ones, and the outcomes per step.

    Intermediates that stay persisted are added to `cached`.
    """
    changed: dict[str, DataFrame] = {}
    outcomes: dict[str, DataFrame] = {}

    def apply(name: str, result) -> None:
        nonlocal t
        # The journeys are persisted already; writing them out twice more would take most of the close.
        def keep(df: DataFrame) -> DataFrame:
            return df if result.cached else df.checkpoint()

        if cached is not None:
            cached.extend(result.cached)
        outcomes[name] = keep(result.outcomes)
        after = result.applied_to(t)
        for table in {*result.tables, *result.updates, *result.appends}:
            changed[table] = keep(after[table] if table in SCHEMAS else result.appends.get(table, result.tables.get(table)))
        t = t.replace(**{k: v for k, v in changed.items() if k in SCHEMAS})

    apply("ingest_journeys", ingest.ingest_journeys(t))
    for op in FEED_ORDER:
        apply(op.__name__, op(t))
    bills = billing.monthly_bill_run(t, year, month, as_of)
    changed["billing"] = append_rows(t.billing, bills).checkpoint()
    t = t.replace(billing=changed["billing"])
    apply("settle_bills", backoffice.settle_bills(t, as_of))
    return t, changed, outcomes


def month_end_close(spark: SparkSession, path: str) -> DataFrame:
    """Close January 2024 and return the revenue per billing month afterwards."""
    store, inputs = job_store(spark, path, "month_end_close"), input_state(spark, path)
    if store.inputs() != inputs:
        with sparing_driver(spark):
            cached: list[DataFrame] = []
            t, changed, outcomes = close_month(load_tables(spark, path), cached=cached)
            frames = {**changed, **{f"outcomes_{k}": v for k, v in outcomes.items()}}
            store.publish({**frames, "monthly_revenue": billing.monthly_revenue(t)}, inputs)
            for df in cached:
                df.unpersist()
    return store.read("monthly_revenue").orderBy("year", "month")
