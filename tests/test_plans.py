"""Plan properties that matter at scale: pushed filters, pruned columns, no cartesian products."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from farebox import load_tables
from farebox.operators import billing, journeys, network, staff, subscriptions


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def report_functions():
    for m in (network, subscriptions, staff, billing, journeys):
        for name, f in inspect.getmembers(m, inspect.isfunction):
            params = inspect.signature(f).parameters
            if f.__module__ != m.__name__ or name.startswith("_") or list(params)[:1] != ["t"]:
                continue
            if all(p.default is not inspect.Parameter.empty for k, p in params.items() if k != "t"):
                yield name, f


@pytest.mark.parametrize("name,f", list(report_functions()))
def test_no_cartesian_product(spark, small_dir, name, f):
    plan = plan_of(f(load_tables(spark, small_dir)))
    assert "CartesianProduct" not in plan
    if "BroadcastNestedLoopJoin" in plan:
        # Only tables of zone ranges, bounded by the fixed lists of zones and offers, may use one.
        assert name in ("zone_range_fares", "trip_fares", "fare_revenue_by_month", "best_offers")


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_bill_month_reaches_the_journey_scan(spark, small_dir):
    text = formatted(billing.compute_bills(load_tables(spark, small_dir)))
    block = text[text.index("journey.parquet"):]
    pushed = [line for line in block.splitlines() if line.startswith("PushedFilters")][0]
    schema = [line for line in block.splitlines() if line.startswith("ReadSchema")][0]
    assert "GreaterThanOrEqual(start_time,2024-01-01T00:00)" in pushed
    assert "LessThan(start_time,2024-02-01T00:00)" in pushed
    assert "start_station" not in schema


def test_overlaps_use_an_equi_join(spark, small_dir):
    plan = plan_of(journeys.overlapping_journeys(load_tables(spark, small_dir)))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
