"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import duck, rows, sql_names

from farebox import load_tables
from farebox.operators import billing, journeys, network, quality, staff, subscriptions, trips

MODULES = (network, subscriptions, staff, billing, journeys, quality, trips)


def operator(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sql_names())
def test_small_tables(spark, small_dir, name):
    assert rows(operator(name)(load_tables(spark, small_dir))) == duck(small_dir, name)


@pytest.mark.parametrize("name", sql_names())
def test_odd_rows(spark, odd_dir, name):
    assert rows(operator(name)(load_tables(spark, odd_dir))) == duck(odd_dir, name)
