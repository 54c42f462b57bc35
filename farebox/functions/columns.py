"""Column expressions that reproduce the billing and text rules exactly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_length(c: Column | str) -> Column:
    """Length in characters, trailing spaces not counted."""
    return F.length(F.rtrim(F.col(c) if isinstance(c, str) else c))


def to_numeric(x: Column, scale: int = 2, precision: int = 20) -> Column:
    """A double converted to a decimal the way a float becomes NUMERIC.

    The double is first printed with 15 significant digits, then parsed and
    rounded half away from zero; 1.0049999999999997 becomes 1.01, not 1.00.
    A double too large for a decimal becomes NULL.
    """
    printed = F.format_string("%.14e", x)
    return F.round(printed.try_cast("decimal(38,18)"), scale).cast(f"decimal({precision},{scale})")


def cents(x: Column) -> Column:
    """Round a decimal half away from zero to cents."""
    return F.round(x, 2)


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of (year, month); NULL for a month outside 1..12."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.when(m.between(1, 12), F.make_date(y, m, F.lit(1)))


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def ts_lit(value: str | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons with journey times stay zone-free."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def outcome_cols(outcome: Column, reason: Column) -> list[Column]:
    """outcome, ok, reason: ok is true for applied and noop, false for rejected."""
    ok = (F.when(outcome.isin("applied", "noop"), F.lit(True))
          .when(outcome == "rejected", F.lit(False)))
    return [outcome.alias("outcome"), ok.alias("ok"), reason.alias("reason")]


def first_failure(*checks: tuple[Column, str, str]) -> tuple[Column, Column]:
    """Given ordered (condition, outcome, reason) checks, the first that fires.

    A condition that evaluates to NULL does not fire. Returns (outcome,
    reason) with 'applied' and NULL when nothing fires.
    """
    outcome = F.lit("applied")
    reason = F.lit(None).cast("string")
    for cond, out, why in reversed(checks):
        fired = F.coalesce(cond, F.lit(False))
        outcome = F.when(fired, F.lit(out)).otherwise(outcome)
        reason = F.when(fired, F.lit(why)).otherwise(reason)
    return outcome, reason
