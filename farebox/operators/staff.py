"""Departments, employees and contracts: staff reports and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import date_lit
from farebox.functions.periods import covering
from farebox.sources.tables import Tables


def current_staff(t: Tables) -> DataFrame:
    """Open contracts (no end date, any start) with the employee's name."""
    people = t.traveler.select(F.col("id").alias("employee_id"), "lastname", "firstname")
    return (t.contract.filter(F.col("date_end").isNull()).join(people, "employee_id")
            .select(F.col("id").alias("contract_id"), "lastname", "firstname", "login",
                    F.col("service_name").alias("service"))
            .orderBy(t.by_text("lastname"), t.by_text("firstname"),
                     F.asc_nulls_last("login"), "contract_id"))


def headcount_by_service(t: Tables) -> DataFrame:
    """Open contracts per department, zero for departments with none."""
    open_counts = (t.contract.filter(F.col("date_end").isNull())
                   .groupBy(F.col("service_name").alias("service")).agg(F.count("*").alias("n")))
    return (t.department.select(F.col("name").alias("service"))
            .join(open_counts, "service", "left")
            .select("service", F.coalesce("n", F.lit(0)).cast("bigint").alias("nb"))
            .orderBy(t.by_text("service")))


def staff_on_date(t: Tables, on: str | dt.date = "2024-01-01") -> DataFrame:
    """Logins of contracts in force on a date, the end day included."""
    day = date_lit(on)
    covers = (F.col("date_start") <= day) & (F.col("date_end").isNull() | (F.col("date_end") >= day))
    return (t.contract.filter(covers).select(F.col("id").alias("contract_id"), "login")
            .orderBy(F.asc_nulls_last("login"), "contract_id"))


def non_staff_on_date(t: Tables, on: str | dt.date = "2024-01-01") -> DataFrame:
    """Travelers not under contract on a date (the end day excluded), with has_worked."""
    day = date_lit(on)
    covers = (F.col("date_start") <= day) & (F.col("date_end").isNull() | (F.col("date_end") > day))
    staff = t.contract.filter(covers).select(F.col("employee_id").alias("id")).distinct()
    ever = t.contract.select(F.col("employee_id").alias("id")).distinct().withColumn("_w", F.lit(True))
    has_worked = F.when(F.col("_w"), F.lit("YES")).otherwise(F.lit("NO"))
    return (t.traveler.select("id", "lastname", "firstname")
            .join(staff, "id", "left_anti").join(ever, "id", "left")
            .select("id", "lastname", "firstname", has_worked.alias("has_worked"))
            .orderBy(F.desc("has_worked"), t.by_text("lastname"),
                     t.by_text("firstname"), "id"))


def staff_by_day(t: Tables, days: DataFrame) -> DataFrame:
    """`staff_on_date` for each `day` of a table of different days."""
    periods = t.contract.select(F.col("id").alias("contract_id"), "login", F.col("date_start").alias("first"), F.col("date_end").alias("last"))
    return covering(periods, days).select("day", "contract_id", "login")


def non_staff_by_day(t: Tables, asked: DataFrame) -> DataFrame:
    """Those (id, day) of `asked` whose traveler is not under contract that day, the end day excluded, with has_worked."""
    periods = t.contract.select(F.col("employee_id").alias("id"), F.col("date_start").alias("first"), F.date_sub("date_end", 1).alias("last"))
    staff = covering(periods, asked.select("id", "day"), on=("id",)).select("id", "day")
    ever = periods.select("id", F.lit("YES").alias("has_worked")).distinct()
    return (asked.select("id", "day").distinct().join(t.traveler.select("id"), "id", "left_semi")
            .join(staff, ["id", "day"], "left_anti").join(ever, "id", "left").fillna("NO", ["has_worked"]))


def covering_contracts(contract: DataFrame, department: DataFrame, day: F.Column,
                       keys: DataFrame | None = None) -> DataFrame:
    """The discount-giving contract of each employee on `day`.

    A contract covers the day when date_start <= day and date_end is NULL or
    >= day, and counts only if its service is a department name. Ties go to
    the latest start, then the highest contract id. With `keys` (columns
    traveler_id, day), one day per traveler is looked up instead.
    """
    dept = (department.select(F.col("name").alias("service_name"),
                                         F.col("discount").alias("_disc")))
    c = contract.select(F.col("employee_id").alias("traveler_id"), F.col("id").alias("contract_id"),
                        "service_name", "date_start", "date_end").join(dept, "service_name")
    if keys is not None:
        c = c.join(keys, "traveler_id")
        day = F.col("day")
        group = ["traveler_id", "day"]
    else:
        group = ["traveler_id"]
    covers = (F.col("date_start") <= day) & (F.col("date_end").isNull() | (F.col("date_end") >= day))
    best = F.max_by(F.struct("contract_id", "service_name", "_disc"),
                    F.struct("date_start", "contract_id"))
    return (c.filter(covers).groupBy(*group).agg(best.alias("_b"))
            .select(*group, F.col("_b.contract_id").alias("contract_id"),
                    F.col("_b.service_name").alias("service"), F.col("_b._disc").alias("discount")))


def staff_discounts(t: Tables, on: str | dt.date = "2024-01-01") -> DataFrame:
    """Each employee's staff discount on a date, as billing applies it."""
    return covering_contracts(t.contract, t.small("department"), date_lit(on)).orderBy("traveler_id")
