"""Audit trails of price and status changes, and the reports over them.

A change is logged for each applied request whose new value differs from
the value just before it: the previous applied request of the same key, or
the stored value for the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import to_numeric
from farebox.operators.admission import sequence_lag
from farebox.sources.schemas import SCHEMAS, key_column
from farebox.sources.tables import Tables

CHANGING_TABLES = ("traveler", "subscription", "offer", "contract", "department", "billing")

ORDER = ["ts", "seq"]


def _with_previous(applied: DataFrame, key: str, value: str) -> DataFrame:
    lagged = sequence_lag(applied, key, ORDER, value, F.date_trunc("hour", "ts"))
    return lagged.withColumn("_before", F.when(F.col("_has_prev"), F.col("_prev")).otherwise(F.col("_stored")))


def status_changes(t: Tables, decided: DataFrame) -> DataFrame:
    """Status history rows from decided status requests (see backoffice.status_requests)."""
    applied = decided.filter(F.col("outcome") == "applied").select("seq", "ts", "subscription_id", "status", "_stored")
    return describe_status_changes(t, _with_previous(applied, "subscription_id", "status")
                                   .filter(~F.col("status").eqNullSafe(F.col("_before"))))


def describe_status_changes(t: Tables, changed: DataFrame) -> DataFrame:
    """History rows of changes given as seq, ts, subscription_id, status and the status `_before`."""
    subs = t.subscription.select(F.col("id").alias("subscription_id"), "traveler_id",
                                 F.col("offer_code").alias("subscription_code"))
    emails = t.traveler.select(F.col("id").alias("traveler_id"), F.col("email").alias("user_email"))
    return (changed.join(subs, "subscription_id", "left").join(emails, "traveler_id", "left")
            .select("seq", "user_email", "subscription_code", F.col("ts").alias("modification_datetime"),
                    F.col("_before").alias("old_status"), F.col("status").alias("new_status")))


def price_changes(t: Tables, decided: DataFrame) -> DataFrame:
    """Price history rows from decided price requests (see backoffice.price_requests)."""
    applied = decided.filter(F.col("outcome") == "applied").select("seq", "ts", "offer_code", "price", "_stored")
    return describe_price_changes(_with_previous(applied, "offer_code", "price")
                                  .filter(~F.col("price").eqNullSafe(F.col("_before"))))


def describe_price_changes(changed: DataFrame) -> DataFrame:
    """History rows of changes given as seq, ts, offer_code, price and the price `_before`."""
    return changed.select("seq", "offer_code", F.col("ts").alias("modification_datetime"),
                          to_numeric(F.col("_before"), 2, 10).alias("old_price"),
                          to_numeric(F.col("price"), 2, 10).alias("new_price"))


def capture_status_changes(t: Tables) -> DataFrame:
    """The subscription status audit log of the whole request feed."""
    from farebox.operators.backoffice import status_requests

    return status_changes(t, status_requests(t)).orderBy("modification_datetime", "seq")


def capture_price_changes(t: Tables) -> DataFrame:
    """The offer price audit log of the whole request feed."""
    from farebox.operators.backoffice import price_requests

    return price_changes(t, price_requests(t)).orderBy("modification_datetime", "seq")


def offer_price_log(t: Tables) -> DataFrame:
    """The offer price history, by time; ties keep request order."""
    return (capture_price_changes(t).orderBy("modification_datetime", "seq")
            .select("offer_code", "modification_datetime", "old_price", "new_price"))


def subscription_status_log(t: Tables) -> DataFrame:
    """The subscription status history with renamed columns, by time."""
    return (capture_status_changes(t).orderBy("modification_datetime", "seq")
            .select(F.col("user_email").alias("email"), F.col("subscription_code").alias("sub"),
                    F.col("modification_datetime").alias("modification"), "old_status", "new_status"))


def real_status_changes(decided: DataFrame) -> DataFrame:
    """Applied status requests that really changed a status: subscription_id, status, ts, seq."""
    applied = decided.filter(F.col("outcome") == "applied").select("seq", "ts", "subscription_id", "status", "_stored")
    changed = _with_previous(applied, "subscription_id", "status").filter(~F.col("status").eqNullSafe(F.col("_before")))
    return changed.select("subscription_id", "status", "ts", "seq")


def status_periods(t: Tables, changed: DataFrame | None = None) -> DataFrame:
    """The status of every subscription over time, one row per period without a change.

    The first period has the stored status and no beginning, the last has no end.
    `changed` are the real changes so far; without it, those of the request feed.
    """
    from farebox.operators.backoffice import status_requests

    changed = real_status_changes(status_requests(t)) if changed is None else changed
    stored = t.subscription.select(F.col("id").alias("subscription_id"), "status")
    in_order = Window.partitionBy("subscription_id").orderBy(F.asc_nulls_first("ts"), F.asc_nulls_first("seq"))
    return (changed.select("subscription_id", "status", "ts", "seq").unionByName(stored, allowMissingColumns=True)
            .select("subscription_id", F.row_number().over(in_order).alias("period"), "status",
                    F.col("ts").alias("valid_from"), F.lead("ts").over(in_order).alias("valid_to")))


def table_changes(before: Tables, after: Tables, names: tuple[str, ...] = CHANGING_TABLES) -> DataFrame:
    """Every value that differs between two versions of the tables, whatever changed it.

    Rows are matched by their first column. A row that is new or gone is one
    change, of that column. Null equals only null; values are given as text,
    prices with two decimals.
    """
    found = None
    for name in names:
        key = key_column(name)
        columns = [f.name for f in SCHEMAS[name].fields]

        def text(side: str, column: str, name: str = name) -> Column:
            value = F.col(f"{side}.{column}")
            return (to_numeric(value, 2, 38) if SCHEMAS[name][column].dataType.typeName() == "double" else value).cast("string")

        def change(column: str) -> Column:
            return F.struct(F.lit(column).alias("column"), text("a", column).alias("old_value"), text("b", column).alias("new_value"))

        a, b = F.struct(*columns).alias("a"), F.struct(*columns).alias("b")
        rows = before[name].select(F.col(key).alias("k"), a).join(after[name].select(F.col(key).alias("k"), b), "k", "full")
        differ = [F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), change(c)) for c in columns[1:]]
        one_side = F.col("a").isNull() | F.col("b").isNull()
        rows = rows.filter(~F.col("a").eqNullSafe(F.col("b"))).select(
            F.lit(name).alias("table"), F.col("k").cast("string").alias("row_key"),
            F.inline(F.when(one_side, F.array(change(key))).otherwise(F.array_compact(F.array(*differ)))))
        found = rows if found is None else found.unionByName(rows)
    return found
