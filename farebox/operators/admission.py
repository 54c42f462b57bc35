"""Batch admission: requests in, outcomes and new table states out.

A batch of requests must give the same result as applying them one at a
time in order. These helpers turn that sequential rule into set-based
plans:

* `first_wins`: among requests that would be applied and share a key, the
  earliest is applied and later ones are duplicates.
* `conflict_rounds`: the same for requests with several unique keys, where
  a rejected request must not block a later one that shares only another
  key. Each round settles every request that is the earliest unsettled one
  on all of its keys.
* `sequence_lag`: the value just before each request in a keyed sequence,
  computed per (key, hour) and carried across hours from a per-hour summary,
  so a busy key is spread over many tasks instead of one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.sources.tables import Tables


def file_order(df: DataFrame, name: str = "seq") -> DataFrame:
    """1-based row number in file order, for the fixed-size network tables only."""
    w = Window.orderBy("_mid")
    return (df.withColumn("_mid", F.monotonically_increasing_id())
            .withColumn(name, F.row_number().over(w).cast("bigint")).drop("_mid"))


def feed(t: Tables, kind: str | None = None) -> DataFrame:
    """Requests of the back-office feed, each seq once, optionally of one kind."""
    if kind:  # repeats are exact copies, so other kinds can go before they are shuffled
        t = t.replace(change_request=t.change_request.filter(F.col("kind") == kind))
    return t.once("change_request")


def resolve_emails(t: Tables, travelers: DataFrame | None = None) -> DataFrame:
    """email -> traveler_id for addresses held by exactly one traveler."""
    trav = travelers if travelers is not None else t.traveler
    return (trav.filter(F.col("email").isNotNull()).groupBy("email")
            .agg(F.count("*").alias("_n"), F.min("id").alias("traveler_id"))
            .filter(F.col("_n") == 1).drop("_n"))


def order_key(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _all_set(key: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])


def first_wins(df: DataFrame, key: list[str], order: list[str], eligible: Column,
               flag: str = "_first") -> DataFrame:
    """Flag the earliest eligible request per key; NULL keys never collide.

    Also adds `_taken`: an earlier eligible request holds the same key.
    Uses a grouped minimum and a join, so partial aggregation absorbs a hot key.
    """
    marked = (df.withColumn("_elig", F.coalesce(eligible, F.lit(False)) & _all_set(key))
              .withColumn("_ord", order_key(*order)))
    firsts = marked.filter("_elig").groupBy(*key).agg(F.min("_ord").alias("_min"))
    return (marked.join(firsts, key, "left")
            .withColumn(flag, F.col("_elig") & (F.col("_ord") == F.col("_min")))
            .withColumn("_taken", F.coalesce(F.col("_min") < F.col("_ord"), F.lit(False)))
            .drop("_elig", "_min", "_ord"))


def conflict_rounds(df: DataFrame, keys: list[list[str]], order: str, eligible: str) -> DataFrame:
    """Apply requests with several unique keys in `order`; adds boolean `_applied`.

    Only rows with `eligible` true can be applied; an applied row blocks
    later rows on each of its keys, a rejected one blocks nothing. A round
    settles every open row that is the earliest open row on all its keys:
    it is applied unless an applied row holds one of its keys. Each round's
    state is checkpointed to cut the lineage.
    """
    state = (df.withColumn("_applied", F.lit(False))
             .withColumn("_settled", ~F.coalesce(F.col(eligible), F.lit(False)))).checkpoint()
    while True:  # each round settles at least the earliest open row
        open_ = state.filter(~F.col("_settled"))
        if open_.limit(1).count() == 0:
            return state.drop("_settled")
        cur, ready, blocked, tmp = state, F.lit(True), F.lit(False), []
        for i, key in enumerate(keys):
            m, tk = f"_m{i}", f"_t{i}"
            tmp += [m, tk]
            mins = open_.filter(_all_set(key)).groupBy(*key).agg(F.min(order).alias(m))
            taken = (state.filter(F.col("_applied") & _all_set(key)).select(*key).distinct()
                     .withColumn(tk, F.lit(True)))
            cur = cur.join(mins, key, "left").join(taken, key, "left")
            ready = ready & (~_all_set(key) | (F.col(m) == F.col(order)))
            blocked = blocked | F.coalesce(F.col(tk), F.lit(False))
        settle = ~F.col("_settled") & F.coalesce(ready, F.lit(False))
        state = (cur.withColumn("_applied", F.col("_applied") | (settle & ~blocked))
                 .withColumn("_settled", F.col("_settled") | settle)
                 .drop(*tmp)).checkpoint()


def sequence_lag(df: DataFrame, key: str, order: list[str], value: str, day: Column) -> DataFrame:
    """Add `_prev` (value of the previous row of the same key) and `_has_prev`.

    Rows are ordered by `order` within `key`; the bucket `day` (an hour or a
    day) must be monotone in that order. The lag runs inside (key, bucket);
    the first row of a bucket takes the last value of the latest earlier
    bucket from a one-row-per-bucket summary.
    """
    # Shuffle on (key, bucket) explicitly: an input already hashed by the key
    # alone would otherwise satisfy the window and keep a busy key in one task.
    d = df.withColumn("_day", day).repartition(key, "_day")
    w_in = Window.partitionBy(key, "_day").orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w_in)).withColumn("_lag", F.lag(value).over(w_in))
    days = (d.groupBy(key, "_day").agg(F.max_by(value, order_key(*order)).alias("_last")))
    w_days = Window.partitionBy(key).orderBy("_day")
    days = (days.withColumn("_carry", F.lag("_last").over(w_days))
            .withColumn("_carried", F.lag(F.lit(True)).over(w_days)))
    return (d.join(days.select(key, "_day", "_carry", "_carried"), [key, "_day"])
            .withColumn("_has_prev", (F.col("_rn") > 1) | F.coalesce(F.col("_carried"), F.lit(False)))
            .withColumn("_prev", F.when(F.col("_rn") > 1, F.col("_lag")).otherwise(F.col("_carry")))
            .drop("_day", "_rn", "_lag", "_carry", "_carried"))
