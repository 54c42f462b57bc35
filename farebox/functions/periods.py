"""Which periods cover which days, for many days at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def covering(periods: DataFrame, days: DataFrame, on: tuple[str, ...] = ()) -> DataFrame:
    """Each period (`first` to `last`) with each `day` it covers, both ends included.

    Periods without a last day are open. Both sides also agree in the columns
    `on`. They meet by calendar month, which makes it an equality join, and a
    period is spread only over months between the first and last day asked for.
    """
    low, high = days.agg(F.min("day"), F.max("day")).first()
    if low is None:
        low = high = dt.date(1970, 1, 1)
    start, end = F.greatest("first", F.lit(low)), F.least("last", F.lit(high))
    spread = periods.filter(start <= end).withColumn("_month", F.explode(F.sequence(_month(start), _month(end))))
    return (spread.join(days.withColumn("_month", _month(F.col("day"))), [*on, "_month"])
            .filter((F.col("first") <= F.col("day")) & (F.col("last").isNull() | (F.col("day") <= F.col("last")))).drop("_month"))
