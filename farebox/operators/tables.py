"""Table-level writes: appends, keyed updates and column defaults.

Stored tables are immutable; each of these returns the new content of a
table as a DataFrame, to be published as a new version (see
`farebox.sources.store`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Defaults for columns a writer may leave out: (table, column) -> value.
DEFAULTS: dict[tuple[str, str], object] = {
    ("subscription", "bank_account_provided"): False,
    ("subscription", "proof_of_address_provided"): False,
    ("billing", "is_paid"): False,
    ("billing", "discount_applied"): 0,
}

# Columns that default to the time of the write.
TIME_DEFAULTS = {("offer_price_history", "modification_datetime"), ("subscription_status_history", "modification_datetime")}


def fill_defaults(table: str, rows: DataFrame, columns: list[str], now: Column | None = None) -> DataFrame:
    """Add the table's default for every column in `columns` that `rows` lacks.

    Only absent columns are filled: a NULL given explicitly stays NULL.
    """
    out = rows
    for col in columns:
        if col in out.columns:
            continue
        if (table, col) in DEFAULTS:
            out = out.withColumn(col, F.lit(DEFAULTS[(table, col)]))
        elif (table, col) in TIME_DEFAULTS:
            out = out.withColumn(col, now if now is not None else F.localtimestamp())
        else:
            out = out.withColumn(col, F.lit(None))
    return out.select(*columns)


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The table with rows added, matched by column name."""
    return table.unionByName(rows.select(*table.columns))


def update_rows(table: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """The table with the columns of `changes` replaced on rows whose key matches.

    `changes` holds at most one row per key; its other columns are the new
    values. Rows without a change keep their values.
    """
    new_cols = [c for c in changes.columns if c not in key]
    renamed = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in new_cols]).withColumn("_hit", F.lit(True))
    joined = table.join(renamed, key, "left")
    return joined.select(*[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                           if c in new_cols else F.col(c) for c in table.columns])
