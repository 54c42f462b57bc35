"""Typed scans of the transit tables.

`Tables` is an immutable bundle of named DataFrames. Each table is read
lazily from ``<path>/<name>.parquet`` with its declared schema, so
Catalyst can prune columns and push filters into the Parquet scan.
Operators that change tables return a new bundle with `replace`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.schemas import REPEATED_BY, SCHEMAS

# A side is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000


class Tables:
    """Named DataFrames with their declared schemas, loaded on first use.

    `collation` names the language whose alphabet reports sort names by, such
    as "fr"; without it they sort by code points.
    """

    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: dict[str, DataFrame] | None = None, collation: str | None = None):
        self.spark = spark
        self.path = path
        self.collation = collation
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._small: dict[str, bool] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped for new versions."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.path, merged, self.collation)

    def by_text(self, column: str) -> Column:
        """Sort order of a text column in reports, missing values last."""
        return F.asc_nulls_last(F.collate(column, self.collation) if self.collation else column)

    def once(self, name: str) -> DataFrame:
        """The table with exact repeated rows delivered twice kept once."""
        df = self[name]
        key = REPEATED_BY.get(name)
        return df.dropDuplicates([key]) if key else df

    def small(self, name: str) -> DataFrame:
        """The table marked for broadcast when its row count is under the bound.

        The count is taken once per bundle with a bounded `limit`, so a table
        that has outgrown the bound falls back to a shuffled join.
        """
        df = self[name]
        return F.broadcast(df) if self.is_small(name) else df

    def small_derived(self, df: DataFrame, name: str) -> DataFrame:
        """`df`, derived from table `name` and no larger, marked for broadcast when that table is small."""
        return F.broadcast(df) if self.is_small(name) else df

    def is_small(self, name: str) -> bool:
        """True when the table has at most BROADCAST_MAX_ROWS rows (counted once per bundle)."""
        if name not in self._small:
            self._small[name] = self[name].limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
        return self._small[name]


def send_if_small(df: DataFrame) -> DataFrame:
    """`df`, computed now, and marked for broadcast when it has at most BROADCAST_MAX_ROWS rows."""
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= BROADCAST_MAX_ROWS else df


def read_table(spark: SparkSession, path: str | None, name: str) -> DataFrame:
    """Scan one table with its declared schema. Without a path the table is empty; a wrong path is an error."""
    schema = SCHEMAS[name]
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(path, f"{name}.parquet"))


def load_tables(spark: SparkSession, path: str, collation: str | None = None) -> Tables:
    """Open the twelve transit tables under `path`; reports sort names by `collation`."""
    return Tables(spark, path, collation=collation)
