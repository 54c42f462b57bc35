"""The result of a batch write: outcomes plus the tables it produces."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from farebox.operators.tables import append_rows, update_rows
from farebox.sources.schemas import SCHEMAS
from farebox.sources.tables import Tables


@dataclass
class WriteResult:
    """`outcomes` has one row per request; `tables` maps table name to its new content.

    `appends` maps a table name to rows to add to it (for history tables and
    new rows when the whole table is not rewritten). `updates` maps a table name
    to the changed values alone: the row's key in the first column, then the new
    values. `cached` lists persisted intermediates to release after the outputs
    are written.
    """

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appends: dict[str, DataFrame] = field(default_factory=dict)
    cached: list[DataFrame] = field(default_factory=list)
    updates: dict[str, DataFrame] = field(default_factory=dict)

    def applied_to(self, t: Tables) -> Tables:
        """The tables with all changes of this result."""
        new = dict(self.tables)
        for name, rows in self.appends.items():
            if name in SCHEMAS:
                new[name] = append_rows(new.get(name, t[name]), rows)
        for name, values in self.updates.items():
            if name not in self.tables:
                new[name] = update_rows(new.get(name, t[name]), values, values.columns[:1])
        return t.replace(**new)

    def release(self) -> None:
        """Unpersist the intermediate results kept in memory, once everything is written."""
        for df in self.cached:
            df.unpersist()
        self.cached.clear()
