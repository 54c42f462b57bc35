"""The tables of a job that changes some rows: its input, with its own changes laid over it.

A run writes only the rows it changes or adds, so a price change costs a small
file however large the tables are, and rows that arrive in the input later are
seen by the next run. After a number of runs the changes are merged into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.backoffice import BILL_KEY
from farebox.operators.ids import assign_ids
from farebox.operators.result import WriteResult
from farebox.operators.tables import append_rows, update_rows
from farebox.sources.schemas import SCHEMAS, key_column
from farebox.sources.store import TableStore
from farebox.sources.tables import Tables

#: Versions read together before they are merged into one.
MERGE_AFTER = 16


class JobTables:
    """What a job has changed so far, over the tables `t` of its input.

    In the store, `<table>.changed` has new values by key and run, `<table>.added`
    new rows; other names are rows that belong to the job alone. A bill that the
    input has by now takes the place of one the job made for the same month, and
    other new rows whose ids the input uses by now get new ones. That is not looked
    for when the job is `settled`: its last version was made from this same input.
    """

    def __init__(self, store: TableStore, t: Tables, settled: bool = False):
        self.store, self.input, self.settled = store, t, settled
        versions = store.versions()
        self.number = versions[-1]["number"] + 1 if versions else 1
        self.merge = len(versions) >= MERGE_AFTER
        self.rows = store.rows()
        self.added: dict[str, DataFrame] = {}
        self.now = t.replace(**{name: self._current(name) for name in SCHEMAS
                                if f"{name}.changed" in self.rows or f"{name}.added" in self.rows})

    def _latest(self, name: str) -> DataFrame | None:
        """The last new values of each changed row."""
        changed = self.rows.get(f"{name}.changed")
        if changed is None:
            return None
        key = key_column(name)
        values = [c for c in changed.columns if c not in (key, "run")]
        return changed.groupBy(key).agg(F.max_by(F.struct(*values), "run").alias("v")).select(key, "v.*")

    def _current(self, name: str) -> DataFrame:
        table, key, changed = self.input[name], key_column(name), self._latest(name)
        added = self.rows.get(f"{name}.added")
        if added is not None:
            made = added.select(key)
            if changed is not None:
                added = update_rows(added, changed, [key])
                changed = changed.join(made, key, "left_anti")
            if name == "billing":
                added = added.join(table.select(*BILL_KEY), BILL_KEY, "left_anti")
            taken = added.join(table.select(key), key, "left_semi")
            if not self.settled and not taken.isEmpty():
                top = table.select(key).union(made).agg(F.max(key).alias("top"))
                moved = assign_ids(taken.withColumnRenamed(key, "_old"), key, "_old", top).select(*table.columns)
                added, self.merge = added.join(taken.select(key), key, "left_anti").select(*table.columns).unionByName(moved), True
            self.added[name] = added
        if changed is not None:
            table = update_rows(table, changed, [key])
        return table if added is None else append_rows(table, added)

    def save(self, result: WriteResult, inputs: str) -> None:
        """Store what a run changed, its outcomes and its other rows."""
        new = {f"{name}.changed": df.withColumn("run", F.lit(self.number).cast("long")) for name, df in result.updates.items()}
        new |= {f"{name}.added" if name in SCHEMAS else name: df for name, df in result.appends.items()}
        if result.outcomes is not None:
            new["outcomes"] = result.outcomes
        if self.merge:
            old = dict(self.rows)
            for name, rows in self.added.items():
                if f"{name}.changed" in old:  # these rows have their changes by now
                    old[f"{name}.changed"] = old[f"{name}.changed"].join(self.rows[f"{name}.added"].select(key_column(name)), key_column(name), "left_anti")
                old[f"{name}.added"] = rows
            new = {name: old[name].unionByName(new[name]) if name in old and name in new else new.get(name, old.get(name)) for name in old | new}
        self.store.publish(new, inputs, add=not self.merge)
