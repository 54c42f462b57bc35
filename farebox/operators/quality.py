"""Data-quality checks of the table contract, and the validated load.

Constraints of the schema are re-aimed as jobs that report the offending
rows: missing required values, over-long text, broken row rules, repeated
keys and dangling references. Each check but that of keys is one pass per table,
and the checks for all tables run as one union.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import text_length
from farebox.sources.schemas import DIMENSIONS, KEYS, LENGTHS, REFERENCES, REQUIRED, RULES, TABLE_NAMES, key_column
from farebox.sources.store import TableStore
from farebox.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_key(table: str) -> Column:
    return F.col(key_column(table)).cast("string")


def _present(arr: Column) -> Column:
    return F.filter(arr, lambda x: x.isNotNull())


def _null_columns(table: str) -> Column:
    return _present(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED[table]]))


def _long_columns(table: str) -> Column:
    limits = LENGTHS.get(table, {})
    if not limits:
        return F.array().cast("array<struct<column:string,length:int>>")
    items = [F.when(text_length(c) > n, F.struct(F.lit(c).alias("column"), text_length(c).alias("length")))
             for c, n in limits.items()]
    return _present(F.array(*items))


def _broken_rules(table: str) -> Column:
    names = [n for n, (tab, _) in RULES.items() if tab == table]
    if not names:
        return F.array().cast("array<string>")
    return _present(F.array(*[F.when(~F.coalesce(F.expr(RULES[n][1]), F.lit(True)), F.lit(n)) for n in names]))


def check_not_null(t: Tables) -> DataFrame:
    """(table, row_key, column) for every NULL in a required column."""
    frames = [t[name].select(F.lit(name).alias("table"), _row_key(name).alias("row_key"),
                             F.explode(_null_columns(name)).alias("column")) for name in TABLE_NAMES]
    return _union(frames).distinct()


def check_lengths(t: Tables) -> DataFrame:
    """(table, row_key, column, length) for text over its limit, trailing spaces not counted."""
    frames = [t[name].select(F.lit(name).alias("table"), _row_key(name).alias("row_key"),
                             F.explode(_long_columns(name)).alias("x"))
              .select("table", "row_key", "x.column", "x.length") for name in LENGTHS]
    return _union(frames).distinct()


def check_rules(t: Tables) -> DataFrame:
    """(table, row_key, rule) for every broken row rule."""
    tables = sorted({tab for tab, _ in RULES.values()})
    frames = [t[name].select(F.lit(name).alias("table"), _row_key(name).alias("row_key"),
                             F.explode(_broken_rules(name)).alias("rule")) for name in tables]
    return _union(frames).distinct()


def _stops(t: Tables) -> DataFrame:
    return t.transit_line.select("code", F.explode("stops").alias("s")).select(
        "code", F.col("s.station_id").alias("station_id"), F.col("s.position").alias("position"))


def check_unique(t: Tables) -> DataFrame:
    """(table, key_name, key_value, rows) for key values held by more than one row."""
    frames = []
    for key_name, (table, cols) in KEYS.items():
        src = _stops(t) if key_name.startswith("line_stop.") else t[table]
        src = src.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value")
        if key_name == "employee.login":
            counts = src.groupBy(*cols).agg(F.count_distinct("employee_id").alias("rows"))
        else:
            counts = src.groupBy(*cols).agg(F.count("*").alias("rows"))
        frames.append(counts.filter(F.col("rows") > 1).select(
            F.lit(table).alias("table"), F.lit(key_name).alias("key_name"), value, "rows"))
    return _union(frames)


def _parent_keys(t: Tables, target: str, target_col: str) -> DataFrame:
    """Distinct key values of a referenced table; fixed network tables are broadcast."""
    keys = t[target].select(F.col(target_col).alias("_v")).distinct()
    return F.broadcast(keys) if target in DIMENSIONS and t.is_small(target) else keys


def _dangling(t: Tables, table: str) -> DataFrame:
    """Values of one table that point at a missing row, with one scan for all its references."""
    refs = {column: target for (tab, column), target in REFERENCES.items() if tab == table}
    rows = t[table].select(_row_key(table).alias("row_key"), *[c for c in refs if c != "stops.station_id"])
    if "stops.station_id" in refs:
        stops = _stops(t).select(F.col("code").cast("string").alias("row_key"), F.col("station_id").alias("stops.station_id"))
        rows = rows.unionByName(stops, allowMissingColumns=True)
    missing = []
    # Fixed tables come first: these joins need no shuffle.
    for column, (target, target_col) in sorted(refs.items(), key=lambda ref: ref[1][0] not in DIMENSIONS):
        value, found = F.col(f"`{column}`"), f"_in_{len(missing)}"
        rows = rows.join(_parent_keys(t, target, target_col).withColumn(found, F.lit(True)), value == F.col("_v"), "left").drop("_v")
        missing.append(F.when(value.isNotNull() & F.col(found).isNull(),
                              F.struct(F.lit(column).alias("column"), value.cast("string").alias("value"))))
    return rows.select(F.lit(table).alias("table"), "row_key", F.inline(_present(F.array(*missing))))


def check_references(t: Tables) -> DataFrame:
    """(table, row_key, column, value) for values pointing at a missing row."""
    return _union([_dangling(t, table) for table in dict.fromkeys(table for table, _ in REFERENCES)]).distinct()


def _reasons(t: Tables, table: str, rows: DataFrame) -> DataFrame:
    """Distinct rows of `table` with an array `_reasons` of every failed check."""
    parts = [F.transform(_null_columns(table), lambda c: F.concat(F.lit("not_null:"), c)),
             F.transform(_long_columns(table), lambda x: F.concat(F.lit("length:"), x["column"])),
             F.transform(_broken_rules(table), lambda r: F.concat(F.lit("rule:"), r))]
    key = key_column(table)
    dup = (rows.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1")
           .select(key, F.lit(f"unique:{table}.{key}").alias("_dup")))
    flagged = rows.join(dup, key, "left")
    parts.append(F.array("_dup"))
    for (tab, column), (target, target_col) in REFERENCES.items():
        if tab != table:
            continue
        flag = f"_ref_{column.replace('.', '_')}"
        parent = _parent_keys(t, target, target_col).withColumn("_ok", F.lit(True))
        if column == "stops.station_id":
            bad = (_stops(t).filter(F.col("station_id").isNotNull())
                   .join(parent.withColumnRenamed("_v", "station_id"), "station_id", "left")
                   .filter(F.col("_ok").isNull()).select("code").distinct()
                   .withColumn(flag, F.lit(f"reference:{column}")))
            flagged = flagged.join(bad, "code", "left")
        else:
            flagged = (flagged.join(parent.withColumnRenamed("_v", column), column, "left")
                       .withColumn(flag, F.when(F.col(column).isNotNull() & F.col("_ok").isNull(),
                                                F.lit(f"reference:{column}")))
                       .drop("_ok"))
        parts.append(F.array(flag))
    return flagged.withColumn("_reasons", _present(F.flatten(F.array(*parts)))) \
        .select(*rows.columns, "_reasons")


def validate_tables(t: Tables, cached: list[DataFrame] | None = None
                    ) -> dict[str, tuple[DataFrame, DataFrame, DataFrame]]:
    """Per table: (rows as read, clean distinct rows, quarantine rows).

    The flagged rows of each table are persisted, since both outputs read
    them; they are added to `cached` for the caller to release.
    """
    out = {}
    for name in TABLE_NAMES:
        raw = t[name]
        flagged = _reasons(t, name, raw.dropDuplicates()).persist()
        if cached is not None:
            cached.append(flagged)
        clean = flagged.filter(F.size("_reasons") == 0).drop("_reasons")
        quarantine = flagged.filter(F.size("_reasons") > 0).select(
            F.lit(name).alias("table"), _row_key(name).alias("key"), F.col("_reasons").alias("reasons"))
        out[name] = (raw, clean, quarantine)
    return out


def load_and_validate_tables(t: Tables, store: TableStore | None = None, inputs: str = "") -> DataFrame:
    """Validate all tables; with a store, publish clean tables and the quarantine.

    Returns (table, rows_read, rows_quarantined, rows_clean). With a store,
    the counts are read back from it, and tables that were validated from the
    same `inputs` before are not validated again.
    """
    if store is None:
        parts = validate_tables(t)
    else:
        if store.inputs() != inputs:
            held: list[DataFrame] = []
            checked = validate_tables(t, held)
            frames = {f"clean_{n}": clean for n, (_, clean, _) in checked.items()}
            frames["quarantine"] = _union([q for (_, _, q) in checked.values()])
            store.publish(frames, inputs)
            for df in held:
                df.unpersist()
        stored = store.tables()
        parts = {n: (t[n], stored[f"clean_{n}"], stored["quarantine"].filter(F.col("table") == n)) for n in TABLE_NAMES}
    rows = []
    for n, (raw, clean, quarantine) in parts.items():
        ones = [F.lit(1).alias("r"), F.lit(0).alias("q"), F.lit(0).alias("c")]
        marks = (raw.select(*ones)
                 .unionByName(quarantine.select(F.lit(0).alias("r"), F.lit(1).alias("q"), F.lit(0).alias("c")))
                 .unionByName(clean.select(F.lit(0).alias("r"), F.lit(0).alias("q"), F.lit(1).alias("c"))))
        rows.append(marks.agg(F.sum("r").cast("bigint").alias("rows_read"),
                              F.sum("q").cast("bigint").alias("rows_quarantined"),
                              F.sum("c").cast("bigint").alias("rows_clean"))
                    .select(F.lit(n).alias("table"), "rows_read", "rows_quarantined", "rows_clean"))
    return _union(rows).orderBy("table")
