"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "farebox", "operators", "sql")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 2)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x) for x in r)


def rows(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def duck(path: str, name: str) -> list[tuple]:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(path, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        sql = fh.read()
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def sql_names() -> list[str]:
    return sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


def make(spark, name: str, records: list[dict]):
    """A table of the declared schema from a few dicts; absent columns are NULL."""
    from farebox.sources.schemas import SCHEMAS

    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(data, schema)


def tables(spark, **records):
    """A bundle of small made-up tables; tables not given are empty."""
    from farebox.sources.tables import Tables

    return Tables(spark, None, {name: make(spark, name, rows) for name, rows in records.items()})


def write_tables(folder, **records) -> str:
    """All twelve tables as files in `folder`, from a few dicts each; those not given are empty."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import to_arrow_schema

    from farebox.sources.schemas import SCHEMAS

    for name, schema in SCHEMAS.items():
        given = [{f.name: r.get(f.name) for f in schema.fields} for r in records.get(name, [])]
        pq.write_table(pa.Table.from_pylist(given, to_arrow_schema(schema)), os.path.join(folder, f"{name}.parquet"))
    return str(folder)
