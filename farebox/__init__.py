"""farebox: a PySpark engine for public-transport network data and billing.

Tables are plain Spark DataFrames read from Parquet with declared schemas.
Reports, lookups, fares, monthly billing, validated batch writes, audit
trails and streaming jobs are all expressed as DataFrame plans.
"""

from farebox.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
