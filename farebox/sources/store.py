"""The lasting tables of a job on a shared file system.

Every publication is a new version in a folder of its own, so no write touches
files that a plan may be reading. A row in ``<root>/commits`` is written last:
readers see the latest version with such a row, and what a stopped job left
behind is ignored. The row also names the input the version was made from, so a
job can tell whether there is anything new to do.

A version holds whole tables, or only rows that are read together with those of
the versions before it, back to number `since`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_COMMITS = "number long, version string, inputs string, tables array<string>, since long"


def read_if_written(spark: SparkSession, where: str) -> DataFrame | None:
    """The Parquet files under `where`, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(where)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _latest(self) -> Row | None:
        commits = read_if_written(self.spark, f"{self.root}/commits")
        return None if commits is None else commits.orderBy(F.desc("number")).first()

    def inputs(self) -> str | None:
        """What the latest version was made from; None before the first one."""
        latest = self._latest()
        return latest and latest["inputs"]

    def publish(self, frames: dict[str, DataFrame], inputs: str, add: bool = False) -> None:
        """Write all frames as the new current tables, or `add` their rows to the current ones."""
        latest = self._latest()
        number = latest["number"] + 1 if latest else 1
        since = latest["since"] if add and latest else number
        version = f"{number}-{uuid.uuid4().hex}"
        for name, df in frames.items():
            df.write.parquet(f"{self.root}/{version}/{name}")
        (self.spark.createDataFrame([(number, version, inputs, sorted(frames), since)], _COMMITS)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/commits"))

    def versions(self) -> list[Row]:
        """The versions that are read together now, oldest first."""
        latest = self._latest()
        if latest is None:
            return []
        commits = read_if_written(self.spark, f"{self.root}/commits")
        return commits.filter(F.col("number") >= latest["since"]).orderBy("number").collect()

    def rows(self) -> dict[str, DataFrame]:
        """By name, the rows of all versions that are read together."""
        folders: dict[str, list[str]] = {}
        for v in self.versions():
            for name in v["tables"]:
                folders.setdefault(name, []).append(f"{self.root}/{v['version']}/{name}")
        return {name: self.spark.read.parquet(*paths) for name, paths in folders.items()}

    def tables(self) -> dict[str, DataFrame]:
        """The current tables by name; none before the first version."""
        latest = self._latest()
        return {name: self.spark.read.parquet(f"{self.root}/{latest['version']}/{name}")
                for name in (latest["tables"] if latest else [])}

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{self._latest()['version']}/{name}")


def input_state(spark: SparkSession, path: str) -> str:
    """A short text that changes whenever a file under `path` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = files.agg(F.count("*"), F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()
    return f"{state[0]} files, {state[1]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for outputs and stream state."""
    return os.path.join(checkpoint_root(spark), "farebox", *parts)
