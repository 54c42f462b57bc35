"""Session settings the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming de-duplication keeps one key per journey id; RocksDB keeps that
    # state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, app: str = "farebox") -> SparkSession:
    """A session with adaptive execution on.

    `checkpoint_dir` is only a fallback for a session that names no
    spark.checkpoint.dir of its own (local runs and tests).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is not None and not SparkConf().contains("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if spark.sparkContext.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        spark.sparkContext.setCheckpointDir(root)
    return spark


#: Tables up to this size, compressed, may be sent to all tasks without being marked for it.
SENT_WHOLE = "256k"


@contextmanager
def sparing_driver(spark: SparkSession) -> Iterator[None]:
    """Joins run inside don't pass larger tables through the driver, as Spark does by default up to 10 MB.

    A job has dozens of joins, many at work at once, and their tables take several times
    that size in memory, so together they can fill the driver. Tables marked
    with `broadcast` are still sent.
    """
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {key: spark.conf.get(key, None) for key in keys}
    if (before[keys[0]] or "").startswith("-"):  # switched off altogether
        yield
        return
    try:
        for key in keys:
            spark.conf.set(key, SENT_WHOLE)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
