"""Spark session setup and tuning. These settings do not affect job results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Many-to-one joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The report generates a lot of code, so cache it for later runs in the same session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile methods above this size, which the report's final projection
    # would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state holds one row per statement, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Local mode: fewer shuffle partitions, smaller file splits, and a single class loader.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Grouping or sorting this many narrow rows takes about 100 MB of memory.
ROWS_PER_TASK = 500_000

# Approximate size of a narrow row in a compressed shuffle file.
_SHUFFLED_ROW_BYTES = 16


def build_session(
    app_name: str = "ratedbooks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def tasks_sized_for(table: DataFrame) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions based on the row count of ``table``.

    Spark sizes tasks by compressed bytes. A ledger line takes about six bytes on disk but over a
    hundred in a hash table, so a default-sized task would need gigabytes to aggregate its rows.
    """
    spark = table.sparkSession
    n_tasks = math.ceil(table.count() / ROWS_PER_TASK)
    settings = {
        "spark.sql.files.minPartitionNum": str(
            max(n_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.shuffle.partitions": str(max(n_tasks, shuffle_partitions(spark))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            ROWS_PER_TASK * _SHUFFLED_ROW_BYTES
        ),
    }
    with changed_settings(spark, settings if n_tasks > 1 else {}):
        yield
