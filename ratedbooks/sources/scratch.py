"""Temporary storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ratedbooks.session import changed_settings
from ratedbooks.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Delete shuffle files as soon as the write finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SCOPED_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar("scratch folders")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratedbooks-"))
        folder = sc.getCheckpointDir()
    return folder


def resolve_target(spark: SparkSession, target: str | None, prefix: str) -> str:
    """Return ``target`` if set, otherwise a unique path under the checkpoint folder."""
    return target or f"{get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder that is deleted when its :func:`scratch_scope` or the application exits."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or decorated function when it exits.

    DataFrames used afterwards must not depend on these folders, so jobs write their output before
    leaving the scope.
    """
    folders: list[TemporaryFolder] = []
    token = _SCOPED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Use this for reused results and iterative steps. It truncates the lineage and survives executor
    loss. Unlike a checkpoint, it also gives Spark accurate size statistics for choosing between
    broadcast and shuffle joins. In a loop, size estimates otherwise multiply until planning stalls.
    """
    return _write_and_read(rows.sparkSession, rows, scratch_folder(rows.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    folder = scratch_folder(spark)
    with scratch_scope():
        return _write_and_read(spark, compute(), folder)


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read through ``spark`` and delete the scratch table on exit."""
    folder = scratch_folder(spark)
    try:
        yield _write_and_read(spark, rows, folder)
    finally:
        folder.remove()


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: TemporaryFolder
) -> DataFrame:
    with changed_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)
