"""Streaming file sources for the history tables."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

from ratedbooks.sources import files
from ratedbooks.sources.footers import check_files, check_location
from ratedbooks.sources.schemas import SCHEMAS
from ratedbooks.sources.scratch import scratch_folder
from ratedbooks.sources.warehouse import Source, Warehouse, open_warehouse, table_path

# Maximum rows per replay file, so that a large batch can be read in parallel.
REPLAY_FILE_ROWS = 250_000


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select(*SCHEMAS[table].names)


class LandingFeeds(Warehouse):
    """Streaming sources for the files that land in ``<landing>/<table>``.

    Existing files are validated when a stream is opened, and new files with their micro-batch.
    """

    def __init__(
        self, spark: SparkSession, landing: str, files_per_batch: int | None = None
    ) -> None:
        super().__init__(self._open_feed)
        self._spark = spark
        self._landing = files.qualify_path(spark, landing)
        self._files_per_batch = files_per_batch

    def check_batch(self, checkpoint: str, batch_id: int) -> None:
        """Raise :class:`SchemaError` if a file in the micro-batch does not match its table schema.

        Micro-batch rows no longer carry their source file paths, so the paths are read from the
        streaming checkpoint.
        """
        previous_offsets = (
            self._log_positions(checkpoint, batch_id - 1) if batch_id else {}
        )
        for source_id, end_offset in self._log_positions(checkpoint, batch_id).items():
            for offset in range(
                previous_offsets.get(source_id, -1) + 1, end_offset + 1
            ):
                log_glob = f"{checkpoint}/sources/{source_id}/{offset}{{,.compact}}"
                entries_df = self._spark.read.json(
                    log_glob, "path string, batchId long"
                )
                path = url_decode(replace("path", lit("+"), lit("%2B"))).alias("path")
                files_df = entries_df.where(col("batchId") == offset).select(path)
                check_files(self._table_of(files_df.first().path), files_df)

    def _open_feed(self, table: str) -> DataFrame:
        folder = f"{self._landing}/{table}"
        check_location(self._spark, table, folder)
        return read_feed(self._spark, folder, table, self._files_per_batch)

    def _table_of(self, path: str) -> str:
        return (
            files.qualify_path(self._spark, path)
            .removeprefix(self._landing)
            .split("/")[1]
        )

    def _log_positions(self, checkpoint: str, batch_id: int) -> dict[int, int]:
        """Return the batch's end log offset for each source that has produced data so far."""
        _, _, *offsets = files.read_text(
            self._spark, f"{checkpoint}/offsets/{batch_id}"
        ).splitlines()
        return {
            i: json.loads(line)["logOffset"]
            for i, line in enumerate(offsets)
            if line != "-"
        }


def replay_feeds(spark: SparkSession, source: Source, n_batches: int) -> Warehouse:
    """Replay the complete, unmodified tables as streams of roughly ``n_batches`` micro-batches.

    A table with enough files is streamed in place, whether or not it is partitioned. A table with
    fewer files than batches, or with no backing files, is first split into temporary files.
    """
    warehouse = open_warehouse(spark, source)

    def replay_table(table: str) -> DataFrame:
        df = warehouse[table]
        folder = warehouse.folder and table_path(warehouse.folder, table)
        if not folder or _count_files(spark, folder) < n_batches:
            folder = _split_into_files(df, n_batches)
        return read_feed(
            spark, folder, table, math.ceil(_count_files(spark, folder) / n_batches)
        )

    return Warehouse(replay_table)


def _split_into_files(df: DataFrame, min_files: int) -> str:
    folder = scratch_folder(df.sparkSession).path
    rows_per_file = min(math.ceil(df.count() / min_files), REPLAY_FILE_ROWS)
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return folder


def _count_files(spark: SparkSession, folder: str) -> int:
    return files.list_data_files(spark, [folder]).count()
