"""Daily load statistics for the history feeds, used to detect bad loads before reports run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ratedbooks.functions.ids import has_invalid_id
from ratedbooks.sources.schemas import HISTORY_FEEDS, LOAD_TIME
from ratedbooks.sources.tables import CommitMetadata
from ratedbooks.sources.warehouse import Source, Warehouse
from ratedbooks.streaming.job import StreamJob


class LoadMonitor(StreamJob):
    """Tracks total rows, rows with invalid IDs and the load time range per feed and load day."""

    # With one row per feed and day, the table is small enough to overwrite on every batch.
    output_mode = "complete"

    def stream(self, feeds: Warehouse) -> DataFrame:
        feed_dfs = [
            feeds[table].select(
                lit(table).alias("source"),
                LOAD_TIME,
                has_invalid_id(feeds[table].columns).alias("bad_id"),
            )
            for table in HISTORY_FEEDS
        ]
        return (
            reduce(DataFrame.union, feed_dfs)
            .groupBy("source", col(LOAD_TIME).cast("date").alias("load_day"))
            .agg(
                count("*").alias("row_count"),
                count_if("bad_id").alias("bad_id_rows"),
                F.min(LOAD_TIME).alias("first_load"),
                F.max(LOAD_TIME).alias("last_load"),
            )
        )

    def store(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        self.table.replace(batch_df, metadata)


def stream_daily_load_monitor(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the three history tables through :class:`LoadMonitor` and return its table."""
    return LoadMonitor(spark).replay(source)
