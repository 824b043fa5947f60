"""Base class for streaming jobs that write each micro-batch to a table exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratedbooks.session import changed_settings
from ratedbooks.sources.scratch import scratch_scope, resolve_target
from ratedbooks.sources.tables import CommitMetadata, StoredTable
from ratedbooks.sources.warehouse import Source, Warehouse
from ratedbooks.streaming.feeds import LandingFeeds, replay_feeds


class StreamJob(ABC):
    """Maintains ``<target>/table``, with the streaming checkpoint in ``<target>/checkpoint``.

    Each commit records its batch ID. If Spark redelivers a committed batch after a restart, the
    job skips the write, so no data is lost or duplicated. An input file with a missing column
    fails the job before its batch is committed; fix the file in place and restart.
    """

    # Jobs that aggregate in Spark's state store use "update" or "complete".
    output_mode = "append"
    partition_by: Mapping[str, str] | None = None

    def __init__(self, spark: SparkSession, target: str | None = None) -> None:
        self.spark = spark
        self.target = resolve_target(spark, target, type(self).__name__)
        self.table = StoredTable(spark, f"{self.target}/table", self.partition_by)
        self._checkpoint = f"{self.target}/checkpoint"

    @abstractmethod
    def stream(self, feeds: Warehouse) -> DataFrame:
        """Build the streaming DataFrame from the input feeds."""

    @abstractmethod
    def store(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        """Write one micro-batch to the table in a single commit with ``metadata``.

        Scratch tables created here are dropped when the batch completes.
        """

    def start(self, feeds: Warehouse, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream(feeds)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .foreachBatch(partial(self._store_once, feeds))
            .start()
        )

    def catch_up(self, feeds: Warehouse) -> DataFrame:
        """Process all currently available input and return the table."""
        self.start(feeds).awaitTermination()
        return self.table.read()

    @scratch_scope()
    def replay(self, source: Source, num_batches: int = 3) -> DataFrame:
        """Replay a warehouse's history through a new job in micro-batches and return the table."""
        feeds = replay_feeds(self.spark, source, num_batches)
        # AQE does not coalesce stateful shuffle partitions, so use one partition per core.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with changed_settings(
            self.spark, {} if self.output_mode == "append" else shuffle_conf
        ):
            query = self.start(feeds)
        query.awaitTermination()
        return self.table.read()

    @scratch_scope()
    def _store_once(self, feeds: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.notes().get("batch") == batch_id:
            # Already committed, but the state store only advances if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        if isinstance(feeds, LandingFeeds):
            feeds.check_batch(self._checkpoint, batch_id)
        self.store(batch_df, {"batch": batch_id})
