"""Streaming jobs that maintain cleaned ledger lines and current metrics from the ledger feed.

The state of both jobs grows with the ledger and is too large for a state store. They keep it in
tables instead, and each micro-batch reads only the partitions it can affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, pmod, year

from ratedbooks.operators.compare import find_new_rows
from ratedbooks.operators.joins import broadcast_if_small, lookup_join, semi_join
from ratedbooks.plans import ledger
from ratedbooks.sources.schemas import LOAD_TIME
from ratedbooks.sources.scratch import materialize, materialized
from ratedbooks.sources.tables import ROWS_DATASET, CommitMetadata, StoredTable
from ratedbooks.sources.warehouse import Source, Warehouse, open_warehouse
from ratedbooks.streaming.job import StreamJob


class LedgerIngest(StreamJob):
    """Appends deduplicated valid lines with scaled amounts; invalid lines go to ``quarantine``."""

    partition_by = {ROWS_DATASET: "load_month"}

    def stream(self, feeds: Warehouse) -> DataFrame:
        return feeds["balance_line"]

    def store(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        is_valid = ledger.is_valid_line("versionid_", "accountid", LOAD_TIME)
        load_month = (year(LOAD_TIME) * 100 + month(LOAD_TIME)).alias("load_month")
        with materialized(self.spark, batch_df) as raw_lines:
            valid_lines = ledger.parse_lines(raw_lines.where(is_valid)).select(
                *batch_df.columns
            )
            if self.table.exists():
                load_times = materialize(
                    raw_lines.select(LOAD_TIME, load_month).distinct()
                )
                new_lines = find_new_rows(valid_lines, self._stored_at(load_times))
            else:
                new_lines = valid_lines.distinct()
            output_df = new_lines.select(
                "*", ledger.line_amount().alias("amount"), load_month
            )
            self.table.append(
                output_df, metadata, quarantine=raw_lines.where(~is_valid)
            )

    def _stored_at(self, load_times: DataFrame) -> DataFrame:
        """Return the stored lines with the given load times, for deduplication.

        Even late-arriving duplicates keep their original load time, so no other lines can match.
        """
        months = [
            row.load_month
            for row in load_times.select("load_month").distinct().collect()
        ]
        stored_lines = self.table.read().where(col("load_month").isin(months))
        return lookup_join(stored_lines, load_times, [LOAD_TIME], "left_semi")


class CurrentMetrics(StreamJob):
    """Maintains the metrics defined by an account map for each statement's current version.

    A reload can make any old version current again, so ``<target>/postings`` stores the distinct
    postings of every version. Its ``loads`` dataset holds the latest load per statement and batch.
    Both are hash-partitioned by statement key, and a batch reads only the shards it touches.
    ``shards`` sets the shard count and only takes effect when the target is first created.
    """

    def __init__(
        self,
        spark: SparkSession,
        account_map: DataFrame,
        target: str | None = None,
        shards: int = 16,
    ) -> None:
        super().__init__(spark, target)
        self._account_map = broadcast_if_small(account_map)
        partition_by = dict.fromkeys([ROWS_DATASET, "loads"], "shard")
        self.postings = StoredTable(spark, f"{self.target}/postings", partition_by)
        self._shards = self.postings.notes().get("shards", shards)

    def stream(self, feeds: Warehouse) -> DataFrame:
        lines = ledger.parse_valid_lines(feeds["balance_line"], "versionid_", LOAD_TIME)
        shard = pmod(F.hash(*ledger.STATEMENT_KEYS), lit(self._shards)).alias("shard")
        return lines.select(
            *ledger.VERSION_KEYS, *ledger.POSTING_KEYS, LOAD_TIME, shard
        )

    def store(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with materialized(self.spark, batch_df) as lines:
            batch_loads = materialize(
                lines.groupBy(*ledger.VERSION_KEYS, "shard").agg(
                    F.max(LOAD_TIME).alias(LOAD_TIME)
                )
            )
            batch_postings = lookup_join(
                lines, self._account_map, ["accountid"], "left_semi"
            ).drop(LOAD_TIME)
            existing_postings, loads = batch_postings.limit(0), batch_loads
            if self.postings.exists():
                shards = [
                    row.shard
                    for row in batch_loads.select("shard").distinct().collect()
                ]
                stored_postings, stored_loads = (
                    self.postings.read(dataset).where(col("shard").isin(shards))
                    for dataset in (ROWS_DATASET, "loads")
                )
                existing_postings = materialize(
                    semi_join(stored_postings, batch_loads, ledger.VERSION_KEYS)
                )
                loads = batch_loads.unionByName(
                    semi_join(stored_loads, batch_loads, ledger.STATEMENT_KEYS)
                )
            if self.postings.notes().get("batch") != metadata["batch"]:
                self.postings.append(
                    find_new_rows(batch_postings, existing_postings).hint(
                        "rebalance", "shard"
                    ),
                    {**metadata, "shards": self._shards},
                    loads=ledger.get_current_versions(batch_loads).hint(
                        "rebalance", "shard"
                    ),
                )

            # A current version with no lines in this batch was already current and is unchanged.
            changed_versions = materialize(
                semi_join(
                    ledger.get_current_versions(loads), batch_loads, ledger.VERSION_KEYS
                )
            )
            postings = semi_join(
                batch_postings.unionByName(existing_postings),
                changed_versions,
                ledger.VERSION_KEYS,
            )
            metrics = ledger.roll_up_by_map(
                postings, self._account_map, ledger.VERSION_KEYS
            )
            output_df = metrics.select(
                *ledger.STATEMENT_KEYS, "metric", "versionid_", "total"
            )
            self.table.upsert(
                output_df, changed_versions.select(*ledger.STATEMENT_KEYS), metadata
            )


def stream_ledger_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the ledger history through :class:`LedgerIngest` and return the cleaned lines."""
    return LedgerIngest(spark).replay(source).drop("load_month")


def stream_current_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the ledger history through :class:`CurrentMetrics` and return its table."""
    return CurrentMetrics(spark, open_warehouse(spark, source)["account_map"]).replay(
        source
    )
