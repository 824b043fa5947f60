"""Tables of the latest rating per borrower and the latest version per statement.

Both use a streaming max aggregation, so results do not depend on arrival order. Each micro-batch
upserts only the affected keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratedbooks.operators.ranking import ordering_struct
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.ratings import (
    RATING_COLUMNS,
    RATING_ORDER,
    filter_eligible_ratings,
)
from ratedbooks.plans.statements import VERSION_ORDER
from ratedbooks.sources.schemas import LOAD_TIME
from ratedbooks.sources.scratch import materialized
from ratedbooks.sources.tables import CommitMetadata
from ratedbooks.sources.warehouse import Source, Warehouse
from ratedbooks.streaming.job import StreamJob


class LatestRatings(StreamJob):
    """Maintains the latest eligible rating for each borrower."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        params: RunParameters = STANDARD_RUN,
    ) -> None:
        super().__init__(spark, target)
        self._params = params

    def stream(self, feeds: Warehouse) -> DataFrame:
        eligible_df = filter_eligible_ratings(feeds["rating_scenario"], self._params)
        latest = F.max(ordering_struct(eligible_df, ["entityid"], RATING_ORDER)).alias(
            "latest"
        )
        current_df = eligible_df.groupBy("entityid").agg(latest)
        return current_df.select("entityid", "latest.*").select(*RATING_COLUMNS)

    def store(self, batch_df: DataFrame, notes: CommitMetadata) -> None:
        with materialized(self.spark, batch_df) as updates_df:
            self.table.upsert(updates_df, updates_df.select("entityid"), notes)


class CurrentStatements(StreamJob):
    """Maintains the latest version and the first load timestamp for each statement."""

    output_mode = "update"

    def stream(self, feeds: Warehouse) -> DataFrame:
        versions_df = feeds["statement_version"].where(col("pkid_").isNotNull())
        current_df = versions_df.groupBy("pkid_").agg(
            F.max(ordering_struct(versions_df, ["pkid_"], VERSION_ORDER)).alias(
                "latest"
            ),
            F.min(LOAD_TIME).alias("first_loaded_at"),
        )
        return current_df.select("*", "latest.*").select(
            *versions_df.columns, "first_loaded_at"
        )

    def store(self, batch_df: DataFrame, notes: CommitMetadata) -> None:
        with materialized(self.spark, batch_df) as updates_df:
            self.table.upsert(updates_df, updates_df.select("pkid_"), notes)


def stream_latest_rating(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Replay the rating history through :class:`LatestRatings`, and return its table."""
    return LatestRatings(spark, params=params).replay(source)


def stream_statement_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the statement history through :class:`CurrentStatements`, and return its table."""
    return CurrentStatements(spark).replay(source)
