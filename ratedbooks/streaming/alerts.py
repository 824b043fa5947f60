"""Alerts for statements that are restated soon after being used in a rating."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    unix_date,
    when,
)

from ratedbooks.functions.ids import parse_integer
from ratedbooks.operators.compare import flag_new_rows
from ratedbooks.operators.joins import semi_join, spread_join
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.ratings import (
    RATED_STATEMENT_KEYS,
    filter_eligible_ratings,
    explode_listed_statements,
)
from ratedbooks.sources.schemas import LOAD_TIME
from ratedbooks.sources.scratch import materialize, materialized
from ratedbooks.sources.tables import CommitMetadata
from ratedbooks.sources.warehouse import Source, Warehouse
from ratedbooks.streaming.job import StreamJob

ALERT_DAYS = 30


class RestatementAlerts(StreamJob):
    """Appends an alert for each statement version loaded within 30 days after a rating listing it.

    Either side of the join can arrive first or arbitrarily late, so both are stored in the ``seen``
    side table, partitioned into periods the length of the alert window. A rating can only match
    versions in its own period or the next, which limits both the data each batch scans and the
    candidate pairs it compares.
    """

    partition_by = {"seen": "period"}

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        params: RunParameters = STANDARD_RUN,
    ) -> None:
        super().__init__(spark, target)
        self._params = params

    def stream(self, feeds: Warehouse) -> DataFrame:
        rated_df = explode_listed_statements(
            filter_eligible_ratings(feeds["rating_scenario"], self._params)
        )
        versions_df = (
            feeds["statement_version"]
            .withColumn("financialid", parse_integer("financialid"))
            .select(
                *RATED_STATEMENT_KEYS,
                "pkid_",
                "versionid_",
                col(LOAD_TIME).alias("restated_at"),
            )
        )
        epoch_day = unix_date(coalesce("cutoff", "restated_at").cast("date"))
        return (
            rated_df.drop("entityversion")
            .unionByName(versions_df, allowMissingColumns=True)
            .withColumn("period", floor(epoch_day / ALERT_DAYS))
            .dropna(subset=[*RATED_STATEMENT_KEYS, "period"])
        )

    def store(self, batch_df: DataFrame, notes: CommitMetadata) -> None:
        with materialized(self.spark, batch_df) as incoming_df:
            events_df = materialize(
                flag_new_rows(incoming_df, self._related(incoming_df))
            )
        self.table.append(
            find_new_alerts(events_df),
            notes,
            seen=events_df.where("is_new").drop("is_new"),
        )

    def _related(self, batch_df: DataFrame) -> DataFrame:
        """Return stored events for the batch's statements from the same and adjacent periods."""
        if not self.table.exists():
            return batch_df.where(lit(False))
        periods = [row.period for row in batch_df.select("period").distinct().collect()]
        periods_to_scan = sorted(
            {period + offset for period in periods for offset in (-1, 0, 1)}
        )
        seen_df = self.table.read("seen").where(col("period").isin(periods_to_scan))
        return semi_join(seen_df, batch_df, RATED_STATEMENT_KEYS)


def find_new_alerts(events_df: DataFrame) -> DataFrame:
    """Join rated statements to versions in the alert window, where either side ``is_new``."""
    cutoff = col("cutoff")
    restated_at = col("restated_at")
    period = col("period")
    # New rated statements join to both old and new versions; old ones join only to new versions.
    match_flags = when(col("is_new"), lit([False, True])).otherwise(lit([True]))
    rated_df = (
        events_df.where(cutoff.isNotNull())
        .withColumn("period", explode(array(period, period + 1)))
        .select(
            *RATED_STATEMENT_KEYS,
            "period",
            "approveddate",
            "cutoff",
            explode(match_flags).alias("is_new"),
        )
    )
    versions_df = events_df.where(restated_at.isNotNull()).drop(
        "approveddate", "cutoff"
    )
    in_window = (restated_at > cutoff) & (
        restated_at <= cutoff + timedelta(days=ALERT_DAYS)
    )
    alerts_df = spread_join(
        rated_df, versions_df, [*RATED_STATEMENT_KEYS, "period", "is_new"], in_window
    )
    return alerts_df.drop("period", "is_new")


def stream_restatement_alerts(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Replay ratings and statements through :class:`RestatementAlerts`, and return the alerts."""
    return RestatementAlerts(spark, params=params).replay(source)
