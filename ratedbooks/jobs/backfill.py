"""Backfill the export history with one export per run date."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratedbooks.functions.dates import explode_dates
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.layouts import EXPORT_SCHEMA, to_export_layout
from ratedbooks.plans.report import Report
from ratedbooks.sources.scratch import scratch_scope, resolve_target
from ratedbooks.sources.sinks import create_empty_frame
from ratedbooks.sources.tables import ROWS_DATASET, StoredTable
from ratedbooks.sources.warehouse import Source, Warehouse, open_warehouse

# Dates in the same batch share source scans; an interruption loses at most one batch.
DATES_PER_PASS = 12


class ExportHistory:
    """A table of exports, partitioned by run date so each can be read or replaced independently."""

    def __init__(
        self, spark: SparkSession, target: str, params: RunParameters = STANDARD_RUN
    ) -> None:
        self._spark = spark
        self._table = StoredTable(
            spark, target, partition_by={ROWS_DATASET: "run_date"}
        )
        # Each export has its own run date and reference date; all other parameters are shared.
        self._params = replace(params, run_date=date.max, stamp=None)
        if self._table.exists():
            self._params.check_continues(self._table.notes().get("run"))

    def dates(self) -> set[date]:
        """Return the completed run dates, including those that produced no rows."""
        return {date.fromisoformat(day) for day in self._table.notes().get("dates", ())}

    def read(self, run_date: date | None = None) -> DataFrame:
        """Read the full history, or only the export for ``run_date`` if given."""
        if not self._table.exists():
            return create_empty_frame(self._spark, EXPORT_SCHEMA)
        exports = self._table.read()
        if run_date is not None:
            exports = exports.where(col("run_date") == run_date)
        return exports.drop("run_date")

    def complete(
        self,
        warehouse: Warehouse,
        run_dates: Iterable[date],
        batch_size: int = DATES_PER_PASS,
    ) -> None:
        """Backfill the requested run dates that are missing from the history."""
        missing_dates = sorted(set(run_dates) - self.dates())
        for start in range(0, len(missing_dates), batch_size):
            self.rebuild(warehouse, missing_dates[start : start + batch_size])

    @scratch_scope()
    def rebuild(self, warehouse: Warehouse, run_dates: list[date]) -> None:
        """Build the given run dates in one batch, overwriting only their partitions."""
        detail = Report(warehouse, self._params, run_dates).detail(keep=["run_date"])
        exports = to_export_layout(detail, keep=["run_date"])
        completed_dates = self.dates()
        all_dates = sorted(day.isoformat() for day in completed_dates.union(run_dates))
        metadata = {"run": self._params.describe(), "dates": all_dates}
        if completed_dates.isdisjoint(run_dates):
            self._table.append(exports, metadata)
        else:
            partition_keys = self._spark.range(1).select(
                explode_dates(run_dates).alias("run_date")
            )
            self._table.upsert(exports, partition_keys, metadata)


def backfill_run_dates(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    params: RunParameters = STANDARD_RUN,
) -> DataFrame:
    """Backfill and return the export history for every date in the scheduler's calendar."""
    warehouse = open_warehouse(spark, source)
    calendar = warehouse["run_calendar"].select("ref_date").dropna().distinct()
    history = ExportHistory(
        spark, resolve_target(spark, target, "export-history"), params
    )
    history.complete(warehouse, [row.ref_date for row in calendar.collect()])
    return history.read()
