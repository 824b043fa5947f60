"""Serve detail and export tables under stable catalog names across full and incremental runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    substring_index,
)

from ratedbooks.functions.ids import parse_integer
from ratedbooks.functions.money import WIDE_MONEY_TYPE
from ratedbooks.jobs.increment import (
    DEFAULT_INCREMENT_START,
    apply_increment,
    filter_by_ids,
    split_by_load_time,
)
from ratedbooks.jobs.publish import ExportTargets, report_detail
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.layouts import to_export_layout
from ratedbooks.sources.scratch import materialize, scratch_scope, resolve_target
from ratedbooks.sources.tables import StoredTable
from ratedbooks.sources.warehouse import Source, Warehouse, open_warehouse

DETAIL_NAME = "rated_detail"
EXPORT_NAME = "rated_export"

_CONTROL_TOTAL_COLUMNS = ("totalbankingdebt", "inventory", "ebitda")


class ServedReport:
    """Stores the detail and export tables under ``target`` and registers them in the catalog."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        detail_name: str = DETAIL_NAME,
        export_name: str = EXPORT_NAME,
        params: RunParameters = STANDARD_RUN,
    ) -> None:
        targets = ExportTargets.under(target)
        self._spark = spark
        self._params = params
        self._names = {"detail": detail_name, "export": export_name}
        self._detail = StoredTable(spark, targets.detail)
        self._export = StoredTable(spark, targets.export)

    def publish(self, source: Source) -> None:
        """Overwrite both tables with the output of a full run."""
        detail = report_detail(self._spark, source, self._detail.path, self._params)
        self._export.replace(to_export_layout(detail))
        self._serve()

    @scratch_scope()
    def update(self, warehouse: Warehouse, increment: Warehouse) -> None:
        """Idempotently upsert rows in both tables for the borrowers affected by an increment."""
        affected_ids = apply_increment(self._detail, warehouse, increment, self._params)
        borrower_id = parse_integer(substring_index("entityid2", "|", 1))
        stale_keys = filter_by_ids(
            self._export.read(), borrower_id, affected_ids
        ).select("entityid2")
        updates = to_export_layout(
            filter_by_ids(self._detail.read(), borrower_id, affected_ids)
        )
        self._export.upsert(updates, stale_keys.distinct())
        self._serve()

    def control_totals(self) -> DataFrame:
        """Snapshot the catalog tables' current counts and sums per ``layout`` and fiscal year."""
        leverage_col = "totalbankingdebttoebitda"
        detail, export = (
            self._spark.table(name).select(
                lit(layout).alias("layout"),
                "fnc_year",
                "entityid2",
                leverage_col,
                *_CONTROL_TOTAL_COLUMNS,
            )
            for layout, name in self._names.items()
        )
        totals = (
            detail.union(export)
            .groupBy("layout", "fnc_year")
            .agg(
                count("*").alias("row_count"),
                count_distinct("entityid2").alias("versioned_keys"),
                *(
                    F.sum(name).cast(WIDE_MONEY_TYPE).alias(name)
                    for name in _CONTROL_TOTAL_COLUMNS
                ),
                count_if(isnull(leverage_col)).alias("null_leverage_rows"),
            )
        )
        return materialize(totals)

    def _serve(self) -> None:
        self._detail.serve_as(self._names["detail"])
        self._export.serve_as(self._names["export"])


def serve_report_by_name(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    detail_name: str = DETAIL_NAME,
    export_name: str = EXPORT_NAME,
    params: RunParameters = STANDARD_RUN,
    since: datetime = DEFAULT_INCREMENT_START,
) -> DataFrame:
    """Publish the report to the catalog from rows loaded before ``since``, then update it.

    Returns the control totals from before and after the increment.
    """
    warehouse = open_warehouse(spark, source)
    baseline, increment = split_by_load_time(warehouse, since)
    target = resolve_target(spark, target, "served-report")
    report = ServedReport(spark, target, detail_name, export_name, params)
    report.publish(baseline)
    initial_totals = report.control_totals().select(lit("initial").alias("state"), "*")
    report.update(warehouse, increment)
    return initial_totals.union(report.control_totals().select(lit("updated"), "*"))
