"""Diff the detail report between runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, struct, when

from ratedbooks.operators.compare import diff_by_key
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.layouts import DETAIL_COLUMNS
from ratedbooks.plans.report import Report
from ratedbooks.sources.scratch import materialize
from ratedbooks.sources.warehouse import Source, open_warehouse

COMPARED_COLUMNS = sorted(set(DETAIL_COLUMNS) - {"reference_date"})


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return statements added, removed or changed between two detail reports keyed by ``pkid_``."""
    differences = diff_by_key(
        old.dropna(subset=["pkid_"]),
        new.dropna(subset=["pkid_"]),
        ["pkid_"],
        struct(*COMPARED_COLUMNS),
        labels=("removed", "added", "changed"),
    )
    before, after = col("left"), col("right")
    changed_columns = [
        when(~before[name].eqNullSafe(after[name]), name) for name in COMPARED_COLUMNS
    ]
    latest_record = coalesce(after, before)
    return differences.select(
        "pkid_",
        col("status").alias("change"),
        latest_record["entityid"].alias("entityid"),
        latest_record["fnc_year"].alias("fnc_year"),
        when(col("status") == "changed", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        before["totalbankingdebt"].alias("old_debt"),
        after["totalbankingdebt"].alias("new_debt"),
    )


def report_changes_between_runs(
    spark: SparkSession,
    source: Source,
    params: RunParameters = STANDARD_RUN,
    previous_run: date = date(2022, 3, 31),
) -> DataFrame:
    """Diff the report against the previous run. Both reports are built in one pass."""
    run_dates = [previous_run, params.run_date]
    report = Report(open_warehouse(spark, source), params, run_dates)
    detail = materialize(report.detail(keep=["run_date", "pkid_"]))
    return diff_reports(
        *(detail.where(col("run_date") == run_date) for run_date in run_dates)
    )
