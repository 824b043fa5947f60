"""Final data quality checks, run against the stored report rather than a recomputed one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from ratedbooks.functions.conditions import all_of
from ratedbooks.functions.ids import build_versioned_key
from ratedbooks.jobs.publish import report_detail
from ratedbooks.operators.joins import join_null_safe
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.quality.lookups import match_requests
from ratedbooks.quality.reconcile import irreproducible_leverage
from ratedbooks.quality.years import SERIES_KEYS, missing_years, year_spans
from ratedbooks.sources.scratch import scratch_scope, resolve_target
from ratedbooks.sources.tables import StoredTable, read_stored
from ratedbooks.sources.warehouse import Source, open_warehouse

# A borrower fails sign-off if any of these counts is nonzero.
FAILURE_COUNT_COLUMNS = ("missing_years", "bad_ratio_rows", "unconfirmed_tax_rows")


@scratch_scope()
def sign_off(
    spark: SparkSession,
    report: str,
    source: Source,
    target: str,
    null_on_zero: bool = False,
) -> DataFrame:
    """Validate a detail report and return a pass/fail result per borrower and financial set.

    ``report`` is a table name or path. Only the customer mirror and review requests are read from
    ``source``. The rows for each of :data:`FAILURE_COUNT_COLUMNS` and for ``requested_rows`` are
    written to separate tables under ``target`` for follow-up.
    """
    detail = read_stored(spark, report)
    warehouse = open_warehouse(spark, source)
    mirror_tax_ids = (
        warehouse["entity_mirror"]
        .dropna(subset=["entityid", "versionid_"])
        .select(build_versioned_key("entityid", "versionid_"), "gc18")
        .toDF("entityid2", "afm")
        .distinct()
    )
    check_results = {
        "missing_years": missing_years(year_spans(detail)),
        "bad_ratio_rows": irreproducible_leverage(detail, null_on_zero),
        "unconfirmed_tax_rows": join_null_safe(
            detail, mirror_tax_ids, mirror_tax_ids.columns, "left_anti"
        ),
        "requested_rows": match_requests(detail, warehouse["review_request"]),
    }
    tables = {name: StoredTable(spark, f"{target}/{name}") for name in check_results}
    for name, df in check_results.items():
        tables[name].replace(df)

    request_matches = tables["requested_rows"].read()
    dfs_to_count = {
        "report_rows": detail,
        **{name: tables[name].read() for name in FAILURE_COUNT_COLUMNS},
        "answered_requests": request_matches.select(
            *SERIES_KEYS, "review_id"
        ).distinct(),
    }
    labelled_dfs = (
        df.select(*SERIES_KEYS, lit(name).alias("kind"))
        for name, df in dfs_to_count.items()
    )
    count_exprs = (count_if(col("kind") == name).alias(name) for name in dfs_to_count)
    summary = (
        reduce(DataFrame.union, labelled_dfs).groupBy(*SERIES_KEYS).agg(*count_exprs)
    )
    return summary.withColumn(
        "passed", all_of(col(name) == 0 for name in FAILURE_COUNT_COLUMNS)
    )


def sign_off_stored_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    params: RunParameters = STANDARD_RUN,
) -> DataFrame:
    """Write the detail report, then run the sign-off checks against the stored table."""
    target = resolve_target(spark, target, "signed-off-report")
    report_detail(spark, source, f"{target}/detail", params)
    return sign_off(
        spark, f"{target}/detail", source, f"{target}/findings", params.null_on_zero
    )
