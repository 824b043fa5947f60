"""Checks for gaps in each borrower's reported fiscal years, and their causes.

These checks do not read the ledger, since it does not affect which rows the report contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_max,
    array_min,
    array_prepend,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from ratedbooks.functions.conditions import first_matching_label
from ratedbooks.functions.dates import is_fiscal_year
from ratedbooks.functions.ids import parse_integer
from ratedbooks.operators.joins import lookup_join
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.layouts import published
from ratedbooks.plans.report import Report
from ratedbooks.plans.statements import (
    ANNUAL_MONTHS,
    filter_annual,
    prune_measures,
    get_latest_versions,
)
from ratedbooks.sources.schemas import LOAD_TIME
from ratedbooks.sources.tables import read_stored
from ratedbooks.sources.warehouse import Source

SERIES_KEYS = ["entityid", "financialid"]


def year_spans(detail: DataFrame) -> DataFrame:
    """Return the ``years``, their range and the latest approval per borrower and financial set.

    Only four-digit years are included, so the array stays small however many rows a borrower has.
    """
    year = col("fnc_year").try_cast("int")
    return (
        detail.where(is_fiscal_year(year))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min(year).alias("min_year"),
            F.max(year).alias("max_year"),
            collect_set(year).alias("years"),
            F.max("approveddate").alias("approveddate"),
        )
    )


def reported_year_spans(report: Report) -> DataFrame:
    """Compute :func:`year_spans` for a report that has not been stored."""
    columns = published(report.params, [*SERIES_KEYS, "fnc_year", "approveddate"])
    return year_spans(report.annual().select(*columns))


def years_in_span() -> Column:
    """Return an array of all years from ``min_year`` to ``max_year``, inclusive."""
    return sequence("min_year", "max_year")


def _missing_years() -> Column:
    return array_except(years_in_span(), "years")


def missing_years(spans: DataFrame) -> DataFrame:
    """Explode :func:`year_spans` into one row per missing year, held in the ``dates`` column."""
    return spans.select(*SERIES_KEYS, explode(_missing_years()).alias("dates"))


def missing_fiscal_years(
    spark: SparkSession,
    source: Source,
    params: RunParameters = STANDARD_RUN,
    report: str | None = None,
) -> DataFrame:
    """Find the years with no report row between each borrower's first and last reported year.

    If ``report`` gives the name or folder of a stored detail report, that report is checked and
    the source is not read.
    """
    if report:
        return missing_years(year_spans(read_stored(spark, report)))
    return missing_years(reported_year_spans(Report.open(spark, source, params)))


def ratings_with_newer_filings(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Find reported borrowers who have filed a later annual statement than their rating used."""
    report = Report.open(spark, source, params)
    statements = prune_measures(report.warehouse["statement_version"])
    year = col("statementyear")
    reported = (
        report.annual()
        .where(is_fiscal_year(year))
        .groupBy(*SERIES_KEYS, "approveddate", "cutoff")
        .agg(F.max(year).alias("reported_year"))
    )
    first_loads = statements.groupBy("pkid_").agg(F.min(LOAD_TIME).alias("filed_at"))
    # Each borrower's list is bounded at one entry per four-digit year, regardless of filing count.
    filings = (
        filter_annual(get_latest_versions(statements))
        .where(is_fiscal_year(year))
        .join(first_loads, "pkid_")
        .groupBy(parse_integer("entityid").alias("borrower"), year)
        .agg(F.min("filed_at").alias("filed_at"))
        .groupBy("borrower")
        .agg(collect_list(struct(year, "filed_at")).alias("filings"))
    )
    newer_filings = F.filter(
        "filings", lambda filing: filing["statementyear"] > col("reported_year")
    )
    first_filed_at = array_min("newer.filed_at")
    return (
        lookup_join(
            reported.withColumn("borrower", parse_integer("entityid")),
            filings,
            ["borrower"],
        )
        .withColumn("newer", newer_filings)
        .where(size("newer") > 0)
        .select(
            *reported.columns,
            array_max("newer.statementyear").alias("newest_year"),
            size("newer").cast("bigint").alias("newer_years"),
            first_filed_at.alias("first_filed_at"),
            (first_filed_at <= col("cutoff")).eqNullSafe(True).alias("known_at_rating"),
        )
    )


def fiscal_year_coverage(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Summarize the length, completeness and recency of each borrower's reported history."""
    missing = col("missing")
    # Each run of consecutive years lies between two gaps, with a sentinel gap past each end.
    gap_before = array_prepend(missing, col("min_year") - 1)
    gap_after = array_append(missing, col("max_year") + 1)
    run_lengths = zip_with(
        gap_before, gap_after, lambda before, after: after - before - 1
    )
    approval_year = substring("approveddate", 1, 4).cast("int")
    spans = reported_year_spans(Report.open(spark, source, params))
    return spans.withColumn("missing", sort_array(_missing_years())).select(
        *SERIES_KEYS,
        "min_year",
        "max_year",
        size("years").alias("years_reported"),
        size(missing).alias("years_missing"),
        array_max(run_lengths).alias("longest_run"),
        (approval_year - col("max_year")).alias("age_years"),
    )


def missing_year_causes(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Classify each missing year as never filed, not annual, not rated, loaded late, or other."""
    report = Report.open(spark, source, params)
    gaps = reported_year_spans(report).select(
        *SERIES_KEYS,
        parse_integer("entityid").alias("borrower"),
        explode(_missing_years()).alias("fiscal_year"),
    )
    filings = _filings_by_year(report.warehouse["statement_version"], report.perimeter)
    cause = first_matching_label(
        {
            "never_filed": col("annual").isNull(),
            "not_annual": ~col("annual"),
            "not_in_rating": ~col("listed"),
            "loaded_late": ~col("in_time").eqNullSafe(True),
        },
        "other",
    )
    gaps_with_filings = gaps.join(
        filings, ["borrower", "financialid", "fiscal_year"], "left"
    )
    return gaps_with_filings.select(*SERIES_KEYS, "fiscal_year", cause.alias("cause"))


def _filings_by_year(statements: DataFrame, perimeter: DataFrame) -> DataFrame:
    """Compute filing status flags per borrower, financial set and fiscal year.

    The flags show whether any statement is ``annual``, is also ``listed`` by a rating, and was
    also loaded by the cutoff (``in_time``).
    """
    borrower = parse_integer("entityid").alias("borrower")
    is_annual = col("statementmonths").eqNullSafe(ANNUAL_MONTHS)
    filings = statements.groupBy(
        borrower,
        parse_integer("financialid").alias("financialid"),
        "statementid",
        col("statementyear").alias("fiscal_year"),
    ).agg(
        bool_or(is_annual).alias("annual"),
        F.min(when(is_annual, col(LOAD_TIME))).alias("first_annual_load"),
    )
    rating_references = perimeter.groupBy(borrower, "financialid", "statementid").agg(
        count("*").alias("listings"), F.max("cutoff").alias("cutoff")
    )
    return (
        filings.join(
            rating_references, ["borrower", "financialid", "statementid"], "left"
        )
        .groupBy("borrower", "financialid", "fiscal_year")
        .agg(
            bool_or("annual").alias("annual"),
            bool_or(col("annual") & col("listings").isNotNull()).alias("listed"),
            bool_or(col("first_annual_load") <= col("cutoff")).alias("in_time"),
        )
    )
