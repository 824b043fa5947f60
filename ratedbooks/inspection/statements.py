"""Individual steps that transform a statement version into a published report row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from ratedbooks.functions.money import to_money
from ratedbooks.inspection.sources import scan_statements
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans import statements
from ratedbooks.plans.layouts import PUBLISHED_MEASURES, published
from ratedbooks.plans.metrics import INTEREST, METRICS, TOTAL_DEBT, Metric
from ratedbooks.plans.ratings import RATED_STATEMENT_KEYS
from ratedbooks.plans.report import Report
from ratedbooks.quality.years import SERIES_KEYS, reported_year_spans, years_in_span
from ratedbooks.sources.schemas import LOAD_TIME, MEASURES
from ratedbooks.sources.warehouse import Source


def round_money(spark: SparkSession, source: Source) -> DataFrame:
    """Round each statement version's measures to two decimal places, preserving nulls."""
    rounded = [to_money(col(name)).alias(name) for name in MEASURES]
    return scan_statements(spark, source).select("pkid_", "versionid_", *rounded)


def project_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return each statement version's measures in their published format."""
    measures = published(STANDARD_RUN, PUBLISHED_MEASURES)
    return scan_statements(spark, source).select("pkid_", "versionid_", *measures)


def filter_annual_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Return the statement versions that cover twelve months."""
    return statements.filter_annual(scan_statements(spark, source))


def join_entity_version(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Join rated statements to their customer version's identifiers, dropping unmatched rows."""
    report = Report.open(spark, source, params)
    matched = statements.with_customer(
        report.perimeter, report.warehouse["entity_version"]
    )
    return matched.select(
        *RATED_STATEMENT_KEYS, "entityversion", *statements.CUSTOMER_ID_COLUMNS
    )


def join_statements_until(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return all versions of each rated statement that were loaded by its cutoff."""
    report = Report.open(spark, source, params)
    visible = statements.get_visible_versions(
        report.warehouse["statement_version"], report.perimeter
    )
    return visible.select(
        "pkid_", *RATED_STATEMENT_KEYS, "versionid_", LOAD_TIME, "cutoff"
    )


def asof_statement(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return each rated statement's latest version as of its cutoff, with all source columns."""
    return (
        Report.open(spark, source, params).statements_as_of(MEASURES).drop("run_date")
    )


def lag_previous_statement(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return the prior share capital and premium used for each rated statement's capital change."""
    lagged = statements.with_previous_capital(
        Report.open(spark, source, params).statements_as_of()
    )
    prev_columns = [f"prev_{name}" for name in statements.CAPITAL_COLUMNS]
    return lagged.select("pkid_", *RATED_STATEMENT_KEYS, "statementyear", *prev_columns)


def join_left_metrics(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return each report row's metrics and capital change before nulls are filled with zero."""
    metric_columns = [*(metric.name for metric in METRICS), statements.CAPITAL_CHANGE]
    facts = Report.open(spark, source, params).facts(METRICS)
    return facts.select("pkid_", *RATED_STATEMENT_KEYS, *metric_columns)


def format_report_dates(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return each report row's closing date key and approval time, both raw and formatted."""
    raw_columns = ["statementdatekey_", col("approveddate").alias("approved_at")]
    annual = Report.open(spark, source, params).annual()
    return annual.select(
        "pkid_", *raw_columns, *published(params, ["publish_date", "approveddate"])
    )


def project_reference_date(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return each report row's run date and published reference date."""
    annual = Report.open(spark, source, params).annual()
    return annual.select("pkid_", "run_date", *published(params, ["reference_date"]))


def ratio_debt_to_ebitda(spark: SparkSession, source: Source) -> DataFrame:
    """Return each report row's gross leverage ratio and its inputs."""
    return _select_ratio_with_inputs(
        spark, source, "totalbankingdebttoebitda", ["ebitda"], TOTAL_DEBT
    )


def ratio_net_debt_to_ebitda(spark: SparkSession, source: Source) -> DataFrame:
    """Return each report row's net leverage ratio and its inputs."""
    measures = ["cashandequivalents", "ebitda"]
    return _select_ratio_with_inputs(
        spark, source, "netbankingdebttoebitda", measures, TOTAL_DEBT
    )


def ratio_interest_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each report row's interest coverage ratio and its inputs."""
    return _select_ratio_with_inputs(
        spark, source, "interestcoverage", ["ebitda"], INTEREST
    )


def agg_year_span(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return the first and last reported four-digit fiscal year per borrower and financial set."""
    spans = reported_year_spans(Report.open(spark, source, params))
    return spans.select(*SERIES_KEYS, "min_year", "max_year")


def generate_year_series(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Explode each reported year span into the four-digit years expected in the report."""
    spans = agg_year_span(spark, source, params)
    return spans.select(*SERIES_KEYS, explode(years_in_span()).alias("dates"))


def _select_ratio_with_inputs(
    spark: SparkSession,
    source: Source,
    ratio_name: str,
    measures: list[str],
    metric: Metric,
) -> DataFrame:
    figures = Report.open(spark, source, STANDARD_RUN).figures(measures, [metric])
    return figures.select(
        "pkid_", *measures, metric.name, *published(STANDARD_RUN, [ratio_name])
    )
