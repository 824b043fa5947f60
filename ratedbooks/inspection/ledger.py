"""Diagnostic queries for each transformation from raw ledger lines to metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ratedbooks.inspection.sources import scan_balance_lines
from ratedbooks.operators.asof import aggregate_before
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans import ledger, metrics
from ratedbooks.plans.metrics import Metric
from ratedbooks.plans.ratings import RATED_STATEMENT_KEYS
from ratedbooks.plans.report import Report
from ratedbooks.sources.schemas import LOAD_TIME
from ratedbooks.sources.warehouse import Source, open_warehouse


def filter_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Filter raw ledger lines to the accounts used by a metric."""
    return ledger.filter_metric_accounts(scan_balance_lines(spark, source))


def scale_by_unit_code(spark: SparkSession, source: Source) -> DataFrame:
    """Return every ledger line with its ``amount`` scaled to currency units."""
    return ledger.parse_lines(scan_balance_lines(spark, source))


def sign_contra_account(spark: SparkSession, source: Source) -> DataFrame:
    """Return receivables lines with ``contribution``, negated for the doubtful debt allowance."""
    lines = ledger.filter_metric_accounts(
        scale_by_unit_code(spark, source), [metrics.RECEIVABLES]
    )
    return lines.withColumn("contribution", metrics.RECEIVABLES.contribution())


def rollup_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the latest ledger into the eight metrics per statement, regardless of ratings."""
    lines = ledger.parse_valid_lines(open_warehouse(spark, source)["balance_latest"])
    return ledger.roll_up(lines, ledger.STATEMENT_KEYS)


def join_balances_before(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Count ``lines`` and ``loads`` per rated statement as of its cutoff, across all versions."""
    report = Report.open(spark, source, params)
    loads = (
        ledger.parse_valid_lines(report.warehouse["balance_line"])
        .groupBy(*ledger.STATEMENT_KEYS, LOAD_TIME)
        .agg(count("*").alias("lines"), lit(1).alias("loads"))
    )
    counts_at_cutoff = aggregate_before(
        report.perimeter.select(*ledger.STATEMENT_CUTOFF_KEYS).distinct(),
        loads,
        ledger.STATEMENT_KEYS,
        cutoff="cutoff",
        time=LOAD_TIME,
        aggregates={"lines": F.sum, "loads": F.sum},
    )
    rated_statements = report.per_borrower(counts_at_cutoff.dropna())
    return rated_statements.select(*RATED_STATEMENT_KEYS, "cutoff", "lines", "loads")


def join_pinned_version(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return all lines of versions pinned by ratings, including duplicates and later reloads."""
    report = Report.open(spark, source, params)
    return ledger.filter_lines_by_version(report.warehouse["balance_line"], report.pins)


def distinct_balance_lines(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return each rated statement's deduplicated lines as of its cutoff, for all accounts."""
    report = Report.open(spark, source, params)
    return ledger.get_pinned_lines(report.warehouse["balance_line"], report.pins).drop(
        "loaded_at"
    )


def single_metric(
    spark: SparkSession,
    source: Source,
    metric: Metric,
    params: RunParameters = STANDARD_RUN,
) -> DataFrame:
    """Compute one metric for rated statements with matching lines, reading only its accounts."""
    report = Report.open(spark, source, params)
    return report.per_borrower(report.metrics([metric])).select(
        *RATED_STATEMENT_KEYS, metric.name
    )


def metric_inventories(spark: SparkSession, source: Source) -> DataFrame:
    """Sum merchandise, finished goods, work in progress and raw materials; deduplicate reloads."""
    return single_metric(spark, source, metrics.INVENTORY)


def metric_inventories_per_load(spark: SparkSession, source: Source) -> DataFrame:
    """Sum inventory as in the detail layout, counting a reloaded line once per load."""
    return single_metric(spark, source, metrics.INVENTORY_PER_LOAD)


def metric_net_trade_receivables(spark: SparkSession, source: Source) -> DataFrame:
    """Sum receivables from customers and related companies, net of the doubtful debt allowance."""
    return single_metric(spark, source, metrics.RECEIVABLES)


def metric_trade_payables(spark: SparkSession, source: Source) -> DataFrame:
    """Sum payables to suppliers and related companies."""
    return single_metric(spark, source, metrics.PAYABLES)


def metric_total_banking_debt(spark: SparkSession, source: Source) -> DataFrame:
    """Sum short-term and long-term debt."""
    return single_metric(spark, source, metrics.TOTAL_DEBT)


def metric_short_term_debt(spark: SparkSession, source: Source) -> DataFrame:
    """Sum loans and leases due within a year, plus overdrafts."""
    return single_metric(spark, source, metrics.SHORT_TERM_DEBT)


def metric_long_term_debt(spark: SparkSession, source: Source) -> DataFrame:
    """Sum loans and leases due after more than a year."""
    return single_metric(spark, source, metrics.LONG_TERM_DEBT)


def metric_dividends(spark: SparkSession, source: Source) -> DataFrame:
    """Sum dividends paid, including those to minority shareholders."""
    return single_metric(spark, source, metrics.DIVIDENDS)


def metric_interest_expense(spark: SparkSession, source: Source) -> DataFrame:
    """Sum interest expense, an unpublished input to the interest cover ratio."""
    return single_metric(spark, source, metrics.INTEREST)
