"""Entry points for the report's intermediate results, from rating selection to credit ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratedbooks.operators.joins import broadcast_if_small, spread_join
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans import ledger
from ratedbooks.plans.layouts import PUBLISHED_MEASURES, RATIOS, published, ratio_column
from ratedbooks.plans.metrics import ALL_METRICS, INTEREST, TOTAL_DEBT
from ratedbooks.plans.ratings import (
    RATED_STATEMENT_KEYS,
    latest_ratings,
    explode_listed_statements,
)
from ratedbooks.plans.report import REPORTED_MEASURES, Report
from ratedbooks.plans.statements import CAPITAL_COLUMNS, CUSTOMER_ID_COLUMNS
from ratedbooks.session import tasks_sized_for
from ratedbooks.sources.schemas import LOAD_TIME
from ratedbooks.sources.scratch import materialize
from ratedbooks.sources.warehouse import Source, open_warehouse

METRIC_COLUMNS = [*RATED_STATEMENT_KEYS, *(metric.name for metric in ALL_METRICS)]
AS_OF_COLUMNS = [
    "pkid_",
    *RATED_STATEMENT_KEYS,
    "versionid_",
    "statementyear",
    "statementmonths",
    *CAPITAL_COLUMNS,
    LOAD_TIME,
    "cutoff",
]


def latest_approved_rating(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return each borrower's latest eligible rating approved between migration day and run date."""
    return latest_ratings(open_warehouse(spark, source)["rating_scenario"], params)


def statement_perimeter(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return one row per statement listed by a selected rating, including duplicates.

    Each row includes the financial set, customer version and cutoff.
    """
    return explode_listed_statements(
        latest_approved_rating(spark, source, params), repeats=True
    )


def asof_balance_version(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return each rated statement's ledger version as of the rating's load time."""
    report = Report.open(spark, source, params)
    return rated_ledger_versions(report.warehouse["balance_line"], report.perimeter)


def rated_ledger_versions(lines: DataFrame, perimeter: DataFrame) -> DataFrame:
    """Return the pinned version for each row of a deduplicated perimeter."""
    pinned = perimeter.join(
        ledger.pin_versions(lines, perimeter), ledger.STATEMENT_CUTOFF_KEYS
    )
    version = col("versionid_").alias("max_versionid_")
    return pinned.select(*RATED_STATEMENT_KEYS, version, "loaded_at", "cutoff")


def pinned_balance_lines(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return distinct ledger lines on metric accounts as of each rating, with scaled amounts."""
    report = Report.open(spark, source, params)
    lines = ledger.get_pinned_lines(
        ledger.filter_metric_accounts(report.warehouse["balance_line"]), report.pins
    )
    line_columns = [
        "versionid_",
        "accountid",
        "originrounding",
        "originbalance",
        LOAD_TIME,
        "amount",
    ]
    borrower_lines = spread_join(report.perimeter, lines, ledger.STATEMENT_CUTOFF_KEYS)
    return borrower_lines.select(*RATED_STATEMENT_KEYS, *line_columns)


def ledger_metrics(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Sum inventory, receivables, payables, bank debt, dividends and interest per rated statement."""
    report = Report.open(spark, source, params)
    return report.per_borrower(report.metrics(ALL_METRICS)).select(*METRIC_COLUMNS)


def rollup_by_account_map(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate every statement version into the metrics defined by the account map."""
    warehouse = open_warehouse(spark, source)
    lines = ledger.parse_valid_lines(warehouse["balance_line"], "versionid_")
    account_map = broadcast_if_small(warehouse["account_map"])
    with tasks_sized_for(warehouse["balance_line"]):
        return materialize(
            ledger.roll_up_by_map(lines, account_map, ledger.VERSION_KEYS)
        )


def asof_statements(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return every rated statement, of any period length, as of the rating's load time."""
    return Report.open(spark, source, params).statements_as_of().select(*AS_OF_COLUMNS)


def capital_change(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Compute the change in share capital and share premium since the previous rated statement."""
    return Report.open(spark, source, params).capital_changes().drop("run_date")


def annual_statements(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return the report's twelve-month statements with the customer's identifiers at approval."""
    version_columns = [
        "versionid_",
        "statementyear",
        "statementdatekey_",
        "analyst",
        LOAD_TIME,
    ]
    rating_columns = [
        "approveddate",
        "cutoff",
        "entityversion",
        "customer_entityid",
        *CUSTOMER_ID_COLUMNS,
    ]
    annual = Report.open(spark, source, params).annual()
    return annual.select(
        "pkid_", *RATED_STATEMENT_KEYS, *version_columns, *rating_columns
    )


def statement_measures(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return each reported statement's 26 stored measures as published, without a ledger scan."""
    annual = Report.open(spark, source, params).annual(REPORTED_MEASURES)
    measures = published(params, PUBLISHED_MEASURES)
    return annual.select("pkid_", "entityid", "statementyear", *measures)


def credit_ratios(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Compute leverage and interest cover per reported statement.

    Division by zero yields 0.00, or null in the ``*_or_null`` columns.
    """
    report = Report.open(spark, source, params)
    return report.figures(
        ["cashandequivalents", "ebitda"], [TOTAL_DEBT, INTEREST]
    ).select(
        "pkid_",
        *(ratio_column(name).alias(name) for name in RATIOS),
        *(
            ratio_column(name, null_on_zero=True).alias(f"{name}_or_null")
            for name in RATIOS
        ),
    )
