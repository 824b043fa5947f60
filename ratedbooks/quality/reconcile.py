"""Reconciliation checks that find mismatches between values that should agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ratedbooks.functions.money import WIDE_MONEY_TYPE, money_or_zero
from ratedbooks.functions.ratios import net_leverage
from ratedbooks.operators.compare import diff_columns, diff_by_key
from ratedbooks.operators.joins import lookup_join, semi_join
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans import ledger
from ratedbooks.plans.layouts import (
    COMPACT_COLUMNS,
    compact_column,
    detail_column,
    published,
)
from ratedbooks.plans.metrics import (
    ALL_METRICS,
    DIVIDENDS,
    INTEREST,
    LONG_TERM_DEBT,
    METRICS,
    TOTAL_DEBT,
)
from ratedbooks.plans.ratings import RATED_STATEMENT_KEYS
from ratedbooks.plans.report import Report
from ratedbooks.plans.statements import CUSTOMER_ID_COLUMNS
from ratedbooks.sources.schemas import LOAD_TIME
from ratedbooks.sources.scratch import materialize
from ratedbooks.sources.warehouse import Source, open_warehouse

# Maps measures that the source computes with its own rules to the equivalent report columns.
STORED_AND_DERIVED = {
    "longtermdebt": "longtermbankingdebt",
    "dividendspayable": "balancedividendspayable",
    "interestcoverage": "interestcoverage",
}

_LEVERAGE_INPUTS = ("totalbankingdebt", "csh", "ebitda")


def reconcile_entity_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer versions that differ between the history and mirror, or exist in only one."""
    warehouse = open_warehouse(spark, source)
    keys = ["entityid", "versionid_"]
    differences = diff_by_key(
        warehouse["entity_version"],
        warehouse["entity_mirror"],
        keys,
        struct(*CUSTOMER_ID_COLUMNS),
        labels=("only_history", "only_mirror", "differs"),
    )
    value_cols = [
        col(f"{side}.{name}").alias(f"{table}_{name}")
        for name in CUSTOMER_ID_COLUMNS
        for side, table in (("left", "history"), ("right", "mirror"))
    ]
    return differences.select(*keys, "status", *value_cols)


def reconcile_latest_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts that differ between the latest ledger and the history's current version."""
    warehouse = open_warehouse(spark, source)
    history = warehouse["balance_line"].dropna(subset=["accountid", LOAD_TIME])
    current_versions = materialize(
        ledger.get_current_versions(ledger.get_statement_loads(history))
    )
    latest = ledger.parse_valid_lines(warehouse["balance_latest"], "accountid")
    keys = [*ledger.STATEMENT_KEYS, "accountid"]
    differences = diff_by_key(
        ledger.filter_lines_by_version(history, current_versions)
        .select(*keys, "amount")
        .distinct(),
        latest.select(*keys, "amount").distinct(),
        keys,
        col("amount"),
        combine=F.sum,
        labels=("only_history", "only_latest", "differs"),
    )
    amount_cols = col("left").alias("history_amount"), col("right").alias(
        "latest_amount"
    )
    return differences.select(*keys, "status", *amount_cols)


def reconcile_metrics_with_latest(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Find point-in-time metrics that differ from the latest ledger's, where no cutoff applies."""
    report = Report.open(spark, source, params)
    latest_lines = ledger.parse_lines(
        ledger.filter_metric_accounts(report.warehouse["balance_latest"])
    )
    rated_lines = semi_join(latest_lines, report.pins, ledger.STATEMENT_KEYS)
    metric_names = [metric.name for metric in METRICS]
    latest = ledger.roll_up(rated_lines, ledger.STATEMENT_KEYS).select(
        *ledger.STATEMENT_KEYS, struct(*metric_names).alias("latest")
    )
    differences = diff_columns(
        lookup_join(
            report.per_borrower(report.metrics()), latest, ledger.STATEMENT_KEYS, "left"
        ),
        RATED_STATEMENT_KEYS,
        {name: (col(name), col(f"latest.{name}")) for name in metric_names},
        ("metric", "rated_amount", "latest_amount"),
    )
    return differences.withColumn(
        "difference", col("latest_amount") - col("rated_amount")
    )


def reconcile_stored_measures(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Find stored long-term debt, dividends and interest coverage that differ from the ledger's."""
    report = Report.open(spark, source, params)
    figures = report.figures(
        list(STORED_AND_DERIVED), [LONG_TERM_DEBT, DIVIDENDS, INTEREST]
    )
    pairs = {
        stored: (money_or_zero(col(stored)), detail_column(derived, params))
        for stored, derived in STORED_AND_DERIVED.items()
    }
    value_cols = ["stored_value", "derived_value"]
    id_cols = ["entityid", "statementyear"]
    differences = diff_columns(
        figures, ["pkid_", *id_cols], pairs, ("measure", *value_cols)
    )
    difference = (col("derived_value") - col("stored_value")).cast(WIDE_MONEY_TYPE)
    return differences.select(
        "pkid_", "measure", *id_cols, *value_cols, difference.alias("difference")
    )


def reconcile_report_variants(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Find values that differ between the compact and detail layouts, compared as strings."""
    pairs = {
        name: (
            detail_column("entityid2" if name == "entityid" else name, params).cast(
                "string"
            ),
            compact_column(name, params).cast("string"),
        )
        for name in COMPACT_COLUMNS
    }
    id_cols = ["entityid2", "fnc_year"]
    value_cols = ["detail_value", "compact_value"]
    differences = diff_columns(
        Report.open(spark, source, params).facts(ALL_METRICS),
        ["pkid_", *published(params, id_cols)],
        pairs,
        ("column_name", *value_cols),
    )
    return differences.select("pkid_", "column_name", *id_cols, *value_cols)


def irreproducible_leverage(detail: DataFrame, null_on_zero: bool = False) -> DataFrame:
    """Return published rows whose net leverage differs from the ``recomputed`` value."""
    recomputed = net_leverage(*map(col, _LEVERAGE_INPUTS), null_on_zero)
    return detail.withColumn("recomputed", recomputed).where(
        ~col("netbankingdebttoebitda").eqNullSafe(col("recomputed"))
    )


def recheck_net_debt_ratio(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Find report rows whose net leverage cannot be reproduced from the zero-filled figures."""
    id_cols = ["entityid2", "financialid", "statementid", "fnc_year"]
    report = Report.open(spark, source, params)
    figures = report.figures(["cashandequivalents", "ebitda"], [TOTAL_DEBT])
    columns = published(params, [*id_cols, *_LEVERAGE_INPUTS, "netbankingdebttoebitda"])
    return irreproducible_leverage(figures.select(*columns), params.null_on_zero)
