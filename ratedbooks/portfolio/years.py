"""Portfolio analytics by fiscal year: totals, borrower trends, and leverage band migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    lit,
    substring,
    when,
)

from ratedbooks.functions.conditions import first_matching_label
from ratedbooks.functions.dates import is_fiscal_year
from ratedbooks.functions.ids import parse_integer
from ratedbooks.functions.money import WIDE_MONEY_TYPE
from ratedbooks.functions.ratios import gross_leverage
from ratedbooks.operators.ranking import get_latest_per_key
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.layouts import published
from ratedbooks.plans.metrics import TOTAL_DEBT
from ratedbooks.plans.report import Report
from ratedbooks.sources.warehouse import Source

# Inclusive upper bound of debt-to-EBITDA for each band; anything above is 'high'.
LEVERAGE_BANDS = {"low": 3, "medium": 6}


def borrower_years(report: Report) -> DataFrame:
    """Return published sales, EBITDA and debt, one row per borrower and four-digit fiscal year.

    If a year has multiple statements, the one with the highest id is kept.
    """
    value_cols = ["financialid", "sales_revenue", "ebitda", "totalbankingdebt"]
    statements = report.figures(["salesrevenues", "ebitda"], [TOTAL_DEBT]).select(
        parse_integer("entityid").alias("entityid"),
        col("statementyear").alias("fiscal_year"),
        *published(report.params, ["statementid", *value_cols]),
    )
    valid_rows = statements.where(is_fiscal_year(col("fiscal_year")))
    return get_latest_per_key(
        valid_rows, ["entityid", "fiscal_year"], ["statementid"]
    ).drop("statementid")


def _over_year_range(aggregate: Column, start_offset: int, end_offset: int) -> Column:
    """Apply an aggregate per borrower over a range of years relative to the current row.

    A borrower has at most one row per four-digit year, so the window is bounded.
    """
    window = Window.partitionBy("entityid").orderBy("fiscal_year")
    return aggregate.over(window.rangeBetween(start_offset, end_offset))


def _previous_year_value(column: str) -> Column:
    return _over_year_range(first(column), -1, -1)


def borrower_year_trends(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Compute sales growth, debt change and three-year mean EBITDA per borrower and fiscal year."""
    prior_sales = _previous_year_value("sales_revenue")
    growth = (col("sales_revenue") - prior_sales).cast("double") / prior_sales.cast(
        "double"
    )
    debt_change = col("totalbankingdebt") - _previous_year_value("totalbankingdebt")
    ebitda_sum = _over_year_range(F.sum("ebitda"), -2, 0).cast("double")
    return borrower_years(Report.open(spark, source, params)).withColumns(
        {
            "sales_growth": when(prior_sales > 0, growth),
            "debt_change": debt_change.cast(WIDE_MONEY_TYPE),
            "ebitda_3y_mean": ebitda_sum / _over_year_range(count("*"), -2, 0),
        }
    )


def leverage_migration(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Count borrower transitions between leverage bands in consecutive fiscal years."""
    debt = col("totalbankingdebt")
    ebitda = col("ebitda")
    band_rules = {
        band: debt <= ebitda * multiple for band, multiple in LEVERAGE_BANDS.items()
    }
    band = first_matching_label(
        {"no_debt": debt <= 0, "no_earnings": ebitda <= 0, **band_rules}, "high"
    )
    transitions = (
        borrower_years(Report.open(spark, source, params))
        .withColumn("to_band", band)
        .withColumn("from_band", _previous_year_value("to_band"))
        .dropna(subset=["from_band"])
        .groupBy("fiscal_year", "from_band", "to_band")
        .agg(count("*").alias("borrowers"))
    )
    from_band_total = F.sum("borrowers").over(
        Window.partitionBy("fiscal_year", "from_band")
    )
    return transitions.withColumn("share", col("borrowers") / from_band_total)


def portfolio_year_totals(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Aggregate the report by fiscal and approval year, with an 'all' subtotal per fiscal year."""
    sum_cols = ["sales_revenue", "ebitda", "totalbankingdebt", "csh"]
    measures = ["cashandequivalents", "salesrevenues", "ebitda", "netprofit"]
    figures = Report.open(spark, source, params).figures(measures, [TOTAL_DEBT])
    columns = published(
        params, ["entityid", "fnc_year", "approveddate", "nt_incm", *sum_cols]
    )
    approval_years = array(substring("approveddate", 1, 4), lit("all"))
    totals = (
        figures.select(*columns)
        .withColumn("approval_year", explode(approval_years))
        .groupBy("fnc_year", "approval_year")
        .agg(
            count("*").alias("statements"),
            count_distinct("entityid").alias("borrowers"),
            count_if(col("nt_incm") < 0).alias("loss_making"),
            *(F.sum(name).cast(WIDE_MONEY_TYPE).alias(name) for name in sum_cols),
        )
    )
    leverage = gross_leverage(
        col("totalbankingdebt"), col("ebitda"), params.null_on_zero
    )
    return totals.withColumn("debt_to_ebitda", leverage)
