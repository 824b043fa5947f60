"""Concentration of reported bank debt across borrowers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    desc,
    floor,
    least,
    log,
    when,
)

from ratedbooks.functions.money import WIDE_MONEY_TYPE
from ratedbooks.operators.asof import aggregate_before
from ratedbooks.operators.ranking import get_top_per_key
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.report import Report
from ratedbooks.portfolio.years import borrower_years
from ratedbooks.sources.scratch import materialize
from ratedbooks.sources.warehouse import Source

DEBT_COLUMN = "totalbankingdebt"


def top_indebted_borrowers(
    spark: SparkSession,
    source: Source,
    params: RunParameters = STANDARD_RUN,
    count: int = 20,
) -> DataFrame:
    """Return the top borrowers by bank debt per fiscal year, with their share of its total."""
    indebted = _get_indebted_borrower_years(Report.open(spark, source, params))
    top_borrowers = get_top_per_key(
        indebted, ["fiscal_year"], [desc(DEBT_COLUMN), "entityid"], count, "debt_rank"
    )
    return _with_year_totals(top_borrowers, indebted).select(
        "fiscal_year",
        "debt_rank",
        "entityid",
        DEBT_COLUMN,
        "ebitda",
        _debt_share().alias("debt_share"),
    )


def debt_concentration(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Compute the fewest borrowers holding 50% and 80% of each year's debt, and related metrics."""
    return concentration_by_year(
        _get_indebted_borrower_years(Report.open(spark, source, params))
    )


def concentration_by_year(indebted: DataFrame) -> DataFrame:
    """Compute exact concentration metrics from one row per borrower and year with positive debt.

    A year holds a large part of the portfolio, so it is never sorted in a single task. Instead, a
    bucketed running total gives the count and sum of all larger debts for each distinct amount.
    """
    debt = col(DEBT_COLUMN)
    borrower_count = col("holders")
    debt_counts = indebted.groupBy("fiscal_year", DEBT_COLUMN).agg(
        F.count("*").alias("holders")
    )
    debt_counts = debt_counts.withColumn("descending", -debt)
    ranked = aggregate_before(
        debt_counts,
        debt_counts.withColumns(
            {"larger": borrower_count, "larger_debt": debt * borrower_count}
        ),
        ["fiscal_year"],
        cutoff="descending",
        time="descending",
        aggregates={"larger": F.sum, "larger_debt": F.sum},
        # Log-scale buckets of width 0.001; 44,000 buckets cover all possible amounts.
        slice_by=lambda column_name: floor(-log(-col(column_name)) * 1000),
    ).fillna(0, ["larger", "larger_debt"])
    count_at_or_below = col("borrowers") - col("larger")
    return (
        _with_year_totals(ranked, indebted)
        .groupBy("fiscal_year", "borrowers", "total_debt")
        .agg(
            F.max(_borrowers_to_reach_share(50)).alias("borrowers_to_50"),
            F.max(_borrowers_to_reach_share(80)).alias("borrowers_to_80"),
            F.min(when(count_at_or_below * 2 >= col("borrowers"), debt)).alias(
                "median_debt"
            ),
            F.sum(borrower_count * _debt_share() * _debt_share()).alias("herfindahl"),
        )
    )


def _borrowers_to_reach_share(percent: int) -> Column:
    """Return the rank of the last borrower at this debt amount needed to reach ``percent``.

    The result is null if larger debts already reach that share.
    """
    shortfall = col("total_debt") * percent - col("larger_debt") * 100
    scaled_debt = col(DEBT_COLUMN) * 100
    covered_shortfall = least(shortfall, scaled_debt * col("holders"))
    borrowers_needed = (
        call_function("div", covered_shortfall - Decimal("0.01"), scaled_debt) + 1
    )
    return when(shortfall > 0, col("larger") + borrowers_needed)


def _debt_share() -> Column:
    return col(DEBT_COLUMN).cast("double") / col("total_debt").cast("double")


def _get_indebted_borrower_years(report: Report) -> DataFrame:
    return materialize(borrower_years(report).where(col(DEBT_COLUMN) > 0))


def _with_year_totals(df: DataFrame, indebted: DataFrame) -> DataFrame:
    totals = indebted.groupBy("fiscal_year").agg(
        F.count("*").alias("borrowers"),
        F.sum(DEBT_COLUMN).cast(WIDE_MONEY_TYPE).alias("total_debt"),
    )
    # Safe to broadcast: one row per four-digit year, so at most 9,000 rows.
    return df.join(broadcast(totals), "fiscal_year")
