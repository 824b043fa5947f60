"""Eligibility filters and context parsing steps, each applied to all ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, split

from ratedbooks.functions import context
from ratedbooks.functions.conditions import all_of
from ratedbooks.inspection.sources import scan_rating_scenarios
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.ratings import status_rules, window_rules
from ratedbooks.sources.warehouse import Source


def filter_approval_window(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return ratings approved after the migration date and on or before the run date."""
    return scan_rating_scenarios(spark, source).where(
        all_of(window_rules(params).values())
    )


def filter_scenario_status(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return active, primary ratings that are flagged as latest and use an in-scope model."""
    return scan_rating_scenarios(spark, source).where(
        all_of(status_rules(params).values())
    )


def filter_valid_context(spark: SparkSession, source: Source) -> DataFrame:
    """Return ratings whose financial context is not a placeholder."""
    is_valid = context.is_valid_context(col("financialcontext"))
    return scan_rating_scenarios(spark, source).where(is_valid)


def context_header_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the financial set ID and customer version from each context."""
    context_col = col("financialcontext")
    return _read_contexts(spark, source).withColumns(
        {
            "financialid": context.financial_set(context_col),
            "entityversion": context.customer_version(context_col),
        }
    )


def context_statement_list(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the substring of each context that is parsed as its statement list."""
    statement_list = context.statement_list(col("financialcontext"))
    return _read_contexts(spark, source).withColumn("statement_list", statement_list)


def explode_statement_list(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each statement list into one row per ``item``, even if it has no statement ID."""
    items = split("statement_list", ";")
    return context_statement_list(spark, source).select(
        "entityid", "approveddate", explode(items).alias("item")
    )


def context_statement_id(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per statement ID extracted from each context, keeping duplicates."""
    statement_ids = context.extract_statement_ids(col("financialcontext"))
    return _read_contexts(spark, source).select(
        "entityid", "approveddate", explode(statement_ids).alias("statementid")
    )


def _read_contexts(spark: SparkSession, source: Source) -> DataFrame:
    scenarios = scan_rating_scenarios(spark, source)
    return scenarios.select("entityid", "approveddate", "financialcontext")
