"""Data quality checks for the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    size,
    split,
    when,
)

from ratedbooks.functions import context
from ratedbooks.functions.conditions import first_matching_label
from ratedbooks.functions.dates import truncate_to_month
from ratedbooks.functions.ids import parse_integer
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.ledger import STATEMENT_KEYS
from ratedbooks.plans.ratings import (
    filter_approved_ratings,
    eligibility_rules,
    latest_ratings,
    explode_listed_statements,
)
from ratedbooks.sources.warehouse import Source, open_warehouse


def rating_exclusion_reasons(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Count ratings by approval month and by the first eligibility rule they fail, if any."""
    violations = {
        reason: ~rule.eqNullSafe(True)
        for reason, rule in eligibility_rules(params).items()
    }
    month = truncate_to_month(col("approveddate"))
    scenarios = open_warehouse(spark, source)["rating_scenario"]
    return scenarios.groupBy(
        month.alias("approval_month"),
        first_matching_label(violations, "eligible").alias("outcome"),
    ).agg(count("*").alias("ratings"), count_distinct("entityid").alias("borrowers"))


def latest_flag_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find borrowers whose latest-approved flag for a model is missing, stale or duplicated.

    The report relies on this flag to select ratings.
    """
    scenarios = open_warehouse(spark, source)["rating_scenario"]
    active_scenarios = scenarios.where(~col("isdeleted_") & col("isprimary"))
    is_flagged = col("islatestapprovedscenario")
    summary = (
        active_scenarios.dropna(subset=["entityid", "modelid", "approveddate"])
        .distinct()
        .groupBy("entityid", "modelid")
        .agg(
            count("*").alias("ratings"),
            count_if(is_flagged).alias("flagged"),
            F.max("approveddate").alias("newest_approval"),
            F.max(when(is_flagged, col("approveddate"))).alias("newest_flagged"),
        )
    )
    conflict_type = first_matching_label(
        {
            "none_flagged": col("flagged") == 0,
            "stale_flag": col("newest_flagged") < col("newest_approval"),
            "several_flagged": col("flagged") > 1,
        }
    )
    summary_cols = ["ratings", "flagged", "newest_approval", "newest_flagged"]
    return summary.where(conflict_type.isNotNull()).select(
        "entityid", "modelid", conflict_type.alias("problem"), *summary_cols
    )


def context_parse_errors(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Find selected ratings with parse errors, which silently drop rows from the report."""
    raw_context = col("financialcontext")
    item_count = size(array_remove(split(context.statement_list(raw_context), ";"), ""))
    parsed_count = size(context.extract_statement_ids(raw_context))
    parse_error = first_matching_label(
        {
            "bad_borrower_id": parse_integer("entityid").isNull(),
            "bad_financial_set": context.financial_set(raw_context).isNull(),
            "bad_customer_version": context.customer_version(raw_context).isNull(),
            "no_statements": parsed_count == 0,
            "unreadable_items": parsed_count < item_count,
        }
    )
    ratings = latest_ratings(open_warehouse(spark, source)["rating_scenario"], params)
    results = ratings.select(
        "entityid", "approveddate", "financialcontext", parse_error.alias("fault")
    )
    return results.dropna(subset=["fault"])


def statement_rating_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count approved ratings and borrowers per statement, to assess the impact of a correction."""
    scenarios = open_warehouse(spark, source)["rating_scenario"]
    rated_statements = explode_listed_statements(
        filter_approved_ratings(scenarios).distinct()
    )
    return rated_statements.groupBy(*STATEMENT_KEYS).agg(
        count("*").alias("ratings"),
        count_distinct(parse_integer("entityid")).alias("borrowers"),
        F.min("approveddate").alias("first_approved"),
        F.max("approveddate").alias("last_approved"),
    )
