"""Select ratings and parse them into the *perimeter*: the statements that they reference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, explode

from ratedbooks.functions import context
from ratedbooks.functions.conditions import all_of
from ratedbooks.functions.dates import explode_dates
from ratedbooks.functions.ids import parse_integer
from ratedbooks.operators.ranking import get_latest_per_key
from ratedbooks.parameters import RunParameters
from ratedbooks.sources.schemas import LOAD_TIME

RATING_COLUMNS = [
    "entityid",
    "financialcontext",
    "approveddate",
    "updateddate_",
    LOAD_TIME,
]

# Sort keys for selecting a borrower's latest rating.
RATING_ORDER = ["approveddate", LOAD_TIME, "financialcontext", "updateddate_"]

# Identifies a statement within one borrower's rating. Borrowers may share a financial set.
RATED_STATEMENT_KEYS = ["entityid", "financialid", "statementid"]


def window_rules(params: RunParameters) -> dict[str, Column]:
    """Return the predicates on a rating's approval date, keyed by rejection reason."""
    approval_date = col("approveddate").cast("date")
    return {
        "not_approved": col("approveddate").isNotNull(),
        "before_window": approval_date > params.migration_day,
        "after_window": approval_date <= params.run_date,
    }


def status_rules(params: RunParameters) -> dict[str, Column]:
    """Return the flag and model predicates. Current flag values apply even to past run dates."""
    return {
        "deleted": ~col("isdeleted_"),
        "not_latest": col("islatestapprovedscenario"),
        "not_primary": col("isprimary"),
        "other_model": col("modelid").isin(*params.models),
    }


def eligibility_rules(params: RunParameters) -> dict[str, Column]:
    """Return all predicates a rating must satisfy to be reported. A null result fails the rule."""
    return {
        **window_rules(params),
        **status_rules(params),
        "bad_context": context.is_valid_context(col("financialcontext")),
    }


def filter_eligible_ratings(scenarios: DataFrame, params: RunParameters) -> DataFrame:
    """Keep the ratings that satisfy all eligibility rules."""
    return scenarios.where(all_of(eligibility_rules(params).values())).select(
        *RATING_COLUMNS
    )


def filter_approved_ratings(scenarios: DataFrame) -> DataFrame:
    """Keep approved, non-deleted ratings with a valid context.

    The model, the date window and the latest and primary flags are not checked.
    """
    return scenarios.where(
        col("approveddate").isNotNull()
        & ~col("isdeleted_")
        & context.is_valid_context(col("financialcontext"))
    )


def latest_ratings(scenarios: DataFrame, params: RunParameters) -> DataFrame:
    """Return each borrower's latest eligible rating, ignoring any newer ineligible ones."""
    return get_latest_per_key(
        filter_eligible_ratings(scenarios, params), ["entityid"], RATING_ORDER
    )


def latest_ratings_by_date(
    scenarios: DataFrame, params: RunParameters, run_dates: Sequence[date]
) -> DataFrame:
    """Return each borrower's latest eligible rating for every ``run_date`` in a single scan."""
    eligible = filter_eligible_ratings(
        scenarios, replace(params, run_date=max(run_dates))
    )
    candidates = eligible.withColumn("run_date", explode_dates(run_dates)).where(
        col("approveddate").cast("date") <= col("run_date")
    )
    return get_latest_per_key(candidates, ["entityid", "run_date"], RATING_ORDER)


def has_integer_ids() -> Column:
    """Check that a rating's borrower and financial set ids parse as integer join keys."""
    financialid = context.financial_set(col("financialcontext"))
    return parse_integer("entityid").isNotNull() & financialid.isNotNull()


def explode_listed_statements(
    ratings: DataFrame, keep: Sequence[str] = (), repeats: bool = False
) -> DataFrame:
    """Explode ratings into one row per listed statement, dropping ratings with malformed ids.

    ``cutoff`` is the rating's load time: the report reflects the warehouse as of that time.

    Args:
        keep: Additional rating columns to pass through.
        repeats: Keep duplicate rows when a rating lists the same statement more than once.
    """
    financial_context = col("financialcontext")
    statement_ids = context.extract_statement_ids(financial_context)
    parsed_ratings = ratings.where(has_integer_ids()).withColumns(
        {
            "financialid": context.financial_set(financial_context),
            "entityversion": context.customer_version(financial_context),
            "statementids": statement_ids if repeats else array_distinct(statement_ids),
        }
    )
    return parsed_ratings.select(
        *keep,
        "entityid",
        "financialid",
        explode("statementids").alias("statementid"),
        "entityversion",
        "approveddate",
        col(LOAD_TIME).alias("cutoff"),
    )
