"""Input selection and scale-invariant feature helpers shared by the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from ratedbooks.plans.statements import (
    filter_annual,
    prune_measures,
    get_latest_versions,
)
from ratedbooks.sources.warehouse import Warehouse


def current_annual_statements(
    warehouse: Warehouse, measures: Sequence[str]
) -> DataFrame:
    """Return each statement's latest version if it is annual and has positive total assets.

    The result includes at least the requested ``measures`` columns.
    """
    statements = prune_measures(
        warehouse["statement_version"], ["totalassets", *measures]
    )
    return filter_annual(get_latest_versions(statements)).where(col("totalassets") > 0)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns as doubles, returning null unless the denominator is positive."""
    numerator, denominator = (
        col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to the range [lower, upper], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
