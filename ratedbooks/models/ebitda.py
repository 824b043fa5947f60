"""Impute EBITDA for statements where it is missing and would otherwise be reported as zero.

EBITDA is EBIT plus depreciation, and depreciation is approximately a fixed rate on net fixed
assets, so the model fits that rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, percentile, try_divide

from ratedbooks.functions.conditions import first_matching_label
from ratedbooks.models.features import clamp, current_annual_statements, share
from ratedbooks.sources.scratch import materialize
from ratedbooks.sources.warehouse import Source, open_warehouse


def fit_depreciation_rate(train_df: DataFrame) -> float | None:
    """Fit the rate that minimizes absolute error relative to total assets; None for empty input.

    This is the median of the per-row rates, weighted by fixed assets over total assets. Unlike
    least squares, it is robust to statements that record an unknown EBITDA as zero. Rates are
    rounded to basis points, so the median is computed over at most 20,001 distinct values.
    """
    fixed_assets = col("netfixedassets").cast("double")
    row_rate = try_divide((col("ebitda") - col("ebit")).cast("double"), fixed_assets)
    weight = ceil(clamp(share(F.abs(fixed_assets), "totalassets"), 0.0, 1.0) * 1000)
    median = percentile(F.round(clamp(row_rate, -1.0, 1.0), 4), 0.5, weight)
    count, rate = train_df.agg(F.count("*"), coalesce(median, lit(0.0))).first()
    return rate if count else None


def impute_missing_ebitda(
    spark: SparkSession, source: Source, last_training_year: int = 2020
) -> DataFrame:
    """Estimate EBITDA for current annual statements, holding out later years as the test set."""
    required_columns = ["statementyear", "ebit", "netfixedassets"]
    statements = current_annual_statements(
        open_warehouse(spark, source), ["ebit", "ebitda"]
    )
    subset = first_matching_label(
        {
            "missing": col("ebitda").isNull(),
            "train": col("statementyear") <= last_training_year,
        },
        "test",
    )
    df = materialize(
        statements.dropna(subset=required_columns).select(
            "pkid_",
            subset.alias("subset"),
            "totalassets",
            "ebit",
            "ebitda",
            "netfixedassets",
        )
    )
    rate = lit(fit_depreciation_rate(df.where(col("subset") == "train"))).cast("double")
    estimate = col("ebit").cast("double") + rate * col("netfixedassets").cast("double")
    return df.withColumn("estimated_ebitda", estimate).drop("netfixedassets")
