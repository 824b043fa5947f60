"""Yearly quartiles of the stored credit ratios, for benchmarking borrowers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, percentile_approx, when

from ratedbooks.operators.joins import broadcast_if_small
from ratedbooks.plans.statements import (
    filter_annual,
    prune_measures,
    get_latest_versions,
)
from ratedbooks.sources.scratch import materialize
from ratedbooks.sources.warehouse import Source, open_warehouse

STORED_RATIOS = [
    "grossprofitmargin",
    "netprofitmargin",
    "ebitdamargin",
    "debttoequity",
    "returnonassets",
    "returnontoteqres",
    "currentratio",
    "quickratio",
]

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and approximate quantiles of the decimal ``value`` column per key.

    Each quantile is an actual input value. The sketch uses doubles, which cannot represent every
    decimal, so a second pass maps each estimate back to its original value. ``df`` is read twice.
    """
    double_value = col("value").cast("double")
    estimates = df.groupBy(*keys).agg(
        count("*").alias("value_count"),
        percentile_approx(
            double_value, list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    matches = df.join(broadcast_if_small(materialize(estimates)), list(keys)).where(
        array_contains("estimates", double_value)
    )
    return matches.groupBy(*keys, "value_count").agg(
        *(
            F.min(when(double_value == col("estimates")[index], col("value"))).alias(
                name
            )
            for index, name in enumerate(quantiles)
        )
    )


def approx_ratio_benchmarks(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each stored ratio's quartiles per fiscal year, over current annual statements."""
    statements = prune_measures(
        open_warehouse(spark, source)["statement_version"], STORED_RATIOS
    )
    current_statements = filter_annual(get_latest_versions(statements)).select(
        "statementyear", *STORED_RATIOS
    )
    ratio_values = (
        materialize(current_statements)
        .unpivot("statementyear", STORED_RATIOS, "ratio", "value")
        .dropna()
    )
    return approximate_quantiles(ratio_values, ["statementyear", "ratio"], QUARTILES)
