"""Data quality checks for the report's statement coverage and measure completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    sha2,
    when,
)

from ratedbooks.functions.conditions import first_matching_label
from ratedbooks.functions.ids import parse_integer
from ratedbooks.operators.joins import join_null_safe
from ratedbooks.operators.ranking import get_top_per_key
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.layouts import EXPORT_ORDER, published
from ratedbooks.plans.ledger import STATEMENT_CUTOFF_KEYS
from ratedbooks.plans.ratings import RATED_STATEMENT_KEYS
from ratedbooks.plans.report import Report
from ratedbooks.plans.statements import ANNUAL_MONTHS, with_customer
from ratedbooks.sources.schemas import LOAD_TIME, MEASURES
from ratedbooks.sources.warehouse import Source


def perimeter_exclusions(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return statements that a selected rating lists but the report excludes, with the reason."""
    report = Report.open(spark, source, params)
    annual_load_time = when(col("statementmonths") == ANNUAL_MONTHS, col(LOAD_TIME))
    candidates = (
        report.warehouse["statement_version"]
        .withColumn("financialid", parse_integer("financialid"))
        .groupBy(*RATED_STATEMENT_KEYS)
        .agg(
            count("*").alias("candidate_rows"),
            F.min(LOAD_TIME).alias("first_load"),
            F.min(annual_load_time).alias("first_annual_load"),
        )
    )
    reported_keys = report.annual().select(*RATED_STATEMENT_KEYS).distinct()
    excluded = report.perimeter.join(reported_keys, RATED_STATEMENT_KEYS, "left_anti")
    with_candidates = excluded.join(candidates, RATED_STATEMENT_KEYS, "left")
    enriched = with_customer(
        with_candidates, report.warehouse["entity_version"], "left"
    )
    reason = first_matching_label(
        {
            "no_statement": col("candidate_rows").isNull(),
            "not_yet_loaded": ~(col("first_load") <= col("cutoff")).eqNullSafe(True),
            "not_annual": ~(col("first_annual_load") <= col("cutoff")).eqNullSafe(True),
            "no_customer_version": col("customer_entityid").isNull(),
        },
        "superseded",
    )
    candidate_rows = coalesce("candidate_rows", lit(0)).alias("candidate_rows")
    return enriched.select(
        *RATED_STATEMENT_KEYS, reason.alias("reason"), candidate_rows
    )


def mixed_version_rows(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Find report rows whose stored measures and ledger metrics come from different versions.

    The two versions are pinned by separate rules, so a late or repeated load can make a row's
    ratios divide the debt of one version by the EBITDA of another.
    """
    report = Report.open(spark, source, params)
    pins = report.pins.withColumnRenamed("versionid_", "ledger_version")
    joined = report.annual().join(pins, STATEMENT_CUTOFF_KEYS)
    return joined.where(~col("versionid_").eqNullSafe(col("ledger_version"))).select(
        "pkid_",
        *RATED_STATEMENT_KEYS,
        col("versionid_").alias("statement_version"),
        col(LOAD_TIME).alias("statement_loaded_at"),
        "ledger_version",
        col("loaded_at").alias("ledger_loaded_at"),
    )


def duplicate_delivery_keys(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Find duplicate (versioned key, closing date) pairs in the export.

    Downstream consumers cannot distinguish rows that share these values.
    """
    annual = Report.open(spark, source, params).annual()
    export_keys = annual.select(*published(params, EXPORT_ORDER), "statementid")
    counts = export_keys.groupBy(*EXPORT_ORDER).agg(
        count("*").alias("row_count"), count_distinct("statementid").alias("statements")
    )
    return counts.where(col("row_count") > 1)


def measure_completeness(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Profile each measure by fiscal year, separating true zeros from nulls published as zero."""
    annual = Report.open(spark, source, params).annual(MEASURES)
    rounded_value = F.round("value", 2)
    return (
        annual.unpivot("statementyear", list(MEASURES), "measure", "value")
        .groupBy("statementyear", "measure")
        .agg(
            count("*").alias("statements"),
            count_if(col("value").isNull()).alias("missing"),
            count_if(rounded_value == 0).alias("zeros"),
            count_if(rounded_value < 0).alias("negatives"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )


def review_sample(
    spark: SparkSession,
    source: Source,
    params: RunParameters = STANDARD_RUN,
    per_year: int = 25,
) -> DataFrame:
    """Return a reproducible random audit sample of reported statements, stratified by fiscal year.

    Selects the rows with the smallest SHA-256 hashes of ``<run date as yyyyMMdd>|<record id>``.
    """
    reported = (
        Report.open(spark, source, params).annual().where(col("pkid_").isNotNull())
    )
    sample_hash = sha2(concat(lit(f"{params.run_date:%Y%m%d}|"), "pkid_"), 256)
    sample = get_top_per_key(
        reported, ["statementyear"], [sample_hash], per_year, "draw_no"
    )
    population_sizes = reported.groupBy("statementyear").agg(
        count("*").alias("population")
    )
    return join_null_safe(sample, population_sizes, ["statementyear"]).select(
        "pkid_", *RATED_STATEMENT_KEYS, "statementyear", "draw_no", "population"
    )
