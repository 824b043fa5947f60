"""Data quality checks and profiling for the full ledger history, including unrated statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    max_by,
    xxhash64,
)

from ratedbooks.functions.dates import truncate_to_month
from ratedbooks.functions.ids import parse_integer
from ratedbooks.functions.money import WIDE_MONEY_TYPE, has_known_unit
from ratedbooks.operators.ordered import version_slice, with_previous
from ratedbooks.plans.ledger import (
    POSTING_KEYS,
    STATEMENT_KEYS,
    VERSION_KEYS,
    parse_valid_lines,
    get_version_loads,
)
from ratedbooks.session import tasks_sized_for
from ratedbooks.sources.schemas import LOAD_TIME
from ratedbooks.sources.scratch import materialize
from ratedbooks.sources.warehouse import Source, open_warehouse

# HyperLogLog sketches with 2**14 buckets have a standard error of about 0.8%.
SKETCH_BITS = 14


def collapsed_ledger_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amounts dropped when roll-ups deduplicate equal amounts on the same account."""
    lines = parse_valid_lines(
        open_warehouse(spark, source)["balance_line"], "versionid_", "accountid"
    )
    dropped_amount = col("amount") * (col("line_count") - 1)
    return (
        lines.where(col("amount") != 0)
        .groupBy(*VERSION_KEYS, *POSTING_KEYS)
        .agg(count("*").alias("line_count"), count_distinct(LOAD_TIME).alias("loads"))
        .where(col("line_count") > 1)
        .withColumn("dropped_amount", dropped_amount.cast(WIDE_MONEY_TYPE))
    )


def ledger_version_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find statements whose last-loaded version is tied on load time or is not the highest.

    In either case the pinned version may be wrong.
    """
    loads = get_version_loads(open_warehouse(spark, source)["balance_line"]).dropna(
        subset=VERSION_KEYS
    )
    by_last_load = (
        loads.groupBy(*VERSION_KEYS)
        .agg(F.max(LOAD_TIME).alias("loaded_at"))
        .groupBy(*STATEMENT_KEYS, "loaded_at")
        .agg(count("*").alias("versions"), F.max("versionid_").alias("highest"))
    )
    summary = by_last_load.groupBy(*STATEMENT_KEYS).agg(
        F.sum("versions").alias("versions"),
        F.max("highest").alias("highest_version"),
        max_by("highest", "loaded_at").alias("last_loaded_version"),
        F.max("loaded_at").alias("last_loaded_at"),
        max_by("versions", "loaded_at").alias("tied_versions"),
    )
    is_out_of_order = col("last_loaded_version") < col("highest_version")
    return summary.where(is_out_of_order | (col("tied_versions") > 1))


def unit_scale_jumps(
    spark: SparkSession, source: Source, factor: int = 100
) -> DataFrame:
    """Find versions at least ``factor`` times larger or smaller than the previous version.

    Versions are compared by their sum of absolute amounts. A jump likely indicates a wrong unit.
    """
    lines = open_warehouse(spark, source)["balance_line"]
    postings = (
        parse_valid_lines(lines, "versionid_", "accountid")
        .select(*VERSION_KEYS, *POSTING_KEYS)
        .distinct()
    )
    magnitude = F.sum(F.abs("amount")).alias("magnitude")
    with tasks_sized_for(lines):
        magnitudes = materialize(postings.groupBy(*VERSION_KEYS).agg(magnitude))
    version_pairs = with_previous(
        magnitudes,
        STATEMENT_KEYS,
        ["versionid_"],
        version_slice("versionid_"),
        ["versionid_", "magnitude"],
    ).select(
        *VERSION_KEYS,
        col("previous.versionid_").alias("previous_version"),
        "magnitude",
        col("previous.magnitude").alias("previous_magnitude"),
    )
    magnitude_cols = ("magnitude", "previous_magnitude")
    return version_pairs.where(
        (col("magnitude") > 0)
        & (col("previous_magnitude") > 0)
        & (greatest(*magnitude_cols) >= least(*magnitude_cols) * factor)
    )


def ledger_account_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile ledger accounts, showing unmapped accounts and balances zeroed by unknown units."""
    warehouse = open_warehouse(spark, source)
    balance = col("originbalance")
    is_zeroed = ~has_known_unit(col("originrounding")) & (balance != 0)
    profile = (
        warehouse["balance_line"]
        .groupBy("accountid")
        .agg(
            count("*").alias("line_count"),
            count_distinct(parse_integer("financialid")).alias("financial_sets"),
            count_if(balance.isNull()).alias("null_balances"),
            count_if(balance < 0).alias("negative_balances"),
            count_if(is_zeroed).alias("zeroed_lines"),
            F.max(LOAD_TIME).alias("last_loaded_at"),
        )
    )
    metric_counts = (
        warehouse["account_map"].groupBy("accountid").agg(count("*").alias("metrics"))
    )
    return profile.join(metric_counts, "accountid", "left").select(
        *profile.drop("last_loaded_at").columns,
        coalesce("metrics", lit(0)).alias("metrics"),
        "last_loaded_at",
    )


def approx_ledger_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts of financial sets and statements, per load month and overall.

    The ledger is scanned once and only HyperLogLog sketches are shuffled. The overall estimate
    merges the monthly sketches.
    """
    lines = parse_valid_lines(open_warehouse(spark, source)["balance_line"], LOAD_TIME)
    monthly_sketches = lines.groupBy(
        truncate_to_month(col(LOAD_TIME)).alias("month")
    ).agg(
        count("*").alias("line_count"),
        hll_sketch_agg("financialid", SKETCH_BITS).alias("financial_sets"),
        hll_sketch_agg(xxhash64(*STATEMENT_KEYS), SKETCH_BITS).alias("statements"),
    )
    labels = array(date_format("month", "yyyy-MM"), lit("all"))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("financial_sets", "statements")
    ]
    return (
        monthly_sketches.withColumn("load_month", explode(labels))
        .groupBy("load_month")
        .agg(F.sum("line_count").alias("line_count"), *estimates)
    )


def approx_heavy_financial_sets(
    spark: SparkSession, source: Source, percent: int = 1
) -> DataFrame:
    """Find financial sets with at least ``percent`` of all ledger lines, e.g. from a runaway batch.

    A set's lines are loaded together and only one column is read, so map-side aggregation keeps
    the shuffle small. This is cheaper than the second pass a sketch would need, and is exact.
    """
    raw_id_counts = (
        open_warehouse(spark, source)["balance_line"].groupBy("financialid").count()
    )
    set_counts = (
        raw_id_counts.groupBy(parse_integer("financialid").alias("financialid"))
        .agg(F.sum("count").alias("estimated_lines"))
        .dropna()
    )
    total = set_counts.agg(F.sum("estimated_lines")).scalar()
    return set_counts.withColumn("total_lines", total).where(
        col("estimated_lines") * 100 >= col("total_lines") * percent
    )
