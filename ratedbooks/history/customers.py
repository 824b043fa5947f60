"""Track changes to the customer code and tax number that identify borrowers to report consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ratedbooks.operators.ordered import collapse_runs, version_slice
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.ratings import latest_ratings, explode_listed_statements
from ratedbooks.plans.statements import (
    CUSTOMER_ID_COLUMNS,
    deduplicate_customer_versions,
    with_customer,
)
from ratedbooks.sources.warehouse import Source, open_warehouse


def customer_identity_history(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse consecutive customer versions with the same code and tax number into ranges."""
    versions = deduplicate_customer_versions(
        open_warehouse(spark, source)["entity_version"]
    )
    version_ranges = collapse_runs(
        versions,
        ["borrower"],
        "entityversion",
        version_slice("entityversion"),
        CUSTOMER_ID_COLUMNS,
    )
    return version_ranges.select(
        col("borrower").alias("entityid"),
        col("first").alias("from_version"),
        col("last").alias("to_version"),
        *CUSTOMER_ID_COLUMNS,
        col("length").alias("versions"),
        col("is_final").alias("is_current"),
    )


def identity_drift_since_approval(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return rated borrowers whose current code or tax number differs from the reported value."""
    warehouse = open_warehouse(spark, source)
    customers = warehouse["entity_version"]
    listed_statements = explode_listed_statements(
        latest_ratings(warehouse["rating_scenario"], params)
    )
    rated = with_customer(
        listed_statements.select("entityid", "entityversion").distinct(), customers
    )
    current = (
        deduplicate_customer_versions(customers)
        .groupBy("borrower")
        .agg(F.max(struct("entityversion", *CUSTOMER_ID_COLUMNS)).alias("current"))
    )
    is_unchanged = col("cdicode").eqNullSafe(col("current.cdicode"))
    is_unchanged &= col("gc18").eqNullSafe(col("current.gc18"))
    drifted = rated.join(current, "borrower").where(~is_unchanged)
    return drifted.select(
        "entityid",
        col("entityversion").cast("int").alias("rated_version"),
        col("current.entityversion").alias("current_version"),
        col("cdicode").alias("rated_cdicode"),
        col("current.cdicode").alias("current_cdicode"),
        col("gc18").alias("rated_gc18"),
        col("current.gc18").alias("current_gc18"),
    )
