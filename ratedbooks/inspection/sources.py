"""Source table scans as used by the report, and basic cross-table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    struct,
)

from ratedbooks.functions.ids import parse_integer, build_versioned_key
from ratedbooks.operators import ranking
from ratedbooks.operators.compare import diff_by_key, find_new_rows
from ratedbooks.operators.joins import spread_join
from ratedbooks.plans.ledger import VERSION_KEYS, get_version_loads
from ratedbooks.sources.schemas import LOAD_TIME
from ratedbooks.sources.warehouse import Source, open_warehouse


def scan_rating_scenarios(spark: SparkSession, source: Source) -> DataFrame:
    """Read the rating history with its declared schema."""
    return open_warehouse(spark, source)["rating_scenario"]


def scan_balance_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ledger history with its declared schema."""
    return open_warehouse(spark, source)["balance_line"]


def scan_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Read the statement history with its declared schema."""
    return open_warehouse(spark, source)["statement_version"]


def scan_entity_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Read the customer history with its declared schema."""
    return open_warehouse(spark, source)["entity_version"]


def cast_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each statement version's string IDs and their integer values (null if invalid)."""
    id_columns = ["entityid", "financialid", "statementid"]
    parsed_ids = [parse_integer(name).alias(f"{name}_int") for name in id_columns]
    return scan_statements(spark, source).select(
        "pkid_", "versionid_", *id_columns, *parsed_ids
    )


def entity_identifiers(spark: SparkSession, source: Source) -> DataFrame:
    """Add the versioned key and customer code, in published format, to each customer version."""
    return scan_entity_versions(spark, source).withColumns(
        {
            "entityid2": build_versioned_key("entityid", "versionid_"),
            "cdi": coalesce("cdicode", lit("")),
        }
    )


def latest_per_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the highest customer version for each raw (unnormalized) borrower ID."""
    return ranking.get_latest_per_key(
        scan_entity_versions(spark, source), ["entityid"], ["versionid_"]
    )


def filter_key_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each review request's customer version, or all the borrower's if none is given."""
    warehouse = open_warehouse(spark, source)
    customers = warehouse["entity_version"]
    lookup_version = explode(array_distinct(array(col("versionid_"), lit(None))))
    join_key = struct("entityid", "entityversion").alias("question")
    matches = spread_join(
        customers.withColumn("entityversion", lookup_version).select(
            *customers.columns, join_key
        ),
        warehouse["review_request"]
        .dropna(subset=["entityid"])
        .select("review_id", join_key),
        ["question"],
    )
    return matches.select("review_id", *customers.columns)


def except_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct customer history rows missing from the mirror, using null-safe equality."""
    warehouse = open_warehouse(spark, source)
    return find_new_rows(warehouse["entity_version"], warehouse["entity_mirror"])


def reconcile_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Find versions missing from statement history or ledger, or whose first load times differ."""
    warehouse = open_warehouse(spark, source)
    statement_loads, ledger_loads = (
        get_version_loads(warehouse[table]).dropna()
        for table in ("statement_version", "balance_line")
    )
    labels = ("only_statements", "only_ledger", "differs")
    differences = diff_by_key(
        statement_loads,
        ledger_loads,
        VERSION_KEYS,
        col(LOAD_TIME),
        combine=F.min,
        labels=labels,
    )
    return differences.withColumnsRenamed(
        {"left": "statement_loaded", "right": "ledger_loaded"}
    )
