"""Validate the report sources and load them into typed tables, quarantining invalid rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ratedbooks.functions.conditions import all_of, first_matching_label
from ratedbooks.functions.dates import date_key_to_string
from ratedbooks.functions.ids import INTEGER_IDS, parse_integer, has_invalid_id
from ratedbooks.functions.money import has_known_unit
from ratedbooks.sources.schemas import LOAD_TIME, REPORT_SOURCES
from ratedbooks.sources.scratch import resolve_target
from ratedbooks.sources.tables import StoredTable
from ratedbooks.sources.warehouse import Source, open_warehouse

ACCEPTED = "accepted"

KEY_COLUMNS = ("pkid_", "statementid", "versionid_", "accountid")


def outcome(columns: list[str]) -> Column:
    """Return a row's first failed check, or 'accepted'. Checks skip columns the table lacks."""
    error_conditions = {"bad_id": has_invalid_id(columns)}
    if key_cols := [name for name in KEY_COLUMNS if name in columns]:
        error_conditions["missing_key"] = ~all_of(
            col(name).isNotNull() for name in key_cols
        )
    if LOAD_TIME in columns:
        error_conditions["no_load_time"] = col(LOAD_TIME).isNull()
    if "statementdatekey_" in columns:
        date_key = col("statementdatekey_")
        error_conditions["bad_date"] = (
            date_key.isNotNull() & date_key_to_string(date_key).isNull()
        )
    if "originrounding" in columns:
        error_conditions["bad_unit"] = ~has_known_unit(col("originrounding"))
    return first_matching_label(error_conditions, ACCEPTED)


def load_source(df: DataFrame, table: StoredTable) -> DataFrame:
    """Overwrite ``table`` with the accepted rows and its ``quarantine`` with the rejected rows.

    Adds the integer ids ``entityid_int`` and ``financialid_int`` to accepted rows, and ``outcome``
    to rejected rows. Returns the number of rows written per outcome.
    """
    validated = df.withColumn("outcome", outcome(df.columns))
    is_accepted = col("outcome") == ACCEPTED
    int_cols = {
        f"{name}_int": parse_integer(name) for name in INTEGER_IDS if name in df.columns
    }
    table.replace(
        validated.where(is_accepted).drop("outcome").withColumns(int_cols),
        quarantine=validated.where(~is_accepted),
    )
    accepted = table.read().select(lit(ACCEPTED).alias("outcome"))
    outcomes = accepted.union(table.read("quarantine").select("outcome"))
    return outcomes.groupBy("outcome").agg(count("*").alias("row_count"))


def load_and_validate_sources(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the four sources under ``target`` and return row counts by source and outcome."""
    warehouse = open_warehouse(spark, source)
    target = resolve_target(spark, target, "validated-sources")
    # Opening a table validates its files, so open all four first to fail before any write.
    tables = {name: warehouse[name] for name in REPORT_SOURCES}
    counts = []
    for name, df in tables.items():
        source_counts = load_source(df, StoredTable(spark, f"{target}/{name}"))
        counts.append(
            source_counts.select(lit(name).alias("source"), "outcome", "row_count")
        )
    return reduce(DataFrame.union, counts)
