"""Statement history: latest snapshot, validity periods (SCD Type 2) and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from ratedbooks.functions.money import WIDE_MONEY_TYPE
from ratedbooks.operators.compare import diff_columns
from ratedbooks.operators.ordered import time_slice, with_previous
from ratedbooks.operators.ranking import get_latest_per_key
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.report import Report
from ratedbooks.plans.statements import get_latest_versions
from ratedbooks.sources.schemas import LOAD_TIME, MEASURES
from ratedbooks.sources.scratch import resolve_target
from ratedbooks.sources.tables import StoredTable
from ratedbooks.sources.warehouse import Source, open_warehouse


def latest_statement_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of every statement, rated or not, with all columns unchanged."""
    return get_latest_versions(open_warehouse(spark, source)["statement_version"])


def build_validity_periods(statements: DataFrame) -> DataFrame:
    """Return one row per record and load time, valid until the next load time (``valid_to``)."""
    load_keys = ["pkid_", LOAD_TIME]
    valid_statements = statements.dropna(subset=load_keys)
    # Compute next load times from the two key columns alone, so wide rows are shuffled only once.
    next_loads = with_previous(
        valid_statements.select(*load_keys).distinct(),
        ["pkid_"],
        [desc(LOAD_TIME)],
        time_slice(statements.sparkSession, LOAD_TIME),
        [LOAD_TIME],
    )
    valid_to = col(f"previous.{LOAD_TIME}")
    return (
        get_latest_per_key(valid_statements, load_keys, ["versionid_"])
        .join(next_loads, load_keys)
        .select(*statements.columns, valid_to.alias("valid_to"))
        .withColumn("is_current", col("valid_to").isNull())
    )


def statement_validity_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the SCD Type 2 table of statement versions, for point-in-time queries."""
    table = StoredTable(spark, resolve_target(spark, target, "statement-validity"))
    table.replace(
        build_validity_periods(open_warehouse(spark, source)["statement_version"])
    )
    return table.read()


def restated_after_rating(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return reported measures that were restated after the rating that used them."""
    report = Report.open(spark, source, params)
    current = get_latest_versions(report.warehouse["statement_version"]).select(
        "pkid_", col(LOAD_TIME).alias("restated_at"), struct(*MEASURES).alias("current")
    )
    joined = report.annual(MEASURES).join(current, "pkid_")
    column_pairs = {
        name: (
            col(name).cast(WIDE_MONEY_TYPE),
            col(f"current.{name}").cast(WIDE_MONEY_TYPE),
        )
        for name in MEASURES
    }
    statement_columns = ["entityid", "statementyear"]
    value_columns = ["rated_value", "current_value"]
    restated = diff_columns(
        joined.where(col("restated_at") > col("cutoff")),
        ["pkid_", *statement_columns, "restated_at"],
        column_pairs,
        ("measure", *value_columns),
    )
    return restated.select(
        "pkid_", "measure", *statement_columns, *value_columns, "restated_at"
    )
