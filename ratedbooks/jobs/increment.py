"""Incrementally update a stored detail report with newly loaded rows.

Rows are recomputed per borrower, since a statement's capital change depends on adjacent statements.
Borrowers are not fully independent either: the report is deduplicated by record ID, so borrowers
whose statements share an ID affect each other. An update therefore propagates to those borrowers,
but only by one hop.

Each step first filters its source to the relevant IDs, so only those rows are shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ratedbooks.functions.context import financial_set
from ratedbooks.functions.ids import parse_integer
from ratedbooks.operators.joins import broadcast_if_small, join_null_safe, lookup_join
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.ledger import STATEMENT_KEYS, get_statement_loads
from ratedbooks.plans.ratings import filter_eligible_ratings
from ratedbooks.plans.report import Report
from ratedbooks.plans.statements import prune_measures, get_versions_as_of
from ratedbooks.sources.schemas import HISTORY_FEEDS, LOAD_TIME
from ratedbooks.sources.scratch import materialize, scratch_scope, resolve_target
from ratedbooks.sources.tables import StoredTable
from ratedbooks.sources.warehouse import Source, Warehouse, open_warehouse

# Load time at which the standard run's increment starts (inclusive).
DEFAULT_INCREMENT_START = datetime(2022, 7, 1)


def split_by_load_time(
    warehouse: Warehouse, since: datetime
) -> tuple[Warehouse, Warehouse]:
    """Split the history tables into a baseline and an increment loaded at or after ``since``."""
    is_new = col(LOAD_TIME) >= lit(since.isoformat()).cast("timestamp_ntz")
    is_old = col(LOAD_TIME).isNull() | ~is_new
    baseline, increment = (
        warehouse.with_tables(
            **{table: warehouse[table].where(predicate) for table in HISTORY_FEEDS}
        )
        for predicate in (is_old, is_new)
    )
    return baseline, increment


def find_affected_borrowers(
    warehouse: Warehouse, increment: Warehouse, params: RunParameters
) -> DataFrame:
    """Find borrowers with a new eligible rating, or new rows as of the selected rating's cutoff."""
    borrower_id = parse_integer("entityid").alias("borrower")
    new_statements = prune_measures(increment["statement_version"])
    first_loads = materialize(
        get_statement_loads(increment["balance_line"])
        .groupBy(*STATEMENT_KEYS)
        .agg(F.min(LOAD_TIME).alias("first_load"))
    )
    financial_ids = _materialize_ids(first_loads.select("financialid"))
    eligible_ratings = filter_eligible_ratings(warehouse["rating_scenario"], params)
    matched_ratings = filter_by_ids(
        eligible_ratings, financial_set(col("financialcontext")), financial_ids
    )
    candidate_ids = _materialize_ids(
        matched_ratings.select(borrower_id).union(new_statements.select(borrower_id))
    )
    candidate_ratings = filter_by_ids(
        warehouse["rating_scenario"], borrower_id, candidate_ids
    )
    rated_statements = Report(
        warehouse.with_tables(rating_scenario=candidate_ratings), params
    ).perimeter

    rating_changes = filter_eligible_ratings(increment["rating_scenario"], params)
    statement_changes = get_versions_as_of(new_statements, rated_statements)
    ledger_changes = lookup_join(rated_statements, first_loads, STATEMENT_KEYS).where(
        col("first_load") < col("cutoff")
    )
    affected_ids = rating_changes.select(borrower_id).union(
        statement_changes.select(borrower_id)
    )
    return _materialize_ids(affected_ids.union(ledger_changes.select(borrower_id)))


def apply_increment(
    table: StoredTable,
    warehouse: Warehouse,
    increment: Warehouse,
    params: RunParameters = STANDARD_RUN,
) -> DataFrame:
    """Insert, update and delete the stored detail report rows affected by the increment.

    Returns the integer IDs of the borrowers whose rows were replaced.

    Args:
        warehouse: The full source tables, including the increment.
        increment: The new ratings, statement versions and ledger lines. The update is idempotent,
            so repeated or overlapping increments are safe.
        params: The stored report's run parameters. A different run date requires a full run.
    """
    metadata = table.notes()
    params.check_continues(metadata.get("run"))
    borrower_id = parse_integer("entityid").alias("borrower")
    records = warehouse["statement_version"].select(borrower_id, "pkid_")
    affected_ids = _add_borrowers_sharing_records(
        find_affected_borrowers(warehouse, increment, params), records
    )
    # Deduplication needs every borrower sharing a record ID, even those not being rewritten.
    required_ids = _add_borrowers_sharing_records(affected_ids, records)

    filtered_tables = {
        name: filter_by_ids(warehouse[name], borrower_id, required_ids)
        for name in ("rating_scenario", "statement_version", "entity_version")
    }
    eligible_ratings = filter_eligible_ratings(warehouse["rating_scenario"], params)
    affected_ratings = filter_by_ids(eligible_ratings, borrower_id, affected_ids)
    financial_ids = _materialize_ids(
        affected_ratings.select(financial_set(col("financialcontext")))
    )
    # A plain cast is a cheap prefilter that drops no valid ID; the report validates the few matches.
    lines = filter_by_ids(
        warehouse["balance_line"], col("financialid").try_cast("bigint"), financial_ids
    )
    report = Report(
        warehouse.with_tables(balance_line=materialize(lines), **filtered_tables),
        params,
    )
    stale_keys = (
        filter_by_ids(table.read(), borrower_id, affected_ids)
        .select("entityid")
        .distinct()
    )
    table.upsert(
        filter_by_ids(report.detail(), borrower_id, affected_ids), stale_keys, metadata
    )
    return affected_ids


def filter_by_ids(df: DataFrame, key: Column, ids: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is in ``ids``, a single-column DataFrame of distinct values."""
    return lookup_join(
        df.withColumn("_id", key), ids.toDF("_id"), ["_id"], "left_semi"
    ).drop("_id")


@scratch_scope()
def upsert_report_increment(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    params: RunParameters = STANDARD_RUN,
    since: datetime = DEFAULT_INCREMENT_START,
) -> DataFrame:
    """Apply rows loaded at or after ``since`` to the stored detail report and return the result.

    If the report does not exist yet, it is first built from the rows loaded before ``since``.
    """
    warehouse = open_warehouse(spark, source)
    baseline, increment = split_by_load_time(warehouse, since)
    table = StoredTable(spark, resolve_target(spark, target, "report-detail"))
    if not table.exists():
        table.replace(Report(baseline, params).detail(), {"run": params.describe()})
    apply_increment(table, warehouse, increment, params)
    return table.read()


def _add_borrowers_sharing_records(
    borrower_ids: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the given borrowers plus any others that share a statement record ID with them."""
    record_ids = (
        filter_by_ids(records, col("borrower"), borrower_ids).select("pkid_").distinct()
    )
    matched_records = join_null_safe(
        records, broadcast_if_small(materialize(record_ids)), ["pkid_"], "left_semi"
    )
    return _materialize_ids(borrower_ids.union(matched_records.select("borrower")))


def _materialize_ids(ids: DataFrame) -> DataFrame:
    """Materialize a single column's distinct non-null values, with a broadcast hint if small."""
    return broadcast_if_small(materialize(ids.toDF("id").dropna().distinct()))
