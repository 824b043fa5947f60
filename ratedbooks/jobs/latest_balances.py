"""Keep a stored copy of the "latest" ledger in sync with the ledger history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratedbooks.plans import ledger
from ratedbooks.sources.schemas import LOAD_TIME
from ratedbooks.sources.scratch import materialize, scratch_scope, resolve_target
from ratedbooks.sources.tables import StoredTable
from ratedbooks.sources.warehouse import Source, open_warehouse


@scratch_scope()
def merge_history(table: StoredTable, history: DataFrame) -> None:
    """Upsert the current version's lines from the history for each missing or stale statement.

    A statement is skipped if it has a line loaded at or after that version's last load time. This
    preserves manual edits and makes the merge idempotent.
    """
    stored_loads = (
        table.read()
        .groupBy(*ledger.STATEMENT_KEYS)
        .agg(F.max(LOAD_TIME).alias("stored_at"))
    )
    is_stale = col("stored_at").isNull() | (col("stored_at") < col(LOAD_TIME))
    current_versions = ledger.get_current_versions(ledger.get_statement_loads(history))
    versions_to_upsert = materialize(
        current_versions.join(stored_loads, ledger.STATEMENT_KEYS, "left").where(
            is_stale
        )
    )
    lines = ledger.filter_lines_by_version(
        history.where(col(LOAD_TIME).isNotNull()), versions_to_upsert
    )
    table.upsert(
        lines.select(*history.columns).distinct(),
        versions_to_upsert.select(*ledger.STATEMENT_KEYS),
    )


def merge_latest_balances(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the ledger history into the table at ``target``, and return all its lines.

    A new target is initialized from the source's latest ledger. The source is never modified.
    """
    warehouse = open_warehouse(spark, source)
    table = StoredTable(spark, resolve_target(spark, target, "latest-balances"))
    if not table.exists():
        table.replace(
            ledger.parse_valid_lines(warehouse["balance_latest"]).drop("amount")
        )
    merge_history(table, warehouse["balance_line"])
    return table.read()
