"""Split the ledger history into a working set needed for reporting and an archive of the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, some, when

from ratedbooks.functions.ids import parse_integer
from ratedbooks.operators.joins import join_null_safe
from ratedbooks.operators.ranking import get_latest_per_key
from ratedbooks.plans import ledger
from ratedbooks.plans.ratings import filter_approved_ratings, explode_listed_statements
from ratedbooks.session import tasks_sized_for
from ratedbooks.sources.schemas import LOAD_TIME
from ratedbooks.sources.scratch import materialize, scratch_scope, resolve_target
from ratedbooks.sources.tables import ROWS_DATASET, StoredTable
from ratedbooks.sources.warehouse import Source, Warehouse, open_warehouse

ARCHIVED = "archived"


class LedgerArchive:
    """All ledger history lines, unchanged and partitioned by their version's ``disposition``.

    A version is 'rated' if an approved rating used it, otherwise 'current' if it is the latest for
    its statement, otherwise 'archived'. The working set and archive are written in a single pass
    and commit, so together they always equal the full history.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.table = StoredTable(
            spark, target, partition_by={ROWS_DATASET: "disposition"}
        )

    def working(self) -> DataFrame:
        """Read the working set, which gives the same report as the full history on any run date."""
        return (
            self.table.read().where(col("disposition") != ARCHIVED).drop("disposition")
        )

    def archived(self) -> DataFrame:
        """Read the lines that are not in the working set."""
        return (
            self.table.read().where(col("disposition") == ARCHIVED).drop("disposition")
        )

    @scratch_scope()
    def rebuild(self, warehouse: Warehouse) -> None:
        """Rebuild the working set and archive without modifying the source ledger history."""
        with tasks_sized_for(warehouse["balance_line"]):
            self._split(warehouse)

    def _split(self, warehouse: Warehouse) -> None:
        lines = warehouse["balance_line"]
        loads = materialize(
            ledger.get_statement_loads(lines).dropna(subset=ledger.STATEMENT_KEYS)
        )
        rated_statements = explode_listed_statements(
            filter_approved_ratings(warehouse["rating_scenario"])
        )
        rated_versions = ledger.pin_versions_from_loads(
            loads, materialize(rated_statements.select(*ledger.STATEMENT_CUTOFF_KEYS))
        )
        current_versions = get_latest_per_key(
            loads, ledger.STATEMENT_KEYS, [LOAD_TIME, "versionid_"]
        )
        flagged_versions = rated_versions.select(
            *ledger.VERSION_KEYS, lit(True).alias("is_rated")
        ).union(current_versions.select(*ledger.VERSION_KEYS, lit(False)))
        disposition = (
            when(some("is_rated"), "rated").otherwise("current").alias("disposition")
        )
        working_versions = materialize(
            flagged_versions.groupBy(*ledger.VERSION_KEYS).agg(disposition)
        )

        classified_lines = join_null_safe(
            lines.withColumn("set_number", parse_integer("financialid")),
            working_versions.withColumnRenamed("financialid", "set_number"),
            ["set_number", "statementid", "versionid_"],
            "left",
        )
        self.table.replace(
            classified_lines.drop("set_number").fillna(ARCHIVED, "disposition")
        )


def archive_ledger_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split the ledger into a working set and an archive, and return line counts per version."""
    archive = LedgerArchive(spark, resolve_target(spark, target, "ledger-archive"))
    archive.rebuild(open_warehouse(spark, source))
    lines_by_version = ledger.parse_lines(archive.table.read()).groupBy(
        *ledger.VERSION_KEYS, "disposition"
    )
    return lines_by_version.agg(count("*").alias("line_count"))
