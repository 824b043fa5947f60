"""Ledger history: diffs between versions and point-in-time metrics for every rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from ratedbooks.functions.conditions import first_matching_label
from ratedbooks.functions.ids import parse_integer
from ratedbooks.operators.ordered import version_slice, with_previous
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans import ledger
from ratedbooks.plans.metrics import METRICS
from ratedbooks.plans.ratings import filter_eligible_ratings, explode_listed_statements
from ratedbooks.sources.scratch import materialize
from ratedbooks.sources.warehouse import Source, open_warehouse


def ledger_version_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return an audit trail of the accounts that each ledger version added, removed or changed."""
    history = open_warehouse(spark, source)["balance_line"]
    lines = ledger.parse_valid_lines(history, "versionid_", "accountid")
    postings = lines.select(*ledger.VERSION_KEYS, *ledger.POSTING_KEYS).distinct()
    # Deduplicate the version keys first so there are fewer ids to parse.
    raw_keys = (
        history.where(col("accountid").isNotNull())
        .select(*ledger.VERSION_KEYS)
        .distinct()
    )
    versions = raw_keys.withColumn(
        "financialid", parse_integer("financialid")
    ).distinct()
    transitions = materialize(
        _explode_version_transitions(
            versions.dropna(subset=["statementid", "versionid_"])
        )
    )
    is_new = col("versionid_") == col("new_version")
    old = col("old_amount")
    new = col("new_amount")
    change_type = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull()}, "changed"
    )
    return (
        postings.join(transitions, ledger.VERSION_KEYS)
        .groupBy(*ledger.STATEMENT_KEYS, "new_version", "previous_version", "accountid")
        .agg(
            F.sum(when(~is_new, col("amount"))).alias("old_amount"),
            F.sum(when(is_new, col("amount"))).alias("new_amount"),
        )
        .where(~old.eqNullSafe(new))
        .withColumnRenamed("new_version", "versionid_")
        .select(
            *ledger.VERSION_KEYS,
            "accountid",
            "previous_version",
            change_type.alias("change"),
            old,
            new,
        )
    )


def _explode_version_transitions(versions: DataFrame) -> DataFrame:
    """Emit two rows per transition, with ``versionid_`` set to the new and the previous version."""
    transitions = with_previous(
        versions,
        ledger.STATEMENT_KEYS,
        ["versionid_"],
        version_slice("versionid_"),
        ["versionid_"],
    )
    new = col("versionid_")
    previous = col("previous.versionid_")
    return transitions.where(previous.isNotNull()).select(
        *ledger.STATEMENT_KEYS,
        new.alias("new_version"),
        previous.alias("previous_version"),
        explode(array(new, previous)).alias("versionid_"),
    )


def metrics_at_every_rating(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Compute ledger metrics as of every eligible rating, for backtesting rating decisions."""
    warehouse = open_warehouse(spark, source)
    lines = warehouse["balance_line"]
    keys = ["entityid", "cutoff", *ledger.STATEMENT_KEYS]
    listed_statements = explode_listed_statements(
        filter_eligible_ratings(warehouse["rating_scenario"], params)
    )
    rated_statements = materialize(listed_statements.select(*keys).distinct())
    metrics = ledger.metrics_at_cutoffs(
        lines, materialize(ledger.pin_versions(lines, rated_statements))
    )
    metric_names = [metric.name for metric in METRICS]
    return rated_statements.join(metrics, ledger.STATEMENT_CUTOFF_KEYS).select(
        *keys, *metric_names
    )
