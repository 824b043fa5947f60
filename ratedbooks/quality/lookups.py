"""Batch lookups of borrowers, statements and metrics, driven by request tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from ratedbooks.functions.conditions import first_matching_label
from ratedbooks.functions.ids import build_versioned_key
from ratedbooks.operators.asof import aggregate_before
from ratedbooks.operators.joins import (
    broadcast_if_small,
    lookup_join,
    semi_join,
    spread_join,
)
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.ledger import (
    POSTING_KEYS,
    STATEMENT_KEYS,
    STATEMENT_CUTOFF_KEYS,
    parse_lines,
)
from ratedbooks.plans.metrics import METRICS
from ratedbooks.plans.ratings import RATED_STATEMENT_KEYS
from ratedbooks.plans.report import Report
from ratedbooks.plans.statements import (
    CUSTOMER_ID_COLUMNS,
    prune_measures,
    get_rated_versions,
)
from ratedbooks.sources.schemas import LOAD_TIME
from ratedbooks.sources.scratch import materialize, materialize_result
from ratedbooks.sources.tables import read_stored
from ratedbooks.sources.warehouse import Source, open_warehouse

_REQUEST_KEYS = ["entityid", "statementid"]
_STATEMENT_METRIC_KEYS = [*STATEMENT_KEYS, "metric"]


def audit_entity_statements(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Return all rated statements, including interim ones, for borrowers selected for review."""
    report = Report.open(spark, source, params)
    warehouse = report.warehouse
    rated_versions = get_rated_versions(
        prune_measures(warehouse["statement_version"]),
        semi_join(report.perimeter, warehouse["review_request"], ["entityid"]),
        warehouse["entity_version"],
    )
    period_cols = ["statementyear", "statementmonths", "statementdatekey_"]
    rating_cols = [
        "approveddate",
        "cutoff",
        "entityversion",
        "customer_entityid",
        *CUSTOMER_ID_COLUMNS,
    ]
    return rated_versions.select(
        "pkid_",
        *RATED_STATEMENT_KEYS,
        "versionid_",
        *period_cols,
        "analyst",
        LOAD_TIME,
        *rating_cols,
    )


def match_requests(detail: DataFrame, requests: DataFrame) -> DataFrame:
    """Join requests to detail rows on borrower and, if given, version and publish date.

    Each detail row is exploded into up to four lookup keys, one per combination of optional
    filters. Making the filters part of the join key avoids generating pairs that a post-join
    filter would discard. ``detail`` is read twice and should be materialized.
    """

    def build_lookup_key(version: Column, publish_date: Column) -> Column:
        return struct(
            "entityid", version.alias("version"), publish_date.alias("day")
        ).alias("question")

    null_string = lit(None).cast("string")
    lookup_keys = [
        build_lookup_key(version, publish_date)
        for version in (null_string, col("entityid2"))
        for publish_date in (null_string, col("publish_date"))
    ]
    keyed_detail = detail.withColumn(
        "question", explode(array_distinct(array(*lookup_keys)))
    )
    version = when(
        col("entityversion").isNotNull(),
        build_versioned_key("entityid", "entityversion"),
    )
    keyed_requests = requests.dropna(subset=["entityid"]).select(
        "review_id", build_lookup_key(version, col("publish_date"))
    )
    return spread_join(keyed_detail, keyed_requests, ["question"]).select(
        "review_id", *detail.columns
    )


def lookup_report_rows(
    spark: SparkSession,
    source: Source,
    params: RunParameters = STANDARD_RUN,
    report: str | None = None,
) -> DataFrame:
    """Look up the detail report rows for all manual review requests in one batch.

    If ``report`` gives the name or folder of a stored report, only it and the requests are read.
    """
    warehouse = open_warehouse(spark, source)
    if report:
        detail = read_stored(spark, report)
    else:
        detail = materialize_result(spark, Report(warehouse, params).detail)
    return match_requests(detail, warehouse["review_request"])


def lookup_statement_metrics(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Look up requested ledger metrics of rated statements, with a status explaining any miss."""
    report = Report.open(spark, source, params)
    requests = report.warehouse["metric_request"]
    metric_names = [metric.name for metric in METRICS]
    amount = coalesce(
        *(when(col("metric") == name, col(name)) for name in metric_names)
    )
    status = first_matching_label(
        {
            "unknown_metric": ~col("metric").isin(metric_names).eqNullSafe(True),
            "no_statement": col("financialid").isNull(),
            "no_lines": col("amount").isNull(),
        },
        "found",
    )
    return (
        requests.join(report.per_borrower(report.metrics()), _REQUEST_KEYS, "left")
        .withColumn("amount", amount)
        .select(*requests.columns, "financialid", status.alias("status"), "amount")
    )


def trace_metric_lines(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Count the raw ledger lines on each requested metric's accounts by outcome.

    A line is late-arriving, from another version, counted, or dropped as a duplicate. Requests are
    deduplicated first, so each statement, cutoff and metric is traced only once.
    """
    report = Report.open(spark, source, params)
    warehouse = report.warehouse
    account_map = broadcast_if_small(warehouse["account_map"])
    join_keys = [*STATEMENT_CUTOFF_KEYS, "metric"]
    requests = materialize(
        warehouse["metric_request"]
        .join(account_map, "metric", "left_semi")
        .join(report.per_borrower(report.pins), _REQUEST_KEYS)
        .select("request_id", *join_keys, "versionid_")
    )
    mapped_lines = parse_lines(warehouse["balance_line"].join(account_map, "accountid"))
    lines = semi_join(mapped_lines, requests, _STATEMENT_METRIC_KEYS)
    counts = _count_lines(
        requests.drop("request_id").distinct(), materialize(_count_lines_by_load(lines))
    )
    total, before_cutoff, in_version, counted = (
        coalesce(name, lit(0)) for name in ("total", "in_time", "lines", "new_postings")
    )
    return requests.join(counts, join_keys).select(
        "request_id",
        total.alias("total_lines"),
        (total - before_cutoff).alias("late_lines"),
        (before_cutoff - in_version).alias("other_version_lines"),
        counted.alias("counted_lines"),
        (in_version - counted).alias("collapsed_lines"),
    )


def compare_raw_lines(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Compare each requested metric's raw lines between the ledger history and the latest ledger.

    Each distinct line has its row count in both tables and a flag for whether the rating used it.
    """
    report = Report.open(spark, source, params)
    warehouse = report.warehouse
    pins = report.pins.select(
        *STATEMENT_CUTOFF_KEYS, col("versionid_").alias("pinned_version")
    )
    requests = warehouse["metric_request"].select(*_REQUEST_KEYS, "metric").distinct()
    rated_requests = requests.join(
        report.perimeter.select(*RATED_STATEMENT_KEYS, "cutoff"), _REQUEST_KEYS
    )
    resolved_requests = materialize(
        lookup_join(rated_requests, pins, STATEMENT_CUTOFF_KEYS, "left")
    )

    history, latest = (
        warehouse[table].withColumn("is_history", lit(table == "balance_line"))
        for table in ("balance_line", "balance_latest")
    )
    mapped_lines = history.union(latest).join(
        broadcast_if_small(warehouse["account_map"]), "accountid"
    )
    line_cols = [
        "accountid",
        "versionid_",
        "originrounding",
        "originbalance",
        LOAD_TIME,
        "amount",
    ]
    lines = materialize(
        semi_join(parse_lines(mapped_lines), resolved_requests, _STATEMENT_METRIC_KEYS)
        .groupBy(*_STATEMENT_METRIC_KEYS, *line_cols)
        .agg(
            count_if("is_history").alias("history_copies"),
            count_if(~col("is_history")).alias("latest_copies"),
        )
    )
    is_pinned = (
        (col("history_copies") > 0)
        & (col("versionid_") == col("pinned_version"))
        & (col(LOAD_TIME) < col("cutoff"))
    )
    return spread_join(resolved_requests, lines, _STATEMENT_METRIC_KEYS).select(
        *requests.columns,
        "financialid",
        *line_cols,
        "history_copies",
        "latest_copies",
        is_pinned.eqNullSafe(True).alias("pinned"),
    )


def _count_lines_by_load(lines: DataFrame) -> DataFrame:
    """Count ``lines`` and first-seen postings (``new_postings``) per metric, version and load."""
    version_keys = [*_STATEMENT_METRIC_KEYS, "versionid_"]
    # Grouping sets aggregate by load and by posting in one pass, saving a scan of the ledger.
    group_counts = (
        lines.withColumn("load", col(LOAD_TIME))
        .groupingSets(
            [[*version_keys, "load"], [*version_keys, *POSTING_KEYS]],
            *version_keys,
            "load",
            *POSTING_KEYS,
        )
        .agg(F.min(LOAD_TIME).alias(LOAD_TIME), count("*").alias("size"))
    )
    is_posting = col("accountid").isNotNull()
    return group_counts.groupBy(*version_keys, LOAD_TIME).agg(
        F.sum(when(~is_posting, col("size"))).alias("lines"),
        count_if(is_posting).alias("new_postings"),
    )


def _count_lines(requests: DataFrame, load_counts: DataFrame) -> DataFrame:
    """Add line counts to each request: total, before cutoff, and before cutoff in its version."""
    asof_kwargs = {"cutoff": "cutoff", "time": LOAD_TIME}
    before_cutoff = aggregate_before(
        requests,
        load_counts.groupBy(*_STATEMENT_METRIC_KEYS, LOAD_TIME).agg(
            F.sum("lines").alias("in_time")
        ),
        _STATEMENT_METRIC_KEYS,
        aggregates={"in_time": F.sum},
        **asof_kwargs,
    )
    in_version = aggregate_before(
        before_cutoff,
        load_counts.dropna(subset=["versionid_"]),
        [*_STATEMENT_METRIC_KEYS, "versionid_"],
        aggregates={"lines": F.sum, "new_postings": F.sum},
        **asof_kwargs,
    )
    totals = load_counts.groupBy(*_STATEMENT_METRIC_KEYS).agg(
        F.sum("lines").alias("total")
    )
    return lookup_join(in_version, totals, _STATEMENT_METRIC_KEYS, "left")
