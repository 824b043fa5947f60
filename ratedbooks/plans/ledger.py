"""Point-in-time aggregation of ledger lines into metrics.

The ledger is by far the largest table and can be heavily skewed towards one financial set that many
borrowers share. Lines are therefore never joined directly to borrowers. They are pre-aggregated to
one row per load, and an as-of aggregation over those rows gives the result at each distinct cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, explode, lit, struct, when

from ratedbooks.functions.conditions import all_of
from ratedbooks.functions.ids import parse_integer
from ratedbooks.functions.money import WIDE_MONEY_TYPE, scale_amount
from ratedbooks.operators.asof import aggregate_before
from ratedbooks.operators.joins import lookup_join, semi_join, spread_join
from ratedbooks.operators.ranking import get_latest_per_key
from ratedbooks.plans.metrics import METRICS, Metric, get_metric_accounts
from ratedbooks.sources.schemas import LOAD_TIME
from ratedbooks.sources.scratch import materialize

STATEMENT_KEYS = ["financialid", "statementid"]
VERSION_KEYS = [*STATEMENT_KEYS, "versionid_"]
STATEMENT_CUTOFF_KEYS = [*STATEMENT_KEYS, "cutoff"]

# A *posting* is a distinct (account, amount) pair. Roll-ups deduplicate on these keys.
POSTING_KEYS = ["accountid", "amount"]


def line_amount() -> Column:
    """Return a line's balance scaled to currency units."""
    return scale_amount(col("originbalance"), col("originrounding"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``financialid`` as an integer (null if malformed) and add the scaled ``amount``."""
    return lines.withColumns(
        {"financialid": parse_integer("financialid"), "amount": line_amount()}
    )


def is_valid_line(*required: str) -> Column:
    """Check that a raw line has valid statement keys and no nulls in the ``required`` columns."""
    has_required = all_of(col(name).isNotNull() for name in (*required, "statementid"))
    return has_required & parse_integer("financialid").isNotNull()


def parse_valid_lines(lines: DataFrame, *required: str) -> DataFrame:
    """Filter lines with :func:`is_valid_line` and parse them."""
    # The filter already validates the id, so a plain cast avoids a second regex match per line.
    parsed_columns = {
        "financialid": col("financialid").try_cast("bigint"),
        "amount": line_amount(),
    }
    return lines.where(is_valid_line(*required)).withColumns(parsed_columns)


def filter_metric_accounts(
    lines: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Keep the lines whose account is used by at least one of the metrics."""
    return lines.where(col("accountid").isin(get_metric_accounts(metrics)))


def get_version_loads(lines: DataFrame) -> DataFrame:
    """Return the load times of each statement version, across all accounts.

    Ids are parsed after deduplication, which is far cheaper. The trade-off is that a load appears
    once for each string representation of its id, and that malformed ids remain as null.
    """
    loads = (
        lines.where(col(LOAD_TIME).isNotNull())
        .select(*VERSION_KEYS, LOAD_TIME)
        .distinct()
    )
    return loads.withColumn("financialid", parse_integer("financialid"))


def get_statement_loads(lines: DataFrame) -> DataFrame:
    """Like :func:`get_version_loads`, but keep the highest version per statement and load time."""
    timestamped_lines = lines.where(col(LOAD_TIME).isNotNull())
    loads = timestamped_lines.groupBy(*STATEMENT_KEYS, LOAD_TIME).agg(
        F.max("versionid_").alias("versionid_")
    )
    return loads.withColumn("financialid", parse_integer("financialid"))


def get_current_versions(loads: DataFrame) -> DataFrame:
    """Return each statement's latest load, breaking ties by highest version."""
    return get_latest_per_key(
        loads.dropna(subset=VERSION_KEYS), STATEMENT_KEYS, [LOAD_TIME, "versionid_"]
    )


def pin_versions(lines: DataFrame, perimeter: DataFrame) -> DataFrame:
    """Return ``versionid_`` and ``loaded_at`` of the latest load strictly before each cutoff.

    This is not necessarily the highest version; the version number only breaks ties. The result has
    one row (a *pin*) per distinct statement and cutoff in the perimeter that has an earlier line.
    """
    return pin_versions_from_loads(get_statement_loads(lines), perimeter)


def pin_versions_from_loads(loads: DataFrame, perimeter: DataFrame) -> DataFrame:
    """Compute :func:`pin_versions` from :func:`get_statement_loads`, filtering before the sort."""
    visible_loads = _filter_before_last_cutoff(loads, perimeter, STATEMENT_KEYS)
    pinned = aggregate_before(
        perimeter.select(*STATEMENT_CUTOFF_KEYS).dropna().distinct(),
        visible_loads.withColumn("load", struct(LOAD_TIME, "versionid_")),
        STATEMENT_KEYS,
        cutoff="cutoff",
        time=LOAD_TIME,
        aggregates={"load": F.max},
    )
    return pinned.where(col("load").isNotNull()).select(
        *STATEMENT_CUTOFF_KEYS,
        "load.versionid_",
        col(f"load.{LOAD_TIME}").alias("loaded_at"),
    )


def filter_lines_by_version(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the parsed lines that belong to one of the given statement versions."""
    return semi_join(parse_lines(lines), versions, VERSION_KEYS)


def get_pinned_lines(lines: DataFrame, pins: DataFrame) -> DataFrame:
    """Return each pinned version's distinct parsed lines that were loaded before its cutoff."""
    # Deduplicate before the join so that duplicates do not fan out across pins.
    distinct_lines = materialize(
        _filter_before_last_cutoff(parse_lines(lines), pins, VERSION_KEYS).distinct()
    )
    joined = spread_join(
        distinct_lines, pins, VERSION_KEYS, col(LOAD_TIME) < col("cutoff")
    )
    return joined.select(
        *VERSION_KEYS, *(name for name in joined.columns if name not in VERSION_KEYS)
    )


def roll_up(
    lines: DataFrame, keys: Sequence[str], metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Aggregate parsed lines by key into one column per metric, null if the metric has no lines."""
    return _sum_metrics(_deduplicate_postings(lines, keys, metrics), keys, metrics)


def metrics_at_cutoffs(
    lines: DataFrame, pins: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Compute the metrics over each pinned version's lines loaded before the cutoff.

    A version can arrive in several loads, so its metrics are running totals of per-load increments.
    A pin whose version has no metric lines yet yields no row, with no fallback to older versions.
    ``pins`` is read twice and should be materialized.
    """
    visible_lines = _filter_before_last_cutoff(
        parse_lines(filter_metric_accounts(lines, metrics)), pins, VERSION_KEYS
    )
    load_increments = _sum_metrics(
        _deduplicate_postings(visible_lines, VERSION_KEYS, metrics),
        [*VERSION_KEYS, LOAD_TIME],
        metrics,
    )
    metric_names = [metric.name for metric in metrics]
    totals = aggregate_before(
        pins.select(*VERSION_KEYS, "cutoff"),
        load_increments,
        VERSION_KEYS,
        cutoff="cutoff",
        time=LOAD_TIME,
        aggregates=dict.fromkeys(metric_names, F.sum),
    )
    return totals.dropna(how="all", subset=metric_names).select(
        *STATEMENT_CUTOFF_KEYS, *metric_names
    )


def roll_up_by_map(
    lines: DataFrame, account_map: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``total`` and the ``accounts`` count per key and metric in ``account_map``."""
    mapped_lines = lines.join(account_map, "accountid", "left_semi")
    postings = (
        mapped_lines.select(*keys, *POSTING_KEYS)
        .distinct()
        .join(account_map, "accountid")
    )
    return postings.groupBy(*keys, "metric").agg(
        F.sum(col("factor") * col("amount")).cast(WIDE_MONEY_TYPE).alias("total"),
        count_distinct("accountid").alias("accounts"),
    )


def _filter_before_last_cutoff(
    df: DataFrame, cutoffs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows loaded before their key's latest cutoff, using a many-to-one join."""
    last_cutoffs = cutoffs.groupBy(*keys).agg(F.max("cutoff").alias("last_cutoff"))
    filtered = lookup_join(df, last_cutoffs, keys).where(
        col(LOAD_TIME) < col("last_cutoff")
    )
    return filtered.drop("last_cutoff")


def _deduplicate_postings(
    lines: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Deduplicate postings per key, keeping the first load (or every load if ``per_load``)."""
    account = col("accountid")
    is_counted_once = account.isin(
        get_metric_accounts(m for m in metrics if not m.per_load)
    )
    is_counted_per_load = account.isin(
        get_metric_accounts(m for m in metrics if m.per_load)
    )
    per_load_flags = when(is_counted_once & is_counted_per_load, lit([False, True]))
    load_key = when(col("per_load"), col(LOAD_TIME))
    return (
        filter_metric_accounts(lines, metrics)
        .withColumn(
            "per_load", explode(per_load_flags.otherwise(array(is_counted_per_load)))
        )
        .groupBy(*keys, *POSTING_KEYS, "per_load", load_key.alias("load"))
        .agg(F.min(LOAD_TIME).alias(LOAD_TIME))
    )


def _sum_metrics(
    postings: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    return postings.groupBy(*keys).agg(
        *(
            F.sum(when(col("per_load") == m.per_load, m.contribution())).alias(m.name)
            for m in metrics
        )
    )
