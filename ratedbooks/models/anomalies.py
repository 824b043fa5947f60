"""Rank financial statements by anomaly score to prioritize manual review.

Each *signal* is a scale-invariant metric that is stable in valid statements. It is scored as a
robust z-score against the median of the statement's peer group. Signals fall into three categories,
each scored by its highest z-score, which compare the statement with its peers, its own prior year
and its ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    try_add,
    when,
)

from ratedbooks.functions.ids import parse_integer
from ratedbooks.models.features import share
from ratedbooks.models.peers import (
    PEER_FEATURES,
    fit_peer_centroids,
    nearest_centroid,
    peer_features,
)
from ratedbooks.operators.asof import aggregate_before
from ratedbooks.operators.joins import lookup_join
from ratedbooks.plans import ledger
from ratedbooks.plans.metrics import (
    INVENTORY,
    LONG_TERM_DEBT,
    PAYABLES,
    RECEIVABLES,
    TOTAL_DEBT,
)
from ratedbooks.plans.statements import (
    ANNUAL_MONTHS,
    prune_measures,
    get_latest_versions,
)
from ratedbooks.sources.scratch import materialize
from ratedbooks.sources.warehouse import Source, Warehouse, open_warehouse

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Scale floor: some signals are exactly zero in most statements, and deviations this small are never anomalous.
MIN_SCALE = 0.02

_MEASURES = [
    "totalassets",
    "totalliabilities",
    "totequityreserves",
    "salesrevenues",
    "ebitda",
    "netprofit",
    "longtermdebt",
]
_METRICS = [INVENTORY, RECEIVABLES, PAYABLES, TOTAL_DEBT, LONG_TERM_DEBT]
_BORROWER_YEAR_KEYS = ["borrower", "financialid", "statementyear"]


def build_signals() -> dict[str, dict[str, Column]]:
    """Return signal expressions by category and name; a signal is null if an input is missing."""
    assets = col("totalassets")
    liabilities = col("totalliabilities")
    return {
        "peer_score": {
            "asset_turnover": log(share("yearly_sales", assets)),
            "ebitda_margin": share("ebitda", "salesrevenues"),
            "return_on_assets": share("netprofit", assets),
            "liability_share": share(liabilities, assets),
            "balance_sheet_gap": share(
                assets - liabilities - col("totequityreserves"), assets
            ),
        },
        "history_score": {
            "asset_growth": log(share(assets, "prior_assets")),
            "sales_growth": log(share("yearly_sales", "prior_sales")),
        },
        "ledger_score": {
            "ledger_assets": share(col(INVENTORY.name) + col(RECEIVABLES.name), assets),
            "ledger_liabilities": share(
                col(TOTAL_DEBT.name) + col(PAYABLES.name), liabilities
            ),
            "long_term_debt_gap": share(
                col(LONG_TERM_DEBT.name) - col("longtermdebt"), assets
            ),
        },
    }


def statement_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score the latest version of every statement; ``anomaly_rank`` 1 is the most anomalous.

    A category's score is null if all its signals are null. ``anomaly_score`` sums ``log1p`` of the
    three category scores, so anomalies in several categories outrank a single extreme value.
    ``main_signal`` names the signal with the highest z-score.
    """
    categories = build_signals()
    signals = {
        name: signal
        for category in categories.values()
        for name, signal in category.items()
    }
    id_columns = ["pkid_", "entityid", *ledger.STATEMENT_KEYS, "statementyear"]
    signals_df = _with_context(open_warehouse(spark, source)).select(
        *id_columns,
        "peer_group",
        *(signal.alias(name) for name, signal in signals.items()),
    )
    signal_structs = [
        struct(col(name).alias("size"), lit(name).alias("name")) for name in signals
    ]
    top_signal = greatest(*signal_structs)
    total = sum(coalesce(log1p(category), lit(0.0)) for category in categories)
    scored = _robust_z_scores(materialize(signals_df), list(signals)).select(
        *id_columns,
        *(greatest(*names).alias(category) for category, names in categories.items()),
        when(top_signal["size"].isNotNull(), top_signal["name"]).alias("main_signal"),
    )
    return _with_rank(
        materialize(scored.withColumn("anomaly_score", F.round(total, 4)))
    )


def _with_context(warehouse: Warehouse) -> DataFrame:
    """Return the latest statements with their peer group, prior-year values and ledger metrics."""
    latest = get_latest_versions(
        prune_measures(warehouse["statement_version"], _MEASURES)
    )
    statements = materialize(
        latest.select(
            "pkid_",
            "entityid",
            parse_integer("entityid").alias("borrower"),
            parse_integer("financialid").alias("financialid"),
            "statementid",
            "versionid_",
            "statementyear",
            (share("salesrevenues", "statementmonths") * ANNUAL_MONTHS).alias(
                "yearly_sales"
            ),
            *(col(name).cast("double") for name in _MEASURES),
            *(feature.alias(name) for name, feature in peer_features().items()),
        )
    )
    centroids = fit_peer_centroids(statements.dropna(subset=list(PEER_FEATURES)))
    prior = (
        statements.withColumn("statementyear", try_add("statementyear", lit(1)))
        .groupBy(*_BORROWER_YEAR_KEYS)
        .agg(
            avg("totalassets").alias("prior_assets"),
            avg("yearly_sales").alias("prior_sales"),
        )
    )
    lines = ledger.filter_lines_by_version(warehouse["balance_line"], statements)
    ledger_totals = ledger.roll_up(lines, ledger.VERSION_KEYS, _METRICS).fillna(
        0, [m.name for m in _METRICS]
    )
    # Statements with a missing peer feature form their own peer group.
    with_peers = statements.withColumn(
        "peer_group", coalesce(nearest_centroid(centroids), lit(-1))
    )
    with_prior = lookup_join(with_peers, prior, _BORROWER_YEAR_KEYS, "left")
    return lookup_join(with_prior, ledger_totals, ledger.VERSION_KEYS, "left")


def _robust_z_scores(signals_df: DataFrame, names: list[str]) -> DataFrame:
    """Replace each signal with its absolute robust z-score, using the peer group's median and IQR."""
    quartiles = signals_df.groupBy("peer_group").agg(
        *(
            percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"{name}_norm")
            for name in names
        )
    )

    def z_score(name: str) -> Column:
        q1, median, q3 = (col(f"{name}_norm")[index] for index in range(3))
        scale = greatest((q3 - q1) / NORMAL_IQR, lit(MIN_SCALE))
        return F.abs(col(name) - median) / scale

    # Safe to broadcast: there is only one row per peer group.
    with_quartiles = signals_df.join(broadcast(quartiles), "peer_group")
    return with_quartiles.withColumns({name: z_score(name) for name in names})


def _with_rank(scored: DataFrame) -> DataFrame:
    """Add ``anomaly_rank`` (one plus the number of higher scores) without a single-partition sort."""
    score_counts = scored.groupBy("anomaly_score").agg(count("*").alias("statements"))
    score_counts = score_counts.withColumn("descending", -col("anomaly_score"))
    ranks = aggregate_before(
        score_counts,
        score_counts.withColumnRenamed("statements", "higher"),
        [],
        cutoff="descending",
        time="descending",
        aggregates={"higher": F.sum},
        slice_by=lambda column: floor(col(column) * 100),
    ).select("anomaly_score", (coalesce("higher", lit(0)) + 1).alias("anomaly_rank"))
    return scored.join(ranks, "anomaly_score").select(*scored.columns, "anomaly_rank")
