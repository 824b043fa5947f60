"""Build the report of each borrower's annual figures as of its latest approved rating."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_list, sort_array, struct

from ratedbooks.functions.ids import parse_integer
from ratedbooks.operators.joins import BloomFilter
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans import ledger, ratings, statements
from ratedbooks.plans.layouts import (
    COMPACT_COLUMNS,
    PUBLISHED_MEASURES,
    compact_column,
    published,
)
from ratedbooks.plans.metrics import ALL_METRICS, INVENTORY, METRICS, Metric
from ratedbooks.sources.scratch import materialize
from ratedbooks.sources.warehouse import Source, Warehouse, open_warehouse

REPORTED_MEASURES = tuple(PUBLISHED_MEASURES.values())
DETAIL_METRICS = tuple(metric for metric in ALL_METRICS if metric != INVENTORY)

_RUN_KEYS = ["run_date"]

# Spark auto-broadcasts a perimeter with this few rows, so a Bloom filter would save no shuffle.
SMALL_PERIMETER = 10_000


class Report:
    """The report pipeline over one warehouse, for one or more run dates.

    Rows include their ``run_date``. Additional run dates do not add table scans.
    A row that applies to several dates is shuffled once and then exploded to one row per date.
    Two narrow results that several steps reuse, :attr:`perimeter` and :attr:`pins`, are
    materialized on first access. Everything else is evaluated lazily.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        params: RunParameters = STANDARD_RUN,
        run_dates: Sequence[date] | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.params = params
        self.run_dates = run_dates or [params.run_date]
        self._is_shared = len(self.run_dates) > 1
        self._by = statements.SHARED_REPORT_KEYS if self._is_shared else _RUN_KEYS

    @classmethod
    def open(cls, spark: SparkSession, source: Source, params: RunParameters) -> Report:
        """Create a report for a single run date from a directory or warehouse."""
        return cls(open_warehouse(spark, source), params)

    @cached_property
    def ratings(self) -> DataFrame:
        """Each borrower's latest eligible rating."""
        scenarios = self.warehouse["rating_scenario"]
        return ratings.latest_ratings_by_date(scenarios, self.params, self.run_dates)

    @cached_property
    def perimeter(self) -> DataFrame:
        """The distinct statements listed by the selected ratings, with their cutoffs.

        A rating that is the latest on several run dates appears once, with the dates in ``reports``.
        """
        run_key = struct(*_RUN_KEYS)
        if len(self.run_dates) == 1:
            selected_ratings = self.ratings.withColumn("reports", array(run_key))
        else:
            grouped_ratings = self.ratings.groupBy(*ratings.RATING_COLUMNS)
            selected_ratings = grouped_ratings.agg(
                sort_array(collect_list(run_key)).alias("reports")
            )
        return materialize(
            ratings.explode_listed_statements(selected_ratings, keep=["reports"])
        )

    @cached_property
    def pins(self) -> DataFrame:
        """The as-of ledger version for each distinct statement and cutoff."""
        return materialize(
            ledger.pin_versions(self.warehouse["balance_line"], self.perimeter)
        )

    def metrics(self, metrics: Sequence[Metric] = METRICS) -> DataFrame:
        """Compute ledger metrics for each distinct statement and cutoff."""
        return ledger.metrics_at_cutoffs(self._lines, self.pins, metrics)

    def per_borrower(self, cutoff_results: DataFrame) -> DataFrame:
        """Join :attr:`pins` or :meth:`metrics` to borrowers on statement and cutoff."""
        return self.perimeter.join(cutoff_results, ledger.STATEMENT_CUTOFF_KEYS)

    def statements_as_of(
        self, measures: Sequence[str] = statements.CAPITAL_COLUMNS
    ) -> DataFrame:
        """Return every rated statement, of any period length, with at least the given measures."""
        versions = statements.prune_measures(self._versions, measures)
        return self._per_date(
            statements.get_versions_as_of(versions, self.perimeter, self._by)
        )

    def capital_changes(self) -> DataFrame:
        """Compute the change in share capital and premium since the previous statement."""
        return statements.capital_changes(self.statements_as_of(), _RUN_KEYS)

    def annual(self, measures: Sequence[str] = ()) -> DataFrame:
        """Return the report rows with rating and customer columns and at least the given measures.

        The period filter runs before the latest version is selected, so an older annual version
        takes precedence over a newer interim one.
        """
        return self._per_date(self._annual(measures))

    def figures(self, measures: Sequence[str], metrics: Sequence[Metric]) -> DataFrame:
        """Return the report rows with stored measures and ledger metrics (null without lines)."""
        return self._per_date(self._figures(measures, metrics))

    def facts(self, metrics: Sequence[Metric] = DETAIL_METRICS) -> DataFrame:
        """Return all values that the layouts publish, before rounding and zero-filling."""
        figures = self._figures(REPORTED_MEASURES, metrics)
        changes = self.capital_changes()
        if self._is_shared:
            return statements.explode_reports_with_capital_change(
                figures, changes, _RUN_KEYS
            )
        return statements.with_capital_change(figures, changes, _RUN_KEYS)

    def detail(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return any ``keep`` columns (e.g. ``run_date``, ``pkid_``), then the 48-column layout."""
        return self.facts().select(*keep, *published(self.params))

    def compact(self) -> DataFrame:
        """Return the 45-column layout, which deduplicates reloaded inventory lines."""
        columns = [
            compact_column(name, self.params).alias(name) for name in COMPACT_COLUMNS
        ]
        return self.facts(METRICS).select(*columns)

    @cached_property
    def _lines(self) -> DataFrame:
        return self._sifted("balance_line", self.pins, ledger.VERSION_KEYS)

    @cached_property
    def _versions(self) -> DataFrame:
        return self._sifted("statement_version", self.perimeter, ledger.STATEMENT_KEYS)

    @cached_property
    def _is_small(self) -> bool:
        return self.perimeter.count() <= SMALL_PERIMETER

    def _sifted(
        self, table: str, build_side: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Prefilter a table with a Bloom filter on ``build_side`` to reduce the join's shuffle."""
        if self._is_small:
            return self.warehouse[table]
        probe_keys = [
            parse_integer(name) if name == "financialid" else col(name) for name in keys
        ]
        return BloomFilter(build_side, keys).sift(self.warehouse[table], probe_keys)

    def _annual(self, measures: Sequence[str]) -> DataFrame:
        versions = statements.prune_measures(self._versions, measures)
        customers = self.warehouse["entity_version"]
        return statements.get_rated_versions(
            statements.filter_annual(versions), self.perimeter, customers, self._by
        )

    def _figures(self, measures: Sequence[str], metrics: Sequence[Metric]) -> DataFrame:
        cutoff_metrics = self.metrics(metrics)
        return self._annual(measures).join(
            cutoff_metrics, ledger.STATEMENT_CUTOFF_KEYS, "left"
        )

    def _per_date(self, df: DataFrame) -> DataFrame:
        return statements.explode_reports(df) if self._is_shared else df
