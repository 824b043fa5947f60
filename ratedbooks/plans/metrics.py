"""Ledger metric definitions and their account codes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class Metric:
    """A signed sum of ledger accounts.

    Lines are deduplicated by account and amount, so reloads are not double-counted. With
    ``per_load``, they are only deduplicated within each load.
    """

    name: str
    added: tuple[str, ...]
    subtracted: tuple[str, ...] = ()
    per_load: bool = False

    def contribution(self) -> Column:
        """Return a line's signed amount for this metric.

        Other accounts yield null, so the sum is null when no lines match.
        """
        account = col("accountid")
        amount = col("amount")
        added = when(account.isin(*self.added), amount)
        return (
            added.when(account.isin(*self.subtracted), -amount)
            if self.subtracted
            else added
        )


# The bank's chart of accounts, grouped by metric. 1650 is the allowance for
# doubtful accounts.
INVENTORY = Metric("inventory", ("1520", "1521", "1522", "1523"))
RECEIVABLES = Metric(
    "nettradereceivables", ("1640", "1641", "1642", "1643", "1646"), ("1650",)
)
LONG_TERM_DEBT = Metric(
    "longtermbankingdebt", ("2100", "2110", "2115", "2120", "2130", "2150")
)
SHORT_TERM_DEBT = Metric(
    "shorttermbankingdebt",
    ("2400", "2410", "2415", "2420", "2430", "2440", "2450", "2460", "2470"),
)
PAYABLES = Metric("tradepayables", ("2680", "2685", "2686", "2687"))
INTEREST = Metric("interestexpense", ("3400",))
DIVIDENDS = Metric("balancedividendspayable", ("5950", "5960"))

TOTAL_DEBT = Metric("totalbankingdebt", LONG_TERM_DEBT.added + SHORT_TERM_DEBT.added)
INVENTORY_PER_LOAD = replace(INVENTORY, name="inventory_per_load", per_load=True)

METRICS = (
    INVENTORY,
    RECEIVABLES,
    PAYABLES,
    TOTAL_DEBT,
    SHORT_TERM_DEBT,
    LONG_TERM_DEBT,
    DIVIDENDS,
    INTEREST,
)

# Covers both report variants, which count reloaded inventory lines differently.
ALL_METRICS = (*METRICS, INVENTORY_PER_LOAD)


def get_metric_accounts(metrics: Iterable[Metric]) -> list[str]:
    """Return the sorted, distinct account codes used by the metrics."""
    return sorted(
        {code for metric in metrics for code in metric.added + metric.subtracted}
    )
