"""Parameters for a report run."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date


@dataclass(frozen=True)
class RunParameters:
    """Settings that control which ratings a run covers and how its rows are labelled.

    Attributes:
        run_date: Last approval date to include.
        stamp: Value of the report's ``reference_date`` column; the run date as yyyyMMdd if None.
        migration_day: Date the warehouse was bulk loaded. Only later approvals are included.
        models: The rating models to report on.
        null_on_zero: Publish a ratio whose denominator is zero as null instead of 0.00.
    """

    run_date: date
    stamp: str | None = None
    migration_day: date = date(2021, 1, 5)
    models: tuple[str, ...] = ("FA_FIN",)
    null_on_zero: bool = False

    def describe(self) -> str:
        """Serialize to deterministic JSON, which is stored with a result to identify its run."""
        return json.dumps(asdict(self), default=str, sort_keys=True)

    def check_continues(self, stored_params: str | None) -> None:
        """Raise ValueError if the stored result being extended was built with other parameters."""
        if stored_params != self.describe():
            raise ValueError(
                f"The stored result is for {stored_params}, not for {self.describe()}"
            )


# Default run parameters for queries.
STANDARD_RUN = RunParameters(run_date=date(2022, 8, 5), stamp="20210930")
