"""As-of aggregation: aggregate each key's events before a given cutoff."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    greatest,
    lead,
    lit,
    when,
)

from ratedbooks.operators.ordered import time_slice

Aggregate = Callable[[Column | str], Column]

# Functions that merge two partial results of each aggregate; null means no events.
_COMBINE = {
    F.max: greatest,
    F.sum: lambda left, right: coalesce(left + right, left, right),
}


def aggregate_before(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    cutoff: str,
    time: str,
    aggregates: Mapping[str, Aggregate],
    slice_by: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Add to each probe row the aggregates of its key's events strictly before its cutoff.

    Use the maximum of ``struct(time, ...)`` for an as-of join, or a sum for a running total. A
    range join would pair each probe with every earlier event of its key, which is quadratic on a
    hot key. Instead, probes and events are unioned into one timeline per key, which is processed
    in parallel slices (see :mod:`ratedbooks.operators.ordered`).

    Args:
        probes: Rows with the keys, the ``cutoff`` column and any others. Deduplicate them first.
        events: Rows with the keys, the ``time`` column and the columns to aggregate. Pre-aggregate
            events with the same key and time. Events with a null time are ignored.
        keys: Join keys, compared with null-safe equality.
        aggregates: Maps event columns to ``F.sum`` or ``F.max``. The result is null without events.
        slice_by: Builds the slice expression from the name of the timeline's ordering column.
            Required unless that column is a timestamp.
    """
    slice_id = slice_by("_at") if slice_by else time_slice(probes.sparkSession, "_at")
    timeline_df = (
        probes.withColumns({"_at": col(cutoff), "_is_probe": lit(True)})
        .unionByName(
            events.where(col(time).isNotNull()).select(
                *keys,
                *aggregates,
                col(time).alias("_at"),
                lit(False).alias("_is_probe"),
            ),
            allowMissingColumns=True,
        )
        .withColumn("_slice", slice_id)
    )
    is_probe = col("_is_probe")
    is_first_probe = col("_asks")
    is_last_row = col("_tells")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_at", is_probe.desc())
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    # Compute running aggregates per slice. The last row (_tells) holds the slice's result, and the
    # first probe (_asks) will receive the aggregate of all earlier slices.
    partial_df = timeline_df.withColumns(
        {
            **{
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregates.items()
            },
            "_tells": lead("_is_probe").over(slice_window).isNull(),
            "_asks": is_probe & (count_if(is_probe).over(running_window) == 1),
        }
    ).where(is_probe | is_last_row)

    # Only those two rows per slice are shuffled to a single task per key.
    earlier_slices_window = (
        Window.partitionBy(*keys, when(~(is_first_probe | is_last_row), col("_slice")))
        .orderBy("_slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prefix_columns = {name: f"_carried_{name}" for name in aggregates}
    prefix_df = partial_df.withColumns(
        {
            prefix_columns[name]: agg_fn(when(is_last_row, col(name))).over(
                earlier_slices_window
            )
            for name, agg_fn in aggregates.items()
        }
    ).where(is_probe)

    # Propagate the prefix aggregates from the first probe to the other probes in its slice.
    fill_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(is_first_probe.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = prefix_df.withColumns(
        {name: first(name).over(fill_window) for name in prefix_columns.values()}
    )
    return filled_df.select(
        *probes.columns,
        *(
            _COMBINE[agg_fn](col(prefix_columns[name]), col(name)).alias(name)
            for name, agg_fn in aggregates.items()
        ),
    )
