"""Order-dependent operations on groups that may be too large for one task.

A window partitioned by key sends a whole group to a single task. These operators instead split each
group into *slices*, contiguous ranges of its sort order, and process the slices in parallel. Only
the boundary rows are then shuffled to one task, to propagate values between slices. Any slicing
consistent with the sort order gives the same result; it only affects how the work is distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    hour,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    unix_date,
    when,
)

MINUTES_PER_DAY = 24 * 60


def time_slice(spark: SparkSession, time_column: str) -> Column:
    """Bucket timestamps into slices that narrow as the shuffle partition count grows.

    Slices span a day with 8 partitions, about an hour with 200 and a minute with 10,000. A large
    job can thus parallelize even a single-day bulk load, and a small one has few boundaries to merge.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    day = unix_date(col(time_column).cast("date")).cast("bigint")
    minute = day * MINUTES_PER_DAY + hour(time_column) * 60 + F.minute(time_column)
    return floor(minute / max(1, 8 * MINUTES_PER_DAY // num_partitions))


def version_slice(version_column: str) -> Column:
    """Bucket versions into slices of 4,096; a 32-bit counter yields at most about a million."""
    return shiftright(version_column, 12)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_by: Column | None,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``columns``, null for a group's first row.

    Args:
        keys: Grouping columns.
        order_by: Sort order within a group, without ties. Reverse it to get the following row.
        slice_by: Slice id expression. Each value must cover one contiguous range of the sort order.
            If None, rows are range-partitioned and sliced by position, which costs a shuffle but
            assumes nothing about their values.
    """
    if slice_by is None:
        sliced_df = _with_row_slices(df, keys, order_by)
    else:
        sliced_df = df.withColumn("_slice", slice_by)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    lagged_df = sliced_df.withColumn("_own", struct(*columns)).withColumns(
        {
            "previous": lag("_own").over(slice_window),
            "_followed": lead(lit(1)).over(slice_window),
        }
    )
    is_interior = col("previous").isNotNull() & col("_followed").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, is_interior, when(is_interior, col("_slice"))
    )
    boundary_lag = lag("_own").over(boundary_window.orderBy(*order_by))
    return lagged_df.select(
        *df.columns, coalesce("previous", boundary_lag).alias("previous")
    )


def _with_row_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a ``_slice`` id per 4,096 rows. Range bounds are computed once, so ids survive retries."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return sorted_df.withColumn("_slice", shiftright(monotonically_increasing_id(), 12))


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    slice_by: Column,
    value_columns: Sequence[str],
) -> DataFrame:
    """Run-length encode consecutive rows with equal ``value_columns``, treating nulls as equal.

    ``position`` orders each group and must be unique within it. Each run has the keys and values,
    its ``first`` and ``last`` position, its ``length`` in rows, and ``is_final`` if it ends the group.
    """
    runs = df.select(
        *keys,
        slice_by.alias("_part"),
        struct(*value_columns).alias("_values"),
        col(position).alias("first"),
        col(position).alias("last"),
        lit(1).alias("length"),
    )
    # Interior runs are complete after one pass. Boundary runs are merged again across slices.
    runs = _merge_runs(runs, keys, may_continue=lit(True))
    is_interior = (col("_run") > 1) & ~col("is_final")
    runs = runs.withColumn("_part", when(is_interior, col("_part")))
    runs = _merge_runs(runs, keys, may_continue=col("_run") == 1)
    is_final = col("is_final") & col("_part").isNull()
    return runs.select(
        *keys, "_values.*", "first", "last", "length", is_final.alias("is_final")
    )


def _merge_runs(
    runs: DataFrame, keys: Sequence[str], may_continue: Column
) -> DataFrame:
    """Merge adjacent runs with equal values within each ``_part``, and number the merged runs."""
    window = Window.partitionBy(*keys, "_part").orderBy("first")
    continues_run = may_continue & col("_values").eqNullSafe(
        lag("_values").over(window)
    )
    return (
        runs.withColumn("_starts", ~continues_run)
        .withColumn("_run", count_if("_starts").over(window))
        .groupBy(*keys, "_part", "_run", "_values")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
        .withColumn("is_final", lead("_run").over(window).isNull())
    )
