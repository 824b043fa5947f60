"""Cumulative sums in pseudo-random order that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from ratedbooks.session import shuffle_partitions


def add_cumulative_offsets(
    df: DataFrame,
    weights_df: DataFrame,
    group_cols: Sequence[str],
    offset_limit: Column | None = None,
) -> DataFrame:
    """Add ``start``: the total ``weight`` of the rows in the same group with a lower ``lot``.

    The sort key ``lot`` is a uniformly distributed long, so its high bits split each group into
    equal range buckets. A window partition holds one bucket, or a group's bucket totals, but never
    a whole group. The totals come from ``weights_df``, a narrow projection of ``df``, so that wide
    rows are read and shuffled only once. The result does not depend on the number of buckets.

    Group columns must not be null. With ``offset_limit``, only rows whose ``start`` is below it are
    returned, and later buckets are pruned before sorting.
    """
    bucket_bits = (4 * shuffle_partitions(df.sparkSession)).bit_length()
    bucket = shiftright("lot", 64 - bucket_bits)

    def sum_preceding_weights(window: WindowSpec) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("weight").over(cumulative_window) - col("weight")

    totals_df = weights_df.groupBy(*group_cols, bucket.alias("slice")).agg(
        F.sum("weight").alias("weight")
    )
    bucket_offset = sum_preceding_weights(
        Window.partitionBy(*group_cols).orderBy("slice")
    )
    offsets_df = totals_df.select(*group_cols, "slice", bucket_offset.alias("start"))
    offset_in_bucket = sum_preceding_weights(
        Window.partitionBy(*group_cols, "slice").orderBy("lot", "weight")
    )
    within_limit = lit(True) if offset_limit is None else col("start") < offset_limit
    joined_df = (
        df.withColumn("slice", bucket)
        .join(offsets_df, [*group_cols, "slice"])
        .where(within_limit)
    )
    return (
        joined_df.withColumn("start", col("start") + offset_in_bucket)
        .where(within_limit)
        .drop("slice")
    )
