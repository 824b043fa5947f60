"""Row-level and column-level DataFrame comparisons."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, inline, lit, struct, when

from ratedbooks.functions.conditions import first_matching_label


def diff_by_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    value: Column,
    *,
    combine: Callable[[str], Column] = F.max,
    labels: tuple[str, str, str] = ("only_left", "only_right", "differs"),
) -> DataFrame:
    """Return the keys that differ between two tables, with ``status``, ``left`` and ``right``.

    Uses a union and one aggregation instead of a full outer join, so null keys match and
    duplicate keys are partially aggregated before the shuffle rather than fanning out.

    Args:
        value: Expression to compare. Null means a missing side, so wrap nullable columns in a
            struct.
        combine: Aggregate function that reduces the rows of a duplicate key to one value.
        labels: Statuses for left-only keys, right-only keys and keys with differing values.
    """
    only_left, only_right, differs = labels
    union_df = left.select(*keys, value.alias("left")).unionByName(
        right.select(*keys, value.alias("right")), allowMissingColumns=True
    )
    agg_df = union_df.groupBy(*keys).agg(
        *(combine(side).alias(side) for side in ("left", "right"))
    )
    status = first_matching_label(
        {only_left: col("right").isNull(), only_right: col("left").isNull()}, differs
    )
    return agg_df.where(~col("left").eqNullSafe(col("right"))).withColumn(
        "status", status
    )


def flag_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of both inputs; ``is_new`` flags those not in ``existing_df``."""
    union_df = df.withColumn("is_new", lit(True)).union(
        existing_df.select(*df.columns, lit(False))
    )
    return union_df.groupBy(*df.columns).agg(bool_and("is_new").alias("is_new"))


def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``, treating nulls as equal.

    Equivalent to ``subtract``, but uses one aggregation: a single shuffle with map-side
    deduplication.
    """
    return flag_new_rows(df, existing_df).where("is_new").drop("is_new")


def diff_columns(
    df: DataFrame,
    id_columns: Sequence[Column | str],
    pairs: Mapping[str, tuple[Column, Column]],
    output_names: tuple[str, str, str],
) -> DataFrame:
    """Return one row per input row and labelled column pair whose values differ.

    The comparison is null-safe. The result has ``id_columns``, followed by the label and the two
    values, named by ``output_names``. All pairs must have the same data type.
    """
    label_name, left_name, right_name = output_names
    diffs = [
        when(
            ~left.eqNullSafe(right),
            struct(
                lit(label).alias(label_name),
                left.alias(left_name),
                right.alias(right_name),
            ),
        )
        for label, (left, right) in pairs.items()
    ]
    return df.select(*id_columns, inline(array(*diffs))).where(
        col(label_name).isNotNull()
    )
