"""Top-N selection and deduplication per key.

Spark applies a rank limit in every map task before the shuffle (``WindowGroupLimit``), so only
the top rows of a hot key from each task are shuffled for the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct


def get_top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in a new ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= n)


def ordering_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Pack the non-key columns into a struct that sorts by ``order_by``, then by the rest."""
    return struct(
        *order_by, *(name for name in df.columns if name not in {*keys, *order_by})
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, ranking nulls last.

    Ties are broken by the remaining columns, descending, from left to right, so the result never
    depends on input order, partitioning or task retries. Null keys form one group.
    """
    packed_df = df.select(*keys, ordering_struct(df, keys, order_by).alias("_row"))
    latest_df = get_top_per_key(packed_df, keys, [desc("_row")], 1, "_rank")
    return latest_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
