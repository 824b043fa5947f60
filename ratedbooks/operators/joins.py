"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from ratedbooks.functions.conditions import all_of
from ratedbooks.session import shuffle_partitions
from ratedbooks.sources.scratch import materialize

BROADCAST_ROW_LIMIT = 100_000

# Target number of rows per salt bucket for a hot key in a many-to-many join.
STRIP_ROWS = 256

# Bloom filters are broadcast, so cap their size in 64-bit words. Must be a power of two.
BLOOM_FILTER_WORDS = 1 << 19


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named keys using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    predicates = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), all_of(predicates), how
    )
    return joined_df.drop(*right_aliases.values())


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join that stays parallel when ``df`` is skewed on the join key.

    An ordinary join shares its shuffle with an adjacent aggregation on the same keys, which stops
    adaptive query execution (AQE) from splitting skewed partitions. Null-safe keys hash
    differently, so this join gets its own shuffle, which AQE can split. Null keys still never match.
    """
    return join_null_safe(df, table.dropna(subset=list(keys)), keys, how)


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``other_df``, tolerating skew on both sides."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Count a narrow lookup table and add a broadcast hint if it has at most ``limit`` rows."""
    return broadcast(df) if df.count() <= limit else df


class BloomFilter:
    """A Bloom filter over the keys of a materialized table, to drop rows before a join's shuffle.

    It has no false negatives but allows some false positives, so the join is still needed.
    Its size is bounded; if there are enough keys to saturate it, filtering is skipped.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        count = table.count()
        self._types = [table.schema[name].dataType for name in keys]
        self._size = min(1 << (count // 4).bit_length(), BLOOM_FILTER_WORDS)
        self._words = None
        if count <= 32 * BLOOM_FILTER_WORDS:
            word_index, mask = self._place(xxhash64(*keys))
            words = table.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits")
            )
            self._words = materialize(words)

    def sift(self, df: DataFrame, keys: Sequence[Column]) -> DataFrame:
        """Filter ``df`` to the rows whose ``keys`` may be in the table."""
        if self._words is None:
            return df
        cast_keys = [key.cast(data_type) for key, data_type in zip(keys, self._types)]
        hashed_df = df.withColumn("_hash", xxhash64(*cast_keys))
        word_index, mask = self._place(col("_hash"))
        might_contain = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return hashed_df.join(broadcast(self._words), might_contain).select(*df.columns)

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        """Return a hash's word index and the mask of its two bits in that word."""
        one = lit(1).cast("long")
        first_bit, second_bit = (
            call_function(
                "shiftleft",
                one,
                shiftright(key_hash, offset).bitwiseAND(63).cast("int"),
            )
            for offset in (52, 58)
        )
        return key_hash.bitwiseAND(self._size - 1), first_bit.bitwiseOR(second_bit)


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to distribute their output across tasks.

    AQE detects skew by input size, so it misses keys with few input rows but a large fan-out.
    This join first counts the row pairs per key, which costs an extra scan of both sides. Both
    sides of a hot key are then split into salt buckets, and each bucket pair gets its own salted
    key. Salts are derived from row content, so task retries are deterministic. Null keys never
    match, and non-key column names must differ between the sides.
    """
    left, right = left.dropna(subset=list(keys)), right.dropna(subset=list(keys))
    num_partitions = shuffle_partitions(left.sparkSession)
    salt_counts = materialize(
        _plan_hot_key_salting(left, right, keys, most_strips=4 * num_partitions)
    )
    if salt_counts.isEmpty():
        return join_null_safe(left, right, keys, condition=condition)

    salt_counts = broadcast_if_small(salt_counts)

    def add_salted_key(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts_df = lookup_join(df, salt_counts, keys, "left").fillna(
            1, [side, other_side]
        )
        salted_df = with_counts_df.withColumn(
            side, pmod(xxhash64(*df.columns), col(side))
        )
        replicated_df = salted_df.withColumn(
            other_side, explode(sequence(lit(0), col(other_side) - 1))
        )
        salted_key = struct(*keys, "_left", "_right")
        keyed_df = replicated_df.select(
            *df.columns, salted_key.alias(side), F.hash(salted_key).alias("_hash")
        )
        # An explicit partition count prevents AQE from coalescing the small partitions.
        return keyed_df.repartition(num_partitions, "_hash")

    salted_right = add_salted_key(right, "_right", "_left").drop(*keys)
    # An equality predicate would become a second join key and trigger another shuffle.
    salted_keys_match = col("_left").between(col("_right"), col("_right"))
    joined_df = (
        add_salted_key(left, "_left", "_right")
        .join(salted_right, "_hash")
        .where(salted_keys_match)
    )
    matched_df = joined_df if condition is None else joined_df.where(condition)
    return matched_df.select(
        *left.columns, *(name for name in right.columns if name not in keys)
    )


def _plan_hot_key_salting(
    left: DataFrame, right: DataFrame, keys: Sequence[str], most_strips: int
) -> DataFrame:
    """Return the keys whose fan-out requires salting, with the salt bucket count for each side."""
    union_df = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    key_counts = union_df.groupBy(*keys).agg(
        count_if("_is_left").alias("_left"), count_if(~col("_is_left")).alias("_right")
    )
    hot_keys = key_counts.where(
        col("_left").cast("double") * col("_right") > STRIP_ROWS**2
    )
    return hot_keys.withColumns(
        {
            side: least(ceil(col(side) / STRIP_ROWS), lit(most_strips))
            for side in ("_left", "_right")
        }
    )
