"""Dealing the blocks of several sources to shards as a perfect shuffle would, from counts alone.

Shuffle all blocks and cut the row in two: the numbers of each source's blocks in the left half are
multivariate hypergeometric. Drawing those numbers, and doing the same within each half, gives every
shard exact quotas without any block being moved. Everything here is built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from ratedbooks.session import shuffle_partitions

# The nodes of the tree are spread over the cluster anew after this many levels.
_LEVELS_PER_STAGE = 8


def split_among_shards(root: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Share the array ``quotas`` of the one row of ``root`` among shards of equal size.

    Returns ``shard``, ``source_index``, ``first_block`` and ``n_blocks``. The ranges of a source
    are disjoint and add up to its quota, and shards differ by one block at most.
    """
    nodes = root.select(
        lit(0).alias("shard"),
        lit(shards).alias("width"),
        "quotas",
        transform("quotas", lambda quota: quota * 0).alias("firsts"),
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(shuffle_partitions(root.sparkSession), "shard")
    ranges = nodes.select(
        "shard", "firsts", posexplode("quotas").alias("source_index", "n_blocks")
    )
    return ranges.where(col("n_blocks") > 0).select(
        "shard",
        "source_index",
        get("firsts", "source_index").alias("first_block"),
        "n_blocks",
    )


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Halve each node, which stands for ``width`` shards from ``shard`` on."""
    half = floor(col("width") / 2).cast("int")
    total = aggregate(
        "quotas", lit(0).cast("long"), lambda so_far, quota: so_far + quota
    )

    def urn(blocks: Column, draws: Column, drawn: Column) -> Column:
        return struct(
            blocks.alias("blocks"), draws.alias("draws"), drawn.alias("drawn")
        )

    def draw_source(state: Column, quota: Column) -> Column:
        key = xxhash64(lit(seed), "shard", "width", size(state["drawn"]))
        return _evaluate_once(
            sample_hypergeometric(state["blocks"], quota, state["draws"], key),
            lambda count: urn(
                state["blocks"] - quota,
                state["draws"] - count,
                array_append(state["drawn"], count),
            ),
        )

    full = urn(total, floor(total * half / col("width")), array().cast("array<long>"))
    drawn = nodes.withColumn("left", aggregate("quotas", full, draw_source)["drawn"])

    def child(*values: Column) -> Column:
        return struct(
            *(value.alias(name) for value, name in zip(values, nodes.columns))
        )

    left = child(col("shard"), half, col("left"), col("firsts"))
    right = child(
        col("shard") + half,
        col("width") - half,
        zip_with("quotas", "left", lambda quota, taken: quota - taken),
        zip_with("firsts", "left", lambda first, taken: first + taken),
    )
    return drawn.select(inline(array(left, right))).where(col("width") > 0)


def sample_hypergeometric(
    total: Column, marked: Column, draws: Column, key: Column
) -> Column:
    """How many of ``draws`` items, taken from ``total`` without replacement, are ``marked``.

    Walks along the outcomes by the ratio of successive probabilities, and takes the one whose log
    probability plus Gumbel noise from ``key`` is greatest, which is an exact draw. It skips the far
    tails, which by Hoeffding's bound hold less than 1e-21.
    """
    mean = marked.cast("double") * draws / greatest(total, lit(1))
    reach = 5 * sqrt(least(marked, draws))
    lowest = greatest(lit(0), draws + marked - total, floor(mean - reach))
    highest = least(marked, draws, ceil(mean + reach))

    def walk(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def bid(score: Column, count: Column) -> Column:
        return struct(score.alias("score"), count.alias("count"))

    def step(state: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, count), 12) + 0.5) / 2.0**52
        offer = bid(state["log_weight"] - log(-log(uniform)), count)
        unmarked_left = total - marked - draws + count
        ratio = (marked - count) / (count + 1) * (draws - count) / (unmarked_left + 1)
        return walk(state["log_weight"] + log(ratio), greatest(state["best"], offer))

    start = walk(lit(0.0), bid(lit(float("-inf")), lowest))
    return aggregate(sequence(lowest, highest), start, step)["best"]["count"]


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``use`` mentions it."""
    return transform(array(value), use)[0]
