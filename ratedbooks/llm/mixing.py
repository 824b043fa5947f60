"""Mixing sources to target weights, into shards that each look like the whole mix.

Only built-in expressions are used. Each source's documents are permuted afresh for every epoch and
laid end to end; that stream is cut into blocks of equal size until the target is reached. A
splitting tree gives each shard disjoint ranges of those blocks, and a shard is shuffled on its own.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from ratedbooks.llm.columns import wrap_in_struct, row_hash
from ratedbooks.llm.lineup import add_cumulative_offsets
from ratedbooks.llm.splitting_tree import split_among_shards
from ratedbooks.operators.joins import broadcast_if_small, join_null_safe
from ratedbooks.session import shuffle_partitions
from ratedbooks.sources.scratch import materialize

# The table of sources is broadcast, and each node of the splitting tree has an entry per source.
MAX_SOURCES = 100_000

DRAW_COLUMNS = ("epoch", "taken", "shard", "position")

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixtureConfig:
    """What to mix. Sizes are in the unit of the rows' size, such as words.

    ``weights`` maps sources to weights, with 0 for those it leaves out; a sequence is instead dealt
    to the sources in code point order, null last, and repeats. The mix is ``volume`` times as large
    as the input. A source gives at most ``max_epochs`` times its size, and what it cannot give is
    shared among the others by weight. The document that crosses a source's target counts only up
    to it, unless ``whole_documents`` rounds it in or out. A shard has at most
    ``blocks_per_shard`` blocks, and in a small mix about as many as there are shards.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 3
    whole_documents: bool = False
    block_size: int = 4096
    blocks_per_shard: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0:
            raise ValueError(
                "A recipe needs weights, and neither they nor volume may be negative"
            )
        if min(self.max_epochs, self.block_size, self.blocks_per_shard) < 1:
            raise ValueError(
                "max_epochs, block_size and blocks_per_shard must be positive"
            )


@dataclass(frozen=True)
class Mixture:
    """``sources`` has ``source``, ``source_size`` and ``target``; for ``rows`` see :func:`mix`."""

    sources: DataFrame
    rows: DataFrame


def mix(
    docs: DataFrame, size: Column, recipe: MixtureConfig, identity: Sequence[str] = ()
) -> Mixture:
    """Draw rows of ``docs`` until each ``source`` has reached its target.

    The mixture has a row per draw, with all input columns, the ``epoch`` (from 0), how much of its
    size is ``taken``, its ``shard`` and its ``position`` there; columns of those names are
    replaced. The draws depend only on the seed and the ``identity`` columns, by default all. A null
    source is a source of its own. Repeated rows count as so many documents. Rows of null or zero
    size are never drawn, and no rows give no rows. Over :data:`MAX_SOURCES` sources are refused.
    """
    docs = docs.drop(*DRAW_COLUMNS)
    rows = wrap_in_struct(
        docs,
        source=col("source").cast("string"),
        weight=greatest(size.cast("long"), lit(0)),
        lot=row_hash(docs.select(*identity) if identity else docs, recipe.seed),
    )
    outline = materialize(rows.drop("row"))
    sizes = materialize(
        outline.groupBy("source").agg(F.sum("weight").alias("source_size"))
    )
    if sizes.count() > MAX_SOURCES:
        raise ValueError(f"Group the sources into at most {MAX_SOURCES}")
    sources = materialize(_allocate_targets(sizes, recipe))

    streams = _explode_epochs(rows, sources), _explode_epochs(outline, sources)
    still_due = col("quota") - col("epoch") * col("source_size")
    draws = _assign_blocks(
        add_cumulative_offsets(*streams, ["source_index", "epoch"], still_due), recipe
    )
    dealt = draws.join(
        _assign_blocks_to_shards(sources, recipe), ["source_index", "block"]
    )
    shuffled = Window.partitionBy("shard").orderBy(
        xxhash64("lot"), "source_index", "start"
    )
    mixed = dealt.select(
        "row.*",
        "epoch",
        "taken",
        "shard",
        (row_number().over(shuffled) - 1).alias("position"),
    )
    return Mixture(sources.select("source", "source_size", "target"), mixed)


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return get(lit([float(w) for w in weights]), col("source_index") % len(weights))
    named = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    table = map_from_arrays(
        lit(list(named)).cast("array<string>"),
        lit(list(named.values())).cast("array<double>"),
    )
    of_named = coalesce(try_element_at(table, col("source")), lit(0.0))
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(of_named)


def _allocate_targets(sizes: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Fill the sources like vessels: each gets its weight times one level, or all it can give.

    Sources run dry in the order of their limit over their weight. Supposing that those before one
    have run dry gives a level that is never too high, and is right for the first that has not.
    """
    by_name = Window.orderBy(asc_nulls_last("source"))
    weighted = sizes.withColumn(
        "source_index", row_number().over(by_name) - 1
    ).withColumns(
        {
            "share": _source_weight(recipe.weights),
            "limit": col("source_size") * recipe.max_epochs,
        }
    )
    everything = Window.partitionBy()
    drying = Window.orderBy(
        try_divide("limit", "share").asc_nulls_last(), "source_index"
    )
    given_before = F.sum("limit").over(drying) - col("limit")
    shares_left = F.sum("share").over(drying.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * float(recipe.volume)
    levels = weighted.withColumn(
        "level", try_divide(wanted - given_before, shares_left)
    )
    level = coalesce(F.max("level").over(everything), lit(0.0))
    targets = levels.withColumn("target", least(level * col("share"), "limit"))
    return targets.select(
        "source",
        "source_index",
        "source_size",
        "target",
        F.round("target").cast("long").alias("quota"),
    )


def _explode_epochs(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """A copy of each row for every epoch that its source begins, with that epoch's ``lot``."""
    known = join_null_safe(rows, broadcast(sources.where(col("quota") > 0)), ["source"])
    last_epoch = ceil(col("quota") / col("source_size")).cast("int") - 1
    epochs = when(col("weight") > 0, sequence(lit(0), last_epoch))
    return known.withColumn("epoch", explode(epochs)).withColumn(
        "lot", xxhash64("lot", "epoch")
    )


def _assign_blocks(lined_up: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Add how much of each row is ``taken``, and the ``block`` in which it begins."""
    rows = lined_up.withColumn(
        "start", col("epoch") * col("source_size") + col("start")
    )
    room = col("quota") - col("start")
    size = col("weight")
    taken = (
        when(2 * room >= size, size) if recipe.whole_documents else least(room, size)
    )
    block = floor(col("start") / recipe.block_size)
    return rows.withColumns({"taken": taken, "block": block}).where(col("taken") > 0)


def _assign_blocks_to_shards(sources: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """The ``shard`` of every ``block`` of every source."""
    quota = struct(
        "source_index", ceil(col("quota") / recipe.block_size).alias("blocks")
    )
    root = sources.agg(sort_array(collect_list(quota))["blocks"].alias("quotas"))
    total = sum(root.first()["quotas"])
    shards = max(1, math.isqrt(total), math.ceil(total / recipe.blocks_per_shard))
    ranges = split_among_shards(root, shards, recipe.seed)
    spread = ranges.repartition(min(shards, shuffle_partitions(sources.sparkSession)))
    blocks = sequence("first_block", col("first_block") + col("n_blocks") - 1)
    table = spread.select("source_index", explode(blocks).alias("block"), "shard")
    return broadcast_if_small(materialize(table))
