"""Aggregate by key and join the totals back to rows that each have hundreds or thousands of keys.

As in :mod:`ratedbooks.llm.census`, rows are hash-partitioned into blocks and keys are shuffled in
packed arrays. Each block pre-aggregates its values, so a hot key reaches its shard once per block.
This module compares all 64 bits of each key and takes the merge function from the caller.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from ratedbooks.llm.arrays import RaggedArray, lengths_to_offsets, find_run_starts

# Target number of keys per block and per shard.
KEYS_PER_BLOCK = 1 << 18

LOWEST, HIGHEST = -(2**63), 2**63 - 1

_PAYLOAD_SCHEMA = "shard long, block long, size long, packed binary"

MergeFunction = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


class Entries(NamedTuple):
    """Each row's uniformly distributed signed ``keys``, with ``values`` of shape (2, n_keys)."""

    keys: RaggedArray
    values: np.ndarray


def least_by_first(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Return each group's minimum first value and the maximum second value paired with it."""
    first = np.full(n_groups, HIGHEST)
    second = np.full(n_groups, LOWEST)
    np.minimum.at(first, groups, values[0])
    np.maximum.at(
        second, groups, np.where(values[0] == first[groups], values[1], LOWEST)
    )
    return np.stack([first, second])


def greatest_each(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Return each group's maximum first and second values, computed independently."""
    maxima = np.full((2, n_groups), LOWEST)
    for max_row, value_row in zip(maxima, values):
        np.maximum.at(max_row, groups, value_row)
    return maxima


def map_with_totals(
    df: DataFrame,
    partition_col: str,
    n_keys: float,
    get_entries: Callable[[pa.Table], Entries],
    merge: MergeFunction,
    finalize: Callable[[pa.Table, Entries], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finalize`` to each block of rows and its entries, with values merged globally by key.

    Rows are hash-partitioned by ``partition_col`` into enough blocks for about ``n_keys`` keys in
    total; the block count does not affect results. ``get_entries`` is called twice per block.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_keys / KEYS_PER_BLOCK), parallelism)

    def aggregate_block(block: pa.Table) -> pa.Table:
        keys, values = get_entries(block)
        unique_keys, groups = _factorize_keys(keys.values)
        shards = ((unique_keys >> 32) + 2**31) * n_blocks >> 32
        starts = find_run_starts(shards)
        sizes = np.diff(starts, append=len(shards))
        matrix = np.vstack([unique_keys, merge(values, groups, len(unique_keys))])
        routing_cols = {
            "shard": shards[starts],
            "block": pa.repeat(block["block"][0], len(starts)),
        }
        return pa.table(routing_cols | {"size": sizes, "packed": _pack(matrix, sizes)})

    def aggregate_shard(partials: pa.Table) -> pa.Table:
        matrix = _unpack(partials, 3)
        unique_keys, groups = _factorize_keys(matrix[0])
        totals = merge(matrix[1:], groups, len(unique_keys)).take(groups, axis=1)
        packed = _pack(totals, partials["size"].to_numpy())
        return partials.drop_columns("packed").append_column("packed", packed)

    def finalize_block(block: pa.Table, shard_totals: pa.Table) -> pa.Table:
        keys = get_entries(block).keys
        totals = _unpack(shard_totals.sort_by("shard"), 2)
        return finalize(
            block, Entries(keys, totals.take(_factorize_keys(keys.values)[1], axis=1))
        )

    partitioned = df.withColumn("block", pmod(xxhash64(partition_col), lit(n_blocks)))
    partials = partitioned.groupBy("block").applyInArrow(
        aggregate_block, _PAYLOAD_SCHEMA
    )
    shard_totals = partials.groupBy("shard").applyInArrow(
        aggregate_shard, _PAYLOAD_SCHEMA
    )
    return (
        partitioned.groupBy("block")
        .cogroup(shard_totals.groupBy("block"))
        .applyInArrow(finalize_block, schema)
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_inverse=True)


def _pack(matrix: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compress an int64 matrix in column chunks, byte-shuffled so small values compress well."""
    planes = matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1)
    chunks = (
        planes[..., offset : offset + size].tobytes()
        for offset, size in zip(lengths_to_offsets(sizes), sizes)
    )
    return pa.array(
        [pa.compress(chunk, "zstd", asbytes=True) for chunk in chunks], pa.binary()
    )


def _unpack(payloads: pa.Table, n_rows: int) -> np.ndarray:
    sizes = payloads["size"].to_pylist()
    matrix = np.empty((n_rows, sum(sizes)), np.int64)
    planes = np.empty((n_rows, 8, sum(sizes)), np.uint8)
    for offset, size, packed in zip(
        lengths_to_offsets(sizes), sizes, payloads["packed"].to_pylist()
    ):
        chunk = pa.decompress(packed, n_rows * 8 * size, "zstd")
        planes[..., offset : offset + size] = np.frombuffer(chunk, np.uint8).reshape(
            n_rows, 8, size
        )
    for byte in range(8):
        matrix.view(np.uint8)[:, byte::8] = planes[:, byte]
    return matrix
