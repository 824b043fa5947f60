"""Annotate each distinct text with the corpus-wide frequencies of its keys, such as shingles.

This is a count by key joined back to the texts. Exploding to one row per key and text would shuffle
many times the corpus size, so keys are shuffled as packed arrays. Texts are hash-partitioned into
blocks. Each block pre-aggregates its key counts and sends a four-byte fingerprint of each key to
the shard that owns it; the shard sums the counts and responds in request order. This limits skew:
a hot key reaches its shard once per block, and a heavily duplicated text reaches its block once
per input batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from ratedbooks.llm.arrays import RaggedArray, find_run_starts
from ratedbooks.llm.columns import doc_id, sha256, text_or_empty
from ratedbooks.sources.scratch import materialize

BLOCK_BYTES = 4 << 20

# Per-row overhead for the digest and counts, used when sizing blocks.
_ROW_BYTES = 64

_MAX_COUNT = np.iinfo(np.uint16).max

KeyExtractor = Callable[[pa.Array], RaggedArray]


@dataclass(frozen=True)
class TextBlock:
    """A block of distinct texts with their keys and key frequencies.

    ``texts`` has ``digest``, ``text``, the number of ``copies``, their minimum id ``first_id`` and
    a globally unique ``node`` id. ``counts`` holds each key's frequency across all distinct texts,
    capped at 65,535. Equal keys get equal counts. Below the cap, counts are never underestimated;
    they are overestimated for the few keys whose four-byte fingerprints collide within a shard.
    """

    texts: pa.Table
    keys: RaggedArray
    counts: RaggedArray


def build_document_listing(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` with the ``digest`` and size in ``bytes`` of its text."""
    text = text_or_empty()
    return materialize(
        docs.select(
            doc_id(), sha256(text).alias("digest"), octet_length(text).alias("bytes")
        )
    )


def map_counted_blocks(
    docs: DataFrame,
    listing: DataFrame,
    extract_keys: KeyExtractor,
    map_block: Callable[[TextBlock], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_block`` to each block of distinct texts. The block count does not affect results.

    ``listing`` is the output of :func:`build_document_listing` for ``docs``. ``extract_keys`` must
    return uniformly distributed unsigned 64-bit keys. It is called twice because recomputing the
    keys is cheaper than storing them.
    """
    total_bytes = listing.agg(F.sum(col("bytes") + _ROW_BYTES)).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(total_bytes / BLOCK_BYTES), parallelism)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _merge_duplicates(pa.table(batch)).to_batches(max_chunksize=1024)

    def process(rows: pa.Table, responses: pa.Table) -> pa.Table:
        texts = _merge_duplicates(rows)
        keys = extract_keys(texts["text"].combine_chunks())
        _, inverse = np.unique(
            _compute_shard_addresses(keys.values, n_blocks), return_inverse=True
        )
        counts = RaggedArray.unpack(
            responses.sort_by("shard")["counts"], np.uint16
        ).values[inverse]
        node_ids = texts["block"].to_numpy() << 32 | np.arange(len(texts))
        texts_with_ids = texts.append_column("node", [node_ids])
        return map_block(
            TextBlock(texts_with_ids, keys, RaggedArray(counts, keys.offsets))
        )

    rows = docs.select(
        sha256(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
        doc_id().alias("first_id"),
        lit(1).cast("long").alias("copies"),
    )
    blocks = rows.mapInArrow(deduplicate_batches, rows.schema).withColumn(
        "block", pmod(xxhash64("digest"), lit(n_blocks))
    )
    requests = blocks.groupBy("block").applyInArrow(
        lambda block: _build_count_requests(block, extract_keys, n_blocks),
        "shard long, block long, keys binary, counts binary",
    )
    responses = requests.groupBy("shard").applyInArrow(
        _build_count_responses, "shard long, block long, counts binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process, schema)
    )


def _merge_duplicates(rows: pa.Table) -> pa.Table:
    """Deduplicate and sort by digest, keeping the minimum id and summing ``copies``."""
    order = pc.sort_indices(
        rows, [("digest", "ascending"), ("first_id", "ascending")]
    ).to_numpy()
    starts = find_run_starts(rows["digest"].to_numpy()[order])
    copies = np.add.reduceat(rows["copies"].to_numpy()[order], starts)
    deduped = rows.take(order[starts])
    return deduped.set_column(deduped.column_names.index("copies"), "copies", [copies])


def _compute_shard_addresses(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Encode each key as its shard id (high 32 bits) and fingerprint (low 32 bits)."""
    return (keys >> 32) * np.uint64(n_shards) >> 32 << 32 | keys & 0xFFFFFFFF


def _build_count_requests(
    rows: pa.Table, extract_keys: KeyExtractor, n_shards: int
) -> pa.Table:
    keys = extract_keys(_merge_duplicates(rows)["text"].combine_chunks())
    addresses, counts = np.unique(
        _compute_shard_addresses(keys.values, n_shards), return_counts=True
    )
    shards = (addresses >> 32).astype(np.int64)
    starts = find_run_starts(shards)
    offsets = np.append(starts, len(shards))
    return pa.table(
        {
            "shard": shards[starts],
            "block": pa.repeat(rows["block"][0], len(starts)),
            "keys": RaggedArray(addresses, offsets).pack(np.uint32),
            "counts": _pack_counts(counts, offsets),
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    keys = RaggedArray.unpack(questions["keys"], np.uint32)
    _, inverse = np.unique(keys.values, return_inverse=True)
    totals = np.bincount(
        inverse, RaggedArray.unpack(questions["counts"], np.uint16).values
    )
    counts = _pack_counts(totals[inverse], keys.offsets)
    return questions.select(["shard", "block"]).append_column("counts", counts)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return RaggedArray(np.minimum(counts, _MAX_COUNT), offsets).pack(np.uint16)
