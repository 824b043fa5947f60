"""Batch sequences by length, using bucket boundaries that minimize padding."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    transform,
    when,
)
from tokenizers import Tokenizer

from ratedbooks.llm.arrays import lengths_to_offsets
from ratedbooks.llm.columns import (
    wrap_in_struct,
    doc_id,
    row_hash,
    split_keeping_whitespace,
    text_or_empty,
    word_count,
)
from ratedbooks.llm.lineup import add_cumulative_offsets
from ratedbooks.llm.words import chunk_batches
from ratedbooks.sources import files
from ratedbooks.sources.scratch import materialize

MAX_LENGTH = 2048

PLACEMENT_COLUMNS = ("bucket", "padded_length", "batch_id", "slot")


def chunk_by_words(docs: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Split documents into chunks of at most ``max_length`` words.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``n_tokens`` and ``text``. Concatenating
    a document's chunks reproduces its text. Null or blank text yields one chunk with no tokens.
    """
    with_size = docs.select(
        doc_id(),
        text_or_empty().alias("text"),
        word_count(text_or_empty()).alias("size"),
    )
    with_words = with_size.withColumn(
        "words", when(col("size") > max_length, split_keeping_whitespace(col("text")))
    )
    word_chunks = transform(
        sequence(lit(1), size("words"), lit(max_length)),
        lambda start: array_join(F.slice("words", start, max_length), ""),
    )
    chunks = when(isnull("words"), array("text")).otherwise(word_chunks)
    rows = with_words.select(
        "doc_id", "size", posexplode_outer(chunks).alias("piece", "text")
    )
    n_tokens = least(col("size") - col("piece") * max_length, lit(max_length))
    return rows.select("doc_id", "piece", n_tokens.alias("n_tokens"), "text")


def chunk_by_tokens(
    docs: DataFrame, tokenizer_path: str, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize and chunk documents like :func:`chunk_by_words`, with ``token_ids`` instead of text.

    ``tokenizer_path`` points to a JSON file in the ``tokenizers`` library format. The result is
    materialized so that no text is tokenized twice.
    """
    tokenizer_json = files.read_text(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in chunk_batches(batches):
            texts = batch["text"].to_pylist()
            chunks = [
                [
                    ids[start : start + max_length]
                    for start in range(0, len(ids) or 1, max_length)
                ]
                for ids in (
                    tokenizer.encode(text, add_special_tokens=False).ids
                    for text in texts
                )
            ]
            column = pa.array(chunks, pa.list_(pa.list_(pa.int32())))
            yield pa.record_batch({"doc_id": batch["doc_id"], "pieces": column})

    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    encoded = texts.mapInArrow(encode, "doc_id long, pieces array<array<int>>")
    rows = encoded.select("doc_id", posexplode("pieces").alias("piece", "token_ids"))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return materialize(rows.select("doc_id", "piece", n_tokens, "token_ids"))


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` length boundaries that minimize total padding.

    Each sequence is padded up to the next boundary. Uses dynamic programming: ``cost[end]`` is the
    minimum padded size for the ``end`` shortest lengths. Each pass allows one more bucket and
    records where the last bucket starts, for backtracking.
    """
    lengths = sorted(histogram)
    prefix_counts = lengths_to_offsets([histogram[length] for length in lengths])
    cost = prefix_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cost), int)]
    for _ in range(1, min(buckets, len(lengths))):
        prev_cost = cost.copy()
        bucket_starts = np.zeros(len(cost), int)
        for end, length in enumerate(lengths, start=1):
            candidate_costs = (
                prev_cost[:end] + (prefix_counts[end] - prefix_counts[:end]) * length
            )
            bucket_starts[end] = candidate_costs.argmin()
            cost[end] = candidate_costs[bucket_starts[end]]
        backpointers.append(bucket_starts)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def pack(
    sequences: DataFrame, token_budget: int = 65_536, buckets: int = 16, seed: int = 0
) -> DataFrame:
    """Bucket sequences by ``n_tokens`` into batches that fit ``token_budget`` after padding.

    Adds ``bucket``, its ``padded_length``, a contiguous ``batch_id`` and the ``slot`` within the
    batch, replacing existing columns with those names. Only the last batch of a bucket can be
    partial. Sequences are batched in a pseudo-random order that depends on their content and
    ``seed``, not on partitioning. Duplicate rows each get a slot. Rows with no tokens are kept,
    with null placement columns. A sequence that exceeds the budget raises ``ValueError``; this
    limit also bounds the size of the histogram collected to the driver.
    """
    if min(token_budget, buckets) < 1:
        raise ValueError("token_budget and buckets must be positive")
    sequences = sequences.drop(*PLACEMENT_COLUMNS)
    length = greatest(col("n_tokens").cast("long"), lit(0))
    rows = wrap_in_struct(
        sequences, length=length, lot=row_hash(sequences, seed), weight=lit(1)
    )
    row_metadata = materialize(rows.drop("row"))

    histogram = dict(
        row_metadata.groupBy(least("length", lit(token_budget + 1))).count().collect()
    )
    if token_budget + 1 in histogram:
        raise ValueError(
            f"Cut the sequences to the budget of {token_budget} tokens first"
        )
    histogram.pop(0, None)
    boundaries = find_optimal_boundaries(histogram, buckets)
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    bucket_counts = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_counts,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_offsets = lengths_to_offsets(-(-bucket_counts // batch_sizes)).tolist()

    bucket = (
        size(F.filter(lit([0, *boundaries]), lambda edge: edge < col("length"))) - 1
    )
    with_offsets = add_cumulative_offsets(
        rows.withColumn("bucket", bucket),
        row_metadata.withColumn("bucket", bucket),
        ["bucket"],
    )

    def lookup_by_bucket(values: list[int]) -> Column:
        return get(lit(values).cast("array<long>"), "bucket")

    position = col("start")
    batch_size = lookup_by_bucket(batch_sizes)
    return with_offsets.select(
        "row.*",
        nullif("bucket", lit(-1)).alias("bucket"),
        lookup_by_bucket(boundaries).alias("padded_length"),
        (lookup_by_bucket(batch_offsets) + floor(position / batch_size)).alias(
            "batch_id"
        ),
        (position % batch_size).alias("slot"),
    )
