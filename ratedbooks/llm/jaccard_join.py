"""Exact Jaccard self-join on word shingles, using prefix filtering on token combinations.

The filter follows Wang et al., "Local similarity search for unstructured text" (2016). Shingles are
ordered and classified by document frequency. A rare shingle is a signature by itself, while
frequent ones are combined into pairs or triples so that boilerplate does not generate candidates.
Each text's prefix is extended until missing all its signatures would take more differing shingles
than the threshold allows. Two similar texts are therefore guaranteed to share a signature.

Candidates are joined cell by cell, where a cell is a bounded set of texts with similar prefixes,
and verified by matrix multiplication. This avoids a row per pair in large near-duplicate groups.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    max_by,
    nvl2,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from ratedbooks.llm.arrays import RaggedArray, count_intersections, find_run_starts
from ratedbooks.llm.census import TextBlock, build_document_listing, map_counted_blocks
from ratedbooks.llm.columns import select_rows_by_id_and_digest, sha256, text_or_empty
from ratedbooks.llm.links import assign_components, build_clique_edges, build_tile_edges
from ratedbooks.llm.words import shingle_hashes, word_hashes
from ratedbooks.operators.compare import find_new_rows
from ratedbooks.operators.joins import lookup_join, spread_join
from ratedbooks.sources.scratch import materialize

# Document frequency limits: shingles above the first are indexed in pairs, the second in triples.
CLASS_LIMITS = (16, 1024)

# Upper bounds on the mean number of texts and shingles per cell.
CELL_TEXTS = 512
SHINGLES_PER_CELL = 1 << 18

_TEXT_SCHEMA = (
    "digest binary, node long, copies long, n_shingles long, "
    "typicality double, family long, shingles array<long>, signatures array<long>"
)


def cluster_by_jaccard(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text with too few words becomes a single shingle. A null or blank text has no shingles
    and matches nothing.

    Returns one row per input row: ``doc_id``, the text's ``digest``, ``n_shingles``, ``n_links``
    (edges to other rows), ``component_id`` (the smallest id in the connected component) and an
    opaque ``component`` number, null for texts without shingles. Duplicate rows match like any
    identical texts. A row with a null id connects other rows but never supplies the
    ``component_id``. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    listing = build_document_listing(docs)
    shingle_fn = partial(_build_shingle_sets, width=shingle_words)
    signature_fn = partial(_compute_block_signatures, threshold=ratio)
    texts = materialize(
        map_counted_blocks(docs, listing, shingle_fn, signature_fn, _TEXT_SCHEMA)
    )
    cell_members = materialize(
        _assign_cells(texts.where(col("family").isNotNull()), ratio)
    )
    tile_edges = build_tile_edges(
        _replicate_to_cell_pairs(cell_members),
        partial(_meets_jaccard_threshold, threshold=ratio),
    )
    edges = tile_edges.union(build_clique_edges(cell_members))

    members = lookup_join(
        listing, texts.select("digest", "node", "copies", "n_shingles"), ["digest"]
    )
    members = members.withColumns(
        {"id": col("doc_id"), "node": when(col("n_shingles") > 0, col("node"))}
    )
    return assign_components(members, edges).select(
        "doc_id", "n_shingles", "component_id", "n_links", "component", "digest"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) per :func:`cluster_by_jaccard` cluster.

    Rows without words belong to no cluster and are only deduplicated by id and text.
    """
    clusters = cluster_by_jaccard(docs, shingle_words, threshold)
    min_key = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
    representatives = (
        clusters.dropna(subset="component").groupBy("component").agg(min_key)
    )
    blank_docs = clusters.where(isnull("component")).select("doc_id", "digest")
    selected_keys = blank_docs.union(
        representatives.select("first.doc_id", "first.digest")
    )
    return select_rows_by_id_and_digest(docs, sha256(text_or_empty()), selected_keys)


def _build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order."""
    shingles = shingle_hashes(word_hashes(texts), width)
    for i in range(len(shingles)):
        shingles[i].sort()
    is_first = np.zeros(len(shingles.values) + 1, bool)
    is_first[find_run_starts(shingles.values)] = is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])


def compute_prefix_signatures(
    shingles: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.uint64]:
    """Return the prefix signatures and family key of a non-empty shingle set in ascending order.

    Frequent classes are split into small buckets, and combinations are formed within each bucket,
    which keeps their number linear. The bucket count must scale with set size yet match between two
    sets, so signatures are generated for each power-of-two size band that the smaller set of a
    similar pair could fall in. The family key is the first shingle of the last class in the prefix,
    which near duplicates usually share.
    """
    min_overlap = math.ceil(threshold * len(shingles))
    max_mismatches = len(shingles) - min_overlap
    classes = 1 + np.searchsorted(CLASS_LIMITS, counts)
    ranks = np.where(classes == 1, counts, CLASS_LIMITS[0] + classes)
    order = np.argsort(ranks, kind="stable")
    shingles = shingles[order]
    classes = classes[order]
    ranks = ranks[order]

    signatures = []
    for band in range(min_overlap.bit_length(), len(shingles).bit_length() + 1):
        min_size = 1 << band - 1
        # A pair bucket and a triple bucket together leave three shingles uncounted; every set in
        # the band needs that much slack for each of the n_buckets.
        n_buckets = min(min_size // 4, (math.ceil(threshold * min_size) - 1) // 3)
        widths = classes if n_buckets else np.ones_like(classes)
        bucket_ids = (shingles >> 32).astype(np.int64) * n_buckets >> 32
        starts = find_run_starts(
            np.where(widths > 1, widths * n_buckets + bucket_ids, 0)
        )
        positions = np.arange(len(shingles)) - np.repeat(
            starts, np.diff(starts, append=len(shingles))
        )
        prefix_length = 1 + np.flatnonzero(positions >= widths - 1)[max_mismatches]

        starts = starts[starts < prefix_length]
        for start, stop in zip(starts, [*starts[1:], prefix_length]):
            bucket = shingles[start:stop][ranks[start:stop] > 1]
            width = widths[start]
            tuples = np.array(list(combinations(bucket.tolist(), width)), np.uint64)
            signatures.append(tuples.reshape(-1, width).sum(axis=1) + np.uint64(band))
    family_key = shingles[np.searchsorted(ranks, ranks[prefix_length - 1])]
    return np.concatenate(signatures), family_key


def _compute_block_signatures(block: TextBlock, threshold: Fraction) -> pa.Table:
    """Return sizes for all texts, plus sets and signatures for those with enough shared shingles."""
    sizes = block.keys.lengths()
    n_shared = block.counts.where(block.counts.values > 1).lengths()
    is_candidate = (n_shared > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    family_keys = np.zeros(len(sizes), np.uint64)
    mean_log_freq = np.zeros(len(sizes))
    shingle_sets = [None] * len(sizes)
    signature_sets = [None] * len(sizes)
    for i in np.flatnonzero(is_candidate):
        shingles = block.keys[i]
        signatures, family_keys[i] = compute_prefix_signatures(
            shingles, block.counts[i], threshold
        )
        shingle_sets[i], signature_sets[i] = shingles.view(np.int64), signatures.view(
            np.int64
        )
        mean_log_freq[i] = np.log(block.counts[i], dtype=float).mean()
    return pa.table(
        {
            **{name: block.texts[name] for name in ("digest", "node", "copies")},
            "n_shingles": sizes,
            "typicality": mean_log_freq,
            "family": pa.array(family_keys.view(np.int64), mask=~is_candidate),
            "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
            "signatures": pa.array(signature_sets, pa.list_(pa.int64())),
        }
    )


def _assign_cells(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Partition each ``family`` into cells.

    An oversized family first forms a clique around a pivot, its text with the highest
    ``typicality``. For the signature join, each clique and each remaining cell is one ``party``.
    """
    load = greatest(count("*") / CELL_TEXTS, F.sum("n_shingles") / SHINGLES_PER_CELL)
    n_cells = ceil(load).alias("cells")
    family_stats = candidates.groupBy("family").agg(
        n_cells, max_by("node", "typicality").alias("node")
    )
    pivots = candidates.join(
        materialize(family_stats.where("cells > 1")), "node", "left_semi"
    ).select("family", col("node").alias("pivot"), col("shingles").alias("of_pivot"))
    overlap = size(array_intersect("shingles", "of_pivot")).cast("long")
    total_size = col("n_shingles") + size("of_pivot")
    cutoff = (1 + threshold) / 2
    in_clique = (
        overlap * (cutoff.numerator + cutoff.denominator)
        >= total_size * cutoff.numerator
    )
    members = lookup_join(candidates, pivots, ["family"], "left").select(
        *candidates.columns, when(in_clique, col("pivot")).alias("clique")
    )

    groups = members.withColumn("group", xxhash64("family", "clique"))
    oversized_groups = groups.groupBy("group").agg(n_cells).where("cells > 1")
    cell = xxhash64("group", pmod(xxhash64("digest"), coalesce("cells", lit(1))))
    return lookup_join(groups, oversized_groups, ["group"], "left").withColumns(
        {"cell": cell, "party": nvl2("clique", "group", cell)}
    )


def _replicate_to_cell_pairs(cell_members: DataFrame) -> DataFrame:
    """Replicate each text to every cell whose ``party`` shares a signature with the text's own."""
    postings = materialize(
        cell_members.select(
            "party", explode("signatures").alias("signature")
        ).distinct()
    )
    matches = spread_join(
        postings, postings.toDF("other_party", "signature"), ["signature"]
    )
    clique_self_pairs = cell_members.where(col("clique").isNotNull()).select(
        "party", "party"
    )
    candidate_pairs = materialize(
        find_new_rows(
            matches.drop("signature"), clique_self_pairs.toDF("party", "other_party")
        )
    )
    cells = (
        cell_members.select("party", "cell")
        .distinct()
        .toDF("other_party", "other_cell")
    )
    target_cells = materialize(
        spread_join(candidate_pairs, cells, ["other_party"]).drop("other_party")
    )
    texts = cell_members.select("party", "cell", "node", "copies", "clique", "shingles")
    return spread_join(texts, target_cells, ["party"]).drop("party")


def _meets_jaccard_threshold(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> np.ndarray:
    left_sets = RaggedArray.from_arrow(left["shingles"])
    right_sets = RaggedArray.from_arrow(right["shingles"])
    intersection_sizes = count_intersections(left_sets, right_sets)
    union_sizes = (
        np.add.outer(left_sets.lengths(), right_sets.lengths()) - intersection_sizes
    )
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
