"""Detect and remove passages that duplicate an earlier document, exactly or with small edits.

Seeds are word k-mers. Each text is first paired with the earliest texts containing its seeds, so a
passage in n documents produces n pairs rather than n squared. Seeds not yet covered by a passage
are then combined into seed pairs, spaced too far apart to fit in a boilerplate sentence. The text
is paired with the earliest source of each seed pair and, for seeds still unresolved, with every
earlier source. The matches of each candidate pair are chained, and the chains are aligned word by
word. Long texts are split into overlapping segments, so an anthology is not shuffled in full to
every text it quotes.

The fraction of repeated seeds grows with the corpus, and each can form dozens of seed pairs. Seeds,
seed pairs and texts are therefore shuffled in waves sized as a fixed fraction of the corpus, and a
segment's seeds stay packed in one binary value. Candidate pairs are aligned in tiles: a text is
shuffled once per tile for all its pairs there, and texts without candidates are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    max_by,
    pmod,
    reduce,
    regexp_replace,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ratedbooks.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
)
from ratedbooks.llm.census import TextBlock, build_document_listing, map_counted_blocks
from ratedbooks.llm.chaining import (
    EDIT_COST,
    Alignment,
    Match,
    align_chain,
    find_collinear_chains,
)
from ratedbooks.llm.columns import (
    WHITESPACE_CHARS,
    wrap_in_struct,
    doc_id,
    sha256,
    split_keeping_whitespace,
    text_or_empty,
)
from ratedbooks.llm.key_totals import (
    HIGHEST,
    LOWEST,
    Entries,
    greatest_each,
    least_by_first,
    map_with_totals,
)
from ratedbooks.llm.match_bounds import MatchBounds, EncodedTexts, hopeful_pairs
from ratedbooks.llm.waves import Wave, WaveRunner
from ratedbooks.llm.words import fingerprint_words, shingle_hashes, split_words
from ratedbooks.operators.joins import BloomFilter, lookup_join, spread_join
from ratedbooks.session import changed_settings
from ratedbooks.sources.scratch import materialize, materialize_result

# Stride, in words, between consecutive segments of a text.
SEGMENT_WORDS = 2048

# Approximate number of targets, and of sources, per tile.
TILE_SIDE = 128

# Shuffle budget per wave as a fraction of total text bytes; the minimum keeps a small corpus to one wave.
WAVE_SHARE = 0.5
LEAST_WAVE_BYTES = 128 << 20

# Estimated size of each item in a step's shuffle files.
_SEED_BYTES = 32
_SEED_PAIR_BYTES = 24
_WORD_BYTES = 4

# Candidate segments stay on disk for the whole job, so stronger compression pays off.
_ZSTD_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

_ALIGNMENT_SCHEMA = f"node long, source_doc_id long, {', '.join(f'{name} int' for name in Alignment._fields)}"
_CANDIDATE_SCHEMA = (
    "digest binary, node long, first_id long, copies long, n_words int, segment int, "
    "target long, seeds binary, text string"
)
_SEED_DTYPE = np.dtype([("key", np.int64), ("place", np.int32), ("is_open", bool)])
_SEEDS_SCHEMA = "target long, rank long, seeds binary"
_VOTES_SCHEMA = f"{_SEEDS_SCHEMA}, votes array<struct<source: long, count: long>>"

# Batch sizes for flagging and pairing seeds, which bound a task's working memory.
_SEGMENT_BATCH_SIZE = 512
_SEED_BATCH_SIZE = 4096

# Sampled to estimate the total number of seed pairs, and hence the number of waves needed.
_SAMPLE_WAVE = Wave(0, 16)


@dataclass(frozen=True)
class SeedConfig:
    """Seeding parameters. A passage is a duplicate if at least ``min_words`` of its words match.

    Every k-mer of ``seed_words`` words is a seed. A passage is aligned with its source, regardless
    of which other texts contain its seeds, if the seeds unaffected by edits cover half of
    ``min_words`` within ``reach`` words, extend over ``span`` words and start at most
    ``reach - span`` apart. Exact duplicates are therefore always found in full, even if every
    fragment of them first occurs elsewhere.
    """

    min_words: int = 50
    seed_words: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.seed_words <= self.min_words:
            raise ValueError(
                "All sizes must be positive, and a seed no longer than min_words"
            )

    @property
    def span(self) -> int:
        """Remaining length of the shortest passage when edits break a seed at each end."""
        return max(self.seed_words, self.min_words - 2 * (self.seed_words + 1))

    @property
    def reach(self) -> int:
        """Length of the shortest passage at the maximum edit rate of one word in three."""
        return 3 * self.min_words // 2


def remove_repeated_passages(
    docs: DataFrame, seeding: SeedConfig = SeedConfig()
) -> DataFrame:
    """Remove from each text the passages that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared with A-Z lowercased. Returns every input row
    with its cleaned ``text``, the number of ``removed_words`` and its ``passages``, replacing
    columns of those names. A passage has the fields of an :class:`Alignment`, with zero-based word
    offsets, and its ``source_doc_id``; passages may overlap. Repeats within one document are kept.

    Null, empty and short texts are unchanged. Rows with the same id and text count as one document
    and get the same result. Texts sharing an id are not deduplicated against each other, and null
    ids sort last.
    """
    spark = docs.sparkSession
    listing = build_document_listing(docs)
    total_bytes = listing.agg(F.sum("bytes")).first()[0] or 0
    waves = WaveRunner(spark, max(WAVE_SHARE * total_bytes, LEAST_WAVE_BYTES))
    seeds_fn = partial(_extract_seeds, seeding=seeding)
    candidates_fn = partial(_find_candidate_segments, seeding=seeding)
    with changed_settings(spark, _ZSTD_CONF):
        candidates = materialize(
            map_counted_blocks(
                docs, listing, seeds_fn, candidates_fn, _CANDIDATE_SCHEMA
            )
        )
    passages = materialize_result(
        spark, partial(_find_repeated_passages, candidates, seeding, waves)
    )
    texts = candidates.where("segment = 0").join(passages, "node", "left")
    duplicates = texts.where("passages IS NOT NULL OR copies > 1")
    return _remove_passages(
        docs,
        materialize(duplicates.select("digest", "first_id", "n_words", "passages")),
    )


class _Segments:
    """Segments of a batch of texts, overlapping by two minimum passages so none is lost at a boundary."""

    def __init__(self, texts: pa.Array, seeding: SeedConfig) -> None:
        self._words, offsets = split_words(texts)
        self.text_lengths = np.diff(offsets)
        overlap = 2 * seeding.min_words
        counts = np.maximum(1, -((overlap - self.text_lengths) // SEGMENT_WORDS))
        self.owners = np.repeat(np.arange(len(counts)), counts)
        self.numbers = concat_ranges(np.zeros_like(counts), counts)
        starts = offsets[self.owners] + self.numbers * SEGMENT_WORDS
        lengths = np.minimum(offsets[self.owners + 1] - starts, SEGMENT_WORDS + overlap)
        self._places = concat_ranges(starts, lengths)
        self.hashes = RaggedArray(
            fingerprint_words(self._words)[self._places], lengths_to_offsets(lengths)
        )

    def texts(self, mask: np.ndarray) -> pa.Array:
        """Return the space-joined words of each segment selected by ``mask``."""
        lengths = self.hashes.lengths()
        words = self._words.take(self._places[np.repeat(mask, lengths)]).cast(
            pa.string()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(lengths[mask]), words), " "
        )


@dataclass(frozen=True)
class _Seeds(RaggedArray):
    """Seed hashes for each of the ``segments``; ``places`` holds their offsets in the flat word array."""

    places: np.ndarray
    segments: _Segments


def _extract_seeds(texts: pa.Array, seeding: SeedConfig) -> _Seeds:
    segments = _Segments(texts, seeding)
    words = segments.hashes
    kmers = shingle_hashes(words, seeding.seed_words)
    is_seed = np.repeat(words.lengths() >= seeding.min_words, kmers.lengths())
    seeds = kmers.where(is_seed)
    positions = concat_ranges(words.offsets[:-1], kmers.lengths())[is_seed]
    return _Seeds(seeds.values, seeds.offsets, positions, segments)


def _to_global_positions(positions: RaggedArray) -> np.ndarray:
    """Map per-text positions onto a single axis, with large gaps between texts."""
    return (positions.owners() << 32) + positions.values


def _may_be_in_passage(positions: np.ndarray, seeding: SeedConfig) -> np.ndarray:
    """Return a mask of the seeds in windows dense and wide enough to contain a passage."""
    width = seeding.seed_words
    ends = np.searchsorted(positions, positions + seeding.reach - width, "right")
    coverage = lengths_to_offsets(np.minimum(np.diff(positions), width))[
        : len(positions)
    ]
    is_dense = coverage[ends - 1] - coverage + width >= seeding.min_words // 2
    is_wide = positions[ends - 1] - positions + width >= seeding.span
    return np.maximum.accumulate(ends * (is_dense & is_wide)) > np.arange(
        len(positions)
    )


def _find_candidate_segments(block: TextBlock, seeding: SeedConfig) -> pa.Table:
    """Return segments that have exact duplicates or may share a passage, with their candidate seeds."""
    segments = block.keys.segments
    words = segments.hashes
    is_shared = block.counts.values > 1
    shared = block.keys.where(is_shared)
    positions = RaggedArray(
        block.keys.places[is_shared] - words.offsets[shared.owners()], shared.offsets
    )
    keep_mask = _may_be_in_passage(_to_global_positions(positions), seeding)
    seeds = shared.where(keep_mask)
    records = np.zeros(len(seeds.values), _SEED_DTYPE)
    records["key"], records["place"] = (
        seeds.values.view(np.int64),
        positions.values[keep_mask],
    )

    text_columns = ("digest", "node", "first_id", "copies")
    table = pa.table(
        {
            **{name: block.texts[name].take(segments.owners) for name in text_columns},
            "n_words": segments.text_lengths[segments.owners].astype(np.int32),
            "segment": segments.numbers.astype(np.int32),
            "target": block.texts["node"][0].as_py() + np.arange(len(words)),
            "seeds": _pack_seeds(RaggedArray(records, seeds.offsets)),
        }
    )
    is_long = words.lengths() >= seeding.min_words
    is_candidate = (seeds.lengths() > 0) | is_long & (table["copies"].to_numpy() > 1)
    return table.filter(is_candidate).append_column(
        "text", segments.texts(is_candidate)
    )


def _find_repeated_passages(
    suspects: DataFrame, seeding: SeedConfig, waves: WaveRunner
) -> DataFrame:
    """Return the duplicate ``passages`` of each ``node`` that has any."""
    stats = suspects.agg(
        F.sum(length("seeds")), avg(least("n_words", lit(SEGMENT_WORDS)))
    )
    packed_bytes, mean_words = (value or 0 for value in stats.first())
    n_seeds = packed_bytes // _SEED_DTYPE.itemsize
    align = partial(
        _find_shared_passages, suspects, mean_words * _WORD_BYTES, seeding, waves
    )

    all_seeds = suspects.select(
        "target", coalesce("first_id", lit(HIGHEST)).alias("rank"), "seeds"
    )
    seen_seeds = waves.run(
        n_seeds * _SEED_BYTES, partial(_find_previously_seen_seeds, all_seeds, n_seeds)
    )
    compared_pairs = materialize(_select_pairs_by_votes(seen_seeds, seeding))
    passages = align(_tile_by_source(compared_pairs))
    unresolved = _merge_segment_seeds(seen_seeds)
    source_seeds = None
    for find_pairs in (_find_first_sources, _find_all_sources):
        is_prefiltered = source_seeds is not None
        unresolved = materialize(
            _find_unresolved_seeds(
                unresolved,
                suspects,
                _group_passages_by_node(passages),
                seeding,
                is_prefiltered,
            )
        )
        if unresolved.isEmpty():
            break
        if source_seeds is None:
            source_seeds_fn = partial(
                _find_source_seeds, all_seeds, n_seeds, unresolved, waves
            )
            source_seeds = materialize_result(waves.spark, source_seeds_fn)
        pairs = find_pairs(unresolved, source_seeds, seeding, waves)
        pairs = materialize(
            pairs.join(compared_pairs, ["target", "source"], "left_anti")
        )
        if not pairs.isEmpty():
            passages = passages.union(align(pairs))
            compared_pairs = compared_pairs.union(pairs.select("target", "source"))
    return _group_passages_by_node(passages)


def _group_passages_by_node(passages: DataFrame) -> DataFrame:
    return passages.groupBy("node").agg(
        sort_array(collect_list("passage")).alias("passages")
    )


def _merge_segment_seeds(parts: DataFrame) -> DataFrame:
    """Concatenate the ``seeds`` from all waves into one row per segment."""
    seeds = reduce(
        collect_list("seeds"), lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    return parts.groupBy("target").agg(
        F.min("rank").alias("rank"), seeds.alias("seeds")
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = _SEGMENT_BATCH_SIZE
    return (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _sort_seeds_by_position(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[RaggedArray, np.ndarray]:
    """Return each segment's seeds sorted by position, along with their global positions."""
    seeds = RaggedArray.unpack(rows["seeds"], _SEED_DTYPE)
    positions = _to_global_positions(RaggedArray(seeds.values["place"], seeds.offsets))
    order = np.argsort(positions, kind="stable")
    return RaggedArray(seeds.values.take(order), seeds.offsets), positions[order]


def _filter_seeds(
    rows: pa.Table | pa.RecordBatch,
    seeds: RaggedArray,
    keep_mask: np.ndarray,
    is_unresolved: np.ndarray | None = None,
) -> pa.Table:
    """Filter ``seeds`` and drop empty segments; ``is_unresolved`` overwrites the ``is_open`` flags."""
    indices = np.flatnonzero(keep_mask)
    filtered = RaggedArray(
        seeds.values.take(indices), indices.searchsorted(seeds.offsets)
    )
    if is_unresolved is not None:
        filtered.values["is_open"] = is_unresolved[indices]
    table = pa.table(
        {"target": rows["target"], "rank": rows["rank"], "seeds": _pack_seeds(filtered)}
    )
    return table.filter(filtered.lengths() > 0)


def _pack_seeds(seeds: RaggedArray) -> pa.Array:
    return RaggedArray(
        seeds.values.view(np.uint8), seeds.offsets * _SEED_DTYPE.itemsize
    ).pack(np.uint8)


def _repeat_per_element(ragged: RaggedArray, column: pa.ChunkedArray) -> np.ndarray:
    """Repeat each row's ``column`` value once per element of that row in ``ragged``."""
    return np.repeat(column.to_numpy(), ragged.lengths())


def _filter_seeds_by_wave(segment_seeds: DataFrame, wave: Wave) -> DataFrame:
    """Keep only the ``seeds`` of each segment that belong to ``wave``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            seeds = RaggedArray.unpack(batch["seeds"], _SEED_DTYPE)
            yield from _filter_seeds(
                batch, seeds, wave.has(seeds.values["key"])
            ).to_batches()

    return (
        segment_seeds
        if wave.count == 1
        else segment_seeds.mapInArrow(filter_batches, _SEEDS_SCHEMA)
    )


def _union_probe_and_index(probes: DataFrame, held: DataFrame) -> DataFrame:
    return probes.withColumn("is_asker", lit(True)).union(
        held.select(*probes.columns, lit(False))
    )


def _find_previously_seen_seeds(held: DataFrame, n_seeds: int, wave: Wave) -> DataFrame:
    """Return each segment's ``seeds`` seen in earlier segments, with ``votes`` per earliest source."""

    def build_entries(rows: pa.Table) -> Entries:
        seeds = RaggedArray.unpack(rows["seeds"], _SEED_DTYPE)
        sources = np.stack(
            [_repeat_per_element(seeds, rows[name]) for name in ("rank", "target")]
        )
        return Entries(RaggedArray(seeds.values["key"], seeds.offsets), sources)

    def finalize(rows: pa.Table, earliest: Entries) -> pa.Table:
        is_later = _repeat_per_element(earliest.keys, rows["rank"]) > earliest.values[0]
        row_indices, *fields = _count_votes(earliest, is_later)
        votes = pa.ListArray.from_arrays(
            np.append(find_run_starts(row_indices), len(row_indices)),
            pa.StructArray.from_arrays(fields, ["source", "count"]),
        )
        seeds = RaggedArray.unpack(rows["seeds"], _SEED_DTYPE)
        return _filter_seeds(rows, seeds, is_later).append_column("votes", votes)

    wave_seeds = _filter_seeds_by_wave(held, wave)
    n_keys = n_seeds / wave.count
    return map_with_totals(
        wave_seeds,
        "target",
        n_keys,
        build_entries,
        least_by_first,
        finalize,
        _VOTES_SCHEMA,
    )


def _count_votes(
    earliest: Entries, is_later: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the keys selected by ``is_later`` per (row, earliest source), ordered by row."""
    row_indices = earliest.keys.owners()[is_later]
    sources = earliest.values[1][is_later]
    unique_sources, codes = np.unique(sources, return_inverse=True)
    pairs, counts = np.unique(row_indices << 32 | codes, return_counts=True)
    return pairs >> 32, unique_sources[pairs & 0xFFFFFFFF], counts


def _select_pairs_by_votes(seen_seeds: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Pair each ``target`` segment with every earlier ``source`` where many of its seeds first occur.

    This is only a fast path for easy cases; sources with fewer votes are found through seed pairs.
    """
    votes = seen_seeds.select("target", inline("votes"))
    pairs = votes.groupBy("target", "source").agg(F.sum("count").alias("count"))
    return pairs.where(col("count") >= seeding.min_words // 4).drop("count")


def _assign_tile_strip(segment: str, count_col: str) -> Column:
    """Hash a segment to a row or column of tiles; ``count_col`` counts the segments on its side."""
    return pmod(xxhash64(segment), ceil(col(count_col) / TILE_SIDE))


def _tile_by_source(pairs: DataFrame) -> DataFrame:
    """Assign each pair a ``tile`` containing one source and a subset of its targets."""
    with_counts = lookup_join(pairs, pairs.groupBy("source").count(), ["source"])
    tile = xxhash64("source", _assign_tile_strip("target", "count"))
    return with_counts.select("target", "source", tile.alias("tile"))


def _estimate_seed_pair_count(*sides: Callable[[Wave], DataFrame]) -> int:
    """Estimate the number of seed pairs for sizing waves and blocks; results do not depend on it."""
    return (
        sum(build_pairs(_SAMPLE_WAVE).count() for build_pairs in sides)
        * _SAMPLE_WAVE.count
    )


def _find_first_sources(
    unsettled: DataFrame, holders: DataFrame, seeding: SeedConfig, waves: WaveRunner
) -> DataFrame:
    """Pair each ``target`` with the earliest ``source`` of each of its seed pairs, at equal spacing."""

    def build_entries(rows: pa.Table, wave: Wave) -> Entries:
        parts = _generate_seed_pair_keys(rows, seeding, wave, spaced=True)
        row_indices, keys = np.hstack([np.zeros((2, 0), np.int64), *parts])
        offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(rows)))
        seed_pairs = RaggedArray(keys[np.argsort(row_indices, kind="stable")], offsets)
        index_columns = (
            pc.if_else(rows["is_asker"], HIGHEST, rows[name])
            for name in ("rank", "target")
        )
        return Entries(
            seed_pairs,
            np.stack(
                [_repeat_per_element(seed_pairs, column) for column in index_columns]
            ),
        )

    def finalize(rows: pa.Table, earliest: Entries) -> pa.Table:
        ranks = _repeat_per_element(
            earliest.keys, pc.if_else(rows["is_asker"], rows["rank"], LOWEST)
        )
        probe_indices, sources, _ = _count_votes(earliest, ranks > earliest.values[0])
        return pa.table(
            {"target": rows["target"].take(probe_indices), "source": sources}
        )

    def process_wave(wave: Wave) -> DataFrame:
        entries_fn = partial(build_entries, wave=wave)
        n_keys = n_seed_pairs / wave.count
        schema = "target long, source long"
        return map_with_totals(
            combined, "target", n_keys, entries_fn, least_by_first, finalize, schema
        )

    combined = _union_probe_and_index(unsettled, holders)
    n_seed_pairs = _estimate_seed_pair_count(
        partial(_explode_seed_pairs, combined, seeding, spaced=True)
    )
    return _tile_by_source(
        waves.run(n_seed_pairs * _SEED_PAIR_BYTES, process_wave).distinct()
    )


def _find_all_sources(
    unsettled: DataFrame, holders: DataFrame, seeding: SeedConfig, waves: WaveRunner
) -> DataFrame:
    """Pair each ``target`` with every earlier ``source`` sharing a seed pair that spans ``span`` words."""
    probe_fn = partial(_explode_seed_pairs, unsettled, seeding, least_span=seeding.span)
    index_fn = partial(_explode_seed_pairs, holders, seeding)
    shuffle_bytes = _estimate_seed_pair_count(probe_fn, index_fn) * _SEED_PAIR_BYTES
    pairs = waves.run(
        shuffle_bytes, lambda wave: _join_on_seed_pairs(probe_fn(wave), index_fn(wave))
    )
    return _deduplicate_tiled_pairs(pairs).drop("weight")


def _join_on_seed_pairs(probes: DataFrame, held: DataFrame) -> DataFrame:
    """Join probe segments to all earlier index segments on seed pair key and assign each a ``tile``.

    Tiles are assigned per group (``crowd``): the set of probe and index segments sharing a key. Seed
    pairs from one region mostly have the same group and would produce duplicate pairs, so each
    distinct group is joined only once.
    """
    is_probe = col("is_asker")
    max_ranks = probes.groupBy("key").agg(F.max("rank").alias("last"))
    earlier = lookup_join(held, max_ranks, ["key"]).where(col("rank") < col("last"))
    members = materialize(_union_probe_and_index(probes, earlier).distinct())
    groups = members.groupBy("key").agg(
        bit_xor(xxhash64("target", "is_asker")).alias("crowd"),
        count_if(is_probe).alias("askers"),
        count_if(~is_probe).alias("holders"),
    )
    keys_by_group = groups.where("holders > 0").groupBy("crowd", "askers", "holders")
    members = materialize(
        lookup_join(members, keys_by_group.agg(F.min("key").alias("key")), ["key"])
    )
    sources = members.where(~is_probe).select(
        "key", col("target").alias("source"), col("rank").alias("held_rank")
    )
    is_later = col("rank") > col("held_rank")
    pairs = spread_join(members.where(is_probe), sources, ["key"], is_later)
    tile = xxhash64(
        "crowd",
        _assign_tile_strip("target", "askers"),
        _assign_tile_strip("source", "holders"),
    )
    weight = shiftleft(col("askers") + col("holders"), 24) + pmod("crowd", lit(1 << 24))
    return _deduplicate_tiled_pairs(pairs.withColumns({"tile": tile, "weight": weight}))


def _deduplicate_tiled_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping the tile where their texts have the most other candidates."""
    return pairs.groupBy("target", "source").agg(
        max_by("tile", "weight").alias("tile"), F.max("weight").alias("weight")
    )


def _find_unresolved_seeds(
    segment_seeds: DataFrame,
    suspects: DataFrame,
    passages: DataFrame,
    seeding: SeedConfig,
    is_prefiltered: bool,
) -> DataFrame:
    """Return each segment's ``seeds`` not covered by a passage (flagged ``is_open``), plus nearby seeds.

    ``segment_seeds`` holds the previously seen seeds or, if ``is_prefiltered``, the output of an
    earlier call to this function.
    """

    def flag_unresolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            seeds, positions = _sort_seeds_by_position(batch)
            starts, ends = (
                _to_global_positions(RaggedArray.from_arrow(batch[bound]))
                for bound in ("start", "end")
            )
            keep_mask = _may_be_in_passage(positions, seeding) | is_prefiltered
            max_ends = np.maximum.accumulate(np.append(0, ends))[
                starts.searchsorted(positions, "right")
            ]
            is_unresolved = keep_mask & (max_ends < positions + seeding.seed_words)
            window = np.searchsorted(
                positions[is_unresolved],
                [positions - seeding.reach, positions + seeding.reach],
            )
            keep_mask &= window[0] < window[1]
            yield from _filter_seeds(
                batch, seeds, keep_mask, is_unresolved
            ).to_batches()

    def to_segment_offsets(name: str) -> Column:
        text_offsets = coalesce(col("passages")[name], array().cast("array<int>"))
        return transform(
            text_offsets, lambda offset: offset - col("segment") * SEGMENT_WORDS
        ).alias(name)

    passage_bounds = lookup_join(suspects, passages, ["node"], "left").select(
        "target", to_segment_offsets("start"), to_segment_offsets("end")
    )
    return segment_seeds.join(passage_bounds, "target").mapInArrow(
        flag_unresolved, _SEEDS_SCHEMA
    )


def _find_source_seeds(
    held: DataFrame, n_seeds: int, unsettled: DataFrame, waves: WaveRunner
) -> DataFrame:
    """Return each segment's ``seeds`` that also occur in a later segment in ``unsettled``."""

    def build_entries(rows: pa.Table) -> Entries:
        seeds = RaggedArray.unpack(rows["seeds"], _SEED_DTYPE)
        probe_ranks = _repeat_per_element(
            seeds, pc.if_else(rows["is_asker"], rows["rank"], LOWEST)
        )
        unresolved_ranks = np.where(seeds.values["is_open"], probe_ranks, LOWEST)
        return Entries(
            RaggedArray(seeds.values["key"], seeds.offsets),
            np.stack([probe_ranks, unresolved_ranks]),
        )

    def finalize(rows: pa.Table, max_ranks: Entries) -> pa.Table:
        ranks = _repeat_per_element(
            max_ranks.keys, pc.if_else(rows["is_asker"], HIGHEST, rows["rank"])
        )
        keep_mask, is_unresolved = ranks < max_ranks.values
        return _filter_seeds(
            rows,
            RaggedArray.unpack(rows["seeds"], _SEED_DTYPE),
            keep_mask,
            is_unresolved,
        )

    def process_wave(wave: Wave) -> DataFrame:
        combined = _union_probe_and_index(
            _filter_seeds_by_wave(unsettled, wave), _filter_seeds_by_wave(held, wave)
        )
        n_keys = n_seeds / wave.count
        return map_with_totals(
            combined,
            "target",
            n_keys,
            build_entries,
            greatest_each,
            finalize,
            _SEEDS_SCHEMA,
        )

    return _merge_segment_seeds(waves.run(n_seeds * _SEED_BYTES, process_wave))


def _explode_seed_pairs(
    marked: DataFrame,
    seeding: SeedConfig,
    wave: Wave,
    spaced: bool = False,
    least_span: int = 0,
) -> DataFrame:
    """Explode each segment into one row per ``key`` from :func:`_generate_seed_pair_keys`."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            for row_indices, keys in _generate_seed_pair_keys(
                batch, seeding, wave, spaced, least_span
            ):
                rows = batch.select(["target", "rank"]).take(row_indices)
                yield rows.append_column("key", pa.array(keys))

    return marked.mapInArrow(explode_batches, "target long, rank long, key long")


def _generate_seed_pair_keys(
    rows: pa.Table | pa.RecordBatch,
    seeding: SeedConfig,
    wave: Wave,
    spaced: bool,
    least_span: int = 0,
) -> Iterator[np.ndarray]:
    """Yield row indices and keys for pairs of seeds that are well separated but within ``reach``.

    At least one of the two seeds must be unresolved, and a pair belongs to the wave of its first
    seed. With ``spaced``, the key also encodes the distance between the seeds. A pair's span
    includes nearby seeds that are already covered, since they may belong to the same passage.
    """
    width = seeding.seed_words
    span_distance = seeding.span - width
    max_distance = seeding.reach - width
    seeds, positions = _sort_seeds_by_position(rows)
    seed_keys, local_positions, is_unresolved = (
        seeds.values[name].copy() for name in _SEED_DTYPE.names
    )
    covered = np.concatenate([[-(2**62)], positions[~is_unresolved], [2**62]])
    start = local_positions - np.maximum(
        0, positions - covered[np.searchsorted(covered, positions - span_distance)]
    )
    end = (
        local_positions
        + np.maximum(
            0,
            covered[np.searchsorted(covered, positions + span_distance) - 1]
            - positions,
        )
        + width
    )
    mixed_keys = mix64(seed_keys.view(np.uint64))
    row_indices = seeds.owners()
    for left, right in _generate_seed_pair_indices(
        positions, is_unresolved, wave.has(seed_keys), span_distance // 2, max_distance
    ):
        is_wide = end[right] - start[left] >= least_span
        left, right = left[is_wide], right[is_wide]
        keys = mixed_keys[left] ^ seed_keys[right].view(np.uint64)
        if spaced:
            keys = mix64(keys) + (positions[right] - positions[left]).view(np.uint64)
        # Deduplicate per row, since repetitive text produces the same seed pair many times.
        dedup_keys = mix64(keys).view(np.int64) + row_indices[left]
        order = np.argsort(dedup_keys)
        unique_indices = np.sort(order[find_run_starts(dedup_keys[order])])
        yield np.stack(
            [row_indices[left[unique_indices]], keys[unique_indices].view(np.int64)]
        )


def _generate_seed_pair_indices(
    positions: np.ndarray,
    is_unresolved: np.ndarray,
    can_be_left: np.ndarray,
    min_distance: int,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left, right) indices of positions within the distance range, at least one unresolved."""
    indices = np.arange(len(positions))
    for left_mask, right_indices in (
        (is_unresolved, indices),
        (~is_unresolved, indices[is_unresolved]),
    ):
        left_indices = indices[left_mask & can_be_left]
        right_positions = positions[right_indices]
        for offset in range(0, len(left_indices), _SEED_BATCH_SIZE):
            batch = left_indices[offset : offset + _SEED_BATCH_SIZE]
            starts = np.searchsorted(right_positions, positions[batch] + min_distance)
            counts = (
                np.searchsorted(
                    right_positions, positions[batch] + max_distance, "right"
                )
                - starts
            )
            yield np.repeat(batch, counts), right_indices[concat_ranges(starts, counts)]


def _find_shared_passages(
    suspects: DataFrame,
    text_bytes: float,
    seeding: SeedConfig,
    waves: WaveRunner,
    pairs: DataFrame,
) -> DataFrame:
    """Align each segment pair and return every shared ``passage`` with the target's ``node``."""
    endpoints = pairs.select("tile", col("target").alias("member"), "source").union(
        pairs.select("tile", "source", lit(None))
    )
    members = materialize(
        endpoints.groupBy("tile", "member").agg(collect_list("source").alias("sources"))
    )
    n_members = members.count()
    parallelism = waves.spark.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_members / (2 * TILE_SIDE)), parallelism)
    bucketed = members.withColumn("block", pmod("tile", lit(n_blocks))).drop("tile")
    offset = (col("segment") * SEGMENT_WORDS).alias("at")
    texts = suspects.select(
        col("target").alias("member"), "node", "first_id", offset, "text"
    )

    def process_wave(wave: Wave) -> DataFrame:
        wave_members = bucketed.where(wave.has(col("block")))
        with_text = lookup_join(
            wave_members,
            BloomFilter(wave_members, ["member"]).sift(texts, [col("member")]),
            ["member"],
        )
        alignments = with_text.groupBy("block").applyInArrow(
            lambda block: _align_block(block, seeding), _ALIGNMENT_SCHEMA
        )
        return alignments.select(
            "node", struct(*Alignment._fields, "source_doc_id").alias("passage")
        )

    return waves.run(n_members * text_bytes, process_wave)


def _align_block(block: pa.Table, seeding: SeedConfig) -> pa.Table:
    """Align each ``member`` of a block of tiles with its ``sources``; offsets refer to the full texts."""
    members = block["member"].to_numpy()
    source_ids = RaggedArray.from_arrow(block["sources"])
    order = np.argsort(members)
    targets = source_ids.owners()
    sources = order[members[order].searchsorted(source_ids.values)]
    tokens, offsets = split_words(block["text"].combine_chunks())
    words = RaggedArray(fingerprint_words(tokens), offsets)
    results = align_shared_passages(
        words, words, sources.tolist(), seeding, targets.tolist()
    )

    counts = np.array([len(alignments) for alignments in results], np.int64)
    targets = np.repeat(targets, counts)
    sources = np.repeat(sources, counts)
    fields = np.array(
        [alignment for alignments in results for alignment in alignments], np.int32
    )
    columns = dict(zip(Alignment._fields, fields.reshape(-1, len(Alignment._fields)).T))
    for prefix, rows in (("", targets), ("source_", sources)):
        for bound in ("start", "end"):
            columns[prefix + bound] += block["at"].to_numpy()[rows]
    ids = {
        "node": block["node"].take(targets),
        "source_doc_id": block["first_id"].take(sources),
    }
    return pa.table(ids | columns)


def align_shared_passages(
    texts: RaggedArray,
    sources: RaggedArray,
    source_indices: Sequence[int],
    seeding: SeedConfig,
    text_indices: Sequence[int] | None = None,
) -> list[list[Alignment]]:
    """Return the passages that each sequence of word hashes in ``texts`` shares with its source.

    If texts have several sources, ``text_indices`` gives the text for each entry of ``source_indices``.
    """
    # Longer k-mers disambiguate a short k-mer that occurs more than once in the source.
    widths = (
        seeding.seed_words,
        min(2 * seeding.seed_words, seeding.min_words),
        seeding.min_words,
    )
    boundary_width = min(EDIT_COST, seeding.seed_words)

    def encode(side: RaggedArray) -> tuple[EncodedTexts, dict[int, RaggedArray]]:
        return EncodedTexts(side, boundary_width), {
            k: shingle_hashes(side, k) for k in (boundary_width, *widths)
        }

    codes, kmers = encode(texts)
    source_codes, source_kmers = (codes, kmers) if sources is texts else encode(sources)

    @cache
    def get_kmer_index(source: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(source_kmers[width][source], return_index=True)

    pairs = list(
        enumerate(source_indices)
        if text_indices is None
        else zip(text_indices, source_indices)
    )
    results: list[list[Alignment]] = [[] for _ in pairs]
    for pair_index, bounds in hopeful_pairs(
        codes, source_codes, pairs, seeding.min_words
    ):
        text, source = pairs[pair_index]
        matches: set[Match] = set()
        positions = _find_candidate_positions(
            kmers[boundary_width][text],
            get_kmer_index(source, boundary_width)[0],
            seeding.min_words,
        )
        for width in widths:
            text_kmers = kmers[width][text]
            if len(starts := positions[positions < len(text_kmers)]):
                matches.update(
                    _find_kmer_matches(
                        text_kmers[starts],
                        starts,
                        *get_kmer_index(source, width),
                        width,
                    )
                )
        # Unlike a NumPy array, a memoryview is fast for both slicing and indexing.
        views = memoryview(texts[text]), memoryview(sources[source])
        results[pair_index].extend(
            _extend_matches(matches, bounds, *views, seeding.min_words)
        )
    return results


def _find_candidate_positions(
    kmers: np.ndarray, source_kmers: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the positions of k-mers shared with the source, in runs long enough for a passage.

    An alignment starts and ends with enough matching words to offset the cost of an edit, so k-mers
    of that width bound it. This avoids aligning a too-short repeated phrase on each of its diagonals.
    """
    positions = np.flatnonzero(
        source_kmers[np.searchsorted(source_kmers[:-1], kmers)] == kmers
    )
    run_starts = find_run_starts(np.cumsum(np.diff(positions, prepend=0) > min_words))
    run_lengths = np.diff(run_starts, append=len(positions))
    extents = (
        positions[run_starts + run_lengths - 1] - positions[run_starts] + EDIT_COST
    )
    return positions[np.repeat(extents >= min_words, run_lengths)]


def _find_kmer_matches(
    kmers: np.ndarray,
    positions: np.ndarray,
    source_kmers: np.ndarray,
    first_positions: np.ndarray,
    width: int,
) -> Iterator[Match]:
    """Match k-mers to the first occurrence of each distinct source k-mer and merge diagonal runs."""
    indices = np.searchsorted(source_kmers[:-1], kmers)
    is_shared = source_kmers[indices] == kmers
    starts = positions[is_shared]
    source_starts = first_positions[indices[is_shared]]
    steps = np.arange(len(starts))
    runs = find_run_starts((starts - steps << 32) + source_starts - steps)
    lengths = np.append(runs[1:], len(starts)) - runs + width - 1
    return map(
        Match, starts[runs].tolist(), source_starts[runs].tolist(), lengths.tolist()
    )


def _extend_matches(
    matches: set[Match],
    bounds: MatchBounds,
    words: memoryview,
    source: memoryview,
    min_words: int,
) -> Iterator[Alignment]:
    """Align every chain, best first, unless a passage already covers it.

    Chaining a short match can cost more in edits than it adds in words, so each is also tried alone.
    """
    viable_starts = {
        match[:2] for match in matches if bounds.through(match) >= min_words
    }
    if not viable_starts:
        return
    # Single matches with the same start in both texts extend to the same alignment.
    pending_starts = set(viable_starts)
    is_covered = bytearray(len(words))
    chains = list(find_collinear_chains(matches))
    for chain in chains + [
        [match] for chain in chains if len(chain) > 1 for match in chain
    ]:
        if len(chain) == 1 and chain[0][:2] in pending_starts:
            pending_starts.remove(chain[0][:2])
        elif len(chain) == 1 or viable_starts.isdisjoint(match[:2] for match in chain):
            continue
        if is_covered.find(False, chain[0].start, chain[-1].end) < 0:
            continue
        for alignment in align_chain(chain, words, source):
            is_long = alignment.end - alignment.start - alignment.edits >= min_words
            if is_long and is_covered.find(False, alignment.start, alignment.end) >= 0:
                is_covered[alignment.start : alignment.end] = bytes([True]) * (
                    alignment.end - alignment.start
                )
                yield alignment


def _remove_passages(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the duplicate passages from each row; a later exact copy is one full-length passage."""
    rows = wrap_in_struct(
        docs.drop("removed_words", "passages"),
        id=doc_id(),
        digest=sha256(text_or_empty()),
    )
    joined = lookup_join(rows, duplicates, ["digest"], "left")

    zero, n_words = lit(0), col("n_words")
    full_passage = array(struct(zero, n_words, zero, n_words, zero, "first_id"))
    dtype = duplicates.schema["passages"].dataType
    is_later_copy = n_words.isNotNull() & ~col("id").eqNullSafe(col("first_id"))
    passages = coalesce(
        when(is_later_copy, full_passage.cast(dtype)), "passages", array().cast(dtype)
    )
    with_passages = joined.withColumn("passages", passages)
    has_passages = F.size("passages") > 0
    n_remaining = aggregate("gaps", zero, lambda acc, gap: acc + gap["length"])
    # Skip tokenizing texts that are removed entirely.
    text_to_split = when(n_remaining > 0, col("row.text")).otherwise("")
    with_gaps = with_passages.withColumn("gaps", _passage_gaps("passages", n_words))
    with_words = with_gaps.withColumn(
        "words", when(has_passages, split_keeping_whitespace(text_to_split))
    )

    gap_words = transform(
        "gaps", lambda gap: F.slice("words", gap["start"] + 1, gap["length"])
    )
    cleaned = regexp_replace(
        array_join(flatten(gap_words), ""), f"^[{WHITESPACE_CHARS}]+", ""
    )
    text = when(isnull("words"), col("row.text")).otherwise(cleaned)
    return with_words.select(
        col("row").withField("text", text).alias("row"),
        when(has_passages, n_words - n_remaining)
        .otherwise(0)
        .cast("long")
        .alias("removed_words"),
        "passages",
    ).select("row.*", "removed_words", "passages")


def _passage_gaps(passages_col: str, n_words: Column) -> Column:
    """Return the ``start`` and ``length`` of the gaps before, between and after sorted passages."""
    max_ends = aggregate(
        passages_col,
        array(lit(0)).cast("array<int>"),
        lambda ends, passage: array_append(
            ends, greatest(element_at(ends, -1), passage["end"])
        ),
    )
    return zip_with(
        max_ends,
        array_append(col(passages_col)["start"], n_words),
        lambda start, end: struct(
            start.alias("start"), greatest(end - start, lit(0)).alias("length")
        ),
    )
