"""Build training batches from raw documents: filter by language, deduplicate, mix and pack.

Every stage takes the session, the previous stage's output, and the source directory. All stages
except the last preserve the input columns, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratedbooks.llm.columns import wrap_in_struct, row_hash, text_or_empty, word_count
from ratedbooks.llm.exact_dedup import DigestIndex
from ratedbooks.llm.jaccard_join import drop_near_duplicates
from ratedbooks.llm.language_id import fit_classifier, filter_by_language_score
from ratedbooks.llm.mixing import MixtureConfig, mix
from ratedbooks.llm.packing import pack, chunk_by_words
from ratedbooks.llm.queries import SOURCE_WEIGHTS, read_documents
from ratedbooks.sources.scratch import materialize_result, scratch_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no single known language.

    The classifier is trained on documents with a ``lang`` label and applied to all documents.
    """
    return filter_by_language_score(docs, fit_classifier(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id (nulls last)."""
    return DigestIndex(spark, scratch_folder(spark).path).deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each up to three times, to match the target source weights.

    Output is grouped by shard and shuffled within each shard. A null source is treated as a
    separate source, and documents with no words are never sampled.
    """
    wrapped = wrap_in_struct(
        docs, source=col("source"), size=word_count(text_or_empty()), lot=row_hash(docs)
    )
    config = MixtureConfig(SOURCE_WEIGHTS, whole_documents=True)
    sampled = mix(wrapped, col("size"), config, identity=["lot"]).rows
    return sampled.sortWithinPartitions("shard", "position").select("row.*")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk all rows, including duplicates, and assign each non-empty sequence a batch and slot."""
    return pack(chunk_by_words(docs))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
