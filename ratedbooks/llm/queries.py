"""Queries that apply each corpus operator to a full table with production parameters.

A source is a directory containing ``documents.parquet``, ``pages.parquet`` or
``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    col,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    sort_array,
    zeroifnull,
)

from ratedbooks.llm.columns import doc_id, in_fold, text_or_empty, word_count
from ratedbooks.llm.embedding_dedup import cluster_embeddings
from ratedbooks.llm.exact_dedup import DigestIndex
from ratedbooks.llm.html_extraction import extract_main_text
from ratedbooks.llm.jaccard_join import cluster_by_jaccard
from ratedbooks.llm.language_id import fit_classifier, identify_languages
from ratedbooks.llm.licence_templates import MENTIONS
from ratedbooks.llm.licences import scan_licences
from ratedbooks.llm.lm_scoring import score_texts, train_language_model
from ratedbooks.llm.mixing import MixtureConfig, mix
from ratedbooks.llm.packing import pack, chunk_by_words
from ratedbooks.llm.substring_dedup import remove_repeated_passages
from ratedbooks.operators.joins import join_null_safe
from ratedbooks.sources.scratch import materialize, scratch_folder
from ratedbooks.sources.warehouse import table_path

# Assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents table from a source directory."""
    return spark.read.parquet(table_path(source, "documents"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, with one of five folds ``held_out`` from training."""
    docs = read_documents(spark, source)
    held_out = in_fold(0, 5)
    classifier = fit_classifier(docs.where(~held_out))
    rows = docs.select(doc_id(), held_out.alias("held_out"), "text")
    return identify_languages(rows, classifier).drop("text")


def packed_batches(spark: SparkSession, source: str) -> DataFrame:
    """Chunk every document into sequences and assign them to length-bucketed training batches."""
    return pack(chunk_by_words(read_documents(spark, source)))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    cleaned = remove_repeated_passages(
        read_documents(spark, source).select(doc_id(), "text")
    )
    return cleaned.select(
        "doc_id",
        "removed_words",
        size("passages").alias("n_passages"),
        array_distinct("passages.source_doc_id").alias("source_doc_ids"),
        "passages",
        "text",
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    clusters = cluster_by_jaccard(
        read_documents(spark, source), shingle_words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every web page, along with its length in code points."""
    pages = spark.read.parquet(table_path(source, "pages")).select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Count the words sampled from each document, across epochs, for a corpus-sized mixture."""
    doc_sizes = read_documents(spark, source).select(
        doc_id(),
        col("source").cast("string"),
        word_count(text_or_empty()).alias("size"),
    )
    docs = materialize(doc_sizes.withColumn("row", monotonically_increasing_id()))
    mixture = mix(
        docs, col("size"), MixtureConfig(SOURCE_WEIGHTS), identity=doc_sizes.columns
    )
    sampled_sizes = mixture.rows.groupBy("row").agg(F.sum("taken").alias("taken"))
    rows = join_null_safe(
        docs.join(sampled_sizes, "row", "left"), broadcast(mixture.sources), ["source"]
    )
    return rows.select(
        "doc_id", "size", "source_size", "target", zeroifnull("taken").alias("taken")
    )


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a language model trained with one of seven folds ``held_out``."""
    docs = read_documents(spark, source)
    held_out = in_fold(2, 7)
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(int(model.symbol_counts.sum())).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_duplicates(
    spark: SparkSession, source: str, index: str | None = None
) -> DataFrame:
    """Identify the document to keep per text, using the digest index at ``index`` or a new one."""
    digest_index = DigestIndex(spark, index or scratch_folder(spark).path)
    return digest_index.admit(read_documents(spark, source)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def document_licences(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's licence labels and where the three ``MENTIONS`` templates match."""

    def concat_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(col(matches_col)["label"])), ",")

    mentions = F.filter("matches", lambda match: match["template"] < len(MENTIONS))
    scanned = scan_licences(read_documents(spark, source)).withColumn(
        "mentions", mentions
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        concat_labels("mentions").alias("base_labels"),
        concat_labels("matches").alias("labels"),
        zeroifnull(array_max("matches.score")).alias("score"),
    )


def near_duplicate_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Cluster embeddings that have a cosine similarity of at least 0.95."""
    return cluster_embeddings(
        spark.read.parquet(table_path(source, "embeddings")), threshold=0.95
    )
