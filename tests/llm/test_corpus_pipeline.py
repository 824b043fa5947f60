"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql.functions import concat, lit, unhex

import corpus_pipeline
from ratedbooks.sources.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    split,
    with_clashing_columns,
)


def corpus() -> list[tuple]:
    rng = Random(7)
    clean_rows = [
        (n, random_text(rng, 200, language), language, f"source {n % 4}")
        for n, language in enumerate(list(SYLLABLES) * 30)
    ]
    return [
        *clean_rows,
        (100, "12345 ?!", "north", "source 0"),
        (101, None, None, None),
        (200, clean_rows[0][1].replace(" ", "\n"), *clean_rows[0][2:]),
        clean_rows[1],
        (300, apply_random_edits(rng, clean_rows[2][1], 2), *clean_rows[2][2:]),
    ]


def test_each_stage_outputs_expected_documents(spark):
    input_docs = docs = with_clashing_columns(documents(spark, corpus()))
    stage_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, ""))
        stage_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    clean_counts = Counter(range(90))
    assert stage_counts[:3] == [
        clean_counts + Counter([200, 1, 300]),
        clean_counts + Counter([300]),
        clean_counts,
    ]
    source_counts = Counter(doc_id % 4 for doc_id in stage_counts[3].elements())
    assert source_counts == {
        n: round(90 * weight / 13) for n, weight in enumerate([5, 2, 1, 5])
    }
    assert stage_counts[4] == stage_counts[3]


def test_each_stage_handles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    counts = [stage(spark, docs, "").count() for _, stage in corpus_pipeline.STAGES]
    non_blank_count = sum(bool(split(text)) for _, text in edge_case_rows())
    assert counts == [
        non_blank_count - 1,
        10,
        12,
        non_blank_count,
        len(edge_case_rows()) + 2 * 29,
    ]


def test_each_stage_handles_invalid_utf8(spark):
    # Deliberately corrupt the text by appending invalid UTF-8 bytes.
    corrupt_text = concat("text", unhex(lit("FFC3")).cast("string"))
    docs = documents(spark, [(1, "some words", "north", "a")]).withColumn(
        "text", corrupt_text
    )
    assert [stage(spark, docs, "").count() for _, stage in corpus_pipeline.STAGES] == [
        1
    ] * 5


def test_empty_input_produces_no_batches(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    batches = corpus_pipeline.run(spark, str(tmp_path))
    assert "batch_id" in batches.columns and batches.isEmpty()
