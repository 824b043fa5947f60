"""Test the corpus queries on sample tables with injected nulls."""

from __future__ import annotations

import html
import re

import duckdb
import numpy as np
import pytest

from ratedbooks.crosscheck import build_sql
from ratedbooks.llm import queries
from tests.llm.corpus import split
from tests.support import as_multiset, dtypes, executed_plans

NULLABLE_COLUMNS = {
    "documents": ("text", "lang", "source"),
    "pages": ("url", "html"),
    "embeddings": ("embedding",),
}

EXPECTED_SCHEMAS = {
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.source_mixture: "doc_id:bigint,size:bigint,source_size:bigint,target:double,"
    "taken:bigint",
    queries.document_likelihoods: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.document_licences: "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,"
    "last_word:bigint,base_labels:string,labels:string,score:double",
    queries.near_duplicate_vectors: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
}


@pytest.fixture(scope="module")
def tables(data_dir):
    connection = duckdb.connect()
    for table, columns in NULLABLE_COLUMNS.items():
        null_exprs = ", ".join(
            f"if(row_number() OVER () % 41 = {n}, NULL, {name}) AS {name}"
            for n, name in enumerate(columns)
        )
        path = data_dir / "sf0.01" / f"{table}.parquet"
        connection.sql(
            f"CREATE TABLE {table} AS SELECT * REPLACE ({null_exprs}) FROM '{path}'"
        )
    return connection


@pytest.fixture(scope="module")
def run(spark, tables, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("corpus")
    for table in NULLABLE_COLUMNS:
        tables.table(table).write_parquet(str(source_dir / f"{table}.parquet"))

    def run_query(query):
        with executed_plans(spark) as plans:
            result = query(spark, str(source_dir))
            rows = result.collect()
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
        )
        if query in EXPECTED_SCHEMAS:
            assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
        return result, sorted(rows, key=lambda row: row[0])

    return run_query


@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.near_duplicate_documents]
)
def test_query_matches_reference_sql(run, tables, query):
    (result, rows), expected = run(query), tables.sql(build_sql(query.__name__))
    assert result.dtypes == dtypes(expected)
    assert as_multiset(rows) == as_multiset(expected.fetchall())


def test_language_detection_is_accurate_on_held_out_documents(run, tables):
    _, rows = run(queries.document_languages)
    labels = dict(
        tables.sql(
            "SELECT doc_id, if(text IS NULL, 'und', lang) FROM documents"
        ).fetchall()
    )
    held_out_rows = [row for row in rows if row.held_out and labels[row.doc_id]]
    assert len(rows) == len(labels) and 0.15 < len(held_out_rows) / len(rows) < 0.25
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) > 0.98
    )


def test_held_out_likelihood_exceeds_unigram_baseline(run):
    _, rows = run(queries.document_likelihoods)
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_page_texts_extracts_article_content(run, tables):
    def extract_article(page: str | None) -> str:
        body = re.search("<article>(.*)</article>", page, re.DOTALL)[1] if page else ""
        blocks = (
            html.unescape(re.sub("<.*?>", "", part)) for part in re.split("<p>", body)
        )
        return "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())

    pages = tables.sql("SELECT html FROM pages ORDER BY page_id").fetchall()
    assert [row.text for row in run(queries.page_texts)[1]] == [
        extract_article(page) for (page,) in pages
    ]


def test_word_counts_reconcile_with_input(run, tables):
    texts = tables.sql("SELECT text FROM documents ORDER BY doc_id").fetchall()
    word_counts = [len(split(text)) for (text,) in texts]
    _, deduplicated = run(queries.repeated_passages)
    assert [
        len(split(row.text)) + row.removed_words for row in deduplicated
    ] == word_counts
    assert sum(row.n_tokens for row in run(queries.packed_batches)[1]) == sum(
        word_counts
    )

    _, mixture = run(queries.source_mixture)
    assert [row.size for row in mixture] == word_counts
    assert sum(row.taken for row in mixture) == pytest.approx(sum(word_counts), abs=11)
    assert all(row.taken <= 3 * row.size for row in mixture)


def test_licence_and_vector_queries_preserve_row_counts(run, tables):
    _, licence_rows = run(queries.document_licences)
    assert len(licence_rows) == len(tables.table("documents"))
    assert {"mit", "gpl-3"} <= {row.labels for row in licence_rows}
    assert len(run(queries.near_duplicate_vectors)[1]) == len(
        tables.table("embeddings")
    )
