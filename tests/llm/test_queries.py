"""Tests for the built-in corpus reports on the sample tables."""

import duckdb
import pytest
from pyspark.sql.functions import sha2

from factorloom.llm import queries, queries_sql
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return queries.read_corpus_table(spark, folder, "documents")


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.archived_pages])
def test_reports_match_reference_sql(spark, folder, query):
    reference_sql = getattr(queries_sql, query.__name__.upper())
    assert_matches_sql(query(spark, folder), reference_sql, folder)


def test_language_accuracy_on_held_out_documents(spark, folder, docs):
    held_out_df = (
        queries.document_languages(spark, folder)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    rows = held_out_df.select("lang", "lang_pred").collect()
    assert len(rows) > 300 and sum(
        row.lang == row.lang_pred for row in rows
    ) >= 0.97 * len(rows)


def test_tokens_decode_to_original_text(spark, folder, docs):
    decoded_df = queries.token_round_trip(spark, folder).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(
        decoded_df, docs.select("doc_id", sha2("text", 256).alias("decoded_sha256"))
    )


def test_all_three_dedup_reports_detect_exact_duplicates(spark, folder, docs):
    texts = dict(docs.select("doc_id", "text").collect())
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    duplicates = {
        i: first_id_by_text[text]
        for i, text in texts.items()
        if first_id_by_text[text] != i and len(text) > 300
    }
    assert duplicates
    for report in (queries.repeated_sentences, queries.repeated_strings):
        fully_removed = (
            report(spark, folder)
            .filter("n_removed = n_bytes")
            .select("doc_id")
            .collect()
        )
        assert set(duplicates) <= {row.doc_id for row in fully_removed}
    cluster_by_id = dict(
        queries.near_duplicates(spark, folder).drop("fingerprint").collect()
    )
    assert all(
        cluster_by_id[doc_id] == cluster_by_id[original_id]
        for doc_id, original_id in duplicates.items()
    )


def test_detected_licenses_match_notices_in_text(spark, folder, docs):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License": "MIT",
    }
    for row in queries.document_licenses(spark, folder).join(docs, "doc_id").collect():
        assert row.licenses == ",".join(
            name for phrase, name in license_by_phrase.items() if phrase in row.text
        )


def test_nearest_neighbours_meet_recall_target(spark, folder):
    expected = duckdb.sql(f"""
        WITH e AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM '{folder}/embeddings.parquet')
        SELECT q.vec_id, c.vec_id FROM e q, e c WHERE q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
        QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY -list_dot_product(q.v, c.v)) <= 20
        """).fetchall()
    neighbours = queries.nearest_neighbours(spark, folder).collect()
    actual = {(row.query_id, row.vec_id) for row in neighbours}
    assert len(actual) == len(expected) and len(actual & set(expected)) >= 0.9 * len(
        expected
    )
