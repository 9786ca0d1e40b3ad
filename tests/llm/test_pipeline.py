"""Tests that each corpus pipeline stage removes only the expected rows and text."""

import pytest

import corpus_pipeline
from factorloom.session import materialize
from tests.llm.corpus import (
    SYLLABLES,
    preserves_edge_case_columns,
    generate_text,
    with_edge_case_columns,
)
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "n_words",
    "fingerprint",
    "contaminated",
    "decoded",
)

CLEAN_DOCS = [
    (i, generate_text(i, 900, lang), lang) for i, lang in enumerate([*SYLLABLES] * 5)
]
QUESTION, PASSAGE, OWN = (
    generate_text(50, 30),
    CLEAN_DOCS[3][1][100:700],
    generate_text(51, 900) + "#",
)
EDGE_CASE_DOCS = [
    (20, "1234 !!", "aa"),
    (21, None, None),
    (22, " ".join(generate_text(52, 90, lang) for lang in SYLLABLES), None),
    (27, "Выдуманный текст без метки", None),
    CLEAN_DOCS[0],
    (23, CLEAN_DOCS[1][1], None),
    (None, CLEAN_DOCS[2][1] + " ", "cc"),
    (24, OWN + PASSAGE, "aa"),
    (25, PASSAGE, "aa"),
    (26, f"{generate_text(53, 200)} {QUESTION}", "aa"),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(spark, "item_id long, text string", [(0, QUESTION)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, folder):
    docs = with_edge_case_columns(
        make_df(spark, DOCUMENTS_SCHEMA, CLEAN_DOCS + EDGE_CASE_DOCS),
        *CONFLICTING_COLUMNS,
    )
    input_dtypes = docs.dtypes
    remaining_ids = [row[0] for row in CLEAN_DOCS + EDGE_CASE_DOCS]
    removed_ids_by_stage = [[20, 21, 22, 27], [0, 23, None], [25], [26], []]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            remaining_ids, key=str
        )

    rows = docs.sort("doc_id").collect()
    assert [row.text for row in rows] == [*(text for _, text, _ in CLEAN_DOCS), OWN]
    assert all(row.decodes_exactly and row.n_chars == len(row.text) for row in rows)
    assert preserves_edge_case_columns(rows, *CONFLICTING_COLUMNS)


@pytest.mark.parametrize(
    "name, wanted",
    [
        ("language_id", [3, 3, 4, 4, 5, None]),
        ("simhash_near_dedup", [1, 3, 4, 4, 5, None]),
        ("suffix_array_dedup", [1, 2, 3, 3, 4, 4, 5, None]),
        ("decontamination", [1, 2, 3, 3, 4, 4, 5, None]),
        ("byte_bpe", [1, 2, 3, 3, 4, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, name, wanted):
    texts = [
        (1, None),
        (2, ""),
        *[(3, generate_text(3, 40))] * 2,
        (4, generate_text(4, 40)),
        (4, generate_text(5, 40)),
    ]
    texts += [(5, generate_text(6, 200_000)), (None, generate_text(7, 40))]
    rows = [(doc_id, text, "aa" if doc_id == 3 else None) for doc_id, text in texts]
    docs = with_edge_case_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), *CONFLICTING_COLUMNS
    )
    actual = dict(corpus_pipeline.STAGES)[name](spark, docs, folder).collect()
    assert sorted((row.doc_id for row in actual), key=str) == wanted
    assert all(row[:2] in texts for row in actual) and preserves_edge_case_columns(
        actual, *CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize("extra, values", [("", ()), (", n_chars int", (5,))])
def test_substring_dedup_preserves_input_schema(spark, folder, extra, values):
    docs = make_df(spark, f"doc_id long, text string{extra}", [(1, "Short", *values)])
    deduplicated_df = corpus_pipeline.cut_repeated_strings(spark, docs, folder)
    assert (deduplicated_df.dtypes, deduplicated_df.collect()) == (
        docs.dtypes,
        docs.collect(),
    )


@pytest.mark.parametrize(
    "rows, wanted", [([], []), ([(1, "No label here."), (2, "?")], [1])]
)
def test_pipeline_handles_empty_and_unlabelled_input(spark, folder, rows, wanted):
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, folder).collect()
    ] == wanted
