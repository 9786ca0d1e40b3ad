"""Tests for the conditional random field: exact marginals, held-out accuracy and code switching."""

import itertools

import numpy as np
import pytest

from factorloom.llm.language import (
    fit_language_model,
    forward_backward,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    preserves_edge_case_columns,
    generate_text,
    with_edge_case_columns,
)
from tests.support import make_df

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    (lang, generate_text(i, 60, lang)) for lang in SYLLABLES for i in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, generate_text(0, 500)), ("dd", None), ("dd", "12 34")]
    return fit_language_model(
        with_edge_case_columns(
            make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS + invalid_rows)
        )
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 10))
    transitions = rng.normal(size=(3, 3))
    offsets = [0, 2, 7, 8, 10]
    marginals = np.zeros((3, 10))
    transition_counts = np.zeros((3, 3))
    for start, end in itertools.pairwise(offsets):
        positions = np.arange(start, end)
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]]
        weights = np.exp(
            scores[paths, positions].sum(axis=1) + transition_scores.sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, np.array(offsets[:-1]), transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


@pytest.mark.parametrize("evidence, stickiness", [(1, 3), (0.001, 12)])
def test_long_chain_marginals_match_sequential_forward_backward(evidence, stickiness):
    rng = np.random.default_rng(1)
    scores = evidence * rng.normal(size=(3, 1500))
    scores[0, 0] = scores[1, -1] = 3
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    forward, backward = [scores[:, 0]], [np.zeros(3)]
    for word_scores in scores.T[1:]:
        forward.append(
            word_scores + np.logaddexp.reduce(forward[-1] + transitions.T, axis=1)
        )
    for word_scores in scores.T[:0:-1]:
        backward.append(
            np.logaddexp.reduce(backward[-1] + word_scores + transitions, axis=1)
        )
    expected = np.exp(
        np.add(forward, backward[::-1]) - np.logaddexp.reduce(forward[-1])
    ).T
    actual, transition_counts = forward_backward(scores, np.array([0]), transitions)
    assert np.allclose(actual, expected) and np.allclose(
        transition_counts.sum(axis=0), expected[:, 1:].sum(axis=1)
    )


def test_learned_transitions_favour_same_language(model):
    assert model.languages == ("aa", "bb", "cc")
    assert (
        np.diag(model.transitions) > model.transitions[~np.eye(3, dtype=bool)].max() + 1
    ).all()


def test_model_is_invariant_to_row_order_and_duplicates(spark, model):
    refitted_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS[::-1] * 2).repartition(5)
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_held_out_texts_and_code_switching(spark, model):
    parts = [
        generate_text(100, 30, "aa"),
        generate_text(100, 50, "cc"),
        generate_text(100, 20, "bb"),
    ]
    texts = [
        *(generate_text(99, 5, lang).upper() for lang in SYLLABLES),
        " ".join(parts),
    ]
    actual = sorted(
        identify_languages(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert [row.lang_pred for row in actual] == ["aa", "bb", "cc", "cc"]
    assert actual[3].score == pytest.approx(0.5, abs=0.01)
    spans = [
        (texts[3][start : end + 1], lang) for start, end, lang in actual[3].lang_spans
    ]
    assert spans == list(zip(parts, ["aa", "cc", "bb"]))


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_long_text_is_classified_without_truncation(spark, model, gap):
    text = (
        f"{generate_text(1, 150_000, 'aa')} {generate_text(1, 250_000, 'bb')}".replace(
            " ", gap
        )
    )
    (row,) = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert (row.lang_pred, row.n_words, row.lang_spans[-1].end) == (
        "bb",
        400_000,
        len(text) - 1,
    )
    assert row.score == pytest.approx(0.625, abs=0.01)


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 — 🙂 ²"),
        (None, "kaki"),
        (4, "kaki"),
        (4, "kaki"),
        (5, "好"),
    ]
    docs = with_edge_case_columns(documents(spark, rows), "score")
    actual = identify_languages(docs, model).collect()
    assert preserves_edge_case_columns(actual) and len(actual) == len(rows)
    for row in actual:
        assert ((row.lang_pred, row.score) == ("und", 0)) == (row.doc_id in (1, 2, 3))
        assert row.n_foreign == (row.doc_id == 5)
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows, wanted", [([], ("und", 0)), (TRAINING_ROWS[:2], ("aa", 1))]
)
def test_model_with_zero_or_one_language(spark, rows, wanted):
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    row = identify_languages(documents(spark, [(1, "some words")]), model).first()
    assert (row.lang_pred, row.score) == wanted
