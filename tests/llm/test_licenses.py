"""Tests for detecting verbatim and edited license text, using synthetic notices."""

import random
import re

import pytest

from factorloom.llm.license_texts import STANDARD_TEMPLATES
from factorloom.llm.licenses import find_licenses, licenses_per_document, plan_bands
from tests.llm.corpus import documents, generate_text, with_edge_case_columns
from tests.support import physical_plan


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_lsh_bands_meet_false_negative_bound():
    assert plan_bands(3, 5, 0.8, 0.001) == (3, 1, 1, 1)
    assert plan_bands(8, 5, 0.8, 0.001) == (5, 2, 1, 1)
    # A nine-word template can match with one of its five shingles missing, so the Jaccard
    # similarity of a four-shingle window can be as low as 3 / 5.
    bands = plan_bands(9, 5, 0.8, 0.001).bands
    assert (1 - 0.6**2) ** bands <= 0.001 < (1 - 0.6**2) ** (bands - 1)
    assert max(plan_bands(n, 5, 0.8, 0.001).bands for n in range(1, 3000)) == bands


def test_identifies_every_template_at_any_offset(spark):
    cases = [
        (offset, *template)
        for offset in (0, 1, 1010, 1023, 2049)
        for template in STANDARD_TEMPLATES
    ]
    rows = [
        (
            i,
            f"{generate_text(i, offset)}\n# {license_text.upper().replace(' ', chr(10), 2)} {generate_text(i, i % 3)}",
        )
        for i, (offset, _, license_text) in enumerate(cases)
    ]
    matches_df = find_licenses(documents(spark, rows)).select(
        "doc_id", "first_word", "license"
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (i, *case[:2]) for i, case in enumerate(cases)
    ]


def test_edited_copies_match_by_exact_containment(spark):
    rng = random.Random(7)
    clause = [f"w{i}" for i in range(64)]
    rows, containment_by_id = [], {}
    for i in range(200):
        edited = list(clause)
        for _ in range(rng.randint(1, 4)):
            offset = rng.randrange(len(edited))
            edited[offset : offset + rng.randint(0, 1)] = ["other"] * rng.randint(0, 2)
        rows.append(
            (
                i,
                f"{generate_text(i, i % 17)} {' '.join(edited)} {generate_text(-i, 30)}",
            )
        )
        containment_by_id[i] = len(shingles(edited) & shingles(clause)) / len(
            shingles(clause)
        )
    docs = documents(spark, rows)
    actual = licenses_per_document(
        docs, find_licenses(docs, [("X", " ".join(clause))])
    ).collect()
    expected = {
        i: score if score >= 0.8 else 0 for i, score in containment_by_id.items()
    }
    assert {row.doc_id: row.containment for row in actual} == expected
    assert 20 < sum(score < 0.8 for score in containment_by_id.values()) < 180


def test_large_template_catalogue(spark):
    catalogue = [
        (f'"é\\{i}', " ".join(f"t{i}w{j}" for j in range(200))) for i in range(450)
    ]
    docs = documents(
        spark, [(i, f"{generate_text(i, 50)} {catalogue[i][1]}") for i in (0, 77, 449)]
    )
    actual = (
        find_licenses(docs, catalogue)
        .select("doc_id", "license", "first_word")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (i, catalogue[i][0], 50) for i in (0, 77, 449)
    ]


def test_edge_case_rows(spark):
    notice = "All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, "All rights"),
        (None, notice),
        (4, notice),
        (4, notice),
    ]
    rows += [
        (5, f"{notice} {generate_text(0, 200_000)} Released under the MIT License"),
        (5, "none"),
    ]
    docs = with_edge_case_columns(documents(spark, rows), "words", "license")
    actual = licenses_per_document(docs, find_licenses(docs)).collect()
    counts = sorted(
        (row.doc_id or 0, len(row.licenses), row.n_matches) for row in actual
    )
    expected = [(0, 1), (1, 0), (2, 0), (3, 0), (4, 1), (4, 1), (5, 0), (5, 2)]
    assert counts == [(doc_id, n, n) for doc_id, n in expected]


def test_avoids_python_udfs_and_handles_empty_inputs(spark):
    assert not re.search(
        "Python|Arrow", physical_plan(find_licenses(documents(spark, [(1, "a")])))
    )
    assert find_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_licenses(documents(spark, []), [("X", "...")])
