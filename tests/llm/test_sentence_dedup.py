"""Test sentence-span deduplication against a brute-force reference implementation."""

import random
import re

import pytest

from factorloom.llm.sentence_dedup import SpanRules, remove_repeated_sentences
from tests.llm.corpus import (
    documents,
    preserves_edge_case_columns,
    generate_text,
    with_edge_case_columns,
)

SENTENCE_PATTERN = re.compile(
    r"(?=\S).*?(?:[.!?](?=\s)|[。！？]|$)\s*", re.ASCII | re.MULTILINE
)


def brute_force(rows, rules):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        matches = list(SENTENCE_PATTERN.finditer(text or ""))
        normalized = [b"".join(match[0].encode().split()) for match in matches]

        def is_valid_span(start, end, normalized=normalized):
            size = sum(map(len, normalized[start:end]))
            return size >= (
                rules.min_bytes
                if end - start >= rules.sentences
                else rules.enough_bytes
            )

        candidates = [
            (a, b)
            for b in range(len(matches) + 1)
            for a in range(b)
            if is_valid_span(a, b)
        ]
        spans = {
            (a, min(y for x, y in candidates if x == a))
            for a in {a for a, _ in candidates}
        }
        uncovered_ends = {b for _, b in candidates} - {b for _, b in spans}
        spans |= {(max(x for x, y in candidates if y == b), b) for b in uncovered_ends}
        removed_offsets = set()
        for start, end in sorted(spans):
            if b"".join(normalized[start:end]) in seen:
                removed_offsets.update(
                    range(matches[start].start(), matches[end - 1].end())
                )
            seen.add(b"".join(normalized[start:end]))
        results[doc_id] = "".join(
            c for i, c in enumerate(text or "") if i not in removed_offsets
        )
    return results


def kept(docs, *rules):
    return {
        row.doc_id: row.kept
        for row in remove_repeated_sentences(docs, *rules).collect()
    }


@pytest.mark.parametrize(
    "rules", [SpanRules(3, 1, 1000), SpanRules(3, 12, 20), SpanRules(1, 1, 1)]
)
def test_matches_brute_force_on_repetitive_texts(spark, either_route, rules):
    rng = random.Random(1)
    parts = [
        "A b. ",
        "Cé!  ",
        "d\n",
        "\n",
        "v1.2 e? ",
        "好。",
        "f g h i j k l m. ",
        " ",
        "n",
    ]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(25)))) for i in range(60)]
    assert kept(documents(spark, rows), rules) == brute_force(rows, rules)


def test_removes_duplicate_passages_and_documents_but_keeps_short_repeats(spark):
    passage = generate_text(0, 56)
    first = generate_text(1, 40)
    second = generate_text(2, 40)
    rows = [
        (1, f"{first} {passage} Yes. No. So."),
        (2, f"Yes. No. So. {second}\n{passage.replace(' ', '  ')}\nThe end."),
        (3, f"{first} {passage} Yes. No. So."),
    ]
    expected = {1: rows[0][1], 2: f"Yes. No. So. {second}\nThe end.", 3: ""}
    assert kept(documents(spark, rows)) == expected


def test_removes_duplicate_at_end_of_long_text(spark):
    ending = generate_text(0, 64)
    long_text = generate_text(1, 200_000)
    assert (
        kept(documents(spark, [(1, ending), (2, f"{long_text} {ending}")]))[2]
        == long_text + " "
    )


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text = generate_text(1, 40)
    rows = [(None, text), (7, text), (7, text), (8, None), (8, " \n"), (9, "")]
    deduped_rows = remove_repeated_sentences(
        with_edge_case_columns(documents(spark, rows), "kept")
    ).collect()
    assert preserves_edge_case_columns(deduped_rows)
    actual = sorted((row.doc_id or 99, row.kept) for row in deduped_rows)
    assert actual == [(7, text), (7, text), (8, ""), (8, " \n"), (9, ""), (99, "")]


def test_empty_input(spark):
    assert kept(documents(spark, [])) == {}
