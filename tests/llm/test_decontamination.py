"""Tests that winnowing finds the same n-gram matches as a brute-force search."""

import random
import re

import pytest

from factorloom.llm.decontamination import find_contamination
from tests.llm.corpus import (
    documents,
    preserves_edge_case_columns,
    generate_text,
    with_edge_case_columns,
)
from tests.support import make_df, physical_plan

ITEMS_SCHEMA = "item_id long, text string"

parametrize_join_strategy = pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(text, items):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item)) for item_id, item in items if words(item)
    ):
        size = min(10, len(item_words))
        ngrams = {item_words[i : i + size] for i in range(len(item_words) - size + 1)}
        for start in range(len(doc_words) - size + 1):
            if doc_words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def assert_matches_brute_force(spark, rows, items, broadcast_bytes):
    docs = with_edge_case_columns(documents(spark, rows), "n_hit")
    result_df = find_contamination(
        docs, make_df(spark, ITEMS_SCHEMA, items), broadcast_bytes=broadcast_bytes
    )
    actual = result_df.collect()
    assert len(actual) == len(rows) and preserves_edge_case_columns(actual)
    for row in actual:
        assert (row.n_words, row.n_hit, row.items, row.contaminated) == brute_force(
            row.text, items
        )
        assert sum(end - start for start, end in row.hit_spans) == row.n_hit


@parametrize_join_strategy
def test_texts_with_small_vocabulary(spark, broadcast_bytes):
    rng = random.Random(4)

    def make_text(n_words):
        return "".join(
            rng.choices(["a ", "A, ", "b\n", "É_", "7-"], [5, 5, 9, 1, 1], k=n_words)
        )

    items = [
        (i, make_text(size))
        for i, size in enumerate([4, 6, 7, 9, 10, 11, 15, 30, 30, 40, 60, 0])
    ]
    items += [
        (20, "É 7"),
        (21, "7 7 7"),
        items[8],
        (99, items[8][1]),
        (None, make_text(30)),
        (5, None),
    ]
    rows = [(i, make_text(rng.randrange(120))) for i in range(150)]
    rows += [rows[0], (1, make_text(50)), (None, make_text(50)), (200, None), (201, "")]
    assert_matches_brute_force(spark, rows, items, broadcast_bytes)


@parametrize_join_strategy
def test_ignores_nine_word_overlap_and_flags_ten_at_end_of_long_text(
    spark, broadcast_bytes
):
    item = generate_text(0, 40)
    nine_words, ten_words = (" ".join(item.split()[7 : 7 + n]) for n in (9, 10))
    rows = [
        (1, f"x {nine_words} y"),
        (2, f"{generate_text(1, 200_000)} {ten_words.upper()}"),
    ]
    assert_matches_brute_force(spark, rows, [(0, item)], broadcast_bytes)


@parametrize_join_strategy
def test_common_item_prefix_present_in_all_documents(spark, broadcast_bytes):
    items = [
        (i, f"{generate_text(0, 9)} {i} {generate_text(i, 3)}") for i in range(150)
    ]
    rows = [
        (i, f"{generate_text(-i, 2)} {generate_text(0, 9)} {7 * i}") for i in range(40)
    ]
    assert_matches_brute_force(spark, rows, items, broadcast_bytes)


@parametrize_join_strategy
def test_empty_tables(spark, broadcast_bytes):
    assert_matches_brute_force(spark, [], [(0, "a b")], broadcast_bytes)
    assert_matches_brute_force(spark, [(0, "a b")], [], broadcast_bytes)


def test_small_benchmark_avoids_corpus_shuffle(spark):
    docs = spark.range(3).selectExpr("id as doc_id", "'a b' as text")
    result_df = find_contamination(docs, make_df(spark, ITEMS_SCHEMA, [(0, "a")]))
    assert "Exchange" not in physical_plan(result_df)
