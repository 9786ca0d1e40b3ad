"""Test suffix-array deduplication against a brute-force substring scan."""

import random
import re

import pytest

from factorloom.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpus import (
    documents,
    preserves_edge_case_columns,
    generate_text,
    with_edge_case_columns,
)


def brute_force(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            [m.span() for m in re.finditer(b"x+", duplicate_mask)],
            deduped_bytes,
        )
    return results


def collect_results(deduped_df):
    return {
        row.doc_id: ([tuple(s) for s in row.removed], row.kept)
        for row in deduped_df.collect()
    }


@pytest.mark.parametrize(
    "length, shard_bytes", [(2, 500), (9, 500), (14, 1 << 20), (20, 2000)]
)
def test_matches_brute_force_on_small_alphabet(spark, length, shard_bytes):
    rng = random.Random(length)
    texts = (
        "".join(rng.choices("ab\0é", [9, 9, 1, 1], k=rng.randrange(300)))
        for _ in range(80)
    )
    rows = list(zip(rng.sample(range(-500, 500), 80), texts))
    deduped_df = remove_repeated_strings(
        documents(spark, rows), length, shard_bytes=shard_bytes
    )
    assert collect_results(deduped_df) == brute_force(rows, length)


@pytest.mark.parametrize(
    "shard_bytes, fan_out", [(20_000, 3), (20_000, 512), (8 << 20, 512)]
)
def test_matches_brute_force_on_duplicates_frequent_lines_and_long_texts(
    spark, shard_bytes, fan_out
):
    line = generate_text(0, 30)
    long_text = generate_text(1, 30_000)
    rows = [
        (i, f"{generate_text(i, 20)}{i}{line[: 60 + i % 70]}{i}{generate_text(-i, 20)}")
        for i in range(2, 300)
    ]
    rows += [(400 + i, line) for i in range(50)]
    rows += [
        (500, long_text),
        (501, long_text.replace("kaki", "_")),
        (502, "ab" * 120_000),
    ]
    rows += [
        (503, None),
        (504, ""),
        (505, "z" * 100),
        (506, "y" * 101),
        (507, "z" * 99),
    ]
    deduped_df = remove_repeated_strings(
        documents(spark, rows), shard_bytes=shard_bytes, fan_out=fan_out
    )
    assert collect_results(deduped_df) == brute_force(rows, 100)


def test_matches_brute_force_on_sample_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(
        "doc_id", "text"
    )
    assert collect_results(remove_repeated_strings(docs)) == brute_force(
        docs.collect(), 100
    )


def test_whole_characters_extends_spans_to_utf8_boundaries(spark):
    docs = documents(spark, [(1, "éabcé"), (2, "1©abcè2")])
    assert collect_results(remove_repeated_strings(docs, 4))[2] == (
        [(2, 7)],
        b"1\xc2\xa82",
    )
    assert collect_results(remove_repeated_strings(docs, 4, whole_characters=True))[
        2
    ] == ([(1, 8)], b"12")


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (8, text_b + "1"),
        (8, text_b + "2"),
        (None, None),
    ]
    deduped_rows = remove_repeated_strings(
        with_edge_case_columns(documents(spark, rows), "kept")
    ).collect()
    assert preserves_edge_case_columns(deduped_rows)
    lengths = sorted((row.doc_id or 99, len(row.kept)) for row in deduped_rows)
    assert lengths == [
        (7, len(text_a)),
        (7, len(text_a)),
        (8, 1),
        (8, len(text_b) + 1),
        (99, 0),
        (99, 0),
    ]


def test_empty_input(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []
