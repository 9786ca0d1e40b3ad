"""Test SimHash grouping against brute-force pairwise comparison."""

import numpy as np
import pytest
import xxhash

from factorloom.llm import simhash
from factorloom.operators.components import connected_components
from tests.llm.corpus import (
    documents,
    preserves_edge_case_columns,
    generate_text,
    with_edge_case_columns,
)
from tests.support import make_df


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, radius):
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    labels = fingerprints
    while (
        labels
        != (new_labels := np.where(adjacency, labels, fingerprints.max()).min(axis=1))
    ).any():
        labels = new_labels
    return {
        fp: root
        for fp, root in zip(fingerprints.tolist(), labels.tolist())
        if fp != root
    }


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "É é\x0bB",
        "a\xa0b c\x1cd",
        "a b c d",
        generate_text(0, 70_000),
    ]
    actual = simhash.with_fingerprint(
        documents(spark, list(enumerate(texts)))
    ).collect()
    assert all(row.fingerprint % 2**64 == reference_simhash(row.text) for row in actual)


@pytest.mark.parametrize(
    "radius, shard_rows", [(3, 50_000), (3, 40), (6, 500), (0, 500)]
)
def test_connected_components_match_pairwise_comparison(spark, radius, shard_rows):
    rng = np.random.default_rng(radius)

    def flip_random_bits(values, num_flips):
        for _ in range(num_flips):
            values = values ^ 1 << rng.integers(64, size=len(values))
        return values

    seeds = rng.integers(-(2**63), 2**63, 600)
    same_low_bits = rng.integers(2**31, size=300) << 32
    dense_cluster = flip_random_bits(np.repeat(seeds[0], 400), 3)
    parts = [
        seeds,
        flip_random_bits(seeds, 3),
        flip_random_bits(seeds, 4),
        same_low_bits,
        flip_random_bits(same_low_bits, 3),
        dense_cluster,
    ]
    fingerprints = np.unique(np.concatenate(parts))
    fingerprints_df = make_df(
        spark, "fingerprint long", [(fp,) for fp in fingerprints.tolist()]
    )
    components_df = connected_components(
        simhash.find_near_duplicate_edges(fingerprints_df, radius, shard_rows)
    )
    assert dict(components_df.collect()) == reference_connected_components(
        fingerprints, radius
    )


def test_groups_exact_and_near_duplicates(spark, either_route):
    text = generate_text(0, 3000)
    rows = [
        (5, text),
        (3, text + " more"),
        (9, text.upper()),
        (4, generate_text(1, 50)),
    ]
    rows += [(8, None), (6, "")]
    rows += [(20 + i, text) for i in range(5)]
    groups = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    expected = {4: 4, 6: 6, 8: 6} | dict.fromkeys([3, 5, 9, *range(20, 25)], 3)
    assert {row.doc_id: row.component_id for row in groups} == expected


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b, text_c = (generate_text(i, 40) for i in range(3))
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (None, text_c),
        (None, text_c),
        (2, None),
    ]
    docs = with_edge_case_columns(documents(spark, rows), "fingerprint")
    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    deduped = deduped.collect()
    assert preserves_edge_case_columns(deduped, "fingerprint") and len(deduped) == 4
    assert {row[:2] for row in deduped} == {
        (7, text_a),
        (7, text_b),
        (None, text_c),
        (2, None),
    }


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
