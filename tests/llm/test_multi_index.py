"""Tests that the multi-index meets its recall target and is exact when all cells are probed."""

import math

import numpy as np
import pytest

from factorloom.llm import multi_index
from factorloom.llm.multi_index import (
    build_index,
    estimate_nprobe,
    search,
    select_valid_vectors,
)
from tests.llm.corpus import with_edge_case_columns
from tests.support import make_df

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors, k, every):
    vectors = vectors.astype(np.float32).astype(float)
    for query_id in range(0, len(vectors), every):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ]
        yield from (
            (query_id, rank + 1, i, scores[i]) for rank, i in enumerate(ranked_ids[:k])
        )


def build_test_index(spark, rows, **options):
    embeddings_df = with_edge_case_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "id", "vector", "cell"
    )
    return build_index(select_valid_vectors(embeddings_df), **options)


def test_cells_are_ordered_by_summed_distance():
    first_distances, second_distances = np.random.default_rng(0).integers(
        5, size=(2, 7)
    )
    cells = list(multi_index.nearest_cells(first_distances, second_distances))
    distances = np.add.outer(first_distances, second_distances).ravel()
    assert sorted(cells) == list(range(49)) and distances[cells].tolist() == sorted(
        distances
    )


def test_probing_all_cells_is_exact_with_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "_LANE_QUERIES", 25)
    vectors = np.random.default_rng(1).normal(size=(600, 7))
    vectors[::3] = vectors[0]
    index = build_test_index(
        spark, list(enumerate(vectors.tolist())), sample_rows=200, shard_rows=50
    )
    result_df = search(index, index.entries.filter("id % 10 = 0"), 20, cells=10_000)
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force(vectors, 20, every=10)
    )
    assert max(row[1] for row in index.entries.groupBy("shard").count().collect()) < 80


def test_pruning_duplicate_vectors_preserves_top_k(spark, either_route):
    vectors = np.random.default_rng(3).normal(size=(300, 6))
    vectors[::3] = 5 * vectors[0]
    index = build_test_index(spark, list(enumerate(vectors.tolist())), shard_rows=40)
    pruned_index = multi_index.prune_duplicate_vectors(index, 4)
    expected_ids = [i for i in range(300) if i % 3 or i <= 12]
    assert sorted(row.id for row in pruned_index.entries.collect()) == expected_ids
    assert (pruned_index.cell_sizes.sum(), index.cell_sizes.sum()) == (
        len(expected_ids),
        300,
    )
    result_df = search(index, index.entries, 4, cells=10_000)
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force(vectors, 4, every=1)
    )


@pytest.mark.parametrize("spread, most_cells", [(0.15, 0.25), (30, 0.9)])
def test_recall_on_clustered_and_unclustered_vectors(spark, spread, most_cells):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 32))[rng.integers(40, size=4000)]
    vectors = (centroids + spread * rng.normal(size=(4000, 32))) * rng.uniform(
        0.7, 1.3, (4000, 1)
    )
    index = build_test_index(
        spark, list(enumerate(vectors.tolist())), sample_rows=1000, shard_rows=1000
    )
    queries_df = index.entries.filter("id % 10 = 0")
    nprobe = estimate_nprobe(index, queries_df, 20, trial_queries=100)
    actual = {
        (row.query_id, row.vec_id)
        for row in search(index, queries_df, 20, nprobe).collect()
    }
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force(vectors, 20, every=10)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
    assert nprobe < most_cells * np.count_nonzero(index.cell_sizes)


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        (0, [1, 2]),
        (1, [3]),
        (2, [1, 1]),
        (2, [1, 1]),
        (2, [9, 9]),
        (None, [5, 5]),
    ]
    index = build_test_index(spark, rows + list(enumerate(invalid_vectors, 10)))
    result_df = search(index, index.entries.filter("id = 0"), 20, cells=1)
    assert sorted(map(tuple, result_df.collect())) == [(0, 1, 1, 3.0), (0, 2, 2, 3.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    index = build_test_index(spark, rows)
    assert search(
        index, index.entries, 5, estimate_nprobe(index, index.entries, 5)
    ).isEmpty()
