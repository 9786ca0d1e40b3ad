"""Approximate maximum inner product search with an inverted multi-index.

Each half of a vector has its own codebook, and a pair of centroids defines a cell (Babenko and
Lempitsky, "The Inverted Multi-Index", 2012). A query probes cells in order of summed distance using
a heap, and the entries in those cells are reranked on their original vectors. The number of cells
to probe is tuned by measuring recall against brute-force search.

Rows with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite
component. Duplicate ids keep the lexicographically smallest vector. Shorter vectors are
zero-padded. Other columns are ignored, and empty input gives empty output.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from factorloom.llm.arrays import concat_ranges, group_indices
from factorloom.operators.joins import restrict_to_universe
from factorloom.operators.ranking import top_per_group
from factorloom.operators.skew import broadcast_if_few, fan_out
from factorloom.session import materialize

_SCORED = "query_id long, vec_id long, score double, cell int"

# Target number of entries per cell, and the maximum number of centroids per codebook.
_CELL_ENTRIES = 16
_MAX_CENTROIDS = 1024
_KMEANS_ROUNDS = 15

# Queries per task for one shard, and queries per scoring block.
_LANE_QUERIES = 10_000
_BLOCK_QUERIES = 512


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, the size of each cell, and every vector with its cell and shard.

    Entries are ordered by cell and split into equal-sized shards, so a large cell spans several.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    cell_sizes: np.ndarray
    shard_rows: int
    entries: DataFrame


def select_valid_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``id`` and a double-precision ``vector`` for valid rows, deduplicated by id."""
    vectors = df.select(col(id_col).cast("long"), col(vector_col).cast("array<double>"))
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("id") & is_finite & exists("vector", lambda x: x != 0)
    vectors = vectors.toDF("id", "vector").filter(is_valid)
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def build_index(
    vectors: DataFrame, sample_rows: int = 20_000, shard_rows: int = 8192
) -> MultiIndex:
    """Fit the codebooks on at most ``sample_rows`` vectors, then index every vector.

    ``vectors`` is the output of :func:`select_valid_vectors`.
    """
    vectors = materialize(vectors)
    count, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(2, max_dim or 0)
    bucket = pmod(xxhash64("id"), lit(max(count, 1)))
    sample = (
        vectors.filter(bucket < sample_rows)
        .orderBy(bucket, "id")
        .limit(sample_rows)
        .toArrow()
    )
    n_centroids = min(_MAX_CENTROIDS, max(1, math.isqrt(count // _CELL_ENTRIES)))
    codebooks = tuple(
        _kmeans(half, n_centroids)
        for half in _split_subvectors(_to_matrix(sample["vector"], width))
    )

    def quantise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = map(
                _nearest_centroids,
                _split_subvectors(_to_matrix(batch["vector"], width)),
                codebooks,
            )
            yield batch.append_column(
                "cell", pa.array(first * n_centroids + second, pa.int32())
            )

    quantised = materialize(
        vectors.mapInArrow(quantise, "id long, vector array<double>, cell int")
    )
    return _assign_shards(codebooks, quantised, shard_rows)


def prune_duplicate_vectors(index: MultiIndex, k: int) -> MultiIndex:
    """Return the index without duplicate vectors that cannot appear in any query's top ``k``.

    Identical vectors tie, and ties are broken by smallest id. Only the first ``k`` duplicates can
    therefore be returned, plus one more when the query is itself among them. Pruning the rest
    leaves results unchanged and avoids all-pairs comparison within a large duplicate group.
    """
    entries = index.entries.select(
        "id", "vector", "cell", xxhash64("vector").alias("hash")
    )
    counts = entries.groupBy("hash").count()
    frequent_hashes = materialize(counts.filter(col("count") > k + 1).select("hash"))
    if frequent_hashes.isEmpty():
        return index
    duplicates = restrict_to_universe(entries, frequent_hashes)
    top_duplicates = top_per_group(
        duplicates, ["cell", "vector"], ["id"], k + 1, "copy"
    ).drop("copy")
    pruned = restrict_to_universe(entries, frequent_hashes, exclude=True).unionByName(
        materialize(top_duplicates)
    )
    return _assign_shards(index.codebooks, pruned.drop("hash"), index.shard_rows)


def estimate_nprobe(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    trial_queries: int = 200,
) -> int:
    """Estimate how many cells a query must probe to reach the target ``recall`` at ``k``.

    Ground truth comes from a brute-force search for at most ``trial_queries``, sampled by hash.
    """
    codebooks = index.codebooks
    cell_sizes = index.cell_sizes
    sample = queries.orderBy(xxhash64("id"), "id").limit(trial_queries).toArrow()
    ids = sample["id"].to_numpy()
    points = _to_matrix(sample["vector"], _vector_dim(codebooks))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_matrix(batch["vector"], points.shape[1])
            yield _best(points @ vectors.T, ids, points, batch, vectors, k)

    ground_truth = _rank_top_k(
        index.entries.mapInArrow(score_batches, _SCORED), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    probe_depths = [[1]]
    for query_id, point in zip(ids, points):
        cell_dists = np.add.outer(*_distances(point, codebooks)).ravel()
        neighbour_dists = cell_dists[cells[query_ids == query_id]]
        probe_depths.append(
            np.sort(cell_dists[cell_sizes > 0]).searchsorted(neighbour_dists, "right")
        )
    return int(np.quantile(np.concatenate(probe_depths), recall, method="higher"))


def search(index: MultiIndex, queries: DataFrame, k: int, cells: int) -> DataFrame:
    """Find each query's ``k`` nearest entries in its nearest ``cells``, excluding its own id.

    More cells are probed if needed to get ``k`` other candidates. Returns ``query_id``, 1-based
    ``rank``, ``vec_id`` and the exact inner product as ``score``. Ties are broken by smallest id.
    """
    index = prune_duplicate_vectors(index, k)
    codebooks = index.codebooks
    cell_sizes = index.cell_sizes
    shard_rows = index.shard_rows
    width = _vector_dim(codebooks)
    cell_ends = np.cumsum(cell_sizes)

    def plan_probes(
        point: np.ndarray, sizes: list[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        probed, n_candidates = [], 0
        for cell in nearest_cells(*_distances(point, codebooks)):
            if sizes[cell]:
                probed.append(cell)
                n_candidates += sizes[cell]
                if len(probed) >= cells and n_candidates > k:
                    break
        probed = np.array(probed, np.int32)
        first_shard = (cell_ends[probed] - cell_sizes[probed]) // shard_rows
        n_shards = (cell_ends[probed] - 1) // shard_rows - first_shard + 1
        probed, shards = np.repeat(probed, n_shards), np.repeat(
            first_shard, n_shards
        ) + concat_ranges(n_shards)
        return ((shard, probed[indices]) for shard, indices in group_indices(shards))

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = cell_sizes.tolist()
        for block in (block for batch in batches for block in _blocks(batch)):
            points = enumerate(_to_matrix(block["vector"], width))
            if routes := [
                (row, *probe)
                for row, point in points
                for probe in plan_probes(point, sizes)
            ]:
                rows, shards, cell_lists = map(pa.array, zip(*routes))
                yield block.take(rows).append_column("shard", shards).append_column(
                    "cells", cell_lists
                )

    def rerank(probes: pa.Table, entries: pa.Table) -> pa.Table:
        vectors = _to_matrix(entries["vector"], width)
        entries_by_cell = dict(group_indices(entries["cell"].to_numpy()))
        results = []
        for block in _blocks(probes):
            points = _to_matrix(block["vector"], width)
            cell_lists = block["cells"].combine_chunks()
            query_rows = cell_lists.value_parent_indices().to_numpy()
            scores = np.full((len(points), len(vectors)), -np.inf)
            for cell, indices in group_indices(cell_lists.flatten().to_numpy()):
                if cell in entries_by_cell:
                    rows = query_rows[indices]
                    columns = entries_by_cell[cell]
                    scores[rows[:, None], columns] = points[rows] @ vectors[columns].T
            results.append(
                _best(scores, block["id"].to_numpy(), points, entries, vectors, k)
            )
        return pa.Table.from_batches(results)

    schema = "id long, vector array<double>, shard long, cells array<int>"
    probes = materialize(
        fan_out(queries.select("id", "vector"), ["id"]).mapInArrow(
            route_queries, schema
        )
    )
    # Salt hot shards: replicate their entries per salt value ("lane") and split their queries.
    salt_counts = probes.groupBy("shard").agg(
        ceil(F.count("*") / _LANE_QUERIES).alias("lane")
    )
    salt_counts = broadcast_if_few(salt_counts, cell_ends[-1] // shard_rows)

    def group_by_salted_shard(df: DataFrame, salt: Column):
        salted = df.join(salt_counts, "shard").withColumn("lane", salt)
        return fan_out(salted, ["shard", "lane"]).groupBy("shard", "lane")

    probe_groups = group_by_salted_shard(probes, pmod(xxhash64("id"), "lane"))
    entry_groups = group_by_salted_shard(
        index.entries, explode(sequence(lit(0), col("lane") - 1))
    )
    ranked = _rank_top_k(
        probe_groups.cogroup(entry_groups).applyInArrow(rerank, _SCORED), k
    )
    return ranked.select("query_id", col("rank").cast("int"), "vec_id", "score")


def nearest_cells(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Yield all cells by ascending summed centroid distance, keeping only the frontier in a heap."""
    rows = first.argsort().tolist()
    columns = second.argsort().tolist()
    row_dists = np.sort(first).tolist()
    col_dists = np.sort(second).tolist()
    heap = [(row_dists[0] + col_dists[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] * len(columns) + columns[j]
        if j + 1 < len(col_dists):
            heapq.heappush(heap, (row_dists[i] + col_dists[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(row_dists):
            heapq.heappush(heap, (row_dists[i + 1] + col_dists[0], i + 1, 0))


def _assign_shards(
    codebooks: tuple[np.ndarray, np.ndarray], entries: DataFrame, shard_rows: int
) -> MultiIndex:
    """Assign quantised vectors to shards. The codebooks bound the number of cell counts collected."""
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(math.prod(map(len, codebooks)), np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    offsets = (np.cumsum(cell_sizes) - cell_sizes)[counts["cell"].to_numpy()]
    layout = entries.sparkSession.createDataFrame(
        counts.append_column("first", pa.array(offsets))
    )

    n_entries = int(cell_sizes.sum())
    shard_size = (
        math.ceil(n_entries / math.ceil(n_entries / shard_rows)) if n_entries else 1
    )
    shard = floor((col("first") + pmod(xxhash64("id"), "count")) / shard_size)
    sharded = entries.join(broadcast(layout), "cell").select(
        *entries.columns, shard.alias("shard")
    )
    return MultiIndex(codebooks, cell_sizes, shard_size, sharded)


def _best(
    approx_scores: np.ndarray,
    query_ids: np.ndarray,
    points: np.ndarray,
    entries: pa.Table | pa.RecordBatch,
    vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` entries. ``approx_scores`` is ``-inf`` for unprobed entries.

    Rounding in a matrix product depends on position, so the top candidates are rescored by summing
    in component order. Identical vectors then tie exactly, regardless of which task scores them.
    """
    ids = entries["id"].to_numpy()
    cells = entries["cell"].to_numpy()
    approx_scores[query_ids[:, None] == ids] = -np.inf
    tolerance = 1e-12 * np.abs(vectors).max(initial=0)
    results = []
    for query_id, point, row_scores in zip(query_ids.tolist(), points, approx_scores):
        candidates = np.flatnonzero(row_scores > -np.inf)
        if len(candidates) > k:
            candidates = candidates[
                row_scores[candidates]
                >= np.partition(row_scores[candidates], -k)[-k]
                - tolerance * np.abs(point).sum()
            ]
        scores = np.cumsum(vectors[candidates] * point, axis=1)[:, -1]
        order = np.lexsort((ids[candidates], -scores))[:k]
        columns = (ids[candidates[order]], scores[order], cells[candidates[order]])
        results += zip([query_id] * k, *(column.tolist() for column in columns))
    types = (pa.int64(), pa.int64(), pa.float64(), pa.int32())
    fields = dict(zip(("query_id", "vec_id", "score", "cell"), types))
    return pa.RecordBatch.from_struct_array(pa.array(results, pa.struct(fields)))


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    return top_per_group(scored, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _blocks(rows: pa.Table | pa.RecordBatch) -> list:
    return [
        rows[i : i + _BLOCK_QUERIES]
        for i in range(0, max(len(rows), 1), _BLOCK_QUERIES)
    ]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each row to ``width`` components."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _vector_dim(codebooks: tuple[np.ndarray, np.ndarray]) -> int:
    return sum(codebook.shape[1] for codebook in codebooks)


def _split_subvectors(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, 2, axis=-1)


def _distances(
    point: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]
) -> list[np.ndarray]:
    """Return each half's negative inner products with its centroids, additive across halves."""
    return [
        -(codebook @ half)
        for half, codebook in zip(_split_subvectors(point), codebooks)
    ]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_norms = (centroids**2).sum(axis=1)
    return np.concatenate(
        [(sq_norms - 2 * p @ centroids.T).argmin(axis=1) for p in _blocks(points)]
    )


def _kmeans(points: np.ndarray, size: int) -> np.ndarray:
    """Run Lloyd's algorithm on deduplicated points, so duplicates do not use up extra centroids."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = np.resize(points, (size, points.shape[1]))
    for _ in range(_KMEANS_ROUNDS):
        for cluster_id, members in group_indices(_nearest_centroids(points, centroids)):
            centroids[cluster_id] = points[members].mean(axis=0)
    return centroids
