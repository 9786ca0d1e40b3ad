"""Exact search for SimHash near-duplicates using vantage-point trees (VP-trees).

Each node splits fingerprints by their Hamming distance to a vantage point. By the triangle
inequality, two fingerprints within the search radius have distances that differ by at most that
radius. Overlapping the inner and outer branches by the radius therefore keeps every matching pair
together in one branch, so no cross-branch comparisons are needed. The top levels of the tree
partition the table into overlapping shards, and one task builds the subtree for each shard.

The overlap is the main cost of the tree. Fingerprints within three bits of each other differ by at
most one bit in one of their 32-bit halves, so building one tree per half reduces the overlap to a
third.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    forall,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from factorloom.llm.documents import (
    KEY,
    join_document_results,
    document_key,
    unused_column_name,
    with_computed_columns,
)
from factorloom.operators.components import connected_components
from factorloom.operators.skew import broadcast_if_few, fan_out, salted_join
from factorloom.session import materialize, shuffle_partitions

_SEED = 42
_HALF_MASKS = (0xFFFFFFFF, ~0xFFFFFFFF)
_ALL_BITS = -1

# Shingles hashed per batch, fingerprints per leaf, and candidate vantage points per node.
_SHINGLE_BATCH = 1 << 15
_LEAF_POINTS = 192
_VANTAGE_TRIALS = 3

# Tree levels added per iteration to split an oversized shard, and rows sampled to fit them.
_SHARD_LEVELS = 6
_SHARD_SAMPLE = 4096
# Lower and upper bounds on the default shard size.
_SHARD_ROWS = (50_000, 4_000_000)


class _Ring(NamedTuple):
    """An inclusive range of Hamming distances from a vantage point, over the bits in ``mask``."""

    vantage: int
    mask: int
    low: int
    high: int


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add a SimHash ``fingerprint`` with the bits set in over half of the shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text has fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> int:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
        bit_weights = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH), "<u8")):
            bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
            bit_weights += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                batch
            )
        return int.from_bytes(
            np.packbits(bit_weights > 0).tobytes(), "little", signed=True
        )

    def fingerprint_batches(batches):
        for (texts,) in batches:
            yield [[compute_fingerprint(text) for text in texts.to_pylist()]]

    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return with_computed_columns(
        docs, "fingerprint long", fingerprint_batches, text_col
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, its key (``doc``, ``variant``), ``fingerprint``,
    ``component_id`` (the group's smallest id) and ``is_first``, which is true for the group's first
    document.

    Null and blank texts have fingerprint 0 and are matched like any other text. Long texts are not
    truncated. Null ids sort last, so ``component_id`` is null only if no member has an id. Texts
    with the same id are ordered by hash, and duplicate rows get identical results. Other columns
    are ignored. Empty input produces empty output.
    """
    input_df = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    hashed_df = with_fingerprint(input_df, shingle_words)
    hashed_df = materialize(
        hashed_df.select("doc_id", *document_key("doc_id", "text"), "fingerprint")
    )
    first_doc = F.min(struct(*KEY, "doc_id")).alias("first")
    distinct_df = materialize(hashed_df.groupBy("fingerprint").agg(first_doc))

    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    )
    components_df = materialize(
        distinct_df.join(
            roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    first_docs_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    groups_df = salted_join(
        components_df.drop("first"), first_docs_df, ["root"], "inner"
    )
    is_first = (col("doc") == col("first.doc")) & (
        col("variant") == col("first.variant")
    )
    return salted_join(hashed_df, groups_df, ["fingerprint"], "inner").select(
        *hashed_df.columns,
        col("first.doc_id").alias("component_id"),
        is_first.alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, for the first document of each near-duplicate group."""
    groups_df = near_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    first_docs_df = materialize(groups_df.filter("is_first").groupBy(*KEY).count())
    result_col = unused_column_name(docs)
    joined_df = join_document_results(docs, first_docs_df, result_col, id_col, text_col)
    row_count = col(result_col)["count"]
    if first_docs_df.filter("count > 1").isEmpty():
        return joined_df.filter(row_count == 1).drop(result_col)
    return (
        joined_df.filter(row_count == 1)
        .union(joined_df.filter(row_count > 1).dropDuplicates([result_col]))
        .drop(result_col)
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int = 3, shard_rows: int | None = None
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values into near-duplicate components.

    The components are the same as those formed by all pairs within ``max_distance``. Each shard
    emits one edge per non-root fingerprint, which avoids a quadratic number of edges for dense
    groups. Larger shards overlap less, so ``shard_rows`` defaults to the number of rows per shuffle
    partition, clipped to ``_SHARD_ROWS``.
    """
    if max_distance < 0:
        raise ValueError("max_distance cannot be negative")
    if shard_rows is None:
        rows_per_partition = fingerprints_df.count() // shuffle_partitions(
            fingerprints_df.sparkSession
        )
        shard_rows = int(np.clip(rows_per_partition, *_SHARD_ROWS))

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        roots = _find_component_roots(points, shard["half"][0].as_py(), max_distance)
        is_non_root = roots != np.arange(len(points))
        return pa.table(
            {"fingerprint": points[is_non_root], "other": points[roots[is_non_root]]}
        )

    shards_df = fan_out(
        _assign_overlapping_shards(fingerprints_df, max_distance, shard_rows), ["shard"]
    )
    return shards_df.groupBy("shard").applyInArrow(
        find_shard_edges, "fingerprint long, other long"
    )


def _assign_overlapping_shards(
    fingerprints_df: DataFrame, radius: int, shard_rows: int
) -> DataFrame:
    """Partition fingerprints with both VP-trees until each shard is small enough for one task.

    A shard that no vantage point can split lies within a few bits of one centre, which bounds its
    size.
    """

    def fit_subtree(sample: pa.Table) -> pa.Table:
        shard, half_mask, shard_size = (
            sample[name][0].as_py() for name in ("shard", "half", "count")
        )
        points = np.sort(sample["fingerprint"].to_numpy())
        leaf_size = max(1, int(0.8 * shard_rows * len(points) / shard_size))
        paths = [
            rings
            for rings, _ in _iter_leaves(
                points, half_mask, radius, leaf_size, _SHARD_LEVELS
            )
        ]
        ring_type = pa.struct(dict.fromkeys(_Ring._fields, pa.int64()))
        return pa.table(
            {
                "shard": [shard] * len(paths),
                "child": [f"{shard}.{i}" for i in range(len(paths))],
                "rings": pa.array(paths, pa.list_(ring_type)),
            }
        )

    def is_in_ring(ring):
        diff_bits = (
            col("fingerprint").bitwiseXOR(ring["vantage"]).bitwiseAND(ring["mask"])
        )
        return bit_count(diff_bits).between(ring["low"], ring["high"])

    half_masks = posexplode(array(*map(lit, _HALF_MASKS))).alias("shard", "half")
    shards_df = fingerprints_df.select(
        "fingerprint", half_masks, lit(True).alias("divisible")
    )
    shards_df = shards_df.withColumn("shard", col("shard").cast("string"))
    rings_schema = "array<struct<vantage: long, mask: long, low: long, high: long>>"
    while True:
        sizes_df = shards_df.filter("divisible").groupBy("shard").count()
        oversized_df = materialize(sizes_df.filter(col("count") > shard_rows))
        if (num_oversized := oversized_df.count()) == 0:
            return shards_df
        is_sampled = (
            pmod(xxhash64("fingerprint", "shard"), col("count")) < _SHARD_SAMPLE
        )
        samples = (
            shards_df.join(broadcast_if_few(oversized_df, num_oversized), "shard")
            .filter(is_sampled)
            .groupBy("shard")
        )
        tree_df = materialize(
            samples.applyInArrow(
                fit_subtree, f"shard string, child string, rings {rings_schema}"
            )
        )
        max_rings = num_oversized * _SHARD_LEVELS << _SHARD_LEVELS
        shards_df = materialize(
            shards_df.join(broadcast_if_few(tree_df, max_rings), "shard", "left")
            .filter(isnull("child") | forall("rings", is_in_ring))
            .withColumn("divisible", isnotnull("child") & (size("rings") > 0))
            .select(
                "fingerprint",
                coalesce("child", "shard").alias("shard"),
                "half",
                "divisible",
            )
        )


def _find_component_roots(
    points: np.ndarray, half_mask: int, radius: int
) -> np.ndarray:
    """Return the lowest index in each point's component, matching pairs within each tree leaf."""
    roots = np.arange(len(points))
    pairs = []
    num_buffered = 0
    for _, leaf in _iter_leaves(points, half_mask, radius, _LEAF_POINTS):
        for offset in range(0, len(leaf), _LEAF_POINTS):
            rows = leaf[offset : offset + _LEAF_POINTS]
            columns = leaf[offset:]
            is_match = _hamming_distances(points[rows, None], points[columns]) <= radius
            if np.count_nonzero(is_match) > len(rows):
                left, right = np.nonzero(
                    is_match & (roots[rows, None] != roots[columns])
                )
                pairs.append(np.stack([rows[left], columns[right]]))
                num_buffered += len(left)
            # Each union scans all points, so buffer that many pairs to amortize the cost.
            if num_buffered > len(points):
                roots = _union_components(roots, *np.hstack(pairs))
                pairs = []
                num_buffered = 0
    return _union_components(roots, *np.hstack(pairs)) if pairs else roots


def _iter_leaves(
    points: np.ndarray, half_mask: int, radius: int, leaf_size: int, max_depth: int = 64
) -> Iterator[tuple[list[_Ring], np.ndarray]]:
    """Yield each VP-tree leaf as the rings on its path and the indices of its points."""
    stack = [([], np.arange(len(points)))]
    while stack:
        path, indices = stack.pop()
        node_points = points[indices]
        is_leaf = len(node_points) <= leaf_size or len(path) == max_depth
        rings = () if is_leaf else _choose_split(node_points, half_mask, radius)
        if not rings:
            yield path, indices
        for ring in rings:
            distances = _hamming_distances(node_points, ring.vantage, ring.mask)
            in_ring = (ring.low <= distances) & (distances <= ring.high)
            stack.append(([*path, ring], indices[in_ring]))


def _choose_split(points: np.ndarray, half_mask: int, radius: int) -> tuple[_Ring, ...]:
    """Return the two overlapping rings that minimize candidate pairs, or ``()`` if little is saved.

    Distance over all bits is also tried, since it can separate points that barely differ under
    ``half_mask``.
    """
    min_pairs = 0.95 * len(points) ** 2
    best_split = ()
    for vantage in points[
        np.linspace(0, len(points) - 1, _VANTAGE_TRIALS, dtype=int)
    ].tolist():
        for mask, overlap in ((half_mask, radius // 2), (_ALL_BITS, radius)):
            counts = np.bincount(
                _hamming_distances(points, vantage, mask), minlength=65 + overlap
            )
            cum_counts = np.cumsum(counts)
            pair_counts = (
                cum_counts[overlap:] ** 2 + (len(points) - cum_counts[:65]) ** 2
            )
            if pair_counts[threshold := int(pair_counts.argmin())] < min_pairs:
                inner = _Ring(vantage, mask, 0, threshold + overlap)
                min_pairs = pair_counts[threshold]
                best_split = (inner, _Ring(vantage, mask, threshold + 1, 64))
    return best_split


def _hamming_distances(
    points: np.ndarray, others: np.ndarray | int, mask: int = _ALL_BITS
) -> np.ndarray:
    return np.bitwise_count(((points ^ others) & mask).view(np.uint64))


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise and return each point's lowest connected index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
