"""Deduplicate byte substrings using a sparse suffix array built by a distributed merge sort.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the n-gram in it
with the smallest hash, so equal windows have equal anchors at equal offsets. Consecutive windows
with the same anchor form a *block*, represented by the suffix that starts at the anchor. A *vote*
is the record used to count anchors: a block plus hashes of its anchor and the adjacent n-grams.

1. Count the anchors to find candidate blocks. A block can contain a duplicate only if another has
   the same anchor and the same adjacent n-gram on one side, so only those blocks need sorting.
2. Each task sorts the suffixes of its candidate blocks and shuffles them as front-coded runs,
   partitioned into shards by their leading bytes.
3. Each shard merges its runs with a loser tree. The resulting longest common prefix (LCP) lengths,
   together with the bytes before the anchors, determine exactly which windows are equal.

Hashes are only used to select and partition suffixes; every removal is based on a byte comparison.
Steps 1 and 2 follow Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
With a very large number of shards, per-shard runs would be nearly empty, so a multi-level shuffle
is used: runs go to ranges of shards first, where they are merged and repartitioned into narrower
ranges. Votes are shuffled the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, octet_length, sort_array, struct

from factorloom.llm.arrays import (
    concat_ranges,
    flatten_bytes,
    gram_hashes,
    group_indices,
    mix64,
    row_hashes,
    sliding_window_argmin,
)
from factorloom.llm.documents import (
    KEY,
    SPAN_SCHEMA,
    join_document_results,
    remove_spans,
    document_key,
    unused_column_name,
    utf8,
)
from factorloom.llm.sorted_runs import (
    common_prefix_lengths,
    front_code,
    merge_runs,
    sort_order,
)
from factorloom.session import materialize, shuffle_partitions

# ``count`` consecutive windows from byte ``start`` of a document, anchored at ``start + lead``.
# ``hot`` marks a skewed anchor that has too many blocks for one shard.
_BLOCK_DTYPE = np.dtype(
    {
        "names": ["doc", "variant", "start", "count", "lead", "hot"],
        "formats": ["<i8", "<i8", "<i4", "<i2", "<i2", "?"],
    }
)
# A block with hashes of its anchor and of the n-gram on each side (0 if that side is too short).
_VOTE_DTYPE = np.dtype(
    [("anchor", "<u8"), ("sides", "<u2", 2), ("block", _BLOCK_DTYPE)]
)

_SHUFFLE_SCHEMA = "shard int, records binary, suffixes binary"
_SHARED_BLOCK_SCHEMA = (
    "doc long, variant long, start int, count short, lead short, hot boolean"
)

# Batch sizes for hashing windows, counting blocks and sorting suffixes.
_SCAN_WINDOWS = 1 << 15
_VOTE_BLOCKS = 500_000
_RUN_BLOCKS = 100_000


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_characters: bool = False,
    shard_bytes: int = 8 << 20,
    fan_out: int = 512,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a lower offset in the
    same document. Occurrences may overlap, never span documents, and are matched against the
    original input. Adds ``removed`` (maximal byte ranges), ``n_removed`` and ``kept`` (the
    remaining bytes). With ``whole_characters``, the ranges are widened so that ``kept`` is valid
    UTF-8. Each merge handles about ``shard_bytes`` of text, and each task sends runs to at most
    ``fan_out`` shard ranges.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts
    are scanned in chunks, which does not affect the result. Null ids sort last, texts with the same
    id are ordered by hash, and duplicate rows count as one document. Other columns pass through
    unless an added column has the same name. Empty input produces empty output.
    """
    if not 2 <= min_bytes <= 1000 or fan_out < 2:
        raise ValueError("min_bytes must be from 2 to 1000, and fan_out at least 2")
    texts_df = docs.select(
        *document_key(id_col, text_col), utf8(text_col).alias("text")
    )
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_tasks = min(
        shuffle_partitions(docs.sparkSession), 1 + 64 * total_bytes // shard_bytes
    )
    num_shards = num_tasks * (1 + total_bytes // (num_tasks * shard_bytes))
    stride = 1
    while stride * fan_out < num_shards:
        stride *= fan_out
    sorter = _SuffixSorter(
        min_bytes,
        total_bytes,
        num_tasks,
        num_shards,
        fan_out,
        range(num_shards),
        stride,
    )

    # Shuffle output depends on row order, so both passes sort rows to keep retries deterministic.
    votes_df = texts_df.sortWithinPartitions(*KEY).mapInArrow(
        sorter.cast_votes, _SHUFFLE_SCHEMA
    )
    candidates_df = materialize(
        sorter.deliver(
            votes_df,
            _SuffixSorter.relay_votes,
            _SuffixSorter.shared_blocks,
            _SHARED_BLOCK_SCHEMA,
        )
    )

    blocks_agg = sort_array(collect_set(struct(*_BLOCK_DTYPE.names[2:]))).alias(
        "blocks"
    )
    result_col = unused_column_name(docs)
    # Include all columns so that this join and the one in remove_spans reuse the same shuffle.
    runs_df = (
        join_document_results(
            docs,
            candidates_df.groupBy(*KEY).agg(blocks_agg),
            result_col,
            id_col,
            text_col,
        )
        .sortWithinPartitions(*document_key(id_col, text_col))
        .select(utf8(text_col).alias("text"), result_col, struct("*").alias("row"))
        .mapInArrow(sorter.sorted_runs, _SHUFFLE_SCHEMA)
    )
    spans_df = sorter.deliver(
        runs_df, _SuffixSorter.relay_runs, _SuffixSorter.repeated_spans, SPAN_SCHEMA
    )
    return remove_spans(docs, spans_df, id_col, text_col, whole_characters)


@dataclass(frozen=True)
class _SuffixSorter:
    """Task logic for each stage of the suffix sort, for windows of ``length`` bytes.

    An instance handles records for the shards in ``within`` and partitions them into ranges of
    ``stride`` shards.
    """

    length: int
    total_bytes: int
    tasks: int
    shards: int
    fan_out: int
    within: range
    stride: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length, capped at a third of a window so an adjacent n-gram fits on one side."""
        return min(32, (self.length + 1) // 3)

    @property
    def reach(self) -> int:
        """Maximum byte offset of an anchor within its window."""
        return self.length - self.anchor_bytes

    @property
    def hot_blocks(self) -> int:
        """Block count above which an anchor is hot: 1/16 of the expected blocks per shard."""
        return max(16, 2 * self.total_bytes // (self.reach + 2) // self.shards // 16)

    def deliver(
        self,
        shuffle_df: DataFrame,
        combine_fn: Callable,
        reduce_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Shuffle rows to shards, applying ``combine_fn`` between levels and ``reduce_fn`` last."""

        def process_shard(shuffle_rows: pa.Table) -> pa.Table:
            # Sort so that the result does not depend on shuffle arrival order.
            shuffle_rows = shuffle_rows.sort_by(
                [("records", "ascending"), ("suffixes", "ascending")]
            )
            if self.stride == 1:
                return reduce_fn(self, shuffle_rows)
            first_shard = shuffle_rows["shard"][0].as_py() // self.stride * self.stride
            range_sorter = replace(
                next_sorter,
                within=range(first_shard, min(first_shard + self.stride, self.shards)),
            )
            return pa.Table.from_batches(combine_fn(range_sorter, shuffle_rows))

        next_sorter = replace(self, stride=self.stride // self.fan_out)
        grouped = shuffle_df.repartitionById(self.tasks, "shard").groupBy("shard")
        if self.stride == 1:
            return grouped.applyInArrow(process_shard, schema)
        return next_sorter.deliver(
            grouped.applyInArrow(process_shard, _SHUFFLE_SCHEMA),
            combine_fn,
            reduce_fn,
            schema,
        )

    def cast_votes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Return shuffle batches containing one vote for each block in the documents."""
        votes = _concat_batches(
            chunk for batch in batches for chunk in self._blocks(batch)
        )
        return map(self._vote_parcels, votes)

    def relay_votes(self, shuffle_rows: pa.Table) -> list[pa.RecordBatch]:
        """Count votes from upstream tasks and repartition them for the next shuffle level."""
        return [
            self._vote_parcels(
                np.concatenate(_decompress_records(shuffle_rows, _VOTE_DTYPE))
            )
        ]

    def shared_blocks(self, shuffle_rows: pa.Table) -> pa.Table:
        """Return blocks whose anchor and one side hash match another block, plus all hot blocks."""
        votes = np.concatenate(_decompress_records(shuffle_rows, _VOTE_DTYPE))
        _, anchor_ids, is_hot = _tally(votes, self.hot_blocks)
        votes["block"]["hot"] = is_candidate = is_hot[anchor_ids]
        for side_hashes in votes["sides"].T:
            groups = np.unique_all(anchor_ids << 16 | side_hashes)
            is_candidate |= (side_hashes > 0) & (
                groups.counts[groups.inverse_indices] > 1
            )
        return pa.table(
            {name: votes["block"][name][is_candidate] for name in _BLOCK_DTYPE.names}
        )

    def sorted_runs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sort the suffixes of the candidate blocks and partition them into one run per shard."""
        for batch in batches:
            data, offsets = flatten_bytes(batch[0])
            data = np.pad(data, self.length)
            doc, variant, block_lists = batch[1].flatten()
            row_indices = block_lists.value_parent_indices()
            blocks = np.zeros(len(row_indices), _BLOCK_DTYPE)
            columns = [
                doc.take(row_indices),
                variant.take(row_indices),
                *block_lists.flatten().flatten(),
            ]
            for field, column in zip(_BLOCK_DTYPE.names, columns):
                blocks[field] = column.to_numpy(zero_copy_only=False)
            yield from self._runs(
                data, offsets[row_indices.to_numpy()] + self.length, blocks
            )

    def relay_runs(self, shuffle_rows: pa.Table) -> list[pa.RecordBatch]:
        """Merge runs from upstream tasks and repartition them for the next shuffle level."""
        keys, _, blocks, duplicates = self._merged(shuffle_rows)
        return [
            self._run_parcels(keys, blocks),
            self._parcels(_assign_scatter_routes(duplicates), duplicates),
        ]

    def repeated_spans(self, shuffle_rows: pa.Table) -> pa.Table:
        """Merge a shard's runs and return the byte spans of windows with an earlier occurrence."""
        keys, lcps, blocks, duplicates = self._merged(shuffle_rows)
        all_duplicates = np.concatenate(
            [duplicates, self._repeated_parts(keys, lcps, blocks)]
        )
        columns = {name: all_duplicates[name].copy() for name in (*KEY, "start")}
        return pa.table(
            {
                **columns,
                "end": all_duplicates["start"]
                + all_duplicates["count"]
                + (self.length - 1),
            }
        )

    def _blocks(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield votes for all blocks in a sorted batch of documents, skipping duplicate rows."""
        keys = np.stack([batch[name].to_numpy() for name in KEY])
        is_new_doc = np.append(True, np.diff(keys).any(axis=0))
        (doc, variant), (data, offsets) = keys[:, is_new_doc], flatten_bytes(
            batch["text"].filter(is_new_doc)
        )
        # Split blocks at each document's start and at the first window that extends past its end.
        boundaries = np.union1d(offsets, offsets - self.length + 1)
        for base in range(0, len(data) - self.length + 1, _SCAN_WINDOWS):
            chunk = data[base : base + _SCAN_WINDOWS + self.length - 1]
            hashes = gram_hashes(chunk, self.anchor_bytes)
            anchors = sliding_window_argmin(hashes, self.reach + 1)
            is_start = np.append(True, anchors[1:] != anchors[:-1])
            is_start[
                boundaries[
                    slice(*boundaries.searchsorted([base, base + len(is_start)]))
                ]
                - base
            ] = True
            block_starts = np.flatnonzero(is_start)
            row_indices = offsets.searchsorted(base + block_starts, "right") - 1

            votes = np.zeros(len(block_starts), _VOTE_DTYPE)
            votes["anchor"], blocks = (
                hashes[anchors[block_starts]] >> 16,
                votes["block"],
            )
            blocks["doc"], blocks["variant"] = doc[row_indices], variant[row_indices]
            blocks["start"] = base + block_starts - offsets[row_indices]
            blocks["count"] = np.diff(block_starts, append=len(is_start))
            blocks["lead"] = anchors[block_starts] - block_starts
            side_offsets = anchors[block_starts, None] + [
                -self.anchor_bytes,
                self.anchor_bytes,
            ]
            side_lengths = [
                blocks["lead"],
                self.reach + blocks["count"] - 1 - blocks["lead"],
            ]
            side_hashes = hashes.take(side_offsets, mode="clip") >> 48 | 1
            votes["sides"] = side_hashes * (
                np.column_stack(side_lengths) >= self.anchor_bytes
            )
            yield votes[base + block_starts + self.length <= offsets[row_indices + 1]]

    def _vote_parcels(self, votes: np.ndarray) -> pa.RecordBatch:
        """Partition votes by anchor into shuffle rows.

        An anchor that is frequent within this batch alone is marked hot immediately. One vote
        carries the flag to the anchor's shard, and the rest are scattered to avoid skew.
        """
        first_indices, anchor_ids, is_hot = _tally(votes, max(2, self.hot_blocks // 8))
        votes["block"]["hot"] = should_scatter = is_hot[anchor_ids]
        should_scatter[first_indices] = False
        return self._parcels(
            np.where(
                should_scatter, _assign_scatter_routes(votes["block"]), votes["anchor"]
            ),
            votes,
        )

    def _merged(self, shuffle_rows: pa.Table) -> tuple[np.ndarray, ...]:
        """Return distinct sorted keys, their LCPs and earliest blocks, and the duplicate blocks."""
        payloads = list(
            zip(
                _decompress_records(shuffle_rows, _BLOCK_DTYPE),
                shuffle_rows["suffixes"].to_pylist(),
            )
        )
        key_width = self.length + self.reach + 4
        runs = [(records, run) for records, run in payloads if run]
        keys, lcps, source_indices = merge_runs(
            [r for _, r in runs], [len(b) for b, _ in runs], key_width
        )
        blocks = np.concatenate(
            [np.empty(0, _BLOCK_DTYPE), *(records for records, _ in runs)]
        )[source_indices]
        is_new_key = lcps < key_width
        first_indices, is_duplicate = _find_first_and_repeat_occurrences(
            np.cumsum(is_new_key), _rank_anchors(blocks)
        )
        duplicates = np.concatenate(
            [blocks[is_duplicate], *(records for records, run in payloads if not run)]
        )
        return keys[is_new_key], lcps[is_new_key], blocks[first_indices], duplicates

    def _runs(
        self,
        data: np.ndarray,
        doc_offsets: np.ndarray,
        blocks: np.ndarray,
        split_hot: bool = True,
    ) -> Iterator[pa.RecordBatch]:
        """Yield sorted runs for blocks whose documents start at ``doc_offsets`` in ``data``.

        Identical blocks are deduplicated: the earliest goes into the run, and the rest are emitted
        as known duplicates. Blocks with a ``hot`` anchor are split into single windows, re-sorted
        and partitioned by their full contents. As a result, no shard receives more than one copy of
        a frequent substring from any run.
        """
        for start in range(0, len(blocks), _RUN_BLOCKS):
            chunk = blocks[start : start + _RUN_BLOCKS]
            offsets = doc_offsets[start : start + _RUN_BLOCKS]
            keys = self._keys(data, offsets, chunk)
            order = sort_order(keys)
            keys = keys[order]
            chunk = chunk[order]
            offsets = offsets[order]
            is_new_key = common_prefix_lengths(keys) < keys.shape[1]
            first_indices, is_duplicate = _find_first_and_repeat_occurrences(
                np.cumsum(is_new_key), _rank_anchors(chunk)
            )
            yield self._parcels(
                _assign_scatter_routes(chunk[is_duplicate]), chunk[is_duplicate]
            )

            is_hot = chunk["hot"][first_indices] & split_hot
            yield self._run_parcels(
                keys[first_indices[~is_hot]], chunk[first_indices[~is_hot]]
            )

            window_counts = chunk["count"][first_indices[is_hot]].astype(np.int64)
            parent_indices = np.repeat(first_indices[is_hot], window_counts)
            windows = chunk[parent_indices]
            windows["start"] += concat_ranges(window_counts)
            windows["count"], windows["lead"] = 1, 0
            yield from self._runs(
                data, offsets[parent_indices], windows, split_hot=False
            )

    def _keys(
        self, data: np.ndarray, doc_offsets: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Build each block's sort key from its suffix, reversed left context, and their lengths."""
        anchors = doc_offsets + blocks["start"] + blocks["lead"]
        context_lengths = blocks["lead"]
        suffix_lengths = blocks["count"] - context_lengths + (self.length - 1)
        suffixes = sliding_window_view(data, self.length)[anchors]
        suffixes *= np.arange(self.length, dtype=np.int16) < suffix_lengths[:, None]
        contexts = sliding_window_view(data, self.reach)[anchors - self.reach, ::-1]
        contexts *= np.arange(self.reach, dtype=np.int16) < context_lengths[:, None]
        return np.hstack(
            [
                suffixes,
                contexts,
                np.column_stack([suffix_lengths, context_lengths]).view(np.uint8),
            ]
        )

    def _repeated_parts(
        self, keys: np.ndarray, lcps: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Trim distinct, sorted blocks to the range of windows that have an earlier occurrence.

        Windows that start ``lead`` bytes before their anchors are equal if their left contexts
        match for ``lead`` bytes and their suffixes match for the remainder. All windows in a block
        overlap, so its first and last duplicate windows cover the same bytes as all its duplicates.
        """
        shares_anchor = lcps >= self.anchor_bytes
        shares_anchor[:-1] |= shares_anchor[1:].copy()
        lcps = lcps[shares_anchor]
        blocks = blocks[shares_anchor]
        contexts = keys[shares_anchor, self.length : self.length + self.reach]
        context_order = sort_order(contexts)
        context_lcps = common_prefix_lengths(contexts[context_order])
        context_ranks = context_order.argsort()

        anchor_ranks = _rank_anchors(blocks)
        max_lead = blocks["lead"].copy()
        min_lead = blocks["lead"] - blocks["count"] + 1
        max_dup_lead = np.full(len(blocks), -1)
        min_dup_lead = np.full(len(blocks), self.length)
        for lead in range(self.reach + 1):
            active_indices = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
            suffix_groups = np.cumsum(lcps < self.length - lead)[active_indices]
            context_groups = np.cumsum(context_lcps < lead)[
                context_ranks[active_indices]
            ]
            group_ids = suffix_groups << 32 | context_groups
            dup_indices = active_indices[
                _find_first_and_repeat_occurrences(
                    group_ids, anchor_ranks[active_indices]
                )[1]
            ]
            max_dup_lead[dup_indices], min_dup_lead[dup_indices] = lead, np.minimum(
                min_dup_lead[dup_indices], lead
            )
        blocks["start"] += max_lead - max_dup_lead
        blocks["count"] = max_dup_lead - min_dup_lead + 1
        return blocks[max_dup_lead >= 0]

    def _run_parcels(self, keys: np.ndarray, blocks: np.ndarray) -> pa.RecordBatch:
        partition_keys = row_hashes(keys[:, : self.anchor_bytes])
        partition_keys[blocks["hot"]] = row_hashes(keys[blocks["hot"], : self.length])
        return self._parcels(partition_keys, blocks, keys)

    def _parcels(
        self,
        partition_keys: np.ndarray,
        records: np.ndarray,
        keys: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Serialize each shard range's records and front-coded keys for one shard in that range."""
        shard_ids = (mix64(partition_keys) >> np.uint64(1)).view(np.int64) % self.shards
        shard_ids = self.within.start + (shard_ids - self.within.start) % len(
            self.within
        )
        rows = []
        for first_shard, indices in group_indices(
            shard_ids // self.stride * self.stride
        ):
            compressed = _compress_records(records[indices])
            shard = first_shard + zlib.crc32(compressed) % min(
                self.stride, self.shards - first_shard
            )
            rows.append(
                (shard, compressed, None if keys is None else front_code(keys[indices]))
            )
        fields = {"shard": pa.int32(), "records": pa.binary(), "suffixes": pa.binary()}
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _tally(
    votes: np.ndarray, hot_threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's first vote index, each vote's anchor id, and a mask of hot anchors.

    An anchor is hot if it is already flagged or has more than ``hot_threshold`` votes.
    """
    _, first_indices, anchor_ids, counts = np.unique_all(votes["anchor"])
    return (
        first_indices,
        anchor_ids,
        (counts > hot_threshold) | (np.bincount(anchor_ids, votes["block"]["hot"]) > 0),
    )


def _rank_anchors(blocks: np.ndarray) -> np.ndarray:
    """Dense-rank blocks by anchor position in the corpus. Duplicate rows get equal ranks."""
    positions = np.stack(
        [blocks["start"] + blocks["lead"], blocks["variant"], blocks["doc"]]
    )
    order = np.lexsort(positions)
    ranks = np.zeros(len(blocks), np.int64)
    ranks[order[1:]] = np.cumsum(np.diff(positions[:, order]).any(axis=0))
    return ranks


def _find_first_and_repeat_occurrences(
    group_ids: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one earliest member per group and a mask of strictly later members."""
    order = np.lexsort((ranks, group_ids))
    is_group_start = np.diff(group_ids[order], prepend=-1) != 0
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = (
        ranks[order] > ranks[order[is_group_start]][np.cumsum(is_group_start) - 1]
    )
    return order[is_group_start], is_duplicate


def _assign_scatter_routes(blocks: np.ndarray) -> np.ndarray:
    """Return partition keys for blocks that can go to any shard.

    Nearby blocks are co-located so that they compress well.
    """
    return mix64(
        (blocks["doc"] ^ blocks["variant"] ^ blocks["start"] >> 14).view(np.uint64)
    )


def _concat_batches(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk)
        if num_buffered >= _VOTE_BLOCKS:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def _compress_records(records: np.ndarray) -> bytes:
    """Byte-transpose and compress records, since most byte columns vary little between records."""
    return zstandard.compress(
        records.view(np.uint8).reshape(len(records), -1).T.tobytes(), 1
    )


def _decompress_records(shuffle_rows: pa.Table, dtype: np.dtype) -> list[np.ndarray]:
    decompressed = map(zstandard.decompress, shuffle_rows["records"].to_pylist())
    byte_matrices = (
        np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1)
        for data in decompressed
    )
    return [matrix.T.ravel().view(dtype) for matrix in byte_matrices]
