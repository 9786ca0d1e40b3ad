"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are fingerprinted by the minimum k-gram hash of each window. Identical
windows have the same fingerprint, so joining on fingerprints finds every shared window (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Each hit is then extended in both directions to full
windows and verified word by word, so hash collisions cannot cause false positives.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    octet_length,
    struct,
    to_json,
)

from factorloom.llm.arrays import (
    flatten_bytes,
    gram_hashes,
    group_indices,
    find_runs,
    sliding_window_argmin,
    word_hashes,
)
from factorloom.llm.documents import (
    KEY,
    join_document_results,
    document_key,
    iter_slices,
    unused_column_name,
    utf8,
    with_computed_columns,
)
from factorloom.operators.skew import salted_join
from factorloom.session import materialize

# Matches a word in lowercased UTF-8: digits, a-z and any non-ASCII byte.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_CASE_FOLD_TABLE = bytes(
    b if _WORD.match(bytes([b])) else 0 for b in bytes(range(256)).lower()
)

_CACHED_FINGERPRINTS = 10_000

_CONTAMINATION_SCHEMA = "n_words long, n_hit long, hit_spans array<struct<start: long, end: long>>, items array<string>"


class _Fingerprints(NamedTuple):
    """Parallel arrays of fingerprint value, source row, starting word offset and window length."""

    values: np.ndarray
    rows: np.ndarray
    positions: np.ndarray
    windows: np.ndarray


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 10,
    gram_size: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Flag the words in each document that match a window of a benchmark item.

    ``benchmark_df`` must have ``item_id`` and ``text``. A window is ``window_size`` consecutive
    words of an item, or the whole item if it is shorter. Matching ignores ASCII case and
    punctuation. Adds ``n_words``, ``n_hit``, ``hit_spans`` (word ranges), ``items`` (matched item
    ids as sorted strings) and ``contaminated``. If the estimated size of the fingerprint index is
    within ``broadcast_bytes``, it is broadcast and the corpus is scanned once; otherwise a shuffle
    join produces the same result.

    Null and empty texts have no words, and long texts are not truncated. Each row's result depends
    only on its text, not its id. Items with a null id still match but are omitted from ``items``,
    and duplicate items count once. Other columns are preserved unless an output column overwrites
    them. An empty benchmark flags nothing.
    """
    if not 1 <= gram_size <= window_size:
        raise ValueError("gram must be from 1 to window")
    index = materialize(_index(benchmark_df, window_size, gram_size))
    entry_bytes = 40 + octet_length("context") + octet_length(to_json("items"))
    index_bytes, window_sizes = index.agg(
        F.sum(entry_bytes), collect_set("window")
    ).first()

    if (index_bytes or 0) <= broadcast_bytes:
        broadcast_index = docs_df.sparkSession.sparkContext.broadcast(index.toArrow())

        def match_broadcast_index(inputs):
            matcher = _Matcher(broadcast_index.value, window_sizes, gram_size)
            return (matcher.match(texts) for (texts,) in inputs)

        result_df = with_computed_columns(
            docs_df, _CONTAMINATION_SCHEMA, match_broadcast_index, text_col
        )
    else:

        def match_candidates(inputs):
            for texts, entries in inputs:
                candidates = pa.Table.from_struct_array(entries.flatten())
                yield _Matcher(candidates, window_sizes, gram_size).match(texts)

        temp_col = unused_column_name(docs_df)
        texts_df = docs_df.select(
            *document_key(id_col, text_col), utf8(text_col).alias("text")
        )
        joined_df = join_document_results(
            docs_df,
            _find_candidate_entries(texts_df, index, window_sizes, gram_size),
            temp_col,
            id_col,
            text_col,
        )
        entries = col(temp_col)["entries"]
        result_df = with_computed_columns(
            joined_df, _CONTAMINATION_SCHEMA, match_candidates, text_col, entries
        ).drop(temp_col)
    return result_df.withColumn("contaminated", col("n_hit") > 0)


def _index(benchmark_df: DataFrame, window_size: int, gram_size: int) -> DataFrame:
    """Build the benchmark index, with one row per fingerprint and distinct context.

    ``context`` holds the words of all windows containing the fingerprint's k-gram, and ``lead`` is
    the number of context words before the k-gram.
    """

    def build_entries(items: pa.RecordBatch) -> pa.RecordBatch:
        words = [_WORD.findall(text.lower()) for text in items["text"].to_pylist()]
        window_sizes = np.array([min(window_size, len(item)) for item in words])
        fingerprints, _ = _winnow(
            items["text"], np.unique(window_sizes[window_sizes > 0]).tolist(), gram_size
        )
        fingerprints = _Fingerprints(
            *(
                column[fingerprints.windows == window_sizes[fingerprints.rows]]
                for column in fingerprints
            )
        )
        leads = np.minimum(
            fingerprints.positions, np.maximum(fingerprints.windows - gram_size, 0)
        )
        ranges = zip(
            fingerprints.rows,
            fingerprints.positions - leads,
            fingerprints.positions + fingerprints.windows,
        )
        contexts = pa.array(
            [b" ".join(words[row][a:b]) for row, a, b in ranges], pa.binary()
        )
        columns = [
            fingerprints.values,
            fingerprints.windows,
            leads,
            contexts,
            items["item"].take(fingerprints.rows),
        ]
        return pa.record_batch(
            columns, ["fingerprint", "window", "lead", "context", "item"]
        )

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_entries(batch[rows])
            for batch in batches
            for rows in iter_slices(batch["text"])
        )

    return (
        benchmark_df.select(
            col("item_id").cast("string").alias("item"), utf8("text").alias("text")
        )
        .mapInArrow(
            index_batches,
            "fingerprint long, window long, lead long, context binary, item string",
        )
        .groupBy("fingerprint", "window", "lead", "context")
        .agg(collect_set("item").alias("items"))
    )


def _find_candidate_entries(
    texts_df: DataFrame, index: DataFrame, window_sizes: Sequence[int], gram_size: int
) -> DataFrame:
    """Collect the index entries that share a fingerprint with each document."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            fingerprints, _ = _winnow(chunk["text"], window_sizes, gram_size)
            keys = chunk.select(KEY).take(fingerprints.rows)
            yield keys.append_column("fingerprint", pa.array(fingerprints.values))

    fingerprints_df = texts_df.mapInArrow(
        fingerprint_batches, "doc long, variant long, fingerprint long"
    ).distinct()
    matched_df = salted_join(
        materialize(fingerprints_df), index, ["fingerprint"], "inner", many_to_many=True
    )
    return matched_df.groupBy(*KEY).agg(
        collect_list(struct(*index.columns)).alias("entries")
    )


def _winnow(
    texts: pa.Array, window_sizes: Sequence[int], gram_size: int
) -> tuple[_Fingerprints, np.ndarray]:
    """Return the fingerprints of all windows of the given sizes, and each text's word count."""
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    starts, ends = find_runs(normalized > 0, offsets)
    hashed_words = word_hashes(normalized[normalized > 0], ends - starts)
    word_offsets = starts.searchsorted(offsets)
    word_counts = np.diff(word_offsets)
    rows = np.repeat(np.arange(len(texts)), word_counts)

    results = [np.empty((4, 0), np.int64)]
    for size in window_sizes:
        hashes = gram_hashes(hashed_words, min(gram_size, size))
        min_indices = sliding_window_argmin(hashes, max(size - gram_size, 0) + 1)
        min_indices = min_indices[rows[: len(min_indices)] == rows[size - 1 :]]
        min_indices = min_indices[np.diff(min_indices, prepend=-1) > 0]
        values = hashes[min_indices].view(np.int64) ^ size
        source_rows = rows[min_indices]
        results.append(
            np.stack(
                [
                    values,
                    source_rows,
                    min_indices - word_offsets[source_rows],
                    np.full_like(source_rows, size),
                ]
            )
        )
    return _Fingerprints(*np.concatenate(results, axis=1)), word_counts


class _Matcher:
    """Looks up text fingerprints in the index and verifies each hit against full windows."""

    def __init__(
        self, index: pa.Table, window_sizes: Sequence[int], gram_size: int
    ) -> None:
        self._index = index.sort_by("fingerprint")
        self._lengths = window_sizes
        self._gram = gram_size
        self._known = self._index["fingerprint"].to_numpy()
        self._extensions = lru_cache(_CACHED_FINGERPRINTS)(self._read_extensions)

    def match(self, texts: pa.Array) -> list[Sequence]:
        """Compute the ``_CONTAMINATION_SCHEMA`` columns for a batch of texts."""
        fingerprints, n_words = _winnow(texts, self._lengths, self._gram)
        slots = self._known.searchsorted(fingerprints.values)
        hits = np.flatnonzero(slots < len(self._known))
        hits = hits[self._known[slots[hits]] == fingerprints.values[hits]]

        n_hit = [0] * len(texts)
        spans = [[]] * len(texts)
        items = [[]] * len(texts)
        for row, hit_indices in group_indices(fingerprints.rows[hits]):
            words = tuple(_WORD.findall(texts[row].as_py().lower()))
            hit_mask, item_id_sets = np.zeros(len(words), bool), set()
            values = fingerprints.values[hits[hit_indices]]
            positions = fingerprints.positions[hits[hit_indices]]
            for value, pos in zip(values.tolist(), positions.tolist()):
                for (left, right), ids_by_window in self._extensions(value).items():
                    ids = ids_by_window.get(words[pos - left : pos + right])
                    if left <= pos and ids is not None:
                        hit_mask[pos - left : pos + right] = True
                        item_id_sets.add(ids)
            n_hit[row], items[row] = int(hit_mask.sum()), sorted(
                frozenset().union(*item_id_sets)
            )
            spans[row] = list(
                zip(*(bounds.tolist() for bounds in find_runs(hit_mask, [0])))
            )
        return [n_words, n_hit, spans, items]

    def _read_extensions(self, fingerprint: int) -> dict[tuple[int, int], dict]:
        """Map each ``(left, right)`` window extent around a hit to ``{window words: item ids}``.

        Verifying a hit then takes only a few lookups, however many items share its k-gram.
        """
        first, end = (
            self._known.searchsorted(fingerprint, side) for side in ("left", "right")
        )
        extensions = defaultdict(lambda: defaultdict(set))
        for entry in self._index[first:end].to_pylist():
            context = tuple(entry["context"].split())
            size = entry["window"]
            for start in range(len(context) - size + 1):
                left = entry["lead"] - start
                extensions[left, size - left][context[start : start + size]].update(
                    entry["items"]
                )
        return {
            extent: {window: frozenset(ids) for window, ids in ids_by_window.items()}
            for extent, ids_by_window in extensions.items()
        }
