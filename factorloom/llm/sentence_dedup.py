"""Deduplicate sentence spans across a corpus, keeping the first occurrence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from factorloom.llm.arrays import flatten_bytes, find_runs
from factorloom.llm.documents import (
    KEY,
    SPAN_SCHEMA,
    remove_spans,
    document_key,
    iter_slices,
    utf8,
)
from factorloom.operators.skew import salted_join
from factorloom.session import materialize

# ASCII terminators end a sentence only before whitespace; full-width ones end it anywhere.
_TERMINATORS = b".!?"
_FULLWIDTH_TERMINATORS = "。！？"

# The span hash uses two columns: 64 bits alone would give thousands of collisions at 1e12 spans.
_HASH_COLUMNS = ("hash", "check")


@dataclass(frozen=True)
class SpanRules:
    """Rules for grouping consecutive sentences into a span.

    A span normally has ``sentences`` sentences. It is extended until it reaches ``min_bytes``, since
    a few short sentences can repeat by chance, and ends early once it reaches ``enough_bytes``.
    Whitespace is excluded from both lengths and comparisons.
    """

    sentences: int = 3
    min_bytes: int = 100
    enough_bytes: int = 160

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_bytes <= self.enough_bytes:
            raise ValueError(
                "a span needs a sentence, and 1 <= min_bytes <= enough_bytes"
            )

    def ends(self, bounds: np.ndarray) -> np.ndarray:
        """Given sentence byte offsets ``bounds``, return the index where each sentence's span ends."""
        default_ends = np.arange(len(bounds) - 1) + self.sentences
        min_ends = bounds.searchsorted(bounds[:-1] + self.min_bytes)
        return default_ends.clip(
            min_ends, bounds.searchsorted(bounds[:-1] + self.enough_bytes)
        )


def remove_repeated_sentences(
    docs: DataFrame,
    rules: SpanRules = SpanRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sentence in a span that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by offset. A sentence ends at a terminator or a
    newline and includes its trailing whitespace. Spans are compared by 96-bit hash. Adds
    ``removed`` (maximal byte ranges), ``n_removed`` (bytes) and ``kept`` (the remaining text).

    Null text is treated as empty, text shorter than a span is unchanged, and long text is not
    truncated. Null ids sort last, texts sharing an id are ordered by hash, and duplicate rows count
    as one document. Other columns pass through unless an added column overwrites them. Empty input
    gives empty output.
    """

    def hash_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_spans(batch[rows], rules) for rows in iter_slices(batch["text"])
            )

    texts = docs.select(*document_key(id_col, text_col), utf8(text_col).alias("text"))
    # Hashing the texts twice is cheaper than materializing a row for every sentence.
    spans = texts.mapInArrow(hash_spans, f"{SPAN_SCHEMA}, hash long, check int")
    position = struct(*KEY, "start")
    duplicates = materialize(
        spans.groupBy(*_HASH_COLUMNS)
        .agg(F.min(position).alias("first"), count("*").alias("count"))
        .filter("count > 1")
    )
    counts = duplicates.select(*_HASH_COLUMNS, "count")
    matched = salted_join(
        spans, duplicates.drop("count"), _HASH_COLUMNS, "inner", left_counts=counts
    )
    deduplicated = remove_spans(
        docs, matched.filter(position != col("first")), id_col, text_col
    )
    return deduplicated.withColumn("kept", col("kept").cast("string"))


def _build_spans(batch: pa.RecordBatch, rules: SpanRules) -> pa.RecordBatch:
    """Hash a forward span from each sentence, plus a backward span where no forward span ends."""
    data, offsets = flatten_bytes(batch["text"])
    non_whitespace = (data != 32) & ((data < 9) | (data > 13))
    starts, bounds = _find_sentence_boundaries(data, non_whitespace, offsets)
    rows = offsets.searchsorted(starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[rows + 1])
    starts = starts - offsets[rows]
    ends = ends - offsets[rows]

    n_sentences = len(starts)
    forward_ends = rules.ends(bounds)
    backward_starts = n_sentences - rules.ends(-bounds[::-1])[::-1]
    missing_ends = np.setdiff1d(np.arange(n_sentences), forward_ends - 1)
    first = np.concatenate([np.arange(n_sentences), backward_starts[missing_ends]])
    last = np.concatenate([forward_ends - 1, missing_ends])
    is_valid = (first >= 0) & (last < n_sentences)
    is_valid[is_valid] = rows[first[is_valid]] == rows[last[is_valid]]
    first, last = first[is_valid], last[is_valid]

    normalized = data[non_whitespace].tobytes()
    ranges = zip(bounds[first].tolist(), bounds[last + 1].tolist())
    digests = b"".join(
        [xxhash.xxh3_128_digest(normalized[start:end]) for start, end in ranges]
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    positions = {
        "start": starts[first].astype(np.int32),
        "end": ends[last].astype(np.int32),
    }
    keys = {name: batch[name].take(rows[first]) for name in KEY}
    return pa.record_batch(
        {**keys, **positions, "hash": high, "check": low.astype(np.int32)}
    )


def _find_sentence_boundaries(
    data: np.ndarray, non_whitespace: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sentence start offsets in ``data`` and boundaries within its non-whitespace bytes."""
    multibyte = np.flatnonzero(data[:-2] >= 0xE0)
    codes = sum(data[multibyte + i].astype(np.int64) << 8 * (2 - i) for i in range(3))
    multibyte = multibyte[
        np.isin(
            codes, [int.from_bytes(char.encode()) for char in _FULLWIDTH_TERMINATORS]
        )
    ]
    breaks = np.concatenate([offsets, np.flatnonzero(data == 10), multibyte + 3])

    starts, ends = find_runs(non_whitespace, breaks)
    is_boundary = np.append(True, np.isin(data[ends - 1], list(_TERMINATORS)))
    is_boundary[starts.searchsorted(breaks)] = True
    return starts[is_boundary[:-1]], np.append(0, np.cumsum(ends - starts))[is_boundary]
