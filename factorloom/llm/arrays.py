"""NumPy helpers shared by the text operators: run detection, rolling hashes and window minima."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_runs(
    mask: np.ndarray, split_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of True in ``mask``, split at ``split_offsets``."""
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[split_offsets] = True
    return (
        np.flatnonzero(mask & is_boundary[:-1]),
        np.flatnonzero(mask & is_boundary[1:]) + 1,
    )


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct label paired with its indices in ascending order."""
    order = np.argsort(labels, kind="stable")
    unique_labels, group_starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, group_starts[1:]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _MIX_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _MIX_MULTIPLIER
    return values


def word_hashes(char_codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word, given the concatenated ``char_codes`` and the length of each word."""
    position_codes = (
        concat_ranges(lengths).view(np.uint64) << np.uint64(21) | char_codes
    )
    return np.add.reduceat(mix64(position_codes), np.cumsum(lengths) - lengths)


def gram_hashes(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute the rolling hash of every n-gram in about log2(ngram_size) passes."""
    values = values.astype(np.uint64, copy=False)
    hashes, span = values, 1
    for bit in f"{ngram_size:b}"[1:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(_HASH_BASE, span, 1 << 64)) + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + values[span:]
            span += 1
    return mix64(hashes)


def row_hashes(matrix: np.ndarray) -> np.ndarray:
    """Hash each row of a matrix with the same hash function as :func:`gram_hashes`."""
    hashes = np.zeros(len(matrix), np.uint64)
    for column in matrix.T:
        hashes = hashes * np.uint64(_HASH_BASE) + column
    return mix64(hashes)


def sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``window_size`` hashes.

    Hashes are compared by their upper 32 bits and ties resolve to the lowest index, so identical
    windows select the same relative offset regardless of position.
    """
    minima = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _LOW_32_MASK).view(np.int64)
