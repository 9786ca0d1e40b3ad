"""Front-code sorted runs and merge them with a longest common prefix (LCP) aware loser tree.

Keys are the rows of a byte matrix. The loser tree follows Bingmann, Eberle and Sanders,
"Engineering Parallel String Sorting" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import zstandard

# Sentinel for an exhausted run. Its LCP is lower than that of any key, so it always sorts last.
_EXHAUSTED = (-1, b"")


def sort_order(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows as byte strings."""
    return np.argsort(
        np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel(), kind="stable"
    )


def common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, in bytes, or 0 for the first row."""
    mismatches = np.ones((len(keys), keys.shape[1] + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1).astype("<u2")


def front_code(keys: np.ndarray) -> bytes:
    """Encode sorted keys as their LCP lengths followed by their remaining bytes, then compress."""
    lcps = common_prefix_lengths(keys)
    suffixes = keys[np.arange(keys.shape[1], dtype=np.uint16) >= lcps[:, None]]
    return zstandard.compress(lcps.tobytes() + suffixes.tobytes(), 1)


def merge_runs(
    encoded_runs: Sequence[bytes], run_sizes: Sequence[int], key_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge front-coded runs, where ``run_sizes`` gives the number of keys in each.

    Returns the sorted keys, their LCP lengths, and each key's index in the concatenated runs.
    Each tree node stores the loser of a comparison and its LCP with the winner. Of two keys, the
    one with the longer LCP with the last output key is smaller, so most comparisons read no bytes,
    and the rest skip the common prefix.
    """
    num_leaves = 1 << (len(encoded_runs) - 1).bit_length()
    readers = [
        _read_run(run, size, key_width) for run, size in zip(encoded_runs, run_sizes)
    ]
    readers += [iter(())] * (num_leaves - len(encoded_runs))
    heads = [b""] * num_leaves
    losers = [None] * num_leaves
    loser_lcps = [0] * num_leaves

    def advance_run(run: int) -> tuple[int, int]:
        """Insert a run's next key and return the winning run and its LCP with the last output."""
        lcp, heads[run] = next(readers[run], _EXHAUSTED)
        node = (num_leaves + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                suffix = int.from_bytes(heads[run][lcp:])
                other_suffix = int.from_bytes(heads[other_run][lcp:])
                loser_lcps[node] = (
                    key_width - ((suffix ^ other_suffix).bit_length() + 7) // 8
                )
                if other_suffix < suffix:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    for leaf in range(num_leaves):
        winner, lcp = advance_run(leaf)
    keys = bytearray()
    lcps = []
    source_indices = []
    cursors = [0, *accumulate(run_sizes)]
    while lcp >= 0:
        keys += heads[winner]
        lcps.append(lcp)
        source_indices.append(cursors[winner])
        cursors[winner] += 1
        winner, lcp = advance_run(winner)
    key_matrix = np.frombuffer(keys, np.uint8).reshape(-1, key_width)
    return key_matrix, np.array(lcps, np.int64), np.array(source_indices, np.int64)


def _read_run(
    encoded_run: bytes, num_keys: int, key_width: int
) -> Iterator[tuple[int, bytes]]:
    data = zstandard.decompress(encoded_run)
    key = b""
    offset = 2 * num_keys
    for lcp in np.frombuffer(data, "<u2", num_keys).tolist():
        end = offset + key_width - lcp
        key, offset = key[:lcp] + data[offset:end], end
        yield lcp, key
