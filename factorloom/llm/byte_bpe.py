"""Byte-level BPE tokenization using tiktoken and a local rank file."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from factorloom.llm.documents import with_computed_columns

# Pre-tokenization pattern for the 50k vocabularies. Each match is encoded independently.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe chunk boundaries, which no PATTERN match or lookahead crosses: from a visible character to
# whitespace, and from a Latin, kana or Han letter or a digit to punctuation.
_SAFE_SPLIT_PATTERN = regex.compile(
    r"[\p{L}\p{N}\p{P}\p{S}](?=[ \t\r\n])|[0-9A-Za-zぁ-ん一-龥](?=[!-/:-@、。，])"
)

# tiktoken's merge is quadratic in match length, so longer matches use a heap-based merge.
_LONG_MATCH = 4096

# Maps each character class in PATTERN to an ASCII placeholder that appears in no contraction.
_CHAR_CLASSES = {r"\p{L}": "x", r"\p{N}": "0", r"\s": "\t", r"[^\s\p{L}\p{N}]": "!"}

_TOKEN_ID_DTYPE = np.dtype("<u4")


class Tokenizer:
    """BPE tokenizer for texts of any length, built from a ``.tiktoken`` rank file's contents."""

    def __init__(self, rank_data: bytes, chunk_chars: int = 8192) -> None:
        pairs = map(bytes.split, filter(None, rank_data.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._chunk_chars = chunk_chars
        self._encoding = _encoding(PATTERN, self._ranks)
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        self._sieves = {
            placeholder: _encoding(char_class, byte_ranks)
            for char_class, placeholder in _CHAR_CLASSES.items()
        }

    def encode(self, text: str) -> np.ndarray:
        """Return the same token ids as tiktoken would for the full text, without special tokens."""
        parts = [
            np.array(ids, _TOKEN_ID_DTYPE)
            for chunk in self._chunks(text)
            for ids in self._ids(chunk)
        ]
        return np.concatenate(parts) if parts else np.empty(0, _TOKEN_ID_DTYPE)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes, which may end in a partial character."""
        batch_size = self._chunk_chars
        batches = (
            ids[start : start + batch_size].tolist()
            for start in range(0, len(ids), batch_size)
        )
        return b"".join(map(self._encoding.decode_bytes, batches))

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            boundary = _SAFE_SPLIT_PATTERN.search(text, start + self._chunk_chars - 1)
            end = boundary.end() if boundary else len(text)
            yield text[start:end]
            start = end

    def _ids(self, chunk: str) -> Iterator[list[int]]:
        if len(chunk) <= self._chunk_chars + _LONG_MATCH:
            yield self._encoding.encode_ordinary(chunk)
            return
        for match in self._matches(chunk):
            is_short = len(match) <= _LONG_MATCH
            yield (
                self._encoding.encode_ordinary(match)
                if is_short
                else self._merge(match.encode())
            )

    def _matches(self, chunk: str) -> Iterator[str]:
        """Pre-tokenize a chunk with ``PATTERN``, using tiktoken's character classification.

        Python's ``regex`` may use a different Unicode version and disagree on letters and digits.
        """
        non_ascii = "".join(char for char in set(chunk) if not char.isascii())
        translation_table = {
            ord(char): placeholder
            for placeholder, class_filter in self._sieves.items()
            for char in class_filter.decode(class_filter.encode_ordinary(non_ascii))
        }
        matches = regex.finditer(PATTERN, chunk.translate(translation_table))
        return (chunk[match.start() : match.end()] for match in matches)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no BPE merges remain."""
        size, heap = len(piece), []
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < size and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode_texts(
    docs: DataFrame, rank_file: str, text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, packed as little-endian unsigned 32-bit integers.

    With ``round_trip`` the same pass also adds ``decoded``, the bytes decoded from the ids.
    ``rank_file`` is read on the driver, and its contents are serialized in the task closure.

    Null text is treated as empty and has no tokens. Long texts are split only at token boundaries,
    and special token strings are encoded as ordinary text. Each row, including duplicates, is
    encoded independently. Other columns pass through unless overwritten by an added column. Empty
    input produces empty output.
    """
    rank_data = Path(rank_file).read_bytes()

    def encode_batches(batches):
        tokenizer = Tokenizer(rank_data)
        for (texts,) in batches:
            batch_ids = [
                tokenizer.encode(text.decode(errors="replace"))
                for text in texts.to_pylist()
            ]
            columns = [
                [len(ids) for ids in batch_ids],
                [ids.tobytes() for ids in batch_ids],
            ]
            yield (
                [*columns, [*map(tokenizer.decode, batch_ids)]]
                if round_trip
                else columns
            )

    added_schema = "n_tokens long, token_ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return with_computed_columns(docs, added_schema, encode_batches, text_col)


def decode_tokens(
    encoded_df: DataFrame, rank_file: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the raw bytes decoded from the packed token ids.

    Null ids decode to empty bytes. Malformed values and unknown ids yield null.
    """
    rank_data = Path(rank_file).read_bytes()

    def decode_batches(batches):
        tokenizer = Tokenizer(rank_data)

        def try_decode(packed_ids: pa.BinaryScalar) -> bytes | None:
            try:
                return tokenizer.decode(
                    np.frombuffer(packed_ids.as_py(), _TOKEN_ID_DTYPE)
                )
            except (KeyError, ValueError):
                return None

        return ([[*map(try_decode, batch_ids)]] for (batch_ids,) in batches)

    return with_computed_columns(encoded_df, "decoded binary", decode_batches, ids_col)


def _encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
