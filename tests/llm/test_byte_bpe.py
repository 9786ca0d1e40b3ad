"""Tests that chunked BPE encoding matches tiktoken on the full text and decodes losslessly."""

import base64
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.byte_bpe import PATTERN, Tokenizer, decode_tokens, encode_texts
from factorloom.llm.queries import multilingual_rank_path
from tests.llm.corpus import (
    documents,
    preserves_edge_case_columns,
    generate_text,
    with_edge_case_columns,
)
from tests.support import make_df

LETTERS = "ast're1٣ .,!\n\t\r\xa0\x1c\x85é好。🙂\u0301"


@pytest.fixture(scope="module")
def library():
    lines = Path(multilingual_rank_path()).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def cutting_everywhere():
    return Tokenizer(Path(multilingual_rank_path()).read_bytes(), chunk_chars=1)


@settings(max_examples=1000, deadline=None)
@given(st.text(LETTERS) | st.text())
def test_chunked_encoding_matches_tiktoken_and_round_trips(
    library, cutting_everywhere, text
):
    ids = cutting_everywhere.encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert cutting_everywhere.decode(ids) == text.encode()


@pytest.mark.parametrize(
    "letters", ["a", "thein", " \n", " ", "=-\x1c", "好的是", "19"]
)
def test_encodes_very_long_regex_matches(library, cutting_everywhere, letters):
    text = "x " + "".join(random.Random(0).choices(letters, k=20_000)) + "y's  z"
    assert cutting_everywhere.encode(text).tolist() == library.encode_ordinary(text)


def test_long_unbroken_text_is_split_using_tiktoken_unicode_version(
    library, cutting_everywhere
):
    code_points = [
        *range(0x80, 0x3000),
        *range(0xA700, 0xA800),
        *range(0x10000, 0x20000),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert cutting_everywhere.encode(text).tolist() == library.encode_ordinary(text)


def test_edge_case_rows_round_trip(spark, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|>"),
        (3, "é"),
        (3, "é"),
        (4, generate_text(0, 200_000)),
    ]
    docs = with_edge_case_columns(documents(spark, rows), "n_tokens")
    encoded_df = encode_texts(docs, multilingual_rank_path(), round_trip=True)
    actual = decode_tokens(
        encoded_df.withColumnRenamed("decoded", "at_once"), multilingual_rank_path()
    )
    actual = actual.collect()
    assert len(actual) == len(rows) and preserves_edge_case_columns(actual)
    for row in actual:
        ids = library.encode_ordinary(row.text or "")
        assert np.frombuffer(
            row.token_ids, "<u4"
        ).tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == row.at_once == (row.text or "").encode()


def test_decode_returns_raw_bytes_and_null_for_invalid_ids(spark, library):
    partial_utf8_token = np.array(
        [library.encode_single_token(b"\xc3")], "<u4"
    ).tobytes()
    tokens_df = make_df(
        spark,
        "token_ids binary",
        [(partial_utf8_token,), (None,), (b"\1",), (b"\xff" * 4,)],
    )
    decoded = [
        row.decoded
        for row in decode_tokens(tokens_df, multilingual_rank_path()).collect()
    ]
    assert decoded == [b"\xc3", b"", None, None]


def test_empty_input(spark):
    assert encode_texts(documents(spark, []), multilingual_rank_path()).collect() == []
