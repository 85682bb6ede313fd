"""Test BPE encoding against tiktoken and verify lossless round trips."""

import hashlib
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.bpe import Vocabulary, decode_ids, encode_and_decode, encode_texts
from rollcall.llm.merge_trees import BpeMerger, merge_piece
from rollcall.llm.queries import token_round_trip
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    sorted_rows,
    table,
    with_conflicting_columns,
)

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=25),
    st.lists(st.text("abc", min_size=5, max_size=40), min_size=1, max_size=5),
)
def test_single_and_batched_merges_match_tiktoken_for_any_vocabulary(tokens, pieces):
    ranks = SINGLE_BYTE_VOCAB | {
        token.encode(): 256 + index for index, token in enumerate(tokens)
    }
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert [merge_piece(piece.encode(), ranks) for piece in pieces] == [
        *map(reference.encode_ordinary, pieces)
    ]
    batch = [*pieces, *tokens[:3], "cab", ""] * 16
    packed = BpeMerger(ranks).encode([piece.encode() for piece in batch])
    assert [np.frombuffer(ids, np.int32).tolist() for ids in packed] == [
        *map(reference.encode_ordinary, batch)
    ]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, library):
    whitespace_text = "".join(
        f"a{space}{space}b {space}"
        for space in map(chr, range(0x3100))
        if space.isspace()
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "it's <|endoftext|> I'LL  \n 3½"),
        (2, whitespace_text),
        (3, generate_text(3, 5000).replace(" ", "")),
    ]
    encoded = encode_texts(
        with_conflicting_columns(table(spark, rows)), vocabulary, keep=["doc_id", "ids"]
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    assert sorted_rows(
        decode_ids(encoded, vocabulary, keep=encoded.columns)
    ) == sorted_rows(expected)
    assert sorted_rows(
        encode_and_decode(table(spark, rows), vocabulary)
    ) == sorted_rows(expected)
    assert decode_ids(encode_texts(table(spark, []), vocabulary), vocabulary).isEmpty()


def test_unknown_ids_decode_to_null(spark):
    rows = enumerate([None, [], [104, 105], [195], [256], [-1], [104, None], [2**40]])
    decoded = decode_ids(
        table(spark, rows, "doc_id bigint, ids array<bigint>"),
        Vocabulary(SINGLE_BYTE_VOCAB),
    )
    assert [row[1] for row in sorted_rows(decoded)] == [
        b"",
        b"",
        b"hi",
        b"\xc3",
        None,
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_round_trip_query_hashes_ids_and_decoded_bytes(spark, small, library):
    expected = []
    for doc in pq.read_table(f"{small}/documents.parquet").to_pylist():
        ids = library.encode_ordinary(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted_rows(token_round_trip(spark, small)) == sorted(expected)
