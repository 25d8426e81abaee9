"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_df,
    get_physical_plan,
    generate_text,
)
from wickyard.llm.byte_bpe import (
    SPLIT_PATTERN,
    IncrementalEncoding,
    PrefixBpe,
    decode_documents,
    encode_documents,
)
from wickyard.llm.queries import byte_bpe_round_trip
from wickyard.llm.tokenizing import TOKEN_ID_DTYPE, pack_ids, resolve_tokenizer_path

TRICKY_TEXT = st.text("aalersvt'  \n\t.,1é你🙂 ", max_size=30)


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def bpe(ranks_path) -> PrefixBpe:
    return PrefixBpe(Path(ranks_path).read_bytes())


@pytest.fixture(scope="module")
def expected_ids(ranks_path):
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    text=TRICKY_TEXT
    | st.text(st.characters(max_codepoint=0x500))
    | st.text("ab=-", max_size=200)
)
def test_prefix_bpe_matches_tiktoken(bpe, expected_ids, text):
    assert bpe.encode(text) == expected_ids(text)


def test_prefix_table_encodes_every_prefix(bpe, expected_ids):
    word = "internationalizationalities"
    table = bpe.extend([], word.encode())
    assert all(
        bpe.read_back(table[:end]) == expected_ids(word[:end])
        for end in range(len(word) + 1)
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    edits=st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 4), TRICKY_TEXT), max_size=8
    )
)
def test_incremental_encoding_matches_full_encoding(bpe, expected_ids, edits):
    encoding = IncrementalEncoding(bpe)
    for start, length, text in edits:
        encoding.replace(
            min(start, len(encoding.text)),
            min(start + length, len(encoding.text)),
            text,
        )
        assert encoding.token_ids == expected_ids(encoding.text)


def test_edit_reencodes_only_nearby_text(bpe):
    assert (
        IncrementalEncoding(bpe, generate_text(5000, 0)).replace(9000, 9003, "xyz") < 30
    )
    assert IncrementalEncoding(bpe, "a" * 5000).append("bc") == 2


def test_decode_rejects_unknown_token_id(bpe):
    with pytest.raises(IndexError):
        bpe.decode(pack_ids([[1, 60_000]]))


def test_edge_case_rows_round_trip_losslessly(
    spark, odd_docs, ranks_path, expected_ids
):
    encoded_df = encode_documents(odd_docs, ranks_path)
    actual_ids = Counter(
        (doc_id, tuple(np.frombuffer(packed, TOKEN_ID_DTYPE)))
        for doc_id, packed in encoded_df.collect()
    )
    assert actual_ids == Counter(
        (doc_id, tuple(expected_ids(text or ""))) for doc_id, text in EDGE_CASE_ROWS
    )
    decoded_df = decode_documents(
        encoded_df.union(create_df(spark, [(99, None)], "doc_id bigint, ids binary")),
        ranks_path,
    )
    expected_texts = Counter(
        (doc_id, (text or "").encode())
        for doc_id, text in [*EDGE_CASE_ROWS, (99, None)]
    )
    assert Counter(map(tuple, decoded_df.collect())) == expected_texts


def test_empty_input_returns_no_rows(spark, ranks_path):
    assert (
        encode_documents(create_df(spark, []), ranks_path, with_decoded=True).collect()
        == []
    )


def test_query_hashes_every_document_without_shuffle(
    spark, medium_dir, sample_docs, expected_ids
):
    result_df = byte_bpe_round_trip(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    actual = {doc_id: digests for doc_id, *digests in result_df.collect()}
    assert len(actual) == len(sample_docs)
    for doc_id, text in sample_docs.items():
        ids = np.array(expected_ids(text), TOKEN_ID_DTYPE)
        assert actual[doc_id] == [
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        ]
