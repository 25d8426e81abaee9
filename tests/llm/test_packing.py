"""Tests for per-word tokenization, cutting-stock planning and sequence packing."""

import json
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_ROWS, create_df
from wickyard.llm.cutting_stock import (
    find_best_patterns,
    plan_bins,
    plan_with_cuts,
    solve_relaxation,
)
from wickyard.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
)
from wickyard.llm.queries import packed_pieces
from wickyard.llm.tokenizing import TOKEN_ID_DTYPE, tokenize, resolve_tokenizer_path

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint"


def validated_sequence_lengths(pieces, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting consecutive IDs and contiguous pieces within capacity."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return [sum(length for _, length in spans) for spans in sequences.values()]


@pytest.mark.parametrize(
    ("name", "changes"),
    [
        ("byte_bpe_50k.json", {}),
        ("word_bpe_49k.json", {}),
        ("byte_bpe_50k.json", {"normalizer": {"type": "Prepend", "prepend": "_"}}),
    ],
)
def test_tokenize_matches_full_text_encoding(spark, tmp_path, name, changes):
    path = tmp_path / name
    path.write_text(
        json.dumps(
            json.loads(Path(resolve_tokenizer_path(name)).read_bytes()) | changes
        )
    )
    rng = np.random.default_rng(0)
    alphabet = list("ablsT'  \n\n\t\r.,!01é你Σ  ́\x1c")
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choice(alphabet, n % 40))) for n in range(3000)),
    ]
    tokenizer = Tokenizer.from_file(str(path))
    expected = Counter(
        (doc_id, tuple(tokenizer.encode(text or "").ids)) for doc_id, text in rows
    )
    actual = tokenize(create_df(spark, rows), str(path)).collect()
    assert (
        Counter(
            (doc_id, tuple(np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()))
            for doc_id, ids in actual
        )
        == expected
    )


def test_knapsack_finds_highest_value_patterns():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.11, 0.2, -0.1, 0.47])
    feasible = np.array(
        [counts for counts in product(range(9), repeat=4) if counts @ sizes <= 24]
    )
    best_values = [
        (feasible[feasible[:, size_index] > 0] @ prices).max()
        for size_index in range(4)
    ]
    assert find_best_patterns(sizes, prices, 24) @ prices == pytest.approx(best_values)


def test_column_generation_finds_optimum_missed_by_first_fit_decreasing():
    # First-fit decreasing needs 11,000 bins for this input.
    histogram = {23: 12_000, 26: 6000, 27: 6000, 51: 6000}
    relaxation = solve_relaxation(
        np.array(list(histogram)), np.array(list(histogram.values())), 100
    )
    assert relaxation.uses.sum() == pytest.approx(9000) == relaxation.lower_bound
    assert plan_bins(histogram, 100) == {(51, 26, 23): 6000, (27, 27, 23, 23): 3000}


@pytest.mark.parametrize("seed", range(10))
def test_rounding_assigns_each_item_exactly_once(seed):
    rng = np.random.default_rng(seed)
    histogram = {
        int(size): int(rng.integers(1, 10 ** (1 + seed)))
        for size in rng.integers(1, 129, 60)
    }
    plan = plan_bins(histogram, 128)
    assigned_counts = Counter()
    for pattern, n_bins in plan.items():
        assert sum(pattern) <= 128
        assigned_counts.update(
            {size: copies * n_bins for size, copies in Counter(pattern).items()}
        )
    assert assigned_counts == histogram
    lower_bound = solve_relaxation(
        *map(np.array, zip(*sorted(histogram.items()))), 128
    ).lower_bound
    assert plan.total() <= 1.01 * lower_bound + 3


def test_items_that_pack_efficiently_are_not_split():
    assert plan_with_cuts({600: 1000, 424: 1000}, 1024, 0.01) == (
        {(600, 424): 1000},
        {},
    )
    assert plan_with_cuts({600: 1}, 1024, 0) == ({(600,): 1}, {})


@pytest.mark.parametrize("capacity", [100, 128])
def test_uniform_size_items_are_split_to_meet_waste_limit(capacity):
    for size, count in product(range(1, capacity + 1), (3, 10**9)):
        plan, splits = plan_with_cuts({size: count}, capacity, 0.01)
        assert (plan.total() - 1) * capacity * 0.99 < size * count
        assert (
            sum(sum(pattern) * n_bins for pattern, n_bins in plan.items())
            == size * count
        )
        assert sum(splits.get(size, [size])) == size and max(map(sum, plan)) <= capacity


@pytest.mark.parametrize("capacity", [1024, 2500])
def test_repeated_documents_that_pack_poorly_are_split_to_fit(spark, capacity):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    repeated_text = " ".join(str(i % 97) for i in range(capacity * 6 // 10))
    texts = [*[repeated_text] * 200, "short", None, repeated_text * 3]
    tokenizer = Tokenizer.from_file(path)
    pieces = sorted(
        pack_documents(
            create_df(spark, enumerate(texts)), path, end_id=7, capacity=capacity
        ).collect()
    )
    reconstructed_ids = defaultdict(list)
    for piece in pieces:
        assert (piece.start, 4 * piece.length) == (
            len(reconstructed_ids[piece.doc_id]),
            len(piece.token_ids),
        )
        reconstructed_ids[piece.doc_id] += np.frombuffer(
            piece.token_ids, TOKEN_ID_DTYPE
        ).tolist()
    assert list(reconstructed_ids.values()) == [
        [*tokenizer.encode(text or "").ids, 7] for text in texts
    ]
    assert np.mean(validated_sequence_lengths(pieces, capacity)) > 0.98 * capacity
    assert len(pieces) <= 3 * len(texts)


def test_edge_case_rows_are_packed_and_assembled_without_token_loss(odd_docs):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    packed_df = pack_documents(odd_docs, path, end_id=7, capacity=100)
    documents = [
        (doc_id, np.array([*tokenizer.encode(text or "").ids, 7], TOKEN_ID_DTYPE))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    pieces = packed_df.collect()
    assert Counter(
        (piece.doc_id, piece.start, piece.token_ids) for piece in pieces
    ) == Counter(
        (doc_id, start, ids[start : start + 100].tobytes())
        for doc_id, ids in documents
        for start in range(0, len(ids), 100)
    )
    validated_sequence_lengths(pieces, 100)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=9, capacity=100).collect()
    }
    assert all(
        sequences[p.sequence_id].token_ids[4 * p.offset :].startswith(p.token_ids)
        for p in pieces
    )
    for row in sequences.values():
        padding = np.frombuffer(row.token_ids, TOKEN_ID_DTYPE)[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [9] * (100 - row.n_tokens)
        )


def test_tie_breaking_is_independent_of_partitioning(spark):
    lengths = (
        [1500] * 300 + np.random.default_rng(1).integers(1, 5001, 40).tolist() + [5000]
    )
    rows = [(doc_id, 0, length, "mine") for doc_id, length in enumerate(lengths)]
    pieces_df = create_df(spark, rows, f"{PIECE_SCHEMA}, piece string")
    first, second = (
        sorted(
            assign_pieces_to_sequences(
                pieces_df.repartition(n_partitions), 5000
            ).collect()
        )
        for n_partitions in (1, 5)
    )
    assert first == second and sum(validated_sequence_lengths(first, 5000)) == sum(
        lengths
    )
    assert {row.piece for row in first} == {"mine"}


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        assign_pieces_to_sequences(
            create_df(spark, [(1, 0, 11), (2, 0, None), (3, 0, 10)], PIECE_SCHEMA), 10
        )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            create_df(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
        ).collect()
        == []
    )


def test_query_packs_all_tokens_with_little_padding(spark, medium_dir, sample_docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    packed_counts = Counter()
    ids_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], TOKEN_ID_DTYPE)
        for doc_id, text in sample_docs.items()
    }
    pieces = sorted(packed_pieces(spark, medium_dir).collect())
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert np.mean(validated_sequence_lengths(pieces, 1024)) > 0.99 * 1024
