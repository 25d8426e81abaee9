"""Tests for the GRU network and corpus scoring against reference formulas and unigram counts."""

import zlib
from collections import Counter
from math import isfinite, log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_df,
    split_lowercase_words,
    generate_text,
)
from wickyard.llm.batches import lengths_to_offsets
from wickyard.llm.gru import SYMBOL_DTYPE, GruNetwork
from wickyard.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from wickyard.llm.queries import language_model_scores

TINY_NETWORK = GruNetwork(
    hidden=3, word_classes=2, class_size=3, single_classes=5, window=4
)


def random_weights() -> np.ndarray:
    return np.random.default_rng(0).normal(
        0, 0.7, len(TINY_NETWORK.initial_weights(np.ones(TINY_NETWORK.end + 1)))
    )


def reference_gru_score(flat_weights: np.ndarray, document: list[int]) -> float:
    weights, state, log_likelihood = (
        TINY_NETWORK.unpack(flat_weights),
        np.zeros(TINY_NETWORK.hidden),
        0.0,
    )
    for prev_symbol, symbol in zip([TINY_NETWORK.end, *document], document):
        input_proj, hidden_proj = weights.inputs[:, prev_symbol], [
            state @ matrix for matrix in weights.recurrent
        ]
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_scores = np.exp(weights.classes @ state + weights.class_bias)
        word_scores = np.exp(weights.words @ state + weights.word_bias)
        unnormalized_probs = [
            *(
                class_scores[:2, None]
                * word_scores
                / word_scores.sum(axis=1, keepdims=True)
            ).ravel(),
            *class_scores[2:],
        ]
        log_likelihood += np.log(unnormalized_probs[symbol] / class_scores.sum())
    return log_likelihood


def reference_unigram_scores(rows, is_held_out) -> list[tuple]:
    tokenized = [
        (doc_id, [*split_lowercase_words(text), " end"]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    n_train_tokens = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            n_train_tokens,
            sum(
                log10(
                    (counts[token] + 0.1) / (n_train_tokens + 0.1 * (len(counts) + 1))
                )
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized
    ]


def assert_counts_match(actual, expected) -> None:
    actual, expected = sorted((tuple(row)[:6] for row in actual), key=repr), sorted(
        expected, key=repr
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9, abs=1e-9
    )


def test_gradient_matches_finite_differences():
    flat_weights = random_weights()
    document = [0, 4, 7, TINY_NETWORK.end, 5, 1]
    inputs = np.array([[TINY_NETWORK.end, *document[:-1]]], SYMBOL_DTYPE).T
    targets = np.array([document], SYMBOL_DTYPE).T
    gradient, _ = TINY_NETWORK.gradient(
        flat_weights, np.zeros((1, TINY_NETWORK.hidden)), inputs, targets
    )

    def loss(weights: np.ndarray) -> float:
        return -(
            reference_gru_score(weights, document[:4])
            + reference_gru_score(weights, document[4:])
        ) / len(document)

    numerical_gradient = [
        (loss(flat_weights + delta) - loss(flat_weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(flat_weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_hidden_state_propagates_through_entire_document():
    flat_weights = random_weights()
    rng = np.random.default_rng(1)
    documents = [
        [*rng.integers(0, TINY_NETWORK.end, length), TINY_NETWORK.end]
        for length in (3, 0, 9000, 3, 40)
    ]
    symbols = np.concatenate(documents).astype(SYMBOL_DTYPE)
    offsets = lengths_to_offsets(list(map(len, documents)))
    assert TINY_NETWORK.log_likelihoods(
        flat_weights, symbols, offsets
    ) == pytest.approx([reference_gru_score(flat_weights, doc) for doc in documents])


@pytest.mark.parametrize("broadcast_words", [0, 50])
def test_edge_case_counts_are_exact_regardless_of_broadcast_size(
    odd_docs, broadcast_words
):
    actual = score_documents(
        odd_docs, col("doc_id") % 4 == 3, broadcast_words=broadcast_words
    ).collect()
    assert_counts_match(
        actual,
        reference_unigram_scores(
            EDGE_CASE_ROWS, lambda doc_id: doc_id is None or doc_id % 4 == 3
        ),
    )
    assert all(isfinite(row.score) and row.score < 0 for row in actual)


def test_handles_empty_training_set_and_empty_input(spark):
    rows = [(1, "some words"), (2, None)]
    actual = score_documents(create_df(spark, rows), lit(True)).collect()
    assert_counts_match(actual, reference_unigram_scores(rows, lambda doc_id: True))
    assert all(isfinite(row.score) for row in actual)
    assert score_documents(create_df(spark, []), lit(False)).collect() == []


def test_shard_averaging_learns_word_order_independently_of_partitioning(spark):
    sentence = "the quick brown fox jumps over lazy dogs "
    rows = [(n, sentence * 12 + generate_text(3, n)) for n in range(2, 200)]
    docs = create_df(
        spark, [(0, sentence * 3), (1, " ".join(reversed(sentence.split() * 3))), *rows]
    )
    scores, repartitioned_scores = (
        [
            row.score
            for row in sorted(
                score_documents(df, col("doc_id") < 2, shard_tokens=4000).collect()
            )
        ]
        for df in (docs, docs.repartition(5))
    )
    assert scores[0] > scores[1] + 20
    assert scores == pytest.approx(repartitioned_scores, rel=1e-5)


@pytest.mark.parametrize("n_training", [0, 30])
def test_saved_model_scores_match_held_out_scores(
    spark, tmp_path, odd_docs, n_training
):
    train_df = create_df(
        spark, [(1000 + n, generate_text(40, n)) for n in range(n_training)]
    )
    train_language_model(train_df, TINY_NETWORK, broadcast_words=50).save(str(tmp_path))
    actual_df = LanguageModel.load(spark, str(tmp_path)).score(odd_docs)
    combined_df = score_documents(
        train_df.union(create_df(spark, EDGE_CASE_ROWS)),
        col("doc_id") < 1000,
        TINY_NETWORK,
        broadcast_words=50,
    )
    expected = (
        combined_df.filter("held_out")
        .drop("held_out")
        .orderBy(actual_df.columns)
        .collect()
    )
    assert len(expected) == len(EDGE_CASE_ROWS)
    assert list(map(tuple, actual_df.orderBy(actual_df.columns).collect())) == [
        pytest.approx(tuple(row)) for row in expected
    ]


def test_query_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_dir, sample_docs
):
    actual = language_model_scores(spark, medium_dir).collect()
    assert_counts_match(
        actual,
        reference_unigram_scores(
            sample_docs.items(),
            lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0,
        ),
    )
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
