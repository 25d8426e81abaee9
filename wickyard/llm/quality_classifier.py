"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote on every document, and the label model is fitted to the counts of their vote
patterns. Its posteriors then train a logistic regression over hashed words and word shapes, which also
classifies the documents on which the labelling functions abstain or disagree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from wickyard.llm.batches import (
    lengths_to_offsets,
    hash_strings,
    prepare_text_tasks,
    segment_sums,
    splitmix64_hash,
    slice_batches,
)
from wickyard.llm.tables import text_or_empty
from wickyard.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabelModel,
    WordFeatures,
    fit_label_model,
    sigmoid,
)
from wickyard.session import ship_task_code

_FEATURE_BITS = 15
_STEPS = 150
_STEP_SIZE = 2.0
_WEIGHT_DECAY = 1e-5
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and logistic regression weights (one per hashed feature, then the intercept)."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good, or 0 if it has no words. `text` must not be null."""
        ship_task_code()
        weights = self.weights

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for batch in slice_batches(
                [pa.record_batch({"text": texts})], size=_SLICE_BYTES
            ):
                features, values, offsets = extract_hashed_features(
                    WordFeatures(batch["text"])
                )
                scores.append(
                    _predict(weights, features, values, offsets)
                    * (np.diff(offsets) > 0)
                )
            return pa.array(np.concatenate(scores))

        # Marking the UDF nondeterministic prevents predicate pushdown, which would compute the score twice.
        return quality_score.asNondeterministic()(text)


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Add or replace `quality_score` and `kept`, fitting a model to `docs` if none is given.

    Null texts and texts without words score 0, and `min_score` is inclusive. The score depends only on the full
    `text`, so duplicate rows get the same score and other columns may be null. Scoring does not shuffle the text.
    """
    scored = docs.withColumn(
        "quality_score", (model or fit_quality_model(docs)).score(text_or_empty())
    )
    return scored.withColumn("kept", col("quality_score") >= min_score)


def fit_quality_model(docs: DataFrame, max_training_docs: int = 5000) -> QualityModel:
    """Fit the label model to the votes on all documents, and the scorer to at most `max_training_docs` of them.

    The sample is the distinct texts with the lowest hashes, so neither partitioning nor heavy duplication biases it.
    """
    prepare_text_tasks(docs.sparkSession)
    texts = docs.select(text_or_empty().alias("text"))
    # Safe to collect: there are at most 3 ** 8 vote patterns.
    patterns = (
        texts.mapInArrow(_compute_votes, "votes array<bigint>")
        .groupBy("votes")
        .count()
        .collect()
    )
    votes = np.array([row.votes for row in sorted(patterns)]).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    counts = np.array([row["count"] for row in sorted(patterns)])
    label_model = fit_label_model(votes, counts)

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            word_features = WordFeatures(batch["text"])
            features, values, offsets = extract_hashed_features(word_features)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, flat) for flat in (features, values)
            ]
            batch_votes = word_features.votes()
            examples = pa.record_batch(
                [label_model.posterior(batch_votes), *list_arrays],
                ["target", "features", "values"],
            )
            yield examples.filter(batch_votes.any(axis=1))

    sample_key = xxhash64("text") / 2.0**64 + 0.5
    candidates = texts.filter(
        sample_key <= 2 * max_training_docs / max(counts.sum(), 1)
    ).distinct()
    lowest_keys = (
        candidates.select(sample_key.alias("draw"))
        .orderBy("draw")
        .limit(max_training_docs)
    )
    sample = candidates.filter(
        sample_key <= lit(lowest_keys.agg(F.max("draw")).first()[0])
    ).orderBy(sample_key)
    examples = sample.mapInArrow(
        build_examples, "target double, features array<smallint>, values array<float>"
    ).toArrow()
    return QualityModel(label_model, _fit_scorer(examples))


def extract_hashed_features(
    word_features: WordFeatures,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a CSR row per text: square roots of the relative frequencies of words, word shapes and shape bigrams."""
    shapes = word_features.shapes()
    hash_shift = np.uint64(64 - _FEATURE_BITS)
    shape_keys = shapes + 1, (word_features.previous(shapes) + 2) << 16 | shapes
    hashes = hash_strings(word_features.vocabulary)[word_features.codes], *(
        splitmix64_hash(keys.view(np.uint64)) for keys in shape_keys
    )
    flat_indices = [
        word_features.owners << _FEATURE_BITS | (hashed >> hash_shift).view(np.int64)
        for hashed in hashes
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    doc_indices, features = np.divmod(flat_indices, 1 << _FEATURE_BITS)
    values = np.sqrt(counts / word_features.n_words[doc_indices]).astype(np.float32)
    return (
        features.astype(np.int16),
        values,
        np.searchsorted(doc_indices, np.arange(len(word_features.bounds))),
    )


def _compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        votes = WordFeatures(batch["text"]).votes().ravel()
        yield pa.record_batch(
            {
                "votes": pa.ListArray.from_arrays(
                    np.arange(0, len(votes) + 1, len(LABELLING_FUNCTIONS)), votes
                )
            }
        )


def _predict(
    weights: np.ndarray, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return sigmoid(segment_sums(weights.take(features) * values, offsets) + weights[-1])


def _fit_scorer(examples: pa.Table) -> np.ndarray:
    """Fit a logistic regression to soft labels using Nesterov's accelerated gradient."""
    weights = lookahead = np.zeros((1 << _FEATURE_BITS) + 1)
    if not len(examples):
        return weights
    features, values = (
        examples[name].combine_chunks().flatten().to_numpy()
        for name in ("features", "values")
    )
    lengths = examples["features"].combine_chunks().value_lengths().to_numpy()
    features = features.astype(np.intp)
    targets = examples["target"].to_numpy()
    offsets = lengths_to_offsets(lengths)
    for step in range(_STEPS):
        errors = (_predict(lookahead, features, values, offsets) - targets) / len(
            targets
        )
        gradient = (
            np.bincount(features, np.repeat(errors, lengths) * values, len(weights))
            + _WEIGHT_DECAY * lookahead
        )
        gradient[-1] = errors.sum()
        prev_weights = weights
        weights = lookahead - _STEP_SIZE * gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
