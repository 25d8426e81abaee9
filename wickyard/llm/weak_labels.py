"""Heuristic labelling functions for text quality, and a label model that learns their accuracies without ground truth."""

import string
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickyard.llm.batches import (
    get_byte_buffer,
    segment_ids,
    segment_sums,
    splitmix64_hash,
    split_words,
)

GOOD, ABSTAIN, JUNK = 1, 0, -1


class LabellingFunction(NamedTuple):
    """Threshold rule on a `WordFeatures` measure.

    Votes good at or below `good_until` and junk at or above `junk_from`. Abstains between the
    thresholds and on texts with fewer than `min_words` words.
    """

    measure: str
    good_until: float
    junk_from: float
    min_words: int


LABELLING_FUNCTIONS = (
    LabellingFunction("symbol_words", 0.05, 0.2, 1),
    LabellingFunction("unusual_words", 0.15, 0.3, 1),
    LabellingFunction("capital_words", 0.1, 0.3, 1),
    LabellingFunction("exclaimed_words", 0.05, 0.2, 3),
    LabellingFunction("non_letters", 0.07, 0.12, 8),
    LabellingFunction("doubled_words", 0.05, 0.2, 4),
    LabellingFunction("repeated_pairs", 0.25, 0.5, 10),
    LabellingFunction("narrow_vocabulary", 0.15, 0.3, 10),
)

_LETTER, _PUNCTUATION, _DIGIT, _EXCLAMATION, _SYMBOL, _CAPITALS = (
    1 << bit for bit in range(6)
)
# Pseudo-count that smooths the estimates on a tiny or single-class corpus.
_PRIOR_DOCUMENTS = 20
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_JUNK = 0.45


class WordFeatures:
    """Word-level features for a batch of texts, and the per-text measures used by the labelling functions."""

    def __init__(self, texts: pa.Array):
        self.vocabulary, self.codes, self.bounds = split_words(texts)
        self.owners, self.n_words = segment_ids(self.bounds), np.diff(self.bounds)
        byte_flags = np.full(256, _SYMBOL, np.uint8)
        byte_flags[128:] = byte_flags[list(string.ascii_letters.encode())] = _LETTER
        byte_flags[list(b".,;:?'\"()-")] = _PUNCTUATION
        byte_flags[list(string.digits.encode())] = _DIGIT
        byte_flags[ord("!")] = _EXCLAMATION
        data, self._byte_bounds = get_byte_buffer(self.vocabulary)
        self._byte_kinds, self._sizes = byte_flags[data], np.diff(self._byte_bounds)
        is_all_caps = pc.utf8_is_upper(self.vocabulary).to_numpy(
            zero_copy_only=False
        ) & (self._sizes > 2)
        word_flags = np.bitwise_or.reduceat(
            self._byte_kinds, self._byte_bounds[:-1]
        ) | is_all_caps * np.uint8(_CAPITALS)
        self._kinds = word_flags[self.codes]

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one word within each text, using -1 for the first word."""
        return np.where(np.diff(self.owners, prepend=-1) == 0, np.roll(values, 1), -1)

    def shapes(self) -> np.ndarray:
        """Pack each word's character classes, length bucket and repetition flags into a small integer."""
        length_bucket = np.minimum(self._sizes // 3, 7)[self.codes]
        return (
            self._kinds
            | length_bucket << 6
            | self._is_doubled << 9
            | self._ends_repeated_pair << 10
        )

    def measures(self) -> dict[str, np.ndarray]:
        non_letters = segment_sums(self._byte_kinds != _LETTER, self._byte_bounds)[
            self.codes
        ]
        n_bytes = segment_sums(self._sizes[self.codes], self.bounds)
        n_distinct = segment_sums(~self._is_repeat(self.codes), self.bounds)
        return {
            "symbol_words": self._share(self._kinds & _SYMBOL > 0),
            "unusual_words": self._share(
                (self._kinds | _PUNCTUATION) != (_LETTER | _PUNCTUATION)
            ),
            "capital_words": self._share(self._kinds & _CAPITALS > 0),
            "exclaimed_words": self._share(self._kinds & _EXCLAMATION > 0),
            "non_letters": segment_sums(non_letters, self.bounds)
            / np.maximum(n_bytes, 1),
            "doubled_words": self._share(self._is_doubled),
            "repeated_pairs": self._share(self._ends_repeated_pair),
            "narrow_vocabulary": 1
            - np.log1p(n_distinct) / np.log1p(np.maximum(self.n_words, 1)),
        }

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per entry in `LABELLING_FUNCTIONS`."""
        measures, votes = self.measures(), []
        for name, good_threshold, junk_threshold, min_words in LABELLING_FUNCTIONS:
            conditions = [
                self.n_words < min_words,
                measures[name] <= good_threshold,
                measures[name] >= junk_threshold,
            ]
            votes.append(np.select(conditions, [ABSTAIN, GOOD, JUNK], ABSTAIN))
        return np.column_stack(votes)

    @cached_property
    def _is_doubled(self) -> np.ndarray:
        return self.codes == self.previous(self.codes)

    @cached_property
    def _ends_repeated_pair(self) -> np.ndarray:
        return self._is_repeat(
            self.previous(self.codes).astype(np.int64) << 32 | self.codes
        )

    def _is_repeat(self, values: np.ndarray) -> np.ndarray:
        keys = splitmix64_hash(values.astype(np.uint64)) + self.owners.view(np.uint64)
        indices = pa.array(keys).dictionary_encode().indices.to_numpy()
        # Dictionary indices are assigned in first-seen order, so only a new key raises the running maximum.
        return np.diff(np.maximum.accumulate(indices), prepend=-1) == 0

    def _share(self, word_mask: np.ndarray) -> np.ndarray:
        return segment_sums(word_mask, self.bounds) / np.maximum(self.n_words, 1)


class LabelModel(NamedTuple):
    """Class prior for good documents, and each labelling function's per-class accuracy excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good given its row of votes. Abstentions are ignored."""
        good_score = (votes == GOOD) @ np.log(
            self.accuracy_on_good / (1 - self.accuracy_on_junk)
        )
        junk_score = (votes == JUNK) @ np.log(
            self.accuracy_on_junk / (1 - self.accuracy_on_good)
        )
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share)) + good_score - junk_score
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, n_iter: int = 200
) -> LabelModel:
    """Fit the model to distinct `votes` rows and their `counts` by expectation-maximisation (Dawid and Skene, 1979)."""

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)

    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        *(np.full(votes.shape[1], p) for p in (_PRIOR_ON_GOOD, _PRIOR_ON_JUNK))
    )
    for _ in range(n_iter):
        good_counts = counts * model.posterior(votes)
        junk_counts = counts - good_counts
        model = LabelModel(
            estimate_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE),
            estimate_rate(
                good_counts @ (votes == GOOD),
                good_counts @ (votes != ABSTAIN),
                _PRIOR_ON_GOOD,
            ),
            estimate_rate(
                junk_counts @ (votes == JUNK),
                junk_counts @ (votes != ABSTAIN),
                _PRIOR_ON_JUNK,
            ),
        )
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
