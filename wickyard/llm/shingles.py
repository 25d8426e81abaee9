"""Word shingles, MinHash signatures, LSH banding, and near-duplicate linking within a tile."""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickyard.llm.batches import (
    lengths_to_offsets,
    hash_strings,
    segment_ids,
    segment_sums,
    splitmix64_hash,
    split_words,
)

_SIGNATURE_MISS_RATE = 1e-8


@dataclass(frozen=True)
class MinHash:
    """Links texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`.

    A pair with similarity s shares no band with probability (1 - s^band_rows)^bands: by default about 3e-6
    at the threshold, and far less above it. Shingles are stored as 64-bit hashes.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles as values and offsets. Too few words yield a single shingle."""
        vocabulary, codes, word_offsets = split_words(pc.ascii_lower(texts))
        width = self.shingle_words
        n_words = np.diff(word_offsets)
        # Zero-pad between texts so that a short text's shingle cannot include words from the next text.
        word_hashes = np.zeros(len(codes) + width * len(texts), np.uint64)
        word_hashes[np.arange(len(codes)) + width * segment_ids(word_offsets)] = (
            hash_strings(vocabulary)[codes]
        )
        offsets = lengths_to_offsets(np.maximum(n_words - width + 1, n_words > 0))
        doc_indices = segment_ids(offsets)
        starts = (
            np.arange(len(doc_indices))
            + (word_offsets - offsets)[doc_indices]
            + width * doc_indices
        )
        shingles = np.zeros(len(starts), np.uint64)
        for i in range(width):
            shingles = splitmix64_hash(shingles + word_hashes[starts + i])
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = np.diff(doc_indices, prepend=-1) > 0
        is_new[1:] |= shingles[1:] != shingles[:-1]
        return shingles[is_new], lengths_to_offsets(segment_sums(is_new, offsets))

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's signature with strongly universal multiply-add-shift hashes (Dietzfelbinger, 1996)."""
        hash_params = np.random.default_rng(self.seed).integers(
            0, 1 << 64, (self.bands * self.band_rows, 2), np.uint64
        )
        min_hashes = np.zeros((len(offsets) - 1, len(hash_params)), np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        keys = shingles >> np.uint64(32)
        hashed = np.empty_like(shingles)
        for i, (multiplier, addend) in enumerate(hash_params):
            np.add(np.multiply(keys, multiplier, out=hashed), addend, out=hashed)
            min_hashes[non_empty, i] = np.minimum.reduceat(
                hashed, offsets[non_empty]
            ) >> np.uint64(32)
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return the LSH bucket for each signature and band: a hash of the band number and its MinHash values."""
        buckets = splitmix64_hash(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = splitmix64_hash(buckets + signatures[:, row :: self.band_rows])
        return buckets.view(np.int64)

    def least_agreement(self) -> int:
        """Return how many signature values must match. A pair at the threshold is missed with probability <= 1e-8."""
        n_hashes = self.bands * self.band_rows
        similarity = self.min_percent / 100
        pmf = (
            comb(n_hashes, k) * similarity**k * (1 - similarity) ** (n_hashes - k)
            for k in range(n_hashes + 1)
        )
        return sum(tail <= _SIGNATURE_MISS_RATE for tail in accumulate(pmf))


def merge_linked_components(
    shingle_sets: pa.ListArray,
    signatures: np.ndarray,
    labels: np.ndarray,
    probes: np.ndarray,
    is_candidate: np.ndarray,
    min_percent: int,
    min_matches: int,
) -> np.ndarray:
    """Return `labels` after merging the components of every linked probe-candidate pair, keeping the lowest label.

    Pairs already in the same component are skipped. The rest are filtered by an upper bound on their overlap (no
    false negatives), then by signature matches, and finally verified against their full shingle sets.
    """
    shingles = shingle_sets.flatten()
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    codes = shingles.dictionary_encode().indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    doc_freqs = np.bincount(codes)
    max_overlap = segment_sums((doc_freqs > 1)[codes], offsets)
    labels = labels.copy()
    is_candidate = is_candidate.copy()
    in_probe = np.zeros(len(doc_freqs), bool)

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= min_percent * (total_size - overlap)

    for probe in probes:
        is_candidate[probe] = False
        may_link = meets_threshold(
            np.minimum(max_overlap, max_overlap[probe]), sizes + sizes[probe]
        )
        candidates = np.flatnonzero(is_candidate & may_link & (labels != labels[probe]))
        candidates = candidates[
            (signatures[candidates] == signatures[probe]).sum(axis=1) >= min_matches
        ]
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = True
        for candidate in candidates:
            low, high = sorted((labels[probe], labels[candidate]))
            if low != high:
                overlap = np.count_nonzero(
                    in_probe[codes[offsets[candidate] : offsets[candidate + 1]]]
                )
                if meets_threshold(overlap, sizes[probe] + sizes[candidate]):
                    labels[labels == high] = low
        in_probe[probe_codes] = False
    return labels
