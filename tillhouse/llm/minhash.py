"""Word shingling, MinHash signatures, and a Bayesian test that prunes dissimilar pairs after comparing a few hashes.

The test is BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import splitmix64, lengths_to_offsets, ranges
from tillhouse.llm.words import TokenizedTexts

# Signatures store one byte per MinHash value, so two different values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256

_VALUES_PER_STEP = 32
_SIMILARITY_STEPS = 4000
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def compute_shingle_hashes(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all lowercased word shingles, including duplicates, and each text's offset into them.

    A text with fewer than ``words_per_shingle`` words, including an empty text, produces a single shingle.
    """
    words = TokenizedTexts(pc.utf8_lower(texts))
    starts = words.offsets[:-1] + words_per_shingle * np.arange(len(texts))
    padded_hashes = np.zeros(
        words.offsets[-1] + words_per_shingle * (len(texts) + 1), np.uint64
    )
    padded_hashes[ranges(starts, words.counts)] = words.hashes
    rolling_hashes = np.zeros(len(padded_hashes) - words_per_shingle, np.uint64)
    for word_offset in range(words_per_shingle):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes += padded_hashes[word_offset : word_offset + len(rolling_hashes)]
    shingle_counts = np.maximum(words.counts - words_per_shingle + 1, 1)
    return splitmix64(
        rolling_hashes[ranges(starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return each text's minimum shingle hash under each of ``num_hashes`` permutations of the 32-bit integers."""
    hashes = shingles.astype(np.uint32)
    multipliers = splitmix64(np.arange(1, num_hashes + 1)).astype(np.uint32) | 1
    permuted = np.empty_like(hashes)
    minhashes = [
        np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), offsets[:-1])
        for multiplier in multipliers
    ]
    return np.stack(minhashes, axis=1)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return an LSH key for each band of each signature. Texts that share any key form a candidate pair."""
    indexed_values = (
        signatures.astype(np.uint64)
        | np.arange(signatures.shape[1], dtype=np.uint64) << 8
    )
    return (
        splitmix64(indexed_values)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


@dataclass(frozen=True)
class PruningTest:
    """Sequential pruning test. ``required[i]`` is the minimum number of matching hashes after ``i + 1`` steps."""

    required: tuple[int, ...]

    @classmethod
    def design(cls, num_hashes: int, threshold: float, tolerance: float) -> PruningTest:
        """Build a test that prunes a pair once P(similarity >= threshold) < ``tolerance``, unless all hashes match."""
        compared_counts = [
            min(start + _VALUES_PER_STEP, num_hashes)
            for start in range(0, num_hashes, _VALUES_PER_STEP)
        ]
        return cls(
            tuple(
                int((compute_match_posterior(threshold, count)[:-1] < tolerance).sum())
                for count in compared_counts
            )
        )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of row pairs that pass the test. Each step compares more hashes for unpruned pairs only."""
        active = np.arange(len(left))
        match_counts = np.zeros(len(left), np.int32)
        for step, min_matches in enumerate(self.required):
            hashes = signatures[
                :, step * _VALUES_PER_STEP : (step + 1) * _VALUES_PER_STEP
            ]
            match_counts += (hashes[left[active]] == hashes[right[active]]).sum(
                axis=1, dtype=np.uint8
            )
            active = active[match_counts >= min_matches]
            match_counts = match_counts[match_counts >= min_matches]
        return active


def compute_match_posterior(threshold: float, num_compared: int) -> np.ndarray:
    """Return the posterior P(similarity >= threshold) for 0 to ``num_compared`` matches, under a uniform prior."""
    similarity = (np.arange(_SIMILARITY_STEPS) + 0.5) / _SIMILARITY_STEPS
    match_probability = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    match_counts = np.arange(num_compared + 1)[:, None]
    log_likelihood = match_counts * np.log(match_probability) + (
        num_compared - match_counts
    ) * np.log1p(-match_probability)
    posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    return posterior[:, similarity >= threshold].sum(axis=1) / posterior.sum(axis=1)
