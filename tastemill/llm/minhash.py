"""Batched word shingling and b-bit MinHash signatures (Li and König, 2010)."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tastemill.functions.arrays import to_values
from tastemill.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    lengths_to_local_indices,
    split_words,
)

# The multipliers of the SplitMix64 finaliser.
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# With this margin, the prefilter rejects a pair at the threshold with probability below one in a million.
PREFILTER_STDDEVS = 5.5


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    def members(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    The default banding has a false negative rate of three in a million for pairs at exactly 80% similarity.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text produces a single shingle.
        percent: Minimum Jaccard similarity of two shingle sets, as a percentage.
        bands: Number of LSH bands. A pair is a candidate if any band matches.
        band_minima: Number of MinHash values per band, all of which must match.
        bits: Number of low bits of each MinHash value stored in the packed signature.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_minima: int = 6
    bits: int = 2

    @property
    def n_minima(self) -> int:
        """Number of MinHash values the bands need, rounded up to fill whole 64-bit words."""
        return 64 * math.ceil(self.bands * self.band_minima / 64)

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a candidate pair to be verified exactly."""
        collision_prob = 0.5**self.bits
        threshold = self.percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - PREFILTER_STDDEVS * math.sqrt(
            match_prob * (1 - match_prob) / self.n_minima
        ) / (1 - collision_prob)

    def shingles(self, texts: pa.Array) -> ShingleSets:
        """Return each text's set of shingle hashes, after ASCII lowercasing and splitting on ASCII whitespace."""
        words = split_words(pc.ascii_lower(texts))
        encoded = words.values.view(pa.binary()).dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_values(encoded.dictionary)), np.uint64
        )
        padding = self.shingle_words - 1
        n_words = np.diff(words.offsets)
        padded = np.insert(
            hashes[to_values(encoded.indices)], np.repeat(words.offsets[1:], padding), 0
        )
        windows = _combine_hashes(
            padded[shift : len(padded) - padding + shift]
            for shift in range(self.shingle_words)
        )
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        counts = np.maximum(n_words - padding, np.minimum(n_words, 1))
        return _to_shingle_sets(
            windows[np.repeat(starts, counts) + lengths_to_local_indices(counts)],
            counts,
        )

    def minima(self, sets: ShingleSets) -> np.ndarray:
        """Return one row per set with its rehashed minimum under each permutation, or zeros for an empty set."""
        coefficients = (
            np.random.default_rng(0).integers(
                1 << 32, size=(self.n_minima, 2), dtype=np.uint32
            )
            | 1
        )
        hashes = (sets.hashes >> 32).astype(np.uint32)
        non_empty = np.diff(sets.offsets) > 0
        permuted = np.empty_like(hashes)
        starts = sets.offsets[:-1][non_empty]
        min_hashes = np.zeros((self.n_minima, len(non_empty)), np.uint64)
        for row, (multiplier, increment) in zip(min_hashes, coefficients, strict=True):
            np.add(
                np.multiply(hashes, multiplier, out=permuted), increment, out=permuted
            )
            row[non_empty] = np.minimum.reduceat(permuted, starts)
        return _mix_hash(np.ascontiguousarray(min_hashes.T))

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        banded = minima[:, : self.bands * self.band_minima].reshape(
            len(minima), self.bands, self.band_minima
        )
        return _combine_hashes(
            [np.arange(1, self.bands + 1, dtype=np.uint64), *np.moveaxis(banded, 2, 0)]
        ).view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into bytes, one bit plane at a time, starting with bit 0."""
        return np.hstack(
            [
                np.packbits((minima >> bit & 1).astype(bool), axis=1)
                for bit in range(self.bits)
            ]
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, correcting for random collisions in the low bits."""
        planes = (left.view(np.uint64) ^ right.view(np.uint64)).reshape(
            len(left), self.bits, self.n_minima // 64
        )
        match_rate = (
            1
            - np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
            / self.n_minima
        )
        collision_prob = 0.5**self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)


def _to_shingle_sets(hashes: np.ndarray, counts: np.ndarray) -> ShingleSets:
    for row_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
        row_hashes.sort()
    row_indices = lengths_to_parent_indices(counts)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (row_indices[1:] != row_indices[:-1])
    return ShingleSets(
        hashes[is_first],
        lengths_to_offsets(np.bincount(row_indices[is_first], minlength=len(counts))),
    )


def _combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Combine a sequence of hash arrays element-wise into order-sensitive hashes."""
    combined = np.uint64(0)
    for part in parts:
        combined = _mix_hash(combined + part)
    return combined


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * MIX_MULTIPLIERS[1]
    return values ^ values >> 31
