"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed from n-gram counts.

Each byte is decomposed into eight binary decisions. Each decision, identified by its bit prefix, has a context tree
over the preceding bytes. Every node averages its Krichevsky-Trofimov (KT) estimate with the product of its children's
weighted probabilities, which yields a mixture over all depths and all prunings of the tree.

An n-gram packs a byte and its context into one integer: the most recent context byte is the most significant, and
the predicted byte is the least. Subtrees are partitioned by their two most recent context bytes and weighted in
parallel. The top levels have at most 257 * 255 nodes in total and are weighted on the driver.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import to_values
from tastemill.limits import get_parallelism
from tastemill.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    get_string_buffers,
    run_offsets,
    rebatch_by_group,
)
from tastemill.operators.frames import sum_by
from tastemill.sources.scratch import materialize

# This byte never occurs in valid UTF-8. It pads the initial context and is encoded once as the end-of-text marker.
BOUNDARY_BYTE = 0xFF
SHALLOWEST, DEEPEST = 2, 6


class _Level(NamedTuple):
    """The nodes at one tree depth, sorted by key (decision, then context). Log values are natural logarithms."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray

    def log_weighted(self) -> np.ndarray:
        return np.logaddexp(
            _log_kt_estimate(self.zeros, self.ones), self.log_children
        ) - math.log(2)

    def own_share(self) -> np.ndarray:
        """Return the posterior probability that each node is a leaf."""
        return np.exp(
            -np.logaddexp(
                0, self.log_children - _log_kt_estimate(self.zeros, self.ones)
            )
        )

    def parents(self) -> "_Level":
        starts = run_offsets(self.key >> 8)[:-1]
        sums = (
            np.add.reduceat(values, starts)
            for values in (self.zeros, self.ones, self.log_weighted())
        )
        return _Level(self.key[starts] >> 8, *sums)


def byte_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Return the packed n-grams of each text: one per byte, plus one for the end-of-text marker."""
    data, offsets = get_string_buffers(texts)
    insert_positions = np.repeat(offsets[:-1], depth)
    padded = np.insert(
        data, np.concatenate([insert_positions, offsets[1:]]), BOUNDARY_BYTE
    )
    ngrams = np.zeros(len(padded), "<i8")
    ngram_bytes = ngrams.view(np.uint8).reshape(-1, 8)
    ngram_bytes[:, 0] = padded
    for lag in range(1, depth + 1):
        ngram_bytes[lag:, depth + 1 - lag] = padded[:-lag]
    padding_indices = (
        offsets[:-1, None]
        + (depth + 1) * np.arange(len(texts))[:, None]
        + np.arange(depth)
    )
    return to_list_array(
        lengths_to_offsets(np.diff(offsets) + 1),
        np.delete(ngrams, padding_indices.ravel()),
    )


def ngram_log_probabilities(counts_df: DataFrame, depth: int) -> DataFrame:
    """Compute ``log10_p``, the log probability of each n-gram's byte given its context.

    Takes ``key, count, frequency`` and returns ``key, frequency, log10_p``. To score an unseen n-gram, include it
    with a count of 0; it backs off to shorter contexts.
    """
    if not SHALLOWEST <= depth <= DEEPEST:
        raise ValueError(f"the depth must be from {SHALLOWEST} to {DEEPEST} bytes")
    keyed_df = counts_df.withColumn("trunk", F.shiftright("key", 8 * (depth - 1)))
    subtrees_df = keyed_df.repartition(
        get_parallelism(counts_df.sparkSession), "trunk"
    ).sortWithinPartitions("trunk")

    def aggregate_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "trunk"):
            for _, _, levels in _iter_bit_decisions(batch, depth):
                yield pa.record_batch(levels[-1].parents()._asdict())

    partial_sums_df = subtrees_df.mapInArrow(
        aggregate_subtrees, "key long, zeros double, ones double, log_children double"
    )
    depth_one_level = _Level(
        *map(
            to_values, sum_by(["key"], partial_sums_df).toArrow().sort_by("key").columns
        )
    )
    top_levels = [
        (level, level.own_share())
        for level in (depth_one_level, depth_one_level.parents())
    ]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "trunk"):
            log10_p = np.zeros(len(batch))
            for keys, bits, levels in _iter_bit_decisions(batch, depth):
                log10_p += np.log10(
                    _mix_estimates(
                        keys,
                        bits,
                        [(level, level.own_share()) for level in levels] + top_levels,
                    )
                )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "frequency": batch["frequency"],
                    "log10_p": log10_p,
                }
            )

    return materialize(
        subtrees_df.mapInArrow(predict, "key long, frequency long, log10_p double")
    )


def _iter_bit_decisions(
    batch: pa.RecordBatch, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_Level]]]:
    """For each of the eight bits, yield the n-grams' leaf keys, their bit values, and the levels up to depth two."""
    ngrams = to_values(batch["key"])
    counts = to_values(batch["count"])
    byte_with_sentinel = ngrams & 0xFF | 0x100
    contexts = ngrams >> 8
    for shift in range(8, 0, -1):
        keys, bits = (byte_with_sentinel >> shift) << (
            8 * depth
        ) | contexts, byte_with_sentinel >> (shift - 1) & 1
        node_keys, node_indices = np.unique(keys, return_inverse=True)
        zeros, ones = (
            np.bincount(node_indices, counts * (bits == bit)) for bit in (0, 1)
        )
        levels = [_Level(node_keys, zeros, ones, _log_kt_estimate(zeros, ones))]
        for _ in range(depth - SHALLOWEST):
            levels.append(levels[-1].parents())
        yield keys, bits, levels


def _mix_estimates(
    keys: np.ndarray, bits: np.ndarray, levels: list[tuple[_Level, np.ndarray]]
) -> np.ndarray:
    """Return each bit's probability by mixing KT estimates bottom-up, weighted by each node's leaf posterior."""
    mixture = None
    for height, (level, leaf_posterior) in enumerate(levels):
        node_indices = np.searchsorted(level.key, keys >> (8 * height))
        zeros = level.zeros[node_indices]
        ones = level.ones[node_indices]
        estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        mixture = (
            estimate
            if mixture is None
            else mixture + leaf_posterior[node_indices] * (estimate - mixture)
        )
    return mixture


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    unique_values, inverse = np.unique(
        [zeros + 0.5, ones + 0.5, zeros + ones + 1], return_inverse=True
    )
    log_gammas = np.fromiter(map(math.lgamma, unique_values.tolist()), float)[inverse]
    return log_gammas[0] + log_gammas[1] - log_gammas[2] - math.log(math.pi)
