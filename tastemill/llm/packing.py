"""Corpus-wide sequence packing using dominance reduction (Martello and Toth, 1990), then best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is planned on a histogram of piece lengths, whose size
depends only on the capacity. Spark then assigns each piece a row index and joins it to its slot in the plan.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain, groupby, islice, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.pieces import Vocabulary, tokenize_into_pieces
from tastemill.operators.ordered import with_row_index
from tastemill.sources.scratch import materialize


class PackingPattern(NamedTuple):
    """Piece ``lengths`` shared by ``times`` sequences. ``fixed`` marks patterns chosen by dominance reduction."""

    lengths: tuple[int, ...]
    times: int
    fixed: bool


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, fixed`` for each piece. Pieces come from
    ``tokenize_into_pieces``: a null or empty text yields only the end token, and a text is split only if it exceeds
    ``capacity``. Sequences are numbered from 0 and filled contiguously from offset 0. ``fixed`` marks sequences
    that are provably part of an optimal packing.

    Duplicate rows are each packed, null ids are passed through, and pieces of equal length are assigned in id
    order. Other columns are ignored, and empty input produces empty output.
    """
    pieces = tokenize_into_pieces(
        docs, vocabulary, capacity, id_column, text_column
    ).drop("ids")
    materialized_df = materialize(
        pieces.withColumn("copy", F.monotonically_increasing_id())
    )
    fixed_patterns, remaining = reduce_by_dominance(
        dict(materialized_df.groupBy("length").count().collect()), capacity
    )
    slots = pa.Table.from_pylist(
        list(_iter_slots(fixed_patterns + best_fit_decreasing(remaining, capacity))),
        _SLOT_SCHEMA,
    )

    indexed_df = with_row_index(
        materialized_df,
        [],
        ["length", "doc_id", "piece", "ids_crc32", "copy"],
        "number",
    )
    index_in_slot = F.col("number") - F.col("first_number")
    joined_df = indexed_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(slots)), "length"
    )
    return joined_df.filter(
        (index_in_slot >= 0) & (index_in_slot < F.col("n_pieces"))
    ).select(
        *pieces.columns,
        (
            F.col("first_sequence")
            + F.call_function("div", index_in_slot, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + index_in_slot % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
        "fixed",
    )


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return patterns that belong to some optimal packing, and the remaining piece counts by length.

    Among the sets that can share a sequence with a given piece, A dominates B if B can be partitioned into groups
    that are each no longer than a distinct member of A. Swapping B for A then never worsens a packing. Removing
    pieces only eliminates alternatives, so a dominant set is fixed as many times as the inventory allows.
    """
    inventory = _PieceInventory(counts)
    fixed_patterns = []
    prev_count = -1
    while len(fixed_patterns) > prev_count:
        prev_count = len(fixed_patterns)
        for length in sorted(inventory.counts, reverse=True):
            while inventory.counts[length] and (
                lengths := _find_dominant_set(inventory, length, capacity - length)
            ):
                fixed_patterns.append(
                    PackingPattern(lengths, inventory.take_all(lengths), True)
                )
    return fixed_patterns, dict(inventory.counts)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces in decreasing length order, each into the sequence it leaves with the least free space.

    Sequences with the same pattern are filled in bulk, and each length adds at most two patterns.
    """

    def get_free_space(pattern: PackingPattern) -> int:
        return capacity - sum(pattern.lengths)

    patterns = [PackingPattern((), sum(counts.values()), False)]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit = patterns.pop(bisect_left(patterns, length, key=get_free_space))
            per_sequence = min(get_free_space(best_fit) // length, remaining)
            n_sequences = min(best_fit.times, remaining // per_sequence)
            insort(
                patterns,
                PackingPattern(
                    best_fit.lengths + (length,) * per_sequence, n_sequences, False
                ),
                key=get_free_space,
            )
            if n_sequences < best_fit.times:
                insort(
                    patterns,
                    best_fit._replace(times=best_fit.times - n_sequences),
                    key=get_free_space,
                )
            remaining -= per_sequence * n_sequences
    return [pattern for pattern in patterns if pattern.lengths]


class _PieceInventory:
    """Counts of unassigned pieces by length. Lookups exclude one piece for each length listed in ``reserved``."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self._lengths = sorted(self.counts)

    def longest(self, max_length: int, reserved: tuple[int, ...]) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        candidates = (
            self._lengths[i]
            for i in reversed(range(bisect_right(self._lengths, max_length)))
        )
        return next(
            (
                length
                for length in candidates
                if self.counts[length] > reserved.count(length)
            ),
            0,
        )

    def fit_together(
        self, n: int, free_space: int, reserved: tuple[int, ...], longer_than: int = 0
    ) -> bool:
        """Return whether some ``n`` available pieces, each above ``longer_than``, fit into ``free_space``."""
        lengths = islice(self._lengths, bisect_right(self._lengths, longer_than), None)
        available = chain.from_iterable(
            repeat(length, self.counts[length] - reserved.count(length))
            for length in lengths
        )
        shortest = list(islice(available, n))
        return len(shortest) == n and sum(shortest) <= free_space

    def fullest_pair(self, free_space: int, reserved: tuple[int, ...]) -> int:
        """Return the largest total length of two available pieces that fit into ``free_space``, or 0."""
        candidates = (
            first
            for first in self._lengths
            if 2 * first <= free_space and self.counts[first] > reserved.count(first)
        )
        return max(
            (
                first + second
                for first in candidates
                if (second := self.longest(free_space - first, (*reserved, first)))
            ),
            default=0,
        )

    def take_all(self, lengths: tuple[int, ...]) -> int:
        """Remove as many copies of this set of pieces as possible and return the number of copies."""
        n_copies = min(
            self.counts[length] // lengths.count(length) for length in lengths
        )
        for length in lengths:
            self.counts[length] -= n_copies
            if not self.counts[length]:
                del self.counts[length]
                self._lengths.remove(length)
        return n_copies


def _find_dominant_set(
    inventory: _PieceInventory, length: int, free_space: int
) -> tuple[int, ...] | None:
    """Return ``length`` plus up to two more lengths that dominate all other feasible sets, or None if not found."""
    singleton = (length,)
    if not (first := inventory.longest(free_space, singleton)):
        return singleton
    if first == free_space or not inventory.fit_together(2, free_space, singleton):
        return length, first
    if inventory.fit_together(3, free_space, singleton):
        return None
    if first >= inventory.fullest_pair(free_space, singleton):
        return length, first
    second = inventory.longest(free_space - first, (length, first))
    if second and not inventory.fit_together(
        2, free_space, singleton, longer_than=second
    ):
        return length, first, second
    return None


_SLOT_INT_FIELDS = (
    "length",
    "first_number",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_SLOT_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _SLOT_INT_FIELDS), ("fixed", pa.bool_())]
)


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[dict]:
    """Yield a slot for each length in each pattern, with its range of piece indices in ascending length order."""
    runs, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, group in groupby(pattern.lengths):
            per_sequence = len(list(group))
            runs.append(
                (
                    length,
                    per_sequence * pattern.times,
                    per_sequence,
                    first_sequence,
                    offset,
                    pattern.fixed,
                )
            )
            offset += per_sequence * length
        first_sequence += pattern.times
    first_number = 0
    for length, n_pieces, *placement in sorted(runs):
        yield dict(
            zip(
                _SLOT_SCHEMA.names,
                (length, first_number, n_pieces, *placement),
                strict=True,
            )
        )
        first_number += n_pieces
