"""Tests that both sequence packers match reference implementations and preserve the input token IDs."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemill.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    reduce_by_dominance,
)
from tastemill.llm.pieces import Vocabulary
from tastemill.llm.queries import packed_pieces, token_matrices
from tastemill.llm.token_matrices import best_fit, pack_matrices, to_training_batch
from tests.llm.corpus import (
    create_documents_df,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
)

ROWS = [
    *make_edge_case_rows(3000),
    *((100 + n, generate_text(n, n)) for n in range(60)),
    (7, " a" * 63),
    (8, " a" * 64),
]


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted token counts of the sequences produced by best-fit decreasing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def compute_min_sequences(lengths: list[int], capacity: int) -> int:
    @cache
    def search(n_placed: int, loads: tuple[int, ...]) -> int:
        if n_placed == len(lengths):
            return len(loads)
        options = [
            (*loads[:i], load + lengths[n_placed], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            search(n_placed + 1, tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return search(0, ())


def expected_pieces(rows, tokenize, capacity: int) -> list[tuple]:
    """Split each document into ``(doc_id, piece, start, ids)`` tuples of at most ``capacity`` tokens."""
    pieces = []
    for doc_id, text in rows:
        ids = tokenize(text)
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    max(end - capacity, 0),
                    ids[max(end - capacity, 0) : end],
                )
            )
    return pieces


def assert_packed(packed_rows: list, pieces: list[tuple], capacity: int) -> None:
    expected = [
        (*piece_key, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *piece_key, ids in pieces
    ]
    assert sort_null_safe(row[:5] for row in packed_rows) == sort_null_safe(expected)
    loads = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert max(loads.values()) <= capacity and sorted(loads) == list(range(len(loads)))
    assert len(loads) <= len(
        reference_best_fit([row.length for row in packed_rows], capacity)
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(3, 18) | st.integers(1, 30), max_size=9))
def test_dominance_reduction_preserves_optimality(lengths):
    fixed_patterns, remaining_counts = reduce_by_dominance(Counter(lengths), 30)
    sequences = [
        pattern.lengths for pattern in fixed_patterns for _ in range(pattern.times)
    ]
    remaining_lengths = list(Counter(remaining_counts).elements())
    assert sorted([*sum(sequences, ()), *remaining_lengths]) == sorted(lengths) and all(
        sum(sequence) <= 30 for sequence in sequences
    )
    assert len(sequences) + compute_min_sequences(
        remaining_lengths, 30
    ) == compute_min_sequences(lengths, 30)


def test_dominance_reduction_packs_singles_pairs_and_triples_in_bulk():
    fixed_patterns, remaining_counts = reduce_by_dominance(
        {99: 10**9, 60: 5, 40: 5, 50: 1, 30: 1, 19: 1}, 100
    )
    assert [pattern[:2] for pattern in fixed_patterns] == [
        ((99,), 10**9),
        ((60, 40), 5),
        ((50, 30, 19), 1),
    ]
    assert not remaining_counts


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), min_size=1, max_size=80))
def test_both_best_fit_implementations_match_reference(lengths):
    expected = reference_best_fit(lengths, 32)
    longest_first = sorted(lengths, reverse=True)
    patterns = best_fit_decreasing(Counter(lengths), 32)
    assert (
        sorted(
            sum(pattern.lengths) for pattern in patterns for _ in range(pattern.times)
        )
        == expected
    )
    assert sorted(np.bincount(best_fit(longest_first, 32), longest_first)) == expected


def test_packs_edge_case_documents_without_losing_tokens(spark, vocabulary, ids_of):
    packed_rows = pack_documents(
        create_documents_df(spark, ROWS), vocabulary, 64
    ).collect()
    assert_packed(packed_rows, expected_pieces(ROWS, ids_of, 64), 64)


def test_packs_sample_table_without_losing_tokens(spark, sample_tables, ids_of):
    rows = (
        spark.read.parquet(f"{sample_tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_packed(
        packed_pieces(spark, sample_tables).collect(),
        expected_pieces(rows, ids_of, 1024),
        1024,
    )


def test_matrices_preserve_all_pieces_and_spread_duplicates_across_shards(
    spark, vocabulary, ids_of, tight_limits
):
    rows = ROWS + [(9, "again and again")] * 60
    sequences = pack_matrices(
        create_documents_df(spark, rows), vocabulary, 64, shard_bytes=8000
    ).toArrow()
    matrices = to_training_batch(
        pa.concat_batches(sequences.to_batches()), 64, vocabulary.id_type
    )
    actual = []
    for row, ids, positions, mask in zip(sequences.to_pylist(), *matrices, strict=True):
        bounds = row["cu_seqlens"]
        assert (
            bounds[0] == 0
            and bounds[-1] == mask.sum()
            and set(ids[~mask]) <= {vocabulary.end_id}
        )
        assert positions[mask].tolist() == [
            position for length in np.diff(bounds) for position in range(length)
        ]
        segments = (segment.tolist() for segment in np.split(ids[mask], bounds[1:-1]))
        actual += zip(row["doc_ids"], row["starts"], segments, strict=True)
    expected = [
        (doc_id, start, ids)
        for doc_id, _, start, ids in expected_pieces(rows, ids_of, 64)
    ]
    assert sort_null_safe(actual) == sort_null_safe(expected)
    assert (
        len({row["shard"] for row in sequences.to_pylist() if 9 in row["doc_ids"]}) > 1
    )


def test_written_matrices_have_little_padding_and_are_not_overwritten(
    spark, sample_tables, folder
):
    token_counts = [
        row.n_tokens
        for row in token_matrices(spark, sample_tables, out_dir=folder.path).collect()
    ]
    assert len(token_counts) <= math.ceil(1.01 * sum(token_counts) / 2048)
    assert (folder / "layout.json").read_json() == {
        "width": 2048,
        "id_type": "<u2",
        "end_id": 2,
    }
    with pytest.raises(FileExistsError):
        token_matrices(spark, sample_tables, out_dir=folder.path)


def test_other_tokenizer_types_encode_unsplit_texts(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    texts = ["Some  WORDS, here.", ""]
    expected = [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        Vocabulary.load(path, end_id=2).encoder()(pa.array(texts)).to_pylist()
        == expected
    )


def test_empty_input(spark, vocabulary):
    assert pack_documents(create_documents_df(spark, []), vocabulary).collect() == []
    assert pack_matrices(create_documents_df(spark, []), vocabulary).collect() == []
