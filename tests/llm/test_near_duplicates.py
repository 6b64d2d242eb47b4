"""Tests for near-duplicate clustering, using a brute-force all-pairs comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tastemill.llm.minhash import MinHashConfig
from tastemill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tastemill.llm.queries import near_copies
from tests.llm.corpus import (
    create_documents_df,
    sort_null_safe,
    lower_words,
    make_edge_case_rows,
    generate_text,
)


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def deduplicate_brute_force(rows: list[tuple], shingle_words: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, min(len(words), 1)))
        }
        for words in (lower_words(text) for _, text in rows)
    ]
    labels = np.arange(len(rows))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (n_common := len(left & right)) and 100 * n_common >= 80 * (
            len(left) + len(right) - n_common
        ):
            labels[labels == labels[j]] = labels[i]
    member_ids = (
        {rows[index][0] for index in np.flatnonzero(labels == label)} - {None}
        for label in labels
    )
    component_ids = [min(ids, default=None) for ids in member_ids]
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids, strict=True
        )
    ]


ROWS = [
    *make_edge_case_rows(),
    (20, apply_random_edits(generate_text(4, 30_000), 300, 1)),
    (21, generate_text(8, 25).upper()),
    (22, "Two words"),
    (23, "two\n\twords "),
    (24, "Ä b"),
    (25, "ä b"),
    (30, make_numbered_words(0, 84)),
    (31, make_numbered_words(0, 104)),
    (32, make_numbered_words(200, 283)),
    (33, make_numbered_words(200, 304)),
    *(
        (60 - step, make_numbered_words(1000 + 8 * step, 1100 + 8 * step))
        for step in range(15)
    ),
]


def test_edge_cases_transitive_chains_and_threshold_pairs_match_brute_force(spark):
    actual = sort_null_safe(
        find_near_duplicates(create_documents_df(spark, ROWS)).collect()
    )
    assert actual == sort_null_safe(deduplicate_brute_force(ROWS, 5))
    assert {(31, 100, 30, False), (33, 100, 33, True), (60, 96, 46, False)} < set(
        actual
    )


def test_large_cluster_and_borderline_texts_match_brute_force_with_small_blocks(spark):
    original = generate_text(1, 120)
    rows = [(seed, apply_random_edits(original, seed % 5, seed)) for seed in range(150)]
    rows += [
        (200 + step, make_numbered_words(8 * step, 100 + 8 * step))
        for step in range(40)
    ]
    expected = deduplicate_brute_force(rows, 5)
    assert 10 < len({component_id for _, _, component_id, _ in expected}) < 100
    assert sort_null_safe(
        find_near_duplicates(create_documents_df(spark, rows), block_texts=1).collect()
    ) == sort_null_safe(expected)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    expected = {
        row
        for row, reference_row in zip(
            ROWS, deduplicate_brute_force(ROWS, 5), strict=True
        )
        if reference_row[3]
    }
    assert deduped_df.columns == docs_df.columns and sort_null_safe(
        deduped_df.select("doc_id", "text").collect()
    ) == sort_null_safe(expected)


def test_jaccard_estimate_corrects_for_random_collisions():
    for bits in (1, 2, 4):
        minhash = MinHashConfig(shingle_words=1, bits=bits)
        for shift, true_jaccard in [(0, 1.0), (10, 0.8), (30, 0.5), (90, 0.0)]:
            starts = (
                1000 * pair + offset for pair in range(100) for offset in (0, shift)
            )
            texts = [make_numbered_words(start, start + 90) for start in starts]
            signatures = minhash.signatures(
                minhash.minima(minhash.shingles(pa.array(texts)))
            )
            assert signatures.shape[1] == 32 * bits
            assert (
                abs(
                    minhash.estimate(signatures[::2], signatures[1::2]).mean()
                    - true_jaccard
                )
                < 0.02
            )


def test_sample_table_matches_brute_force(spark, sample_tables):
    rows = (
        spark.read.parquet(f"{sample_tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sort_null_safe(
        near_copies(spark, sample_tables).collect()
    ) == sort_null_safe(deduplicate_brute_force(rows, 4))


def test_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
