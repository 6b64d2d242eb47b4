"""Near-duplicate detection using b-bit MinHash LSH, verified with exact Jaccard similarity.

Identical shingle sets are deduplicated before the search. Texts that share an LSH band are candidates, and
candidates with similar packed signatures are clustered. Only clustered texts are re-read and compared exactly.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import to_values
from tastemill.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    get_string_buffers,
    matrix_to_binary_array,
    iter_text_batches,
)
from tastemill.llm.columns import sanitize_text
from tastemill.llm.linking import PairPredicate, link_within_groups
from tastemill.llm.minhash import ShingleSets, MinHashConfig
from tastemill.operators.ordered import top_k
from tastemill.operators.skew import lookup_join
from tastemill.sources.scratch import materialize

TEXTS_PER_BLOCK = 64
# Block sizing weights: one text is equivalent to this many signatures, and a long text counts as several texts.
SIGNATURES_PER_TEXT = 4
SHINGLES_PER_TEXT = 2000


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates, identified by its smallest id.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row. Texts are compared in full, and the threshold
    is inclusive. A text that is null or has no words matches nothing. Duplicate rows are all returned, with
    identical results. A null id is never used to identify a component and is marked as kept only if its component
    has no non-null id. Other columns are ignored, and empty input produces empty output.
    """
    sketches, groups = _compute_sketches_and_groups(
        _with_row_key(docs, id_column, text_column), similarity, block_texts
    )
    component_id = F.coalesce("first.doc_id", "doc_id")
    is_kept = F.col("doc_id").eqNullSafe(component_id).alias("kept")
    return lookup_join(sketches, groups, "digest", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns.

    Exact duplicate rows are reduced to one copy. Rows without words are always kept.
    """
    keyed_df = _with_row_key(docs, id_column, text_column)
    sketches, groups = _compute_sketches_and_groups(
        keyed_df, similarity, TEXTS_PER_BLOCK
    )
    key_counts = (
        lookup_join(sketches, groups, "digest")
        .groupBy("key", (F.col("key") == F.col("first.key")).alias("stays"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").select("key", "stays")
    )
    unaffected_df = lookup_join(keyed_df, duplicate_keys, "key", "anti").select("row.*")
    if duplicate_keys.filter("stays").isEmpty():
        return unaffected_df
    exact_duplicates = lookup_join(
        keyed_df, duplicate_keys.filter("stays"), "key", "semi"
    )
    return unaffected_df.union(
        top_k(exact_duplicates, ["key"], ["doc_id"], 1).select("row.*")
    )


def _with_row_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return ``row, doc_id, text, key``, where ``key`` combines the id with a hash of the text."""
    doc_id = F.col(id_column).cast("long")
    text = sanitize_text(text_column)
    key = F.concat_ws(":", doc_id, F.hex(F.xxhash64(text)))
    return docs.select(
        F.struct("*").alias("row"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        key.alias("key"),
    )


def _compute_sketches_and_groups(
    keyed_df: DataFrame, similarity: MinHashConfig, block_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Return a MinHash sketch per row, and ``digest, first`` for each shingle set in a multi-row component."""
    texts = keyed_df.select("doc_id", "key", "text")
    sketch_schema = "doc_id long, key string, digest binary, n_shingles long, signature binary, bands array<long>"
    sketches = texts.mapInArrow(partial(_compute_sketches, similarity), sketch_schema)
    sketches = materialize(sketches.withColumn("node", F.monotonically_increasing_id()))
    distinct_sketches = materialize(
        top_k(sketches.filter("n_shingles > 0"), ["digest"], ["node"], 1)
    )

    buckets = distinct_sketches.select(
        F.explode("bands").alias("group"), "node", F.lit(1).alias("weight")
    )
    signatures = distinct_sketches.select("node", "signature")
    make_prefilter = partial(_make_signature_predicate, similarity)
    candidate_clusters = link_within_groups(
        buckets, signatures, make_prefilter, SIGNATURES_PER_TEXT * block_texts
    )

    weight = F.least(
        F.ceil(F.col("n_shingles") / SHINGLES_PER_TEXT), F.lit(block_texts)
    ).alias("weight")
    clustered_df = distinct_sketches.join(
        candidate_clusters.toDF("node", "group"), "node"
    )
    members = materialize(
        clustered_df.select("group", "node", weight, "n_shingles", "key")
    )
    candidate_texts = lookup_join(
        texts.drop("doc_id"), members.select("key", "node"), "key", sized_like=sketches
    )
    payloads = materialize(
        top_k(candidate_texts, ["node"], ["key"], 1).select("node", "text")
    )
    make_verifier = partial(_make_jaccard_predicate, similarity)
    with_bounds = partial(_with_pruning_bounds, similarity, payloads)
    components = link_within_groups(
        members.drop("key"), payloads, make_verifier, block_texts, with_bounds
    )
    return sketches, _select_representatives(
        sketches.filter("n_shingles > 0"), components
    )


def _with_pruning_bounds(
    similarity: MinHashConfig, texts: DataFrame, members: DataFrame
) -> DataFrame:
    """Add the ``oddness`` and ``tolerance`` columns used to prune candidate pairs.

    ``oddness`` counts the shingles unique to a text within its group. These increase a pair's union but never its
    intersection. ``tolerance`` is the maximum ``oddness`` the other text can have before the pair falls below the
    threshold.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            sets = similarity.shingles(batch["text"])
            shingles = to_list_array(sets.offsets, sets.hashes.view(np.int64))
            yield batch.drop_columns("text").append_column("shingles", shingles)

    member_texts = members.join(texts, "node").select("group", "node", "text")
    shingles_df = member_texts.mapInArrow(
        compute_shingles, "group long, node long, shingles array<long>"
    )
    by_shingle = shingles_df.select(
        "group", "node", F.explode("shingles").alias("shingle")
    ).groupBy("group", "shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("n_texts")
    ).filter("n_texts = 1")
    counts_df = members.join(
        unique_shingles.groupBy("node").agg(F.count("*").alias("oddness")),
        "node",
        "left",
    ).fillna(0, "oddness")
    max_union_size = F.try_divide(
        100 * (F.col("n_shingles") - F.col("oddness")), F.lit(similarity.percent)
    )
    return counts_df.withColumn("tolerance", max_union_size - F.col("n_shingles"))


def _select_representatives(sketches: DataFrame, components: DataFrame) -> DataFrame:
    """Map each duplicated digest to ``first``, the ``doc_id`` and ``key`` of its component's lowest-id row."""
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    ).alias("first")
    digests_df = sketches.groupBy("digest").agg(
        F.min("node").alias("node"), first_row, F.count("*").alias("n_rows")
    )
    duplicates_df = digests_df.join(components, "node", "left").filter(
        "n_rows > 1 OR label IS NOT NULL"
    )
    labelled_df = materialize(
        duplicates_df.select(
            "digest", "first", F.coalesce("label", "node").alias("label")
        )
    )
    representatives = materialize(
        labelled_df.groupBy("label").agg(F.min("first").alias("first"))
    )
    return materialize(
        lookup_join(labelled_df.drop("first"), representatives, "label").drop("label")
    )


def _compute_sketches(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        sets = similarity.shingles(batch["text"])
        minima = similarity.minima(sets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "digest": [
                    xxhash.xxh3_128_digest(sets.members(row))
                    for row in range(len(batch))
                ],
                "n_shingles": np.diff(sets.offsets),
                "signature": matrix_to_binary_array(similarity.signatures(minima)),
                "bands": to_list_array(
                    np.arange(len(batch) + 1) * similarity.bands,
                    similarity.band_keys(minima).ravel(),
                ),
            }
        )


def _make_signature_predicate(
    similarity: MinHashConfig, batch: pa.RecordBatch
) -> PairPredicate:
    signatures = get_string_buffers(batch["signature"])[0].reshape(len(batch), -1)
    return (
        lambda left, right: similarity.estimate(signatures[left], signatures[right])
        >= similarity.least_estimate
    )


def _make_jaccard_predicate(
    similarity: MinHashConfig, batch: pa.RecordBatch
) -> PairPredicate:
    """Build a predicate that checks pairs of rows against the exact Jaccard threshold.

    Shingles unique to one text in the batch only affect its set size, which allows most pairs to be pruned early.
    """
    sets = similarity.shingles(batch["text"])
    codes = to_values(pa.array(sets.hashes).dictionary_encode().indices)
    is_shared = np.bincount(codes)[codes] > 1
    shared = ShingleSets(codes[is_shared], lengths_to_offsets(is_shared)[sets.offsets])
    sizes = np.diff(sets.offsets)
    n_shared = np.diff(shared.offsets)
    last_seen_row = np.full(len(codes), -1, np.int32)

    def meets_threshold(
        n_common: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return 100 * n_common >= similarity.percent * (
            sizes[left] + sizes[right] - n_common
        )

    def count_common(left_row: int, right_row: int) -> int:
        last_seen_row[shared.members(left_row)] = left_row
        return np.count_nonzero(last_seen_row[shared.members(right_row)] == left_row)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_common = np.minimum(n_shared[left], n_shared[right])
        is_candidate = meets_threshold(n_common, left, right)
        n_common[is_candidate] = list(
            map(count_common, left[is_candidate], right[is_candidate])
        )
        return meets_threshold(n_common, left, right)

    return is_similar
