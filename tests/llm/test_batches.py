"""Tests for slicing, splitting and rebatching Arrow data within a task."""

from itertools import batched

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemill.llm.batches import (
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    to_list_array,
    limit_batch_bytes,
    split_words,
    iter_text_slices,
    rebatch_by_group,
)
from tests.llm.corpus import lower_words
from tests.settings import session_settings


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\x0b\x1c\xa0"), min_size=1))
def test_split_words_splits_on_ascii_whitespace_and_text_boundaries(texts):
    words = split_words(pa.array(["not part of it", *texts])[1:])
    assert to_list_array(words.offsets, words.values).to_pylist() == list(
        map(lower_words, texts)
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatch_by_group_preserves_rows_and_never_splits_groups(keys, batch_size):
    batches = (
        pa.record_batch({"key": batch_keys}) for batch_keys in batched(keys, batch_size)
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert sum(rebatched, []) == keys
    assert all(rebatched) and sum(
        len(set(batch_keys)) for batch_keys in rebatched
    ) == len(set(keys))


def test_iter_text_slices_bounds_size_without_splitting_texts():
    texts = pa.array(["a", "b" * (3 * SLICE_BYTES), "c", "d"])
    assert list(iter_text_slices(texts)) == [slice(0, 2), slice(2, 4)]
    assert list(iter_text_slices(texts[:0])) == []


def test_limit_batch_bytes_caps_arrow_batches_near_slice_size(spark):
    @F.arrow_udf("long")
    def get_column_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    def get_batch_bytes(batches):
        return (
            pa.record_batch({"size": [batch.nbytes] * len(batch)}) for batch in batches
        )

    limit_batch_bytes(spark)
    texts_df = spark.range(100, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 100_000, "x").alias("text")
    )
    for sizes_df in (
        texts_df.select(get_column_bytes("text")),
        texts_df.mapInArrow(get_batch_bytes, "size long"),
    ):
        assert [size < 1.1 * SLICE_BYTES for (size,) in sizes_df.collect()] == [
            True
        ] * 100


def test_limit_batch_bytes_preserves_explicit_session_setting(spark):
    with session_settings(spark, {BATCH_BYTES_SETTING: "9m"}):
        limit_batch_bytes(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "9m"
