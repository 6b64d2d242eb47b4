"""Text likelihood scoring with a byte-level context-tree weighting model and a word unigram baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.batches import (
    to_binary_array,
    to_list_array,
    get_string_buffers,
    split_words,
)
from tastemill.llm.columns import sanitize_text
from tastemill.llm.context_tree import byte_ngrams, ngram_log_probabilities
from tastemill.llm.key_tables import HOT_KEY_BYTES, KeyTable, count_keys, sum_over_keys


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    head_bytes: int = HOT_KEY_BYTES,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows, after ASCII lowercasing.

    ``score`` is the log10 probability of a text's bytes and end marker under context-tree weighting with contexts
    of up to ``depth`` bytes, and ``bits_per_byte`` is the corresponding code length. The model does not adapt
    within a text. ``base_score`` is the log10 probability of the text's ``n_tokens`` tokens (words and end marker)
    under a unigram model with add-one smoothing. ``n_known`` counts those seen among the ``train_tokens`` training
    tokens. The output also includes ``doc_id`` and ``held_out``.

    A null text is treated as empty, so only its end marker is scored. Long texts are not truncated. A null
    ``held_out`` is treated as false. Duplicate rows are each counted and scored, and null ids are passed through.
    With no training rows, each byte costs eight bits. Other columns are ignored, and empty input produces empty
    output.

    Args:
        head_bytes: Maximum number of bytes of each model to broadcast. Does not affect the result.
    """
    is_training = (~held_out.eqNullSafe(True)).alias("counted")
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        is_training,
        sanitize_text(text_column).alias("text"),
    )
    extract_ngrams = partial(_lowercase_ngrams, depth=depth)
    ngram_table = ngram_log_probabilities(
        count_keys(texts, extract_ngrams, "long"), depth
    )
    word_counts = count_keys(texts, _tokenize_words, "string")
    n_train_tokens, vocab_size = word_counts.agg(
        F.zeroifnull(F.sum("count")), F.count_if(F.col("count") > 0)
    ).first()
    word_exprs = (
        "1D AS n_tokens",
        "double(count > 0) AS n_known",
        "log10(count + 1) AS log10_count",
    )
    tables = {
        "grams": KeyTable(extract_ngrams, ngram_table),
        "words": KeyTable(
            _tokenize_words, word_counts.selectExpr("key", "frequency", *word_exprs)
        ),
    }
    totals_df = sum_over_keys(
        texts.withColumn("n_bytes", F.octet_length("text")), tables, head_bytes
    )
    return totals_df.select(
        "doc_id",
        (~F.col("counted")).alias("held_out"),
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log10_count")
            - F.col("n_tokens") * math.log10(n_train_tokens + vocab_size + 1)
        ).alias("base_score"),
        F.col("log10_p").alias("score"),
        (-F.col("log10_p") * math.log2(10) / (F.col("n_bytes") + 1)).alias(
            "bits_per_byte"
        ),
    )


def _lowercase_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    return byte_ngrams(pc.ascii_lower(texts), depth)


def _tokenize_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased words and append an empty string as the end marker."""
    words = split_words(pc.ascii_lower(texts))
    data, byte_offsets = get_string_buffers(words.values)
    tokens = to_binary_array(
        np.insert(byte_offsets, words.offsets[1:], byte_offsets[words.offsets[1:]]),
        data,
    )
    return to_list_array(
        words.offsets + np.arange(len(texts) + 1), tokens.view(pa.string())
    )
