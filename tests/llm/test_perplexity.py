"""Tests for perplexity scoring, using a direct implementation of context-tree weighting as the reference."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.llm.perplexity import score_texts
from tastemill.llm.queries import text_likelihoods
from tests.compare import assert_rows
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    lower_words,
    make_edge_case_rows,
    generate_text,
)


def iter_bit_contexts(text: str | None, depth: int):
    """Yield ``(prefix, context, bit)`` for each bit of the text and its end marker.

    ``prefix`` holds the earlier bits of the current byte, and ``context`` the preceding bytes, most recent first.
    """
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for byte_index in range(depth, len(data)):
        bits = f"{data[byte_index]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[byte_index - depth : byte_index][::-1], int(
                bits[bit_index]
            )


def build_reference_scorer(training_texts: list[str | None], depth: int):
    """Build a function that returns the log10 probability of a text under context-tree weighting.

    A bit's probability is the ratio of the weighted probabilities of the training data with and without that bit added.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in training_texts:
        for prefix, context, bit in iter_bit_contexts(text, depth):
            for length in range(depth + 1):
                counts[prefix, context[:length]][bit] += 1
                children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def log_weighted_prob(
        prefix: str, node: bytes, observation: tuple[bytes, int] | None = None
    ) -> float:
        zeros, ones = (
            n + (observation is not None and observation[1] == bit)
            for bit, n in enumerate(counts[prefix, node])
        )
        log_kt_estimate = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == depth:
            return log_kt_estimate
        child_observations = dict.fromkeys(children[prefix, node]) | (
            {observation[0][: len(node) + 1]: observation} if observation else {}
        )
        return np.logaddexp(
            log_kt_estimate,
            sum(
                log_weighted_prob(prefix, *child)
                for child in child_observations.items()
            ),
        ) - math.log(2)

    def score(text: str | None) -> float:
        observations = (
            (prefix, (context, bit))
            for prefix, context, bit in iter_bit_contexts(text, depth)
        )
        return sum(
            log_weighted_prob(prefix, b"", observation) - log_weighted_prob(prefix, b"")
            for prefix, observation in observations
        ) / math.log(10)

    return score


def expected_rows(rows: list[tuple], held_out_ids: set[int], depth: int):
    training_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    score = cache(build_reference_scorer(training_texts, depth))
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), ""]
    )
    for doc_id, text in rows:
        token_frequencies = [counts[token] for token in [*lower_words(text), ""]]
        unigram_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_frequencies
        )
        bits_per_byte = -score(text) / math.log10(2) / (len((text or "").encode()) + 1)
        token_stats = (
            len(token_frequencies),
            np.count_nonzero(token_frequencies),
            counts.total(),
        )
        yield doc_id, doc_id in held_out_ids, *token_stats, unigram_score, score(
            text
        ), bits_per_byte


@pytest.mark.parametrize(("depth", "head_bytes"), [(2, 0), (4, 3000)])
def test_edge_case_rows_match_reference_regardless_of_broadcast_size(
    spark, depth, head_bytes
):
    rows = [
        *make_edge_case_rows(1500),
        (20, "KAMI Ä unseen " + generate_text(20, 9, "cc")),
        (21, generate_text(21, 40)),
    ]
    scored_df = score_texts(
        create_documents_df(spark, rows),
        F.col("doc_id").isin(2, 20, 21),
        depth,
        head_bytes=head_bytes,
    )
    assert_rows(scored_df, expected_rows(rows, {2, 20, 21}, depth), tolerance=1e-5)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    row = score_texts(
        create_documents_df(spark, [(1, "two words")]), F.lit(True)
    ).first()
    assert row[2:6] == (3, 0, 0, 0.0) and row.bits_per_byte == pytest.approx(8)


def test_empty_input(spark):
    assert score_texts(create_documents_df(spark, []), F.lit(False)).collect() == []


def test_held_out_sample_texts_have_low_bits_per_byte(spark, sample_tables):
    held_out = text_likelihoods(spark, sample_tables).where("held_out").toPandas()
    assert (
        len(held_out) > 50
        and held_out.bits_per_byte.median() < 3
        and (held_out.score < 0).all()
    )
