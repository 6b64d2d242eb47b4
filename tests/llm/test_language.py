"""Tests for the CRF against brute-force enumeration, and for language identification on unseen texts."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm.crf import Crf, log_likelihood_gradients
from tastemill.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tastemill.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def compute_labelling_probabilities(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple[int, ...], float]:
    """Return the probability of every possible label sequence for a single chain."""
    weights = {
        labels: np.exp(
            scores[range(len(scores)), labels].sum()
            + sum(transitions[pair] for pair in pairwise(labels))
        )
        for labels in product(range(len(transitions)), repeat=len(scores))
    }
    return {
        labels: weight / sum(weights.values()) for labels, weight in weights.items()
    }


def compute_marginals(labelling_probs: dict[tuple[int, ...], float]) -> np.ndarray:
    return sum(
        prob * np.eye(3)[list(labels)] for labels, prob in labelling_probs.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    return fit_language_model(
        create_documents_df(
            spark,
            [*rows, (1, None, "dd"), (2, "1 2", "ee"), (3, "ka", None)],
            LABELLED_SCHEMA,
        )
    )


def test_forward_backward_matches_enumeration_for_variable_length_chains():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 3])
    scores = 2 * rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    chains = (chain for chain in np.split(scores, np.cumsum(lengths)) if len(chain))
    expected = np.vstack(
        [
            compute_marginals(compute_labelling_probabilities(chain, transitions))
            for chain in chains
        ]
    )
    np.testing.assert_allclose(
        Crf(scores.T, transitions).marginals(scores, lengths), expected
    )


def test_evidence_propagates_along_chain_with_low_switch_probability():
    scores, switch_prob = np.zeros((500, 2)), 0.001
    scores[0, 1] = -100
    crf = Crf(
        scores.T,
        np.log([[1 - switch_prob, switch_prob], [switch_prob, 1 - switch_prob]]),
    )
    expected = (1 + (1 - 2 * switch_prob) ** np.arange(500)) / 2
    np.testing.assert_allclose(crf.marginals(scores, np.array([500]))[:, 0], expected)


def test_gradients_match_enumeration():
    rng = np.random.default_rng(1)
    true_labels = (0, 2, 2, 1)
    crf = Crf(rng.normal(size=(3, 4)), rng.normal(size=(3, 3)))
    labelling_probs = compute_labelling_probabilities(crf.weights.T, crf.transitions)

    def count_transitions(labels: tuple[int, ...]) -> np.ndarray:
        return np.eye(3)[list(labels[:-1])].T @ np.eye(3)[list(labels[1:])]

    weight_grad, transition_grad = log_likelihood_gradients(
        crf, pa.array([[0], [1], [2], [3]]), np.array([true_labels])
    )
    np.testing.assert_allclose(
        weight_grad.T,
        np.eye(3)[list(true_labels)] - compute_marginals(labelling_probs),
        atol=1e-6,
    )
    np.testing.assert_allclose(
        transition_grad,
        count_transitions(true_labels)
        - sum(
            prob * count_transitions(labels) for labels, prob in labelling_probs.items()
        ),
    )


def test_language_spans_have_exact_character_offsets(spark, model):
    parts = [
        (generate_text(1, 12, "cc"), "cc"),
        (generate_text(2, 40, "bb"), "bb"),
        (generate_text(3, 9, "aa"), "aa"),
    ]
    text = " 42 ".join(part for part, _ in parts)
    prediction = identify_languages(
        create_documents_df(spark, [(0, "ля"), (1, text)]).coalesce(1), model
    ).collect()[1]
    assert [
        (text[span.start : span.end], span.lang) for span in prediction.spans
    ] == parts
    letter_counts = [len(part.replace(" ", "")) for part, _ in parts]
    assert (prediction.lang_pred, prediction.score) == (
        "bb",
        pytest.approx(letter_counts[1] / sum(letter_counts), abs=0.01),
    )


def test_identify_languages_handles_edge_case_rows(spark, model):
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), (30, "12 + 3 = 15 \u0301")]
    )
    predictions = identify_languages(docs_df, model).collect()
    assert model.languages == list(SYLLABLES) and len(predictions) == docs_df.count()
    for row in predictions:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
        elif row.doc_id in (4, 5, 6, None):
            assert (
                row.lang_pred == "aa" and 0.99 < row.score <= 1 and row.key == "theirs"
            )


def test_drops_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(
        [
            generate_text(1, 30, "aa"),
            generate_text(2, 16, "bb"),
            generate_text(3, 30, "cc"),
        ]
    )
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 5)), (2, mixed_text), (3, "123"), (4, None)]
    )
    assert sort_null_safe(
        drop_unidentified(docs_df, model).collect()
    ) == sort_null_safe(docs_df.filter("doc_id = 1").collect())


def test_untrained_model_predicts_undetermined(spark):
    empty_df = create_documents_df(spark, [], LABELLED_SCHEMA)
    untrained_model = fit_language_model(empty_df)
    assert identify_languages(empty_df, untrained_model).collect() == []
    assert (
        identify_languages(create_documents_df(spark, [(1, "word")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy_on_sample_table(spark, sample_tables):
    labelled_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    held_out = (
        document_languages(spark, sample_tables)
        .filter("held_out")
        .join(labelled_df, "doc_id")
        .collect()
    )
    assert (
        len(held_out) > 100
        and np.mean([row.lang == row.lang_pred for row in held_out]) > 0.95
    )
