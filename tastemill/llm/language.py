"""Word-level language identification for texts that may switch language at any point.

A linear-chain CRF labels each word from its affixes, character n-grams and lexicon membership. It is trained on
documents with one label each, by splicing runs of their words into synthetic code-switched sequences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import to_values
from tastemill.llm.batches import (
    Words,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    lengths_to_local_indices,
    lookup_indices,
    get_string_buffers,
    run_offsets,
    split_words,
    text_udf,
)
from tastemill.llm.columns import sanitize_text, with_struct_fields
from tastemill.llm.crf import Crf, fit_crf
from tastemill.operators.skew import lookup_join
from tastemill.sources.scratch import materialize

UNDETERMINED = "und"
SPAN_SCHEMA = "struct<start: long, end: long, lang: string>"
PREDICTION_SCHEMA = (
    f"struct<lang_pred: string, score: double, spans: array<{SPAN_SCHEMA}>>"
)
FEATURE_BITS = 18
NGRAM_LENGTH = 3
AFFIX_LENGTH = 4
LEXICON_SIZE = 2000
MAX_RUN_WORDS = 40
CHAIN_LENGTH = 64
# The odd multiplier for 32-bit Fibonacci hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Lexicon:
    """The frequent words of all languages. Words with the same ``kinds`` value are frequent in the same languages."""

    words: pa.StringArray
    kinds: np.ndarray

    def kinds_of(self, distinct_words: pa.Array) -> np.ndarray:
        return np.append(self.kinds + 1, 0)[lookup_indices(self.words, distinct_words)]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model. It takes one megabyte per language."""

    languages: list[str]
    lexicon: Lexicon
    crf: Crf


def fit_language_model(
    labelled: DataFrame,
    sample_documents: int = 4000,
    sample_characters: int = 600,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a bounded sample that is roughly balanced across languages.

    Rows with no label or no letters are ignored. If no rows remain, the model's only language is ``und``.

    Args:
        sample_documents: Maximum number of documents in the sample. They are selected by a hash of their text.
        sample_characters: Maximum number of characters taken from each document, starting at a hash-based offset.
    """
    docs = labelled.select(
        sanitize_text(text_column).alias("text"),
        F.col(lang_column).cast("string").alias("lang"),
    )
    docs = docs.filter("lang IS NOT NULL")
    uniform_hash = F.pmod(F.xxhash64("text"), 1 << 52) / (1 << 52)
    start = (
        F.pmod(
            F.hash("text"),
            F.greatest(F.length("text") - sample_characters, F.lit(0)) + 1,
        )
        + 1
    )
    ranked = lookup_join(
        docs, materialize(docs.groupBy("lang").count()), "lang"
    ).select(
        (uniform_hash * F.col("count")).alias("turn"),
        "lang",
        F.substring("text", start, sample_characters).alias("text"),
    )
    # "turn" approximates a random rank within each language, so the filter bounds the total number of rows shuffled.
    candidates = ranked.filter(
        (F.col("turn") < sample_documents) & F.col("text").rlike(r"\p{L}")
    ).distinct()
    sample = candidates.orderBy(*ranked.columns).limit(sample_documents).toArrow()
    return _fit_model(sample["text"].combine_chunks(), to_values(sample["lang"]))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score``, and ``spans``, the single-language character ranges of the text.

    Forward-backward runs over all words of a text, without truncation. The score is the expected fraction of its
    letters in the predicted language; ties are broken alphabetically. A text that is null or has no letters is
    ``und`` with score 0 and no spans. Each row is scored independently, so duplicate rows are preserved and empty
    input returns an empty result. Existing columns with these three names are replaced; all others are kept.
    """
    return with_struct_fields(docs, _prediction_column(docs, model, text_column))


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows that contain letters and have a language score of at least ``min_score``."""
    return docs.filter(
        _prediction_column(docs, model, text_column)["score"]
        >= max(min_score, np.finfo(float).tiny)
    )


def _prediction_column(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.crf.weights)
    languages = model.languages
    lexicon = model.lexicon
    transitions = model.crf.transitions

    def predict(texts: pa.Array) -> pa.Array:
        return _predict(
            LanguageModel(
                languages, lexicon, Crf(broadcast_weights.value, transitions)
            ),
            texts,
        )

    return text_udf(lambda: predict, PREDICTION_SCHEMA)(sanitize_text(text_column))


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    """Return the words that contain a letter, lowercased, stripped to letters and marks, and dictionary-encoded."""
    words = split_words(texts)
    raw = words.values.dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw.dictionary), r"[^\pL\pM]+", ""
    ).dictionary_encode()
    codes = to_values(normalized.indices)[to_values(raw.indices)]
    is_alpha = to_values(pc.match_substring_regex(normalized.dictionary, r"\pL"))[codes]
    values = pa.DictionaryArray.from_arrays(codes[is_alpha], normalized.dictionary)
    return Words(
        values,
        lengths_to_offsets(is_alpha)[words.offsets],
        words.starts[is_alpha],
        words.ends[is_alpha],
    )


def _hash_word_features(vocab: pa.StringArray, lexicon: Lexicon) -> pa.ListArray:
    """Return the hashed features of each word. Words are space-padded, so their boundary n-grams are affixes."""
    lengths = to_values(pc.utf8_length(vocab)) + 2
    padded = (
        get_string_buffers(pc.binary_join_element_wise(" ", vocab, " ", ""))[0]
        .tobytes()
        .decode()
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    positions = lengths_to_local_indices(lengths)
    n_remaining = np.repeat(lengths, lengths) - positions
    is_first = positions == 0
    hashes = np.empty((len(code_points), AFFIX_LENGTH + 2), np.uint32)
    is_feature = np.empty(hashes.shape, bool)
    hashes[:, 0] = np.repeat(
        lexicon.kinds_of(vocab).astype(np.uint32) * HASH_MULTIPLIER, lengths
    )
    is_feature[:, 0] = is_first
    ngram_hash = np.full(len(code_points), HASH_MULTIPLIER)
    for n in range(1, AFFIX_LENGTH + 2):
        hashes[:, n] = ngram_hash = (
            ngram_hash ^ ngram_hash >> 15 ^ np.roll(code_points, 1 - n)
        ) * HASH_MULTIPLIER
        is_feature[:, n] = (n_remaining >= n) & (
            (n <= NGRAM_LENGTH) | is_first | (n_remaining == n)
        )
    offsets = lengths_to_offsets(np.count_nonzero(is_feature, axis=1))[
        lengths_to_offsets(lengths)
    ]
    return to_list_array(
        offsets, (hashes[is_feature] >> (32 - FEATURE_BITS)).astype(np.int64)
    )


def _fit_model(texts: pa.Array, text_languages: np.ndarray) -> LanguageModel:
    words = _extract_alphabetic_words(texts)
    if not len(words.values):
        return _fit_model(pa.array([UNDETERMINED]), np.array([UNDETERMINED]))
    languages, text_labels = np.unique(text_languages, return_inverse=True)
    codes = to_values(words.values.indices)
    labels = np.repeat(text_labels, np.diff(words.offsets))
    lexicon = _build_lexicon(
        words.values.dictionary,
        [codes[labels == label] for label in range(len(languages))],
    )
    chains = _build_training_chains(len(codes))
    features = _hash_word_features(words.values.dictionary, lexicon)
    crf = fit_crf(
        features, codes[chains], labels[chains], len(languages), 1 << FEATURE_BITS
    )
    return LanguageModel(languages.tolist(), lexicon, crf)


def _build_lexicon(
    vocab: pa.StringArray, codes_by_language: list[np.ndarray]
) -> Lexicon:
    """Build a lexicon of the most frequent words in each language.

    Words seen only once or twice are excluded, because their entries would only leak their training labels.
    """
    membership = np.zeros((len(vocab), len(codes_by_language)), bool)
    for language, codes in enumerate(codes_by_language):
        counts = np.bincount(codes, minlength=len(vocab))
        top_codes = np.argsort(-counts, kind="stable")[:LEXICON_SIZE]
        membership[top_codes, language] = counts[top_codes] > 2
    in_lexicon = membership.any(axis=1)
    return Lexicon(
        vocab.filter(in_lexicon),
        np.unique(membership[in_lexicon], axis=0, return_inverse=True)[1],
    )


def _build_training_chains(n_words: int) -> np.ndarray:
    """Split word indices into runs of random length, shuffle the runs and reshape them into fixed-length chains."""
    rng = np.random.default_rng(0)
    run_ids = np.searchsorted(
        np.cumsum(rng.integers(1, MAX_RUN_WORDS + 1, n_words)),
        np.arange(n_words),
        "right",
    )
    shuffled = np.argsort(rng.permutation(n_words)[run_ids], kind="stable")
    return np.resize(shuffled, (-(-n_words // CHAIN_LENGTH), CHAIN_LENGTH))


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    words = _extract_alphabetic_words(texts)
    vocab = words.values.dictionary
    codes = to_values(words.values.indices)
    n_words = np.diff(words.offsets)
    marginals = model.crf.marginals(
        model.crf.scores(_hash_word_features(vocab, model.lexicon))[codes], n_words
    )
    text_indices = lengths_to_parent_indices(n_words)
    n_letters = to_values(pc.utf8_length(vocab))[codes]
    expected = np.stack(
        [
            np.bincount(text_indices, probs * n_letters, len(texts))
            for probs in marginals.T
        ],
        axis=1,
    )
    lang_names = pa.array([*model.languages, UNDETERMINED])

    labels = marginals.argmax(axis=1)
    span_offsets = run_offsets(text_indices, labels)
    first_words = span_offsets[:-1]
    last_words = span_offsets[1:] - 1
    data, text_offsets = get_string_buffers(texts)
    byte_bounds = np.stack(
        [
            text_offsets[text_indices[first_words]],
            words.starts[first_words],
            words.ends[last_words],
        ]
    )
    text_starts, starts, ends = byte_bounds - np.searchsorted(
        np.flatnonzero(data >> 6 == 0b10), byte_bounds
    )
    spans = to_struct_array(
        start=starts - text_starts,
        end=ends - text_starts,
        lang=lang_names.take(labels[first_words]),
    )
    return to_struct_array(
        lang_pred=lang_names.take(
            np.where(n_words > 0, expected.argmax(axis=1), len(model.languages))
        ),
        score=expected.max(axis=1) / np.where(n_words > 0, expected.sum(axis=1), 1),
        spans=to_list_array(np.searchsorted(first_words, words.offsets), spans),
    )
