"""Jobs that run each corpus operator on a full table with production settings.

Each job takes a Spark session and a directory containing ``documents.parquet``, ``embeddings.parquet`` and
``pages.parquet``. Vocabularies are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.batches import limit_batch_bytes
from tastemill.llm.byte_bpe import (
    decode_ids,
    encode_documents,
    read_ranks,
    build_sentencepiece_model,
)
from tastemill.llm.exact_duplicates import find_exact_duplicates
from tastemill.llm.language import fit_language_model, identify_languages
from tastemill.llm.minhash import MinHashConfig
from tastemill.llm.near_duplicates import find_near_duplicates
from tastemill.llm.nearest import nearest_neighbors
from tastemill.llm.packing import pack_documents
from tastemill.llm.perplexity import score_texts
from tastemill.llm.pieces import Vocabulary
from tastemill.llm.pii import replace_personal_data
from tastemill.llm.token_matrices import write_matrices
from tastemill.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tastemill.sources.scratch import new_scratch_path
from tastemill.sources.tables import table_path

log = logging.getLogger(__name__)

EOS_TOKEN_ID = 2
SURROGATE_KEY_SETTING = "spark.tastemill.surrogate.secret"
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def embedding_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of each embedding whose id is divisible by 20."""
    embeddings = _read_table(spark, tables_dir, "embeddings")
    return nearest_neighbors(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def token_matrices(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary sequences of 2048 token ids, with segment lengths and position ids."""
    path = out_dir or new_scratch_path(spark).path
    return write_matrices(
        read_documents(spark, tables_dir), load_packing_vocabulary(tokenizer_dir), path
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify each document's language and per-language spans, holding out a quarter of documents from training."""
    held_out = _in_fold(2, of=4)
    model = fit_language_model(
        _read_table(spark, tables_dir, "documents").filter(~held_out)
    )
    texts = read_documents(spark, tables_dir).select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    return identify_languages(texts, model).drop("text")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the replaced spans."""
    return replace_personal_data(
        read_documents(spark, tables_dir).select("doc_id", "text"),
        get_surrogate_key(spark),
    )


EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from that group."""
    return find_exact_duplicates(_read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's link graph scores."""
    return classify_urls(_read_table(spark, tables_dir, "pages"), URL_RULES)


def packed_pieces(
    spark: SparkSession, tables_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    return pack_documents(
        read_documents(spark, tables_dir), load_packing_vocabulary(tokenizer_dir)
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's probability and code length, holding out a seventh of documents from training."""
    return score_texts(read_documents(spark, tables_dir), held_out=_in_fold(2, of=7))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on 80% similarity of four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, tables_dir), MinHashConfig(shingle_words=4)
    )


def bpe_round_trips(
    spark: SparkSession, tables_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token ids and the decoded bytes."""
    model = build_sentencepiece_model(
        read_ranks(_vocabulary_path(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    )
    decoded = decode_ids(
        encode_documents(read_documents(spark, tables_dir), model), model
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


JOBS = (
    embedding_neighbors,
    token_matrices,
    document_languages,
    pseudonymised_documents,
    exact_copies,
    url_verdicts,
    packed_pieces,
    text_likelihoods,
    near_copies,
    bpe_round_trips,
)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the documents in small batches, repartitioning if the scan has fewer partitions than cores."""
    limit_batch_bytes(spark)
    docs = _read_table(spark, tables_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return docs if docs.rdd.getNumPartitions() >= n_cores else docs.repartition(n_cores)


def load_packing_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.load(
        _vocabulary_path(tokenizer_dir, "byte_bpe_50k.json"), EOS_TOKEN_ID
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the surrogate secret from the session config, or a publicly known default suitable only for testing."""
    if (secret := spark.conf.get(SURROGATE_KEY_SETTING, None)) is None:
        log.warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return (secret or "public").encode()


def _read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
