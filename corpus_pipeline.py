"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back as the next stage's
``docs``. All stages but the last preserve the input columns, including extra columns of any name. Every stage
processes texts without truncation, passes through nulls in other columns, and returns no rows for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.cli import main
from tastemill.llm.batches import limit_batch_bytes
from tastemill.llm.columns import temp_column_name
from tastemill.llm.exact_duplicates import drop_exact_duplicates
from tastemill.llm.language import drop_unidentified, fit_language_model
from tastemill.llm.near_duplicates import drop_near_duplicates
from tastemill.llm.packing import pack_documents
from tastemill.llm.pii import replace_personal_data
from tastemill.llm.queries import (
    load_packing_vocabulary,
    read_documents,
    get_surrogate_key,
)
from tastemill.sources.runs import Run
from tastemill.sources.scratch import scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have less than 65% of their letters in one language.

    The model is trained on rows with a non-null ``lang``. If there are none, every text with a letter is kept.
    A tie between languages falls below the threshold, and duplicate rows are kept or dropped together.
    """
    limit_batch_bytes(spark)
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id even if ids tie or rows are duplicated.

    Null text is treated as empty, and null ids rank last.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate clusters of texts linked by 80% five-word shingle overlap, keeping the row with the smallest id.

    One row per cluster is kept even if ids tie or rows are duplicated, and null ids rank last. Texts that are null
    or contain no words are always kept.
    """
    limit_batch_bytes(spark)
    return drop_near_duplicates(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for the affected rows.

    No rows are dropped. Duplicate rows get the same replacements, and null or empty texts are unchanged.
    """
    limit_batch_bytes(spark)
    spans_column = temp_column_name()
    pseudonymised_df = replace_personal_data(
        docs, get_surrogate_key(spark), spans_column=spans_column
    )
    n_chars = F.when(F.size(spans_column) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymised_df.withColumn("n_chars", n_chars).drop(spans_column)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document, including duplicates, into 1024-token sequences.

    Null or empty texts yield only the end token, long texts are split, and equal-length chunks are ordered by id.
    """
    limit_batch_bytes(spark)
    return pack_documents(docs, load_packing_vocabulary())


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Rerunning with the same ``out_dir`` resumes the pipeline."""
    pipeline_run = Run(spark, out_dir, "corpus_pipeline", sf_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = (pipeline_run / name).stage(partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
