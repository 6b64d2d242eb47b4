"""End-to-end tests for the corpus pipeline, using a synthetic corpus with injected test cases."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
)
from tests.settings import session_settings

# A fictitious address.
EMAIL_ADDRESS = "someone@mail.example.org"


def table(spark, rows):
    rows_with_metadata = [
        (doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in rows
    ]
    return create_documents_df(
        spark,
        rows_with_metadata,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def test_each_stage_drops_or_modifies_only_targeted_rows(
    spark, tmp_path, folder, ids_of
):
    clean_rows = [
        (seed, generate_text(seed, 90, lang), lang)
        for seed, lang in enumerate(["aa", "bb", "cc"] * 10)
    ]
    injected_rows = [
        (100, "12345 !!!", "aa"),
        (101, None, None),
        (102, clean_rows[0][1], "aa"),
        (103, clean_rows[1][1] + " ber", "bb"),
        (104, f"{generate_text(104, 900)} {EMAIL_ADDRESS}", None),
    ]
    table(spark, clean_rows + injected_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), out_dir=folder.path)

    texts = {doc_id: text for doc_id, text, _ in clean_rows + injected_rows}
    for stage, dropped_ids in {
        "language_id": (100, 101),
        "exact_dedup": (0,),
        "near_dedup": (103,),
    }.items():
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        output_df = spark.read.parquet((folder / stage).path).select("doc_id", "text")
        assert sort_null_safe(output_df.collect()) == sort_null_safe(texts.items())
    final_texts = {
        row.doc_id: row.text
        for row in spark.read.parquet((folder / "pii").path).collect()
    }
    assert EMAIL_ADDRESS not in final_texts[104] and final_texts == texts | {
        104: final_texts[104]
    }
    n_tokens = dict(packed_df.groupBy("doc_id").sum("length").collect())
    assert n_tokens == {
        doc_id: len(ids_of(text)) for doc_id, text in final_texts.items()
    }


def test_handles_skewed_duplicates_when_tables_are_too_large_to_broadcast(
    spark, folder
):
    near_duplicate_rows = [
        (2 * seed + copy, generate_text(seed, 90) + " ka" * copy, "aa")
        for seed in range(12)
        for copy in (0, 1)
    ]
    docs_df = table(
        spark,
        near_duplicate_rows
        + [(50, f"{generate_text(50, 90)} {EMAIL_ADDRESS}", "aa")] * 13
        + [(51, generate_text(50, 90), "aa")],
    )
    with session_settings(
        spark, {"spark.tastemill.broadcast_rows": 13, "spark.tastemill.group_rows": 5}
    ):
        deduped_df = folder.stage(
            lambda: corpus_pipeline.keep_one_near_copy(spark, docs_df, "not read")
        )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [*range(0, 24, 2), 50]

    with session_settings(
        spark, {"spark.tastemill.broadcast_rows": -1, "spark.tastemill.group_rows": 5}
    ):
        shuffle_join_rows = corpus_pipeline.pseudonymise(
            spark, docs_df, "not read"
        ).collect()
    assert sort_null_safe(shuffle_join_rows) == sort_null_safe(
        corpus_pipeline.pseudonymise(spark, docs_df, "not read").collect()
    )


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [([], set()), (make_edge_case_rows(), {4, 5, 6, None, -7, 2**40})],
)
def test_stages_preserve_schema_for_empty_and_edge_case_inputs(
    spark, folder, rows, survivors
):
    docs_df = table(spark, [(*row, None) for row in rows])
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        output_df = stage(spark, docs_df, "not read")
        assert output_df.dtypes == docs_df.dtypes
        docs_df = (folder / name).stage(lambda df=output_df: df)
    assert {
        row.doc_id for row in pack_stage(spark, docs_df, "not read").collect()
    } == survivors
