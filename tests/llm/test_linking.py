"""Tests for linking large groups of similar texts that are not all near-duplicates. All words are synthetic."""

from tastemill.llm import linking
from tastemill.llm.near_duplicates import find_near_duplicates
from tests.llm.corpus import create_documents_df


def words(prefix: str, count: int) -> str:
    return "".join(f" {prefix}-{i}" for i in range(count))


def test_templated_texts_are_resolved_without_pairwise_comparison(spark, monkeypatch):
    template = words("template", 200)
    # Appending 49 words puts a text's similarity to the template exactly at the threshold; 50 puts it just below.
    near_duplicates = {
        doc_id: template + words(f"v{doc_id}", 40 + doc_id % 10)
        for doc_id in range(1, 100)
    }
    non_duplicates = {
        doc_id: template + words(f"f{doc_id}", 50) for doc_id in range(100, 200)
    }
    paired_texts = {
        doc_id: template + words(f"t{doc_id // 2}", 50) + f" {doc_id}"
        for doc_id in range(200, 212)
    }
    non_core_counts = []
    original_outsider_tiles = linking._outsider_tiles

    def spy_outsider_tiles(members_df):
        if "n_shingles" in members_df.columns:
            non_core_counts.append(members_df.filter("label != core").count())
        return original_outsider_tiles(members_df)

    monkeypatch.setattr(linking, "_outsider_tiles", spy_outsider_tiles)
    result_df = find_near_duplicates(
        create_documents_df(
            spark,
            ({0: template} | near_duplicates | non_duplicates | paired_texts).items(),
        ),
        block_texts=8,
    )
    expected = (
        dict.fromkeys([0, *near_duplicates], 0)
        | {key: key for key in non_duplicates}
        | {key: key - key % 2 for key in paired_texts}
    )
    assert dict(result_df.select("doc_id", "component_id").collect()) == expected
    assert 0 < sum(non_core_counts) <= len(paired_texts)
