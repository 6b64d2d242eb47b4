"""Tests for SentencePiece-based byte BPE encoding and decoding, using tiktoken as the reference."""

import hashlib

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import fragments
from tastemill.llm.byte_bpe import (
    decode_ids,
    encode_documents,
    read_ranks,
    build_sentencepiece_model,
)
from tastemill.llm.fragments import SPLIT_PATTERN, FragmentEncoder, split_fragments
from tastemill.llm.queries import bpe_round_trips
from tests.compare import physical_plan
from tests.llm.corpus import (
    create_documents_df,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text("ast'1. \n\t\x0b\x1c\x85\xa0\u2003\u3000é日🙂"), min_size=1, max_size=4
    )
)
def test_split_fragments_preserves_pre_token_boundaries(texts):
    for text, parts in zip(
        texts, split_fragments(pa.array(texts)).to_pylist(), strict=True
    ):
        pre_tokens = [
            match for part in parts for match in regex.findall(SPLIT_PATTERN, part)
        ]
        assert pre_tokens == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer_dir, name):
    ranks = read_ranks(f"{tokenizer_dir}/{name}.tiktoken")
    rows = [
        *make_edge_case_rows(),
        (20, "".join(map(chr, range(0x3100)))),
        (21, "<unk> ▁ <s> " + " " * 900 + "!" * 777),
    ]
    model = build_sentencepiece_model(ranks)
    decoded_df = decode_ids(
        encode_documents(create_documents_df(spark, rows), model), model
    )
    encode = build_reference_encoder(ranks)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode(), "theirs")
        for doc_id, text in rows
    ]
    assert sort_null_safe(
        decoded_df.select("doc_id", "ids", "decoded", "key").collect()
    ) == sort_null_safe(expected)


def test_encoding_handles_merge_ties_rank_gaps_and_unreachable_tokens(spark):
    ranks = {b"xyz": 900, b"aa": 300, b"bc": 301, b"ab": 302} | BYTE_RANKS
    texts = ["aaa", "abc", "xyz", "xyzx aaaaa"]
    encoded_df = encode_documents(
        create_documents_df(spark, enumerate(texts)), build_sentencepiece_model(ranks)
    ).orderBy("doc_id")
    assert [row.ids for row in encoded_df.collect()] == list(
        map(build_reference_encoder(ranks), texts)
    )


def test_decoding_handles_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([97, None, 999, 0xC3],)], "ids array<int>"
    )
    decoded_df = decode_ids(ids_df, build_sentencepiece_model(BYTE_RANKS))
    assert [row.decoded for row in decoded_df.collect()] == [
        b"",
        b"",
        "a\ufffd\ufffd".encode() + b"\xc3",
    ]


def test_full_fragment_cache_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(fragments, "CACHE_BYTES", 2000)
    encode = FragmentEncoder(
        lambda uncached: pa.array(
            [[*fragment.encode()] for fragment in uncached.to_pylist()],
            pa.list_(pa.int32()),
        )
    )
    for seed in range(8):
        texts = [generate_text(seed, 20), "", generate_text(seed // 2, 5)]
        assert encode(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]


def test_accepts_empty_input_and_rejects_incomplete_byte_vocabulary(spark):
    assert (
        encode_documents(
            create_documents_df(spark, []), build_sentencepiece_model(BYTE_RANKS)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="256 bytes"):
        build_sentencepiece_model({b"a": 0})


def test_sample_table_digests_match_tiktoken(spark, sample_tables, tokenizer_dir):
    encode = build_reference_encoder(
        read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    )

    def compute_digests(text: str) -> tuple:
        ids = encode(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )

    docs = spark.read.parquet(f"{sample_tables}/documents.parquet").collect()
    expected = [(row.doc_id, *compute_digests(row.text or "")) for row in docs]
    result_df = bpe_round_trips(spark, sample_tables)
    assert (
        len(regex.findall(r"over_slices\(", physical_plan(result_df))) == 2
    ), "each text is encoded and decoded once"
    assert sort_null_safe(result_df.collect()) == sort_null_safe(expected)
