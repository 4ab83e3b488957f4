import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordertide.llm import jobs
from ordertide.llm.arrays import CachedWordEncoder, list_array, slice_by_bytes
from ordertide.llm.bpe import BytePairCodec
from ordertide.llm.corpus import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_random_text,
    make_prose,
)
from tests.support import assert_same_rows, read_table_rows


@pytest.fixture(scope="module", params=[jobs.WORD_VOCABULARY, jobs.BYTE_VOCABULARY])
def codecs(request):
    path = resolve_tokenizer_path(request.param)
    return BytePairCodec(path), Tokenizer.from_file(path)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encode_and_decode_match_reference_on_edge_case_and_long_texts(spark, codecs):
    codec, tokenizer = codecs
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_prose(40_000, 1),
        make_random_text(30_000, 2, "etaoinshr"),
    ]
    encoded_df = make_corpus(spark, texts).withColumn("ids", codec.encode("text"))
    rows = collect_sorted_by_id(encoded_df.withColumn("decoded", codec.decode("ids")))
    assert [row["ids"] for row in rows] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]
    assert all(
        row["decoded"] == tokenizer.decode(row["ids"], skip_special_tokens=False)
        for row in rows
    )
    assert (
        make_corpus(spark, []).select(codec.decode(codec.encode("text"))).collect()
        == []
    )


def test_round_trip_encodes_once_and_matches_reference(spark, codecs, capsys):
    codec, tokenizer = codecs
    texts, (ids, decoded) = [*EDGE_CASE_TEXTS, make_prose(40_000, 1)], codec.round_trip(
        "text"
    )
    result_df = make_corpus(spark, texts).withColumns({"ids": ids, "spelled": decoded})
    result_df.explain()
    assert capsys.readouterr().out.count("by_slice(") == 1
    rows = collect_sorted_by_id(result_df)
    assert [row["ids"] for row in rows] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]
    assert all(
        row["spelled"] == tokenizer.decode(row["ids"], skip_special_tokens=False)
        for row in rows
    )
    assert make_corpus(spark, [None]).select(ids, decoded).collect() == [([], "")]
    assert make_corpus(spark, []).select(ids, decoded).collect() == []


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("  \n'stA1.,\xa0 ́"))
    )
)
def test_encoding_matches_reference_with_small_word_cache(codecs, texts):
    codec, tokenizer = codecs
    encoder = CachedWordEncoder(codec.encode_words, pa.int32(), capacity=3)
    for batch in (texts, texts[::-1]):
        actual = list_array(*encoder(pa.array(batch, pa.string())))
        assert actual.to_pylist() == [
            reference_token_ids(tokenizer, text) for text in batch
        ]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, codecs):
    codec, tokenizer = codecs
    id_lists = [None, [], [None, 70_000, -1, 40], [172, 253, 40, 127]]
    df = spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<int>")
    expected = [tokenizer.decode(ids) for ids in ([], [], [40], id_lists[3])]
    assert [
        row["text"]
        for row in collect_sorted_by_id(df.withColumn("text", codec.decode("ids")))
    ] == expected


def test_rejects_tokenizer_that_merges_across_spaces(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(jobs.BYTE_VOCABULARY)).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="across spaces"):
        BytePairCodec(f"{tmp_path}/other.json")


def test_slices_cover_every_text_once():
    texts = pa.array([b"", b"", b"x" * 50, b"abc", b"", b"de", b""])
    assert [
        text for row_slice in slice_by_bytes(texts, 4) for text in texts[row_slice]
    ] == list(texts)


def test_job_digests_match_reference(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_VOCABULARY))
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = reference_token_ids(tokenizer, row["text"])
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            {
                "doc_id": row["doc_id"],
                "n_tokens": len(ids),
                "ids_sha256": hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
                "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
            }
        )
    assert_same_rows(jobs.bpe_round_trip(spark, sample_dir), expected)
