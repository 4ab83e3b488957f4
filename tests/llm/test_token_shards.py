import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ordertide.llm import jobs
from ordertide.llm.corpus import resolve_tokenizer_path
from ordertide.llm.token_shards import Shard, TokenShards
from ordertide.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_prose,
)
from tests.support import assert_same_rows, configured, read_table_rows


def reference_token_layout(documents, vocabulary):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    start = 0
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(token_ids),
            "token_ids": token_ids,
        }
        start += len(token_ids)


@pytest.mark.parametrize("length", [0, 1, 63, 64, 511, 512, 513, 20_000])
@pytest.mark.parametrize("alphabet", [1, 2, 256, 257, 70_000])
def test_wavelet_matrix_matches_numpy_array(length, alphabet):
    ids = np.random.default_rng(length).integers(alphabet, size=length)
    matrix = WaveletMatrix.from_buffers(length, **WaveletMatrix.of(ids).buffers())
    assert (
        matrix.unpack().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    query_ids = [*ids[:3].tolist(), 0, -1, alphabet, 1 << 40]
    start = length // 3
    stop = length // 2
    assert matrix.count(query_ids, start, stop).tolist() == [
        (ids[start:stop] == token).sum() for token in query_ids
    ]
    assert all(
        matrix.locate(token).tolist() == np.flatnonzero(ids == token).tolist()
        for token in query_ids
    )


@pytest.mark.parametrize("vocabulary", [jobs.BYTE_VOCABULARY, jobs.WORD_VOCABULARY])
def test_shards_round_trip_and_support_token_queries(spark, tmp_path, vocabulary):
    texts = [
        make_prose(20_000, 1),
        "twice!",
        "twice!",
        "tied",
        "no id",
        *EDGE_CASE_TEXTS,
    ]
    texts += [make_prose(60, seed) for seed in range(9)]
    doc_ids = [5, -3, -3, -3, None, *range(40, 45 - len(texts), -1)]
    expected = list(reference_token_layout(zip(doc_ids, texts), vocabulary))
    all_tokens = [token for row in expected for token in row["token_ids"]]
    tokenizer_path = resolve_tokenizer_path(vocabulary)
    shards = TokenShards.write(
        make_corpus(spark, texts, doc_ids),
        str(tmp_path),
        tokenizer_path,
        shard_tokens=300,
    )
    assert collect_sorted_by_id(shards.documents(), "start") == expected

    files = list(tmp_path.glob("shards/*.parquet"))
    assert len(files) > 3
    assert sum(
        Shard.from_row(pq.read_table(file)).matrix.length for file in files
    ) == len(all_tokens)
    assert dict(shards.count([0, 0, 262, 10**6]).collect()) == {
        t: all_tokens.count(t) for t in (0, 262, 10**6)
    }
    expected_occurrences = [
        {"position": row["start"] + offset, "doc_id": row["doc_id"], "offset": offset}
        for row in expected
        for offset, token in enumerate(row["token_ids"])
        if token == 0
    ]
    assert (
        collect_sorted_by_id(shards.occurrences(0), "position") == expected_occurrences
    )
    positions_df = spark.range(-7, len(all_tokens) + 20, 7).toDF("position")
    assert (
        sorted(shards.access(positions_df).collect())
        == list(enumerate(all_tokens))[::7]
    )


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_shard_size_is_independent_of_arrow_batch_size(spark, tmp_path, batch_rows):
    conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    documents_df = make_corpus(spark, ["one two three"] * 25)
    tokenizer_path = resolve_tokenizer_path(jobs.BYTE_VOCABULARY)
    with configured(spark, {**conf, "spark.sql.shuffle.partitions": "1"}):
        TokenShards.write(documents_df, str(tmp_path), tokenizer_path, shard_tokens=40)
    shards = [
        Shard.from_row(pq.read_table(file))
        for file in tmp_path.glob("shards/*.parquet")
    ]
    assert sorted((shard.start, shard.matrix.length) for shard in shards) == [
        (0, 40),
        (40, 40),
        (80, 20),
    ]


def test_empty_corpus_reads_back_empty(spark, tmp_path):
    shards = TokenShards.write(
        make_corpus(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(jobs.BYTE_VOCABULARY),
    )
    assert shards.documents().collect() == []


def test_job_reads_back_every_document(spark, sample_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = list(reference_token_layout(documents, jobs.BYTE_VOCABULARY))
    for row in expected:
        row["ids_crc32"] = zlib.crc32(np.array(row.pop("token_ids"), "<u4"))
    assert_same_rows(jobs.token_shard_round_trip(spark, sample_dir), expected)
