import hashlib
import random
import re
from collections import Counter

import pytest

from ordertide.llm import jobs, repeats
from ordertide.llm.repeats import remove_spans, remove_repeats, find_repeated_spans
from ordertide.llm.suffix_index import SuffixIndex
from ordertide.sources.scratch import materialise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_random_text,
    make_prose,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    read_table_rows,
)


def reference_remove_repeats(documents, window_size):
    """Remove repeated spans by brute force, counting every byte window of every distinct document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(
        data[pos : pos + window_size]
        for _, data in set(encoded)
        for pos in range(len(data) - window_size + 1)
    )
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - window_size + 1):
            if counts[data[pos : pos + window_size]] > 1:
                removal_mask[pos : pos + window_size] = b"x" * window_size
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": spans,
            "kept": retained_bytes,
        }


def test_removes_repeats_at_exact_byte_offsets(spark):
    rng = random.Random(0)
    passage = make_prose(400, 1)
    texts = [
        f"{delimiter}{make_random_text(length, length)}{delimiter}"
        for length in (399, 400, 401)
        for delimiter in "<>"
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "word " * 500,
        "\0" * 450,
        make_random_text(400, 5) * 2,
        make_prose(30_000, 6) + passage,
    ]
    for seed in range(40):
        start = rng.randrange(1500)
        texts.append(
            make_random_text(rng.randrange(300), seed)
            + passage[start : start + rng.randrange(300, 700)]
        )
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS + [make_prose(150, 7)] * 30),
        (None, make_prose(99, 8)),
        (None, make_prose(120, 8)),
    ]
    rows += [(-1, make_prose(99, 9)), (-1, make_prose(99, 9)), (-1, passage)]
    documents_df = make_corpus(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    result_df = remove_repeats(documents_df, batches=2)
    assert sorted(collect_sorted_by_id(result_df), key=repr) == sorted(
        reference_remove_repeats(rows, 400), key=repr
    )


def test_incremental_index_merges_equal_sized_levels_across_runs(spark, tmp_path):
    texts = [
        make_random_text(seed % 90, seed, "ab\0"[: 2 + seed % 2]) for seed in range(75)
    ]
    index_dir = f"{tmp_path}/an index"
    level_sizes = []
    for start in range(0, 75, 15):
        index = SuffixIndex(spark, index_dir, min_bytes=12, buckets=2)
        index.add(
            make_corpus(spark, texts[start : start + 15], range(start, start + 15))
        )
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert spark.catalog.listTables() == []

    documents_df = make_corpus(spark, texts)
    expected = list(reference_remove_repeats(enumerate(texts), 12))
    assert any(row["removed"] and row["kept"] for row in expected)
    with configured(spark, NO_BROADCAST_CONF):
        for group_rows in (1024, 3):
            spans_df = find_repeated_spans(
                documents_df, index.matches(), 12, group_rows
            )
            assert (
                collect_sorted_by_id(remove_spans(documents_df, spans_df)) == expected
            )
    with pytest.raises(ValueError, match="12 bytes"):
        SuffixIndex(spark, index_dir, min_bytes=400)


def test_near_duplicates_do_not_materialise_a_row_per_window(
    spark, tmp_path, monkeypatch
):
    # Synthetic near-duplicates: copies of one passage, each with a unique marker at a random offset.
    rng = random.Random(3)
    passage = make_random_text(900, 3)
    row_counts = []
    texts = [
        f"{passage[:pos]}<{n}>{passage[pos:]}"
        for n, pos in enumerate(rng.choices(range(900), k=150))
    ]
    documents_df = make_corpus(spark, texts)
    index = SuffixIndex(spark, str(tmp_path))
    index.add(documents_df)

    def materialise_and_count(df):
        df = materialise(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(repeats, "materialise", materialise_and_count)
    spans_df = find_repeated_spans(documents_df, index.matches(), group_rows=40)
    assert collect_sorted_by_id(remove_spans(documents_df, spans_df)) == list(
        reference_remove_repeats(enumerate(texts), 400)
    )
    assert max(row_counts) <= 4 * index.matches().count()


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(make_corpus(spark, []), batches=2).collect() == []


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in reference_remove_repeats(documents, 400)
    ]
    assert_same_rows(jobs.repeated_passages(spark, sample_dir), expected)
