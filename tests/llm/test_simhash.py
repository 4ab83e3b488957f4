import random
import re
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from ordertide.llm import jobs
from ordertide.llm.components import connected_components
from ordertide.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_prose,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    read_table_rows,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[pos : pos + 3] for pos in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(texts: dict):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    component_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id in sorted(texts)
    ]


def test_clusters_match_all_pairs_reference(spark):
    words = make_prose(900, 1).split()
    overlapping_texts = [
        " ".join(words[start : start + 600]) for start in range(0, 60, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *[make_prose(30, 2)] * 25,
        make_prose(30, 2).replace("t", "T"),
        "la " * 70_000,
    ]
    expected = reference_clusters(dict(enumerate(texts)))
    actual = collect_sorted_by_id(cluster_near_duplicates(make_corpus(spark, texts)))
    assert [
        (r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in actual
    ] == expected
    assert any(
        c == d and (a ^ b).bit_count() > 2
        for (_, a, c), (_, b, d) in combinations(expected, 2)
    )


@pytest.mark.parametrize(
    ("radius", "segments", "tile_rows"),
    [(2, 1, 8), (2, 5, 4), (3, 2, 500), (0, None, 8)],
)
def test_finds_each_pair_within_hamming_radius_once(spark, radius, segments, tile_rows):
    rng = random.Random(radius)
    fingerprints = {0, 1, 3, 2**64 - 1, 2**63 - 1}
    for centre in (rng.getrandbits(64) for _ in range(6)):
        fingerprints |= {
            centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4)))
            for _ in range(60)
        }
    fingerprints_df = spark.createDataFrame(
        [(v - (v >> 63 << 64),) for v in fingerprints], "fingerprint long"
    )
    with configured(spark, NO_BROADCAST_CONF):
        actual = find_hamming_pairs(
            fingerprints_df, radius, tile_rows, segments
        ).collect()
    expected = [
        [a, b]
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= radius
    ]
    assert (
        sorted(sorted(value % 2**64 for value in pair) for pair in actual) == expected
    )


def test_connected_components_handles_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(0).sample(range(-60, 60), 120)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (9000, 9000),
        (1000, 5000),
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots = connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    expected = [(node, -60) for node in range(-59, 60)] + [
        (n, 1000) for n in (*range(1001, 1300), 5000)
    ]
    assert sorted(roots) == expected


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (make_prose(50, seed) for seed in range(3))
    rows = [
        (7, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (3, text_c),
    ]
    rows += [(9, None), (8, "")]
    documents_df = make_corpus(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(3, text_a), (None, text_b), (3, text_c), (8, "")]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    clusters = reference_clusters(
        {row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")}
    )
    expected = [
        {"doc_id": d, "fingerprint": f"{f:016x}", "component_id": c}
        for d, f, c in clusters
    ]
    assert_same_rows(jobs.simhash_classes(spark, sample_dir), expected)
