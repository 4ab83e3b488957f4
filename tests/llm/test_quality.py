import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ordertide.llm import jobs
from ordertide.llm.arrays import flatten_bytes
from ordertide.llm.byte_network import ByteNetwork, NetworkConfig
from ordertide.llm.quality import fit_quality_model, filter_by_quality, quality_score
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_prose,
)
from tests.support import read_table_rows

FAST_RECIPE = NetworkConfig(steps=200)


def make_synthetic_texts(seed):
    """Return clean prose for odd seeds, and prose corrupted in one of three ways for even seeds."""
    text = make_prose(30 + seed % 200, seed)
    corrupted = [text.replace(" ", "$$$ "), text.upper(), f"{text.split()[0]} " * 200][
        seed % 3
    ]
    return text if seed % 2 else corrupted


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def network(spark):
    labels_df = make_labels_df(
        spark, [(n, n % 2) for n in range(300)] + [(1, 1), (2, None), (None, 1), (4, 7)]
    )
    return fit_quality_model(
        make_corpus(spark, [make_synthetic_texts(seed) for seed in range(300)]),
        labels_df,
        FAST_RECIPE,
    )


def test_filter_drops_corrupted_and_keeps_clean_held_out_texts(spark, network):
    documents_df = make_corpus(
        spark,
        [make_synthetic_texts(seed) for seed in range(1000, 1200)],
        range(1000, 1200),
    )
    filtered_df = filter_by_quality(documents_df, network)
    assert filtered_df.columns == documents_df.columns
    assert (
        len(
            {row["doc_id"] for row in collect_sorted_by_id(filtered_df)}
            ^ set(range(1001, 1200, 2))
        )
        <= 2
    )


def test_score_uses_full_text_and_handles_edge_cases(spark, network):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(5000, 1),
        make_prose(5000, 1) + make_prose(100_000, 2).upper(),
    ]
    scored_df = make_corpus(spark, texts).withColumn(
        "score", quality_score("text", network)
    )
    scores = [row["score"] for row in collect_sorted_by_id(scored_df)]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
        scores[1]
    )
    assert scores[-2] > 0.9 and scores[-1] < 0.1


def test_gradients_match_finite_differences():
    config = NetworkConfig(8, 3, 2, 4, 3)
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape
        for name, values in ByteNetwork.untrained(config).weights.items()
    }
    weights = {name: rng.normal(0, 0.5, shape) for name, shape in shapes.items()}
    data, offsets = flatten_bytes(pa.array([b"sixteen bytes ok", b"and 16 more here"]))
    labels = np.array([1, 0])

    def loss(name, step):
        probs = ByteNetwork(
            config, weights | {name: weights[name] + step}
        ).probabilities(data, offsets)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    network = ByteNetwork(config, weights)
    windows = network.windows(data, np.arange(0, 32, 8), offsets[1:].repeat(2))
    for name, gradient in network.gradients(windows, labels).items():
        step = 1e-6 * rng.normal(size=shapes[name])
        assert (gradient * step).sum() == pytest.approx(
            (loss(name, step) - loss(name, -step)) / 2, rel=1e-4
        )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        ByteNetwork,
        "fit",
        lambda data, offsets, labels, _: (data.tobytes(), len(labels)),
    )
    documents_df = make_corpus(
        spark, [make_synthetic_texts(seed) for seed in range(60)] + [None, "x" * 50_000]
    )
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(90)])
    assert fit_quality_model(documents_df, labels_df, sample_rows=20)[1] == 20
    sample = fit_quality_model(documents_df, labels_df, sample_bytes=5000)
    assert 3000 < len(sample[0]) <= 5000
    assert (
        fit_quality_model(documents_df.repartition(5), labels_df, sample_bytes=5000)
        == sample
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    documents_df = make_corpus(spark, EDGE_CASE_TEXTS)
    untrained_model = fit_quality_model(
        documents_df, make_labels_df(spark, []), replace(FAST_RECIPE, steps=1)
    )
    assert filter_by_quality(documents_df, untrained_model).count() == len(
        EDGE_CASE_TEXTS
    )


def test_job_predicts_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = collect_sorted_by_id(jobs.quality_scores(spark, sample_dir))
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    is_correct = [
        r["predicted"] == labels[r["doc_id"]]
        for r in rows
        if r["held_out"] and r["doc_id"] in labels
    ]
    assert sum(is_correct) >= 0.85 * len(is_correct)
