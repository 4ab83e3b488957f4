"""Score documents with a byte-level convolutional network and filter out low-quality ones."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.arrays import flatten_bytes, map_texts, to_utf8
from ordertide.llm.byte_network import ByteNetwork, NetworkConfig
from ordertide.operators.ordering import sample_exactly
from ordertide.sources.scratch import materialise, scratch_scope

QUALITY_THRESHOLD = 0.3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    sample_rows: int = 5_000,
    sample_bytes: int = 32 << 20,
) -> ByteNetwork:
    """Train on a uniform sample of labelled texts, capped at ``sample_rows`` and ``sample_bytes`` in total.

    ``labels`` has ``doc_id`` and ``quality`` columns; labels other than 0 and 1 are ignored. Sampled
    texts are never truncated. Duplicate ids are resolved to their minimum label and minimum text.
    If there is no training data, the returned network scores every text 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    with scratch_scope(documents.sparkSession):
        sampled_labels = sample_exactly(
            materialise(deduplicated_labels), sample_rows, config.seed, "doc_id"
        )
        texts = documents.select("doc_id", to_utf8("text").alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = materialise(
            texts.filter(F.length("text") <= sample_bytes)
            .groupBy(F.xxhash64(F.lit(config.seed), "doc_id").alias("draw"), "quality")
            .agg(F.min("text").alias("text"))
        )
        sizes = (
            sample.select("draw", F.length("text").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        keys_within_budget = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= sample_bytes
        ]
        if not len(keys_within_budget):
            return ByteNetwork.untrained(config)
        train_set = (
            sample.filter(F.col("draw") <= int(keys_within_budget[-1]))
            .toArrow()
            .sort_by("draw")
        )
    return ByteNetwork.fit(
        *flatten_bytes(train_set["text"].combine_chunks()),
        train_set["quality"].to_numpy(),
        config,
    )


def quality_score(text: Column | str, network: ByteNetwork) -> Column:
    """Return the probability that a text is high quality, using all its bytes. Nulls are scored as empty text."""
    return map_texts(
        lambda texts: pa.array(network.probabilities(*flatten_bytes(texts))),
        text,
        "double",
    )


def filter_by_quality(
    documents: DataFrame, network: ByteNetwork, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, unchanged. Rows are scored independently."""
    return documents.filter(quality_score("text", network) >= threshold)
