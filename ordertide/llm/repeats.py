"""Remove every passage that occurs more than once in a corpus, using exact byte-level matching.

The suffix index finds candidate suffixes that share a prefix (``head``). This module compares their
contexts to determine which windows actually repeat. Identical contexts are detected by aggregating
on their 128-bit digests, so exact duplicates need no byte comparison, however many there are.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.arrays import lengths_to_offsets, slice_by_bytes, to_utf8
from ordertide.llm.corpus import document_key, shuffles_freed
from ordertide.llm.suffix_index import (
    SUFFIX_SCHEMA,
    SuffixIndex,
    select_minimizer_suffixes,
    prefix_length,
)
from ordertide.sources.scratch import materialise, create_scratch_folder, scratch_scope

_SPAN_SCHEMA = "document struct<doc_id: long, text_hash: long>, start int, stop int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: int, stop: int>>, kept binary"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
_CONTEXT_BATCH_SIZE = 2048
_NUM_BANDS = 4


def remove_repeats(
    documents: DataFrame, min_bytes: int = 400, batches: int = 4, group_rows: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere.

    Repeats within a text count, including overlapping ones, and all occurrences are removed.
    Documents are hash-partitioned into ``batches`` to build a new index; the batch count does not
    affect the result. See ``remove_spans`` for the output columns. Null text is treated as empty.
    Rows with the same ``doc_id`` and ``text`` are one document, and each row gets its result. All
    other rows are distinct documents, even if their ids are equal or null.
    """
    spark = documents.sparkSession
    matches_path = f"{create_scratch_folder(spark)}/matches"
    with shuffles_freed(spark):
        with scratch_scope(spark):
            scratch_dir = create_scratch_folder(spark)
            batched_suffixes = select_minimizer_suffixes(
                documents, min_bytes
            ).withColumn("batch", F.pmod(F.hash("document"), F.lit(batches)))
            batched_suffixes.write.parquet(
                f"{scratch_dir}/suffixes", partitionBy="batch"
            )
            suffixes = spark.read.schema(batched_suffixes.schema).parquet(
                f"{scratch_dir}/suffixes"
            )
            index = SuffixIndex(spark, f"{scratch_dir}/index", min_bytes)
            for batch_id in range(batches):
                index.add_suffixes(
                    suffixes.filter(F.col("batch") == batch_id).drop("batch")
                )
            index.matches().write.parquet(matches_path)
        spans = find_repeated_spans(
            documents,
            spark.read.schema(SUFFIX_SCHEMA).parquet(matches_path),
            min_bytes,
            group_rows,
        )
    return remove_spans(documents, spans)


def find_repeated_spans(
    documents: DataFrame,
    matches: DataFrame,
    min_bytes: int = 400,
    group_rows: int = 1024,
) -> DataFrame:
    """Return byte ranges (``document``, ``start``, ``stop``) that cover exactly the repeated windows.

    ``matches`` comes from a ``SuffixIndex``, and ``documents`` must contain every indexed document.
    Up to ``group_rows`` distinct contexts with the same prefix are compared in one task. Larger
    groups are split on progressively longer substrings, which does not affect the result.
    """
    spans, candidates = _split_duplicates_and_candidates(
        matches.withColumn("head", F.xxhash64("head"))
    )
    contexts = materialise(_with_context_bytes(candidates, documents))
    windows_per_band = min_bytes - prefix_length(min_bytes) + 1
    while True:
        is_oversized = (F.col("rivals") > group_rows) & F.lit(windows_per_band > 1)
        members = F.collect_list(F.struct("*")).alias("members")
        groups = contexts.filter(~is_oversized).groupBy("head").agg(members)
        spans = spans.union(
            groups.mapInArrow(
                partial(_compare_groups, min_bytes=min_bytes), _SPAN_SCHEMA
            )
        )
        if contexts.filter(is_oversized).isEmpty():
            return spans
        windows_per_band = math.ceil(windows_per_band / _NUM_BANDS)
        bands = materialise(
            _split_into_bands(
                contexts.filter(is_oversized), windows_per_band, min_bytes
            )
        )
        duplicate_spans, candidates = _split_duplicates_and_candidates(bands, "context")
        spans = spans.union(duplicate_spans)
        contexts = materialise(candidates)


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the merged ``removed`` byte ranges and the ``kept`` bytes per row.

    ``kept`` is binary because a span may split a multi-byte character. Other columns are ignored.
    """
    spans_by_document = spans.groupBy("document").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    texts = documents.select(
        document_key().alias("document"), to_utf8("text").alias("text")
    )
    texts_with_spans = texts.join(
        spans_by_document.hint("shuffle_hash"), "document", "left"
    )
    return texts_with_spans.select("document.doc_id", "text", "spans").mapInArrow(
        _remove_spans_from_batches, _RESULT_SCHEMA
    )


def _split_duplicates_and_candidates(
    matches: DataFrame, *carry: str
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact-duplicate contexts, and the distinct contexts left to compare."""
    location = F.struct("document", "start", "size", "lead", *carry)
    is_duplicate = (F.min(location) != F.max(location)) | F.bool_or(
        F.col("reach") > F.col("size")
    )
    distinct_contexts = materialise(
        matches.groupBy("head", "digest")
        .agg(F.min(location).alias("place"), is_duplicate.alias("is_copied"))
        .select("head", "digest", "is_copied", "place.*")
    )
    duplicates = matches.join(
        distinct_contexts.filter("is_copied").select("digest"), "digest", "left_semi"
    )
    prefix_stats = distinct_contexts.groupBy("head").agg(
        F.count("*").alias("rivals"), F.bool_and("is_copied").alias("done")
    )
    unresolved_prefixes = materialise(
        prefix_stats.filter("rivals > 1 AND NOT done").drop("done")
    )
    spans = duplicates.selectExpr("document", "start", "start + reach AS stop")
    return spans, distinct_contexts.drop("digest").join(unresolved_prefixes, "head")


def _with_context_bytes(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the ``context`` column. Lookups are grouped by document so each text is joined only once."""
    request = F.struct(*(name for name in candidates.columns if name != "document"))
    requests = candidates.groupBy("document").agg(
        F.collect_list(request).alias("requests")
    )
    texts = documents.select(
        document_key().alias("document"), to_utf8("text").alias("text")
    )
    with_context = F.transform(
        "requests",
        lambda req: req.withField(
            "context", F.substring("text", req["start"] + 1, req["size"])
        ),
    )
    joined = texts.join(requests.hint("shuffle_hash"), "document").select(
        "document", with_context.alias("requests")
    )
    return joined.dropDuplicates(["document"]).select("document", F.inline("requests"))


def _split_into_bands(contexts: DataFrame, band_size: int, min_bytes: int) -> DataFrame:
    """Split contexts into bands of ``band_size`` windows, by each window's offset from its suffix.

    All windows in a band share a substring around the prefix, which is hashed into the new ``head``
    grouping key. Identical windows have the same offset and substring, so they stay in one group.
    """
    min_offset_sql = f"(lead - size + {min_bytes})"
    band_ids = F.expr(
        f"sequence(int({min_offset_sql} DIV {band_size}), int(lead DIV {band_size}))"
    )
    bands = contexts.withColumn("band", F.explode(band_ids)).selectExpr(
        "*",
        f"greatest({min_offset_sql}, band * {band_size}) AS near",
        f"least(lead, (band + 1) * {band_size} - 1) AS far",
    )
    band_contexts = bands.selectExpr(
        f"xxhash64(head, band, substring(context, lead - band * {band_size} + 1, {min_bytes - band_size + 1}))",
        "document",
        "start + lead - far",
        f"far - near + {min_bytes}",
        "far",
        f"substring(context, lead - far + 1, far - near + {min_bytes})",
    ).toDF("head", "document", "start", "size", "lead", "context")
    return band_contexts.withColumns(
        {"reach": F.col("size"), "digest": F.unhex(F.md5("context"))}
    )


def _compare_groups(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        split_indices = np.searchsorted(
            offsets, np.arange(0, offsets[-1], _CONTEXT_BATCH_SIZE)
        )
        for start, stop in pairwise(np.unique([*offsets[split_indices], offsets[-1]])):
            yield _compare_contexts(members[start:stop], min_bytes)


def _compare_contexts(members: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return the span from each context's first repeated window to its last.

    Two windows that start the same number of bytes before their suffixes are equal if they match
    both forwards from the suffix start and backwards from the prefix end. Sorting places texts with
    a common prefix in one contiguous run, so a window repeats if another window has the same pair
    of forward and backward run ids.
    """
    prefix_len = prefix_length(min_bytes)
    suffix_offsets = members["lead"].to_numpy()
    contexts = list(zip(members["context"].to_pylist(), suffix_offsets.tolist()))
    lookbacks = np.arange(min_bytes - prefix_len + 1)
    forward_ids = _runs(
        [text[offset:] for text, offset in contexts], min_bytes - lookbacks
    )
    backward_ids = _runs(
        [text[: offset + prefix_len][::-1] for text, offset in contexts],
        prefix_len + lookbacks,
    )
    id_bits = len(suffix_offsets).bit_length()
    sorted_keys = np.sort(
        (forward_ids << id_bits | backward_ids) << id_bits
        | np.arange(len(suffix_offsets)),
        axis=1,
    )
    ties = np.pad(
        sorted_keys[:, 1:] >> id_bits == sorted_keys[:, :-1] >> id_bits,
        [(0, 0), (1, 1)],
    )
    is_repeated = np.empty(sorted_keys.shape, bool)
    np.put_along_axis(
        is_repeated,
        sorted_keys & (1 << id_bits) - 1,
        ties[:, 1:] | ties[:, :-1],
        axis=1,
    )

    suffix_starts = members["start"].to_numpy() + suffix_offsets
    spans = {
        "document": members["document"],
        "start": (
            suffix_starts - lookbacks[::-1][is_repeated[::-1].argmax(axis=0)]
        ).astype(np.int32),
        "stop": (suffix_starts - is_repeated.argmax(axis=0) + min_bytes).astype(
            np.int32
        ),
    }
    return pa.record_batch(spans).filter(is_repeated.any(axis=0))


def _runs(texts: list[bytes], prefix_lengths: np.ndarray) -> np.ndarray:
    """Return a run id per prefix length and text. Texts with a common prefix of that length share an id."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    width = prefix_lengths.max() + 1
    text_lengths = np.array([len(texts[i]) for i in order])
    padded = (
        np.array([texts[i] for i in order], f"S{width}")
        .view(np.uint8)
        .reshape(-1, width)
    )
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcp = np.append(
        0,
        np.minimum.reduce(
            [mismatches.argmax(axis=1), text_lengths[1:], text_lengths[:-1]]
        ),
    )
    return np.cumsum(lcp < prefix_lengths[:, None], axis=1).take(
        np.argsort(order), axis=1
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        texts = batch["text"].to_pylist()
        removed_spans = []
        kept_bytes = []
        for text, spans in zip(texts, batch["spans"].to_pylist()):
            merged = []
            for start, stop in sorted(
                (span["start"], span["stop"]) for span in spans or ()
            ):
                if merged and start <= merged[-1][1]:
                    merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
                else:
                    merged.append((start, stop))
            removed_spans.append(merged)
            gaps = pairwise([(0, 0), *merged, (len(text), len(text))])
            kept_bytes.append(
                b"".join(
                    text[prev_span[1] : next_span[0]] for prev_span, next_span in gaps
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed_spans, _SPAN_LIST_TYPE),
                "kept": pa.array(kept_bytes, pa.binary()),
            }
        )
