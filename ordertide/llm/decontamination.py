"""Detect benchmark contamination in training documents, tolerating word substitutions.

A *spaced seed* hashes the words at the 1 positions of a fixed mask and ignores the 0 positions.
Document seeds are joined to benchmark seeds, and each hit is verified by comparing its context word
by word. The masks are validated so that every overlap produces a hit. A size-capped Bloom filter
drops nearly all non-matching seeds map-side, so uncontaminated text is not shuffled.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ordertide.llm.arrays import (
    CachedWordEncoder,
    list_array,
    lengths_to_offsets,
    slice_by_bytes,
    to_utf8,
)
from ordertide.llm.corpus import broadcast_if_small, document_key, exclude_documents
from ordertide.sources.scratch import materialise

# Han, Hiragana and Katakana are written without spaces, so each character counts as a word.
WORD_PATTERN = r"(?V1)[[\p{L}\p{M}\p{N}]--[\p{Han}\p{Hiragana}\p{Katakana}]]+|[\p{Han}\p{Hiragana}\p{Katakana}]"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_BLOOM_WORDS = 1 << 22
_BLOOM_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Positions past the end of a text count as mismatches. A benchmark item too short to meet the
    threshold must match in full. An item shorter than the masks never matches, because such short
    phrases are too common to indicate contamination.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110011", "11010111")

    def __post_init__(self) -> None:
        if self.reach + self.window > 62:
            raise ValueError(
                "The words around a seed must fit the bits of a long; choose longer masks"
            )
        placements = [
            {shift + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(substituted) for positions in placements):
                raise ValueError(
                    f"No mask would hit an overlap whose words {substituted} are substituted"
                )

    @property
    def reach(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per ``document`` key whose ``text`` overlaps the ``text`` of a benchmark item.

    ``item_id`` is the smallest matching item id. ``first_word`` and ``end_word`` (exclusive) span
    all overlaps in the document, and ``matched_words`` is the number of matching words in the best
    one. Words are runs of letters and digits, compared case-insensitively. Null texts have no words.
    """
    seeds = _extract_seeds(
        benchmark, F.col("item_id").cast("long"), "long", config, padding=1
    )
    min_matches = F.least("n_words", F.lit(config.window - config.substitutions)).alias(
        "needed"
    )
    # Deduplicate passages shared by several items, such as a prompt, so they do not fan out the join.
    benchmark_seeds = materialise(
        seeds.groupBy("seed", F.col("around").alias("expected"), min_matches).agg(
            F.min("owner").alias("item_id")
        )
    )
    num_seeds = benchmark_seeds.count()
    context_width = config.reach + config.window
    bloom = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds, num_seeds)
    )
    hits = _extract_seeds(
        documents,
        document_key(),
        "struct<doc_id: long, text_hash: long>",
        config,
        0,
        bloom,
    )
    candidates = hits.join(
        broadcast_if_small(benchmark_seeds, num_seeds * 8 * (context_width + 8)), "seed"
    )

    match_bits_sql = " + ".join(
        f"IF(around[{i}] = expected[{i}], {1 << i}L, 0L)" for i in range(context_width)
    )
    window_bits = [
        F.expr(f"equal & {(1 << config.window) - 1 << shift}L")
        for shift in range(config.reach + 1)
    ]
    matching_windows = [
        F.when(F.bit_count(bits) >= F.col("needed"), bits).otherwise(0)
        for bits in window_bits
    ]
    scored = candidates.withColumn("equal", F.expr(match_bits_sql)).withColumns(
        {
            "covered": reduce(Column.bitwiseOR, matching_windows),
            "matched": F.greatest(F.lit(0), *map(F.bit_count, window_bits)),
            "origin": F.col("position") - config.reach,
        }
    )
    return (
        scored.filter("matched >= needed")
        .groupBy(F.col("owner").alias("document"))
        .agg(
            F.min("item_id").alias("item_id"),
            F.min(F.expr("origin + bit_count((covered & -covered) - 1)")).alias(
                "first_word"
            ),
            F.max(F.expr("origin + length(bin(covered))")).alias("end_word"),
            F.max("matched").alias("matched_words"),
        )
    )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the ``find_contamination`` match columns for every row.

    The match columns are null for uncontaminated rows. Rows with the same id, including a null id,
    all get the match with the smallest ``item_id``.
    """
    matches = find_contamination(documents, benchmark, config)
    first_match = F.min(F.struct(*matches.columns[1:])).alias("leak")
    matches_by_id = materialise(
        matches.groupBy(F.col("document.doc_id").alias("leaked_id")).agg(first_match)
    )
    joined = documents.select("doc_id").join(
        matches_by_id, F.expr("doc_id <=> leaked_id"), "left"
    )
    return joined.select("doc_id", F.isnotnull("leak").alias("contaminated"), "leak.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows whose own text overlaps a benchmark item, leaving the other rows unchanged."""
    return exclude_documents(
        documents, find_contamination(documents, benchmark, config)
    )


def _extract_seeds(
    df: DataFrame,
    key_col: Column,
    kind: str,
    config: OverlapConfig,
    padding: int,
    bloom: Broadcast | None = None,
) -> DataFrame:
    """Return each seed that passes the optional Bloom filter, with the hashes of its context words.

    ``kind`` is the SQL type of ``key_col``. Context positions outside the text are set to ``padding``.
    """
    encoder = CachedWordEncoder(_hash_words, pa.uint64())
    context_offsets = np.arange(-config.reach, config.window)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_bytes = 4 << 20 if bloom else 256 << 10
        for batch in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], chunk_bytes)
        ):
            word_hashes, offsets = encoder(batch["text"])
            for mask in (
                mask for mask in config.masks if len(mask) <= len(word_hashes)
            ):
                seeds = np.full(
                    len(word_hashes) - len(mask) + 1, int(mask, 2), np.uint64
                )
                for i in (i for i, bit in enumerate(mask) if bit == "1"):
                    seeds *= _HASH_MULTIPLIER
                    seeds += word_hashes[i : i + len(seeds)]
                starts = (
                    _probe_bloom_filter(bloom.value, seeds)
                    if bloom
                    else np.arange(len(seeds))
                )
                row_idx = offsets.searchsorted(starts, side="right") - 1
                fits_in_row = starts + len(mask) <= offsets[row_idx + 1]
                starts = starts[fits_in_row]
                row_idx = row_idx[fits_in_row]
                positions = starts[:, None] + context_offsets
                in_text = (positions >= offsets[row_idx, None]) & (
                    positions < offsets[row_idx + 1, None]
                )
                context = np.where(
                    in_text, word_hashes.take(positions, mode="clip"), padding
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "owner": batch["owner"].take(row_idx),
                        "n_words": np.diff(offsets)[row_idx],
                        "position": starts - offsets[row_idx],
                        "seed": seeds[starts].astype(np.int64),
                        "around": list_array(
                            context.ravel(),
                            len(context_offsets) * np.arange(len(row_idx) + 1),
                        ),
                    }
                )

    schema = f"owner {kind}, n_words long, position long, seed long, around array<long>"
    return df.select(key_col.alias("owner"), to_utf8("text").alias("text")).mapInArrow(
        extract, schema
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    tokenize = regex.compile(WORD_PATTERN).findall
    decoded = (text.decode(errors="replace") for text in texts.to_pylist())
    words = [
        tokenize(unicodedata.normalize("NFKC", text).casefold()) for text in decoded
    ]
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, chain.from_iterable(words))), np.uint64
    )
    return list_array(hashes, lengths_to_offsets(list(map(len, words))))


def _build_bloom_filter(benchmark_seeds: DataFrame, num_seeds: int) -> np.ndarray:
    """Build a blocked Bloom filter of at most 32 MiB.

    A seed's low bits select a 64-bit block, and its high bits select four bits within that block.
    """
    blocks = np.zeros(min(_MAX_BLOOM_WORDS, 2 << num_seeds.bit_length()), np.int64)
    bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    populated = (
        benchmark_seeds.groupBy(F.expr(f"seed & {len(blocks) - 1}"))
        .agg(F.bit_or(F.expr(bits_sql)))
        .toArrow()
    )
    blocks[populated[0].to_numpy()] = populated[1].to_numpy()
    return blocks.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    indices = np.arange(len(seeds))
    blocks = bloom.take(seeds.view(np.int64) & len(bloom) - 1)
    for shift in _BLOOM_SHIFTS:
        passed = np.flatnonzero(blocks >> (seeds >> shift & 63) & 1 != 0)
        indices = indices[passed]
        blocks = blocks[passed]
        seeds = seeds[passed]
    return indices
