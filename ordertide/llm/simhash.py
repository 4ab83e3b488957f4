"""Cluster near-duplicate documents by SimHash fingerprint, using an exact tiled Hamming search.

Fingerprints within Hamming distance r have popcounts that differ by at most r. The same bound holds
for the sum of their per-segment popcount differences. Distinct fingerprints are therefore grouped
into tiles with equal segment popcounts. Tile pairs whose popcounts differ by more than r are pruned,
and the rest are compared exhaustively with XOR and popcount. Larger corpora use more segments, which
prunes more pairs without affecting the result.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordertide.llm.arrays import map_texts
from ordertide.llm.components import connected_components
from ordertide.llm.corpus import document_key, select_documents, exclude_documents
from ordertide.operators.joins import lookup_join
from ordertide.sources.scratch import materialise

_SHINGLE_BATCH_SIZE = 32_768
_ROW_BATCH_SIZE = 64
_MAX_NEIGHBOURS = 300


def fingerprint(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """Return the SimHash as a long. A bit is set if over half of the shingles' XXH64 hashes set it.

    ASCII letters are lower-cased, and words are split on ASCII whitespace. Repeated shingles count
    once per occurrence. A text with too few words forms a single shingle. Null text and text with no
    words return 0.
    """

    def compute_simhash(text_bytes: bytes) -> int:
        words = text_bytes.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    return map_texts(
        lambda texts: pa.array(map(compute_simhash, texts.to_pylist()), pa.int64()),
        text,
        "long",
    )


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the cluster's smallest id) for each row.

    Clusters are connected components, with an edge between fingerprints within Hamming distance
    ``radius``. Rows with a null id are clustered like any other; a cluster containing only such rows
    has a null ``component_id``. Other columns are ignored.
    """
    clusters = _with_canonical_keys(documents, shingle_words, radius)
    return clusters.select(
        "document.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one unmodified row per cluster: the one with the smallest id, or any row if all ids are null."""
    clusters = _with_canonical_keys(documents, shingle_words, radius)
    key_counts = clusters.groupBy(
        "document", F.expr("document = keeper AS is_keeper")
    ).count()
    duplicate_keys = materialise(key_counts.filter("NOT is_keeper OR count > 1"))
    unique_documents = exclude_documents(documents, duplicate_keys)
    repeated_canonical_keys = duplicate_keys.filter("is_keeper")
    if repeated_canonical_keys.isEmpty():
        return unique_documents
    return unique_documents.union(
        select_documents(documents, repeated_canonical_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    radius: int,
    tile_rows: int = 2048,
    segments: int | None = None,
) -> DataFrame:
    """Return all pairs of the distinct ``fingerprint`` values within Hamming distance ``radius``.

    A *cell* holds the fingerprints with the same popcount in every segment. Cells with more than
    ``tile_rows`` rows are hash-partitioned into several tiles, and each tile pair is a unit of work.
    """
    segments = segments or _choose_segment_count(
        fingerprints.count(), radius, tile_rows
    )
    with_cells = fingerprints.select(
        "fingerprint", _cell_id(segments, radius).alias("cell")
    )
    tile_counts = materialise(
        with_cells.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    )
    tile_index = F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1)))
    tiles = materialise(
        lookup_join(with_cells, tile_counts.filter("tiles > 1"), ["cell"])
        .groupBy(F.struct("cell", tile_index.alias("number")).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    offsets = F.explode(F.lit(_neighbour_offsets(segments, radius)).cast("array<long>"))
    neighbour_cells = tiles.select("tile", offsets.alias("step")).selectExpr(
        "tile AS one", "tile.cell + step AS cell"
    )
    tile_pairs = neighbour_cells.join(
        tiles.selectExpr("tile AS other", "tile.cell"), "cell"
    ).filter("one <= other")
    with_members = tile_pairs.join(tiles.toDF("one", "ones"), "one").join(
        tiles.toDF("other", "others"), "other"
    )
    comparisons = with_members.selectExpr(
        "ones", "others", "one = other AS is_diagonal"
    )
    return comparisons.mapInArrow(
        partial(_compare_tiles, radius=radius), "one long, other long"
    )


def _with_canonical_keys(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the key of its cluster's canonical document."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialise(
        documents.select(document_key().alias("document"), fingerprint_col)
    )
    sort_key = F.struct(F.isnull("document.doc_id").alias("lacks_id"), "document")
    distinct_fingerprints = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("senior"))
    )
    roots = connected_components(
        find_hamming_pairs(distinct_fingerprints, radius)
    ).toDF("fingerprint", "root")
    components = roots.union(roots.select("root", "root").distinct())
    members = materialise(components.join(distinct_fingerprints, "fingerprint"))
    cluster_min_keys = materialise(
        members.groupBy("root").agg(F.min("senior").alias("eldest"))
    )
    clustered = members.select("fingerprint", "root").join(cluster_min_keys, "root")
    canonical_key = F.coalesce("eldest", "senior")["document"].alias("keeper")
    canonical_keys = materialise(
        distinct_fingerprints.join(clustered, "fingerprint", "left").select(
            "fingerprint", canonical_key
        )
    )
    return fingerprints.join(canonical_keys, "fingerprint")


def _segment_widths(segments: int) -> list[int]:
    return [(64 + i) // segments for i in range(segments)]


def _cell_radix(segments: int, radius: int) -> int:
    """Return the radix for packing popcounts into a cell id, such that no offset carries into another cell."""
    return max(*_segment_widths(segments), radius) + radius + 1


def _cell_id(segments: int, radius: int) -> Column:
    cell, shift = F.lit(0).cast("long"), 0
    for width in _segment_widths(segments):
        segment = F.shiftrightunsigned(F.shiftleft("fingerprint", shift), 64 - width)
        cell = cell * _cell_radix(segments, radius) + F.bit_count(segment)
        shift = shift + width
    return cell


def _neighbour_offsets(segments: int, radius: int) -> list[int]:
    """Return the id offsets from a cell to itself and to each higher-numbered cell within ``radius``."""
    radix, offsets = _cell_radix(segments, radius), [(0, radius)]
    for _ in range(segments):
        offsets = [
            (offset * radix + d, budget - abs(d))
            for offset, budget in offsets
            for d in range(-budget, budget + 1)
        ]
    return [offset for offset, _ in offsets if offset >= 0]


def _choose_segment_count(num_rows: int, radius: int, tile_rows: int) -> int:
    """Return the largest segment count at which a typical cell still fills a quarter of a tile."""
    for segments in range(2, 17):
        cell_fraction = math.prod(
            math.comb(2 * width, width) / 4**width
            for width in _segment_widths(segments)
        )
        if (
            num_rows * cell_fraction < tile_rows / 4
            or len(_neighbour_offsets(segments, radius)) > _MAX_NEIGHBOURS
        ):
            return segments - 1
    return 16


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = [np.empty((2, 0), np.uint64)]
        for left_tile, right_tile, is_diagonal in zip(*batch.columns):
            left_tile, right_tile = (
                tile.values.to_numpy().view(np.uint64)
                for tile in (left_tile, right_tile)
            )
            for start in range(0, len(left_tile), _ROW_BATCH_SIZE):
                chunk = left_tile[start : start + _ROW_BATCH_SIZE]
                match_indices = np.flatnonzero(
                    np.bitwise_count(chunk[:, None] ^ right_tile) <= radius
                )
                pairs = np.stack(
                    [
                        chunk[match_indices // len(right_tile)],
                        right_tile[match_indices % len(right_tile)],
                    ]
                )
                matches.append(
                    pairs[:, pairs[0] < pairs[1]] if is_diagonal.as_py() else pairs
                )
        left, right = np.hstack(matches).astype(np.int64)
        yield pa.record_batch({"one": left, "other": right})
