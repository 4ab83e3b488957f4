"""A log-structured index of sparse suffix arrays for finding candidate long repeats.

Each *window* of ``min_bytes`` bytes selects one of its suffixes based only on content (its minimizer;
Roberts et al., 2004), so identical windows select suffixes with the same prefix. Only these suffixes
are indexed, about one per ``min_bytes / 2`` bytes. Suffixes are sorted by a fixed-length prefix, the
``head`` column. A suffix's *context* is the text covered by all the windows that selected it.

Each batch of documents gets its own suffix array, which is sort-merge joined with every level on the
prefix. Levels hold 1, 2, 4, ... batches, and equal-sized levels are merged like carries in a binary
counter (Bentley and Saxe, 1980), so each suffix is rewritten a logarithmic number of times. All
arrays share the same bucketing and sort order, so neither joins nor merges shuffle a level. An array
stores one suffix per prefix and records the rest as matches, so frequent text causes no bucket skew.
"""

import json
import uuid
from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ordertide.llm.arrays import binary_array, flatten_bytes, slice_by_bytes, to_utf8
from ordertide.llm.corpus import document_key
from ordertide.sources.files import ManifestLog, get_qualified_uri
from ordertide.sources.scratch import materialise, scratch_scope

# A context spans `size` bytes from `start`, and `lead` is the suffix's offset within it. Consecutive
# identical contexts, as in periodic text, collapse into one row whose `reach` covers them all.
_SUFFIX_COLUMNS = {
    "head": "binary",
    "document": "struct<doc_id: long, text_hash: long>",
    "start": "int",
    "size": "int",
    "reach": "int",
    "lead": "int",
    "digest": "binary",
}
SUFFIX_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _SUFFIX_COLUMNS.items()
)

_WINDOW_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(min_bytes: int) -> int:
    return min(48, (min_bytes + 1) // 2)


def select_minimizer_suffixes(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Return the minimizer suffixes of each ``text``. Texts shorter than one window produce no rows."""
    texts = documents.select(
        document_key().alias("document"), to_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        partial(_extract_suffixes, min_bytes=min_bytes), SUFFIX_SCHEMA
    )


class SuffixIndex:
    """A suffix index stored in a shared folder. Reopening it resumes from the last committed batch.

    ``buckets`` is fixed by the first batch and defaults to the session's shuffle partition count.
    Levels superseded by a merge are not deleted. Only one process may add batches at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = 400,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.min_bytes = min_bytes
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._manifests = ManifestLog(spark, f"{folder}/commits")
        initial_state = {
            "min_bytes": min_bytes,
            "buckets": buckets,
            "levels": [],
            "matches": [],
        }
        self._state = self._manifests.latest() or initial_state
        if self._state["min_bytes"] != min_bytes:
            raise ValueError(
                f"{folder} indexes repeats of {self._state['min_bytes']} bytes, not {min_bytes}"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest level first."""
        return [size for size, _ in self._state["levels"]]

    def add(self, documents: DataFrame) -> None:
        """Index a batch. Documents that are already indexed do not count as repeats of themselves."""
        with scratch_scope(self.spark):
            self.add_suffixes(
                materialise(select_minimizer_suffixes(documents, self.min_bytes))
            )

    def add_suffixes(self, suffixes: DataFrame) -> None:
        """Index a batch from the output of ``select_minimizer_suffixes``. The input is read twice."""
        levels = list(self._state["levels"])
        level_size = 1
        level_name = self._write_array(self._sorted_batch(suffixes))
        matches_dir = self._merge_scan(suffixes, self._read_array(level_name))
        while levels and levels[-1][0] == level_size:
            older = self._read_array(levels.pop()[1])
            newer = self._read_array(level_name)
            level_size = 2 * level_size
            level_name = self._write_array(_merge_suffix_arrays(older, newer))
        new_state = self._state | {
            "levels": [*levels, [level_size, level_name]],
            "matches": [*self._state["matches"], matches_dir],
        }
        self._manifests.publish(len(new_state["matches"]), new_state)
        self._state = new_state

    def matches(self) -> DataFrame:
        """Return every suffix that shares its prefix with another. The result may contain duplicates."""
        if not self._state["matches"]:
            return self.spark.createDataFrame([], SUFFIX_SCHEMA)
        paths = [f"{self.folder}/{name}" for name in self._state["matches"]]
        return self.spark.read.schema(SUFFIX_SCHEMA).parquet(*paths)

    def _sorted_batch(self, suffixes: DataFrame) -> DataFrame:
        is_shared = F.expr("count(*) > 1 OR bool_or(reach > size) AS is_shared")
        first_suffix = F.min(F.struct(*suffixes.columns[1:])).alias("first")
        by_prefix = suffixes.groupBy("head").agg(first_suffix, is_shared)
        return by_prefix.select("head", "first.*", "is_shared").repartition(
            self._state["buckets"], "head"
        )

    def _merge_scan(self, suffixes: DataFrame, suffix_array: DataFrame) -> str:
        """Write both sides of every match within the batch or between the batch and existing levels."""
        prefixes = suffix_array.select("head").hint("merge")
        level_matches = [
            self._read_array(name).join(prefixes, "head", "left_semi")
            for _, name in self._state["levels"]
        ]
        # Materialising drops the bucketing, so Spark can split skewed prefixes in the next join.
        matched = materialise(
            reduce(
                DataFrame.union, level_matches, suffix_array.filter("is_shared")
            ).hint("rebalance")
        )
        all_matches = suffixes.join(matched, "head", "left_semi").union(
            matched.drop("is_shared")
        )
        name = f"matches-{uuid.uuid4().hex}"
        all_matches.write.parquet(f"{self.folder}/{name}")
        return name

    def _write_array(self, suffix_array: DataFrame) -> str:
        name = f"level_{uuid.uuid4().hex}"
        writer = suffix_array.write.bucketBy(self._state["buckets"], "head").sortBy(
            "head"
        )
        writer = writer.option("parquet.enable.dictionary", False)
        writer.saveAsTable(name, "parquet", path=self._location(name))
        self.spark.sql(f"DROP TABLE {name}")
        return name

    def _read_array(self, name: str) -> DataFrame:
        """Read a level via a short-lived table, since Spark only gets bucketing metadata from its catalog."""
        table = f"level_{uuid.uuid4().hex}"
        location = json.dumps(self._location(name))
        self.spark.sql(
            f"CREATE TABLE {table} ({SUFFIX_SCHEMA}, is_shared boolean) USING parquet CLUSTERED BY (head) "
            f"SORTED BY (head) INTO {self._state['buckets']} BUCKETS LOCATION {location}"
        )
        suffix_array = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return suffix_array

    def _location(self, name: str) -> str:
        return unquote(get_qualified_uri(self.spark, f"{self.folder}/{name}"))


def _merge_suffix_arrays(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two suffix arrays bucket by bucket, keeping the older suffix when both contain a prefix."""
    older, newer = (df.select("head", F.struct("*")) for df in (older, newer))
    joined = older.toDF("head", "older").join(
        newer.toDF("head", "newer").hint("merge"), "head", "full"
    )
    return joined.select(F.coalesce("older", "newer").alias("suffix")).select(
        "suffix.*"
    )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    prefix_len = prefix_length(min_bytes)
    for batch in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], 1 << 20)
    ):
        data, offsets = flatten_bytes(batch["text"])
        if np.diff(offsets).max() < min_bytes:
            continue
        change_points, minimizers = _find_minimizers(data, min_bytes)
        # Drop windows that cross a document boundary.
        starts = np.union1d(change_points, offsets[offsets < len(data)])
        row_ids = np.searchsorted(offsets, starts, side="right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(data)) - 1 + min_bytes, offsets[row_ids + 1]
        )
        row_ids, starts, stops = (
            values[stops - starts >= min_bytes] for values in (row_ids, starts, stops)
        )

        view = memoryview(data)
        digests = np.fromiter(
            (xxh3_128_digest(view[a:b]) for a, b in zip(starts, stops)),
            "S16",
            len(row_ids),
        )
        run_indices = np.flatnonzero(
            np.append(
                True, (digests[1:] != digests[:-1]) | (row_ids[1:] != row_ids[:-1])
            )
        )
        run_stops = stops[np.append(run_indices[1:], len(row_ids)) - 1]
        row_ids, starts, stops, digests = (
            values[run_indices] for values in (row_ids, starts, stops, digests)
        )
        suffix_starts = minimizers[
            np.searchsorted(change_points, starts, side="right") - 1
        ]
        prefixes = sliding_window_view(data, prefix_len)[suffix_starts]
        item_offsets = np.arange(len(row_ids) + 1)
        int_columns = [
            starts - offsets[row_ids],
            stops - starts,
            run_stops - starts,
            suffix_starts - starts,
        ]
        columns = [
            binary_array(prefixes.ravel(), prefix_len * item_offsets).cast(pa.binary()),
            batch["document"].take(row_ids),
            *(values.astype(np.int32) for values in int_columns),
            binary_array(digests, item_offsets).cast(pa.binary()),
        ]
        yield pa.record_batch(columns, list(_SUFFIX_COLUMNS))


def _find_minimizers(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the minimizer changes, and the new minimizer position at each.

    Among the suffixes whose prefix fits in a window, the minimizer is the one whose leading bytes
    have the smallest hash. Ties go to the leftmost suffix.
    """
    prefix_len = prefix_length(min_bytes)
    num_candidates = min_bytes - prefix_len + 1
    prefix_mask = np.uint64((1 << 8 * min(prefix_len, 8)) - 1)
    padded = np.append(data, np.zeros(8, np.uint8))
    num_windows = len(data) - min_bytes + 1
    change_points = []
    minimizers = []
    prev_minimizer = -1
    for start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        num_keys = min(_WINDOW_BATCH_SIZE, num_windows - start) + num_candidates - 1
        keys = (
            np.ndarray(num_keys, "<u8", padded, start, (1,)) & prefix_mask
        ) * _HASH_MULTIPLIER
        # Pack the position into the low 32 bits, so the minimum key gives the argmin and breaks ties.
        keys.view("<u4")[::2] = np.arange(start, start + num_keys, dtype=np.uint32)
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        min_positions = keys.view("<i4")[::2]
        change_indices = np.flatnonzero(
            np.append(
                min_positions[0] != prev_minimizer,
                min_positions[1:] != min_positions[:-1],
            )
        )
        change_points.append(start + change_indices)
        minimizers.append(min_positions[change_indices])
        prev_minimizer = min_positions[-1]
    return np.concatenate(change_points), np.concatenate(minimizers)
