"""Store a corpus as one sequence of token ids, in shards that can be queried without decoding.

Each shard is a single-row, Zstandard-compressed Parquet file containing a wavelet matrix and the ids
and lengths of its documents. Spark's writer commits the files, so task retries leave no orphan shards.
Each task writes consecutive shards, a *part*; the small ``parts`` table stores each part's start offset.
"""

import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordertide.llm.arrays import (
    SLICE_BYTES,
    CachedWordEncoder,
    binary_array,
    flatten_bytes,
    flatten_values,
    list_array,
    lengths_to_offsets,
    slice_by_bytes,
    to_utf8,
    word_start_mask,
)
from ordertide.llm.bpe import byte_characters, is_plain_added_token
from ordertide.llm.corpus import broadcast_if_small
from ordertide.llm.wavelet import BUFFERS, WaveletMatrix
from ordertide.operators.running import sum_measure, with_running_measures
from ordertide.operators.skew import with_range_bucket
from ordertide.sources.scratch import materialise

_SHARD_SCHEMA = (
    "part int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "alphabet binary, planes binary, directory binary"
)
_PART_BYTES = 24
_WORDS_PER_CALL = 256
_POSITIONS_PER_RANGE = 1 << 20


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file. ``start`` is its first token's position; ``offsets`` are relative to it."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def from_row(cls, table: pa.Table | pa.RecordBatch, row_index: int = 0) -> "Shard":
        record = {name: table[name][row_index] for name in table.column_names}
        buffers = (record[name].as_buffer() for name in BUFFERS)
        matrix = WaveletMatrix.from_buffers(record["n_tokens"].as_py(), *buffers)
        offsets = lengths_to_offsets(record["doc_tokens"].values.to_numpy())
        return cls(record["start"].as_py(), record["doc_ids"].values, offsets, matrix)


@dataclass(frozen=True)
class TokenShards:
    """A directory of token shards. Positions are zero-based token offsets into the whole corpus."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer_path: str,
        eos_id: int = 0,
        shard_tokens: int = 8 << 20,
    ) -> "TokenShards":
        """Tokenize each full ``text`` with a ``tokenizers`` file, append ``eos_id``, and write to a new folder.

        Documents are sorted by ``doc_id`` (nulls first), then by text, and are not deduplicated. Null
        text is treated as empty. Documents are never split: a shard ends with the document that brings
        it to at least ``shard_tokens`` tokens. Larger shards produce fewer files but need more memory.
        """
        encode = _make_library_encoder(
            documents.sparkSession, Path(tokenizer_path).read_text(encoding="utf-8")
        )

        def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, offsets = encode(_as_valid_utf8(batch["text"]))
            ids_with_eos = list_array(
                np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
            )
            return pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids_with_eos}
            )

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = 0
            chunks = (
                batch[rows]
                for batch in batches
                for rows in slice_by_bytes(batch["text"])
            )
            for batch in _batch_into_shards(map(encode_batch, chunks), shard_tokens):
                ids, offsets = flatten_values(batch["token_ids"])
                matrix = WaveletMatrix.of(ids)
                yield pa.record_batch(
                    {
                        "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                        "start": [start],
                        "n_tokens": [matrix.length],
                        "doc_ids": list_array(
                            batch["doc_id"], np.array([0, len(batch)])
                        ),
                        "doc_tokens": [np.diff(offsets)],
                        **{name: [data] for name, data in matrix.buffers().items()},
                    }
                )
                start += matrix.length

        # Compute range boundaries from doc_id alone; Spark's range partitioning would read all texts twice.
        num_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        texts = documents.select(
            F.col("doc_id").cast("long"), to_utf8("text").alias("text")
        )
        bucketed = with_range_bucket(
            texts, ["doc_id"], num_partitions, "range"
        ).repartitionById(num_partitions, "range")
        ordered = bucketed.drop("range").sortWithinPartitions("doc_id", "text")
        options = {
            "maxRecordsPerFile": 1,
            "parquet.enable.dictionary": False,
            "compression": "zstd",
        }
        ordered.mapInArrow(build_shards, _SHARD_SCHEMA).write.options(
            **options
        ).parquet(f"{folder}/shards")
        shards = cls(documents.sparkSession, folder)
        sizes = shards._files().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        parts = with_running_measures(
            materialise(sizes),
            [],
            ["part"],
            {"part_start": sum_measure(F.col("n_tokens"))},
        )
        parts.write.parquet(f"{folder}/parts")
        return shards

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``, including the EOS token.

        ``token_ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
        """

        def unpack_shard(shard: Shard) -> dict:
            ids = shard.matrix.unpack().astype("<i4")
            offsets = shard.offsets
            token_ids = (
                binary_array(ids, offsets).cast(pa.binary())
                if packed
                else list_array(ids, offsets)
            )
            span_columns = {
                "start": shard.start + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            return {"doc_id": shard.doc_ids, **span_columns, "token_ids": token_ids}

        ids_type = "binary" if packed else "array<int>"
        return self._per_shard(
            unpack_shard,
            f"doc_id long, start long, n_tokens long, token_ids {ids_type}",
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each distinct ``token_id``. The result is empty if there are no shards."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_in_shard(shard: Shard) -> dict:
            return {
                "token_id": unique_ids,
                "occurrences": shard.matrix.count(unique_ids),
            }

        counts = self._per_shard(count_in_shard, "token_id long, occurrences long")
        return counts.groupBy("token_id").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` in that document."""

        def locate_in_shard(shard: Shard) -> dict:
            positions = shard.matrix.locate(token_id)
            doc_indices = shard.offsets.searchsorted(positions, side="right") - 1
            doc_columns = {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
            }
            return {"position": shard.start + positions, **doc_columns}

        return self._per_shard(
            locate_in_shard, "position long, doc_id long, offset long"
        )

    def access(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, dropping out-of-range positions."""

        def lookup_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, row_index in (
                (batch, row_index)
                for batch in batches
                for row_index in range(len(batch))
            ):
                shard = Shard.from_row(batch, row_index)
                requested = batch["wanted"][row_index].values.to_numpy()
                requested = requested[
                    (requested >= shard.start)
                    & (requested < shard.start + shard.matrix.length)
                ]
                ids = shard.matrix.access(requested - shard.start)
                yield pa.record_batch({"position": requested, "token_id": ids})

        range_size = _POSITIONS_PER_RANGE
        requests = positions.groupBy(F.expr(f"position DIV {range_size} AS range")).agg(
            F.collect_set(F.col("position").cast("long")).alias("wanted")
        )
        ranges = F.expr(
            f"explode(sequence(start DIV {range_size}, (start + n_tokens - 1) DIV {range_size}))"
        )
        shard_requests = (
            self._shards().withColumn("range", ranges).join(requests, "range")
        )
        return shard_requests.mapInArrow(lookup_tokens, "position long, token_id long")

    def _files(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _shards(self) -> DataFrame:
        parts = self.spark.read.parquet(f"{self.folder}/parts").select(
            "part", "part_start"
        )
        joined = self._files().join(
            broadcast_if_small(parts, _PART_BYTES * parts.count()), "part"
        )
        return joined.withColumn("start", F.col("part_start") + F.col("start"))

    def _per_shard(self, func: Callable[[Shard], dict], schema: str) -> DataFrame:
        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    result = pa.table(func(Shard.from_row(batch, row_index)))
                    yield from result.to_batches(
                        1 + len(result) * SLICE_BYTES // (result.nbytes + SLICE_BYTES)
                    )

        return self._shards().mapInArrow(map_batches, schema)


def _batch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup encoded documents into one batch per shard, regardless of input batch boundaries."""
    pending, remaining = [], shard_tokens
    for batch in batches:
        while len(batch):
            end_offsets = batch["token_ids"].value_lengths().to_numpy().cumsum()
            num_docs = min(len(batch), int(end_offsets.searchsorted(remaining)) + 1)
            pending.append(batch[:num_docs])
            batch = batch[num_docs:]
            remaining = remaining - end_offsets[num_docs - 1]
            if remaining <= 0:
                shard_batch = pa.concat_batches(pending)
                pending = []
                remaining = shard_tokens
                yield shard_batch
    if pending:
        yield pa.concat_batches(pending)


def _as_valid_utf8(texts: pa.Array) -> pa.Array:
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def _make_library_encoder(
    spark: SparkSession, tokenizer_json: str
) -> Callable[[pa.Array], tuple]:
    """Build a ``tokenizers``-backed encoder that maps binary texts to flat token ids and per-text offsets."""
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Every tokenizer instance leaks its cache, so broadcast one for a worker's tasks to share.
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        strings = texts.cast(pa.large_string()).to_pylist()
        id_lists = [
            enc.ids
            for enc in broadcast_tokenizer.value.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_offsets(
            [len(ids) for ids in id_lists]
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    is_lossless_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(is_plain_added_token, config["added_tokens"]))
        and all(
            tokenizer.token_to_id(character) is not None
            for character in byte_characters()
        )
    )
    if not is_lossless_byte_level:
        return encode

    # This tokenizer encodes a word the same way in any context, so only uncached words need encoding.
    # They are encoded in concatenated runs, and the tokens' byte lengths recover the word boundaries.
    length_by_id = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    length_by_id |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    token_lengths = np.array(
        [length_by_id.get(token_id, 0) for token_id in range(max(length_by_id) + 1)],
        np.int32,
    )

    def encode_words(words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        can_concatenate = word_start_mask(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_concatenate[::_WORDS_PER_CALL] = False
        ids, _ = encode(binary_array(data, offsets[np.append(~can_concatenate, True)]))
        return list_array(
            ids, lengths_to_offsets(token_lengths[ids]).searchsorted(offsets)
        )

    return CachedWordEncoder(encode_words, pa.int32())
