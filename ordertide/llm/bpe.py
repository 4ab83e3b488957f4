"""Byte-pair encoding and decoding using a vocabulary file from the ``tokenizers`` library.

A short word is stored as a contiguous row of token boundaries, plus a row with the merge rank of
each adjacent token pair. Each merge step finds the minimum rank, deletes that boundary and updates
the two neighbouring ranks. Words with the same token count are merged together as one matrix.
Words are split by the file's own normaliser and pre-tokeniser, so Unicode handling matches it.
"""

import heapq
import json
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordertide.llm.arrays import (
    CachedWordEncoder,
    binary_array,
    flatten_bytes,
    list_array,
    map_texts,
    lengths_to_offsets,
    word_start_mask,
)

SHORT_WORD_LENGTH = 64

_NO_MERGE = np.iinfo(np.int32).max
_TOMBSTONE = -1
_DECODE_BATCH_SIZE = 256
_PROBE_TEXT = "It's  a\tprobe, \n of 12 wörds .\nAnd one.two,three\nmore.\n\nx"


def byte_characters() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


def is_plain_added_token(token: dict) -> bool:
    """Check whether an added token is matched verbatim and does not span a word boundary."""
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    return len(_split_words(f"a{token['content']}")) == 1 and not any(
        token[flag] for flag in flags
    )


def _split_words(text: str) -> list[str]:
    data = np.frombuffer(text.encode(), np.uint8)
    return [
        word.tobytes().decode()
        for word in np.split(data, np.flatnonzero(word_start_mask(data)))
    ]


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary, with or without an end-of-word suffix."""

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._require_supported(config)
        vocabulary = config["model"]["vocab"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        # Represent each added token as a one-character placeholder word outside the byte alphabet.
        self._stand_ins = {
            content: chr(0x200 + index) for index, content in enumerate(added_tokens)
        }
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added = re.compile(f"({added_pattern or '(?!)'})")
        self._inner_ids, self._final_ids = np.zeros(
            (2, 0x200 + len(added_tokens)), np.int32
        )
        for character in byte_characters():
            self._inner_ids[ord(character)] = vocabulary[character]
            self._final_ids[ord(character)] = vocabulary[character + word_suffix]
        self._inner_ids[0x200:] = self._final_ids[0x200:] = list(added_tokens.values())

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        ranks = {
            vocabulary[a] << 32 | vocabulary[b]: rank
            for rank, (a, b) in enumerate(merges)
        }
        ranks[np.iinfo(np.int64).max] = _NO_MERGE
        self._pairs = np.array(sorted(ranks))
        self._pair_ranks = np.array([ranks[pair] for pair in sorted(ranks)], np.int32)
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (vocabulary | added_tokens).items()
        }
        self._separator = b"" if config["decoder"] else b" "
        if config["decoder"]:
            char_to_byte = {
                character: byte for byte, character in enumerate(byte_characters())
            }
            byte_level_tokens = (
                token for token in vocabulary if set(token) <= char_to_byte.keys()
            )
            id_to_bytes |= {
                vocabulary[token]: bytes(map(char_to_byte.get, token))
                for token in byte_level_tokens
            }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def encode(self, text: Column | str, packed: bool = False) -> Column:
        """Encode text as token ids, without adding special tokens, truncating or padding.

        Returns an array or, with ``packed``, one binary value of little-endian unsigned 32-bit
        integers. Null text produces no tokens.
        """
        encoder = CachedWordEncoder(self.encode_words, pa.int32())
        if packed:
            return map_texts(
                lambda texts: binary_array(*encoder(texts)).cast(pa.binary()),
                text,
                "binary",
            )
        return map_texts(lambda texts: list_array(*encoder(texts)), text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode array or packed token ids to text, including special tokens.

        If the vocabulary has no decoder, tokens are joined with spaces. Null and unknown ids are
        skipped, a null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                    yield self._spell(batch.slice(start, _DECODE_BATCH_SIZE))

        return F.make_valid_utf8(
            F.arrow_udf(decode_batches, "binary")(ids).cast("string")
        )

    def round_trip(self, text: Column | str) -> tuple[Column, Column]:
        """Return the token id array and its decoded text, equivalent to ``encode`` followed by ``decode``.

        Selecting both columns together uses one Python worker per task; separate calls use one each.
        """
        encoder = CachedWordEncoder(self.encode_words, pa.int32())

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = list_array(*encoder(texts))
            return pa.StructArray.from_arrays(
                [ids, self._spell(ids)], ["ids", "spelled"]
            )

        result = map_texts(
            encode_and_decode, text, "struct<ids: array<int>, spelled: binary>"
        )
        return result["ids"], F.make_valid_utf8(result["spelled"].cast("string"))

    def encode_words(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text in a binary array."""
        words, word_counts = [], []
        for text in texts.to_pylist():
            start_index = len(words)
            for segment in self._added.split(text.decode(errors="replace")):
                words += (
                    [self._stand_ins[segment]]
                    if segment in self._stand_ins
                    else self._words(segment)
                )
            word_counts.append(len(words) - start_index)
        offsets = lengths_to_offsets([len(word) for word in words])
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        # Each token's id is stored at the position of its first byte.
        ids = self._inner_ids[code_points]
        ids[offsets[1:] - 1] = self._final_ids[code_points[offsets[1:] - 1]]
        lengths = np.diff(offsets)
        self._merge_short_words(
            ids, offsets[:-1], np.where(lengths <= SHORT_WORD_LENGTH, lengths, 0)
        )
        for word_index in np.flatnonzero(lengths > SHORT_WORD_LENGTH):
            self._merge_long_word(ids[offsets[word_index] : offsets[word_index + 1]])
        is_token = ids != _TOMBSTONE
        return list_array(
            ids[is_token],
            lengths_to_offsets(is_token)[offsets[lengths_to_offsets(word_counts)]],
        )

    def _words(self, text: str) -> list[str]:
        text = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE
        )

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges to short words in place, vectorised across words.

        Each step shortens every word by one token, so a word is added to the matrix once the matrix
        width equals its length.
        """
        max_length = lengths.max(initial=0)
        bounds, ranks = np.empty((0, max_length), np.int64), np.empty(
            (0, max_length), np.int32
        )
        for width in range(max_length, 1, -1):
            new_bounds = starts[lengths == width, None] + np.arange(width)
            new_ranks = np.full(new_bounds.shape, _NO_MERGE, np.int32)
            new_ranks[:, :-1] = self._ranks(
                ids[new_bounds[:, :-1]], ids[new_bounds[:, 1:]]
            )
            bounds, ranks = np.vstack([bounds, new_bounds]), np.vstack(
                [ranks, new_ranks]
            )

            min_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(min_pos)), min_pos]
            bounds, ranks, min_pos, min_rank = (
                x[min_rank != _NO_MERGE] for x in (bounds, ranks, min_pos, min_rank)
            )
            rows = np.arange(len(min_pos))
            ids[bounds[rows, min_pos]], ids[bounds[rows, min_pos + 1]] = (
                self._merged_ids[min_rank],
                _TOMBSTONE,
            )
            ranks[rows, min_pos] = _NO_MERGE
            keep_mask = np.arange(width) != min_pos[:, None] + 1
            bounds, ranks = (
                x[keep_mask].reshape(-1, width - 1) for x in (bounds, ranks)
            )
            for left in (min_pos - 1, min_pos):
                has_pair = (left >= 0) & (left < width - 2)
                row, left = rows[has_pair], left[has_pair]
                ranks[row, left] = self._ranks(
                    ids[bounds[row, left]], ids[bounds[row, left + 1]]
                )

    def _merge_long_word(self, ids: np.ndarray) -> None:
        """Apply BPE merges to one long word in place, using a heap because rescanning is quadratic."""
        tokens = [*ids.tolist(), _TOMBSTONE]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 2))

        def rank_at(left: int) -> int | None:
            return self._rank_by_pair.get(tokens[left] << 32 | tokens[next_pos[left]])

        heap = [
            rank << 32 | left
            for left in range(len(ids))
            if (rank := rank_at(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if rank_at(left) != rank:
                continue
            right = next_pos[left]
            tokens[left], tokens[right] = self._merged_ids.item(rank), _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed_pos in (prev_pos[left], left):
                if changed_pos >= 0 and (rank := rank_at(changed_pos)) is not None:
                    heapq.heappush(heap, rank << 32 | changed_pos)
        ids[:] = tokens[:-1]

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs[:-1].tolist(), self._pair_ranks.tolist()))

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        if pa.types.is_list(id_lists.type):
            ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64)
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
        else:
            data, offsets = flatten_bytes(id_lists.fill_null(b""))
            ids, offsets = data.view("<u4"), offsets // 4
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(list_array(tokens.drop_null(), offsets), self._separator)

    def _require_supported(self, config: dict) -> None:
        model = config["model"]
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers") or [
            config["pre_tokenizer"] or {}
        ]
        is_supported = (
            model.get("type") == "BPE"
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and pre_tokenizers[-1].get("type") == "ByteLevel"
            and (config["decoder"] or {}).get("type") in (None, "ByteLevel")
            and all(map(is_plain_added_token, config["added_tokens"]))
            and self._words(_PROBE_TEXT)
            == [w for part in _split_words(_PROBE_TEXT) for w in self._words(part)]
        )
        if not is_supported:
            raise ValueError(
                "Expected byte-level BPE whose words do not reach across spaces or punctuation"
            )
