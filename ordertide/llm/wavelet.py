"""A wavelet matrix over one shard's token ids.

Each id is encoded as its index among the shard's distinct ids. Bit plane 0 holds the most significant
bit of each code. The codes are then stably partitioned by that bit, zeros first, plane 1 holds their
next bit, and so on. A rank directory of set-bit counts per block maps a position between planes in
constant time per plane, so ids can be accessed, counted and located without unpacking the shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BUFFERS = ("alphabet", "planes", "directory")

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_SELECT_BATCH_SIZE = 4096
_PARTITION_BLOCK_SIZE = 1 << 15


@dataclass(frozen=True)
class WaveletMatrix:
    """``planes`` is indexed by (plane, block, word); ``directory`` counts the set bits before each block."""

    length: int
    alphabet: np.ndarray
    planes: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        is_present = np.zeros(ids.max(initial=0) + 1, bool)
        is_present[ids] = True
        alphabet = np.flatnonzero(is_present).astype("<i4")
        depth = max(1, len(alphabet) - 1).bit_length()
        codes = (is_present.cumsum() - 1).astype(_code_dtype(depth))[ids]
        planes = np.zeros((depth, len(ids) // _BLOCK_BITS + 1, _BLOCK_WORDS), "<u8")
        partitioned = np.empty_like(codes)
        bits = np.empty(len(ids), bool)
        for level, plane in enumerate(planes):
            np.not_equal(
                np.bitwise_and(codes, 1 << depth - 1 - level, out=partitioned),
                0,
                out=bits,
            )
            packed = np.packbits(bits, bitorder="little")
            plane.reshape(-1).view(np.uint8)[: len(packed)] = packed
            for chunk, indices, destination in _iter_bit_partitions(plane, len(ids)):
                codes[chunk].take(indices, out=partitioned[destination], mode="wrap")
            codes, partitioned = partitioned, codes
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(ids),
            alphabet,
            planes,
            (popcounts.cumsum(axis=1) - popcounts).astype("<u4"),
        )

    @classmethod
    def from_buffers(
        cls, length: int, alphabet: bytes, planes: bytes, directory: bytes
    ) -> "WaveletMatrix":
        num_blocks = length // _BLOCK_BITS + 1
        words = np.frombuffer(planes, "<u8").reshape(-1, num_blocks, _BLOCK_WORDS)
        counts = np.frombuffer(directory, "<u4").reshape(-1, num_blocks)
        return cls(length, np.frombuffer(alphabet, "<i4"), words, counts)

    def buffers(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in BUFFERS}

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given shard-relative positions."""
        codes = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (
                plane.reshape(-1).view(np.uint8)[positions >> 3] >> (positions & 7) & 1
            )
            codes = codes << 1 | bits
            positions = self._descend(level, positions, bits)
        return self.alphabet[codes].astype(np.int64)

    def count(
        self, ids: np.ndarray, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Count the occurrences of each id in the range ``[start, stop)``."""
        starts, stops = self._runs(ids, start, self.length if stop is None else stop)
        return stops - starts

    def locate(self, token_id: int) -> np.ndarray:
        """Return the positions of an id in ascending order."""
        starts, stops = self._runs(np.array([token_id]), 0, self.length)
        positions = np.arange(starts[0], stops[0])
        code = int(self.alphabet.searchsorted(token_id))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = code >> shift & 1
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def unpack(self) -> np.ndarray:
        """Decode all ids by inverting the stable partitions, from the last plane to the first."""
        partitioned, codes = np.zeros((2, self.length), _code_dtype(len(self.planes)))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            partitioned[self._zeros(level) :] |= 1 << shift
            for chunk, indices, source in _iter_bit_partitions(
                self.planes[level], self.length
            ):
                codes[chunk][indices] = partitioned[source]
            codes, partitioned = partitioned, codes
        return self.alphabet[partitioned]

    def _runs(
        self, ids: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each id's occurrences in ``[start, stop)`` to their contiguous range after the final partition."""
        codes = self.alphabet.searchsorted(ids)
        depth = len(self.planes)
        starts = np.full(len(ids), start)
        stops = np.where(np.isin(ids, self.alphabet), stop, start)
        for level in range(depth):
            bits = codes >> depth - 1 - level & 1
            starts = self._descend(level, starts, bits)
            stops = self._descend(level, stops, bits)
        return starts, stops

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        ones = self._rank(level, positions)
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _zeros(self, level: int) -> int:
        return self.length - self._rank(level, np.array([self.length])).item()

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = np.where(
            prefix_bits > 0, self.planes[level, blocks] << (64 - prefix_bits) % 64, 0
        )
        return self.directory[level, blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        ones = self.directory[level].astype(np.int64)
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        blocks = block_ranks.searchsorted(ranks, side="right") - 1
        positions = blocks * _BLOCK_BITS
        ranks = ranks - block_ranks[blocks]
        for start in range(0, len(ranks), _SELECT_BATCH_SIZE):
            batch = slice(start, start + _SELECT_BATCH_SIZE)
            unique_blocks, inverse = np.unique(blocks[batch], return_inverse=True)
            words = (
                self.planes[level, unique_blocks]
                if bit
                else ~self.planes[level, unique_blocks]
            )
            set_bits = np.flatnonzero(
                np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
            )
            positions[batch] += (
                set_bits[set_bits.searchsorted(inverse * _BLOCK_BITS) + ranks[batch]]
                % _BLOCK_BITS
            )
        return positions


def _code_dtype(depth: int) -> np.dtype:
    return np.min_scalar_type((1 << depth) - 1)


def _iter_bit_partitions(
    plane: np.ndarray, length: int
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (chunk, indices in chunk, partitioned slice) for the zeros, then the ones, of each cache-sized chunk."""
    write_offsets = [0, length - int(np.bitwise_count(plane).sum())]
    packed = plane.reshape(-1).view(np.uint8)
    for start in range(0, length, _PARTITION_BLOCK_SIZE):
        size = min(_PARTITION_BLOCK_SIZE, length - start)
        bits = np.unpackbits(packed[start // 8 :], count=size, bitorder="little").view(
            bool
        )
        for bit, (indices,) in enumerate([(~bits).nonzero(), bits.nonzero()]):
            yield slice(start, start + size), indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)
