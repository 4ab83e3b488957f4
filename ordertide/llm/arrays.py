"""Batches of texts as flat NumPy and Arrow arrays, for the operators that work inside tasks."""

import math
import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20

# The bytes with which a Unicode white-space character can begin in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_VISIBLE = np.isin(np.arange(256), range(0x21, 0x7F))
_CONVERT_BATCH_SIZE = 16_384


def to_utf8(text: Column | str) -> Column:
    """A text's bytes; none for a null text."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in a row, and where each begins and the last one ends."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of each run of ``values`` as one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts with about equal bytes: at most ``size``, plus the last text."""
    if len(texts):
        _, offsets = flatten_bytes(texts)
        marks = np.linspace(
            0, offsets[-1], max(1, math.ceil(offsets[-1] / size)), endpoint=False
        )
        cuts = np.unique([*np.searchsorted(offsets, marks), len(texts)])
        yield from (slice(start, stop) for start, stop in pairwise(cuts.tolist()))


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: Column | str, returns: str
) -> Column:
    """Apply a function of binary arrays to a text column, a few megabytes at a time."""

    def by_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_bytes(texts):
                yield function(texts[rows])

    return F.arrow_udf(by_slice, returns)(to_utf8(text))


def word_start_mask(data: np.ndarray) -> np.ndarray:
    """True where a new word surely begins.

    That is at a space before anything but white space, at a comma or full stop after a letter, and
    at a line break after a visible character.
    """
    starts = np.zeros(len(data), bool)
    for marks, side, fits in (
        (data == ord(" "), 1, ~_IS_WHITESPACE_LEAD_BYTE),
        ((data == ord(",")) | (data == ord(".")), -1, _IS_LETTER),
        (data == ord("\n"), -1, _IS_VISIBLE),
    ):
        places = np.flatnonzero(marks)
        starts[places] = fits.take(data.take(places + side, mode="clip"))
    return starts


class CachedWordEncoder:
    """Turn texts into lists of numbers word by word, converting a word only when it is first seen.

    A word runs from one of the ``word_starts``, or the start of its text, to the next. ``convert``
    takes binary words and gives a list for each. About ``capacity`` words are remembered.
    """

    def __init__(
        self,
        convert: Callable[[pa.Array], pa.Array],
        kind: pa.DataType,
        capacity: int = 400_000,
    ):
        self.convert, self.capacity = convert, capacity
        self.words = pa.array([], pa.large_binary())
        self.lists = pa.array([], pa.list_(kind))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts in a row, and where each text's numbers begin."""
        data, offsets = flatten_bytes(texts)
        is_cut = np.append(word_start_mask(data), True)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        known = len(self.words)
        # Codes are given in order of first appearance, so the known words keep theirs.
        coded = pa.concat_arrays(
            [self.words, binary_array(data, cuts)]
        ).dictionary_encode()
        words = coded.dictionary
        firsts = range(known, len(words), _CONVERT_BATCH_SIZE)
        converted = [
            self.convert(words.slice(first, _CONVERT_BATCH_SIZE)) for first in firsts
        ]
        lists = pa.concat_arrays([self.lists, *converted])
        # Frequent words are met early, so the earliest are kept.
        kept = min(
            self.capacity,
            np.searchsorted(flatten_bytes(words)[1][1:], 32 * self.capacity),
        )
        self.words, self.lists = words[:kept], lists[:kept]
        values, bounds = flatten_values(lists.take(coded.indices[known:]))
        return values, bounds[np.searchsorted(cuts, offsets)]
