"""Whole-array steps that tasks apply to their texts: cutting, finding words and hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Which bytes belong to words: all but the blank and the controls from tab to carriage return.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of the runs of these lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def iter_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Cut a column into runs of whole texts of about ``size`` bytes, to bound a task's working memory."""
    begins = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    cuts = np.flatnonzero(np.diff(begins // size, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(texts)])
    )


def to_byte_buffer(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each framed as given, and the texts' offsets in them. Null counts as empty."""
    before, after, nothing = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    framed = pc.binary_join_element_wise(
        before, texts.cast(pa.large_binary()).fill_null(nothing), after, nothing
    )
    return unpack_binary(framed, np.uint8)


def unpack_binary(values: pa.Array, kind: type | str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that a binary column holds back to back, and each row's offset among them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    numbers = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(kind)
    return numbers, (offsets - offsets[0]) // numbers.itemsize


def pack_binary(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`unpacked`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * numbers.itemsize),
        pa.py_buffer(numbers),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def read_uint64(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    """Up to eight bytes from each of the ``starts``, as one number."""
    eights = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    return eights[starts] & _LOW_BYTES[counts]


class TokenizedTexts(NamedTuple):
    """The words of some texts. Those of text ``i`` are numbered from ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, in_word: np.ndarray = NOT_SPACE) -> TokenizedTexts:
        """Find the longest runs of bytes for which the table ``in_word`` is true."""
        data, text_offsets = to_byte_buffer(texts, b" ", b" ")
        inside = in_word[data]
        starts, ends = (np.flatnonzero(inside[1:] != inside[:-1]) + 1).reshape(-1, 2).T
        return cls(
            data, starts.copy(), ends - starts, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, from all its bytes."""
        limbs = (self.lengths + 7) // 8
        skipped = 8 * positions_within_runs(limbs)
        left = np.repeat(self.lengths, limbs) - skipped
        values = read_uint64(
            self.data, np.repeat(self.starts, limbs) + skipped, np.minimum(left, 8)
        )
        return np.add.reduceat(
            mix64(values + left.view(np.uint64) * ODD_MULTIPLIER),
            lengths_to_offsets(limbs)[:-1],
        )


def factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values: the number of every value, and for each number a place where it occurs."""
    encoded = pa.array(hashes).dictionary_encode()
    numbers = encoded.indices.to_numpy()
    places = np.empty(len(encoded.dictionary), np.int64)
    places[numbers] = np.arange(len(numbers))
    return numbers, places


class SlidingWindows(NamedTuple):
    """Overlapping windows that cover runs of items. Those of run ``i`` are numbered from ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    width: int

    @classmethod
    def over(cls, run_offsets: np.ndarray, width: int, overlap: int) -> SlidingWindows:
        """Every run gets at least one window, and its last window ends where it ends."""
        spare = np.maximum(np.diff(run_offsets) - width, 0)
        counts = -(-spare // (width - overlap)) + 1
        shifts = np.minimum(
            positions_within_runs(counts) * (width - overlap), np.repeat(spare, counts)
        )
        starts = np.repeat(run_offsets[:-1], counts) + shifts
        return cls(
            starts,
            np.minimum(starts + width, np.repeat(run_offsets[1:], counts)),
            lengths_to_offsets(counts),
            width,
        )

    def contents(
        self, items: np.ndarray, chosen: np.ndarray | slice, padding: int
    ) -> np.ndarray:
        """The items of some windows, a column for each, with short ones padded."""
        places = self.starts[chosen] + np.arange(self.width)[:, None]
        inside = places < self.ends[chosen]
        contents = np.full(places.shape, padding)
        contents[inside] = items[places[inside]]
        return contents
