"""Ragged arrays stored as flat values and offsets, with related indexing helpers."""

from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def min_by_code(codes: np.ndarray, values: np.ndarray, num_codes: int) -> np.ndarray:
    """Return the minimum integer value for each code in ``range(num_codes)``."""
    minimums = np.full(num_codes, np.iinfo(np.int64).max)
    np.minimum.at(minimums, codes, values.astype(np.int64, copy=False))
    return minimums


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans. Both ``starts`` and ``ends`` must be sorted ascending."""
    gaps = starts[1:] > ends[:-1]
    return np.r_[starts[:1], starts[1:][gaps]], np.r_[ends[:-1][gaps], ends[-1:]]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is True inside the spans. Starts and ends must be sorted ascending."""
    boundaries = np.r_[0, np.column_stack(merge_spans(starts, ends)).ravel(), size]
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def portions(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into contiguous ranges of similar total size, each exceeding ``limit`` by at most one row."""
    offsets = lengths_to_offsets(sizes)
    target_offsets = np.linspace(0, offsets[-1], -(-offsets[-1] // limit) + 1)[1:-1]
    split_points = set(np.searchsorted(offsets, target_offsets).tolist()) - {
        0,
        len(sizes),
    }
    return pairwise([0, *sorted(split_points), len(sizes)])


@dataclass(frozen=True)
class Ragged:
    """A ragged array where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Strings are lists of bytes."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> Self:
        """Build from an Arrow string or binary column. Nulls become empty lists."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_bytes(cls, items: Sequence[bytes], dtype: DTypeLike = np.uint8) -> Self:
        """Build from byte strings, with one list per item."""
        return cls.from_binary(pa.array(items, pa.large_binary()), dtype)

    @classmethod
    def from_integers(
        cls, lists: Iterable[list[int]], dtype: DTypeLike = np.int32
    ) -> Self:
        """Build from an iterable of integer lists without keeping the input lists in memory."""
        values = array(np.dtype(dtype).char)
        offsets = array("q", [0])
        for integers in lists:
            values.extend(integers)
            offsets.append(len(values))
        return cls(np.asarray(values), np.asarray(offsets))

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow column of numeric lists. Nulls become empty lists."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column containing the bytes of each list."""
        data = np.ascontiguousarray(self.values).view(np.uint8)
        offsets = (
            self.offsets
            if self.values.itemsize == 1
            else self.offsets * self.values.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow column of numeric lists."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def as_bytes(self) -> Iterator[bytes]:
        """Iterate over the lists as byte strings."""
        data = self.values.tobytes()
        return (
            data[start:end]
            for start, end in pairwise((self.offsets * self.values.itemsize).data)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def astype(self, dtype: DTypeLike) -> Self:
        """Return the lists with their elements cast to ``dtype``."""
        return Ragged(self.values.astype(dtype), self.offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per list, given one integer or boolean for each element."""
        totals = np.zeros(len(self), np.int64)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=np.int64
        )
        return totals

    def portions(self, limit: int) -> Iterator[Self]:
        """Yield the lists in contiguous chunks of about ``limit`` elements."""
        for start, end in portions(self.lengths, limit):
            offsets = self.offsets[start : end + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> Self:
        """Select the lists at the given indices."""
        return Ragged.from_binary(self.to_binary().take(indices), self.values.dtype)

    def followed_by(self, other: Self) -> Self:
        """Concatenate this ragged array with ``other``."""
        offsets = np.r_[self.offsets, len(self.values) + other.offsets[1:]]
        return Ragged(np.r_[self.values, other.values], offsets)

    def filter(self, mask: np.ndarray) -> Self:
        """Keep the elements where ``mask`` is True, preserving the number of lists."""
        return Ragged(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Return the distinct lists in order of first appearance, and each input list's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            Ragged.from_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def expand(self, lookup: Self) -> Self:
        """Return the lists with each element ``i`` replaced by the elements of ``lookup[i]``."""
        expanded = lookup.take(self.values)
        return Ragged(expanded.values, expanded.offsets[self.offsets])
