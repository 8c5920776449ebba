"""Ragged arrays: variable-length lists stored as a flat values array and start offsets."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep slices small: intermediate arrays are about 30 times the size of the input text.
SLICE_BYTES = 2 << 20


class Ragged(NamedTuple):
    """A ragged array in which list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def lists(self) -> list[np.ndarray]:
        """Return a view of each list."""
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each list using a boolean mask over the flat values."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sorted_runs(self) -> tuple["Ragged", np.ndarray]:
        """Return each list sorted, and a mask marking the start of every run of equal values."""
        sorted_lists = Ragged(self.values.copy(), self.offsets)
        for values in sorted_lists.lists():
            values.sort()
        is_first = np.ones(len(self.values) + 1, dtype=bool)
        is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.offsets] = True
        return sorted_lists, is_first[:-1]

    def distinct(self) -> "Ragged":
        """Return each list sorted and deduplicated."""
        sorted_lists, is_first = self.sorted_runs()
        return sorted_lists.where(is_first)

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """Reduce each list to a single value or row. Empty lists reduce to zero."""
        non_empty = self.lengths > 0
        result = np.zeros((len(non_empty), *self.values.shape[1:]), self.values.dtype)
        result[non_empty] = operation.reduceat(
            self.values, self.offsets[:-1][non_empty]
        )
        return result

    def to_arrow(self) -> pa.Array:
        """Convert lists of 64-bit hashes to an ``array<bigint>`` column."""
        return to_list_array(self.offsets, pa.array(self.values.view(np.int64)))


def to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Return ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def to_ragged_hashes(lists: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert a column of integer arrays to lists of 64-bit hashes. Null lists become empty."""
    offsets = lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    return Ragged(pc.list_flatten(lists).to_numpy().astype(np.uint64), offsets)


def to_ragged_bytes(strings: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each string. The column must not contain nulls."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    data_buffer = pa.concat_arrays([strings]).buffers()[2]
    return Ragged(np.frombuffer(data_buffer or b"", np.uint8)[: offsets[-1]], offsets)


def to_binary_array(strings: Ragged) -> pa.Array:
    """Convert lists of bytes to an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(strings.offsets.astype(np.int32)),
        pa.py_buffer(strings.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(strings.offsets) - 1, buffers)


def slices(texts: pa.Array, *others: pa.Array) -> Iterator[list[pa.Array]]:
    """Split the columns at row boundaries into slices of a few megabytes of text or id lists."""
    is_id_list = pa.types.is_list(texts.type)
    sizes = (
        pc.multiply(pc.list_value_length(texts), 4)
        if is_id_list
        else pc.binary_length(texts)
    )
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    slice_ids = offsets[:-1] * round(offsets[-1] / SLICE_BYTES) // (offsets[-1] + 1)
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    ):
        yield [column[start:stop] for column in (texts, *others)]


def map_slices(
    function: Callable[..., pa.Array], texts: pa.Array, *others: pa.Array
) -> pa.Array:
    """Apply a function to each of the :func:`slices` to bound working memory on large batches."""
    return pa.concat_arrays([function(*columns) for columns in slices(texts, *others)])
