"""Variable-length rows stored in a flat NumPy array, using Arrow's list and string layout."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build from the UTF-8 bytes of an Arrow string array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from a numeric Arrow list array. Nulls become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def of_ranges(cls, starts: np.ndarray | int, lengths: np.ndarray) -> "Ragged":
        """Build an array whose row `i` is `lengths[i]` consecutive integers from `starts[i]`."""
        offsets = lengths_to_offsets(lengths)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self):
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def firsts(self) -> np.ndarray:
        """The flat index of the first value in each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    @property
    def lasts(self) -> np.ndarray:
        """The flat index of the last value in each non-empty row."""
        return self.offsets[1:][self.lengths > 0] - 1

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and new `values`."""
        return Ragged(values, self.offsets)

    def at(self, indices: np.ndarray) -> "Ragged":
        """Select the values at the ascending flat `indices`, keeping each in its original row."""
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self), self.values.dtype)
        totals[self.lengths > 0] = np.add.reduceat(
            self.values, self.firsts, dtype=totals.dtype
        )
        return totals

    def run_starts(self) -> np.ndarray:
        """Return the flat start index of each run of equal values within a row."""
        is_run_start = np.ones(len(self.values), bool)
        np.not_equal(self.values[1:], self.values[:-1], out=is_run_start[1:])
        is_run_start[self.firsts] = True
        return np.flatnonzero(is_run_start)

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows.at(sorted_rows.run_starts())

    def to_lists(self) -> pa.Array:
        return to_list_array(self.offsets, to_arrow(self.values))

    def to_binary(self) -> pa.Array:
        """Return each row's raw bytes as one Arrow binary value."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def is_in_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the `values` found in `sorted_values`, which must be in ascending order."""
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert to a Spark-compatible Arrow array, reinterpreting NumPy uint64 hashes as int64."""
    if isinstance(values, pa.Array):
        return values
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)


def to_list_array(offsets: np.ndarray, items: pa.Array) -> pa.Array:
    """Build an Arrow list array by splitting `items` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the named fields."""
    return pa.StructArray.from_arrays(
        [to_arrow(field) for field in fields.values()], list(fields)
    )
