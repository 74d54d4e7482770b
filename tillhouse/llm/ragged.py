"""Ragged arrays: variable-length rows stored as two flat arrays for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: type) -> RaggedArray:
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        if not len(texts):
            return cls.of_rows([], np.uint8)
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def gathered(cls, parts: Iterable[tuple[np.ndarray, RaggedArray]]) -> RaggedArray:
        """Merge `(row_indices, rows)` parts into one array, ordered by row index."""
        row_indices, parts = zip(*parts)
        row_indices = np.concatenate(row_indices)
        order = np.empty_like(row_indices)
        order[row_indices] = np.arange(len(row_indices))
        values = np.concatenate([part.values for part in parts])
        return cls.of_lengths(
            values, np.concatenate([part.lengths for part in parts])
        ).take(order)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each position in `values`."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values must be integers or booleans."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        lengths = self.offsets[1:][rows] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def expand(self, table: RaggedArray) -> RaggedArray:
        """Replace each value with the entire row at that index in `table`."""
        expanded = table.take(self.values)
        return RaggedArray(expanded.values, expanded.offsets[self.offsets])

    def to_lists(self) -> pa.ListArray:
        return to_list_array(pa.array(self.values), self.offsets)

    def to_binary(self) -> pa.BinaryArray:
        buffers = [
            None,
            *map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(items: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunk_slices(
    texts: pa.Array, chunk_bytes: int, row_overhead: int = 0
) -> Iterator[slice]:
    """Yield row slices of about `chunk_bytes` bytes each, to keep a task's working arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + row_overhead
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))
