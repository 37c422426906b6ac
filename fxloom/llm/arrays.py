"""NumPy views of Arrow columns, for vectorized processing of a few megabytes of text at a time."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 2 << 20

# The odd multipliers of the SplitMix64 generator.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Build from an Arrow list array, treating null lists as empty rows."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def from_binary(cls, strings: pa.Array, dtype=np.uint8) -> "Ragged":
        """Build one row per string by reinterpreting its bytes as ``dtype``."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in its row."""
        return np.repeat(per_row, self.lengths)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def places(self) -> np.ndarray:
        """Return the zero-based position of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def sums(self, per_value: np.ndarray, dtype=None) -> np.ndarray:
        """Sum ``per_value`` within each row."""
        non_empty = self.lengths > 0
        totals = np.zeros(len(self), dtype or per_value.dtype)
        totals[non_empty] = np.add.reduceat(
            per_value, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def keep(self, mask: np.ndarray) -> "Ragged":
        return Ragged.of_lengths(self.values[mask], self.sums(mask, np.int64))

    def take(self, rows: np.ndarray) -> "Ragged":
        return Ragged.from_binary(self.to_binary().take(rows), self.values.dtype)

    def joined(self, row_boundaries: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive ``row_boundaries``."""
        return Ragged(self.values, self.offsets[row_boundaries])

    def cut(self, start_mask: np.ndarray) -> tuple["Ragged", np.ndarray]:
        """Split rows wherever ``start_mask`` is true. Also return the boundaries ``joined`` needs to undo it."""
        is_boundary = np.append(start_mask, True)
        is_boundary[self.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return Ragged(self.values, offsets), np.searchsorted(offsets, self.offsets)

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        changed = np.ones(len(self.values) + 1, bool)
        changed[1:-1] = self.values[1:] != self.values[:-1]
        changed[self.offsets] = True
        return changed[:-1]

    def as_sets(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        return sorted_rows.keep(sorted_rows.changes())

    def distinct_rows(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            Ragged.from_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def to_binary(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_arrow(self, null_mask: pa.BooleanArray | None = None) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting unsigned values as signed as Spark has no unsigned types."""
        values = (
            self.values.view(f"i{self.values.itemsize}")
            if self.values.dtype.kind == "u"
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), values, mask=null_mask
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values = (values ^ (values >> 27)) * _MIXERS[1]
    return values ^ (values >> 31)


def hash_powers(max_exponent: int) -> np.ndarray:
    return np.concatenate(
        ([np.uint64(1)], np.cumprod(np.full(max_exponent, HASH_BASE)))
    )


def hash_rows(rows: Ragged) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each row, such that appending ``v`` gives ``hash * HASH_BASE + v + 1``."""
    exponents = rows.spread(rows.offsets[1:] - 1) - np.arange(len(rows.values))
    return rows.sums(
        (rows.values + np.uint64(1))
        * hash_powers(rows.lengths.max(initial=0))[exponents]
    )


def code_points(strings: list[str]) -> Ragged:
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return Ragged.of_lengths(codes, [len(string) for string in strings])


def map_characters(
    codes: np.ndarray, convert: Callable[[str], int], dtype
) -> np.ndarray:
    """Apply ``convert`` to every code point, calling it only once per distinct character."""
    present = np.zeros(int(codes.max(initial=0)) + 1, bool)
    present[codes] = True
    lookup = np.zeros(len(present), dtype)
    lookup[present] = [convert(chr(code)) for code in np.flatnonzero(present)]
    return lookup[codes]


def find_sorted_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(keys.shape, -1)
    indices = np.searchsorted(sorted_keys[:-1], keys)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def iter_slices(column: pa.Array) -> Iterator[slice]:
    """Yield row slices holding about ``SLICE_BYTES`` of text or list elements. Rows are never split.

    After the last slice, unused memory is released to the OS. Python workers are reused across tasks and would
    otherwise retain their peak allocation while the executor needs that memory for other stages.
    """
    is_list = pa.types.is_list(column.type)
    lengths = (
        (column.value_lengths() if is_list else pc.binary_length(column))
        .fill_null(0)
        .to_numpy()
    )
    row_bytes = lengths.astype(np.int64) * (
        column.type.value_type.byte_width if is_list else 1
    )
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(row_bytes) - row_bytes) // SLICE_BYTES)) + 1
    )
    yield from (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(column)])
    )
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_in_slices(
    kernel: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply ``kernel`` to a string or list column as an Arrow UDF, one size-bounded slice at a time."""

    @arrow_udf(return_type)
    def apply_kernel(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(values[row_slice]) for row_slice in iter_slices(values)]
        )

    return apply_kernel(column)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as the array kernels expect."""
    return coalesce(make_valid_utf8(text), lit(""))


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
