"""NumPy and Arrow array helpers shared by executor-side code.

Variable-length sequences are stored as segments of one flat array, delimited by ``offsets``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Integers from MIN_KEY to 3 * MIN_KEY can be reinterpreted as normal doubles with the same
# ordering, which are faster to sort and search.
MIN_KEY = 2**61


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def generate_odd_constants(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are reproducible across machines."""
    return (
        mix64(
            np.arange(seed << 32, (seed << 32) + count, dtype=np.uint64) * GOLDEN_GAMMA
        )
        | 1
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def iter_batch_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Batch segments into slices of at most ``max_elements``; a larger segment gets its own."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each row of a matrix as one binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    values = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return values.cast(pa.binary())


def from_binary(values: pa.Array, dtype: type) -> np.ndarray:
    """Decode the output of ``to_binary`` into a matrix. ``values`` must not be empty."""
    return to_byte_buffers(values)[0].view(dtype).reshape(len(values), -1)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_lists(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an array with one list of structs per segment."""
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


class SortedHashIndex:
    """Sorted hashes with a prefix directory on their leading bits to speed up lookups."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = max(len(hashes).bit_length() + 1, 12)
        self._shift = 64 - prefix_bits
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))
        self.hashes = self._hashes[:-1]
        prefixes = np.arange(2**prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(hashes, prefixes).astype(np.int32)

    def __reduce__(self) -> tuple:
        # Pickle only the hashes: the directory is larger and is faster to rebuild than to transfer.
        return SortedHashIndex, (self.hashes,)

    def find(self, query_hashes: np.ndarray) -> np.ndarray:
        """Return the position of each query hash, or -1 if it is not found."""
        positions = self._directory.take(
            (query_hashes >> self._shift).view(np.int64)
        ).astype(np.int64)
        pending = np.flatnonzero(self._hashes.take(positions) < query_hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < query_hashes[pending]]
        return (positions + 1) * (self._hashes.take(positions) == query_hashes) - 1
