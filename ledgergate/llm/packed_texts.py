"""Compact text storage that exposes one byte per character and uses no more memory than UTF-8."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from ledgergate.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    iter_batch_slices,
    from_byte_buffers,
)

CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class PackedTexts:
    """UTF-8 texts with each character's last byte (its symbol) stored apart from its leading bytes.

    Comparing symbols can overestimate similarity but never underestimates it. ``order`` indexes
    the stored texts, so selecting and sorting copy no text. ``sizes`` holds the character counts.
    """

    symbols: pa.Array
    leads: pa.Array
    order: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, arrays: Iterable[pa.Array]) -> Self:
        """Pack a stream of valid UTF-8 texts without retaining the input arrays."""
        symbols = bytearray()
        leads = bytearray()
        counts = [np.empty((2, 0), np.int64)]
        for array in arrays:
            data, offsets = to_byte_buffers(array)
            for row_slice in iter_batch_slices(offsets, CHUNK_BYTES):
                chunk_offsets = offsets[row_slice.start : row_slice.stop + 1]
                chunk = data[chunk_offsets[0] : chunk_offsets[-1]]
                is_lead = np.zeros(len(chunk), bool)
                # Viewed as int8, UTF-8 continuation bytes are the values below -64.
                np.less(chunk[1:].view(np.int8), -64, out=is_lead[:-1])
                lead_positions = np.flatnonzero(is_lead)
                symbols.extend(chunk[~is_lead])
                leads.extend(chunk.take(lead_positions))
                n_leads = np.diff(
                    np.searchsorted(lead_positions, chunk_offsets - chunk_offsets[0])
                )
                counts.append(np.array([np.diff(chunk_offsets) - n_leads, n_leads]))
        sizes, n_leads = np.hstack(counts)
        packed = from_byte_buffers(
            symbols, lengths_to_offsets(sizes)
        ), from_byte_buffers(leads, lengths_to_offsets(n_leads))
        return cls(*packed, np.arange(len(sizes)), sizes)

    def __len__(self) -> int:
        return len(self.order)

    def take(self, indices: np.ndarray) -> Self:
        """Select the texts at ``indices``, in that order."""
        return replace(self, order=self.order[indices], sizes=self.sizes[indices])

    def symbols_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the concatenated symbols of the texts at ``indices``."""
        return to_byte_buffers(self.symbols.take(self.order[indices]))[0]

    def rows(
        self, indices: np.ndarray, length: int, shifts: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return one row of symbols per text, shifted right by ``shifts``. Padding is arbitrary."""
        _, offsets, data = self.symbols.buffers()
        starts = (
            np.frombuffer(offsets, np.int64).take(self.order.take(indices)) - shifts
        )
        n_starts = len(data) - length + 1
        if starts.min() >= 0 and starts.max() < n_starts:
            return np.ndarray((n_starts, length), np.uint8, data, strides=(1, 1))[
                starts
            ]
        return np.frombuffer(data, np.uint8).take(
            starts[:, None] + np.arange(length), mode="clip"
        )

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Decode the texts at ``indices`` back to their original strings."""
        symbols, offsets = to_byte_buffers(self.symbols.take(self.order[indices]))
        leads, lead_offsets = to_byte_buffers(self.leads.take(self.order[indices]))
        positions = np.flatnonzero(symbols >= 0x80)[np.cumsum(leads >= 0xC0) - 1]
        texts = from_byte_buffers(
            np.insert(symbols, positions, leads), offsets + lead_offsets
        )
        return texts.view(pa.large_string()).to_pylist()
