"""Vectorized tokenization and shingling, producing offsets, bytes and 64-bit hashes."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgergate.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    from_byte_buffers,
)

# Token patterns. All separators are ASCII, so UTF-8 bytes can be tokenized without decoding.
NON_WHITESPACE = r"[^\x20\x09-\x0D]+"
LETTERS_AND_DIGITS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LETTERS = r"[^\x00-\x60\x7B-\x7F]+"

SPACE = ord(" ")
# Per-pattern translation tables that lowercase A-Z and map every separator to a space.
NORMALIZATION_TABLES = {
    pattern: bytes(
        byte if re.match(pattern, chr(byte)) else SPACE
        for byte in bytes(range(256)).lower()
    )
    for pattern in (NON_WHITESPACE, LETTERS_AND_DIGITS, LETTERS)
}
LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def normalize_texts(texts: pa.Array, kind: str) -> pa.Array:
    """Lowercase A-Z, trim, and collapse separators to one space, without the cost of tokenizing."""
    data, offsets = to_byte_buffers(texts)
    translated = from_byte_buffers(
        data.tobytes().translate(NORMALIZATION_TABLES[kind]), offsets
    )
    data, offsets = to_byte_buffers(
        pc.ascii_trim(translated.view(pa.large_string()), " ")
    )
    is_space = data == SPACE
    is_extra_space = np.zeros(len(data), bool)
    is_extra_space[1:] = is_space[1:] & is_space[:-1]
    return from_byte_buffers(
        data[~is_extra_space],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )


class Words:
    """A tokenized batch of ``texts``, with A-Z lowercased. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the word indices
    ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, kind: str):
        self.original, self.byte_offsets = to_byte_buffers(texts)
        self.data = np.frombuffer(
            self.original.tobytes().translate(NORMALIZATION_TABLES[kind]), np.uint8
        )
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = self.data != SPACE
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.byte_offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        offsets = lengths_to_offsets((lengths[long_words] - 1) // 8)
        word_ids = long_words[offsets_to_segment_ids(offsets)]
        byte_pos = 8 * ranges(1, np.diff(offsets))
        tail_chunks = (
            chunks[self.starts[word_ids] + byte_pos]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - byte_pos, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(tail_chunks) + byte_pos.view(np.uint64)), offsets[:-1]
        )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``size``-word shingle at each word, and whether it is complete.

        Shingles truncated by the end of their text hash only the remaining words.
        """
        n_remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(self.starts)
        )
        word_hashes = self.hashes()
        hashes = word_hashes.copy()
        for step in range(1, size):
            extended = hashes[:-step] * GOLDEN_GAMMA + word_hashes[step:]
            np.copyto(hashes[:-step], extended, where=n_remaining[:-step] > step)
        return mix64(hashes), n_remaining >= size

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words as binary values, and each word's index into them."""
        words = from_byte_buffers(
            self.data[self.data != SPACE], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def joined(self) -> pa.Array:
        """Return each text's words joined by single spaces, as binary values."""
        return normalize_texts(
            from_byte_buffers(self.data, self.byte_offsets), NON_WHITESPACE
        )

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words in ``[start, end)``. The span must be non-empty and within one text."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes().split()
