"""Interpolated Kneser-Ney character models, one per class, stored in sorted hash arrays.

Only the highest-order n-grams are counted; lower orders are derived as continuation counts
(Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998).
Contexts never cross a word boundary, so each distinct word is scored only once. All classes share
one set of keys, so a single lookup returns a character's probability for every class.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ledgergate.llm.arrays import (
    SortedHashIndex,
    to_byte_buffers,
    distinct,
    generate_odd_constants,
    run_offsets,
    segment_sums,
)
from ledgergate.llm.words import SPACE

# Out-of-vocabulary characters back off to a uniform distribution over this many symbols.
ALPHABET_SIZE = 0x10000
NGRAM_BATCH_SIZE = 2**15
HASH_MULTIPLIERS = generate_odd_constants(16, seed=3)


@dataclass(frozen=True)
class SmoothingConfig:
    """The maximum n-gram order and the absolute discount subtracted from every count.

    The lowest ``shared_orders`` orders pool the continuation counts of all classes, so n-grams
    that are rare in one class back off to a shared distribution.
    """

    order: int
    discount: float
    shared_orders: int = 0


def iter_char_ngrams(
    words: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of code point n-grams, one per character and word end, with their word indices.

    Words are lowercased, left-padded with spaces and terminated by a space.
    """
    data, offsets = to_byte_buffers(words)
    text = (
        np.insert(data, offsets[1:], SPACE).tobytes().decode(errors="replace").lower()
    )
    code_points = np.frombuffer((" " * order + text).encode("utf-32-le"), np.uint32)
    windows = sliding_window_view(code_points, order)[1:]
    last_word_id = -1
    for start in range(0, len(windows), NGRAM_BATCH_SIZE):
        ngrams = np.array(windows[start : start + NGRAM_BATCH_SIZE], order="F")
        for column in reversed(range(order - 2)):
            np.putmask(ngrams[:, column], ngrams[:, column + 1] == SPACE, SPACE)
        follows_space = code_points[start + order - 1 :][: len(ngrams)] == SPACE
        word_ids = last_word_id + np.cumsum(follows_space)
        last_word_id = word_ids[-1]
        yield ngrams, word_ids


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column, multiplier in zip(ngrams.T, HASH_MULTIPLIERS):
        hashes += column * multiplier
    return hashes


def merge_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of ``ngrams``, sorted by hash, and their summed counts."""
    hashes = hash_ngrams(ngrams)
    sort_idx = np.argsort(hashes)
    offsets = run_offsets(hashes[sort_idx])
    return ngrams[sort_idx[offsets[:-1]]], segment_sums(counts[sort_idx], offsets)


class LogTable:
    """Lookup table from sorted hashes to rows of log values. Unknown hashes map to zeros."""

    def __init__(self, hashes: np.ndarray, logs: np.ndarray):
        self._keys = SortedHashIndex(hashes)
        self._logs = np.vstack([logs, np.zeros(logs.shape[1])], dtype=np.float32)

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and their rows of log values."""
        return self._keys.hashes, self._logs[:-1]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row for each hash and the indices of the hashes that were not found."""
        rows = self._keys.find(hashes)
        return self._logs.take(rows, axis=0), np.flatnonzero(rows < 0)


@dataclass(frozen=True)
class CharacterModels:
    """One smoothed model per class, with n-gram probabilities and backoff weights for each order."""

    n_classes: int
    orders: Sequence[tuple[LogTable, LogTable]]

    @classmethod
    def estimate(
        cls, ngrams: np.ndarray, counts: np.ndarray, smoothing: SmoothingConfig
    ) -> Self:
        """Estimate smoothed models from n-gram ``counts``, which have one column per class."""
        tables = [merge_ngram_counts(ngrams, counts)]
        while tables[-1][0].shape[1] > 1:
            higher_ngrams, higher_counts = tables[-1]
            tables.append(
                merge_ngram_counts(higher_ngrams[:, 1:], np.minimum(higher_counts, 1))
            )
        models = cls(counts.shape[1], [])
        while tables:
            ngrams, counts = tables.pop()
            if ngrams.shape[1] <= smoothing.shared_orders:
                counts = np.broadcast_to(
                    counts.sum(axis=1, keepdims=True), counts.shape
                )
            models = models._with_order(ngrams, counts, smoothing.discount)
        return models

    @classmethod
    def unpack(cls, packed: bytes) -> Self:
        """Deserialize models from the bytes produced by ``pack``."""
        arrays = list(np.load(io.BytesIO(packed)).values())
        tables = [LogTable(hashes, logs) for hashes, logs in batched(arrays, 2)]
        return cls(arrays[1].shape[1], list(batched(tables, 2)))

    def pack(self) -> bytes:
        """Serialize all tables to a single NumPy archive."""
        archive = io.BytesIO()
        np.savez(
            archive,
            *[array for table in chain(*self.orders) for array in table.arrays()],
        )
        return archive.getvalue()

    def _with_order(
        self, ngrams: np.ndarray, counts: np.ndarray, discount: float
    ) -> Self:
        contexts = hash_ngrams(ngrams[:, :-1])
        # Prune n-grams whose counts are discounted to zero; they are equivalent to unseen ones.
        keep_idx = np.flatnonzero((counts > discount).any(axis=1))
        vocab = distinct(contexts[keep_idx])
        context_ids = SortedHashIndex(vocab).find(contexts)

        def sum_by_context(ids: np.ndarray, values: np.ndarray) -> np.ndarray:
            totals = [
                np.bincount(ids + 1, column, len(vocab) + 1)[1:] for column in values.T
            ]
            return np.column_stack(totals)

        ngrams = ngrams[keep_idx]
        totals = sum_by_context(context_ids, counts)
        context_ids = context_ids[keep_idx]
        probs = (
            np.maximum(counts[keep_idx] - discount, 0)
            / np.maximum(totals, 1)[context_ids]
        )
        backoffs = 1 - sum_by_context(context_ids, probs)
        probs += backoffs[context_ids] * np.exp(self.log_probabilities(ngrams[:, 1:]))
        tables = LogTable(hash_ngrams(ngrams), np.log(probs)), LogTable(
            vocab, np.log(backoffs)
        )
        return CharacterModels(self.n_classes, [*self.orders, tables])

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the per-class natural log probability of each n-gram's last character."""
        if not ngrams.size:
            return np.full(
                (len(ngrams), self.n_classes), -np.log(ALPHABET_SIZE), np.float32
            )
        probabilities, backoffs = self.orders[ngrams.shape[1] - 1]
        log_probs, unseen = probabilities.look_up(hash_ngrams(ngrams))
        ngrams = ngrams.T.take(unseen, axis=1).T
        weights, _ = backoffs.look_up(hash_ngrams(ngrams[:, :-1]))
        log_probs[unseen] = weights + self.log_probabilities(ngrams[:, 1:])
        return log_probs

    def word_logs(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-class log probability and its length, including the terminator."""
        log_probs = np.zeros((len(words), self.n_classes))
        lengths = np.zeros(len(words), np.int64)
        for ngrams, word_ids in iter_char_ngrams(words, len(self.orders)):
            offsets = run_offsets(word_ids)
            batch = slice(word_ids[0], word_ids[-1] + 1)
            log_probs[batch] += segment_sums(
                self.log_probabilities(ngrams).astype(np.float64), offsets
            )
            lengths[batch] += np.diff(offsets)
        return log_probs, lengths


@dataclass(frozen=True)
class JoinedModels:
    """Several ``CharacterModels`` concatenated along the class axis, each with its own n-grams."""

    parts: Sequence[CharacterModels]

    @classmethod
    def unpack(cls, packed: Sequence[bytes]) -> Self:
        """Deserialize and combine models serialized by ``CharacterModels.pack``."""
        return cls(list(map(CharacterModels.unpack, packed)))

    def word_logs(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-class log probability and its length, including the terminator."""
        log_probs, lengths = zip(*[part.word_logs(words) for part in self.parts])
        return np.hstack(log_probs), lengths[0]
