"""Exact edit-distance clustering of texts without an all-pairs comparison.

The longer text of a pair is split into segments ("pieces"). Each edit changes at most one, so with
k edits all but k segments also occur in the shorter text, near their original position (Li et al.,
"Pass-Join", 2011). Only these candidate pairs are verified. Every filter is a lower bound on the
edit distance, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgergate.llm.arrays import (
    GOLDEN_GAMMA,
    MIN_KEY,
    distinct,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
    iter_batch_slices,
    segment_sums,
)
from ledgergate.llm.edit_distance import within_edits
from ledgergate.llm.packed_texts import PackedTexts
from ledgergate.llm.words import LOW_BYTE_MASKS, sliding_uint64

MAX_PIECE_CHARS = 9
# Segments are sized so that this many stay unedited; unrelated texts rarely share that many.
SURVIVORS = 2
CHARS_AT_ONCE = 2**16
KEYS_AT_ONCE = 2**15
INDEX_CHARS = 2**23
HITS_AT_ONCE = 2**17
PAIRS_AT_ONCE = 2**14
CROWD = 32
PAIR_BITS = 9
FEW_PAIRS = 16
# Number of bits in a segment key that encode the length of its search window.
SPAN_BITS = 6
# The n-gram hash table of a band of positions has 2**5 slots per position.
CELL_BITS = 5
# At or above this edit limit, an n-gram may repeat many times within a segment's search window.
MANY_EDITS = 128
# Below this edit limit, testing every shift of a segment is faster than a hash table.
MAX_SHIFTS = 640
# Within this many shifts, a half-width segment still rarely matches by chance.
FEW_SHIFTS = 64
# Long matches are extended 64 bytes at a time, read from these offsets.
STRIDE = 8 * np.arange(8, dtype=np.uint8)[:, None]


def find_component_roots(
    texts: pa.Array | PackedTexts,
    max_edit_ratio: Fraction,
    n_shorter: int,
    partition_ids: np.ndarray | None = None,
) -> np.ndarray:
    """Return, for each text, the index of the first text in its connected component.

    ``texts`` must be non-empty UTF-8 strings sorted by character count. Two are linked if their
    edit distance is at most ``max_edit_ratio`` times the longer length, and one is among the first
    ``n_shorter``. This is fastest for texts of similar length.

    Texts with the same nonzero value in ``partition_ids`` are compared with each other elsewhere,
    so links between them are not searched for.
    """
    texts = _TextClusterer(
        texts if isinstance(texts, PackedTexts) else PackedTexts.of([texts]),
        max_edit_ratio,
    )
    segments = texts.pieces()
    # Comparing with the first text of each hot key clusters many near-duplicates in linear time.
    for start in range(0, len(segments), INDEX_CHARS):
        texts.link_first_holders(segments[start : start + INDEX_CHARS])
    del segments
    partition_ids = (
        np.zeros(len(texts.sizes), np.int8) if partition_ids is None else partition_ids
    )
    for partition_id in distinct(partition_ids[:n_shorter]):
        candidate_ids = np.flatnonzero(
            (partition_ids != partition_id) | (partition_id == 0)
        )
        build_ids = np.flatnonzero(partition_ids[:n_shorter] == partition_id)
        for batch in iter_batch_slices(
            lengths_to_offsets(texts.sizes[build_ids]), INDEX_CHARS
        ):
            texts.link_all(candidate_ids, build_ids[batch])
    return texts.roots


class _TextClusterer:
    """Clusters texts by edit distance, tracking components in the union-find array ``roots``.

    An index key packs an n-gram hash, a position, a span and a text ID, in that order. Only probe
    segments have a span: the length of the search window after that position.
    """

    def __init__(self, texts: PackedTexts, max_edit_ratio: Fraction):
        self.texts, self.sizes = texts, texts.sizes
        sizes, size_idx = np.unique(self.sizes, return_inverse=True)
        self.limits = np.array([int(size * max_edit_ratio) for size in sizes.tolist()])[
            size_idx
        ]
        self.width = int(
            (self.sizes // (self.limits + SURVIVORS)).min().clip(1, MAX_PIECE_CHARS)
        )
        self.needed = self.sizes // self.width - self.limits
        self.text_bits = len(texts).bit_length()
        self.place_bits = int(2 * sizes[-1]).bit_length()
        self.roots = np.arange(len(texts), dtype=np.int32)
        self._pair_sets = np.zeros((len(texts), 2**PAIR_BITS // 64), np.uint64)
        self._has_pair_set = np.zeros(len(texts), bool)

    def pieces(self) -> np.ndarray:
        """Return the sorted segment keys of all texts."""
        keys = np.empty((self.sizes // self.width).sum(), np.int64)
        self._fill(keys, np.arange(len(self.sizes)), self.width)
        keys.view(float).sort()
        return keys

    def link_first_holders(self, keys: np.ndarray) -> None:
        """Compare texts that share a hot key (segment and position) with that key's first text."""
        samples = keys[:: CROWD // 2] >> self.text_bits
        common = distinct(samples[1:][samples[1:] == samples[:-1]])
        starts, ends = np.searchsorted(
            keys, np.array([common, common + 1]) << self.text_bits
        )
        hot_idx = np.flatnonzero(ends - starts >= CROWD)
        starts, counts = starts[hot_idx], (ends - starts)[hot_idx]
        first_ids = np.repeat(self._holders(keys[starts]), counts)
        self._link(
            [
                self._frequent_pairs(
                    self._holders(keys[ranges(starts, counts)]), first_ids
                )
            ]
        )

    def link_all(self, candidate_ids: np.ndarray, build_ids: np.ndarray) -> None:
        """Link each text in ``build_ids`` to all matching later texts in ``candidate_ids``."""
        is_in_range = (self.sizes - self.limits)[candidate_ids] <= self.sizes[
            build_ids[-1]
        ]
        probe_ids = candidate_ids[is_in_range & (candidate_ids > build_ids[0])]
        if not len(probe_ids):
            return
        hits, postings = self._hits(probe_ids, build_ids)
        pending, n_pending = [], 0
        for left, starts, counts in self._outside_own_group(hits, postings):
            for batch in _iter_text_aligned_slices(left, counts):
                right = postings.take(ranges(starts[batch], counts[batch]))
                pending.append(
                    self._frequent_pairs(np.repeat(left[batch], counts[batch]), right)
                )
                # Verification is vectorized, which only pays off for large batches.
                if (n_pending := n_pending + pending[-1].shape[1]) >= PAIRS_AT_ONCE:
                    self._link(pending)
                    pending, n_pending = [], 0
        if pending:
            self._link(pending)

    def _holders(self, keys: np.ndarray) -> np.ndarray:
        text_ids = keys.astype(np.int32)
        text_ids &= (1 << self.text_bits) - 1
        return text_ids

    def _fill(
        self,
        keys: np.ndarray,
        text_ids: np.ndarray,
        step: int,
        marks: Callable[[int, np.ndarray], np.ndarray] = lambda _, pos: pos
        << SPAN_BITS,
    ) -> None:
        """Write a key for the ``width``-character n-gram at every ``step``-th position of each text.

        ``marks`` maps a text ID and its 1-based positions to the packed position and span fields.
        """
        sizes = self.sizes[text_ids]
        offsets = lengths_to_offsets((sizes - self.width) // step + 1)
        # Equal-length texts form the rows of a matrix, which avoids per-position lookups.
        for first, end in pairwise(
            run_offsets(sizes + offsets[:-1] // KEYS_AT_ONCE).tolist()
        ):
            size = sizes.item(first)
            symbols = self.texts.rows(text_ids[first:end], size + 7)
            stop = size - self.width + 1
            batch_keys = keys[offsets[first] : offsets[end]].reshape(end - first, -1)
            if self.width > 8:
                # Mix adjacent characters so that eight bytes represent nine characters.
                symbols = symbols[:, :-1] * np.uint8(157) + symbols[:, 1:]
            hashes = _hashes(symbols, min(self.width, 8), step, batch_keys.shape[1])
            hashes >>= 2
            hashes = hashes.view(np.int64)
            hashes &= -1 << self.place_bits + SPAN_BITS + self.text_bits
            hashes += (
                marks(text_ids[first], np.arange(1, stop + 1, step)) << self.text_bits
            )
            np.add(hashes, MIN_KEY + text_ids[first:end, None], out=batch_keys)

    def _index(
        self, probe_ids: np.ndarray, build_ids: np.ndarray, span_unit: int
    ) -> np.ndarray:
        """Build one sorted index of the n-grams of ``build_ids`` and the segments of ``probe_ids``.

        Each segment sorts just before the n-grams it matches. Spans are measured in multiples of
        ``span_unit`` positions, and the index ends with two sentinel keys.
        """
        min_size, max_size = self.sizes[build_ids][[0, -1]].tolist()

        def encode_search_windows(text_id: int, pos: np.ndarray) -> np.ndarray:
            size = self.sizes.item(text_id)
            limit = self.limits.item(text_id)
            max_diff = min(size - min_size, limit)
            min_diff = max(size - max_size, 0)
            # Edits before a segment shift it; later edits must cover the remaining length difference.
            back = (limit + max_diff) // 2
            ahead = (limit - min_diff) // 2
            # The required matches are among the segments with no more edits than segments on either
            # side. If repeated n-grams are deduplicated, the full window must be searched instead.
            if self.limits[build_ids[0]] < MANY_EDITS:
                n_before = np.arange(len(pos))
                back = np.minimum(np.minimum(n_before, back), n_before[::-1] + max_diff)
                ahead = np.minimum(
                    np.minimum(n_before, ahead), n_before[::-1] - min_diff
                )
            starts = np.maximum(pos - back - 1, 0)
            return starts << SPAN_BITS | np.maximum(
                -((starts - pos - ahead) // span_unit), 1
            )

        n_grams = (self.sizes[build_ids] - self.width + 1).sum()
        keys = np.empty(
            n_grams + (self.sizes[probe_ids] // self.width).sum() + 2, np.int64
        )
        self._fill(keys, build_ids, 1)
        self._fill(keys[n_grams:], probe_ids, self.width, encode_search_windows)
        keys[:-2].view(float).sort()
        keys[-2:] = 2**63 - 1
        return keys

    def _is_no_echo(self, ngrams: np.ndarray, limit: int) -> np.ndarray:
        """Return a mask keeping the first and last of each run of nearby duplicate n-grams in a text.

        A search window covers at least ``limit`` consecutive positions, so one of them still matches.
        """
        bucket_keys = (
            ngrams | (1 << limit.bit_length() - 1) - 1 << SPAN_BITS + self.text_bits
        )
        is_boundary = bucket_keys[1:] != bucket_keys[:-1]
        keep_mask = np.ones(len(ngrams), bool)
        keep_mask[1:-1] = is_boundary[1:] | is_boundary[:-1]
        return keep_mask

    def _hits(
        self, probe_ids: np.ndarray, build_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Probe the n-gram index and return the hits, sorted by text ID, and the postings.

        Each hit is a column of (text ID, first posting, posting count) for a segment with matches.
        The postings hold the text ID of each n-gram.
        """
        limit = self.limits.item(build_ids[0])
        max_span = 3 * self.limits.item(probe_ids[-1]) // 2 + 1
        span_unit = -(-max_span // (2**SPAN_BITS - 1))
        keys = self._index(probe_ids, build_ids, span_unit)
        text_mask = (1 << self.text_bits) - 1
        span_mask = 2**SPAN_BITS - 1 << self.text_bits
        all_hits, write_pos = [], len(keys) - 2
        # Iterate backwards to compact the n-grams in place at the end of the index.
        for end in range(write_pos, 0, -KEYS_AT_ONCE):
            batch_keys = keys[max(end - KEYS_AT_ONCE, 0) : end]
            is_ngram = batch_keys & span_mask == 0
            starts = np.flatnonzero(~is_ngram)
            segments = batch_keys.take(starts)
            ngrams = batch_keys.take(np.flatnonzero(is_ngram))
            starts -= np.arange(len(starts))
            if limit >= MANY_EDITS:
                keep_mask = self._is_no_echo(ngrams, limit)
                ngrams = ngrams[keep_mask]
                starts = lengths_to_offsets(keep_mask).take(starts)
            write_pos -= len(ngrams)
            tail = keys[write_pos:]
            tail[: len(ngrams)] = ngrams
            end_keys = (segments & span_mask) * (span_unit << SPAN_BITS) + segments
            # Most segments match no n-gram, or a single one that is not from an earlier text.
            hit = np.flatnonzero(tail.take(starts) < end_keys)
            left = segments.take(hit) & text_mask
            starts = starts.take(hit)
            end_keys = end_keys.take(hit)
            multi_hit = np.flatnonzero(tail[1:].take(starts) < end_keys)
            ends = starts + (tail.take(starts) & text_mask < left)
            end_keys = end_keys.take(multi_hit)
            ends[multi_hit] = tail[
                : tail.searchsorted(end_keys.max(initial=0))
            ].searchsorted(end_keys)
            hits = np.array([left, write_pos + starts, ends - starts], np.int32)
            all_hits.append(hits.take(np.flatnonzero(ends > starts), axis=1))
        n_grams = len(keys) - 2 - write_pos
        for offset in range(0, n_grams, KEYS_AT_ONCE):
            batch_keys = keys[write_pos + offset : write_pos + offset + KEYS_AT_ONCE]
            keys.view(np.int32)[offset : offset + len(batch_keys)] = self._holders(
                batch_keys
            )
        # Release the remaining views so the index can shrink to the postings now at its start.
        del batch_keys, tail
        keys.resize(n_grams // 2 + 1, refcheck=False)
        all_hits = np.hstack(all_hits)
        all_hits[1] -= write_pos
        sort_keys = (
            (all_hits[0].astype(np.int64) << 31)
            + np.arange(all_hits.shape[1])
            + MIN_KEY
        )
        sort_keys.view(float).sort()
        return (
            all_hits.take(sort_keys & 2**31 - 1, axis=1),
            keys.view(np.int32)[:n_grams],
        )

    def _outside_own_group(
        self, hits: np.ndarray, postings: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield text-aligned batches of ``hits``, skipping long posting runs in a text's own component.

        Components only ever merge, so a run within one component stays within one.
        """
        left, starts, counts = hits
        is_hot = (counts >= CROWD) & (self.roots.take(left) != left)
        if counts[is_hot].sum() <= len(postings):
            yield hits
            return
        runs = [
            np.int32(
                pos
                + run_offsets(self.roots.take(postings[pos : pos + CHARS_AT_ONCE]))[1:]
            )
            for pos in range(0, len(postings), CHARS_AT_ONCE)
        ]
        runs = np.concatenate([[0], *runs], dtype=np.int32)
        stops = starts + counts
        first_runs = np.zeros_like(left)
        n_runs = np.ones_like(left)
        first_runs[is_hot] = np.searchsorted(runs, starts[is_hot], "right") - 1
        n_runs[is_hot] = np.searchsorted(runs, stops[is_hot]) - first_runs[is_hot]
        for batch in _iter_text_aligned_slices(left, n_runs):
            run_idx = ranges(first_runs[batch], n_runs[batch])
            hit_idx = batch.start + offsets_to_segment_ids(
                lengths_to_offsets(n_runs[batch])
            )
            is_unlinked = (
                self.roots[postings[runs[run_idx]]] != self.roots[left[hit_idx]]
            )
            keep_idx = np.flatnonzero(is_unlinked | ~is_hot[hit_idx])
            run_idx = run_idx[keep_idx]
            hit_idx = hit_idx[keep_idx]
            run_starts = np.maximum(starts[hit_idx], runs[run_idx])
            run_ends = np.where(
                is_hot[hit_idx],
                np.minimum(stops[hit_idx], runs[run_idx + 1]),
                stops[hit_idx],
            )
            yield np.array([left[hit_idx], run_starts, run_ends - run_starts], np.int32)

    def _frequent_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return unlinked pairs that pass the count and length filters, as (later, earlier) columns."""
        if not len(left):
            return np.empty((2, 0), np.int64)
        # Relative to the smallest left ID, pairs usually fit in 32 bits, which sort much faster.
        first, last = int(left.min()), int(left.max())
        fits_int32 = last - first + 1 << self.text_bits <= 2**31
        pairs = np.subtract(left, first, dtype=np.int32 if fits_int32 else np.int64)
        pairs <<= self.text_bits
        pairs |= right
        pairs.sort()
        lag = int(self.needed[first : last + 1].min()) - 1
        pairs = pairs[lag:][pairs[lag:] == pairs[: max(len(pairs) - lag, 0)]]
        offsets = run_offsets(pairs)
        pairs = pairs[offsets[:-1]].astype(np.int64)
        left = first + (pairs >> self.text_bits)
        right = self._holders(pairs)
        is_candidate = (right < left) & (np.diff(offsets) + lag >= self.needed[left])
        is_candidate &= self.roots[left] != self.roots[right]
        is_candidate &= self.sizes[left] - self.sizes[right] <= self.limits[left]
        return np.array([left[is_candidate], right[is_candidate]])

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairs that pass the character bigram filter.

        Each column holds the left ID, the right ID and its rank among the left text's candidates.
        """
        # One edit changes at most two bigrams.
        missing = self._character_pairs(left) & ~self._character_pairs(right)
        missing = np.bitwise_count(missing).sum(axis=1, dtype=np.int16)
        passed = np.flatnonzero(missing <= 2 * self.limits[left])
        # Rank each text's most likely matches first, so that most of the rest can be skipped.
        passed = passed[np.argsort(left[passed] << PAIR_BITS + 1 | missing[passed])]
        return np.array(
            [left[passed], right[passed], ranges(0, np.diff(run_offsets(left[passed])))]
        )

    def _link(self, pair_batches: list[np.ndarray]) -> None:
        """Verify ``_candidates`` in rank order, skipping pairs already in the same component."""
        pairs = self._candidates(*np.hstack(pair_batches))
        rank_limit = 1
        while (pairs := pairs[:, self.roots[pairs[0]] != self.roots[pairs[1]]]).size:
            self._compare(*pairs[:2, pairs[2] < rank_limit])
            pairs = pairs[:, pairs[2] >= rank_limit]
            rank_limit = 8 * rank_limit

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair that is within its edit limit."""
        n_unmatched = np.empty(len(left), np.int64)
        limits = self.limits[left]
        if limits.max(initial=0) < MAX_SHIFTS:
            n_rows = 2 * CHARS_AT_ONCE // self.sizes.item(-1) + 1
            for batch in (
                slice(start, start + n_rows) for start in range(0, len(left), n_rows)
            ):
                n_unmatched[batch] = self._n_unmatched_pieces(left[batch], right[batch])
        else:
            for batch in iter_batch_slices(
                lengths_to_offsets(self.sizes[left]), CHARS_AT_ONCE
            ):
                n_unmatched[batch] = self._n_lost_pieces(left[batch], right[batch])
        passed = np.flatnonzero(n_unmatched <= limits)
        if not len(passed):
            return
        # Sort by length difference so that each batch is aligned on the same few diagonals.
        passed = passed[np.argsort((self.sizes[left] - self.sizes[right])[passed])]
        left, right = left[passed], right[passed]
        for batch in iter_batch_slices(
            lengths_to_offsets(self.limits[left] + 1), CHARS_AT_ONCE
        ):
            text_ids, pairs = np.unique(
                [left[batch], right[batch]], return_inverse=True
            )
            is_match = _fit(
                self.texts.spelled(text_ids), pairs, self.limits[left[batch]]
            )
            for pair in text_ids[pairs.T[is_match]].tolist():
                low, high = sorted(map(self._root, pair))
                self.roots[high] = low
        while (self.roots[self.roots] != self.roots).any():
            self.roots = self.roots[self.roots]

    def _n_unmatched_pieces(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count, per pair, the left text's short segments with no nearby hash match in the right.

        Each requires a separate edit, so this is a lower bound on the edit distance. Most segments
        are unmatched for texts that share only a few words.
        """
        limits = self.limits[left]
        sizes = self.sizes[left]
        band = int(limits.max()) + 1
        width = max(self.width // 2, 1) if band <= FEW_SHIFTS else self.width // 2 + 1
        n_segments = int(sizes.max()) // width
        n_steps = -(-band // width)
        n_columns = n_segments + n_steps
        length = n_columns * width + 7
        back_shifts = (limits + sizes - self.sizes[right]) // 2

        def hash_to_uint16(rows: np.ndarray, first: int) -> np.ndarray:
            return (
                _hashes(rows, width, width, n_columns, first)
                .view("<u2")
                .ravel()[3::4]
                .copy()
            )

        # Segments and n-grams share a layout, so one comparison tests a shift for all pairs.
        segments = hash_to_uint16(self.texts.rows(left, length), 0)
        symbols = self.texts.rows(right, length, back_shifts)
        is_match = np.zeros(len(segments), bool)
        for phase in range(width):
            ngrams = hash_to_uint16(symbols, phase)
            for step in range(len(range(phase, band, width))):
                is_match[: len(ngrams) - step] |= (
                    segments[: len(ngrams) - step] == ngrams[step:]
                )
        is_segment = np.arange(n_columns) < (sizes // width)[:, None]
        return (is_segment > is_match.reshape(-1, n_columns)).sum(
            axis=1, dtype=np.int32
        )

    def _n_lost_pieces(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count unmatched segments with a hash table, at a cost independent of the edit limit."""
        width = -(-2 * self.width // 3)
        limits = self.limits[left]
        sizes = self.sizes[left]
        band = int(limits.max()) + 1
        bits = band.bit_length() + CELL_BITS
        factor = GOLDEN_GAMMA << np.uint64(64 - 8 * width)
        ngrams = (
            sliding_uint64(self.texts.symbols_of(right)) * factor >> 64 - bits
        ).view(int)
        starts = lengths_to_offsets(self.sizes[right])[:-1]
        n_bands = len(ngrams) // band + 1
        seen = np.zeros(n_bands + 2 << bits, bool)
        seen[ngrams + np.repeat(np.arange(n_bands) << bits, band)[: len(ngrams)]] = True

        counts = sizes // width
        positions = ranges(0, counts) * width
        idx = positions + np.repeat(lengths_to_offsets(sizes)[:-1], counts)
        segments = (
            sliding_uint64(self.texts.symbols_of(left))[idx] * factor >> 64 - bits
        ).view(int)
        # A segment's search window lies within two adjacent bands.
        positions += np.repeat(
            starts - (limits + sizes - self.sizes[right]) // 2, counts
        )
        slots = (np.maximum(positions, 0) // band << bits) + segments
        is_match = seen.take(slots) | seen.take(slots + (1 << bits))
        return counts - segment_sums(
            is_match.astype(np.int32), lengths_to_offsets(counts)
        )

    def _character_pairs(self, text_ids: np.ndarray) -> np.ndarray:
        """Return a cached bitset of hashed character bigrams for each text."""
        new_ids = distinct(text_ids[~self._has_pair_set[text_ids]])
        self._has_pair_set[new_ids] = True
        for batch in iter_batch_slices(
            lengths_to_offsets(self.sizes[new_ids]), CHARS_AT_ONCE
        ):
            batch_ids = new_ids[batch]
            bigrams = (
                sliding_uint64(self.texts.symbols_of(batch_ids)) & LOW_BYTE_MASKS[2]
            )
            slots = (bigrams * GOLDEN_GAMMA >> 64 - PAIR_BITS).view(int)
            # Send the bigram that would cross the end of its text to a spare slot.
            slots[np.cumsum(self.sizes[batch_ids]) - 1] = 2**PAIR_BITS
            seen = np.zeros((len(batch_ids), 2**PAIR_BITS + 1), bool)
            slots += np.repeat(
                np.arange(0, seen.size, seen.shape[1]), self.sizes[batch_ids]
            )
            seen.ravel()[slots] = True
            self._pair_sets[batch_ids] = np.packbits(seen[:, :-1], axis=1).view(
                np.uint64
            )
        return self._pair_sets.take(text_ids, axis=0)

    def _root(self, text_id: int) -> int:
        while (parent := self.roots.item(text_id)) != text_id:
            self.roots[text_id] = self.roots[parent]
            text_id = parent
        return text_id


def _iter_text_aligned_slices(
    text_ids: np.ndarray, weights: np.ndarray
) -> Iterator[slice]:
    """Yield slices of sorted ``text_ids`` with bounded weight, never splitting a text's entries."""
    text_offsets = run_offsets(text_ids)
    for batch in iter_batch_slices(
        lengths_to_offsets(weights)[text_offsets], HITS_AT_ONCE
    ):
        yield slice(text_offsets[batch.start], text_offsets[batch.stop])


def _hashes(
    rows: np.ndarray, width: int, step: int, count: int, first: int = 0
) -> np.ndarray:
    """Hash up to eight symbols at ``count`` positions per row. The high bits are the best mixed."""
    limbs = np.ndarray(
        (len(rows), count), "<u8", rows, first, (rows.shape[1], step)
    ).copy()
    limbs *= GOLDEN_GAMMA << np.uint64(64 - 8 * width)
    return limbs


def _fit(texts: list[str], pairs: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Return whether the two texts in each column of ``pairs`` are within their edit limit."""
    is_match = np.ones(len(limits), bool)
    if len(limits) > FEW_PAIRS:
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        symbols = code_points.astype(np.uint8)
        non_ascii = np.flatnonzero(code_points >= 128)
        ranks = np.cumsum(np.bincount(code_points[non_ascii], minlength=1) > 0)
        symbols[non_ascii] = ranks[code_points[non_ascii]] + 127
        is_match = _symbols_within_edits(
            symbols, np.array(list(map(len, texts))), pairs, limits
        )
        # If the alphabet does not fit in a byte, matches may be false positives and are rechecked.
        if ranks[-1] <= 128:
            return is_match
    for i in np.flatnonzero(is_match):
        is_match[i] = within_edits(
            texts[pairs[0, i]], texts[pairs[1, i]], limits.item(i)
        )
    return is_match


def _symbols_within_edits(
    symbols: np.ndarray, sizes: np.ndarray, pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Check byte sequence pairs against their edit limits with vectorized Ukkonen's algorithm."""
    left_starts, right_starts = lengths_to_offsets(sizes)[pairs]
    ends, target_diags, max_edits = (
        left_starts + sizes[pairs[0]],
        sizes[pairs[1]] - sizes[pairs[0]],
        limits.max(),
    )
    # Pad the buffer: a diagonal can overrun its text by one stride, plus nine positions per edit.
    symbols = np.concatenate(
        [symbols, np.zeros(12 * max_edits + 24 * len(STRIDE), np.uint8)]
    )
    limbs = sliding_uint64(symbols)
    # Furthest position reached in the left text with the edits so far, by diagonal and pair.
    frontier, main_diag = (
        np.full((2 * max_edits + 3, len(limits)), -(2**40)),
        max_edits + 1,
    )
    frontier[main_diag] = left_starts - 1
    is_match, pair_ids = np.zeros(len(limits), bool), np.arange(len(limits))
    start_gaps = right_starts - left_starts
    for edits in range(max_edits + 1):
        low = max(-edits, (target_diags - limits).min() + edits)
        high = min(edits, (target_diags + limits).max() - edits)
        band = frontier[main_diag + low - 1 : main_diag + high + 2]
        left_pos = np.maximum(band[1:-1], band[2:])
        left_pos += 1
        np.maximum(left_pos, band[:-2], out=left_pos)
        right_pos = left_pos + start_gaps
        right_pos += np.arange(low, high + 1)[:, None]
        left_pos = left_pos.ravel()
        right_pos = right_pos.ravel()
        # Most diagonals mismatch on their first character.
        active = np.flatnonzero(symbols.take(left_pos) == symbols.take(right_pos))
        positions = left_pos.take(active)
        gaps = right_pos.take(active) - positions
        steps = _count_matching_bytes(limbs, positions, gaps)
        left_pos[active] = positions + steps
        pending = np.flatnonzero(steps == 8)
        while len(
            pending := pending[
                left_pos[active[pending]] < ends[active[pending] % len(limits)]
            ]
        ):
            active, gaps = active[pending], gaps[pending]
            steps = _count_matching_bytes(limbs, left_pos[active] + STRIDE, gaps)
            steps = np.where(steps == 8, 8 * len(STRIDE), steps + STRIDE).min(axis=0)
            left_pos[active] += steps
            pending = np.flatnonzero(steps == 8 * len(STRIDE))
        band[1:-1] = left_pos.reshape(-1, len(limits))
        reached_end = frontier[main_diag + target_diags, np.arange(len(limits))] >= ends
        is_match[pair_ids[reached_end & (edits <= limits)]] = True
        remaining = np.flatnonzero(~reached_end & (edits < limits))
        if not len(remaining):
            break
        if len(remaining) < 0.8 * len(limits):
            frontier, pair_ids, start_gaps, ends, target_diags, limits = (
                array.take(remaining, axis=-1)
                for array in (
                    frontier,
                    pair_ids,
                    start_gaps,
                    ends,
                    target_diags,
                    limits,
                )
            )
    return is_match


def _count_matching_bytes(
    limbs: np.ndarray, positions: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, up to 8 bytes, at ``positions`` and ``positions + gaps``."""
    diff_bits = limbs[positions] ^ limbs[positions + gaps]
    return np.bitwise_count(diff_bits - 1 & ~diff_bits) >> 3
