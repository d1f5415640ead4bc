"""Detect licence notices, including reworded ones, anywhere in a text.

Texts are split into overlapping windows, with one window scale per template size class. Each
window's MinHash bands retrieve candidate templates, which are then verified by their exact shingle
containment in the window. The scan runs in a single pass with no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgergate.llm.arrays import (
    SortedHashIndex,
    distinct,
    mix64,
    generate_odd_constants,
    ranges,
)
from ledgergate.llm.license_notices import NOTICES
from ledgergate.llm.tasks import make_text_udf
from ledgergate.llm.words import LETTERS_AND_DIGITS, Words

SHINGLE_WORDS = 2
BAND_ROWS = 2
# Capped because all templates are sent to every task.
MAX_TEMPLATE_WORDS = 1_000_000
CHUNK_BYTES = 2**19
VALUE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class Template:
    """A notice's shingles, their hashes, and the minimum shared count for a match (``needs``)."""

    license: str
    shingles: frozenset[tuple[bytes, ...]]
    hashes: np.ndarray
    needs: int


class Match(NamedTuple):
    """A template match over the word range ``[first, end)``. The best match sorts first."""

    shortfall: int
    first: int
    end: int
    license: str
    containment: float


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    containment: float = 0.8,
    max_miss_rate: float = 1e-6,
) -> DataFrame:
    """Return each row's ``doc_id`` and its licence ``matches``, ordered by position in the text.

    Each match holds the ``license``, the ``containment`` of the notice's word bigrams, and
    ``start`` and ``end`` (exclusive) offsets in code points. ASCII case and punctuation are
    ignored. A passage that is no longer than a notice and meets the ``containment`` threshold is
    missed with probability at most ``max_miss_rate``. When matches overlap, the one that accounts
    for the most words is kept.

    Null or empty texts have no matches. Rows are scanned independently, regardless of their ids.
    """
    scales = _build_window_scales(notices, containment, max_miss_rate)

    def find_licenses(texts: pa.Array) -> dict:
        words = Words(texts, LETTERS_AND_DIGITS)
        hashes, _ = words.shingles(SHINGLE_WORDS)
        matches = {
            match
            for scale in scales
            for template, start, end in scale.retrieve(words, hashes)
            if (match := _verify_match(template, words, start, end))
        }
        return {"matches": _group_matches_by_text(_remove_overlaps(matches), words)}

    schema = "matches array<struct<license string, containment double, start long, end long>>"
    scan_result = make_text_udf(find_licenses, schema, CHUNK_BYTES)("text")
    return docs.select("doc_id", scan_result["matches"].alias("matches"))


def compute_num_bands(jaccard: float, max_miss_rate: float) -> int:
    """Return the LSH band count that keeps misses within ``max_miss_rate`` at this similarity."""
    return math.ceil(math.log(max_miss_rate) / math.log1p(-(jaccard**BAND_ROWS)))


class WindowScale:
    """An LSH index of templates up to two strides long, queried with windows of three strides.

    Any occurrence of such a template is therefore fully contained in at least one window.
    """

    def __init__(
        self, stride: int, templates: Sequence[Template], max_miss_rate: float
    ):
        self._stride = stride
        self._width = 3 * stride
        self._templates = templates
        self._least_needed = min(template.needs for template in templates)
        self._known = SortedHashIndex(
            distinct(np.concatenate([t.hashes for t in templates]))
        )
        jaccard = min(
            t.needs / (self._width + len(t.shingles) - t.needs) for t in templates
        )
        self._multipliers = generate_odd_constants(
            BAND_ROWS * compute_num_bands(jaccard, max_miss_rate), seed=1
        )
        bands = np.concatenate(
            [self._bands(template.hashes[None]) for template in templates]
        )
        order = np.argsort(bands, axis=None)
        self._sorted_bands = bands.ravel()[order]
        self._template_nos = order // bands.shape[1]

    def retrieve(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[Template, int, int]]:
        """Yield each template that shares a band with a window, with the window's word range."""
        all_starts, all_ends = self._windows(words, hashes)
        batch_size = max(
            1, VALUE_BATCH_SIZE // max(self._width, len(self._multipliers))
        )
        for i in range(0, len(all_starts), batch_size):
            starts = all_starts[i : i + batch_size]
            ends = all_ends[i : i + batch_size]
            positions = np.minimum(
                starts[:, None] + np.arange(self._width), ends[:, None] - 1
            )
            bands = self._bands(hashes[positions])
            hit_starts = np.searchsorted(self._sorted_bands, bands.ravel())
            n_hits = (
                np.searchsorted(self._sorted_bands, bands.ravel(), "right") - hit_starts
            )
            windows = np.repeat(np.arange(bands.size) // bands.shape[1], n_hits)
            pairs = (
                windows * len(self._templates)
                + self._template_nos[ranges(hit_starts, n_hits)]
            )
            for window, template_idx in zip(
                *divmod(distinct(pairs), len(self._templates))
            ):
                yield self._templates[template_idx], starts[window], ends[
                    window
                ] + SHINGLE_WORDS - 1

    def _windows(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle ranges of windows that contain enough template shingles to match."""
        hits = np.flatnonzero(self._known.find(hashes) >= 0)
        text_starts = words.offsets[np.searchsorted(words.offsets, hits, "right") - 1]
        window_starts = (
            hits - (hits - text_starts) % self._stride - self._stride * np.c_[0:3]
        )
        starts, n_hits = np.unique(
            window_starts[window_starts >= text_starts], return_counts=True
        )
        starts = starts[n_hits >= self._least_needed]
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
        return starts, np.minimum(starts + self._width, text_ends - SHINGLE_WORDS + 1)

    def _bands(self, hash_sets: np.ndarray) -> np.ndarray:
        minhashes = hash_sets[:, :1] * self._multipliers
        for column in hash_sets.T[1:]:
            np.minimum(minhashes, column[:, None] * self._multipliers, out=minhashes)
        return mix64(minhashes).reshape(len(hash_sets), BAND_ROWS, -1).sum(axis=1)


def _build_window_scales(
    notices: Mapping[str, Sequence[str]], containment: float, max_miss_rate: float
) -> list[WindowScale]:
    names = [name for name, texts in notices.items() for _ in texts]
    texts = pa.array(
        [text for texts in notices.values() for text in texts], pa.string()
    )
    words = Words(texts, LETTERS_AND_DIGITS)
    if words.offsets[-1] > MAX_TEMPLATE_WORDS or (words.counts < SHINGLE_WORDS).any():
        raise ValueError(
            f"notices need {SHINGLE_WORDS} words each, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    hashes, _ = words.shingles(SHINGLE_WORDS)
    by_stride = defaultdict(list)
    for name, start, end in zip(names, words.offsets, words.offsets[1:]):
        shingles = _extract_shingles(words, start, end)
        min_shared = math.ceil(round(containment * len(set(shingles)), 9))
        template = Template(
            name, frozenset(shingles), hashes[start:][: len(shingles)], min_shared
        )
        by_stride[max(1, 2 ** (len(shingles) - 1).bit_length() // 2)].append(template)
    return [
        WindowScale(stride, templates, max_miss_rate)
        for stride, templates in by_stride.items()
    ]


def _extract_shingles(words: Words, start: int, end: int) -> list[tuple[bytes, ...]]:
    tokens = words.between(start, end)
    return list(zip(*[tokens[offset:] for offset in range(SHINGLE_WORDS)]))


def _verify_match(
    template: Template, words: Words, start: int, end: int
) -> Match | None:
    """Return the window's shortest span with all shared shingles, or None if too few are shared."""
    shingles = _extract_shingles(words, start, end)
    shared = template.shingles.intersection(shingles)
    if len(shared) < template.needs:
        return None
    last_seen, spans = {}, []
    for position, shingle in enumerate(shingles, start):
        if shingle in shared:
            last_seen[shingle] = position
            if len(last_seen) == len(shared):
                spans.append((position - min(last_seen.values()), position))
    length, last = min(spans)
    size = len(template.shingles)
    span = last - length, last + SHINGLE_WORDS
    return Match(size - 2 * len(shared), *span, template.license, len(shared) / size)


def _remove_overlaps(matches: set[Match]) -> list[Match]:
    covered_positions, selected = set(), []
    for match in sorted(matches):
        if covered_positions.isdisjoint(range(match.first, match.end)):
            covered_positions.update(range(match.first, match.end))
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def _group_matches_by_text(matches: list[Match], words: Words) -> list[list[tuple]]:
    """Group matches by text, converting word indices to code point offsets."""
    continuation_offsets = np.flatnonzero(words.original & 0xC0 == 0x80)
    by_text = [[] for _ in words.counts]
    for match in matches:
        text_idx = np.searchsorted(words.offsets, match.first, "right") - 1
        offsets = [
            words.byte_offsets[text_idx],
            words.starts[match.first],
            words.ends[match.end - 1],
        ]
        base, start, end = offsets - np.searchsorted(continuation_offsets, offsets)
        by_text[text_idx].append(
            (match.license, match.containment, start - base, end - base)
        )
    return by_text
