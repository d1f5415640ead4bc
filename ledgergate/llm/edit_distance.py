"""Levenshtein distance and edit distance threshold checks."""

from __future__ import annotations

ANCHOR_CHARS = 8
PIECE_CHARS = 4
STRIP_CHARS = 256


def within_edits(one: str, other: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between the two texts is at most ``limit``."""
    if abs(len(one) - len(other)) > limit:
        return False
    one, other = _strip_common_affixes(one, other)
    if _count_anchored_edits(one, other, limit) <= limit:
        return True
    return _count_missing_pieces(one, other, limit) <= limit and _within_band(
        one, other, limit
    )


def edit_distance(one: str, other: str) -> int:
    """Compute Levenshtein distance with Myers's bit-vector algorithm, using integers as columns."""
    if not one:
        return len(other)
    rises, falls = _last_column(
        _build_char_bitmasks(one), other, len(one), (1 << len(one)) - 1, 0
    )
    return len(other) + rises.bit_count() - falls.bit_count()


def _within_band(one: str, other: str, limit: int) -> bool:
    """Check the distance using only the rows of each column strip reachable in ``limit`` edits.

    Distances never decrease along a diagonal, so the final cell's diagonal allows early rejection.
    """
    char_masks = _build_char_bitmasks(one)
    length_diff = len(one) - len(other)
    top = bottom = top_distance = rises = falls = 0
    for start in range(0, len(other), STRIP_CHARS):
        strip = other[start : start + STRIP_CHARS]
        end = start + len(strip)
        n_dropped = max(start - (limit - length_diff) // 2, 0) - top
        top_distance += _distance_delta(rises, falls, n_dropped) + len(strip)
        top, rises, falls = top + n_dropped, rises >> n_dropped, falls >> n_dropped
        n_retained = bottom - top
        bottom = min(end + (limit + length_diff) // 2, len(one))
        row_mask = (1 << bottom - top) - 1
        band_masks = {
            char: char_masks.get(char, 0) >> top & row_mask for char in set(strip)
        }
        rises |= row_mask >> n_retained << n_retained
        rises, falls = _last_column(band_masks, strip, bottom - top, rises, falls)
        if (
            end + length_diff >= 0
            and top_distance + _distance_delta(rises, falls, end + length_diff - top)
            > limit
        ):
            return False
    return True


def _build_char_bitmasks(text: str) -> dict[str, int]:
    char_masks: dict[str, int] = {}
    for start in range(0, len(text), STRIP_CHARS):
        strip_masks: dict[str, int] = {}
        for offset, char in enumerate(text[start : start + STRIP_CHARS]):
            strip_masks[char] = strip_masks.get(char, 0) | 1 << offset
        for char, mask in strip_masks.items():
            char_masks[char] = char_masks.get(char, 0) | mask << start
    return char_masks


def _distance_delta(rises: int, falls: int, n_rows: int) -> int:
    row_mask = (1 << n_rows) - 1
    return (rises & row_mask).bit_count() - (falls & row_mask).bit_count()


def _last_column(
    places: dict[str, int], other: str, n_rows: int, rises: int, falls: int
) -> tuple[int, int]:
    """Advance one column per character and return the +1 and -1 vertical delta bit vectors."""
    row_mask = (1 << n_rows) - 1
    for char in other:
        match_mask = places.get(char, 0) | falls
        diagonal_zero = ((match_mask & rises) + rises) ^ rises | match_mask
        horizontal_pos = (falls | row_mask ^ (diagonal_zero | rises)) << 1 | 1
        horizontal_neg = (rises & diagonal_zero) << 1
        rises = (
            horizontal_neg | row_mask ^ (diagonal_zero | horizontal_pos)
        ) & row_mask
        falls = horizontal_pos & diagonal_zero & row_mask
    return rises, falls


def _count_anchored_edits(one: str, other: str, max_shift: int) -> int:
    """Return an upper bound on edit distance by recursively splitting at a shared substring.

    The alignment may be suboptimal, but it is fast and accepts nearly all true duplicates.
    """
    for start in (len(one) // 2, len(one) // 3):
        anchor = one[start : start + ANCHOR_CHARS]
        match_start = other.find(
            anchor, max(0, start - max_shift), start + max_shift + ANCHOR_CHARS
        )
        if len(anchor) == ANCHOR_CHARS and match_start >= 0:
            halves = (one[:start], other[:match_start]), (
                one[start:],
                other[match_start:],
            )
            return sum(
                _count_anchored_edits(*_strip_common_affixes(*half), max_shift)
                for half in halves
            )
    return max(len(one), len(other))


def _count_missing_pieces(one: str, other: str, max_shift: int) -> int:
    """Count the chunks of ``one`` not found in ``other`` within ``max_shift`` of their offset.

    Each missing chunk requires a separate edit, which rejects nearly all unrelated texts.
    """
    return sum(
        other.find(
            one[start : start + PIECE_CHARS],
            max(0, start - max_shift),
            start + max_shift + PIECE_CHARS,
        )
        < 0
        for start in range(0, len(one), PIECE_CHARS)
    )


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    for _ in ("front", "back"):
        prefix_length = _common_prefix_length(one, other)
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]
    return one, other


def _common_prefix_length(one: str, other: str) -> int:
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
