"""Banded edit distance (Ukkonen, 1985), computed bit-parallel with the band stored in one integer (Hyyrö, 2003)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

_INITIAL_BAND_WIDTH = 256


def within_edit_distance(
    a: Sequence[Hashable], b: Sequence[Hashable], max_distance: int
) -> bool:
    """Check whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_distance``.

    The band starts narrow and is widened as needed, so long, similar sequences are aligned quickly.
    """
    band_width = _INITIAL_BAND_WIDTH
    while band_width < max_distance:
        if banded_distance(a, b, band_width) is not None:
            return True
        band_width *= 8
    return banded_distance(a, b, max_distance) is not None


def banded_distance(
    a: Sequence[Hashable], b: Sequence[Hashable], max_distance: int
) -> int | None:
    """Return the edit distance, or None above ``max_distance``. Only diagonals reachable within it are computed."""
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    distance = len(longer) - len(shorter)
    if distance > max_distance:
        return None
    upper_width = (max_distance - distance) // 2
    lower_width = distance + upper_width
    bottom_bit = 1 << upper_width + lower_width
    target_bit = 1 << lower_width
    band_mask = 2 * bottom_bit - 1
    # Bit vectors of the +1 and -1 vertical deltas in the current column. The band moves down one row per column.
    vert_pos = band_mask >> upper_width << upper_width
    vert_neg = 0
    # For each item, the last column at which it entered the band, and its match bitmask at that column.
    match_masks: dict[Hashable, tuple[int, int]] = {}
    for column in range(-lower_width, len(shorter)):
        if column + lower_width < len(longer):
            last_column, mask = match_masks.get(
                item := longer[column + lower_width], (column, 0)
            )
            match_masks[item] = column, mask >> column - last_column | bottom_bit
        if column < 0:
            continue
        last_column, mask = match_masks.get(shorter[column], (column, 0))
        matches = mask >> column - last_column
        diag_zero = (
            (matches & vert_pos) + vert_pos ^ vert_pos | matches | vert_neg
        ) & band_mask
        if not diag_zero & target_bit and (distance := distance + 1) > max_distance:
            return None
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        vert_pos = diag_zero & vert_pos | band_mask ^ (diag_zero >> 1 | horiz_pos)
        vert_neg = diag_zero >> 1 & horiz_pos
    return distance
