"""Re-Pair compression (Larsson and Moffat, 2000): encode an id sequence as pair rules and a shorter symbol sequence."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

# Multiplying by an odd number permutes 32-bit values, giving a collision-free pseudorandom tie-breaker.
_HASH_MULTIPLIER = 0x9E3779B1
_INDEX_DTYPE = np.int32
_CLOSED = 0


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and its compressed sequence.

    Symbol ``first_rule + i`` represents the pair ``rules[i]`` and expands to ``lengths[i]`` ids. Symbols below
    ``first_rule`` are terminals (literal ids).
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _length_of(self) -> np.ndarray:
        return np.concatenate([np.ones(self.first_rule, _INDEX_DTYPE), self.lengths])

    @cached_property
    def _bounds(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self._length_of[self.sequence])])

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, using rule lengths to skip rules outside that range."""
        ids = np.empty(stop - start, "<u4")
        window = slice(
            np.searchsorted(self._bounds, start, "right") - 1,
            np.searchsorted(self._bounds, stop),
        )
        symbols = self.sequence[window]
        offsets = self._bounds[window] - start
        needs_trim = (self._bounds[window.start], self._bounds[window.stop]) != (
            start,
            stop,
        )
        left_symbols, right_symbols = self.rules.T
        while len(symbols):
            if needs_trim:
                in_range = (offsets < len(ids)) & (
                    offsets + self._length_of[symbols] > 0
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            leaf_idx = np.flatnonzero(symbols < self.first_rule)
            rule_idx = np.flatnonzero(symbols >= self.first_rule)
            ids[offsets[leaf_idx]] = symbols[leaf_idx]
            rules = symbols[rule_idx] - self.first_rule
            offsets = offsets[rule_idx]
            symbols = np.concatenate(
                [left_symbols.take(rules), right_symbols.take(rules)]
            )
            offsets = np.concatenate(
                [offsets, offsets + self._length_of.take(symbols[: len(rules)])]
            )
        return ids


def compress(ids: np.ndarray, end_offsets: np.ndarray, min_count: int) -> Grammar:
    """Replace pairs with new symbols until none occurs ``min_count`` times. Pairs never cross ``end_offsets``.

    Each pass replaces every pair occurrence that is more frequent than the two pairs overlapping it, so the most
    frequent pairs are still replaced first, but a single pass creates thousands of rules. Replacement never increases
    the frequency of the pair across a symbol boundary, so a boundary with an infrequent pair is permanently closed to
    merging, and symbols between closed boundaries are excluded from later passes.
    """
    first_rule = int(ids.max(initial=0)) + 1
    rules = [np.empty((0, 2), _INDEX_DTYPE)]
    lengths = np.ones(first_rule, _INDEX_DTYPE)
    sequence = ids.astype(_INDEX_DTYPE)
    symbols = sequence.copy()
    positions = np.arange(len(ids), dtype=_INDEX_DTYPE)
    is_open = np.ones(len(ids), bool)
    is_open[end_offsets - 1] = is_open[-1:] = False
    while is_open.any():
        codes, pairs = _encode_pairs(symbols, is_open)
        overlap_idx = _find_overlaps(codes)
        counts = np.bincount(codes)
        np.subtract.at(counts, codes[overlap_idx], 1)
        counts[_CLOSED] = 0
        ranks = np.where(
            counts >= min_count,
            counts << 32 | np.arange(len(pairs)) * _HASH_MULTIPLIER & 0xFFFFFFFF,
            0,
        )[codes]
        is_open = ranks > 0
        ranks[overlap_idx] = 0
        is_local_max = ranks[:-1] > ranks[1:]
        is_local_max[1:] &= ranks[1:-1] > ranks[:-2]
        merge_idx = np.flatnonzero(is_local_max)
        is_rule = np.bincount(codes[merge_idx], minlength=len(pairs)) >= min_count
        merge_idx = merge_idx[is_rule[codes[merge_idx]]]

        sequence[positions[merge_idx]] = symbols[merge_idx] = (
            np.cumsum(is_rule, dtype=_INDEX_DTYPE) + len(lengths) - 1
        )[codes[merge_idx]]
        sequence[positions[merge_idx + 1]] = -1
        rules.append(pairs[is_rule])
        lengths = np.concatenate(
            [lengths, lengths[rules[-1]].sum(axis=1, dtype=_INDEX_DTYPE)]
        )

        is_open[merge_idx] = is_open[merge_idx + 1]
        is_active = is_open | np.roll(is_open, 1)
        is_active[merge_idx + 1] = False
        active_idx = np.flatnonzero(is_active)
        symbols = symbols[active_idx]
        positions = positions[active_idx]
        is_open = is_open[active_idx]
    return Grammar(
        first_rule, np.concatenate(rules), lengths[first_rule:], sequence[sequence >= 0]
    )


def _encode_pairs(
    symbols: np.ndarray, is_open: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code of the pair starting at each symbol (``_CLOSED`` at a closed boundary) and each code's pair."""
    # View each pair of adjacent 32-bit symbols as one 64-bit integer without copying.
    packed_pairs = np.ndarray(
        len(symbols) - 1, np.int64, symbols, strides=symbols.strides
    )
    keys = np.full(len(symbols) + 1, -1)
    np.bitwise_or(packed_pairs, is_open[:-1].view(np.int8) - 1, out=keys[1:-1])
    codes, unique_keys = pd.factorize(keys, size_hint=len(keys) // 8 + 1)
    return codes[1:], unique_keys.view(_INDEX_DTYPE).reshape(-1, 2)


def _find_overlaps(codes: np.ndarray) -> np.ndarray:
    """Return the indices of overlapping pairs to exclude from counts: every second pair in a run of one symbol."""
    repeats = np.flatnonzero((codes[1:] == codes[:-1]) & (codes[1:] != _CLOSED)) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    return repeats[(repeats - run_starts) % 2 == 0]
