"""Word shingling, Order MinHash sketches, and similarity edges within a block of candidate texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from spokelake.llm.alignment import within_edit_distance
from spokelake.llm.batches import as_strings, split_words

# Odd 64-bit multipliers with well-mixed bits.
_CHAIN = np.uint64(0x9E3779B97F4A7C15)
_LABEL = np.uint64(0xBF58476D1CE4E5B9)
_HALF_BITS = np.uint64(32)
_HASH_BATCH_SIZE = 1 << 20
# Prevents floating-point error from truncating a product that should be an integer, such as (1 - 0.8) * 10.
_ROUNDING_TOLERANCE = 1e-9
MULTIPLE_OWNERS = -1


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = (left * _LABEL + right) * _CHAIN
    return mixed ^ mixed >> _HALF_BITS


def shingle_sequences(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Hash the lowercased ``width``-word shingles of each text. A shorter text produces a single shingle."""
    vocabulary, codes, offsets = split_words(texts)
    vocab_hashes = (
        xxh3_64_intdigest(word.lower().encode()) for word in as_strings(vocabulary)
    )
    shingle_hashes = word_hashes = np.fromiter(vocab_hashes, np.uint64)[codes]
    for shift in range(1, width):
        shingle_hashes = _combine_hashes(shingle_hashes[:-1], word_hashes[shift:])
    return [
        (
            shingle_hashes[start : stop - width + 1]
            if stop - start >= width
            else np.array(
                [xxh3_64_intdigest(word_hashes[start:stop].tobytes())], np.uint64
            )
        )
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by hashing each repeat with its occurrence index."""
    ordered = np.sort(shingles)
    if (ordered[1:] != ordered[:-1]).all():
        return shingles
    occurrence_idx = np.empty(len(shingles), np.uint64)
    occurrence_idx[np.argsort(shingles, kind="stable")] = np.arange(
        len(ordered)
    ) - np.searchsorted(ordered, ordered)
    return np.where(
        occurrence_idx > 0, _combine_hashes(occurrence_idx, shingles), shingles
    )


def hash_functions(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers. Each permutes the 64-bit integers, so distinct shingles never collide."""
    return np.random.default_rng(seed).integers(
        1 << 64, size=(count, 1), dtype=np.uint64
    ) | np.uint64(1)


def order_minhash(shingles: np.ndarray, multipliers: np.ndarray, k: int) -> np.ndarray:
    """Compute one key per hash function from its ``k`` lowest-ranked labelled shingles, combined in text order."""
    items = labelled(shingles)
    k, batch_size = min(k, len(items)), max(1, _HASH_BATCH_SIZE // len(items))
    bottom_k_indices = [
        np.sort(
            np.argpartition(multipliers[start : start + batch_size] * items, k - 1)[
                :, :k
            ]
        )
        for start in range(0, len(multipliers), batch_size)
    ]
    keys = multipliers[:, 0]
    for selected in items[np.concatenate(bottom_k_indices)].T:
        keys = _combine_hashes(keys, selected)
    return keys


def min_required_matches(lengths: np.ndarray, similarity: float) -> np.ndarray:
    """Return the minimum number of shared shingles each sequence needs to meet the similarity threshold."""
    return lengths - ((1 - similarity) * lengths + _ROUNDING_TOLERANCE).astype(np.int64)


def find_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and the owner of each, or ``MULTIPLE_OWNERS`` if it has more than one."""
    distinct, first_indices, codes = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    shingle_owners = owners[first_indices]
    shingle_owners[codes[owners != shingle_owners[codes]]] = MULTIPLE_OWNERS
    return distinct, shingle_owners


def spanning_links(
    sequences: list[np.ndarray], components: np.ndarray, similarity: float
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of similar index pairs with the same connectivity as an all-pairs comparison.

    Sequences with the same ``components`` label are already connected. The number of shared shingles is an upper
    bound on alignment matches, which prunes most pairs before alignment and excludes up front any sequence with too
    many unshared shingles. Each component is then expanded to its neighbours. The largest is visited last, when no
    candidates remain to compare it with.
    """
    lengths = np.array([len(sequence) for sequence in sequences])
    min_matches = min_required_matches(lengths, similarity)
    codes, distinct = pd.factorize(
        np.concatenate([labelled(sequence) for sequence in sequences])
    )
    owners = np.repeat(np.arange(len(lengths)), lengths)
    codes_by_sequence = np.split(codes, np.cumsum(lengths[:-1]))
    is_shared = np.bincount(codes)[codes] > 1
    codes = codes[is_shared]
    owners = owners[is_shared]
    is_pending = np.bincount(owners, minlength=len(lengths)) >= min_matches
    components = pd.factorize(components)[0]
    in_current_sequence = np.zeros(len(distinct), bool)

    def visit_component(member: int) -> list[int]:
        members = np.flatnonzero(is_pending & (components == components[member]))
        is_pending[members] = False
        return members.tolist()

    for seed in np.argsort(np.bincount(components)[components], kind="stable").tolist():
        stack = visit_component(seed) if is_pending[seed] else []
        while stack and is_pending.any():
            i = stack.pop()
            has_pending_owner = is_pending[owners]
            codes = codes[has_pending_owner]
            owners = owners[has_pending_owner]
            in_current_sequence[codes_by_sequence[i]] = True
            shared_counts = np.bincount(
                owners[in_current_sequence[codes]], minlength=len(lengths)
            )
            in_current_sequence[codes_by_sequence[i]] = False
            for j in np.flatnonzero(
                shared_counts >= np.maximum(min_matches, min_matches[i])
            ).tolist():
                max_distance = int(
                    max(lengths[i], lengths[j]) - max(min_matches[i], min_matches[j])
                )
                if is_pending[j] and within_edit_distance(
                    sequences[i].tolist(), sequences[j].tolist(), max_distance
                ):
                    stack += visit_component(j)
                    yield i, j
