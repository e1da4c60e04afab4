"""A log-frequency Bloom filter that stores quantised counts of 64-bit keys in a few bits each.

A key with count c has level 1 + floor(log2 c). It is inserted once for each level up to its own,
and a lookup probes successive levels until the first miss. False positives overestimate a level
about 1% of the time; levels are never underestimated. See Talbot and Osborne, "Smoothed Bloom
filter language models". All bits of an entry share one 64-bit word, so a probe is a single memory
access.
"""

import numpy as np

from mergeline.llm.hashing import mix64, scale_to_range

_SPACE_BITS_PER_ENTRY = 12
_SET_BITS_PER_ENTRY = 5
_MAX_LEVEL = 62


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Convert counts to log-scale levels. A count of 0 maps to level 0."""
    return np.frexp(counts.astype(np.float64))[1].astype(np.uint8)


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Convert each level to the geometric midpoint of the count range it covers."""
    min_counts = np.floor(np.exp2(levels.astype(np.float64) - 1))
    return np.sqrt(min_counts * np.maximum(2 * min_counts - 1, 0))


def build_filter(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct keys and return its 64-bit words."""
    words = np.zeros(
        int(levels.sum(dtype=np.int64)) * _SPACE_BITS_PER_ENTRY // 64 + 1, np.uint64
    )
    for level in range(1, int(levels.max(initial=0)) + 1):
        reaches_level = levels >= level
        keys = keys[reaches_level]
        levels = levels[reaches_level]
        hashes = mix64(keys, level)
        np.bitwise_or.at(
            words, scale_to_range(hashes, len(words)), _compute_bit_mask(hashes)
        )
    return words


def probe_levels(
    words: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray | int,
    sizes: np.ndarray | int,
) -> np.ndarray:
    """Look up each key's level in its filter, the slice ``words[start:start + size]``."""
    starts = np.broadcast_to(starts, keys.shape)
    sizes = np.broadcast_to(sizes, keys.shape)
    levels = np.zeros(len(keys), np.uint8)
    active_idx = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        hashes = mix64(keys[active_idx], level)
        bit_mask = _compute_bit_mask(hashes)
        word = words[starts[active_idx] + scale_to_range(hashes, sizes[active_idx])]
        active_idx = active_idx[word & bit_mask == bit_mask]
        if not len(active_idx):
            break
        levels[active_idx] = level
    return levels


def _compute_bit_mask(hashes: np.ndarray) -> np.ndarray:
    bit_mask = np.zeros_like(hashes)
    for shift in range(0, 6 * _SET_BITS_PER_ENTRY, 6):
        bit_mask |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return bit_mask
