"""A minimal perfect hash function over 32-byte digests, using under four bits per digest.

Each level hashes the remaining digests into a bit array and keeps those that do not collide. A
digest's slot is the rank of its bit, i.e. the number of set bits before it. See Limasset et al.,
"Fast and scalable minimal perfect hashing for massive key sets".
"""

import numpy as np
import pyarrow as pa

from mergeline.llm.hashing import mix64, scale_to_range

NO_SLOT = -1
_BITS_PER_KEY = 2
_MAX_LEVELS = 64


def build_levels(digests: pa.Array) -> list[bytes]:
    """Build the per-level bit arrays that map n distinct digests one-to-one to slots 0 to n - 1."""
    remaining, levels = _to_uint64_words(digests), []
    while len(remaining):
        if len(levels) == _MAX_LEVELS:
            raise ValueError("the digests are not distinct")
        size = 8 * (_BITS_PER_KEY * len(remaining) // 8 + 1)
        positions = _compute_bit_positions(remaining, len(levels), size)
        collision_free = np.bincount(positions, minlength=size) == 1
        levels.append(np.packbits(collision_free).tobytes())
        remaining = remaining[~collision_free[positions]]
    return levels


def lookup_slots(levels: list[bytes], digests: pa.Array) -> np.ndarray:
    """Return the slot of each digest.

    An unknown digest maps to an arbitrary slot or ``NO_SLOT``, so callers must verify the match.
    """
    words = _to_uint64_words(digests)
    slots = np.full(len(words), NO_SLOT)
    remaining_idx = np.arange(len(words))
    slot_offset = 0
    for level, packed_bits in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8)).astype(bool)
        positions = _compute_bit_positions(words[remaining_idx], level, len(bits))
        is_hit = bits[positions]
        slots[remaining_idx[is_hit]] = (
            slot_offset + np.cumsum(bits)[positions[is_hit]] - 1
        )
        remaining_idx = remaining_idx[~is_hit]
        slot_offset = slot_offset + int(bits.sum())
    return slots


def _to_uint64_words(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(digests.to_numpy(zero_copy_only=False)), "<u8"
    ).reshape(-1, 4)


def _compute_bit_positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.zeros(len(words), np.uint64)
    for word in words.T:
        hashes = mix64(hashes ^ word, level)
    return scale_to_range(hashes, size)
