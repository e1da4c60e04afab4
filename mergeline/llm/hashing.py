"""Hashing arrays of unsigned 64-bit numbers inside tasks."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MIX_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scramble of ``values``. Different seeds give unrelated results."""
    mixed = values + np.uint64(_GAMMA * (seed + 1) % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(_FIRST_MIX_MULTIPLIER)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(_SECOND_MIX_MULTIPLIER)
    return mixed ^ (mixed >> np.uint64(31))


def scale_to_range(hashes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Indexes below ``size``, from the upper halves of ``hashes``. Their order is kept."""
    half = np.uint64(32)
    return (((hashes >> half) * np.asarray(size, np.uint64)) >> half).astype(np.int64)
