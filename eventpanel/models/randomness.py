"""Deterministic random numbers seeded by row key, so results are reproducible across task retries and repartitioning."""

import numpy as np

SEED = 1234

# Increment, shifts and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_ROUNDS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)


def keyed_uniforms(seed: int, keys: np.ndarray, count: int) -> np.ndarray:
    """Return ``count`` uniform values in the open interval (0, 1) per 64-bit key, determined by the seed and key."""
    initial_states = _mix(
        keys.view(np.uint64) ^ _mix(np.array([seed], np.uint64) + SPLITMIX_INCREMENT)
    )
    bits = _mix(
        initial_states[:, None]
        + SPLITMIX_INCREMENT * np.arange(1, (count + 3) // 2, dtype=np.uint64)
    )
    uniforms = bits.view(np.uint32)[:, :count].astype(float)
    uniforms += 0.5
    uniforms *= 2.0**-32
    return uniforms


def keyed_normals(seed: int, keys: np.ndarray, count: int) -> np.ndarray:
    """Return ``count`` standard normal values per key, using the Box-Muller transform of :func:`keyed_uniforms`."""
    u1, u2 = np.hsplit(
        keyed_uniforms(seed, keys, count + count % 2).astype(np.float32), 2
    )
    radius = np.sqrt(-2 * np.log(u1))
    angle = 2 * np.pi * u2
    return np.hstack([radius * np.cos(angle), radius * np.sin(angle)], dtype=float)[
        :, :count
    ]


def _mix(states: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to ``states`` in place and return them."""
    for shift, multiplier in SPLITMIX_ROUNDS:
        states ^= states >> shift
        states *= multiplier
    states ^= states >> 31
    return states
