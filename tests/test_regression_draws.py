"""Tests for keyed random number generation for per-firm regression draws."""

import numpy as np
import pytest
from eventpanel.models.randomness import keyed_normals
from eventpanel.plans import draws


def test_keyed_normals_are_deterministic_per_key_and_independent():
    normals = keyed_normals(7, np.arange(-100, 100), 5_001)
    assert np.array_equal(keyed_normals(7, np.array([42]), 5_001)[0], normals[142])
    assert [np.mean(normals**power) for power in range(1, 5)] == pytest.approx(
        [0, 1, 0, 3], abs=0.03
    )
    sequences = np.vstack(
        [
            normals,
            keyed_normals(8, np.arange(-100, 100), 5_001),
            np.roll(normals, 1, axis=1),
        ]
    )
    assert np.abs(np.corrcoef(sequences) - np.eye(len(sequences))).max() < 0.08
