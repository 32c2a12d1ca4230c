"""Tests that per-period firm slope summaries match summarising each period's mixture directly."""

import numpy as np
import pytest

from eventpanel.models import mixtures

QUANTILE_LEVELS = [0.05, 0.25, 0.75, 0.95]


def test_shifted_mixtures_fall_back_to_components_only_when_moments_are_insufficient(
    monkeypatch,
):
    rng = np.random.default_rng(5)
    original_summary = mixtures.mixture_summary
    fallback_counts = []
    means = rng.normal(3, 0.5, (4, 4_000))
    shifts = rng.gamma(20, 0.05, (3, 4_000))
    variances = rng.uniform(0.8, 1.2, means.shape)
    # One mixture is strongly non-normal, and another nearly cancels out the last shift.
    means[0] = rng.exponential(5, 4_000)
    shifts[2] = rng.normal(0, 1e6, 4_000)
    means[1] -= shifts[2]
    mixture_idx, shift_idx = np.divmod(np.arange(12), 3)

    monkeypatch.setattr(
        mixtures,
        "mixture_summary",
        lambda *args: fallback_counts.append(len(args[0])) or original_summary(*args),
    )
    actual = mixtures.summarise_shifted_mixtures(
        means, variances, shifts, (mixture_idx, shift_idx), QUANTILE_LEVELS
    )
    expected = original_summary(
        means[mixture_idx] + shifts[shift_idx], variances[mixture_idx], QUANTILE_LEVELS
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)
    assert sum(fallback_counts) == 3
