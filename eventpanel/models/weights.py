"""Importance sampling utilities: weight diagnostics, weighted summary statistics and resampling."""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np

NUM_ERROR_BLOCKS = 8
RESAMPLING_ATTEMPTS = 32


def normalise_log_weights(log_weights: np.ndarray) -> np.ndarray:
    """Convert log weights to weights that sum to 1 along the first axis."""
    weights = np.exp(log_weights - log_weights.max(axis=0))
    return weights / weights.sum(axis=0)


def effective_size(weights: np.ndarray, clusters: np.ndarray) -> float:
    """Return the effective sample size (ESS), treating all samples in the same cluster as a single draw."""
    return float(1 / np.sum(np.bincount(clusters, weights) ** 2))


def find_tempering_exponent(
    log_weights: np.ndarray, clusters: np.ndarray, target_ess: float
) -> float:
    """Find the largest tempering exponent, up to 1, that keeps the effective sample size at or above ``target_ess``.

    The tempered weights define a density between the proposal and the posterior that is close enough to be fitted.
    """
    low, high = 1e-12, 1.0
    if effective_size(normalise_log_weights(log_weights), clusters) >= target_ess:
        return high
    while high > 1.1 * low:
        mid = math.sqrt(low * high)
        meets_target = (
            effective_size(normalise_log_weights(mid * log_weights), clusters)
            >= target_ess
        )
        low, high = (mid, high) if meets_target else (low, mid)
    return low


def estimate_pareto_shape(weights: np.ndarray) -> float:
    """Estimate the shape k of a generalised Pareto distribution fitted to the largest weights (Vehtari et al., 2024).

    The weights have fewer than 1/k finite moments. If k exceeds 0.7, the most influential regions have probably not
    been sampled, which no sample-based error estimate can detect. Uses the estimator of Zhang and Stephens (2009).
    """
    cutoff, *tail = np.sort(weights)[
        -math.ceil(min(len(weights) / 5, 3 * math.sqrt(len(weights)))) - 1 :
    ]
    exceedances = np.array(tail) - cutoff
    tail_size = len(tail)
    quartile = exceedances[(tail_size - 1) // 4]
    if quartile <= 1e-100 * exceedances[-1]:
        return math.inf if exceedances[-1] else -math.inf
    grid_size = 30 + math.isqrt(tail_size)
    rates = 1 / exceedances[-1] + (
        1 - np.sqrt(grid_size / (np.arange(grid_size) + 0.5))
    ) / (3 * quartile)
    shapes = np.log1p(-np.outer(rates, exceedances)).mean(axis=1)
    rate = rates @ normalise_log_weights(tail_size * (np.log(-rates / shapes) - shapes))
    return float(np.log1p(-rate * exceedances).mean())


def estimate_sampling_error(
    values: np.ndarray, weights: np.ndarray, blocks: np.ndarray
) -> float:
    """Return the largest standard error of any column's mean or tail quantile, relative to its standard deviation.

    Errors are estimated from the variation between ``blocks`` of samples. For a quantile, the error of the cumulative
    weight is mapped through the quantile function (Woodruff, 1952), so a gap between modes matters only if nearby.
    """

    def mean_std_error(column: np.ndarray) -> float:
        return np.bincount(blocks, weights * (column - weights @ column)).std(
            ddof=1
        ) * math.sqrt(NUM_ERROR_BLOCKS)

    def max_std_error(column: np.ndarray) -> float:
        quantile = make_quantile_function(column, weights)
        levels = np.array([0.05, 0.95])
        margin = 2 * np.array(
            [mean_std_error(column <= threshold) for threshold in quantile(levels)]
        )
        return max(
            mean_std_error(column),
            *(quantile(levels + margin) - quantile(levels - margin)) / 4
        )

    errors = list(map(max_std_error, values.T))
    with np.errstate(all="ignore"):
        relative_errors = np.nan_to_num(
            errors / weighted_moments(values, weights)[1], nan=np.inf, posinf=np.inf
        )
    # Between-block variance vanishes when one sample dominates, so use the largest weight as a lower bound.
    return float(max(relative_errors.max(), weights.max()))


def weighted_moments(
    values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean and standard deviation of each column."""
    mean = weights @ values
    return mean, np.sqrt(weights @ (values - mean) ** 2)


def make_quantile_function(
    values: np.ndarray, weights: np.ndarray
) -> Callable[[Sequence[float]], np.ndarray]:
    """Return a function that maps probability levels to the weighted quantiles of a single column."""
    order = np.argsort(values)
    return partial(
        np.interp, xp=np.cumsum(weights[order]) - weights[order] / 2, fp=values[order]
    )


def standardise(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Convert each column to weighted z-scores. Constant columns become 0."""
    mean, sd = weighted_moments(values, weights)
    return np.divide(values - mean, sd, out=np.zeros_like(values), where=sd > 0)


def resample(
    values: np.ndarray, weights: np.ndarray, num_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Return row indices of ``num_draws`` equally weighted draws preserving each column's mean and standard deviation.

    A heavy-tailed scale parameter can have half its variance in the weight of just a few draws. Samples are therefore
    sorted by their most extreme z-score and resampled systematically, so each tail is represented proportionally. The
    attempt that best matches the weighted moments is returned. Adjacent draws are similar in magnitude.
    """
    z_scores = standardise(values, weights)
    extreme_cols = np.abs(z_scores).argmax(axis=1)
    order = np.lexsort(
        (
            np.take_along_axis(z_scores, extreme_cols[:, None], axis=1)[:, 0],
            extreme_cols,
        )
    )
    cdf = np.cumsum(weights[order])

    def draw_systematic_sample() -> np.ndarray:
        return order[
            np.searchsorted(
                cdf,
                (np.arange(num_draws) + rng.random(num_draws)) / num_draws * cdf[-1],
            )
        ]

    def moment_error(indices: np.ndarray) -> float:
        return np.sum(
            z_scores[indices].mean(axis=0) ** 2
            + (z_scores[indices].std(axis=0) - 1) ** 2
        )

    return min(
        (draw_systematic_sample() for _ in range(RESAMPLING_ATTEMPTS)), key=moment_error
    )
