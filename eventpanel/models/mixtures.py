"""Summary statistics for normal mixtures, one mixture per row.

A coefficient's posterior is normal conditional on the variance parameters, so its marginal posterior is a mixture.
"""

import math
from collections.abc import Collection, Iterable
from statistics import NormalDist

import numpy as np

from eventpanel.models.batches import rows_per_batch

# Up to this skewness and excess kurtosis, a Cornish-Fisher quantile is accurate to about 0.01 standard deviations.
MAX_APPROX_SKEWNESS = 0.3
MAX_APPROX_KURTOSIS = 0.4

# The moments of a sum lose precision to cancellation once its variance is below this fraction of its terms' variances.
CANCELLATION_THRESHOLD = 1e-3

QUANTILE_TOLERANCE = 1e-3
MAX_QUANTILE_ITERATIONS = 40

# The coefficients of formula 26.2.17 in Abramowitz and Stegun (1964), highest power first. Its error is below 1e-7.
TAIL_SCALE = 0.2316419
TAIL_POLYNOMIAL = (
    1.330274429,
    -1.821255978,
    1.781477937,
    -0.356563782,
    0.319381530,
    0.0,
)


def mixture_cdf(
    x: np.ndarray, means: np.ndarray, sds: np.ndarray, weights: np.ndarray
) -> tuple:
    """Return each mixture's CDF and density at ``x``."""
    z = (x[:, None] - means) / sds
    density = np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    tail = density * np.polyval(TAIL_POLYNOMIAL, 1 / (1 + TAIL_SCALE * np.abs(z)))
    return np.vecdot(weights, np.where(z < 0, tail, 1 - tail)), np.vecdot(
        weights, density / sds
    )


def mixture_summary(
    means: np.ndarray,
    variances: np.ndarray,
    levels: Iterable[float],
    weights: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Return each mixture's mean, standard deviation and quantile at each level. Weights default to uniform."""
    weights = np.broadcast_to(
        np.full(means.shape[1], 1 / means.shape[1]) if weights is None else weights,
        means.shape,
    )
    variances = np.maximum(variances, np.finfo(float).tiny)
    mean = np.vecdot(weights, means)
    offsets = means - mean[:, None]
    sd = np.sqrt(np.vecdot(weights, offsets * offsets + variances))

    offsets = offsets / sd[:, None]
    variances = variances / (sd * sd)[:, None]
    squares = offsets * offsets
    skewness = np.vecdot(weights, offsets * (squares + 3 * variances))
    kurtosis = (
        np.vecdot(
            weights, squares * (squares + 6 * variances) + 3 * variances * variances
        )
        - 3
    )
    needs_solver = (np.abs(skewness) > MAX_APPROX_SKEWNESS) | (
        np.abs(kurtosis) > MAX_APPROX_KURTOSIS
    )
    mixture_params = (
        offsets[needs_solver],
        np.sqrt(variances[needs_solver]),
        weights[needs_solver],
    )

    quantiles = []
    for level in levels:
        z = _cornish_fisher(level, skewness, kurtosis)
        z[needs_solver] = _solve_quantile(level, z[needs_solver], *mixture_params)
        quantiles.append(mean + sd * z)
    return [mean, sd, *quantiles]


def summarise_shifted_mixtures(
    means: np.ndarray,
    variances: np.ndarray,
    shifts: np.ndarray,
    pairs: tuple[np.ndarray, np.ndarray],
    levels: Collection[float],
) -> list[np.ndarray]:
    """Return the :func:`mixture_summary` of ``means[i] + shifts[j]`` and ``variances[i]`` for each i, j in ``pairs``.

    By the binomial theorem, a few matrix products give the moments of all pairs. A pair's components are materialised
    only if the moment-based approximation of its quantiles is unreliable.
    """
    (mixture_idx, shift_idx), n_components = pairs, means.shape[1]
    base_mean = means.mean(axis=1)
    shift_mean = shifts.mean(axis=1)
    base_moments = _normal_moments(means - base_mean[:, None], np.maximum(variances, 0))
    shift_moments = _normal_moments(shifts - shift_mean[:, None], 0.0)

    def sum_marginal_moments(order: int) -> np.ndarray:
        return (
            base_moments[order].mean(axis=1)[mixture_idx]
            + shift_moments[order].mean(axis=1)[shift_idx]
        )

    def central_moment(order: int) -> np.ndarray:
        cross_terms = sum(
            math.comb(order, k) * (base_moments[k] @ shift_moments[order - k].T)
            for k in range(1, order)
        )
        return sum_marginal_moments(order) + cross_terms[pairs] / n_components

    with np.errstate(divide="ignore", invalid="ignore"):
        mean = base_mean[mixture_idx] + shift_mean[shift_idx]
        sd = np.sqrt(central_moment(2))
        skewness = central_moment(3) / sd**3
        kurtosis = central_moment(4) / sd**4 - 3
        summary = np.array(
            [
                mean,
                sd,
                *[
                    mean + sd * _cornish_fisher(level, skewness, kurtosis)
                    for level in levels
                ],
            ]
        )
    is_near_normal = (np.abs(skewness) <= MAX_APPROX_SKEWNESS) & (
        np.abs(kurtosis) <= MAX_APPROX_KURTOSIS
    )
    fallback_idx = np.flatnonzero(
        ~(is_near_normal & (sd * sd > CANCELLATION_THRESHOLD * sum_marginal_moments(2)))
    )
    batch_size = rows_per_batch(n_components)
    for batch in (
        fallback_idx[start : start + batch_size]
        for start in range(0, len(fallback_idx), batch_size)
    ):
        summary[:, batch] = mixture_summary(
            means[mixture_idx[batch]] + shifts[shift_idx[batch]],
            variances[mixture_idx[batch]],
            levels,
        )
    return list(summary)


def _normal_moments(
    means: np.ndarray, variances: np.ndarray | float
) -> dict[int, np.ndarray]:
    """Return the first four raw moments of each normal component, keyed by order."""
    second = means * means + variances
    third = means * (second + 2 * variances)
    return {1: means, 2: second, 3: third, 4: means * third + 3 * variances * second}


def _cornish_fisher(
    level: float, skewness: np.ndarray, kurtosis: np.ndarray
) -> np.ndarray:
    z = NormalDist().inv_cdf(level)
    return (
        z
        + skewness * (z**2 - 1) / 6
        + kurtosis * (z**3 - 3 * z) / 24
        - skewness**2 * (2 * z**3 - 5 * z) / 36
    )


def _solve_quantile(
    level: float, guess: np.ndarray, *mixture_params: np.ndarray
) -> np.ndarray:
    """Find quantiles of standardised mixtures by Newton's method, with a bisection fallback within Cantelli bounds."""
    low = np.full_like(guess, -math.sqrt((1 - level) / level))
    high = np.full_like(guess, math.sqrt(level / (1 - level)))
    guess, active = np.clip(guess, low, high), np.arange(len(guess))
    for _ in range(MAX_QUANTILE_ITERATIONS):
        if not len(active):
            break
        x = guess[active]
        cdf, density = mixture_cdf(x, *[param[active] for param in mixture_params])
        low[active], high[active] = np.where(
            cdf < level, (x, high[active]), (low[active], x)
        )
        newton = x - (cdf - level) / np.maximum(density, 1e-12)
        in_bracket = (low[active] <= newton) & (newton <= high[active])
        guess[active] = np.where(in_bracket, newton, (low[active] + high[active]) / 2)
        active = active[
            np.abs(guess[active] - x) * np.maximum(density, 1) > QUANTILE_TOLERANCE
        ]
    return guess
