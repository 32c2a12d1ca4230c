"""Mode finding and importance sampling for a low-dimensional log density whose every evaluation is a Spark job.

Each search is a generator that yields a batch of points and receives their log densities. Batching keeps the number
of jobs small and lets several searches share each job.
"""

import itertools
from collections.abc import Callable, Generator, Hashable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from eventpanel.models.proposals import Part, ImportanceSamplePool, Proposal
from eventpanel.models.weights import (
    effective_size,
    normalise_log_weights,
    estimate_pareto_shape,
    estimate_sampling_error,
    standardise,
    find_tempering_exponent,
)

Search = Generator[np.ndarray, np.ndarray, object]

MAX_NEWTON_ITERATIONS = 40
MAX_STEP_SIZE = 2.0
STEP_LENGTHS = np.array([0.25, 0.5, 1.0, 2.0])
STENCIL_WIDTH = 0.25

# Importance sampling adds points each pass until its error is below TARGET_ERROR posterior standard deviations.
# Each pass is (number of distinct values of the expensive parameters, number of points per value).
PASSES = ((1_024, 8), (2_048, 8), (8_192, 4), (16_384, 2), (16_384, 2))
TARGET_ERROR = 0.04
# A sample has not converged if its error still exceeds this after the last pass.
MAX_ERROR = 0.1
# Convergence also requires a Pareto shape of at most this, unless the largest weight is below NEGLIGIBLE_WEIGHT.
MAX_PARETO_SHAPE = 0.7
NEGLIGIBLE_WEIGHT = 0.005
# While the effective sample size is below this fraction of the first pass, repeat the pass with a tempered proposal.
MIN_ESS_FRACTION = 0.1
MAX_TEMPERED_PASSES = 8
# Raising the weights to this power emphasises the regions that the proposal undersampled.
ARM_POWER = 3
# Errors are largest in the tails, so proposal fitting upweights points by standardised distance, capped at this value.
TAIL_REACH = 4.0
# Two modes are duplicates if the Mahalanobis distance between them is below this under both covariances.
SAME_MODE_DISTANCE = 1.5


class Mode(NamedTuple):
    """The best point found and its log density, with a normal approximation around the maximum."""

    point: np.ndarray
    value: float
    centre: np.ndarray
    covariance: np.ndarray
    converged: bool


class WeightedSample(NamedTuple):
    """Weighted points with their maximum standard ``error`` (in posterior standard deviations) and Pareto shape."""

    points: np.ndarray
    weights: np.ndarray
    effective_size: float
    error: float
    tail_shape: float
    converged: bool


def run_searches(
    searches: Mapping[Hashable, Search],
    evaluate: Callable[[dict[Hashable, np.ndarray]], Mapping[Hashable, np.ndarray]],
) -> dict:
    """Run all searches in lockstep, calling ``evaluate`` once per step, and return their results."""
    results = {}
    requests = {key: next(search) for key, search in searches.items()}
    while requests:
        responses, requests = evaluate(requests), {}
        for key, values in responses.items():
            try:
                requests[key] = searches[key].send(
                    np.where(np.isfinite(values), values, -np.inf)
                )
            except StopIteration as stop:
                results[key] = stop.value
    return results


def find_mode(
    start: np.ndarray, scales: np.ndarray, tolerance: float
) -> Generator[np.ndarray, np.ndarray, Mode]:
    """Run Newton's method until the log density is within ``tolerance`` of a local maximum.

    Each batch evaluates several step lengths, along with the finite-difference stencil each needs for the next step.
    ``scales`` estimates how far each parameter can move before the log density drops by about 0.5.
    """
    stencil, to_gradient, to_hessian = _build_stencil(len(start))
    candidates = start[None]
    step = np.zeros_like(start)
    mode = Mode(start, -np.inf, start, np.diag(scales**2), False)
    for _ in range(MAX_NEWTON_ITERATIONS):
        values = yield (candidates[:, None] + stencil * scales).reshape(-1, len(start))
        values = values.reshape(len(candidates), -1)
        log_densities = np.where(np.isfinite(values).all(axis=1), values[:, 0], -np.inf)
        best = log_densities.argmax()
        if log_densities[best] > mode.value:
            deltas = values[best] - log_densities[best]
            curvatures, eigenvectors = np.linalg.eigh(-(to_hessian @ deltas))
            gradient = eigenvectors.T @ (to_gradient @ deltas)
            # The quadratic approximation has no maximum along a flat or convex direction, so bound the step there.
            is_convex = curvatures < -tolerance
            curvatures = np.maximum(np.abs(curvatures), 1 / 16)
            eigen_step = gradient / curvatures + np.copysign(is_convex, gradient)
            step = scales * (eigenvectors @ eigen_step)
            step /= max(np.abs(step).max() / MAX_STEP_SIZE, 1)
            covariance = (
                (eigenvectors / curvatures) @ eigenvectors.T * np.outer(scales, scales)
            )
            converged = gradient @ eigen_step / 2 < tolerance and not is_convex.any()
            mode = Mode(
                candidates[best],
                log_densities[best],
                candidates[best] + step,
                covariance,
                bool(converged),
            )
            scales = np.minimum(scales / np.sqrt(eigenvectors**2 @ curvatures), 1.0)
        else:
            step /= 16
            mode = mode._replace(
                converged=bool(
                    np.isfinite(mode.value) and np.all(np.abs(step) < 0.01 * scales)
                )
            )
        if mode.converged or not np.isfinite(mode.value):
            break
        candidates = mode.point + np.outer(STEP_LENGTHS, step)
    return mode


def find_modes_multistart(
    starts: Sequence[np.ndarray], scales: np.ndarray, tolerance: float
) -> Generator[np.ndarray, np.ndarray, list[Mode]]:
    """Optimise from several starting points in shared batches and return the distinct modes, highest first."""
    candidates = []
    searches = [find_mode(start, scales, tolerance) for start in starts]
    requests = {search: next(search) for search in searches}
    while requests:
        values = yield np.vstack(list(requests.values()))
        split_indices = np.cumsum([len(points) for points in requests.values()])
        responses, requests = dict(zip(requests, np.split(values, split_indices))), {}
        for search, search_values in responses.items():
            try:
                requests[search] = search.send(search_values)
            except StopIteration as stop:
                candidates.append(stop.value)
    candidates.sort(key=lambda candidate: -candidate.value)
    modes = candidates[:1]
    for candidate in candidates[1:]:
        if np.isfinite(candidate.value) and not any(
            _is_same_mode(candidate, mode) for mode in modes
        ):
            modes.append(candidate)
    return modes


def importance_sample(
    modes: Sequence[Mode],
    to_natural: Callable[[np.ndarray], np.ndarray],
    costly: int,
    min_effective: float = 0,
) -> Generator[np.ndarray, np.ndarray, WeightedSample]:
    """Run adaptive importance sampling with quasi-random points from a heavy-tailed mixture, refitted after each pass.

    ``to_natural`` maps points to the scale on which their means and quantiles must be accurate. Only the first
    ``costly`` parameters require a scan of the data, so several points share each value of those parameters.

    The mixture starts with one component per mode. While the weights are degenerate, it is fitted to tempered weights
    so that it approaches the posterior gradually. Elliptical components still miss the tails of a curved posterior,
    e.g. where one scale is large because the other is near 0, so each pass adds a component at the highest-weight
    points. The returned sample contains the points of all passes, in the order they were yielded.
    """
    log_masses = np.nan_to_num(
        [mode.value + np.linalg.slogdet(mode.covariance)[1] / 2 for mode in modes]
    )
    proposal = Proposal(
        [Part(mode.centre, mode.covariance) for mode in modes],
        normalise_log_weights(log_masses),
    )
    pool = ImportanceSamplePool(len(modes[0].centre), costly)
    passes = list(PASSES)
    num_tempered = 0
    global_fit = proposal.parts[0]
    while True:
        yield from pool.add_pass(proposal, *passes[0])
        if not np.isfinite(pool.log_weights.max()):
            raise ArithmeticError(
                "the posterior density cannot be evaluated; rescale the variables"
            )
        values = to_natural(pool.points)
        sample = _build_sample_with_diagnostics(pool, values)
        exponent = find_tempering_exponent(
            pool.log_weights, pool.clusters, MIN_ESS_FRACTION * PASSES[0][0]
        )
        if exponent < 1 and num_tempered < MAX_TEMPERED_PASSES:
            num_tempered += 1
        else:
            passes.pop(0)
        if (
            not passes
            or sample.converged
            and sample.error <= TARGET_ERROR
            and sample.effective_size >= min_effective
        ):
            return sample
        log_weights = exponent * pool.log_weights
        distances = np.abs(standardise(values, normalise_log_weights(log_weights))).max(
            axis=1
        )
        log_weights += np.log(np.clip(distances, 1, TAIL_REACH))
        global_fit = global_fit.fitted(
            pool.points, normalise_log_weights(log_weights), pool.clusters
        )
        tail_fit = global_fit.fitted(
            pool.points, normalise_log_weights(ARM_POWER * log_weights), pool.clusters
        )
        proposal = proposal.fitted(
            pool.points, normalise_log_weights(log_weights), pool.clusters
        ).with_part(tail_fit)


def _build_sample_with_diagnostics(
    pool: ImportanceSamplePool, values: np.ndarray
) -> WeightedSample:
    weights = normalise_log_weights(pool.log_weights)
    cluster_weights = np.bincount(pool.clusters, weights)
    error = estimate_sampling_error(values, weights, pool.blocks)
    shape = estimate_pareto_shape(cluster_weights)
    converged = error <= MAX_ERROR and (
        shape <= MAX_PARETO_SHAPE or cluster_weights.max() < NEGLIGIBLE_WEIGHT
    )
    return WeightedSample(
        pool.points,
        weights,
        effective_size(weights, pool.clusters),
        error,
        shape,
        bool(converged),
    )


def _is_same_mode(left: Mode, right: Mode) -> bool:
    diff = left.centre - right.centre
    return all(
        diff @ np.linalg.solve(mode.covariance, diff) < SAME_MODE_DISTANCE**2
        for mode in (left, right)
    )


def _build_stencil(dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return finite-difference offsets (centre first) and linear maps from their values to the gradient and Hessian."""
    axes = np.eye(dimensions)
    directions = np.array(
        [*axes, *[first + second for first, second in itertools.combinations(axes, 2)]]
    )
    offsets = STENCIL_WIDTH * np.vstack([np.zeros(dimensions), directions, -directions])
    quadratic_terms = (
        np.einsum("pi,pj->pij", offsets, offsets).reshape(len(offsets), -1) / 2
    )
    pseudoinverse = np.linalg.pinv(np.hstack([offsets, quadratic_terms]))
    return (
        offsets,
        pseudoinverse[:dimensions],
        pseudoinverse[dimensions:].reshape(dimensions, dimensions, -1),
    )
