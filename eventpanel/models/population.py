"""Posterior of the population-level parameters shared by all groups.

Only the variance parameters are optimised and sampled; conditional on them, the shared coefficients are exactly
normal. A point in the unconstrained parameter space is (ln h/sigma, ln tau2/sigma, atanh c, ln overall scale), followed
by (atanh rho, ln sig_t) if the slope has a trend. The groups' quadratic forms depend only on the first three.

Here h is the standard deviation of the group intercepts centred at a typical x, and c is their correlation with the
slopes. The data identify these two separately wherever x lies, whereas tau1 and r, which are defined at x = 0, form a
narrow posterior ridge when x is far from 0. The priors still apply to tau1 and r.
"""

import math
from collections.abc import Callable, Generator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Row

from eventpanel.models.batches import rows_per_batch
from eventpanel.models.panel import QuadraticForms, Panel
from eventpanel.models.priors import MultilevelPrior, TrendPrior
from eventpanel.models.randomness import keyed_normals
from eventpanel.models.search import (
    WeightedSample,
    find_modes_multistart,
    importance_sample,
    run_searches,
)
from eventpanel.models.shrinkage import VarianceComponents
from eventpanel.models.weights import resample

NUM_RATIO_PARAMS = 3

# Bounds on the log scales and atanh correlations. Points outside them have no posterior mass and would overflow.
PARAMETER_BOUNDS = np.array([30.0, 30.0, 8.0, 30.0, 8.0, 30.0])


class Population(NamedTuple):
    """Joint parameter draws. ``coefficients`` holds the mean intercept, then the mean slope or per-period slopes."""

    spread: VarianceComponents
    coefficients: np.ndarray
    rho: np.ndarray | None = None
    sig_t: np.ndarray | None = None

    @property
    def size(self) -> int:
        """The number of draws."""
        return len(self.coefficients)

    def first(self, count: int) -> "Population":
        """Return the first ``count`` draws."""
        other_fields = [None if field is None else field[:count] for field in self[1:]]
        return Population(
            VarianceComponents(*[field[:count] for field in self.spread]), *other_fields
        )


class PopulationPosterior:
    """Posterior of a single fit. :meth:`search` proposes points and :meth:`log_density` evaluates them."""

    def __init__(
        self,
        totals: Row,
        prior: MultilevelPrior,
        trend: TrendPrior | None,
        periods: np.ndarray,
    ) -> None:
        self.totals = totals
        self.prior = prior
        self.trend = trend
        self.periods = periods
        self.sample: WeightedSample | None = None

    def search(self, min_effective: float) -> Generator[np.ndarray, np.ndarray, None]:
        """Find the posterior modes, then run importance sampling around them."""
        modes = yield from find_modes_multistart(*self._starts(), tolerance=0.5)
        self.sample = yield from importance_sample(
            modes, self._natural, NUM_RATIO_PARAMS, min_effective
        )

    def variance_parameters(self) -> np.ndarray:
        """Return the sampled points as (tau1, tau2, r, sigma), plus (rho, sig_t) if there is a trend."""
        return self._natural(self.sample.points)

    def log_density(self, points: np.ndarray, forms: QuadraticForms) -> np.ndarray:
        """Return the unnormalised log posterior density of ``points``, with all coefficients marginalised out."""
        params = self._natural(points)
        factors, log_det_precision = self._factor(params, forms)
        pivots = np.diagonal(factors, axis1=1, axis2=2)
        log_scales = np.log(pivots[:, :-1]).sum(axis=1) + self.totals["n"] * np.log(
            params[:, 3]
        )
        log_likelihood = (
            log_det_precision - forms.log_volume - pivots[:, -1] ** 2
        ) / 2 - log_scales
        log_posterior = log_likelihood + self._log_prior(
            _clip_to_bounds(points), params
        )
        return np.where(
            (_clip_to_bounds(points) == points).all(axis=1), log_posterior, -np.inf
        )

    def draw_coefficients(
        self, points: np.ndarray, forms: QuadraticForms, noise: np.ndarray
    ) -> np.ndarray:
        """Draw the shared coefficients conditional on each point, using its row of standard normal ``noise``."""
        factors = self._factor(self._natural(points), forms)[0]
        num_coefficients = noise.shape[1]
        coefficients = factors[:, num_coefficients, :num_coefficients] + noise
        for column in reversed(range(num_coefficients)):
            coefficients[:, column] /= factors[:, column, column]
            coefficients[:, :column] -= (
                factors[:, column, :column] * coefficients[:, [column]]
            )
        return coefficients

    def _factor(
        self, params: np.ndarray, forms: QuadraticForms
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's Cholesky factor of the (coefficients, y) system and prior precision log determinant."""
        system = forms.quadratic / params[:, 3, None, None] ** 2
        log_det_precision = self._add_coefficient_prior(system, params)
        # The last pivot is the residual norm. Adding 1 keeps it positive and shifts all log densities equally.
        system[:, -1, -1] += 1
        return _cholesky_or_nan(system), log_det_precision

    def _natural(self, points: np.ndarray) -> np.ndarray:
        """Transform unconstrained points to (tau1, tau2, r, sigma), plus (rho, sig_t) if there is a trend."""
        points = _clip_to_bounds(points)
        params = np.exp(points)
        params[:, 2::2] = np.tanh(points[:, 2::2])
        params[:, 3] /= self._overall_scale(params[:, 0], params[:, 1])
        # Decompose the intercept into a component correlated with the slope and an independent component.
        correlated = (
            params[:, 0] * params[:, 2] - self.totals["centre_x"] * params[:, 1]
        )
        params[:, 0] = np.hypot(correlated, params[:, 0] / np.cosh(points[:, 2]))
        params[:, 2] = correlated / params[:, 0]
        params[:, :2] *= params[:, [3]]
        return params

    def _overall_scale(
        self, intercept_ratio: np.ndarray, slope_ratio: np.ndarray
    ) -> np.ndarray:
        """Return the rows' typical scale in units of sigma, which is identified even when tau and sigma are not."""
        n = max(self.totals["n"], 1)
        num_groups = max(self.totals["groups"], 1)
        centre = self.totals["centre_x"]
        x_squares = max(
            self.totals["x_squares"] - centre * (2 * self.totals["sum_x"] - n * centre),
            0,
        )
        return (
            1 + (n * intercept_ratio**2 + x_squares * slope_ratio**2) / num_groups
        ) ** (num_groups / n / 2)

    def _starts(self) -> tuple[list[np.ndarray], np.ndarray]:
        prior, totals = self.prior, self.totals
        intercept_sd, tau2, _, sigma = _moment_estimates(totals, prior)
        sxx = totals["sxx"]
        x_offset = abs(totals["centre_x"])
        slope = totals["sxy"] / sxx if sxx else 0.0
        slope_sds = [min(tau2, 10 * prior.tau2_mean)]
        if x_offset * math.hypot(tau2, slope) > min(prior.tau1_mean, prior.mu1_sd) / 2:
            # The slopes imply intercepts that are unlikely under the priors. Additional modes may exist where the
            # slope variance absorbs the mean slope, and where the priors shrink the slopes to zero.
            slope_sds += [math.hypot(tau2, slope), prior.tau1_mean / x_offset]
        scales, trend = [
            *[2 / math.sqrt(totals["groups"] + 4)] * NUM_RATIO_PARAMS,
            1 / math.sqrt(2 * totals["n"] + 1),
        ], []
        if self.trend:
            sig_t = min(
                self.trend.sig_t_mean,
                math.hypot(slope, sigma / math.sqrt(sxx)) / 2 if sxx else math.inf,
            )
            scales, trend = [*scales, 0.3, 0.3], [1.0, math.log(sig_t)]

        def build_initial_point(slope_sd: float) -> np.ndarray:
            ratios = np.array([intercept_sd, slope_sd]) / sigma
            bounds = PARAMETER_BOUNDS[: len(scales)] - 1
            point = [
                *np.log(ratios),
                0.0,
                math.log(sigma * self._overall_scale(*ratios)),
                *trend,
            ]
            return np.clip(point, -bounds, bounds)

        return list(map(build_initial_point, slope_sds)), np.array(scales)

    def _log_prior(self, points: np.ndarray, params: np.ndarray) -> np.ndarray:
        """Return the log prior of the variance parameters, including the Jacobian of the unconstraining transform."""

        def log_exponential(column: int, mean: float) -> np.ndarray:
            return np.log(params[:, column]) - params[:, column] / mean

        def log_beta(column: int, a: float, b: float) -> np.ndarray:
            return a * np.log1p(params[:, column]) + b * np.log1p(-params[:, column])

        prior, trend = self.prior, self.trend
        total = (
            log_exponential(0, prior.tau1_mean)
            + log_exponential(1, prior.tau2_mean)
            + log_exponential(3, prior.sigma_mean)
        )
        # h / tau1 is the Jacobian of centring x, and 1 - r^2 = (h / tau1)^2 * (1 - c^2).
        log_ratio = points[:, 0] + np.log(params[:, 3] / params[:, 0])
        total += log_ratio + 2 * prior.lkj_shape * (
            log_ratio - np.log(np.cosh(points[:, 2]))
        )
        return (
            total
            + log_beta(4, trend.rho_a, trend.rho_b)
            + log_exponential(5, trend.sig_t_mean)
            if trend
            else total
        )

    def _add_coefficient_prior(
        self, system: np.ndarray, params: np.ndarray
    ) -> np.ndarray:
        """Add the shared coefficients' prior precision to ``system`` in place and return its log determinant."""
        if self.trend:
            rho, sig_t = params.T[4:, :, None]
            ar_coefs = np.hstack(
                [np.zeros((len(params), 2)), rho ** np.diff(self.periods)]
            )
            precisions = (1 - rho**2) / (sig_t**2 * (1 - ar_coefs**2))
        else:
            ar_coefs = np.zeros((1, 2))
            precisions = np.full((1, 2), self.prior.mu2_sd**-2.0)
        precisions[:, 0] = self.prior.mu1_sd**-2.0
        # Each coefficient is `ar_coefs` times the previous one plus an independent shock with precision `precisions`.
        diag = np.arange(precisions.shape[1])
        system[:, diag, diag] += precisions
        system[:, diag[:-1], diag[:-1]] += (precisions * ar_coefs**2)[:, 1:]
        for rows, columns in ((diag[1:], diag[:-1]), (diag[:-1], diag[1:])):
            system[:, rows, columns] -= (precisions * ar_coefs)[:, 1:]
        return np.log(precisions).sum(axis=1)


def fit_populations(
    panel: Panel, prior: MultilevelPrior, trend: TrendPrior | None, min_effective: float
) -> dict[int, PopulationPosterior]:
    """Estimate the posterior of each fit in the panel. Each search step runs as one Spark job across all fits."""
    posteriors = {
        fit: PopulationPosterior(totals, prior, trend, panel.periods)
        for fit, totals in panel.totals.items()
    }

    def compute_log_densities(
        requests: Mapping[int, np.ndarray],
    ) -> dict[int, np.ndarray]:
        def score_batch(
            fit: int, indices: np.ndarray, forms: QuadraticForms
        ) -> np.ndarray:
            return posteriors[fit].log_density(requests[fit][indices], forms)

        return {
            fit: values[:, 0]
            for fit, values in _evaluate_at_points(
                panel, requests, {}, score_batch
            ).items()
        }

    run_searches(
        {fit: posterior.search(min_effective) for fit, posterior in posteriors.items()},
        compute_log_densities,
    )
    return posteriors


def sample_populations(
    panel: Panel,
    posteriors: Mapping[int, PopulationPosterior],
    num_draws: int,
    seed: int,
) -> dict[int, Population]:
    """Return ``num_draws`` equally weighted joint draws for each fit, in random order.

    Resampling preserves the moments of the weighted points and the coefficients are drawn in antithetic pairs, so
    averages are more accurate than with the same number of independent draws.
    """
    rng = np.random.default_rng(seed)
    points = {fit: posterior.sample.points for fit, posterior in posteriors.items()}
    params = {
        fit: posterior.variance_parameters() for fit, posterior in posteriors.items()
    }
    selected = {
        fit: resample(params[fit], posteriors[fit].sample.weights, num_draws, rng)
        for fit in posteriors
    }

    def draw_batch(fit: int, draw_ids: np.ndarray, forms: QuadraticForms) -> np.ndarray:
        noise = keyed_normals(seed, draw_ids // 2, forms.quadratic.shape[1] - 1) * (
            1 - 2 * (draw_ids[:, None] % 2)
        )
        return posteriors[fit].draw_coefficients(
            points[fit][selected[fit][draw_ids]], forms, noise
        )

    populations = {}
    order = rng.permutation(num_draws)
    for fit, coefficients in _evaluate_at_points(
        panel, points, selected, draw_batch
    ).items():
        param_draws = params[fit][selected[fit][order]].T.copy()
        populations[fit] = Population(
            VarianceComponents(*param_draws[:4]), coefficients[order], *param_draws[4:]
        )
    return populations


def impute_period_slopes(
    population: Population, periods: np.ndarray, seed: int
) -> np.ndarray:
    """Return slope draws for every period from first to last, imputing periods without rows with an AR(1) bridge.

    Draws of similar scale get antithetic shocks, so the few with a very large scale do not skew means and correlations.
    """
    rng = np.random.default_rng([seed, 1])
    rho = population.rho
    variance = population.sig_t**2
    slopes = [population.coefficients[:, 1]]
    for gap, next_slope in zip(np.diff(periods), population.coefficients[:, 2:].T):
        for remaining in range(gap - 1, 0, -1):
            expected, decay = rho * slopes[-1], rho**remaining
            gain = decay * (1 - rho**2) / (1 - (rho * decay) ** 2)
            sd = np.sqrt(variance * (1 - gain * decay))
            shocks = _sample_antithetic_noise(len(sd), 1, rng)[
                np.argsort(np.argsort(-sd)), 0
            ]
            slopes.append(
                expected + gain * (next_slope - decay * expected) + sd * shocks
            )
        slopes.append(next_slope)
    return np.column_stack(slopes)


def _evaluate_at_points(
    panel: Panel,
    points: Mapping[int, np.ndarray],
    selected: Mapping[int, np.ndarray],
    compute: Callable[[int, np.ndarray, QuadraticForms], np.ndarray],
) -> dict[int, np.ndarray]:
    """Return one row of ``compute(fit, indices, forms)`` per point of each fit, or per index in ``selected`` if given.

    ``compute`` runs wherever the panel finalises its quadratic forms, in batches of bounded size.
    """
    candidates, candidate_ids = {}, {}
    for fit, fit_points in points.items():
        distinct, inverse = np.unique(
            _clip_to_bounds(fit_points[:, :NUM_RATIO_PARAMS]),
            axis=0,
            return_inverse=True,
        )
        intercept_sd = np.exp(distinct[:, 0])
        slope_sd = np.exp(distinct[:, 1])
        c = np.tanh(distinct[:, 2])
        centre = panel.totals[fit]["centre_x"]
        cov_at_centre = c * intercept_sd * slope_sd
        cov_at_zero = cov_at_centre - centre * slope_sd**2
        var_at_zero = intercept_sd**2 - centre * (cov_at_centre + cov_at_zero)
        candidates[fit] = np.column_stack(
            [
                var_at_zero,
                cov_at_zero,
                slope_sd**2,
                (intercept_sd * slope_sd) ** 2 * (1 - c * c),
            ]
        )
        candidate_ids[fit] = inverse[selected[fit]] if fit in selected else inverse
    sort_orders = {
        fit: np.argsort(ids, kind="stable") for fit, ids in candidate_ids.items()
    }

    def evaluate_forms(fit: int, offset: int, forms: QuadraticForms) -> np.ndarray:
        start, stop = np.searchsorted(
            candidate_ids[fit],
            [offset, offset + len(forms.log_volume)],
            sorter=sort_orders[fit],
        )
        batch_size = rows_per_batch(2 * forms.quadratic[0].size)
        batches = [
            sort_orders[fit][i : min(i + batch_size, stop)]
            for i in range(start, stop, batch_size)
        ]
        results = [
            compute(
                fit,
                rows,
                QuadraticForms(
                    *[field[candidate_ids[fit][rows] - offset] for field in forms]
                ),
            )
            for rows in batches
        ]
        return np.concatenate([np.zeros(0), *map(np.ravel, results)])

    outputs = panel.map_forms(candidates, evaluate_forms)
    return {
        fit: outputs[fit].reshape(len(order), -1)[np.argsort(order)]
        for fit, order in sort_orders.items()
    }


def _sample_antithetic_noise(
    num_rows: int, num_columns: int, rng: np.random.Generator
) -> np.ndarray:
    """Return ``num_rows`` rows of standard normal noise in which every second row negates the previous one."""
    noise = rng.standard_normal(((num_rows + 1) // 2, num_columns))
    noise /= np.sqrt(np.mean(noise**2, axis=0))
    return np.stack([noise, -noise], axis=1).reshape(-1, num_columns)[:num_rows]


def _moment_estimates(totals: Row, prior: MultilevelPrior) -> VarianceComponents:
    """Roughly estimate the scales from the between-group variance in excess of noise, defaulting to the prior means."""
    n = totals["n"]
    num_groups = totals["groups"]
    num_sloped = totals["sloped_groups"]
    noise_var = (
        totals["rss"] / (n - num_groups - num_sloped)
        if totals["noisy_groups"]
        else prior.sigma_mean**2
    )

    def estimate_scale(
        sum_squares: float, total: float, weight: float, count: int, default: float
    ) -> float:
        if count < 2:
            return default
        excess = sum_squares - total**2 / weight - (count - 1) * noise_var
        return math.sqrt(max(excess, noise_var * math.sqrt(count)) / weight)

    tau1 = estimate_scale(
        totals["height_squares"], totals["sum_y"], n, num_groups, prior.tau1_mean
    )
    tau2 = estimate_scale(
        totals["syy"] - totals["rss"],
        totals["sxy"],
        totals["sxx"],
        num_sloped,
        prior.tau2_mean,
    )
    return VarianceComponents(tau1, tau2, 0.0, math.sqrt(noise_var))


def _clip_to_bounds(points: np.ndarray) -> np.ndarray:
    bounds = PARAMETER_BOUNDS[: points.shape[1]]
    return np.clip(points, -bounds, bounds)


def _cholesky_or_nan(matrices: np.ndarray) -> np.ndarray:
    """Return each matrix's Cholesky factor, or NaN for the rare extreme candidate that is not positive definite."""
    try:
        return np.linalg.cholesky(matrices)
    except np.linalg.LinAlgError:
        if len(matrices) == 1:
            return np.full_like(matrices, np.nan)
        return np.concatenate(
            [_cholesky_or_nan(half) for half in np.array_split(matrices, 2)]
        )
