"""Posterior inference for the population parameters of the multi-term model.

All coefficients are marginalised out analytically. Each point in the search space holds the log of each term's scale
divided by sigma, the atanh of the population's partial correlations, and the log of sigma.

Points define the first coefficient, usually the intercept, with the other terms centred. Without centring it would form
a narrow ridge with the coefficient of any term that lies far from 0. Priors and results refer to the uncentred terms.
"""

import math
from collections.abc import Generator, Mapping
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.models.panel import QuadraticForms
from eventpanel.models.search import (
    WeightedSample,
    find_modes_multistart,
    importance_sample,
    run_searches,
)
from eventpanel.models.term_groups import FIT, sum_quadratic_forms
from eventpanel.models.terms import (
    TermPopulation,
    TermPrior,
    centring_matrix,
    partial_correlations_to_cholesky,
)
from eventpanel.models.weights import resample

# Points beyond this bound on any axis would overflow and are given zero density.
PARAMETER_BOUND = 18.0
# The posterior has a ridge if the ratio of the first coefficient's uncentred to centred scale exceeds this.
RIDGE_RATIO = 2.0
MIN_EFFECTIVE_SAMPLE_SIZE = 1_000


class TermPosterior:
    """One fit's posterior. :meth:`search` proposes points and :meth:`log_density` scores them from quadratic forms."""

    def __init__(
        self, prior: TermPrior, n: int, cross_moments: np.ndarray, squares: np.ndarray
    ) -> None:
        """``cross_moments`` holds the mean products of (terms, y) with the first term, ``squares`` the mean squares."""
        self.prior = prior
        self.n = n
        self.rough_sigma = math.sqrt(squares[-1]) or prior.sigma_mean
        centres = np.array([0.0, *cross_moments[1:-1]]) / (squares[0] or 1.0)
        # The priors are simplest without centring, so centre a term only if 0 lies outside its typical range.
        self.centres = np.where(
            2 * centres * cross_moments[:-1] > squares[:-1], centres, 0.0
        )
        self.sample: WeightedSample | None = None
        self._mean_systems: list[np.ndarray] = []

    def search(self) -> Generator[np.ndarray, np.ndarray, None]:
        """Find the posterior modes, then run importance sampling around them."""
        self.sample = yield from self._sampled()
        if not self.sample.converged and self.centres.any() and not self._forms_ridge():
            # Retry without centring: with few rows the priors dominate the posterior, and they are simplest uncentred.
            self.centres = np.zeros_like(self.centres)
            self.sample = yield from self._sampled()

    def roots(self, points: np.ndarray) -> np.ndarray:
        """Return, for each point, the Cholesky factor of the population covariance divided by sigma squared."""
        num_terms = len(self.centres)
        params = self._natural(points)
        return (
            partial_correlations_to_cholesky(params[:, num_terms:-1], num_terms)
            * (params[:, :num_terms] / params[:, -1:])[:, :, None]
        )

    def log_density(self, points: np.ndarray, forms: QuadraticForms) -> np.ndarray:
        """Return each point's unnormalised log posterior, and cache the conditional posterior of the means."""
        prior = self.prior
        num_terms = len(self.centres)
        params = self._natural(points)
        centred_scales = params[:, :num_terms]
        sigma = params[:, -1]
        centring = centring_matrix(self.centres)
        scales = (
            np.linalg.norm(centring.T @ self.roots(points), axis=2) * sigma[:, None]
        )
        quadratic = forms.quadratic / sigma[:, None, None] ** 2
        quadratic[:, :num_terms, :num_terms] += (
            centring / prior.mean_sds**2 @ centring.T
        )
        self._mean_systems.append(quadratic[:, :num_terms].copy())
        log_dets = forms.log_volume
        with np.errstate(all="ignore"):
            for _ in range(num_terms):
                log_dets = log_dets + np.log(quadratic[:, 0, 0])
                quadratic = quadratic[:, 1:, 1:] - quadratic[:, 1:, :1] * (
                    quadratic[:, :1, 1:] / quadratic[:, :1, :1]
                )
        misfit = quadratic[:, 0, 0]

        clipped = np.clip(points, -PARAMETER_BOUND, PARAMETER_BOUND)
        log_prior = (np.log(centred_scales) - scales / prior.scale_means).sum(
            axis=1
        ) + np.log(sigma)
        log_prior -= (
            sigma / prior.sigma_mean
            + 2 * np.log(np.cosh(clipped[:, num_terms:-1])) @ prior.partial_shapes
        )
        # Change of variables: centring preserves the covariance determinant and every scale except the first.
        log_prior += (num_terms + 2 * prior.lkj_shape - 2) * np.log(
            centred_scales[:, 0] / scales[:, 0]
        )
        log_posterior = log_prior - self.n * np.log(sigma) - (log_dets + misfit) / 2
        return np.where((clipped == points).all(axis=1), log_posterior, -np.inf)

    def draw(self, num_draws: int, seed: int) -> TermPopulation:
        """Resample ``num_draws`` equally weighted joint draws in random order, preserving the weighted moments."""
        rng = np.random.default_rng(seed)
        points = self.sample.points
        roots = self.roots(points)
        sigma = self._natural(points)[:, -1]
        params = TermPopulation(
            self.centres, np.zeros(roots.shape[:2]), roots, sigma
        ).named()
        indices = rng.permutation(
            resample(
                np.column_stack(list(params.values())),
                self.sample.weights,
                num_draws,
                rng,
            )
        )
        precisions, rhs = np.split(
            np.concatenate(self._mean_systems)[indices - len(points)], [-1], axis=2
        )
        rhs += np.linalg.cholesky(precisions) @ rng.standard_normal(rhs.shape)
        return TermPopulation(
            self.centres,
            np.linalg.solve(precisions, rhs)[:, :, 0],
            roots[indices],
            sigma[indices],
        )

    def _sampled(self) -> Generator[np.ndarray, np.ndarray, WeightedSample]:
        scale_means = self.prior.scale_means
        sigma = self.rough_sigma
        initial_scales = scale_means / 10
        other_params = [*[0.0] * math.comb(len(scale_means), 2), math.log(sigma)]
        # A second mode may exist where the first term's prior shrinks the coefficients of terms that lie far from 0.
        shrunk_scales = initial_scales / np.maximum(
            initial_scales * np.abs(self.centres) / scale_means[0], 1
        )
        starts = np.unique(
            [
                [*np.log(tau / sigma), *other_params]
                for tau in (initial_scales, shrunk_scales)
            ],
            axis=0,
        )
        num_expensive_params = starts.shape[1] - 1
        step_scales = np.array(
            [*[0.3] * num_expensive_params, 1 / math.sqrt(2 * self.n + 1)]
        )
        modes = yield from find_modes_multistart(starts, step_scales, tolerance=0.1)
        return (
            yield from importance_sample(
                modes, self._natural, num_expensive_params, MIN_EFFECTIVE_SAMPLE_SIZE
            )
        )

    def _forms_ridge(self) -> bool:
        """Check whether the first coefficient varies far more without centring, so an uncentred search may fail."""
        uncentred_scale = np.linalg.norm(
            centring_matrix(self.centres)[:, 0] @ self.roots(self.sample.points), axis=1
        )
        return self.sample.weights @ (
            np.log(uncentred_scale) - self.sample.points[:, 0]
        ) > math.log(RIDGE_RATIO)

    def _natural(self, points: np.ndarray) -> np.ndarray:
        """Transform points to the scales and partial correlations of the centred terms, followed by sigma."""
        clipped = np.clip(points, -PARAMETER_BOUND, PARAMETER_BOUND)
        log_ratios, atanh_partials, log_sigma = np.split(
            clipped, [len(self.centres), -1], axis=1
        )
        return np.hstack(
            [np.exp(log_ratios + log_sigma), np.tanh(atanh_partials), np.exp(log_sigma)]
        )


def fit_posteriors(groups_df: DataFrame, prior: TermPrior) -> dict[int, TermPosterior]:
    """Estimate the posterior of each fit in the groups table. All searches share one Spark job per step."""
    width = len(prior.mean_sds) + 1
    pairs = list(combinations_with_replacement(range(width), 2))

    def mean_product(i: int, j: int) -> Column:
        return F.expr(
            f"sum(scatter[{pairs.index((i, j))}] + n * means[{i}] * means[{j}]) / sum(n)"
        )

    cross_moments, squares = (
        F.array(*map(mean_product, indices, range(width)))
        for indices in ([0] * width, range(width))
    )
    totals = groups_df.groupBy(FIT).agg(F.sum("n"), cross_moments, squares).collect()
    posteriors = {
        fit: TermPosterior(prior, n, *map(np.array, moments))
        for fit, n, *moments in sorted(totals)
    }

    def evaluate_log_densities(
        requests: Mapping[int, np.ndarray],
    ) -> dict[int, np.ndarray]:
        roots, inverse_idx = {}, {}
        for fit, points in requests.items():
            _, first_idx, inverse_idx[fit] = np.unique(
                points[:, :-1], axis=0, return_index=True, return_inverse=True
            )
            roots[fit] = posteriors[fit].roots(points[first_idx])
        return {
            fit: posteriors[fit].log_density(
                requests[fit],
                QuadraticForms(*[field[inverse_idx[fit]] for field in forms]),
            )
            for fit, forms in sum_quadratic_forms(
                groups_df, roots, {fit: posteriors[fit].centres for fit in roots}
            ).items()
        }

    run_searches(
        {fit: posterior.search() for fit, posterior in posteriors.items()},
        evaluate_log_densities,
    )
    return posteriors
