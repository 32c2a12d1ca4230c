"""Mixture proposal distributions for importance sampling, and their adaptation to a weighted sample."""

from collections.abc import Generator
from typing import NamedTuple

import numpy as np

from eventpanel.models.weights import (
    NUM_ERROR_BLOCKS,
    effective_size,
    normalise_log_weights,
)

HALTON_BASES = tuple(
    number
    for number in range(2, 1_000)
    if all(number % factor for factor in range(2, number))
)

# Fraction of points allocated evenly across the components, so that low-mass modes are still explored.
UNIFORM_FRACTION = 0.3
FITTING_STEPS = 8
FITTING_POINTS = 4_096
# A few high-weight points give a noisy covariance estimate, so the previous covariance counts as this many points.
PRIOR_PSEUDO_COUNT = 10
# A component is split in two once it exceeds this fraction of the mass and this many effective points per dimension.
SPLIT_MASS = 0.15
SPLIT_POINTS = 15


class Part(NamedTuple):
    """Mixture component: independent Student t variables (df=4), shifted to ``centre`` and scaled by ``covariance``."""

    centre: np.ndarray
    covariance: np.ndarray

    def place(self, standardised: np.ndarray) -> np.ndarray:
        """Map standardised points to this component. Points with equal leading coordinates still share them."""
        return self.centre + standardised @ np.linalg.cholesky(self.covariance).T

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density, up to a constant shared by all components."""
        chol = np.linalg.cholesky(self.covariance)
        standardised = np.linalg.inv(chol) @ (points - self.centre).T
        return (
            -2.5 * np.log1p(standardised**2 / 4).sum(axis=0)
            - np.log(np.diag(chol)).sum()
        )

    def fitted(
        self, points: np.ndarray, weights: np.ndarray, clusters: np.ndarray
    ) -> "Part":
        """Return a component refitted to the weighted points, with its covariance shrunk towards the current one."""
        ess = effective_size(weights, clusters)
        centre = weights @ points
        sample_weight = ess / (ess + PRIOR_PSEUDO_COUNT)
        sample_cov = (weights * (points - centre).T) @ (points - centre)
        return Part(
            centre, sample_weight * sample_cov + (1 - sample_weight) * self.covariance
        )

    def halves(self, points: np.ndarray, weights: np.ndarray) -> list["Part"]:
        """Split this component into two copies, offset along the direction in which the points are most skewed."""
        chol = np.linalg.cholesky(self.covariance)
        standardised = np.linalg.solve(chol, (points - self.centre).T)
        skewness = standardised @ (weights * np.sum(standardised**2, axis=0))
        offset = chol @ skewness / (2 * np.linalg.norm(skewness))
        return [Part(self.centre + sign * offset, self.covariance) for sign in (-1, 1)]


class Proposal(NamedTuple):
    """A mixture of components (``parts``), with the estimated fraction of posterior mass that each covers."""

    parts: list[Part]
    masses: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        """The fraction of points allocated to each component."""
        return (1 - UNIFORM_FRACTION) * self.masses + UNIFORM_FRACTION / len(self.parts)

    def fitted(
        self, points: np.ndarray, weights: np.ndarray, clusters: np.ndarray
    ) -> "Proposal":
        """Refit the mixture to weighted points with the EM algorithm (Cappé et al., 2008).

        Large components are split, so that successive passes can adapt to a funnel-shaped or curved posterior.
        """
        cum_weights = np.cumsum(weights)
        indices, counts = np.unique_counts(
            np.searchsorted(
                cum_weights, (np.arange(FITTING_POINTS) + 0.5) / FITTING_POINTS
            )
        )
        sample = (
            points[indices],
            counts / FITTING_POINTS,
            np.unique_inverse(clusters[indices]).inverse_indices,
        )
        proposal = self._improved(*sample)
        components = []
        masses = []
        for component, mass, resp in zip(*proposal, proposal._owned(*sample[:2])):
            should_split = (
                mass > SPLIT_MASS
                and effective_size(resp / resp.sum(), sample[2])
                > SPLIT_POINTS * points.shape[1]
            )
            components += (
                component.halves(sample[0], resp) if should_split else [component]
            )
            masses += [mass / 2] * 2 if should_split else [mass]
        proposal = Proposal(components, np.array(masses))
        for _ in range(FITTING_STEPS):
            proposal = proposal._improved(*sample)
        return proposal

    def with_part(self, component: Part) -> "Proposal":
        """Return this mixture with an extra zero-mass component, which gets only its uniform share of the points."""
        return Proposal([*self.parts, component], np.append(self.masses, 0.0))

    def _owned(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        log_joint = np.log(self.shares)[:, None] + [
            component.log_density(points) for component in self.parts
        ]
        return weights * normalise_log_weights(log_joint) + np.finfo(float).tiny

    def _improved(
        self, points: np.ndarray, weights: np.ndarray, clusters: np.ndarray
    ) -> "Proposal":
        responsibilities = self._owned(points, weights)
        components = [
            component.fitted(points, resp / resp.sum(), clusters)
            for component, resp in zip(self.parts, responsibilities)
        ]
        return Proposal(components, responsibilities.sum(axis=1))


class ImportanceSamplePool:
    """Points from all passes, weighted as if drawn from the mixture of all proposals (Cornuet et al., 2012).

    Every pass is reused, and a point with an excessive weight is down-weighted once a later proposal covers its region.
    Points with the same ``clusters`` ID share their first ``costly`` coordinates. Each of the ``blocks`` is a complete
    sample on its own.
    """

    def __init__(self, dimensions: int, costly: int) -> None:
        self.points = np.zeros((0, dimensions))
        self.clusters = np.zeros(0, int)
        self.blocks = np.zeros(0, int)
        self._costly = costly
        self._sources = []
        self._log_densities = np.zeros(0)
        self._log_cover = np.zeros(0)

    @property
    def log_weights(self) -> np.ndarray:
        """The unnormalised log importance weights of the points."""
        return self._log_densities - self._log_cover

    def add_pass(
        self, proposal: Proposal, num_clusters: int, cluster_size: int
    ) -> Generator[np.ndarray, np.ndarray, None]:
        """Yield ``num_clusters * cluster_size`` quasi-random points and store them with the log densities sent back."""
        point_ids = np.arange(num_clusters * cluster_size)
        clusters = self.clusters.max(initial=-1) + 1 + point_ids // cluster_size
        point_ids = len(self.points) + point_ids
        is_costly = np.arange(self.points.shape[1]) < self._costly
        points = _student_t_points(
            np.where(is_costly, clusters[:, None], point_ids[:, None]) + 1
        )
        # Assign contiguous runs of points to components: a strided Halton subsequence is not evenly distributed.
        blocks, positions = np.divmod(
            clusters - clusters[0], num_clusters // NUM_ERROR_BLOCKS
        )
        assignments = np.searchsorted(
            np.cumsum(proposal.shares)[:-1],
            (positions + 0.5) * NUM_ERROR_BLOCKS / num_clusters,
        )
        sources = []
        for index, count in zip(*np.unique_counts(assignments)):
            points[assignments == index] = proposal.parts[index].place(
                points[assignments == index]
            )
            sources.append((count / cluster_size, proposal.parts[index]))
        self._log_densities = np.append(
            self._log_densities, (yield points) - np.log(cluster_size)
        )
        self._sources += sources
        existing_log_density = np.logaddexp(
            self._log_cover, _log_cover(sources, self.points)
        )
        self._log_cover = np.append(
            existing_log_density, _log_cover(self._sources, points)
        )
        self.points = np.vstack([self.points, points])
        self.clusters, self.blocks = np.append(self.clusters, clusters), np.append(
            self.blocks, blocks
        )


def _log_cover(sources: list[tuple[float, Part]], points: np.ndarray) -> np.ndarray:
    """Return the unnormalised log mixture density at each point, weighting each component by its cluster count."""
    terms = np.array(
        [np.log(count) + component.log_density(points) for count, component in sources]
    )
    return terms.max(axis=0) + np.log(np.exp(terms - terms.max(axis=0)).sum(axis=0))


def _student_t_points(indices: np.ndarray) -> np.ndarray:
    """Return Halton points transformed to Student t marginals with 4 degrees of freedom."""
    bases = np.array(HALTON_BASES[: indices.shape[1]])
    uniform = np.zeros(indices.shape)
    quotient = indices
    place_value = 1.0
    while quotient.any():
        quotient, digit = np.divmod(quotient, bases)
        place_value = place_value / bases
        uniform += digit * place_value
    sqrt_alpha = 2 * np.sqrt(uniform * (1 - uniform))
    return (
        np.sign(uniform - 0.5)
        * 2
        * np.sqrt(np.cos(np.arccos(sqrt_alpha) / 3) / sqrt_alpha - 1)
    )
