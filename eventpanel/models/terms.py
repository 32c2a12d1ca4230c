"""The multilevel model with any number of terms: what it says, its priors, and draws of its population.

``y ~ N(b . terms, sigma)``, where every group's coefficients ``b`` come from one multivariate normal population. Its
means have normal priors, its scales and sigma exponential ones, and its correlation matrix an LKJ prior
(Lewandowski, Kurowicka and Joe, 2009).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Term(NamedTuple):
    """A column of the design, with the prior sd of its mean coefficient and the prior mean of their scale."""

    column: Column
    mean_sd: float
    scale_mean: float


class TermPopulation(NamedTuple):
    """Joint draws of the population, as arrays whose first axis is the draw.

    A group's coefficients are ``means + sigma * roots @ z`` for standard normal z. They are those of the terms less
    ``centres`` times the first, so the first coefficient describes a group where its other terms are typical.
    """

    centres: np.ndarray
    means: np.ndarray
    roots: np.ndarray
    sigma: np.ndarray

    def as_given(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the terms as given: the means, the scales, and the lower Cholesky factors of the correlations."""
        roots = centring_matrix(self.centres).T @ self.roots
        scales = np.linalg.norm(roots, axis=2)
        factors = np.linalg.qr((roots / scales[:, :, None]).mT, mode="r").mT
        signs = np.copysign(1, np.diagonal(factors, axis1=1, axis2=2))
        return (
            self.means @ centring_matrix(self.centres),
            scales * self.sigma[:, None],
            factors * signs[:, None, :],
        )

    def named(self, correlations: bool = False) -> dict[str, np.ndarray]:
        """The draws under the names of a draws table, with the ``correlations`` or else their Cholesky factor."""
        means, scales, factors = self.as_given()
        label, matrices = (
            ("Omega", factors @ factors.mT) if correlations else ("L_Omega", factors)
        )
        named = {f"mu_b[{term}]": values for term, values in enumerate(means.T, 1)}
        named |= {f"tau[{term}]": values for term, values in enumerate(scales.T, 1)}
        for row, column in zip(*np.tril_indices(len(self.centres), -1)):
            named[f"{label}[{row + 1},{column + 1}]"] = matrices[:, row, column]
        return named | {"sigma": self.sigma}


class TermPrior(NamedTuple):
    """The numbers in a model's priors."""

    mean_sds: np.ndarray
    scale_means: np.ndarray
    sigma_mean: float
    lkj_shape: float

    @property
    def partial_shapes(self) -> np.ndarray:
        """Under the LKJ prior the partial correlations are independent, and (1 + each) / 2 is Beta(shape, shape)."""
        size = len(self.mean_sds)
        return self.lkj_shape + (size - 2 - np.tril_indices(size, -1)[1]) / 2

    def draw(self, count: int, seed: int) -> TermPopulation:
        """``count`` independent draws from the priors."""
        random = np.random.default_rng(seed)
        size = len(self.mean_sds)
        shapes = self.partial_shapes
        factors = partial_correlations_to_cholesky(
            2 * random.beta(shapes, shapes, (count, len(shapes))) - 1, size
        )
        scales = random.exponential(self.scale_means, (count, size))
        sigma = random.exponential(self.sigma_mean, count)
        roots = factors * (scales / sigma[:, None])[:, :, None]
        return TermPopulation(
            np.zeros(size), random.normal(0, self.mean_sds, (count, size)), roots, sigma
        )


@dataclass(frozen=True)
class TermModel:
    """The group columns, the named terms, the outcome and the priors. A null is a group value like any other."""

    by: Sequence[str]
    terms: Mapping[str, Term]
    y: str
    sigma_mean: float
    lkj_shape: float = 2.0

    def __post_init__(self) -> None:
        if not (
            self.by
            and self.terms
            and all(np.all(np.asarray(part) > 0) for part in self.prior)
        ):
            raise ValueError(
                "a model needs group columns, terms, and priors whose settings are all positive"
            )

    @property
    def prior(self) -> TermPrior:
        """The priors without the columns, so that they can travel to a task."""
        mean_sds, scale_means = np.array(
            [term[1:] for term in self.terms.values()], float
        ).T
        return TermPrior(mean_sds, scale_means, self.sigma_mean, self.lkj_shape)

    @property
    def columns(self) -> list[Column]:
        """The terms as doubles."""
        return [term.column.cast("double") for term in self.terms.values()]

    @property
    def group(self) -> Column:
        """The group columns as one key. Structs match on nulls too."""
        return F.struct(*self.by)


def partial_correlations_to_cholesky(partials: np.ndarray, size: int) -> np.ndarray:
    """The lower Cholesky factor of the correlation matrix that has each row of ``partials`` as partial correlations."""
    factors = np.tile(np.eye(size), (len(partials), 1, 1))
    factors[:, *np.tril_indices(size, -1)] = partials
    factors[:, :, 1:] *= np.cumprod(np.sqrt(1 - factors[:, :, :-1] ** 2), axis=2)
    return factors


def centring_matrix(centres: np.ndarray) -> np.ndarray:
    """The matrix that takes ``centres`` times the first column off the others."""
    identity = np.eye(len(centres))
    return identity - np.outer(centres, identity[0])
