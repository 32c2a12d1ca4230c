"""Conjugate update of the bivariate normal prior on a group's regression line.

The update uses only arithmetic operators, so it works on Spark columns and on NumPy arrays of shape (groups, draws).
It inverts neither the prior covariance nor the design matrix, so it handles a single row, constant x and a scale of 0.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

Number = Column | np.ndarray | float


class VarianceComponents(NamedTuple):
    """The intercept and slope standard deviations, their correlation, and the residual standard deviation."""

    tau1: Number
    tau2: Number
    r: Number
    sigma: Number


class PosteriorUpdate(NamedTuple):
    """The posterior of a line's deviation from its prior mean, parameterised by its height at ``mean_x`` and its slope.

    The log marginal likelihood is ``-(n ln(2 pi sigma^2) + rss / sigma^2 + ln(volume) + misfit) / 2``.
    """

    mean_x: Number
    height: Number
    slope: Number
    height_variance: Number
    covariance: Number
    slope_variance: Number
    volume: Number
    misfit: Number

    def at(self, x: Number) -> tuple[Number, Number]:
        """Return the mean and variance of the deviation at ``x``. Use ``x = 0`` for the intercept."""
        dx = x - self.mean_x
        variance = self.height_variance + dx * (
            2 * self.covariance + dx * self.slope_variance
        )
        return self.height + self.slope * dx, variance

    def draw(self, z_shared: np.ndarray, z_height: np.ndarray) -> list[np.ndarray]:
        """Transform two arrays of standard normal variates into intercept and slope draws."""
        slope_sd = np.sqrt(self.slope_variance)
        shared_sd = self.covariance / slope_sd
        conditional_sd = np.sqrt(np.maximum(self.height_variance - shared_sd**2, 0))
        slope = self.slope + slope_sd * z_shared
        return [
            self.height
            + shared_sd * z_shared
            + conditional_sd * z_height
            - slope * self.mean_x,
            slope,
        ]


def compute_posterior_update(
    n: Number,
    mean_x: Number,
    sxx: Number,
    height_diff: Number,
    slope_diff: Number,
    components: VarianceComponents,
) -> PosteriorUpdate:
    """Shrink the differences between a group's least-squares line and the prior mean line towards 0."""
    tau1, tau2, r, sigma = components
    prior_slope_var = tau2 * tau2
    prior_cov = mean_x * prior_slope_var + r * tau1 * tau2
    prior_height_var = mean_x * (prior_cov + r * tau1 * tau2) + tau1 * tau1
    prior_det = tau1 * tau1 * prior_slope_var * (1 - r * r)

    height_precision = n / (sigma * sigma)
    slope_precision = sxx / (sigma * sigma)
    height_numerator = prior_height_var + slope_precision * prior_det
    det_ratio = (
        1 + height_precision * height_numerator + slope_precision * prior_slope_var
    )
    height_variance = height_numerator / det_ratio
    covariance = prior_cov / det_ratio
    slope_variance = (height_precision * prior_det + prior_slope_var) / det_ratio

    height_score = height_precision * height_diff
    slope_score = slope_precision * slope_diff
    height = height_variance * height_score + covariance * slope_score
    slope = covariance * height_score + slope_variance * slope_score

    # The misfit sums each score times the difference left after shrinkage. It is expanded here to avoid catastrophic
    # cancellation when the scores are large.
    intercept_term = tau2 * (height_diff - mean_x * slope_diff)
    slope_term = tau1 * slope_diff
    prior_term = (
        intercept_term * (intercept_term - 2 * r * slope_term) + slope_term * slope_term
    )
    misfit = (
        height_score * height_diff
        + slope_score * slope_diff
        + height_precision * slope_precision * prior_term
    ) / det_ratio
    return PosteriorUpdate(
        mean_x,
        height,
        slope,
        height_variance,
        covariance,
        slope_variance,
        det_ratio,
        misfit,
    )
