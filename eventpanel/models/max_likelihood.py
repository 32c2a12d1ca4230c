"""Maximum likelihood for the multilevel model, as a fast point estimate without priors.

The means and sigma are profiled out (Bates, Maechler, Bolker and Walker, 2015). That leaves the three entries of
the Cholesky factor of the relative covariance, in which a scale of 0 or a correlation of 1 needs no special handling.
"""

import math
from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.distributions import LOG_TWO_PI
from eventpanel.models.panel import DEFAULT_FIT_ID, Panel
from eventpanel.models.search import find_mode, run_searches
from eventpanel.operators.ols import (
    fit_ols,
    fit_ols_from_moments,
    filter_testable_slopes,
)
from eventpanel.reporting import log
from eventpanel.runtime import create_local_df

ESTIMATE_COLUMNS = ["mu1", "mu2", "tau1", "tau2", "r", "sigma", "log_likelihood"]
RESULT_SCHEMA = "n BIGINT, n_firms BIGINT, " + ", ".join(
    f"{name} DOUBLE" for name in ESTIMATE_COLUMNS
)

TOLERANCE = 1e-3

# x is treated as constant if its centred sum of squares is at most this fraction of its raw sum of squares.
ZERO_VARIANCE_TOLERANCE = 1e-12

# With few groups or outliers the likelihood has plateaus and local maxima. One job therefore runs a grid search over
# these scales (relative to sigma) and correlations, and the optimiser starts from the best point at each correlation.
SCALE_GRID = np.logspace(-6, 6, 25)
CORRELATION_GRID = np.array([-0.95, -0.6, 0.0, 0.6, 0.95])


def fit_max_likelihood(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Return one row of counts, estimates and full log-likelihood. Estimates are null if the likelihood is unbounded."""
    panel = Panel.of_groups(df, group, x, y)
    n, n_groups = (
        (panel.totals[DEFAULT_FIT_ID]["n"], panel.totals[DEFAULT_FIT_ID]["groups"])
        if panel.totals
        else (0, 0)
    )
    if panel.totals and _is_likelihood_bounded(panel):
        estimates = _maximise_likelihood(
            partial(_compute_profile_estimates, panel, *_robust_x_scaling(panel)),
            n_groups,
        )
    else:
        log.warning("maximum likelihood fit: the likelihood has no maximum")
        estimates = [None] * len(ESTIMATE_COLUMNS)
    return create_local_df(
        df.sparkSession,
        [{"n": n, "n_firms": n_groups, **dict(zip(ESTIMATE_COLUMNS, estimates))}],
        RESULT_SCHEMA,
    )


def _is_likelihood_bounded(panel: Panel) -> bool:
    """Return False if an exact fit leaves residual degrees of freedom, so the likelihood diverges at sigma = 0."""
    totals = panel.totals[DEFAULT_FIT_ID]
    if totals["n"] > totals["groups"] + totals["sloped_groups"]:
        return totals["noisy_groups"] > 0
    # Every group has one point, or two that determine a line. The likelihood is then unbounded only if the lines
    # are parallel or all pass through one point, which makes their intercepts linear in their slopes.
    if totals["sloped_groups"]:
        coefficients_df = fit_ols_from_moments(panel.groups).select(
            "slope", "intercept"
        )
        return not filter_testable_slopes(
            fit_ols(coefficients_df, [], "slope", "intercept")
        ).isEmpty()
    constant_y_df = panel.groups.groupBy("mean_x").agg(
        F.expr("min(mean_y) = max(mean_y) AS single")
    )
    return constant_y_df.filter("single").isEmpty()


def _robust_x_scaling(panel: Panel) -> tuple[float, float]:
    """Return the median centre and scale of x across groups, which are robust to outliers in individual groups.

    If x is constant, slopes are not identifiable. The scale is then infinite, which fixes their variance at 0.
    """
    centre, within_sd, between_range = panel.groups.selectExpr(
        "percentile_approx(mean_x, 0.5)",
        "percentile_approx(nullif(sqrt(sxx / n), 0), 0.5)",
        "max(mean_x) - min(mean_x)",
    ).first()
    return centre, within_sd or between_range or math.inf


def _maximise_likelihood(
    profile_fn: Callable[[np.ndarray], list[np.ndarray]], n_groups: int
) -> list[float]:
    r, intercept_sd, slope_sd = np.meshgrid(
        CORRELATION_GRID, SCALE_GRID, SCALE_GRID, indexing="ij"
    )
    factors = np.stack(
        [intercept_sd, r * slope_sd, np.sqrt(1 - r * r) * slope_sd], axis=-1
    ).reshape(len(r), -1, 3)
    grid_scores = np.nan_to_num(
        profile_fn(factors.reshape(-1, 3))[-1], nan=-np.inf, posinf=-np.inf
    )
    starts = factors[np.arange(len(r)), grid_scores.reshape(len(r), -1).argmax(axis=1)]

    # Each search optimises asinh(factor / starting scale), which is linear near 0 and logarithmic far from it.
    start_scales = np.column_stack(
        [starts[:, 0], *[np.hypot(starts[:, 1], starts[:, 2])] * 2]
    )

    def compute_log_likelihoods(
        requests: Mapping[int, np.ndarray],
    ) -> dict[int, np.ndarray]:
        values = profile_fn(
            np.vstack(
                [
                    np.sinh(points) * start_scales[key]
                    for key, points in requests.items()
                ]
            )
        )[-1]
        return dict(
            zip(
                requests,
                np.split(
                    values, np.cumsum([len(points) for points in requests.values()])
                ),
            )
        )

    scales = np.full(3, 1 / math.sqrt(n_groups + 4))
    searches = {
        key: find_mode(start, scales, TOLERANCE)
        for key, start in enumerate(np.arcsinh(starts / start_scales))
    }
    key, mode = max(
        run_searches(searches, compute_log_likelihoods).items(),
        key=lambda item: item[1].value,
    )
    (log.info if mode.converged else log.warning)(
        "maximum likelihood fit: converged=%s", mode.converged
    )
    return [
        values.item()
        for values in profile_fn(np.sinh(mode.point[None]) * start_scales[key])
    ]


def _compute_profile_estimates(
    panel: Panel, x_centre: float, x_scale: float, factors: np.ndarray
) -> list[np.ndarray]:
    """Return the profiled :data:`ESTIMATE_COLUMNS` for each row of relative Cholesky factors (for standardised x)."""
    # Loadings of a group's slope and intercept on two independent standard normal variables.
    slope = factors[:, 1:] / x_scale
    intercept = factors[:, :1] * [1, 0] - x_centre * slope
    intercept_var = np.vecdot(intercept, intercept)
    cov = np.vecdot(intercept, slope)
    slope_var = np.vecdot(slope, slope)
    ratios = np.column_stack(
        [intercept_var, cov, slope_var, (factors[:, 0] * slope[:, 1]) ** 2]
    )
    log_det, quadratic = panel.forms({DEFAULT_FIT_ID: ratios})[DEFAULT_FIT_ID]
    n = panel.totals[DEFAULT_FIT_ID]["n"]
    with np.errstate(all="ignore"):
        centred = (
            quadratic - quadratic[:, :, :1] * quadratic[:, :1, :] / quadratic[:, :1, :1]
        )
        # If x is constant, the mean slope is not identifiable and defaults to 0.
        mu2 = np.where(
            centred[:, 1, 1] > ZERO_VARIANCE_TOLERANCE * quadratic[:, 1, 1],
            centred[:, 1, 2] / centred[:, 1, 1],
            0.0,
        )
        mu1 = (quadratic[:, 0, 2] - mu2 * quadratic[:, 0, 1]) / quadratic[:, 0, 0]
        sigma = np.sqrt((centred[:, 2, 2] - mu2 * centred[:, 1, 2]) / n)
        r = np.clip(np.nan_to_num(cov / np.sqrt(intercept_var * slope_var)), -1, 1)
        log_likelihood = -(n * (LOG_TWO_PI + 1) + log_det) / 2 - n * np.log(sigma)
    return [
        mu1,
        mu2,
        np.sqrt(intercept_var) * sigma,
        np.sqrt(slope_var) * sigma,
        r,
        sigma,
        log_likelihood,
    ]
