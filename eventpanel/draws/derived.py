"""Quantities derived from stored draws: effects on the data scale, and prior-posterior comparisons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.draws.selection import (
    JOINT_DRAW_KEYS,
    POSITIVE_INDEX_PATTERN,
    select_indexed,
)
from eventpanel.functions.conditions import recode
from eventpanel.functions.distributions import (
    exponential_log_density,
    normal_density,
    normal_log_density,
)
from eventpanel.functions.numeric import explode_grid_points, grid_value
from eventpanel.functions.text import extract_full_match
from eventpanel.models.priors import RegressionPrior
from eventpanel.operators.density import interpolate_density, estimate_density_curves
from eventpanel.operators.ols import (
    SLOPE_GRID,
    profile_log_likelihood,
    filter_testable_slopes,
)
from eventpanel.operators.recurrence import ar1_filter
from eventpanel.operators.reshape import to_wide
from eventpanel.operators.skew import join_group_aggregates


def period_effects(draws: DataFrame) -> DataFrame:
    """Compute the AR(1) effect ``b_t`` per joint draw and ``period`` from ``z_t[m]``, ``rho`` and ``sig_t``."""
    shocks = select_indexed(draws, "z_t[*]", "period").select(
        *JOINT_DRAW_KEYS, "period", "value"
    )
    ar1_params = to_wide(
        draws, JOINT_DRAW_KEYS, "variable", "value", {"rho": "rho", "sig_t": "sig_t"}
    )
    scaled = join_group_aggregates(
        shocks, ar1_params, JOINT_DRAW_KEYS, "left"
    ).withColumn("shock", F.expr("sig_t * value"))
    return ar1_filter(scaled, JOINT_DRAW_KEYS, "period", "shock", "rho", "b_t")


def firm_lines_from_scores(draws: DataFrame) -> DataFrame:
    """Compute the ``intercept`` and ``slope`` per joint draw and firm from the standardised effects ``z[k,j]``."""
    aliases = {
        "mu_b[1]": "mu1",
        "mu_b[2]": "mu2",
        "tau[1]": "tau1",
        "tau[2]": "tau2",
        "L_Omega[2,1]": "r",
    }
    z_scores = (
        draws.filter(F.col("variable").startswith("z["))
        .withColumn(
            "firm_index",
            extract_full_match(
                "variable", rf"z\[[12],({POSITIVE_INDEX_PATTERN})\]"
            ).cast("int"),
        )
        .withColumn("leading", F.col("variable").startswith("z[1"))
        .dropna(subset="firm_index")
        .groupBy(*JOINT_DRAW_KEYS, "firm_index")
        .agg(
            F.bool_or("leading").alias("listed"),
            F.expr("max(IF(leading, ticker, NULL)) AS ticker"),
            F.expr("max(IF(leading, value, NULL)) AS z1"),
            F.expr("max(IF(leading, NULL, value)) AS z2"),
        )
        .filter("listed")
    )
    return join_group_aggregates(
        z_scores,
        to_wide(draws, JOINT_DRAW_KEYS, "variable", "value", aliases),
        JOINT_DRAW_KEYS,
        "left",
    ).selectExpr(
        *JOINT_DRAW_KEYS,
        "firm_index",
        "ticker",
        "mu1 + tau1 * z1 AS intercept",
        "IF(abs(r) <= 1, mu2 + tau2 * (r * z1 + sqrt(1 - r * r) * z2), NULL) AS slope",
    )


def with_prior_density(
    draws: DataFrame, priors: Mapping[str, RegressionPrior]
) -> DataFrame:
    """Return the ``a0``, ``a1`` and ``sigma`` draws with their model's prior ``density`` and ``log_density``."""
    cases = [
        ((F.col("model") == model) & (F.col("variable") == variable), log_density)
        for model, prior in priors.items()
        for variable, log_density in (
            ("a0", normal_log_density("value", 0.0, prior.intercept_sd)),
            ("a1", normal_log_density("value", 0.0, prior.slope_sd)),
            ("sigma", exponential_log_density("value", 1 / prior.sigma_mean)),
        )
    ]
    filtered = draws.filter(
        F.col("model").isin(*priors) & F.col("variable").isin("a0", "a1", "sigma")
    )
    return filtered.withColumn("log_density", recode(cases)).withColumn(
        "density", F.zeroifnull(F.exp("log_density"))
    )


def compute_slope_densities(
    slope_draws: DataFrame,
    by: Sequence[str],
    ols_fits: DataFrame,
    group: str,
    prior: RegressionPrior,
    grid: tuple[float, float, int] = SLOPE_GRID,
) -> DataFrame:
    """Evaluate the slope's ``prior`` density, log-likelihood ``loglik`` and posterior density ``post`` on grid ``a1``.

    ``ols_fits`` holds the least-squares fit per ``group``. ``loglik`` is null for groups without a testable slope.
    """
    curves = estimate_density_curves(slope_draws, by, "value").select(
        *by, "start", "end", "curve"
    )
    points = join_group_aggregates(
        curves, filter_testable_slopes(ols_fits), [group], "left"
    ).withColumn("point", explode_grid_points(grid[2]))
    return points.withColumn("a1", grid_value("point", *grid)).select(
        *by,
        "point",
        "a1",
        normal_density("a1", 0.0, prior.slope_sd).alias("prior"),
        profile_log_likelihood("a1").alias("loglik"),
        interpolate_density("a1").alias("post"),
    )
