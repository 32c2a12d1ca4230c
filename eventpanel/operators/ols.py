"""Single-predictor OLS regression, pooled or per group, computed from aggregated moments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column
from eventpanel.functions.distributions import LOG_TWO_PI
from eventpanel.functions.numeric import (
    explode_grid_points,
    grid_value,
    linear_predictor,
)
from eventpanel.operators.cleaning import drop_missing
from eventpanel.operators.moments import compute_moments
from eventpanel.operators.skew import fan_out, join_group_aggregates
from eventpanel.operators.student_t import add_t_p_values

# A fit is exact, and has no standard errors, if its RSS is at most this fraction of y's centred sum of squares.
EXACT_FIT_TOLERANCE = 1e-10

# Slope grid for likelihood profiles: (start, end, number of points).
SLOPE_GRID = (-20.0, 30.0, 1000)


def fit_ols_from_moments(moments: DataFrame) -> DataFrame:
    """Add each group's OLS coefficients, residual sum of squares ``rss``, ``df`` and classical standard errors.

    No group is dropped. If x is constant, the slope is null and the intercept is the mean of y. Standard errors
    are null when there are no residual degrees of freedom or the fit is exact.
    """
    return moments.selectExpr(
        "*",
        "try_divide(sxy, sxx) AS slope",
        "mean_y - coalesce(slope, 0) * mean_x AS intercept",
        "n - IF(slope IS NULL, 1, 2) AS df",
        "IF(df > 0, greatest(syy - coalesce(slope, 0) * sxy, 0), 0) AS rss",
        f"IF(rss > {EXACT_FIT_TOLERANCE} * syy, try_divide(rss, df), NULL) AS residual_variance",
        "sqrt(try_divide(residual_variance, sxx)) AS slope_std_error",
        "sqrt(residual_variance * (try_divide(1, n) + coalesce(try_divide(mean_x * mean_x, sxx), 0)))"
        " AS intercept_std_error",
    )


def fit_ols(
    df: DataFrame, by: Sequence[str], x: str, y: str, centre: bool = False
) -> DataFrame:
    """Regress ``y`` on ``x`` in each group, or over all rows if ``by`` is empty; see :func:`fit_ols_from_moments`.

    With ``centre``, both variables are centred on their global means, which only affects the intercepts.
    """
    moments = compute_moments(df, by, x, y).filter("n > 0")
    if centre and by:
        global_means = drop_missing(df, [x, y]).agg(
            F.avg(x).alias("_all_x"), F.avg(y).alias("_all_y")
        )
        centred_means = {
            "mean_x": F.expr("mean_x - _all_x"),
            "mean_y": F.expr("mean_y - _all_y"),
        }
        moments = (
            join_group_aggregates(moments, global_means, [], "left")
            .withColumns(centred_means)
            .drop(*global_means.columns)
        )
    elif centre:
        moments = moments.withColumns({"mean_x": F.lit(0.0), "mean_y": F.lit(0.0)})
    return fit_ols_from_moments(moments)


def filter_testable_slopes(fits: DataFrame) -> DataFrame:
    """Keep the fits whose slope has a standard error: at least three rows, non-constant x and no exact fit."""
    return fits.filter(f"n > 2 AND sxx > 0 AND rss > {EXACT_FIT_TOLERANCE} * syy")


def add_t_test(estimates: DataFrame, null_value: Column | float = 0.0) -> DataFrame:
    """Add ``statistic``, ``p_value`` (two-sided) and ``p_upper``, given ``estimate``, ``std_error`` and ``df``."""
    statistic = F.try_divide(F.col("estimate") - null_value, "std_error")
    return add_t_p_values(estimates.withColumn("statistic", statistic))


def add_slope_tests(fits: DataFrame, null_value: Column | float = 0.0) -> DataFrame:
    """Add each fit's slope as ``estimate`` and ``std_error``, and test it with :func:`add_t_test`."""
    return add_t_test(
        fits.selectExpr("*", "slope AS estimate", "slope_std_error AS std_error"),
        null_value,
    )


def build_coefficient_table(fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per fit and ``term`` ('intercept' and 'slope'), with a t-test against 0."""
    terms = F.expr(
        "stack(2, 'intercept', intercept, intercept_std_error, 'slope', slope, slope_std_error)"
    )
    test_results = add_t_test(
        fits.select(*by, "n", "df", terms.alias("term", "estimate", "std_error"))
    )
    return test_results.select(
        *by, "term", "n", "estimate", "std_error", "statistic", "p_value"
    )


def predict(
    df: DataFrame, fits: DataFrame, by: Sequence[str], x: str, output_col: str
) -> DataFrame:
    """Add each row's prediction at ``x`` and the sample size ``n`` of its group's fit. Rows without a fit are dropped."""
    coefficients = fits.select(
        *by, "n", F.col("intercept").alias("_a"), F.zeroifnull("slope").alias("_b")
    )
    return (
        join_group_aggregates(df, coefficients, by)
        .withColumn(output_col, linear_predictor(["_a", "_b"], [x]))
        .drop("_a", "_b")
    )


def profile_log_likelihood(candidate_slope: ColumnLike) -> Column:
    """Return a fit's Gaussian log-likelihood evaluated at ``candidate_slope``.

    The intercept is fixed at its estimate and the scale at the residual standard deviation (divisor n - 1).
    """
    rss_increase = F.pow(as_column(candidate_slope) - F.col("slope"), 2) * F.expr(
        "sxx + n * mean_x * mean_x"
    )
    deviance_at_estimate = F.expr(f"n * ({LOG_TWO_PI}D + ln(rss / (n - 1))) + (n - 1)")
    return -0.5 * (deviance_at_estimate + rss_increase * F.expr("(n - 1) / rss"))


def compute_likelihood_profile(
    fits: DataFrame, by: Sequence[str], grid: tuple[float, float, int] = SLOPE_GRID
) -> DataFrame:
    """Evaluate :func:`profile_log_likelihood` (``loglik``) for each testable fit over a grid of slopes (``a1``)."""
    points = fan_out(filter_testable_slopes(fits), *by).withColumn(
        "point", explode_grid_points(grid[2])
    )
    slopes = points.withColumn("a1", grid_value("point", *grid))
    return slopes.select(
        *by, "point", "a1", profile_log_likelihood("a1").alias("loglik")
    )
