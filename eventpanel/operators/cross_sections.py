"""Cross-sectional estimates computed per period and then tested as a time series (Fama and MacBeth, 1973).

A shock common to all rows in a period only adds noise to that period's estimate, so the variation across periods gives
a valid standard error. Rows are aggregated first, so time-series windows process only one row per period.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpanel.operators.cleaning import drop_missing
from eventpanel.operators.ols import fit_ols, add_t_test
from eventpanel.operators.ranking import average_rank
from eventpanel.operators.skew import join_group_aggregates

# Label for the position that is long the highest portfolio and short the lowest.
LONG_SHORT = "high-low"
# Relative tolerance within which differences between estimates are treated as rounding error.
ROUNDING_TOLERANCE = 1e-10


def newey_west_mean_test(
    estimates_df: DataFrame, by: Sequence[str], period: str, value: str, lags: int
) -> DataFrame:
    """Test the mean of each series keyed by ``by`` against 0, given one ``value`` per integer ``period``.

    Uses Newey and West (1987) standard errors, which allow autocorrelation up to ``lags`` periods. Lags are measured in
    periods rather than rows, so a period without a finite value is a gap. The test has ``periods - 1`` degrees of
    freedom and reduces to the usual t-test with no lags. The standard error is null for a single or constant value.
    """
    if lags < 0:
        raise ValueError("the number of lags cannot be negative")
    series_window = Window.partitionBy(*by)
    time = F.col(period)
    valid_df = drop_missing(estimates_df, [value]).filter(time.isNotNull())
    demeaned_df = valid_df.withColumn(
        "_gap", F.col(value) - F.avg(value).over(series_window)
    )
    # Bartlett weights decay linearly with the lag, so two window sums cover any number of lags.
    lag_window = series_window.orderBy(period).rangeBetween(-lags, Window.currentRow)
    weighted_sum = (
        (lags + 1 - time) * F.sum("_gap").over(lag_window)
        + F.sum(time * F.col("_gap")).over(lag_window)
    ) / (lags + 1)
    products_df = demeaned_df.withColumn(
        "_product", F.col("_gap") * (2 * weighted_sum - F.col("_gap"))
    )
    count = F.count("*")
    has_variation = F.max(value) - F.min(value) > ROUNDING_TOLERANCE * F.max(
        F.abs(value)
    )
    std_error = F.when(
        has_variation, F.sqrt(F.try_divide(F.sum("_product"), count * (count - 1)))
    )
    means_df = products_df.groupBy(*by).agg(
        count.alias("periods"),
        F.avg(value).alias("estimate"),
        std_error.alias("std_error"),
    )
    result_df = add_t_test(means_df.withColumn("df", F.col("periods") - 1))
    return result_df.select(
        *by, "periods", "estimate", "std_error", "statistic", "p_value"
    )


def fit_fama_macbeth(
    df: DataFrame, period: str, x: str, y: str, lags: int
) -> DataFrame:
    """Fit OLS per period and test the mean of each ``term``. Periods where ``x`` is constant are treated as gaps."""
    fits_df = fit_ols(df, [period], x, y).filter("slope IS NOT NULL")
    terms_df = fits_df.unpivot(period, ["intercept", "slope"], "term", "_value")
    return newey_west_mean_test(terms_df, ["term"], period, "_value", lags)


def assign_portfolios(
    df: DataFrame, period: str, value: str, num_portfolios: int
) -> DataFrame:
    """Add ``portfolio``, each row's quantile bucket within its period, from 1 to ``num_portfolios`` by ``value``.

    Buckets are in ascending order and similar in size. Tied values share the portfolio of their average rank, so many
    ties can leave other portfolios empty. Rows without a finite value are dropped. Ranks are exact for any period size.
    """
    if num_portfolios < 2:
        raise ValueError("there must be at least two portfolios")
    valid_df = drop_missing(df, [value])
    sizes_df = valid_df.groupBy(period).agg(F.count("*").alias("_size"))
    ranked_df = join_group_aggregates(
        average_rank(valid_df, [period], value, "_rank"), sizes_df, [period]
    )
    portfolio = F.expr(
        f"int(bigint(2 * _rank - 1) * {num_portfolios} DIV (2 * _size) + 1)"
    )
    return ranked_df.withColumn("portfolio", portfolio).drop("_rank", "_size")


def portfolio_tests(
    df: DataFrame,
    by: Sequence[str],
    period: str,
    outcome: str,
    num_portfolios: int,
    lags: int,
) -> DataFrame:
    """Test the time-series mean ``outcome`` of each portfolio and of the long-short spread (highest minus lowest).

    Rows are equally weighted within a period, as are the periods. The spread uses only periods that have both legs.
    """
    means_df = (
        drop_missing(df, [outcome])
        .groupBy(*by, period, "portfolio")
        .agg(F.avg(outcome).alias("_value"))
    )
    short_leg = F.max(F.when(F.col("portfolio") == 1, F.col("_value"))).over(
        Window.partitionBy(*by, period)
    )
    spreads_df = means_df.withColumn(
        "_spread",
        F.when(F.col("portfolio") == num_portfolios, F.col("_value") - short_leg),
    )
    positions = F.stack(
        F.lit(2),
        F.col("portfolio").cast("string"),
        "_value",
        F.lit(LONG_SHORT),
        "_spread",
    )
    positions_df = spreads_df.select(
        *by, period, positions.alias("portfolio", "_value")
    )
    return newey_west_mean_test(
        positions_df, [*by, "portfolio"], period, "_value", lags
    )
