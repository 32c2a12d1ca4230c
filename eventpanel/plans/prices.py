"""Queries on daily prices and returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.functions.calendar import STUDY_PERIOD
from eventpanel.operators.cleaning import drop_missing
from eventpanel.operators.density import explode_curves, estimate_density_curves
from eventpanel.operators.quantiles import percent_levels, summarise_approx
from eventpanel.operators.summaries import histogram_by_count
from eventpanel.operators.windows import add_rolling_product
from eventpanel.sample import EventStudy
from eventpanel.sample.prices import (
    fill_delisting_returns,
    compute_market_values,
    screen_prices,
)
from eventpanel.sources.parquet import read_table


def patch_delisting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing daily returns from same-day delisting records and record the source of each return."""
    filled = fill_delisting_returns(
        _read_prices(spark, data_dir), read_table(spark, data_dir, "delist")
    )
    return filled.select("permno", "date", "ret", "ret_source")


def screen_min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return study-period prices and market values for securities whose all-time minimum price is above 1."""
    return screen_prices(_read_prices(spark, data_dir), STUDY_PERIOD).select(
        "permno", "date", "price", "mve", "min_price"
    )


def rolling_compound_return(
    spark: SparkSession, data_dir: str, rows: int = 5
) -> DataFrame:
    """Compute each security's gross return over a trailing window of ``rows`` rows; null if any return is missing."""
    factors = _read_prices(spark, data_dir).selectExpr(
        "permno", "date", "1 + ret AS factor"
    )
    # Rows per security are bounded by the number of trading days, so no group-size check is needed.
    return add_rolling_product(
        factors, ["permno"], ["date"], "factor", "gross_return", rows, spread=False
    ).drop("factor")


def build_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the screened daily panel of linked common shares with delisting returns, market value and market return."""
    return EventStudy.from_folder(spark, data_dir).daily_panel()


def abnormal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the panel's five-day market-adjusted returns, keyed by candidate announcement date."""
    return EventStudy.from_folder(spark, data_dir).abnormal_returns()


def return_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram over the full range of daily returns."""
    return histogram_by_count(read_table(spark, data_dir, "daily"), "ret", bins)


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of each calendar year's daily returns at 512 points, with its bandwidth ``h``."""
    curves = estimate_density_curves(
        _read_returns_with_year(spark, data_dir), ["year"], "ret"
    )
    return explode_curves(curves).select("year", "point", "x", "h", "density")


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and approximate quantiles of each year's daily returns in a single pass."""
    levels = percent_levels(1, 5, 25, 50, 75, 95, 99)
    summary = summarise_approx(
        _read_returns_with_year(spark, data_dir), ["year"], "ret", levels
    )
    return summary.select("year", "n", "mean", "sd", *levels)


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_market_values(read_table(spark, data_dir, "daily"))


def _read_returns_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_missing(read_table(spark, data_dir, "daily"), ["ret"]).select(
        F.year("date").alias("year"), "ret"
    )
