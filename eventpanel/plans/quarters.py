"""Queries that estimate the earnings response per calendar quarter and test it across quarters."""

from pyspark.sql import DataFrame, SparkSession

from eventpanel.response.events import read_events
from eventpanel.response.quarters import (
    mean_quarterly_line,
    compute_portfolio_returns,
    assign_surprise_portfolios,
)


def fama_macbeth_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the quarterly intercepts and earnings responses, with autocorrelation-robust standard errors."""
    return mean_quarterly_line(read_events(spark, data_dir))


def surprise_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute announcement returns by within-quarter surprise quintile, a nonparametric measure of the response."""
    return compute_portfolio_returns(
        assign_surprise_portfolios(read_events(spark, data_dir))
    )
