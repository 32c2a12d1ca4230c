"""Quarterly earnings response, estimated with Fama-MacBeth regressions and portfolio sorts on surprise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.calendar import CALENDAR_PERIODS
from eventpanel.operators.cross_sections import (
    assign_portfolios,
    fit_fama_macbeth,
    portfolio_tests,
)
from eventpanel.response.events import RETURN, SURPRISE

QUARTER = "quarter"
NUM_PORTFOLIOS = 5
# Allow for autocorrelation between quarters up to a year apart.
NUM_LAGS = 4


def mean_quarterly_line(events: DataFrame) -> DataFrame:
    """Test the mean intercept and earnings response across calendar quarters with a Fama-MacBeth regression."""
    return fit_fama_macbeth(_add_quarter(events), QUARTER, SURPRISE, RETURN, NUM_LAGS)


def assign_surprise_portfolios(events: DataFrame) -> DataFrame:
    """Add each event's calendar ``quarter`` and its ``portfolio`` within that quarter (1 for the lowest surprises)."""
    return assign_portfolios(_add_quarter(events), QUARTER, SURPRISE, NUM_PORTFOLIOS)


def compute_portfolio_returns(
    events: DataFrame, outcome_col: str = RETURN, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Test the mean of ``outcome_col`` per portfolio, given events from :func:`assign_surprise_portfolios`."""
    return portfolio_tests(
        events, group_cols, QUARTER, outcome_col, NUM_PORTFOLIOS, NUM_LAGS
    )


def _add_quarter(events: DataFrame) -> DataFrame:
    return events.withColumn(
        QUARTER, CALENDAR_PERIODS["quarter"].number(F.col("ea_date"))
    )
