"""Post-earnings-announcement drift (Bernard and Thomas, 1989)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.functions.calendar import STUDY_PERIOD, Period, add_business_days
from eventpanel.jobs.output import create_output_version, write_table
from eventpanel.response.quarters import (
    compute_portfolio_returns,
    assign_surprise_portfolios,
)
from eventpanel.runtime import run_concurrently
from eventpanel.sample import EventStudy
from eventpanel.sample.holding import holding_returns
from eventpanel.sample.prices import EVENT_WINDOW, filter_security_days
from eventpanel.sources.parquet import validate_table_schemas, write_parquet
from eventpanel.sources.schemas import VENDOR_SCHEMAS

# A week, a month, a quarter and a year, in trading days.
HORIZONS = (5, 21, 63, 252)


def announcement_drift_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Sort each quarter's announcements into surprise quintiles and test each quintile's subsequent abnormal returns.

    A short event window misses any delayed price reaction. To measure it, each security is bought at the close of the
    window's last weekday, if it traded that day, and its buy-and-hold return is compared with the market's over each
    horizon. Writes the daily panel, the positions and the test results. Portfolios are formed from a full quarter's
    surprises, so they have look-ahead bias: the results are descriptive, not a trading strategy.
    """
    validate_table_schemas(spark, data_dir, *VENDOR_SCHEMAS)
    study = EventStudy.from_folder(spark, data_dir, period)
    with create_output_version(spark, output) as version:
        run_concurrently(
            spark,
            lambda: study.store_panel(version.path("daily_panel")),
            lambda: study.consensus,
        )
        positions = compute_holding_returns(
            study.untrimmed_events, study.counted_panel, horizons
        )
        stored_positions = write_parquet(positions, version.path("positions.parquet"))
        return write_table(
            compute_portfolio_returns(stored_positions, "ab_ret", ["horizon"]),
            version,
            "drift",
        )


def compute_holding_returns(
    events: DataFrame, panel: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Return one row per event and ``horizon``, with its ``portfolio``, entry ``date`` and holding-period returns."""
    entries = events.withColumn(
        "date", add_business_days("ea_match_date", EVENT_WINDOW[1])
    )
    returns = filter_security_days(holding_returns(panel, horizons), entries, "date")
    return (
        assign_surprise_portfolios(entries)
        .join(returns, ["permno", "date"])
        .select("*", F.inline("held"))
        .drop("held")
    )
