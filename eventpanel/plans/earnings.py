"""Queries on reported earnings, forecasts and earnings surprises."""

from pyspark.sql import DataFrame, SparkSession

from eventpanel.functions.calendar import STUDY_PERIOD
from eventpanel.functions.conditions import has_codes
from eventpanel.operators.reshape import union_with_source_label
from eventpanel.operators.selection import keep_group_max
from eventpanel.operators.skew import repeat_rows
from eventpanel.operators.summaries import null_profile
from eventpanel.reporting import log_table
from eventpanel.sample import EventStudy
from eventpanel.sample.actuals import QUARTERLY_EPS_FILTER
from eventpanel.sample.events import compute_filing_returns
from eventpanel.sample.forecasts import (
    BROKER_QUARTER_KEYS,
    compute_consensus_as_of,
    filter_eligible_forecasts,
    compute_quarter_consensus,
    build_forecast_validity_intervals,
    filter_min_coverage,
)
from eventpanel.sources.parquet import validate_table_schemas, read_table
from eventpanel.sources.schemas import VENDOR_SCHEMAS


def source_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the vendor tables against their schemas and count the missing values in each column."""
    validate_table_schemas(spark, data_dir, *VENDOR_SCHEMAS)
    profiles = {
        name: null_profile(read_table(spark, data_dir, name)) for name in VENDOR_SCHEMAS
    }
    return union_with_source_label(profiles, "table_name")


def match_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match quarterly filings to their company's forecast ticker as of quarter end."""
    return EventStudy.from_folder(spark, data_dir).matched_filings


def build_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported quarterly earnings with the best available announcement date. Logs missing values per column."""
    study = EventStudy.from_folder(spark, data_dir)
    log_table("missing values in the dated actuals", study.missing_in_actuals())
    return study.dated_actuals


def resolve_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each announcement to every security linked to its ticker as of quarter end."""
    return repeat_rows(EventStudy.from_folder(spark, data_dir).counted_announcements)


def last_day_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all forecasts from each broker's last forecast date before quarter end, to audit time-of-day tiebreaks."""
    eligible = filter_eligible_forecasts(
        read_table(spark, data_dir, "forecasts"), STUDY_PERIOD
    )
    return keep_group_max(eligible, BROKER_QUARTER_KEYS, "forecast_date")


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's latest forecast before quarter end, for quarters covered by at least three brokers."""
    return filter_min_coverage(EventStudy.from_folder(spark, data_dir).latest_forecasts)


def forecast_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median of the brokers' latest forecasts for each firm-quarter covered by at least three brokers."""
    return compute_quarter_consensus(
        EventStudy.from_folder(spark, data_dir).latest_forecasts
    )


def standing_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarter's point-in-time consensus as of the day before each announcement (``eve``)."""
    actuals = read_table(spark, data_dir, "actuals").filter(
        has_codes(QUARTERLY_EPS_FILTER)
    )
    as_of_dates = actuals.selectExpr("ticker", "date_sub(anndats, 1) AS eve")
    return compute_consensus_as_of(
        as_of_dates,
        build_forecast_validity_intervals(read_table(spark, data_dir, "forecasts")),
        "eve",
    )


def fresh_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join timely announcements to their forecasts under 180 days old, requiring at least three matches."""
    return EventStudy.from_folder(spark, data_dir).fresh_forecasts()


def build_surprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each announcement's surprise: (actual - median fresh forecast) / price two weekdays earlier."""
    return EventStudy.from_folder(spark, data_dir).surprises()


def split_adjusted_surprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare surprises with and without adjusting forecasts for stock splits between forecast and announcement."""
    return EventStudy.from_folder(spark, data_dir).split_comparison()


def forecast_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A check of the surprises: the range, quartiles and mean of forecast errors, per year and overall."""
    return EventStudy.from_folder(spark, data_dir).forecast_errors()


def filing_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pre-event price and five-day abnormal return around each filing, regardless of broker coverage."""
    table_names = ("filings", "company_links", "daily", "market_index")
    return compute_filing_returns(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def sample_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, firms and firm-quarters left after each of the seven steps from raw actuals to final sample."""
    return EventStudy.from_folder(spark, data_dir).attrition()
