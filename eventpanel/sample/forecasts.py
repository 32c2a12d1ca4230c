"""Broker earnings forecasts and consensus estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpanel.functions.calendar import Period, days_between
from eventpanel.functions.conditions import has_codes
from eventpanel.functions.numeric import finite_or_null
from eventpanel.operators.quantiles import summarise
from eventpanel.operators.range_join import join_valid_at
from eventpanel.operators.selection import get_latest_per_key, filter_by_group_size
from eventpanel.operators.skew import join_group_aggregates, salted_join, compute_salts
from eventpanel.runtime import materialize
from eventpanel.sample.prices import filter_security_days

# Vendor codes for a USD forecast of a US firm's earnings per share in the current quarter.
NEXT_QUARTER_EPS_FILTER = {
    "fpi": ("6",),
    "measure": ("EPS",),
    "usfirm": (1,),
    "report_curr": ("USD",),
}
# The same filter, extended to the following three quarters.
ANY_QUARTER_EPS_FILTER = NEXT_QUARTER_EPS_FILTER | {"fpi": ("6", "7", "8", "9")}

# Minimum number of forecasts for a consensus, and the age at which a forecast or announcement becomes stale.
MIN_FORECASTS = 3
MAX_FORECAST_AGE_DAYS = 180

QUARTER_KEYS = ["ticker", "fpend_date"]
BROKER_QUARTER_KEYS = [*QUARTER_KEYS, "analyst"]
RECENCY_ORDER = ["forecast_date", "forecast_time", "forecast"]


def filter_eligible_forecasts(forecasts: DataFrame, period: Period) -> DataFrame:
    """Keep forecasts issued before quarter end for quarters in ``period``, and rename the vendor columns."""
    eligible = forecasts.filter(
        has_codes(NEXT_QUARTER_EPS_FILTER)
        & period.contains("fpedats")
        & F.expr("anndats < fpedats")
    )
    return _rename_forecast_columns(eligible)


def get_latest_by_broker(forecasts: DataFrame, period: Period) -> DataFrame:
    """Return each broker's latest eligible forecast per firm-quarter, breaking timestamp ties by highest value."""
    return get_latest_per_key(
        filter_eligible_forecasts(forecasts, period), BROKER_QUARTER_KEYS, RECENCY_ORDER
    )


def filter_min_coverage(latest_forecasts: DataFrame) -> DataFrame:
    """Keep forecasts for quarters with at least ``MIN_FORECASTS`` brokers, adding the count as ``num_forecasts``."""
    return filter_by_group_size(
        latest_forecasts.drop("forecast_time"),
        QUARTER_KEYS,
        MIN_FORECASTS,
        "num_forecasts",
    )


def compute_median_forecast(
    forecasts: DataFrame,
    by: Sequence[str],
    extra_aggs: Sequence[Column],
    spread: bool | None = None,
) -> DataFrame:
    """Compute ``median_fcast_eps`` and ``extra_aggs`` per group. Any null forecast makes the median null."""
    summary = summarise(
        forecasts, by, "forecast", {"median": 0.5}, extra_aggs, spread=spread
    )
    return summary.withColumn(
        "median_fcast_eps", F.expr("IF(n_missing = 0, median, NULL)")
    )


def compute_quarter_consensus(latest_forecasts: DataFrame) -> DataFrame:
    """Compute the consensus of brokers' latest forecasts for each quarter that meets minimum coverage."""
    extra_aggs = [
        F.count("*").alias("num_forecasts"),
        F.max("forecast_date").alias("last_forecast_date"),
    ]
    consensus = compute_median_forecast(
        latest_forecasts, QUARTER_KEYS, extra_aggs
    ).filter(F.col("num_forecasts") >= MIN_FORECASTS)
    return consensus.select(
        *QUARTER_KEYS, "num_forecasts", "median_fcast_eps", "last_forecast_date"
    )


def build_forecast_validity_intervals(forecasts: DataFrame) -> DataFrame:
    """Return each broker's latest forecast per day, valid ``until`` the day before it is revised or becomes stale."""
    eligible = _rename_forecast_columns(
        forecasts.filter(has_codes(ANY_QUARTER_EPS_FILTER))
    ).dropna(subset=["fpend_date", "forecast_date"])
    latest_per_day = get_latest_per_key(
        eligible, [*BROKER_QUARTER_KEYS, "forecast_date"], RECENCY_ORDER[1:]
    )
    revision_date = F.lead("forecast_date").over(
        Window.partitionBy(*BROKER_QUARTER_KEYS).orderBy("forecast_date")
    )
    valid_until = F.date_sub(
        F.least(revision_date, F.date_add("forecast_date", MAX_FORECAST_AGE_DAYS)), 1
    )
    return latest_per_day.select(
        *QUARTER_KEYS, "forecast", "forecast_date", valid_until.alias("until")
    )


def compute_consensus_as_of(
    as_of_dates: DataFrame, forecast_intervals: DataFrame, date_col: str
) -> DataFrame:
    """Compute the median active forecast per fiscal quarter for each distinct ``ticker`` and ``date_col``.

    The range join is binned by year. This limits each comparison to one year of dates, regardless of the length of
    a firm's history or the number of brokers covering it.
    """
    lookup_keys = (
        as_of_dates.select("ticker", date_col)
        .distinct()
        .withColumn("_year", F.year(date_col))
    )
    intervals_by_year = forecast_intervals.withColumn(
        "_year", F.explode(F.sequence(F.year("forecast_date"), F.year("until")))
    )
    joined = join_valid_at(
        lookup_keys,
        intervals_by_year,
        ["ticker", "_year"],
        date_col,
        [("forecast_date", "until")],
        hot_keys=False,
    )
    active_forecasts = materialize(joined)
    medians = compute_median_forecast(
        active_forecasts,
        [*QUARTER_KEYS, date_col],
        [F.count("*").alias("num_forecasts")],
    )
    return medians.select(
        "ticker", date_col, "fpend_date", "num_forecasts", "median_fcast_eps"
    )


def join_fresh_forecasts(
    announcements: DataFrame, latest_forecasts: DataFrame, hot_keys: bool = True
) -> DataFrame:
    """Join weighted announcements to their forecasts for quarters that meet minimum coverage, and drop stale pairs.

    Set ``hot_keys`` to False to skip salting when each quarter's forecasts are known to fit in one task.
    """
    covered_quarters = (
        latest_forecasts.groupBy(*QUARTER_KEYS)
        .count()
        .filter(F.col("count") >= MIN_FORECASTS)
    )
    covered_announcements = join_group_aggregates(
        announcements, covered_quarters, QUARTER_KEYS, "left_semi"
    )
    pairs = salted_join(
        latest_forecasts,
        covered_announcements,
        QUARTER_KEYS,
        compute_salts(latest_forecasts, QUARTER_KEYS) if hot_keys else None,
    )
    age_exprs = {
        "forecast_staleness": days_between("ea_date", "forecast_date"),
        "ea_delay": days_between("ea_date", "fpend_date"),
    }
    with_ages = pairs.select(
        *announcements.columns, "analyst", "forecast_date", "forecast"
    ).withColumns(age_exprs)
    return with_ages.filter(
        f"forecast_staleness < {MAX_FORECAST_AGE_DAYS} AND ea_delay < {MAX_FORECAST_AGE_DAYS}"
    )


def filter_min_fresh_coverage(
    df: DataFrame,
    weight_col: str,
    count_col: str = "num_forecasts",
    spread: bool = True,
) -> DataFrame:
    """Keep quarters with at least ``MIN_FORECASTS`` fresh pairs across announcements, weighted by ``weight_col``."""
    return filter_by_group_size(
        df, QUARTER_KEYS, MIN_FORECASTS, count_col, weight_col, spread
    )


def adjust_for_splits(fresh_forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Split-adjust each forecast to its announcement-date share basis, and flag changed rows as ``adjusted``.

    ``panel`` must have one row per security and day. A forecast is unchanged unless both dates have a usable factor.
    """
    factor_cols = {"ea_date": "_announced", "forecast_date": "_made"}
    lookup_keys = fresh_forecasts.select(
        "permno", F.explode(F.array(*factor_cols)).alias("date")
    )
    factors = filter_security_days(
        panel.select("permno", "date", "cfacshr"), lookup_keys, "date"
    )
    joined = fresh_forecasts
    for date_col, factor_col in factor_cols.items():
        join_keys = ["permno", date_col]
        joined = salted_join(
            joined,
            factors.toDF(*join_keys, factor_col),
            join_keys,
            compute_salts(fresh_forecasts, join_keys),
            "left",
        )
    ratio = F.expr("coalesce(try_divide(_announced, _made), 1)")
    return joined.withColumns(
        {"forecast": F.col("forecast") * ratio, "adjusted": ratio != 1}
    ).drop(*factor_cols.values())


def _rename_forecast_columns(forecasts: DataFrame) -> DataFrame:
    selected = forecasts.select(
        "ticker", "fpedats", "estimator", "anndats", "anntims", finite_or_null("value")
    )
    return selected.toDF(*BROKER_QUARTER_KEYS, *RECENCY_ORDER)
