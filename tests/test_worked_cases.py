"""Test the event sample transformations against hand-calculated examples."""

from datetime import date, timedelta

import pytest

from eventpanel.sample import events, forecasts, links, prices
from eventpanel.sources.schemas import SCHEMAS

ANNOUNCEMENT_SCHEMA = (
    "ticker STRING, permno BIGINT, fpend_date DATE, ea_date DATE, actual_eps DOUBLE"
)
PANEL_SCHEMA = (
    "permno BIGINT, date DATE, ret DOUBLE, mkt_ret DOUBLE, price DOUBLE, copies BIGINT"
)
QUARTER_END = date(2019, 12, 31)


def january(day):
    return date(2020, 1, day)


def test_links_are_scored_by_date_overlap_then_name(spark):
    tickers = [("T", "C", "ACME", january(day), 1) for day in (1, 10)]
    names = {1: ("OTHER", 10), 2: ("ACME", 11), 3: ("OTHER", 11), 4: (None, 11)}
    securities = [
        (permno, "C", name, january(start_day), january(20))
        for permno, (name, start_day) in names.items()
    ]
    scored_df = links.score_links(
        spark.createDataFrame(tickers, SCHEMAS["forecast_ids"]),
        spark.createDataFrame(securities, SCHEMAS["security_names"]),
    )
    assert dict(scored_df.select("permno", "score").collect()) == {1: 0, 2: 1}


def test_delisting_returns_fill_only_missing_returns(spark):
    daily_rows = [
        (1, january(2), None),
        (2, january(2), None),
        (3, january(2), 0.02),
        (4, january(2), None),
    ]
    delisting_rows = [
        (1, january(2), None),
        (2, january(3), -0.5),
        (3, january(2), -0.5),
        (4, january(2), -0.3),
    ]
    filled_df = prices.fill_delisting_returns(
        spark.createDataFrame(daily_rows, "permno BIGINT, date DATE, ret DOUBLE"),
        spark.createDataFrame(delisting_rows, SCHEMAS["delist"]),
    )
    assert dict(filled_df.select("permno", "ret").collect()) == {
        1: -1.0,
        2: None,
        3: 0.02,
        4: -0.3,
    }


def test_forecast_is_split_adjusted_unless_factor_is_missing(spark):
    forecast_rows = [(permno, january(2), january(9), 2.0) for permno in (1, 2)]
    factor_rows = [(1, january(2), 2.0), (1, january(9), 1.0), (2, january(9), 1.0)]
    adjusted_df = forecasts.adjust_for_splits(
        spark.createDataFrame(
            forecast_rows,
            "permno BIGINT, forecast_date DATE, ea_date DATE, forecast DOUBLE",
        ),
        spark.createDataFrame(factor_rows, "permno BIGINT, date DATE, cfacshr DOUBLE"),
    )
    assert sorted(adjusted_df.select("permno", "forecast", "adjusted").collect()) == [
        (1, 1.0, True),
        (2, 2.0, False),
    ]


def test_surprise_requires_price_exactly_two_weekdays_before_announcement(spark):
    # Friday, Jan 3 needs the missing New Year's Day price; Saturday, Jan 4 uses Thursday's price.
    announcements = [("T", 1, QUARTER_END, january(day), 1.5, 1.0, 3) for day in (3, 4)]
    consensus_df = spark.createDataFrame(
        announcements,
        f"{ANNOUNCEMENT_SCHEMA}, median_fcast_eps DOUBLE, num_forecasts BIGINT",
    )
    panel_df = spark.createDataFrame(
        [(1, QUARTER_END, 0.0, 0.0, 10.0, 1), (1, january(2), 0.0, 0.0, 20.0, 7)],
        PANEL_SCHEMA,
    )
    surprises_df = events.counted_surprises(
        consensus_df, events.event_days(consensus_df, panel_df)
    )
    assert surprises_df.select("ea_date", "price", "earn_surp", "copies").collect() == [
        (january(4), 20.0, 0.025, 7)
    ]


def test_forecast_is_stale_at_180_days_and_low_coverage_event_is_dropped(spark):
    announcements_df = spark.createDataFrame(
        [("T", 1, QUARTER_END, january(20), 1.0, 1)],
        f"{ANNOUNCEMENT_SCHEMA}, copies BIGINT",
    )
    forecast_rows = [
        ("T", QUARTER_END, age, january(20) - timedelta(age), 1.0)
        for age in (60, 179, 180)
    ]
    schema = "ticker STRING, fpend_date DATE, analyst BIGINT, forecast_date DATE, forecast DOUBLE"
    fresh_df = forecasts.join_fresh_forecasts(
        announcements_df, spark.createDataFrame(forecast_rows, schema)
    )
    assert sorted(row.forecast_staleness for row in fresh_df.collect()) == [60, 179]
    assert forecasts.filter_min_fresh_coverage(fresh_df, "copies").isEmpty()


def test_five_weekday_window_is_labelled_with_second_day(spark):
    returns = {3: 0.1, 6: -0.1, 7: 0.0, 8: 0.2, 9: 0.05}
    panel_df = spark.createDataFrame(
        [(1, january(day), ret, 0.01, 5.0, 1) for day, ret in returns.items()],
        PANEL_SCHEMA,
    )
    (window,) = prices.add_window_returns(panel_df).dropna(subset="ab_ev_ret").collect()
    assert window.ea_match_date == january(6)
    assert window.ab_ev_ret == pytest.approx(1.2474 - 1.0510100501, abs=1e-12)
