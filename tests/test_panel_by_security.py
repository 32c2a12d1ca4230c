"""Tests that the daily panel partitioned by security matches the baseline panel and shuffles less data."""

from datetime import date

import pytest

from eventpanel.functions.calendar import STUDY_PERIOD
from eventpanel.sample import EventStudy, prices
from eventpanel.sources.parquet import read_table
from eventpanel.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, shuffled_columns


@pytest.fixture(scope="module")
def study(spark, awkward_dir):
    return EventStudy.from_folder(spark, awkward_dir)


def test_market_returns_are_not_shuffled_with_daily_rows(study):
    (daily_columns,) = [
        columns
        for columns in shuffled_columns(study.abnormal_returns(), "permno")
        if "ret" in columns
    ]
    assert daily_columns == {"permno", "date", "ret", "copies"}


def test_daily_rows_are_shuffled_once_when_spans_are_not_broadcast(
    spark, awkward_dir, study
):
    tables = [
        read_table(spark, awkward_dir, name)
        for name in ("daily", "delist", "market_index")
    ]
    panel = prices.build_panel_by_security(
        *tables, study.panel_spans.hint("merge"), STUDY_PERIOD
    )
    shuffles = shuffled_columns(
        prices.compute_weighted_window_returns(panel).drop("price"), "permno"
    )
    assert [columns for columns in shuffles if "ret" in columns] == [
        {"permno", "date", "ret"}
    ]


def test_stored_panel_is_not_reshuffled(spark, awkward_dir, tmp_path):
    event_study = EventStudy.from_folder(spark, awkward_dir)
    event_study.store_panel(str(tmp_path / "panel"))
    assert not shuffled_columns(event_study.abnormal_returns(), "permno")


@pytest.mark.parametrize(
    "securities", [(1, 1, 2, None), ()], ids=["null keys and repeated days", "empty"]
)
def test_panel_by_security_matches_counted_panel_on_edge_cases(spark, securities):
    def create_df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name].replace(" NOT NULL", ""))

    days = [None, *[date(2000, 1, day) for day in range(3, 8)]]
    daily = create_df(
        "daily",
        [(permno, day, None, 5.0, 1.0, 1.0) for permno in securities for day in days],
    )
    market = create_df(
        "market_index",
        [(None, 0.5), (days[1], None), (days[2], 0.1), (days[2], 0.2), (days[3], 0.3)],
    )
    span_rows = [(permno, days[1], days[-1], 2) for permno in (1, 2, None)]
    spans = spark.createDataFrame(
        span_rows, "permno BIGINT, namedt DATE, nameendt DATE, copies BIGINT"
    )
    inputs = (
        daily,
        create_df("delist", [(2, days[3], -0.5)]),
        market,
        spans,
        STUDY_PERIOD,
    )
    assert_same_rows(
        prices.build_panel_by_security(*inputs), prices.counted_panel(*inputs)
    )
