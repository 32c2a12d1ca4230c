"""Check Newey-West tests, portfolio sorts and holding returns against NumPy and hand-computed results."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from eventpanel.operators.cross_sections import (
    LONG_SHORT,
    assign_portfolios,
    newey_west_mean_test,
    portfolio_tests,
)
from eventpanel.runtime import create_local_df
from eventpanel.sample.holding import holding_returns


def create_df(spark, rows, schema):
    names = [column.split()[0] for column in schema.split(",")]
    return create_local_df(spark, [dict(zip(names, row)) for row in rows], schema)


@pytest.mark.parametrize("lags", [0, 3, 100])
def test_newey_west_standard_errors_match_pairwise_weighted_sum(spark, lags):
    rng = np.random.default_rng(1)
    periods = np.sort(rng.choice(60, 40, replace=False)) - 10
    values = rng.normal(size=40).cumsum()
    rows = [("walk", *pair) for pair in zip(periods.tolist(), values.tolist())]
    rows += [
        ("walk", 70, None),
        ("walk", 71, math.nan),
        ("walk", None, 5.0),
        ("single", 1, 2.0),
    ]
    rows += [("constant", period, 0.1) for period in range(3)]
    df = create_df(spark, rows, "series string, period int, value double")
    actual = {
        row.series: row
        for row in newey_west_mean_test(
            df, ["series"], "period", "value", lags
        ).collect()
    }

    demeaned = values - values.mean()
    weights = np.maximum(1 - np.abs(periods[:, None] - periods) / (lags + 1), 0)
    assert actual["walk"][1:4] == pytest.approx(
        (40, values.mean(), math.sqrt(demeaned @ weights @ demeaned / 40 / 39))
    )
    assert actual["single"][1:] == (1, 2.0, None, None, None)
    assert actual["constant"][3:] == (None, None, None)


def test_portfolios_are_equal_sized_and_keep_ties_together(spark, either_layout):
    untied = [(1, float(value)) for value in range(20)]
    tied = [(2, -1.0), *[(2, 0.0)] * 8, (2, 1.0)]
    df = create_df(
        spark,
        [*untied, *tied, (3, 7.0), (3, None), (3, math.inf)],
        "period int, value double",
    )
    actual = Counter(map(tuple, assign_portfolios(df, "period", "value", 5).collect()))
    expected = {(1, value, value // 4 + 1): 1 for _, value in untied}
    assert actual == expected | {
        (2, -1.0, 1): 1,
        (2, 0.0, 3): 8,
        (2, 1.0, 5): 1,
        (3, 7.0, 3): 1,
    }


def test_periods_are_equally_weighted_and_long_short_requires_both_legs(spark):
    rows = [
        (1, 1, 0.0),
        (1, 1, 2.0),
        (1, 2, 4.0),
        (2, 1, 4.0),
        (2, 2, 5.0),
        (3, 2, 9.0),
        (3, 1, None),
    ]
    stats = portfolio_tests(
        create_df(spark, rows, "period int, portfolio int, y double"),
        [],
        "period",
        "y",
        2,
        lags=0,
    )
    actual = {row.portfolio: (row.periods, row.estimate) for row in stats.collect()}
    assert actual == {"1": (2, 2.5), "2": (3, 6.0), LONG_SHORT: (2, 2.0)}


def test_holding_returns_match_compounded_forward_returns(spark):
    rng = np.random.default_rng(2)
    horizons = [1, 4, 1_000]
    start = date(2001, 1, 1)
    histories = {
        permno: rng.normal(0, 0.05, (n_days, 2)).tolist()
        for permno, n_days in enumerate([1, 12, 300])
    }
    (
        histories[1][3][0],
        histories[1][5][1],
        histories[1][-1][0],
        histories[2][100][0],
    ) = (None, None, -1.0, -1.5)
    rows = [
        (key, start + timedelta(day), *pair)
        for key, days in histories.items()
        for day, pair in enumerate(days)
    ]
    returns_df = holding_returns(
        create_df(spark, rows, "permno long, date date, ret double, mkt_ret double"),
        horizons,
    )
    assert (
        returns_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )

    actual = returns_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        for position, horizon in zip(row.held, horizons, strict=True):
            window = histories[row.permno][(row.date - start).days + 1 :][:horizon]
            gross = np.maximum(
                1 + np.reshape([pair for pair in window if None not in pair], (-1, 2)),
                0,
            ).prod(axis=0)
            assert tuple(position) == pytest.approx(
                (horizon, len(window), gross[0] - gross[1] if window else None)
            )


@pytest.mark.parametrize("horizons", [[], [5, 0]])
def test_holding_returns_rejects_empty_or_zero_horizons(spark, horizons):
    with pytest.raises(ValueError, match="at least one day"):
        holding_returns(spark.range(0), horizons)
