"""Test the column expression helpers."""

import math
from datetime import date, timedelta
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventpanel.functions import calendar, conditions, distributions, numeric, text
from eventpanel.functions.normal_quantile import normal_quantile, normal_quantiles


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("count", [-11, -5, -3, -2, -1, 0, 1, 3, 5, 12])
def test_business_days_match_numpy(spark, count):
    days = [date(1969, 12, 20) + timedelta(offset) for offset in range(28)]
    shifted = evaluate(
        spark, *[calendar.add_business_days(F.lit(day), count) for day in days]
    )
    assert (
        shifted
        == np.busday_offset(
            days, count, roll="backward" if count > 0 else "forward"
        ).tolist()
    )


def test_day_counts(spark):
    start = F.lit(date(2020, 2, 28))
    end = F.lit(date(2020, 3, 1))
    null_date = F.lit(None).cast("date")
    day_counts = [
        calendar.count_days_inclusive(*bounds)
        for bounds in ((start, end), (end, start), (null_date, end))
    ]
    assert evaluate(spark, calendar.days_between(start, end), *day_counts) == [
        -2,
        3,
        0,
        0,
    ]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        calendar.Period(date(2001, 1, 1), date(2000, 1, 1))


def test_recode_returns_null_for_null_condition(spark):
    values = [F.lit(1), F.lit(-1), F.lit(0), F.lit(None).cast("int")]
    labels = [
        conditions.recode([(value > 0, "up"), (value < 0, "down")], "flat")
        for value in values
    ]
    assert evaluate(spark, *labels) == ["up", "down", "flat", None]


def test_in_ranges_propagates_null(spark):
    predicates = [
        ~conditions.in_ranges(F.lit(value).cast("int"), [(1, 2), (5, 6)])
        for value in (2, 3, None)
    ]
    assert evaluate(spark, *predicates) == [False, True, None]


def test_finite_or_null(spark):
    values = [1.5, -1.7976931348623157e308, math.nan, math.inf, -math.inf]
    assert evaluate(
        spark, *[numeric.finite_or_null(F.lit(value)) for value in values]
    ) == [*values[:2], None, None, None]


def test_numeric_helpers(spark):
    one, two, three = map(F.lit, (1.0, 2.0, 3.0))
    assert evaluate(
        spark,
        numeric.linear_predictor([one, two, three], [three, two]),
        numeric.scaled_surprise(three, two, two),
        numeric.scaled_surprise(three, two, F.lit(0.0)),
        numeric.interval_index(two, [one, two, three]),
    ) == [13.0, 0.5, None, 2]


def test_densities(spark):
    assert evaluate(
        spark,
        distributions.normal_density(F.lit(1.0), 0.5, 4.0),
        distributions.normal_log_density(F.lit(400.0), 0.0, 4.0),
        distributions.exponential_density(F.lit(21.0), 1 / 21),
        distributions.exponential_density(F.lit(-1.0), 1 / 21),
    ) == pytest.approx(
        [
            NormalDist(0.5, 4).pdf(1),
            -5000 - math.log(4 * math.sqrt(2 * math.pi)),
            1 / 21 / math.e,
            0,
        ]
    )


def test_vectorized_normal_quantiles_are_accurate_in_extreme_tails():
    probabilities = np.concatenate(
        [np.logspace(-200, -0.4, 300), np.linspace(0.001, 0.999, 300)]
    )
    assert normal_quantiles(probabilities) == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-13
    )


def test_normal_quantile(spark):
    probabilities = [1e-7, 0.01, 0.5, 0.8, 0.99999]
    actual = evaluate(spark, *[normal_quantile(F.lit(p)) for p in probabilities])
    assert actual == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], abs=1e-9
    )


def test_format_label(spark):
    numbers = [
        F.lit(value).cast("double")
        for value in (0.25, 0.75, -0.04, -3.46, 12345678912.0, None)
    ]
    assert evaluate(spark, text.format_label("%s %s %s %s %s %s", *numbers)) == [
        "0.2 0.8 0.0 -3.5 12345678912.0 NA"
    ]


def test_regex_helpers(spark):
    extracted = [
        text.extract_full_match(F.lit(name), r"b\[([0-9]+)\]")
        for name in ("b[17]", "mu_b[17]", "b[17]\n")
    ]
    assert evaluate(spark, *extracted, text.matches(F.lit("AB/1X"), "/[0-9]")) == [
        "17",
        None,
        None,
        True,
    ]
