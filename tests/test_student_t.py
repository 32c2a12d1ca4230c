"""Test Student's t p-values against closed forms, a high-precision finite series and the normal limit."""

import math
import re
from decimal import Decimal, localcontext
from statistics import NormalDist

import numpy as np
import pytest

from eventpanel.operators.student_t import add_t_p_values
from eventpanel.plans.least_squares import slope_t_tests
from tests.support import setting

# The continued fractions converge most slowly on either side of t^2 = df and t^2 = 10.
T_STATISTICS = [
    1e-9,
    1e-3,
    *np.arange(0.125, 5, 0.125),
    3.1622,
    3.1623,
    7.0,
    12.0,
    30.0,
]


def probabilities(spark, cases):
    cases_df = spark.createDataFrame(
        [(float(statistic), float(df)) for statistic, df in cases],
        "t double, dof double",
    )
    return add_t_p_values(cases_df, "t", "dof").collect()


def even_two_sided(statistic, df):
    """Return the two-sided p-value for even ``df``, using formula 26.7.4 in Abramowitz and Stegun (1964)."""
    with localcontext(prec=260):
        t_squared = Decimal(float(statistic)) ** 2
        total, term = 0, (t_squared / (df + t_squared)).sqrt()
        for k in range(1, df, 2):
            total, term = total + term, term * k / (k + 1) * df / (df + t_squared)
        return float(1 - total)


def odd_two_sided(statistic, df):
    """Return the two-sided p-value for odd ``df``, using formula 26.7.3 in Abramowitz and Stegun (1964)."""
    theta = math.atan(statistic / math.sqrt(df))
    total = theta
    term = math.sin(theta) * math.cos(theta)
    for k in range(2, df, 2):
        total = total + term
        term = term * k / (k + 1) * math.cos(theta) ** 2
    return 1 - 2 * total / math.pi


@pytest.mark.parametrize(
    ("statistic", "df", "expected"),
    [
        (0.0, 5, 1.0),
        (1.0, 1, 0.5),
        (-1e6, 1, 2 * math.atan(1e-6) / math.pi),
        (0.5, 2, 1 - 0.5 / math.sqrt(2.25)),
        (1.65, 48, 0.105473),
        (1e-5, 10**9, 2 * NormalDist().cdf(-1e-5)),
        (1.3, 10**12, 2 * NormalDist().cdf(-1.3)),
        (3.0, 10**12, 2 * NormalDist().cdf(-3.0)),
        (math.inf, 3, 0.0),
        (-math.inf, 30, 0.0),
    ],
)
def test_p_values_match_known_values(spark, statistic, df, expected):
    (row,) = probabilities(spark, [(statistic, df)])
    expected_upper = expected / 2 if statistic >= 0 else 1 - expected / 2
    assert [row.p_value, row.p_upper] == pytest.approx(
        [expected, expected_upper], rel=5e-6
    )


@pytest.mark.parametrize(
    ("exact", "freedoms", "floor"),
    [
        (even_two_sided, [2, 4, 8, 10, 12, 16, 48, 300, 2_000], 0),
        (odd_two_sided, [1, 3, 9, 11, 25, 119], 1e-14),
        (lambda statistic, _: math.erfc(statistic / math.sqrt(2)), [10**17], 0),
    ],
)
def test_p_values_are_accurate_to_ten_digits_including_tails(
    spark, exact, freedoms, floor
):
    cases = [(statistic, df) for statistic in T_STATISTICS for df in freedoms]
    actual = [row.p_value for row in probabilities(spark, cases)]
    assert actual == pytest.approx(
        [exact(*case) for case in cases], rel=1e-10, abs=floor
    )


def test_p_values_are_null_for_invalid_inputs(spark):
    cases_df = spark.createDataFrame(
        [(None, 5), (1.0, None), (1.0, 0), (0.0, 0), (9.0, -1)],
        "statistic double, df long",
    )
    assert {row[2:] for row in add_t_p_values(cases_df).collect()} == {(None, None)}


def test_slope_t_tests_codegen_stays_within_jit_limit(spark, small_dir, capsys):
    with setting(spark, {"spark.sql.adaptive.enabled": "false"}):
        slope_t_tests(spark, small_dir).explain("codegen")
    generated_code = capsys.readouterr().out
    assert "StrictMath.log1p" in generated_code and "reflect" not in generated_code
    # The JVM interprets methods above this size instead of JIT-compiling them.
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(-?\d+)", generated_code)))
        < 8_000
    )
