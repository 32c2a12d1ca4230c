"""Test per-firm Bayesian regressions against numerical integration using the rows' full covariance matrix."""

import numpy as np
import pytest

from eventpanel.jobs.single_firm import ols_vs_bayes_job
from eventpanel.models.mixtures import mixture_summary
from eventpanel.models.priors import RegressionPrior
from eventpanel.plans import bayes, least_squares
from tests.brute_force import (
    assert_close_to_posterior,
    summarize_draws,
    sample_regression_posterior,
)
from tests.support import read_valid_events, write_events

SLOPE_SDS = {"vweak": 100.0, "wkinfo": 4.0}


def reference_posterior_draws(firm, slope_sd):
    return sample_regression_posterior(
        firm.earn_surp.to_numpy(), firm.ab_ev_ret.to_numpy(), slope_sd
    )


def has_testable_slope(firm):
    if len(firm) < 3 or firm.earn_surp.nunique() < 2 or firm.ab_ev_ret.nunique() < 2:
        return False
    return 1 - firm.earn_surp.corr(firm.ab_ev_ret) ** 2 > 1e-10


def slope_statistics(row):
    return {"mean": row.post_mean, "sd": row.post_sd, "q5": row.q5, "q95": row.q95}


def assert_regressions_match_posterior(spark, data_dir):
    expected_draws = {
        ticker: reference_posterior_draws(firm, 4.0)
        for ticker, firm in read_valid_events(data_dir).groupby("ticker")
        if has_testable_slope(firm)
    }
    actual = bayes.bayes_regression(spark, data_dir).collect()
    assert sorted((row.ticker, row.variable) for row in actual) == [
        (ticker, name) for ticker in expected_draws for name in expected_draws[ticker]
    ]
    for row in actual:
        statistics = {name: row[name] for name in ("mean", "sd", "q5", "q50", "q95")}
        assert_close_to_posterior(
            statistics, summarize_draws(expected_draws[row.ticker][row.variable]), 0.1
        )
        assert row.q5 < row.q50 < row.q95


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_regression_per_firm(spark, request, tables):
    assert_regressions_match_posterior(spark, request.getfixturevalue(tables))


def test_regression_edge_cases(spark, tmp_path):
    rng = np.random.default_rng(9)
    x, noise = rng.normal(size=(2, 200))
    firms = {
        "three rows": (x[:3] / 100, noise[:3] / 10),
        "nearly exact": (x[:12], 2 * x[:12] + noise[:12] * 1e-4),
        "at odds with the prior": (x, 900 * x + noise),
        "two explanations": (x[:12], 34 * x[:12] + noise[:12]),
        "far noisier than the prior": (x[:40], 5_000 * noise[:40]),
    }
    assert_regressions_match_posterior(
        spark,
        write_events(
            tmp_path,
            [
                (name, 2000, *point)
                for name, data in firms.items()
                for point in zip(*data)
            ],
        ),
    )


def test_prior_sensitivity(spark, awkward_dir, either_layout):
    samples = {}
    for ticker, firm in (
        read_valid_events(awkward_dir)
        .sort_values(["ea_date", "event_id"])
        .groupby("ticker")
    ):
        if has_testable_slope(firm[: len(firm) // 4]):
            samples |= {
                (ticker, "small"): firm[: len(firm) // 4],
                (ticker, "large"): firm,
            }
    actual = bayes.prior_sensitivity(spark, awkward_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, prior) for key in samples for prior in SLOPE_SDS
    )
    for row in actual:
        sample = samples[row.ticker, row.sample_size]
        assert (row.n, row.ols_slope) == pytest.approx(
            (len(sample), np.polyfit(sample.earn_surp, sample.ab_ev_ret, 1)[0])
        )
        assert_close_to_posterior(
            slope_statistics(row),
            summarize_draws(
                reference_posterior_draws(sample, SLOPE_SDS[row.prior])["a1"]
            ),
            0.1,
        )


def test_ols_vs_bayes_job_matches_t_tests_and_reference_posterior(
    spark, awkward_dir, tmp_path
):
    firms = dict(list(read_valid_events(awkward_dir).groupby("ticker")))
    t_tests = {
        row.ticker: row
        for row in least_squares.slope_t_tests(spark, awkward_dir, [0]).collect()
    }
    actual = ols_vs_bayes_job(spark, awkward_dir, str(tmp_path)).collect()
    assert sorted((row.ticker, row.prior) for row in actual) == sorted(
        (ticker, prior) for ticker in t_tests for prior in SLOPE_SDS
    )
    for row in actual:
        t_test = t_tests[row.ticker]
        slopes = reference_posterior_draws(firms[row.ticker], SLOPE_SDS[row.prior])[
            "a1"
        ]
        assert row[3:6] == pytest.approx(
            (t_test.estimate, t_test.std_error, t_test.p_two_sided)
        )
        assert row.prob_nonpositive == pytest.approx(np.mean(slopes <= 0), abs=0.01)
        assert_close_to_posterior(slope_statistics(row), summarize_draws(slopes), 0.1)


def test_mixture_quantiles():
    rng = np.random.default_rng(10)
    means = np.array([[0, 0, 0], [0, 0.3, 0.5], [-9, 0, 40], [0, 0, 0]], dtype=float)
    sds = np.array([[1, 1, 1], [1, 1.1, 1.3], [1, 0.1, 3], [1e-4, 1e-2, 5]])
    draws = (
        means[:, :, None] + sds[:, :, None] * rng.normal(size=(4, 3, 200_000))
    ).reshape(4, -1)
    actual = dict(
        zip(
            ["mean", "sd", "q5", "q25", "q50", "q95"],
            mixture_summary(means, sds**2, [0.05, 0.25, 0.5, 0.95]),
        )
    )
    assert_close_to_posterior(actual, summarize_draws(draws.T), 0.015)


def test_prior_rejects_nonpositive_sd():
    with pytest.raises(ValueError, match="positive"):
        RegressionPrior(slope_sd=0)
