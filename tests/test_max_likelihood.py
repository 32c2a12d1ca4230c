"""Test maximum likelihood fits against the dense normal density and a long run of expectation-maximisation."""

import numpy as np
import pytest

from eventpanel.plans.bayes import multilevel_max_likelihood
from tests.brute_force import multilevel_log_likelihood
from tests.support import read_valid_events, write_events


def expectation_maximisation(events, n_iterations=3_000):
    """Return the log-likelihood after running EM (Laird and Ware, 1982), which never decreases the likelihood."""
    firm_data = [
        (
            np.column_stack([np.ones(len(firm_events)), firm_events.earn_surp]),
            firm_events.ab_ev_ret.to_numpy(),
        )
        for _, firm_events in events.groupby("ticker")
    ]
    xtx = np.array([x.T @ x for x, _ in firm_data])
    xty = np.array([x.T @ y for x, y in firm_data])
    yty = events.ab_ev_ret @ events.ab_ev_ret
    mean = np.zeros(2)
    population_cov = np.diag([0.05**2, 5.0**2])
    residual_var = 0.01
    for _ in range(n_iterations):
        posterior_cov = population_cov @ np.linalg.inv(
            np.eye(2) + xtx @ population_cov / residual_var
        )
        coefficients = mean + np.matvec(posterior_cov, xty - xtx @ mean) / residual_var
        mean = coefficients.mean(axis=0)
        population_cov = np.cov(coefficients.T, ddof=0) + posterior_cov.mean(axis=0)
        residual_var = (
            yty
            - np.sum(coefficients * (2 * xty - np.matvec(xtx, coefficients)))
            + np.sum(xtx * posterior_cov)
        ) / len(events)
    tau1, tau2 = np.sqrt(np.diag(population_cov))
    return multilevel_log_likelihood(
        events,
        *mean,
        tau1,
        tau2,
        population_cov[0, 1] / tau1 / tau2,
        np.sqrt(residual_var),
    )


def assert_max_likelihood_fit(spark, data_dir):
    events = read_valid_events(data_dir)
    row = multilevel_max_likelihood(spark, data_dir).first()
    assert (row.n, row.n_firms) == (len(events), events.ticker.nunique())
    assert min(row.tau1, row.tau2) >= 0 and row.sigma > 0 and abs(row.r) <= 1
    assert row.log_likelihood == pytest.approx(
        multilevel_log_likelihood(events, *row[2:8]), rel=1e-9
    )
    assert row.log_likelihood > expectation_maximisation(events) - 0.05


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "awkward_dir"])
def test_max_likelihood_on_sample_datasets(spark, request, tables):
    assert_max_likelihood_fit(spark, request.getfixturevalue(tables))


@pytest.mark.parametrize(
    ("firms", "events", "tau", "x_sd"),
    [
        (30, 8, 0.0, 0.01),
        (1, 20, 1.0, 0.01),
        (25, 6, 1.0, 0.0),
        (40, 2, 1.0, 0.01),
        (5, 30, 50.0, 0.01),
    ],
    ids=[
        "identical firms",
        "one firm",
        "constant surprise",
        "two events each",
        "very different firms",
    ],
)
def test_boundary_cases(spark, tmp_path, firms, events, tau, x_sd):
    rng = np.random.default_rng(13)
    rows = [
        (str(firm), 2000, x, intercept + slope * x + rng.normal(0, 0.05))
        for firm, (intercept, slope) in enumerate(
            rng.normal((0, 3), (0.02 * tau, 2 * tau), (firms, 2))
        )
        for x in rng.normal(0.002, x_sd, events)
    ]
    assert_max_likelihood_fit(spark, write_events(tmp_path, rows))


@pytest.mark.parametrize(
    ("shift", "wild"),
    [(0.0, 1_000.0), (0.2, 0.0)],
    ids=["one wild surprise", "far from zero"],
)
def test_max_likelihood_with_outlier_or_shifted_surprises(
    spark, small_dir, tmp_path, shift, wild
):
    events = read_valid_events(small_dir)
    surprises = (
        events.earn_surp + shift + wild * (events.event_id == events.event_id.min())
    )
    assert_max_likelihood_fit(
        spark,
        write_events(
            tmp_path,
            zip(events.ticker, [2000] * len(events), surprises, events.ab_ev_ret),
        ),
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("a", 0.01, 0.1)],
        [("a", 0.01, 0.1), ("b", 0.02, 0.3), ("c", 0.03, 0.2)],
        [("a", 0.01, 0.1), ("a", 0.02, 0.3), ("b", 0.0, 0.2), ("b", 0.05, 0.0)],
        [("a", 0.01, 0.1), ("a", 0.02, 0.2), ("a", 0.03, 0.3), ("b", 0.01, 0.7)],
    ],
    ids=["no events", "one event", "single events", "two lines", "exact fit"],
)
def test_unbounded_likelihood_returns_null_estimates(spark, tmp_path, rows):
    data_dir = write_events(tmp_path, [(ticker, 2000, x, y) for ticker, x, y in rows])
    assert tuple(multilevel_max_likelihood(spark, data_dir).first()) == (
        len(rows),
        len({row[0] for row in rows}),
        *[None] * 7,
    )
