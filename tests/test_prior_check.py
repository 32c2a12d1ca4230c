"""Compare the prior predictive check with a large Monte Carlo simulation."""

import numpy as np
import pytest

from eventpanel.jobs.prior_check import prior_check_job
from eventpanel.models.prior_predictive import summarise_prior_predictive
from eventpanel.response.events import read_events
from tests.support import assert_same_rows, setting, read_valid_events


def simulate_prior_predictive(events, n_draws=2_000_000):
    rng = np.random.default_rng(14)
    mu1, mu2, z1, z2, noise = rng.normal(0, [[0.1], [40], [1], [1], [1]], (5, n_draws))
    tau1, tau2, sigma = rng.exponential([[0.1], [40], [0.08]], (3, n_draws))
    rho = 2 * rng.beta(2, 2, n_draws) - 1
    slopes = mu2 + tau2 * (rho * z1 + np.sqrt(1 - rho**2) * z2)
    returns = (
        mu1 + tau1 * z1 + slopes * rng.choice(events.earn_surp, n_draws) + sigma * noise
    )
    return {
        "mu_a1_prip": mu2,
        "sig_a1_prip": tau2,
        "a_1_prip": slopes,
        "Ret_prip": returns + events.ab_ev_ret.mean(),
    }


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_summaries_match_reference_distributions(spark, request, tables, tmp_path):
    input_dir = request.getfixturevalue(tables)
    events = read_valid_events(input_dir)
    reference_draws = simulate_prior_predictive(events)
    counts_per_draw = dict(
        zip(reference_draws, [1, 1, events.ticker.nunique(), len(events)])
    )
    actual = prior_check_job(spark, input_dir, str(tmp_path)).collect()
    assert {row["var"]: row.n for row in actual} == {
        name: 1000 * count for name, count in counts_per_draw.items()
    }
    for row in actual:
        draws = reference_draws[row["var"]]
        assert row["mean"] == pytest.approx(draws.mean(), abs=0.15 * draws.std())
        assert row.sd == pytest.approx(draws.std(), rel=0.25)
        for percentile, tolerance in (
            (5, 0.035),
            (25, 0.07),
            (50, 0.07),
            (75, 0.07),
            (95, 0.035),
        ):
            assert np.mean(draws < row[f"q{percentile}"]) == pytest.approx(
                percentile / 100, abs=tolerance
            )


def test_draws_do_not_depend_on_partitioning(spark, awkward_dir):
    def summary(events, **options):
        return summarise_prior_predictive(
            events, "ticker", "event_id", "earn_surp", "ab_ev_ret", **options
        )

    events = read_events(spark, awkward_dir)
    expected = summary(events.coalesce(1)).toArrow()
    with setting(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(summary(events.repartition(7)), expected, relative=1e-11)

    sd_with_noise, sd_without_noise = (
        summary(events, noise=flag).filter("var = 'Ret_prip'").first().sd
        for flag in (True, False)
    )
    assert sd_with_noise**2 - sd_without_noise**2 == pytest.approx(
        2 * 0.08**2, rel=0.25
    )
