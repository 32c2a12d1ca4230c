"""Tests for the population parameter search, using known densities and simulated sizes beyond any test table."""

import numpy as np
import pytest
from pyspark.sql import Row

from eventpanel.models.panel import DEFAULT_FIT_ID, QuadraticForms, Panel
from eventpanel.models.period_panel import PeriodPanel
from eventpanel.models.population import sample_populations, fit_populations
from eventpanel.models.priors import MultilevelPrior, TrendPrior
from eventpanel.models.search import (
    TARGET_ERROR,
    Mode,
    find_mode,
    find_modes_multistart,
    importance_sample,
    run_searches,
)
from eventpanel.models.weights import estimate_pareto_shape
from eventpanel.response.events import (
    FIRM,
    RETURN,
    SURPRISE,
    YEAR,
    read_events,
    add_announcement_year,
)


def run(search, log_density):
    return run_searches(
        {"only": search}, lambda requests: {"only": log_density(requests["only"])}
    )["only"]


def test_find_mode_escapes_saddle_point():
    def bimodal_log_density(points):
        return -((points[:, 0] ** 2 - 4) ** 2) - (points[:, 1] - 1) ** 2

    mode = run(
        find_mode(np.array([0.0, 1.0]), np.full(2, 0.3), tolerance=1e-6),
        bimodal_log_density,
    )
    assert mode.converged
    assert np.abs(mode.point) == pytest.approx([2, 1], abs=0.01)


def test_importance_sample_matches_skewed_density():
    def skewed_log_density(points):
        return (points - np.exp(points)).sum(axis=1)

    mode = run(
        find_mode(np.full(3, 2.0), np.ones(3), tolerance=0.5), skewed_log_density
    )
    sample = run(importance_sample([mode], np.exp, costly=2), skewed_log_density)
    assert sample.converged
    assert sample.weights @ np.exp(sample.points) == pytest.approx([1, 1, 1], abs=0.02)
    assert sample.weights @ (np.exp(sample.points) > np.log(20)) == pytest.approx(
        [0.05] * 3, abs=0.005
    )


def test_importance_sample_weights_narrow_mixture_component():
    component_mean = np.array([-5.0, 3.0, 0.0])
    scales = np.array([1.0, 0.15, 1.0])

    def mixture_log_density(points):
        log_component = (
            np.log(0.04 / scales.prod())
            - (((points - component_mean) / scales) ** 2).sum(axis=1) / 2
        )
        return np.logaddexp(np.log(0.96) - (points**2).sum(axis=1) / 2, log_component)

    mode = run(find_mode(np.ones(3), np.ones(3), tolerance=0.5), mixture_log_density)
    sample = run(
        importance_sample([mode], np.asarray, costly=2, min_effective=4_000),
        mixture_log_density,
    )
    assert sample.error <= TARGET_ERROR and sample.effective_size >= 4_000
    assert sample.weights @ sample.points == pytest.approx(
        0.04 * component_mean, abs=0.02
    )


def test_uncertain_quantile_prevents_convergence_despite_large_effective_size():
    def normal_log_density(points):
        return -(points**2).sum(axis=1) / 2

    def add_gap_at_95th_percentile(points):
        return points + 100 * (points > 1.6449)

    mode = run(find_mode(np.ones(2), np.ones(2), tolerance=0.5), normal_log_density)
    sample = run(
        importance_sample([mode], add_gap_at_95th_percentile, costly=1),
        normal_log_density,
    )
    assert sample.effective_size > 4_000 and not sample.converged


def test_well_separated_modes_each_get_a_proposal():
    means = np.array([[0.0, 0, 0], [30, -20, 5]])
    scales = np.array([1, 0.05])
    weights = np.array([0.8, 0.2])

    def log_density(points):
        squared_distances = ((points[:, None] - means) ** 2).sum(axis=2) / scales**2
        return np.logaddexp.reduce(
            np.log(weights / scales**3) - squared_distances / 2, axis=1
        )

    modes = run(
        find_modes_multistart(
            [means[0] + 1, means[0] - 1, means[1] + 0.1], np.full(3, 0.1), 0.1
        ),
        log_density,
    )
    sample = run(importance_sample(modes, np.asarray, costly=2), log_density)
    assert len(modes) == 2 and sample.converged
    assert sample.weights @ (sample.points[:, 0] > 15) == pytest.approx(
        0.2, abs=TARGET_ERROR * np.sqrt(0.2 * 0.8)
    )


def test_tempering_converges_from_poor_proposal():
    def shifted_narrow_log_density(points):
        return -((points - 8) ** 2).sum(axis=1) / (2 * 0.1**2)

    poor_mode = Mode(np.zeros(3), 0.0, np.zeros(3), np.eye(3), True)
    sample = run(
        importance_sample([poor_mode], np.asarray, costly=2), shifted_narrow_log_density
    )
    assert sample.converged and sample.weights @ sample.points == pytest.approx(
        [8] * 3, abs=0.005
    )


@pytest.mark.parametrize("shape", [-0.5, 0.3, 0.9])
def test_estimate_pareto_shape_recovers_true_shape(shape):
    levels = (np.arange(20_000) + 0.5) / 20_000
    assert estimate_pareto_shape((levels**-shape - 1) / shape) == pytest.approx(
        shape, abs=0.05
    )


def test_importance_sample_reports_heavy_tails_as_not_converged():
    def heavy_tailed_log_density(points):
        return -0.52 * np.log1p(points**2).sum(axis=1)

    mode = Mode(np.zeros(3), 0.0, np.zeros(3), np.eye(3), True)
    sample = run(
        importance_sample([mode], np.arctan, costly=2), heavy_tailed_log_density
    )
    assert sample.tail_shape > 0.7 and not sample.converged


class RepeatedPanel:
    """Panel wrapper that simulates replicating each group ``times`` times by scaling all sums."""

    def __init__(self, panel, times):
        self.panel = panel
        self.times = times
        self.periods = panel.periods
        self.jobs = 0
        totals = panel.totals[DEFAULT_FIT_ID].asDict()
        scaled_totals = {name: value * times for name, value in totals.items()}
        self.totals = {
            DEFAULT_FIT_ID: Row(**scaled_totals | {"centre_x": totals["centre_x"]})
        }

    def map_forms(self, ratios, finalize):
        self.jobs, times = self.jobs + 1, self.times

        def finalize_scaled(fit_id, start, forms):
            return finalize(
                fit_id, start, QuadraticForms(*[term * times for term in forms])
            )

        return self.panel.map_forms(ratios, finalize_scaled)


@pytest.mark.parametrize("trend", [None, TrendPrior()], ids=["plain", "trend"])
def test_trillion_event_fit_runs_at_most_ten_jobs(spark, medium_dir, trend):
    panel_args = (
        add_announcement_year(read_events(spark, medium_dir)),
        FIRM,
        SURPRISE,
        RETURN,
    )
    panel = PeriodPanel(*panel_args, YEAR) if trend else Panel.of_groups(*panel_args)
    spreads = []
    for times in (2 * 10**4, 2 * 10**8):
        repeated_panel = RepeatedPanel(panel, times)
        posteriors = fit_populations(
            repeated_panel, MultilevelPrior(), trend, min_effective=0
        )
        assert posteriors[DEFAULT_FIT_ID].sample.converged and repeated_panel.jobs <= 10
        spreads.append(
            np.array(
                sample_populations(repeated_panel, posteriors, 4_000, seed=0)[
                    DEFAULT_FIT_ID
                ].spread
            )
        )
    base_draws, scaled_draws = spreads
    assert np.all(
        np.abs(scaled_draws.mean(axis=1) - base_draws.mean(axis=1))
        < 0.2 * base_draws.std(axis=1)
    )
    assert scaled_draws.std(axis=1) == pytest.approx(
        base_draws.std(axis=1) / 100, rel=0.1
    )
