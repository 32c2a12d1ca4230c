"""Tests for histogram binning and the number of data passes in the posterior predictive check."""

import numpy as np
import pytest

from eventpanel.models import posterior_predictive
from eventpanel.models.multilevel import fit_multilevel
from eventpanel.response.events import EVENT, FIRM, RETURN, SURPRISE, read_events
from tests.support import write_events


@pytest.mark.parametrize("full", [[], [0, 319, 320, 350, 704]])
def test_histogram_counts_match_searchsorted_regardless_of_bins_marked_full(full):
    rng = np.random.default_rng(1)
    edges = np.union1d(
        posterior_predictive.INITIAL_BIN_EDGES * 0.1, rng.normal(0.05, 1e-7, 64)
    )
    edge_neighbours = [
        np.nextafter(edges, direction) for direction in (-np.inf, np.inf)
    ]
    values = np.concatenate(
        [rng.standard_t(2, 50_000) * 0.1, edges, *edge_neighbours, [-1e200, 1e200]]
    ).reshape(-1, 2)
    counts = np.zeros((len(edges) + 1, 2))
    posterior_predictive._update_histogram(
        counts, edges, values, np.array(full, dtype=int)
    )
    for actual, column_values in zip(counts.T, values.T):
        assert np.array_equal(
            actual,
            np.bincount(np.searchsorted(edges, column_values), minlength=len(actual)),
        )


def test_pilot_sample_gives_same_summary_in_single_full_pass(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(2)
    firm = rng.integers(100, size=3_000)
    x = rng.normal(0, 0.02, 3_000)
    y = (
        rng.normal(0, 0.02, 100)[firm]
        + rng.normal(3, 2, 100)[firm] * x
        + rng.normal(0, 0.05, 3_000)
    )
    events = read_events(
        spark, write_events(tmp_path, zip(map(str, firm), [2000] * len(x), x, y))
    )
    fit = fit_multilevel(events, FIRM, SURPRISE, RETURN)
    sum_over_tasks = posterior_predictive.sum_over_tasks
    lengths = []

    def summarise_and_count_passes():
        lengths.clear()
        rows = posterior_predictive.summarise_posterior_predictive(
            fit, events, EVENT, SURPRISE, RETURN
        ).collect()
        return rows, sum(
            length > 4_000 * posterior_predictive.BINS_PER_RANK for length in lengths
        )

    monkeypatch.setattr(
        posterior_predictive,
        "sum_over_tasks",
        lambda *args: lengths.append(args[-1]) or sum_over_tasks(*args),
    )
    expected, passes_without_pilot = summarise_and_count_passes()
    monkeypatch.setattr(posterior_predictive, "PILOT_ROWS", 1_000)
    actual, passes_with_pilot = summarise_and_count_passes()
    assert passes_with_pilot == 1 < passes_without_pilot
    for row, expected_row in zip(actual, expected, strict=True):
        # Only quantiles depend on the binning, so they need a looser tolerance.
        tolerance = 1e-9 if row.statistic in ("mean", "sd") else 0.03
        assert row[:3] == expected_row[:3]
        assert row[3:7] == pytest.approx(
            expected_row[3:7], abs=tolerance * expected_row.rep_sd
        )
        assert row.prob_at_least == pytest.approx(expected_row.prob_at_least, abs=0.01)
