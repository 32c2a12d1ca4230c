"""Test kernel density estimates against a brute-force sum over all values."""

import numpy as np
import pandas as pd
import pytest

from eventpanel.operators.density import explode_curves, estimate_density_curves
from eventpanel.plans import draws, least_squares, prices
from tests import brute_force
from tests.support import read_pandas

parametrize_datasets = pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])


def read_valid_draws(data_dir):
    draws_pdf = read_pandas(data_dir, "draws")
    return draws_pdf[~draws_pdf.warmup & np.isfinite(draws_pdf.value)]


def filter_non_constant_groups(groups):
    return {key: values.to_numpy() for key, values in groups if values.nunique() > 1}


def collect_curves(df, group_by, order_by="point"):
    return dict(list(df.toPandas().sort_values(order_by).groupby(group_by)))


def assert_matches_exact_density(actual, values):
    _, grid, exact = brute_force.density_curve(values)
    assert actual.point.tolist() == list(range(512))
    assert actual.x.to_numpy() == pytest.approx(grid, abs=1e-11 * np.ptp(grid))
    assert actual.density.min() >= 0
    assert np.abs(actual.density - exact).max() < 0.005 * exact.max()


@parametrize_datasets
def test_yearly_return_density(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    daily = read_pandas(data_dir, "daily")
    returns_by_year = filter_non_constant_groups(
        daily.ret[np.isfinite(daily.ret)].groupby(daily.date.map(lambda day: day.year))
    )
    actual = collect_curves(prices.return_density(spark, data_dir), "year")
    assert actual.keys() == returns_by_year.keys()
    for year, values in returns_by_year.items():
        assert actual[year].h.to_numpy() == pytest.approx(
            brute_force.density_curve(values)[0]
        )
        assert_matches_exact_density(actual[year], values)


@pytest.mark.parametrize("outlier", [30.0, 300.0, 1e3, 1e4, 1e15])
def test_density_is_accurate_when_grid_is_coarser_than_bandwidth(spark, outlier):
    values = np.append(
        np.random.default_rng(6).normal(size=30_000), [outlier, -outlier / 3]
    )
    df = spark.createDataFrame(pd.DataFrame({"value": values}))
    assert_matches_exact_density(
        explode_curves(estimate_density_curves(df, [], "value"))
        .toPandas()
        .sort_values("point"),
        values,
    )


@parametrize_datasets
def test_posterior_density_bands(spark, request, either_layout, tables):
    data_dir = request.getfixturevalue(tables)
    draws_by_variable = filter_non_constant_groups(
        read_valid_draws(data_dir).groupby(["fit_id", "variable"]).value
    )
    actual = collect_curves(
        draws.posterior_density_bands(spark, data_dir), ["fit_id", "variable"]
    )
    assert actual.keys() == draws_by_variable.keys()
    for key, values in draws_by_variable.items():
        curve = actual[key]
        assert_matches_exact_density(curve, values)
        assert (
            curve.band.tolist()
            == np.searchsorted(
                np.quantile(values, [0.05, 0.95]), curve.x, "right"
            ).tolist()
        )
        assert curve.point[curve.is_mode].tolist() == [curve.density.argmax()]


@parametrize_datasets
def test_joint_posterior_density(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    wide = read_valid_draws(data_dir).pivot(
        index=["fit_id", "chain", "iteration"], columns="variable", values="value"
    )
    pairs_by_fit = dict(list(wide[["a0", "a1"]].dropna().groupby("fit_id")))
    actual = collect_curves(
        draws.joint_posterior_density(spark, data_dir), "fit_id", ["i", "j"]
    )
    assert actual.keys() == pairs_by_fit.keys()
    for fit_id, pairs in pairs_by_fit.items():
        axes = [pairs.a0.to_numpy(), pairs.a1.to_numpy()]
        grids = [np.linspace(values.min(), values.max(), 100) for values in axes]
        a0_kernels, a1_kernels = (
            brute_force.gaussian_kernels(
                grid,
                values,
                1.06 * brute_force.robust_scale(values) * len(values) ** -0.2,
            )
            for grid, values in zip(grids, axes)
        )
        exact = (a0_kernels @ a1_kernels.T / len(pairs)).ravel()
        assert actual[fit_id].a0.to_numpy() == pytest.approx(np.repeat(grids[0], 100))
        assert actual[fit_id].a1.to_numpy() == pytest.approx(np.tile(grids[1], 100))
        assert np.abs(actual[fit_id].density - exact).max() < 0.005 * exact.max()


@parametrize_datasets
def test_belief_curves(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    slopes = read_valid_draws(data_dir).query(
        "model == 'simple_wkinfo' and variable == 'a1'"
    )
    slopes_by_fit = filter_non_constant_groups(
        slopes.groupby(["fit_id", "ticker"]).value
    )
    actual = collect_curves(draws.belief_curves(spark, data_dir), ["fit_id", "ticker"])
    profiles = collect_curves(
        least_squares.likelihood_profile(spark, data_dir), "ticker"
    )
    slope_grid = np.linspace(-20, 30, 1000)
    assert actual.keys() == slopes_by_fit.keys()
    for (fit_id, ticker), values in slopes_by_fit.items():
        curve, (_, grid, exact) = actual[fit_id, ticker], brute_force.density_curve(
            values
        )
        assert curve.a1.to_numpy() == pytest.approx(slope_grid)
        assert curve.prior.to_numpy() == pytest.approx(
            brute_force.gaussian_kernels(slope_grid, np.zeros(1), 4)[:, 0]
        )
        assert (
            np.abs(curve.post - np.interp(slope_grid, grid, exact, 0, 0)).max()
            < 0.005 * exact.max()
        )
        assert (curve.post[~curve.a1.between(grid[0], grid[-1])] == 0).all()
        if ticker in profiles:
            assert curve.loglik.to_numpy() == pytest.approx(
                profiles[ticker].loglik.to_numpy()
            )
        else:
            assert curve.loglik.isna().all()
