"""Test the multilevel models against a Metropolis sampler on the raw rows and against known simulation parameters."""

import logging
import tracemalloc
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from eventpanel.jobs.period_trend import period_trend_job
from eventpanel.jobs.posterior_check import posterior_check_job
from eventpanel.jobs.trend_forecast import trend_forecast_job
from eventpanel.models import panel, period_panel, search, sums
from eventpanel.models.effects import shrink_to_population
from eventpanel.models.multilevel import fit_multilevel, fit_with_trend
from eventpanel.models.shrinkage import VarianceComponents
from eventpanel.models.weights import resample
from eventpanel.plans import bayes, least_squares
from eventpanel.plans.bayes_sql import KNOWN_POPULATION_EFFECTS_SQL
from eventpanel.response.events import (
    FIRM,
    RETURN,
    SURPRISE,
    YEAR,
    read_events,
    add_announcement_year,
)
from eventpanel.response.out_of_sample import fit_folds, assign_folds_by_id
from eventpanel.sources.csv import read_csv
from eventpanel.sources.store import VersionedStore
from tests.brute_force import (
    assert_close_to_posterior,
    summarize_draws,
    sample_multilevel_grid,
    sample_multilevel_metropolis,
)
from tests.support import (
    assert_same_rows,
    run_sql,
    read_valid_events,
    write_events,
    write_tables,
)

YEARS = [2001, 2002, 2005, 2006]
STATISTICS = {"posterior_mean": "mean", "posterior_sd": "sd", "posterior_median": "q50"}


def extract_statistics(row):
    renamed = {
        STATISTICS.get(name, name): value for name, value in row.asDict().items()
    }
    return {
        name: value
        for name, value in renamed.items()
        if name in ("mean", "sd") or name.startswith("q")
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """A few firms, among them one with a single event and one with a constant surprise. Two years are empty."""
    rng = np.random.default_rng(11)
    rows = [
        ("single", 2002, 0.01, 0.1),
        ("bad", 1980, np.nan, 0.1),
        ("bad", 2030, 0.01, np.inf),
    ]
    rows += [
        ("constant", int(rng.choice(YEARS)), 0.004, rng.normal(0, 0.06))
        for _ in range(5)
    ]
    for firm, n_events in enumerate([2, 6, 9, 14, 25, 60]):
        intercept, slope = rng.normal((0, 3), (0.03, 2))
        for year, x in zip(rng.choice(YEARS, n_events), rng.normal(0, 0.02, n_events)):
            rows.append(
                (
                    f"firm {firm}",
                    int(year),
                    x,
                    intercept + (slope + (year - 2003) / 2) * x + rng.normal(0, 0.06),
                )
            )
    return write_events(tmp_path_factory.mktemp("firms"), rows + rows[-2:])


@pytest.fixture(scope="module")
def firms(folder):
    return sorted(set(read_valid_events(folder).ticker))


@pytest.fixture(scope="module")
def plain(folder, firms):
    return sample_multilevel_metropolis(read_valid_events(folder), firms, trend=False)


@pytest.fixture(scope="module")
def trend(folder, firms):
    return sample_multilevel_metropolis(read_valid_events(folder), firms, trend=True)


@pytest.mark.parametrize(
    ("query", "model"),
    [(bayes.multilevel_fit, "plain"), (bayes.multilevel_ar1_fit, "trend")],
)
def test_population_parameters_match_metropolis(spark, request, folder, query, model):
    param_draws, _ = request.getfixturevalue(model)
    actual = query(spark, folder).collect()
    assert sorted(row.variable for row in actual) == sorted(param_draws)
    for row in actual:
        assert_close_to_posterior(
            extract_statistics(row), summarize_draws(param_draws[row.variable])
        )


def test_firm_effects(spark, folder, firms, plain):
    actual = bayes.firm_effects(spark, folder).collect()
    counts = read_valid_events(folder).ticker.value_counts()
    assert sorted(row[:3] for row in actual) == [
        (firm, term, counts[firm]) for firm in firms for term in ("intercept", "slope")
    ]
    for row in actual:
        assert_close_to_posterior(
            extract_statistics(row),
            summarize_draws(
                plain[1][:, firms.index(row.ticker), int(row.term == "slope")]
            ),
        )


def test_firm_ranking(spark, folder, firms, trend):
    actual = bayes.ar1_firm_ranking(spark, folder).orderBy("posterior_mean").collect()
    assert [row.avg_rank for row in actual] == list(range(1, len(firms) + 1))
    for row in actual:
        assert_close_to_posterior(
            extract_statistics(row),
            summarize_draws(trend[1][:, firms.index(row.ticker), 1]),
        )


def test_total_slopes_per_firm_and_year(spark, folder, firms, trend):
    events, (param_draws, coef_draws) = read_valid_events(folder), trend
    counts = events.groupby(["ticker", events.ea_date.map(lambda day: day.year)]).size()
    actual = bayes.ar1_firm_year_slopes(spark, folder).collect()
    assert {(row.ticker, row.ea_year): row.n for row in actual} == counts.to_dict()
    for row in actual:
        total_slope = (
            param_draws[f"b_t[{row.ea_year - YEARS[0] + 1}]"]
            + coef_draws[:, firms.index(row.ticker), 1]
        )
        assert_close_to_posterior(extract_statistics(row), summarize_draws(total_slope))


def test_shrinkage_is_stronger_for_short_series(spark, medium_dir):
    ols, pooled = (
        query(spark, medium_dir)
        .where("term = 'slope'")
        .toPandas()
        .set_index(["n", "ticker"])
        for query in (least_squares.ols_by_firm, bayes.firm_effects)
    )
    ols_by_n = ols.estimate.groupby("n")
    pooled_by_n = pooled.posterior_mean.groupby("n")
    mean_shift = (ols.estimate - pooled.posterior_mean).abs().groupby("n").mean()
    expected = np.column_stack(
        [
            ols_by_n.size(),
            ols_by_n.mean(),
            ols_by_n.std(),
            pooled_by_n.mean(),
            pooled_by_n.std(),
            mean_shift,
        ]
    )
    actual = (
        bayes.shrinkage_by_series_length(spark, medium_dir)
        .toPandas()
        .set_index("n_events")
        .sort_index()
    )
    assert actual.to_numpy() == pytest.approx(expected, nan_ok=True)
    assert actual.mean_shift.loc[:10].mean() > 3 * actual.mean_shift.loc[60:].mean()


def test_trend_comparison_includes_empty_years(spark, folder, trend):
    actual = bayes.compare_trend(spark, folder).orderBy("ea_year").collect()
    yearly_ols = {
        row.ea_year: (row.n, row.estimate)
        for row in least_squares.ols_by_year(spark, folder).collect()
    }
    assert [row.ea_year for row in actual] == list(range(2001, 2007))
    for period, row in enumerate(actual, 1):
        assert (row.n, row.ols_slope) == pytest.approx(
            yearly_ols.get(row.ea_year, (0, None))
        )
        assert_close_to_posterior(
            extract_statistics(row), summarize_draws(trend[0][f"b_t[{period}]"])
        )


def test_estimator_comparison(spark, folder, plain, trend):
    ols = least_squares.ols_by_firm(spark, folder).where("term = 'slope'").toPandas()
    expected = {("multilevel", "OLS pval"): (ols.p_value.dropna(), 1e-9)}
    for model, (_, coef_draws) in (("multilevel", plain), ("multilevel_ar1", trend)):
        slopes = summarize_draws(coef_draws[:, :, 1])
        widths = slopes["q95"] - slopes["q5"]
        expected[model, "post_mean"] = slopes["mean"], 0.05 * widths.mean()
        expected[model, "post90_width"] = widths, 0.05 * widths.mean()
        expected[model, "OLS"] = ols.estimate.dropna(), 1e-9
    actual = bayes.compare_estimators(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for row in actual:
        values, tolerance = expected[row[:2]]
        assert row.n_firms == len(values)
        assert extract_statistics(row) == pytest.approx(
            summarize_draws(values) | {"sd": np.std(values, ddof=1)}, abs=tolerance
        )


def test_out_of_fold_predictions_cover_unseen_firms(spark, folder, firms):
    events = read_valid_events(folder).set_index("event_id")
    training = events[events.index % 10 != 0]
    _, coef_draws = sample_multilevel_metropolis(training, firms, trend=False)
    actual = bayes.cv_multilevel(spark, folder).collect()
    assert sorted(row.event_id for row in actual) == sorted(events.index)
    held_out = [row for row in actual if row.fold == 0]
    assert "single" in {row.ticker for row in held_out}
    for row in held_out:
        event = events.loc[row.event_id]
        assert row.n_train == (training.ticker == row.ticker).sum()
        assert row.ret_dm == pytest.approx(event.ab_ev_ret - events.ab_ev_ret.mean())
        assert_close_to_posterior(
            extract_statistics(row),
            summarize_draws(
                coef_draws[:, firms.index(row.ticker)] @ [1, event.earn_surp]
            ),
        )


def test_fold_without_training_rows_predicts_from_prior(spark, tmp_path):
    (row,) = bayes.cv_multilevel(
        spark, write_events(tmp_path, [("only", 2000, 0.01, 5.0)])
    ).collect()
    prior_sd = np.sqrt(3 * 0.1**2 + 3 * (40 * 0.01) ** 2)
    assert row.n_train == 0
    assert_close_to_posterior(
        {"mean": row.posterior_mean, "sd": row.posterior_sd},
        {"mean": 0, "sd": prior_sd},
        0.1,
    )


def test_recovers_true_parameters_from_simulated_data(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(12)
    coefficients = rng.multivariate_normal(
        [0.01, 0], [[0.02**2, 0.5 * 0.02 * 2], [0.5 * 0.02 * 2, 2**2]], 1_500
    )
    yearly_slopes = np.array([3.0, 3.5, 4.5, 4.0, 2.5])
    firm = np.where(
        rng.random(45_000) < 1 / 3, 0, rng.integers(len(coefficients), size=45_000)
    )
    year = rng.integers(len(yearly_slopes), size=len(firm))
    x = rng.normal(0, 0.02, len(firm))
    y = (
        coefficients[firm, 0]
        + (coefficients[firm, 1] + yearly_slopes[year]) * x
        + rng.normal(0, 0.05, len(firm))
    )
    folder = write_events(tmp_path, zip(map(str, firm), (2000 + year).tolist(), x, y))
    true_params = {
        "mu_b[1]": 0.01,
        "tau[1]": 0.02,
        "tau[2]": 2,
        "L_Omega[2,1]": 0.5,
        "sigma": 0.05,
    }
    true_params |= {
        f"b_t[{period}]": slope for period, slope in enumerate(yearly_slopes, 1)
    }

    summary_df = bayes.multilevel_ar1_fit(spark, folder)
    actual = {row.variable: row for row in summary_df.collect()}
    for name, value in true_params.items():
        assert abs(actual[name]["mean"] - value) < 4 * actual[name].sd < value / 3

    monkeypatch.setattr(panel, "MAX_GROUPS_PER_TASK", 300)
    monkeypatch.setattr(period_panel, "NUMBERS_PER_SHARD", 2_100)
    monkeypatch.setattr(sums, "MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(sums, "FAN_IN", 3)
    assert_same_rows(bayes.multilevel_ar1_fit(spark, folder), summary_df, relative=1e-4)


def test_log_marginal_preserves_precision_with_extreme_surprise(spark, tmp_path):
    rows = [
        ("firm", 2000, x, y)
        for x, y in [(1e6, 0.05), (0.01, -0.02), (-0.004, 0.1), (0.0, 0.03)]
    ]
    folder = write_events(tmp_path, rows)
    expected = run_sql(folder, KNOWN_POPULATION_EFFECTS_SQL)
    assert_same_rows(
        bayes.firm_effects_known_population(spark, folder), expected, absolute=1e-9
    )


def test_shrinkage_limits_match_ols_and_population_mean(spark, folder):
    events_df = read_events(spark, folder).where("ticker = 'firm 5'")
    firm_events = events_df.toPandas()
    unpooled, fully_pooled = (
        shrink_to_population(
            events_df,
            "ticker",
            "earn_surp",
            "ab_ev_ret",
            0.5,
            7.0,
            VarianceComponents(tau, tau, 0.0, 0.1),
        ).first()
        for tau in (1e5, 0.0)
    )
    assert (unpooled.b1_mean, unpooled.b0_mean) == pytest.approx(
        np.polyfit(firm_events.earn_surp, firm_events.ab_ev_ret, 1)
    )
    assert fully_pooled[2:6] == (0.5, 7.0, 0.0, 0.0)


@pytest.mark.parametrize("query", [bayes.multilevel_fit, bayes.multilevel_ar1_fit])
def test_raises_when_input_has_no_valid_rows(spark, tmp_path, query):
    with pytest.raises(panel.NoValidRowsError):
        query(
            spark,
            write_events(tmp_path, [("a", 2000, np.nan, 0.1), ("a", 2000, 0.1, None)]),
        )


@pytest.mark.parametrize("query", [bayes.firm_effects, bayes.ar1_firm_ranking])
@pytest.mark.parametrize(
    "points",
    [
        [(0.01, 0.1)],
        [(0.0, 0.1), (0.0, -0.1)],
        [(0.01, 0.1)] * 3,
        [(0.0, 0.0), (0.01, 0.0), (0.02, 0.0)] * 3,
    ],
)
def test_degenerate_input_returns_finite_values(spark, tmp_path, query, points):
    actual = query(
        spark, write_events(tmp_path, [("only", 2000, *point) for point in points])
    ).toPandas()
    assert len(actual) and np.isfinite(actual.select_dtypes("number")).all(axis=None)


def test_convergence_is_reported(spark, folder, caplog, monkeypatch):
    with caplog.at_level(logging.INFO, "eventpanel"):
        bayes.multilevel_fit(spark, folder)
        monkeypatch.setattr(search, "PASSES", ((16, 1),))
        bayes.multilevel_fit(spark, folder)
    assert [
        record.levelname for record in caplog.records if record.name == "eventpanel"
    ] == ["INFO", "WARNING"]


@pytest.mark.parametrize("groups", [8, 2_000])
def test_population_draw_count_is_independent_of_group_count(spark, groups):
    df = spark.range(5 * groups).selectExpr(
        "id DIV 5 AS firm", "hash(id) / 1e11 AS x", "hash(id, 1) / 1e10 AS y"
    )
    assert fit_multilevel(df, "firm", "x", "y").population_draws().size == 4_000


@pytest.mark.parametrize(
    ("shift", "with_trend"), [(0.1, False), (1.0, False), (0.3, True)]
)
def test_population_parameters_match_metropolis_with_shifted_predictor(
    spark, folder, firms, shift, with_trend
):
    events = read_valid_events(folder)
    # The sampler needs a long warm-up to reach the posterior ridge, and even more steps to estimate the tail of sig_t.
    steps = 16_000 if with_trend else 5_000
    param_draws, _ = sample_multilevel_metropolis(
        events.assign(earn_surp=events.earn_surp + shift),
        firms,
        with_trend,
        steps=steps,
    )
    shifted_df = add_announcement_year(read_events(spark, folder)).withColumn(
        SURPRISE, F.col(SURPRISE) + shift
    )
    fit_args = shifted_df, FIRM, SURPRISE, RETURN
    fit = fit_with_trend(*fit_args, YEAR) if with_trend else fit_multilevel(*fit_args)
    for row in fit.checked().population_summary().collect():
        assert_close_to_posterior(
            extract_statistics(row), summarize_draws(param_draws[row.variable])
        )


def test_resampling_preserves_scale_parameter_tail_across_seeds(spark, folder):
    shifted_df = add_announcement_year(read_events(spark, folder)).withColumn(
        SURPRISE, F.col(SURPRISE) + 0.3
    )
    fit = fit_with_trend(shifted_df, FIRM, SURPRISE, RETURN, YEAR, min_effective=1_000)
    (posterior,) = fit.posteriors.values()
    values = posterior.variance_parameters()
    weights = posterior.sample.weights
    resampled_sds = [
        values[resample(values, weights, 4_000, np.random.default_rng(seed)), 5].std()
        for seed in range(100)
    ]
    # The expected value comes from a much larger posterior sample on the same rows.
    assert [fit.population_draws().sig_t.std(), *resampled_sds] == pytest.approx(
        [0.089] * 101, rel=0.2
    )


def test_folds_converge_and_weight_both_posterior_modes(spark, small_dir):
    events = (
        read_valid_events(small_dir)
        .set_index("event_id")
        .eval("earn_surp = earn_surp + 0.3")
    )
    folds_df = assign_folds_by_id(
        read_events(spark, small_dir).withColumn(SURPRISE, F.col(SURPRISE) + 0.3)
    )
    fit = fit_folds(folds_df)
    firms = sorted(set(events.ticker))
    assert [row.converged for row in fit.diagnostics().collect()] == [True] * 10
    predictions = fit.predict(folds_df, SURPRISE, "fold").collect()
    for fold in (0, 2, 6):
        tau2, coef_draws = sample_multilevel_grid(
            events[events.index % 10 != fold], firms
        )
        upper_mode_prob = fit.posteriors[fold].sample.weights @ (
            fit.posteriors[fold].variance_parameters()[:, 1] > 0.7
        )
        assert 0.03 < upper_mode_prob == pytest.approx(np.mean(tau2 > 0.7), rel=0.1)
        for row in filter(lambda row: row.fold == fold, predictions):
            assert_close_to_posterior(
                extract_statistics(row),
                summarize_draws(
                    coef_draws[:, firms.index(row.ticker)] @ [1, row.earn_surp]
                ),
            )


def test_quarterly_trend_includes_empty_quarters(spark, folder, firms, tmp_path):
    events = read_valid_events(folder)
    quarters = np.random.default_rng(6).choice(
        [*range(3, 12), *range(15, 24)], len(events)
    )
    starts = {
        quarter: date(1967 + quarter // 4, 1 + 3 * (quarter % 4), 1)
        for quarter in range(3, 24)
    }
    event_dates = [
        starts[quarter].replace(month=starts[quarter].month + i % 3)
        for i, quarter in enumerate(quarters)
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        event_panel=events.assign(ea_date=event_dates).to_dict("records"),
    )
    param_draws, coef_draws = sample_multilevel_metropolis(
        events.assign(ea_date=[date(2000 + q, 1, 1) for q in quarters]), firms, True
    )

    actual = {
        row.variable: row
        for row in period_trend_job(spark, data_dir, str(tmp_path / "out")).collect()
    }
    assert actual.keys() == param_draws.keys() and actual["rho"][1:3] == (None, None)
    for name, values in param_draws.items():
        assert_close_to_posterior(
            extract_statistics(actual[name]), summarize_draws(values)
        )
    for quarter, start in starts.items():
        row, quarter_events = actual[f"b_t[{quarter - 2}]"], events[quarters == quarter]
        slope = (
            np.polyfit(quarter_events.earn_surp, quarter_events.ab_ev_ret, 1)[0]
            if quarter_events.earn_surp.nunique() > 1
            else None
        )
        assert (row.period_start, row.n, row.ols_slope) == (
            start,
            len(quarter_events),
            pytest.approx(slope, abs=1e-9),
        )
    deviations_df = read_csv(
        spark, VersionedStore(spark, tmp_path / "out").current().path("firm_effects")
    ).where("term = 'slope'")
    for row, expected_draws in zip(
        sorted(deviations_df.collect()), coef_draws[:, :, 1].T, strict=True
    ):
        assert_close_to_posterior(
            extract_statistics(row), summarize_draws(expected_draws)
        )


def test_driver_memory_is_bounded_with_many_periods(spark, medium_dir):
    tracemalloc.start()
    try:
        actual = (
            period_trend_job(spark, medium_dir)
            .where("n IS NOT NULL")
            .orderBy("period_start")
            .toPandas()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(actual) == 124 and actual.n.sum() == len(read_valid_events(medium_dir))
    assert actual["mean"].diff().std() < actual.ols_slope.diff().std() / 5
    # The quadratic forms must stay on the executors: those of the smallest pass alone would take a gigabyte.
    assert peak_bytes < 200 << 20


def test_slope_scale_is_recovered_on_narrow_posterior_ridge(spark, medium_dir):
    shifted_df = read_events(spark, medium_dir).withColumn(
        SURPRISE, F.col(SURPRISE) + 1
    )
    _, tau2, r, sigma = (
        fit_multilevel(shifted_df, FIRM, SURPRISE, RETURN).population_draws().spread
    )
    # The expected values come from a long MCMC run on the same rows.
    assert [tau2.mean(), tau2.std()] == pytest.approx([3.60, 0.245], abs=0.2 * 0.245)
    assert sigma.mean() == pytest.approx(0.0726, abs=0.2 * sigma.std())
    assert r.max() < -0.999


def test_forecasts_from_stored_fit(spark, folder, firms, trend, tmp_path):
    (param_draws, coef_draws), rng = trend, np.random.default_rng(3)
    assert (
        trend_forecast_job(
            spark, folder, str(tmp_path / "out"), cutoff=date(2007, 1, 1)
        ).count()
        == 1
    )
    future_events = [
        ("firm 5", 2007, 0.02, None),
        ("single", 2010, -0.03, 9.0),
        ("unseen", 2008, 0.01, 0.0),
    ]
    future_dir = write_events(
        tmp_path / "later", [*future_events, ("firm 5", 2007, np.nan, 0.0)]
    )
    actual_df = trend_forecast_job(
        spark, future_dir, str(tmp_path / "out"), date(2007, 1, 1), refit=False
    )

    slopes, (z1, z2) = {2006: param_draws["b_t[6]"]}, rng.standard_normal(
        (2, len(coef_draws))
    )
    for year in range(2007, 2011):
        slopes[year] = param_draws["rho"] * slopes[year - 1] + param_draws[
            "sig_t"
        ] * rng.standard_normal(len(coef_draws))
    r = param_draws["L_Omega[2,1]"]
    unseen_coef_draws = param_draws["mu_b[1]"] + param_draws[
        "tau[1]"
    ] * z1, param_draws["tau[2]"] * (r * z1 + np.sqrt(1 - r * r) * z2)
    for row, (ticker, year, x, _) in zip(
        actual_df.orderBy("event_id").collect(), future_events, strict=True
    ):
        b0, b1 = (
            coef_draws[:, firms.index(ticker)].T
            if ticker in firms
            else unseen_coef_draws
        )
        assert row[1:4] == (
            ticker,
            year,
            (read_valid_events(folder).ticker == ticker).sum(),
        )
        assert_close_to_posterior(
            extract_statistics(row), summarize_draws(b0 + (slopes[year] + b1) * x)
        )


def test_posterior_check_matches_replicated_datasets(spark, folder, firms, plain):
    (param_draws, coef_draws), events = plain, read_valid_events(folder)
    event_coefs = coef_draws[::4, [firms.index(ticker) for ticker in events.ticker]]
    y_mean = event_coefs[:, :, 0] + event_coefs[:, :, 1] * events.earn_surp.to_numpy()
    y_rep = np.random.default_rng(4).normal(y_mean, param_draws["sigma"][::4, None]).T
    y_obs = events.ab_ev_ret.to_numpy()
    replicated, observed = (
        summarize_draws(values) | {"sd": values.std(axis=0, ddof=1)}
        for values in (y_rep, y_obs)
    )
    actual = posterior_check_job(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (name, len(events)) for name in observed
    )
    for row in actual:
        values = replicated[row.statistic]
        assert row.observed == pytest.approx(observed[row.statistic], abs=1e-12)
        assert_close_to_posterior(
            dict(zip(["mean", "sd", "q5", "q95"], row[3:7])), summarize_draws(values)
        )
        assert row.prob_at_least == pytest.approx(
            np.mean(values >= row.observed), abs=0.04
        )
