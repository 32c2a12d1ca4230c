"""Test the multi-term model against importance sampling from its prior, using the dense covariance of the rows."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventpanel.jobs.event_sample_sql import EVENT_SAMPLE_SQL
from eventpanel.jobs.industry_year import (
    industry_year_comparison_job,
    industry_year_cv_job,
    industry_year_model,
    industry_year_prior_check_job,
    industry_year_response_job,
    industry_year_scoring_job,
)
from eventpanel.models.many_terms import (
    fit_term_model,
    fit_term_model_per_fold,
    predict_from_stored,
)
from eventpanel.models.multilevel import fit_multilevel
from eventpanel.models.panel import NoValidRowsError
from eventpanel.models.term_prior_check import summarise_term_prior
from eventpanel.models.terms import TermPrior
from eventpanel.operators.comoments import compute_comoments, leave_fold_out_comoments
from eventpanel.plans import draws
from eventpanel.plans.earnings_sql import SURPRISES_SQL
from eventpanel.response.events import FIRM, RETURN, SURPRISE, read_events
from eventpanel.sources.csv import read_csv
from eventpanel.sources.parquet import validate_table_schemas
from eventpanel.sources.store import VersionedStore
from tests.brute_force import assert_close_to_posterior, fit_dense_ols, summarize_draws
from tests.support import assert_same_rows, run_sql
from tests.test_multilevel import extract_statistics

TERMS = ["intercept", "slope", "bad_news"]
PRIOR_SCALES = np.array([0.1, 40, 40])


def posterior_draws(events, n_groups, n_proposals=200_000, n_draws=40_000):
    rng = np.random.default_rng(0)
    x = events.earn_surp.to_numpy()
    y = events.y.to_numpy()
    terms = np.column_stack([np.ones(len(x)), x, np.minimum(x, 0)])
    design = np.hstack(
        [
            terms * (events.group.to_numpy()[:, None] == group)
            for group in range(n_groups)
        ]
    )
    # The correlations of three random vectors of length six follow LKJ(2).
    vectors = rng.standard_normal((n_proposals, 3, 6))
    scales = rng.exponential(PRIOR_SCALES, (n_proposals, 3))
    sigma = rng.exponential(0.08, n_proposals)
    factors = vectors * (scales / np.linalg.norm(vectors, axis=2))[:, :, None]
    prior_cov = np.kron(np.eye(n_groups), factors @ factors.mT) + np.kron(
        np.ones((n_groups, n_groups)), np.diag(PRIOR_SCALES**2)
    )
    marginal_cov = design @ prior_cov @ design.T + sigma[:, None, None] ** 2 * np.eye(
        len(x)
    )
    weights = np.exp(
        -(np.linalg.slogdet(marginal_cov)[1] + np.linalg.solve(marginal_cov, y) @ y) / 2
    )
    indices = rng.choice(n_proposals, n_draws, p=weights / weights.sum())
    posterior_cov = np.linalg.inv(
        np.linalg.inv(prior_cov[indices])
        + design.T @ design / sigma[indices, None, None] ** 2
    )
    noise = np.matvec(
        np.linalg.cholesky(posterior_cov), rng.standard_normal((n_draws, 3 * n_groups))
    )
    coefficients = posterior_cov @ (design.T @ y) / sigma[indices, None] ** 2 + noise
    param_draws = {
        f"scale[{term}]": scales[indices, index] for index, term in enumerate(TERMS)
    }
    param_draws["correlation[slope,bad_news]"] = (
        np.vecdot(factors[:, 1], factors[:, 2]) / scales[:, 1] / scales[:, 2]
    )[indices]
    return param_draws | {"sigma": sigma[indices]}, coefficients.reshape(
        n_draws, n_groups, 3
    )


def make_small_event_sample(centre=0.0):
    rng = np.random.default_rng(5)
    events = pd.DataFrame(
        {
            "group": np.repeat([0, 1, 2], [1, 4, 6]),
            "earn_surp": rng.normal(centre, 0.003, 11),
        }
    )
    events["y"] = 20 * events.group * events.earn_surp + rng.normal(0, 0.06, 11)
    return events


def create_composite_key_df(spark, events):
    return spark.createDataFrame(events).selectExpr(
        "*", "group DIV 2 AS major", "nullif(group % 2, 0) AS minor"
    )


def composite_model():
    return replace(industry_year_model(), by=["major", "minor"], y="y")


def exact_prediction(coefficients, row):
    return summarize_draws(
        coefficients[:, row.group] @ [1, row.earn_surp, min(row.earn_surp, 0)]
    )


def industry_year_events_sql(events_sql):
    return f"""
    SELECT *, year(ea_date) AS ea_year, (permno + (ea_date - DATE '1970-01-01')) % 10 AS fold,
           (SELECT min(siccd) // 100 FROM listings
            WHERE listings.permno = events.permno AND two_days_bef_ea BETWEEN namedt AND nameendt) AS industry
    FROM ({events_sql}) events
    """


@pytest.mark.parametrize("centre", [0.0, 0.003, 0.006])
def test_composite_groups_with_three_terms(spark, centre):
    events = make_small_event_sample(centre)
    param_draws, coefficients = posterior_draws(events, 3)
    events_df = create_composite_key_df(spark, events)
    fit = fit_term_model(events_df, composite_model())

    effects = fit.group_effects().collect()
    assert len(effects) == 9
    for row in effects:
        expected = summarize_draws(
            coefficients[:, 2 * row.major + (row.minor or 0), TERMS.index(row.term)]
        )
        assert_close_to_posterior(
            dict(zip(["mean", "sd", "q5", "q25", "q75", "q95"], row[4:])), expected
        )
    summary = fit.population_summary().toPandas().set_index("variable")
    for name, values in param_draws.items():
        assert_close_to_posterior(summary.loc[name].to_dict(), summarize_draws(values))
    with pytest.raises(NoValidRowsError):
        fit_term_model(events_df.limit(0), composite_model())


@pytest.mark.parametrize("shift", [0.3, 1.0, 100.0])
def test_term_model_matches_multilevel_posterior_with_shifted_predictor(
    spark, medium_dir, shift
):
    events_df = read_events(spark, medium_dir).withColumn(
        SURPRISE, F.col(SURPRISE) + shift
    )
    terms = {name: industry_year_model().terms[name] for name in TERMS[:2]}
    fit = fit_term_model(
        events_df, replace(industry_year_model(), by=[FIRM], terms=terms)
    ).checked()
    actual, expected = (
        model.population_summary().toPandas().set_index("variable")
        for model in (fit, fit_multilevel(events_df, FIRM, SURPRISE, RETURN))
    )
    for name, multilevel_name in {
        "scale[intercept]": "tau[1]",
        "scale[slope]": "tau[2]",
        "sigma": "sigma",
    }.items():
        assert_close_to_posterior(
            actual.loc[name].to_dict(),
            expected.loc[multilevel_name, actual.columns].to_dict(),
        )


def test_event_counts_per_industry_year_match_sql(spark, medium_dir):
    terms_sql = f"SELECT industry, ea_year, unnest({TERMS}) AS term FROM ({industry_year_events_sql(EVENT_SAMPLE_SQL)})"
    actual_df = industry_year_response_job(spark, medium_dir).where(
        "q5 < q25 AND q25 < q75 AND q75 < q95"
    )
    expected = run_sql(
        medium_dir, f"SELECT *, count(*) AS n FROM ({terms_sql}) GROUP BY ALL"
    )
    assert_same_rows(actual_df.select("industry", "ea_year", "term", "n"), expected)


def test_leave_fold_out_comoments_preserve_precision_with_large_offset(spark):
    data = pd.DataFrame(
        np.random.default_rng(7).normal([1e7, -3, 0], 1, (60, 3)),
        columns=["a", "b", "c"],
    )
    data = data.assign(key=[*"x" * 59, "y"], fold=np.arange(60) % 3)
    data.loc[0, "b"] = np.inf
    comoments_df = compute_comoments(
        spark.createDataFrame(data), ["key", "fold"], ["a", "b", "c"]
    )
    actual = sorted(
        leave_fold_out_comoments(comoments_df, ["key"], "fold", range(3), 3).collect()
    )
    assert [row[:2] for row in actual] == [
        ("x", 0),
        ("x", 1),
        ("x", 2),
        ("y", 0),
        ("y", 1),
    ]
    for row in actual:
        training = (
            data[1:]
            .query("key == @row.key and fold != @row.fold")[["a", "b", "c"]]
            .to_numpy()
        )
        centred = training - training.mean(axis=0)
        assert (row.n, row.means) == (
            len(training),
            pytest.approx(training.mean(axis=0), rel=1e-12),
        )
        assert row.scatter == pytest.approx(
            (centred.T @ centred)[np.triu_indices(3)], abs=1e-6
        )


def test_out_of_fold_predictions_cover_unseen_groups(spark):
    events = make_small_event_sample().assign(fold=[4, *[4, 9] * 5])
    events_df = create_composite_key_df(spark, events)
    actual = (
        fit_term_model_per_fold(events_df, composite_model(), "fold")
        .checked()
        .predict(events_df, "fold")
        .collect()
    )
    assert len(actual) == len(events) and min(row.n_train for row in actual) == 0
    for fold in (4, 9):
        training = events[events.fold != fold]
        _, coefficients = posterior_draws(training, 3)
        for row in filter(lambda row: row.fold == fold, actual):
            assert row.n_train == (training.group == row.group).sum()
            assert_close_to_posterior(
                extract_statistics(row), exact_prediction(coefficients, row)
            )
    with pytest.raises(NoValidRowsError, match="two folds"):
        fit_term_model_per_fold(events_df.where("fold = 4"), composite_model(), "fold")


def test_stored_fit_has_joint_draws_and_scores_new_rows(spark, tmp_path):
    events = make_small_event_sample(0.006)
    param_draws, coefficients = posterior_draws(events, 4)
    with VersionedStore(spark, tmp_path).writing() as version:
        stored_draws = (
            fit_term_model(create_composite_key_df(spark, events), composite_model())
            .store(version)
            .toPandas()
        )
    wide = stored_draws.pivot(index="draw", columns="variable", values="value")
    expected = {
        f"b[{j + 1},{k + 1}]": coefficients[:, j, k] for j in range(3) for k in range(3)
    }
    expected |= {
        f"tau[{k}]": param_draws[f"scale[{term}]"] for k, term in enumerate(TERMS, 1)
    } | {"sigma": param_draws["sigma"]}
    assert wide.shape == (4_000, 19)
    for name, values in expected.items():
        assert_close_to_posterior(
            summarize_draws(wide[name].to_numpy()), summarize_draws(values)
        )
    assert wide[list(expected)].corr().to_numpy() == pytest.approx(
        np.corrcoef(list(expected.values())), abs=0.12
    )
    l21, l31, l32 = (
        wide[f"L_Omega[{entry}]"].to_numpy() for entry in ("2,1", "3,1", "3,2")
    )
    assert_close_to_posterior(
        summarize_draws(l21 * l31 + np.sqrt(1 - l21 * l21) * l32),
        summarize_draws(param_draws["correlation[slope,bad_news]"]),
    )
    groups_df = spark.read.parquet(version.path("groups.parquet")).select(
        "j", "group.*", "n"
    )
    assert sorted(groups_df.collect()) == [
        (1, 0, None, 1),
        (2, 0, 1, 4),
        (3, 1, None, 6),
    ]

    new_events_df = create_composite_key_df(
        spark, pd.DataFrame({"group": [2, 3, 3], "earn_surp": [-0.01, 0.002, np.inf]})
    )
    actual = sorted(
        predict_from_stored(version, composite_model(), new_events_df).collect()
    )
    assert [row.n_train for row in actual] == [6, 0]
    for row in actual:
        assert_close_to_posterior(
            extract_statistics(row), exact_prediction(coefficients, row)
        )
    with pytest.raises(ValueError, match="stored fit has"):
        predict_from_stored(
            version, replace(composite_model(), by=["group"]), new_events_df
        )


@pytest.mark.parametrize(("size", "shape"), [(2, 1.0), (3, 2.0), (6, 0.5)])
def test_prior_correlations_match_lkj_marginal(size, shape):
    param_draws = (
        TermPrior(np.ones(size), np.ones(size), 1.0, shape)
        .draw(40_000, seed=1)
        .named(correlations=True)
    )
    marginal = summarize_draws(
        2 * np.random.default_rng(0).beta(*[shape - 1 + size / 2] * 2, 400_000) - 1
    )
    correlations = [
        values for name, values in param_draws.items() if name.startswith("Omega")
    ]
    assert len(correlations) == size * (size - 1) // 2
    for values in correlations:
        assert_close_to_posterior(summarize_draws(values), marginal, tolerance=0.035)


def test_prior_check_matches_direct_simulation_regardless_of_partitioning(spark):
    events = pd.concat([make_small_event_sample()] * 2)
    rng = np.random.default_rng(3)
    n_draws = 200_000
    vectors = rng.standard_normal((n_draws, 3, 6))
    scales = rng.exponential(PRIOR_SCALES, (n_draws, 3))
    vectors /= np.linalg.norm(vectors, axis=2, keepdims=True)
    b = rng.normal(0, PRIOR_SCALES, (n_draws, 3)) + scales * np.matvec(
        vectors, rng.standard_normal((n_draws, 6))
    )
    x = rng.choice(events.earn_surp, n_draws)
    y = rng.normal(
        b[:, 0] + b[:, 1] * x + b[:, 2] * np.minimum(x, 0),
        rng.exponential(0.08, n_draws),
    )
    expected = {
        "y_pred": (22, y + events.y.mean()),
        "Omega[3,2]": (1, np.vecdot(vectors[:, 1], vectors[:, 2])),
    }
    expected |= {f"b[{k + 1}]": (3, b[:, k]) for k in range(3)} | {
        "tau[2]": (1, scales[:, 1])
    }

    summary_df = summarise_term_prior(
        create_composite_key_df(spark, events), composite_model(), draws=20_000
    )
    actual = {row.variable: row for row in summary_df.collect()}
    assert len(actual) == 14
    for name, (n_per_draw, values) in expected.items():
        assert actual[name].n == 20_000 * n_per_draw
        assert_close_to_posterior(
            extract_statistics(actual[name]), summarize_draws(values), tolerance=0.08
        )
    shuffled_df = create_composite_key_df(spark, events[::-1]).repartition(3)
    assert_same_rows(
        summarise_term_prior(shuffled_df, composite_model(), draws=20_000), summary_df
    )
    with pytest.raises(NoValidRowsError):
        summarise_term_prior(shuffled_df.limit(0), composite_model())


def test_prior_check_covers_every_event_and_industry_year(spark, awkward_dir):
    counts_sql = f"SELECT count(*), count(DISTINCT (industry, ea_year)) FROM ({industry_year_events_sql(EVENT_SAMPLE_SQL)})"
    n_events, n_groups = run_sql(awkward_dir, counts_sql).to_pylist()[0].values()
    actual = {
        row.variable: row
        for row in industry_year_prior_check_job(spark, awkward_dir).collect()
    }
    assert [actual[name].n for name in ("sigma", "b[3]", "y_pred")] == [
        1_000,
        1_000 * n_groups,
        1_000 * n_events,
    ]
    assert actual["Omega[3,1]"].sd == pytest.approx(6**-0.5, rel=0.08)


def test_every_announcement_is_scored_from_the_stored_fit(spark, small_dir, tmp_path):
    expected_sql = f"""
    SELECT ticker, permno, fpend_date, ea_date, earn_surp, industry, ea_year, coalesce(n, 0) AS n_train
    FROM ({industry_year_events_sql(SURPRISES_SQL)})
    LEFT JOIN (SELECT industry, ea_year, count(*) AS n FROM ({industry_year_events_sql(EVENT_SAMPLE_SQL)}) GROUP BY ALL)
    USING (industry, ea_year)
    """
    actual_df = industry_year_scoring_job(spark, small_dir, str(tmp_path))
    valid_df = actual_df.where(
        "q5 < q25 AND q25 < posterior_median AND posterior_median < q75 AND q75 < q95"
    )
    assert_same_rows(
        valid_df.select(*actual_df.columns[:8]), run_sql(small_dir, expected_sql)
    )
    assert_same_rows(
        industry_year_scoring_job(spark, small_dir, str(tmp_path), refit=False),
        actual_df,
    )

    (version,) = VersionedStore(spark, tmp_path / "model").versions()
    validate_table_schemas(spark, version.folder, "draws")
    rhat = draws.split_rhat(spark, version.folder).toPandas().rhat
    assert (
        len(rhat) == draws.summarise_draws(spark, version.folder).count()
        and rhat.max(skipna=False) < 1.01
    )


def test_cv_holds_out_each_event_once_and_rescores_without_refit(
    spark, small_dir, tmp_path
):
    expected_sql = f"""
    SELECT ticker, permno, fpend_date, ea_date, earn_surp, industry, ea_year, fold,
           count(*) OVER (PARTITION BY industry, ea_year)
           - count(*) OVER (PARTITION BY industry, ea_year, fold) AS n_train,
           ab_ev_ret - avg(ab_ev_ret) OVER () AS ret_dm
    FROM ({industry_year_events_sql(EVENT_SAMPLE_SQL)})
    """
    actual_df = industry_year_cv_job(spark, small_dir, str(tmp_path))
    assert_same_rows(
        actual_df.dropna().select(*actual_df.columns[:10]),
        run_sql(small_dir, expected_sql),
    )
    rerun = industry_year_cv_job(
        spark, "no such folder", str(tmp_path), refit=False
    ).toPandas()
    errors = rerun.posterior_mean - rerun.ret_dm
    expected_scores = (
        len(rerun),
        errors.abs().mean(),
        (errors**2).mean() ** 0.5,
        rerun.posterior_mean.corr(rerun.ret_dm) ** 2,
    )
    stored_scores = read_csv(
        spark, VersionedStore(spark, tmp_path / "scores").current().path("scores")
    ).collect()
    assert stored_scores == [pytest.approx(expected_scores, abs=5.1e-5)]


def test_partial_pooling_outperforms_per_group_ols_out_of_sample(
    spark, small_dir, tmp_path
):
    scores = {
        row.model_case: row
        for row in industry_year_comparison_job(
            spark, small_dir, str(tmp_path)
        ).collect()
    }
    predictions = read_csv(
        spark, VersionedStore(spark, tmp_path).current().path("predictions")
    ).toPandas()
    design = np.column_stack(
        [predictions.earn_surp, predictions.earn_surp.clip(upper=0)]
    )
    for index, row in predictions.iterrows():
        train_mask = (
            (predictions.industry == row.industry)
            & (predictions.ea_year == row.ea_year)
            & (predictions.fold != row.fold)
        )
        assert row.n_train == train_mask.sum()
        if train_mask.any():
            coefficients, _ = fit_dense_ols(
                design[train_mask], predictions.ab_ev_ret[train_mask].to_numpy()
            )
            assert row.ols_pred == pytest.approx(
                np.nansum(coefficients * [1, *design[index]]), rel=1e-6
            )
    errors = (predictions.ols_pred - predictions.ab_ev_ret).dropna()
    assert (
        scores["Bayes (Full sample)"].n
        == len(predictions)
        == run_sql(small_dir, EVENT_SAMPLE_SQL).num_rows
    )
    assert (
        scores["OLS"].n
        == scores["Bayes (OLS sample)"].n
        == len(errors)
        == (predictions.n_train > 0).sum()
    )
    assert (
        scores["Bayes (OLS sample)"].rmse
        < scores["OLS"].rmse
        == pytest.approx((errors**2).mean() ** 0.5, abs=1e-4)
    )
