"""Test job outputs, reruns and recovery after an interruption."""

import logging
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from eventpanel import cli
from eventpanel.jobs import full_study
from eventpanel.jobs.cross_validation import cross_validation_job
from eventpanel.jobs.estimation import response_estimation_job
from eventpanel.jobs.event_sample_sql import EVENT_SAMPLE_SQL
from eventpanel.jobs.prior_check import prior_check_job
from eventpanel.jobs.results_table import PANELS, results_table_job, write_results_table
from eventpanel.models.panel import NoValidRowsError
from eventpanel.plans import bayes, events, least_squares
from eventpanel.sources.store import VersionedStore
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    read_valid_events,
    write_events,
)

PANEL_ROWS = {"A": 2, "B": 4, "C": 4, "D": 6, "E": 7}


def read_csv_output(spark, output_dir, table):
    part_files = Path(VersionedStore(spark, output_dir).current().path(table)).glob(
        "*.csv"
    )
    frames = [
        pd.read_csv(path, float_precision="round_trip", converters={"ticker": str})
        for path in part_files
    ]
    return pd.concat([frame for frame in frames if len(frame)])


def test_rerun_replaces_event_sample(spark, medium_dir, tmp_path, caplog):
    args = ["event-sample", "--data", medium_dir, "--output", str(tmp_path)]
    with caplog.at_level(logging.INFO, "eventpanel"):
        cli.main(args)
        cli.main([*args, "--period", "2000-01-01:2009-12-31", "--split-adjust"])
    sample_dir = Path(
        VersionedStore(spark, tmp_path).current().path("event_sample.parquet")
    )
    sample = pd.read_parquet(sample_dir)
    assert (
        len(sample)
        and sample.fpend_date.between(date(2000, 1, 1), date(2009, 12, 31)).all()
    )
    assert all(path.name.endswith(".gz.parquet") for path in sample_dir.glob("part-*"))
    assert "missing in actuals" in caplog.text and "forecast errors" in caplog.text
    assert "all" in set(read_csv_output(spark, tmp_path, "forecast_errors").period)


def test_estimates_match_csv_outputs_and_standalone_queries(
    spark, awkward_dir, tmp_path
):
    actual = (
        response_estimation_job(spark, awkward_dir, str(tmp_path))
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    assert (
        actual.n.to_dict()
        == read_valid_events(awkward_dir).ticker.value_counts().to_dict()
    )
    assert actual.firm_id.tolist() == list(range(1, len(actual) + 1))

    def approx_by_firm(table, column):
        slopes = table[table.term == "slope"] if "term" in table else table
        return pytest.approx(
            slopes.set_index("ticker")[column].sort_index().to_numpy(), nan_ok=True
        )

    assert actual.ols_p_value.to_numpy() == approx_by_firm(
        least_squares.ols_by_firm(spark, awkward_dir).toPandas(), "p_value"
    )
    assert actual.post_sd.to_numpy() == approx_by_firm(
        bayes.firm_effects(spark, awkward_dir).toPandas(), "posterior_sd"
    )
    assert actual.ols_slope.to_numpy() == approx_by_firm(
        read_csv_output(spark, tmp_path, "firm_ols"), "estimate"
    )
    assert actual.post_mean.to_numpy() == approx_by_firm(
        read_csv_output(spark, tmp_path, "multilevel_firms"), "posterior_mean"
    )
    assert actual.ar1_mean.to_numpy() == approx_by_firm(
        read_csv_output(spark, tmp_path, "multilevel_ar1_firms"), "posterior_mean"
    )
    assert read_csv_output(spark, tmp_path, "convergence").converged.tolist() == [
        True,
        True,
    ]


def test_partial_pooling_outperforms_ols_on_held_out_events(
    spark, medium_dir, empty_dir, tmp_path
):
    scores = cross_validation_job(spark, medium_dir, str(tmp_path))
    ols_preds = least_squares.cv_ols(spark, medium_dir).toPandas()
    multilevel_preds = read_csv_output(
        spark, tmp_path / "predictions", "multilevel_predictions"
    )
    matched_preds = multilevel_preds[multilevel_preds.event_id.isin(ols_preds.event_id)]
    cases = {
        "Bayes (Full sample)": (
            multilevel_preds.ret_dm,
            multilevel_preds.posterior_mean,
        ),
        "Bayes (OLS sample)": (matched_preds.ret_dm, matched_preds.posterior_mean),
        "OLS": (ols_preds.ret_dm, ols_preds.ols_pred),
    }
    actual = {row.model_case: row for row in scores.collect()}
    assert actual.keys() == cases.keys()
    assert len(multilevel_preds) == len(read_valid_events(medium_dir))
    for case, (y_true, y_pred) in cases.items():
        errors = y_true - y_pred
        expected = [
            len(y_true),
            errors.abs().mean(),
            np.sqrt((errors**2).mean()),
            y_true.corr(y_pred) ** 2,
        ]
        assert list(actual[case][1:]) == np.round(expected, 4).tolist()
    assert actual["Bayes (OLS sample)"].rmse < actual["OLS"].rmse
    assert collect_sorted_rows(
        cross_validation_job(spark, empty_dir, str(tmp_path), refit=False)
    ) == collect_sorted_rows(scores)


def test_scores_are_null_for_empty_input(spark, empty_dir):
    assert [
        row[1:] for row in collect_sorted_rows(cross_validation_job(spark, empty_dir))
    ] == [(0, None, None, None)] * 3


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_results_table_unions_stored_panels(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    table = results_table_job(spark, data_dir, str(tmp_path)).toPandas()
    assert table.panel.value_counts().to_dict() == PANEL_ROWS
    assert table.n.dropna().to_dict() == dict.fromkeys(
        table.index[table.panel == "A"], len(read_valid_events(data_dir))
    )
    for panel, rows in table.set_index("variable").groupby("panel"):
        stored = (
            read_csv_output(spark, tmp_path, PANELS[panel])
            .rename(columns={"var": "variable"})
            .set_index("variable")
        )
        assert rows.loc[:, "mean":"q95"].equals(stored.loc[rows.index, "mean":"q95"])

    version = VersionedStore(spark, tmp_path).current()
    paths = {panel: version.path(name) for panel, name in PANELS.items()} | {
        "C": version.path("absent")
    }
    with pytest.raises(FileNotFoundError, match="panel C"):
        write_results_table(spark, paths, version)


@pytest.mark.parametrize(
    "job", [events.prepare_model_input, response_estimation_job, prior_check_job]
)
def test_rejects_input_without_valid_rows(spark, tmp_path, job, caplog):
    with caplog.at_level(logging.INFO, "eventpanel"), pytest.raises(NoValidRowsError):
        job(spark, write_events(tmp_path, [("a", 2000, np.inf, 0.1)]))
    assert "rejected 1" in caplog.text


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_full_study_resumes_after_interruption(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    study = full_study.FullStudy(spark, data_dir, str(tmp_path))

    def count_versions_by_stage():
        return {
            stage: len(list(study.store(stage).versions())) for stage in study.stages
        }

    def fail_after_partial_write(stage_input, version):
        stage_input.events.write.csv(version.path("prior_check"))
        raise InterruptedError

    with pytest.raises(FileNotFoundError):
        full_study.full_study_job(spark, data_dir, str(tmp_path), stage="estimates")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_study, "write_prior_check", fail_after_partial_write)
        full_study.full_study_job(spark, data_dir, str(tmp_path))
    single_run_counts = dict.fromkeys(study.stages, 1)
    assert count_versions_by_stage() == single_run_counts | {
        "prior_check": 0,
        "results": 0,
    }

    results_df = full_study.full_study_job(spark, data_dir, str(tmp_path))
    sample = run_sql(data_dir, EVENT_SAMPLE_SQL)
    assert count_versions_by_stage() == single_run_counts
    assert_same_rows(
        pq.read_table(study.store("sample").current().path("event_sample.parquet")),
        sample,
    )
    assert results_df.toPandas().panel.value_counts().to_dict() == PANEL_ROWS
    return_stats = results_df.where("variable = 'Ret'").first()
    assert (return_stats.n, return_stats["mean"]) == pytest.approx(
        (sample.num_rows, np.mean(sample["ab_ev_ret"]))
    )
    assert (
        read_csv_output(spark, tmp_path / "scores", "scores").n.max() == sample.num_rows
    )

    full_study.full_study_job(spark, data_dir, str(tmp_path), stage="prior_check")
    assert_same_rows(
        full_study.full_study_job(spark, data_dir, str(tmp_path)), results_df
    )
    assert count_versions_by_stage() == single_run_counts | {
        "prior_check": 2,
        "results": 2,
    }


def test_cli_runs_queries_and_merges(spark, small_dir, tmp_path, capsys, caplog):
    with caplog.at_level(logging.INFO, "eventpanel"):
        cli.main(
            [
                "query",
                "--name",
                "ols_pooled",
                "--data",
                small_dir,
                "--save",
                str(tmp_path / "pooled"),
            ]
        )
        for command in ("merge-forecasts", "refresh-prices") * 2:
            cli.main(
                [command, "--data", small_dir, "--output", str(tmp_path / command)]
            )
    assert sorted(pd.read_parquet(tmp_path / "pooled").term) == ["intercept", "slope"]
    assert "intercept" in capsys.readouterr().out
    assert "no new forecast" in caplog.text and "changes nothing" in caplog.text


@pytest.mark.parametrize(
    "command", [[], ["query"], *[[job] for job in cli.JOBS]], ids=" ".join
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: eventpanel" in capsys.readouterr().out
