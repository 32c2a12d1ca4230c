"""Run a job, a stream or a query from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from eventpanel.functions.calendar import (
    CALENDAR_PERIODS,
    STUDY_PERIOD,
    Period,
    Periods,
)
from eventpanel.jobs.cross_validation import cross_validation_job
from eventpanel.jobs.draws import (
    bayes_regression_draws,
    chain_report_job,
    draws_csv_round_trip,
    multilevel_ar1_draws,
    multilevel_posterior_draws,
)
from eventpanel.jobs.drift import HORIZONS, announcement_drift_job
from eventpanel.jobs.estimation import response_estimation_job
from eventpanel.jobs.event_sample import event_sample_job
from eventpanel.jobs.extract import extract_daily_prices
from eventpanel.jobs.full_study import full_study_job
from eventpanel.jobs.industry_year import (
    industry_year_comparison_job,
    industry_year_cv_job,
    industry_year_prior_check_job,
    industry_year_response_job,
    industry_year_scoring_job,
)
from eventpanel.jobs.merges import merge_forecasts_job, refresh_prices_job
from eventpanel.jobs.period_trend import period_trend_job
from eventpanel.jobs.posterior_check import posterior_check_job
from eventpanel.jobs.prior_check import prior_check_job
from eventpanel.jobs.results_table import results_table_job
from eventpanel.jobs.single_firm import ols_vs_bayes_job
from eventpanel.jobs.trend_forecast import CUTOFF, trend_forecast_job
from eventpanel.jobs.window_sensitivity import WINDOW_LENGTHS, window_sensitivity_job
from eventpanel.plans import (
    bayes,
    draws,
    earnings,
    events,
    least_squares,
    links,
    prices,
    quarters,
    streams,
)
from eventpanel.runtime import build_session
from eventpanel.sources.jdbc import Database

PREVIEW_ROWS = 30

JOBS = {
    "full-study": full_study_job,
    "event-sample": event_sample_job,
    "estimate": response_estimation_job,
    "prior-check": prior_check_job,
    "posterior-check": posterior_check_job,
    "trend-forecast": trend_forecast_job,
    "period-trend": period_trend_job,
    "window-lengths": window_sensitivity_job,
    "drift": announcement_drift_job,
    "industry-years": industry_year_response_job,
    "industry-year-scores": industry_year_scoring_job,
    "industry-year-folds": industry_year_cv_job,
    "industry-year-compare": industry_year_comparison_job,
    "industry-year-priors": industry_year_prior_check_job,
    "cross-validate": cross_validation_job,
    "results-table": results_table_job,
    "ols-vs-bayes": ols_vs_bayes_job,
    "posterior-draws": multilevel_posterior_draws,
    "trend-draws": multilevel_ar1_draws,
    "regression-draws": bayes_regression_draws,
    "chain-report": chain_report_job,
    "export-draws": draws_csv_round_trip,
    "extract-prices": extract_daily_prices,
    "merge-forecasts": merge_forecasts_job,
    "refresh-prices": refresh_prices_job,
    "stream-consensus": streams.stream_consensus,
    "stream-returns": streams.stream_abnormal_returns,
    "stream-firm-ols": streams.stream_firm_ols,
    "stream-chains": streams.stream_chain_monitor,
}

QUERIES = {
    name: function
    for module in (
        links,
        prices,
        earnings,
        events,
        least_squares,
        quarters,
        bayes,
        draws,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, save: str | None
) -> DataFrame:
    """Run one of the predefined queries and show its first rows."""
    result = QUERIES[name](spark, data_dir)
    if save:
        result.write.parquet(save)
        return spark.read.parquet(save)
    return result


def parse_period(text: str) -> Period:
    """Parse a ``FIRST:LAST`` pair of ISO dates into a period."""
    return Period(*map(date.fromisoformat, text.split(":")))


def parse_periods(name: str) -> Periods:
    """Look up a calendar period scheme by name."""
    if name not in CALENDAR_PERIODS:
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(CALENDAR_PERIODS)}")
    return CALENDAR_PERIODS[name]


def load_database(path: str) -> Database:
    """Load JDBC options from a JSON file, which keeps passwords off the command line."""
    return Database(json.loads(Path(path).read_text()))


# Maps each supported command function parameter to its CLI flag and argparse settings.
OPTIONS = {
    "name": (
        "--name",
        dict(
            required=True,
            choices=sorted(QUERIES),
            metavar="QUERY",
            help="one of: %(choices)s",
        ),
    ),
    "data_dir": (
        "--data",
        dict(required=True, help="the folder that holds the input tables"),
    ),
    "output": ("--output", dict(required=True, help="the folder to write to")),
    "save": ("--save", dict(help="a new folder to write the result to, as Parquet")),
    "period": (
        "--period",
        dict(
            type=parse_period,
            default=STUDY_PERIOD,
            help="FIRST:LAST, by default 1990 to 2020",
        ),
    ),
    "periods": (
        "--every",
        dict(
            type=parse_periods,
            default="quarter",
            help="year, quarter (the default) or month",
        ),
    ),
    "lengths": (
        "--lengths",
        dict(
            type=int,
            nargs="+",
            default=WINDOW_LENGTHS,
            help="window lengths in trading days",
        ),
    ),
    "horizons": (
        "--horizons",
        dict(
            type=int,
            nargs="+",
            default=HORIZONS,
            help="holding periods in trading days",
        ),
    ),
    "rebuild": (
        "--stored-panel",
        dict(action="store_false", help="use the panel that an earlier run stored"),
    ),
    "cutoff": (
        "--cutoff",
        dict(type=date.fromisoformat, default=CUTOFF, help="the first day to predict"),
    ),
    "stage": ("--stage", dict(help="run only this stage, afresh")),
    "split_adjust": (
        "--split-adjust",
        dict(action="store_true", help="restate forecasts for stock splits"),
    ),
    "refit": (
        "--score-only",
        dict(
            action="store_false",
            help="use what an earlier run stored, without refitting",
        ),
    ),
    "database": (
        "--options-file",
        dict(required=True, type=load_database, help="a JSON file of JDBC options"),
    ),
    "table": (
        "--table",
        dict(required=True, help="the database table, such as vendor.daily"),
    ),
    "files_per_batch": (
        "--files-per-batch",
        dict(type=int, default=streams.FILES_PER_BATCH, help="files per batch"),
    ),
    "connections": (
        "--connections",
        dict(type=int, default=8, help="how many connections to read over"),
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each job parameter listed in :data:`OPTIONS`."""
    parser = argparse.ArgumentParser(prog="eventpanel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, function in {**JOBS, "query": run_query}.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            command, help=summary, description=description
        )
        subparser.set_defaults(function=function)
        for parameter in filter(
            OPTIONS.__contains__, inspect.signature(function).parameters
        ):
            flag, settings = OPTIONS[parameter]
            subparser.add_argument(flag, dest=parameter, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process's command-line arguments."""
    options = vars(build_parser().parse_args(argv))
    function: Callable[..., DataFrame | None] = options.pop("function")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("eventpanel").setLevel(logging.INFO)
    result = function(build_session(), **options)
    if result is not None:
        result.show(PREVIEW_ROWS)
